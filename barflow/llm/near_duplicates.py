"""Near-duplicate detection using Order MinHash (Marçais et al., 2019) and banded alignment.

A document is represented as a sequence of word shingles. Each shingle is labelled with its
occurrence number, so repetitions count. Each band samples the labelled shingles with the smallest
hashes and keeps them in text order, so documents that match on a band share both content and order.
Candidate pairs are linked if the edit similarity of their shingle sequences, 1 - edits / longer
length, meets the threshold. Each connected component is a duplicate class.

Only connectivity matters, so a bucket is never expanded into all of its pairs. Members are first
aligned with their bucket's leader. After that, only members of different classes are compared, best
candidates first, until no remaining pair could merge two classes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from barflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    bounded_slices,
    to_ragged_bytes,
    from_list_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    ranks_in_runs,
    row_sums,
    scale_hashes,
    hash_words,
)
from barflow.llm.buckets import TILE_ROWS, map_tiles, tile_pairs, assign_tiles_by_size
from barflow.llm.edit_distance import within_edit_distance
from barflow.llm.tasks import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    document_id,
    fingerprint,
    numbers,
    to_struct_array,
    sliced_udf,
    unique_column_name,
    sanitized_text,
    with_fields,
)
from barflow.operators.components import connected_components
from barflow.operators.skew import Lookup
from barflow.session import (
    checkpointed,
    checkpoint_with_metrics,
    sized_for,
    stage_to_parquet,
)

_SHINGLES_PER_BLOCK = 8192
_BITMAP_BITS_PER_SHINGLE = 4
# Initial limit on candidates per member, and its growth factor per round while candidates remain.
_FIRST_PARTNERS, _PARTNER_GROWTH = 4, 512


class OrderMinHash(NamedTuple):
    """Similarity threshold and candidate sampling parameters for near-duplicate detection.

    Documents at the default threshold share two thirds of their labelled shingles in order. They
    match on at least one of 32 bands of 4 samples with probability 0.999, or higher if more similar.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 4
    bands: int = 32

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array of shingle hashes. Short texts are padded to one shingle."""
        word_hashes, offsets = hash_words(pc.utf8_lower(texts))
        lengths = np.maximum(np.diff(offsets), self.shingle_words)
        starts = lengths_to_offsets(lengths)
        padded = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(starts[:-1], np.diff(offsets))] = word_hashes
        hashes = np.zeros(starts[-1], np.uint64)
        for i in range(self.shingle_words):
            hashes *= GOLDEN_GAMMA
            hashes += padded[i : i + len(hashes)]
        counts = lengths - self.shingle_words + 1
        return mix64(hashes[concat_ranges(starts[:-1], counts)]), lengths_to_offsets(
            counts
        )

    def band_keys(self, texts: pa.Array) -> pa.ListArray:
        """Return one LSH key per text and band: a hash of the sampled shingles in text order."""
        shingles, offsets = self.shingles(texts)
        multipliers = mix64(np.arange(self.bands, dtype=np.uint64))[
            :, None
        ] | np.uint64(1)
        sampled = np.zeros((len(texts), self.bands, self.samples), np.uint64)
        for row, (start, end) in zip(sampled, pairwise(offsets.tolist())):
            sequence = shingles[start:end]
            row[:, : len(sequence)] = sequence[
                self._least_positions(_hash_shingle_occurrences(sequence), multipliers)
            ]
        keys = multipliers.T
        for i in range(self.samples):
            keys = mix64(keys + sampled[:, :, i])
        return to_list_array(
            keys.view(np.int64).ravel(), np.arange(len(texts) + 1) * self.bands
        )

    def edit_limit(self, longer_length: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance that still meets the similarity threshold."""
        return np.floor((1 - self.threshold) * longer_length + 1e-9).astype(np.int64)

    def are_similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        longer_length = max(len(first), len(second))
        max_edits = int(self.edit_limit(longer_length))
        num_shared = len(
            np.intersect1d(
                _hash_shingle_occurrences(first),
                _hash_shingle_occurrences(second),
                assume_unique=True,
            )
        )
        return longer_length - num_shared <= max_edits and within_edit_distance(
            first.tolist(), second.tolist(), max_edits
        )

    def _least_positions(
        self, occurrence_hashes: np.ndarray, multipliers: np.ndarray
    ) -> np.ndarray:
        """Return the sorted positions of the smallest hashes in each band.

        Each position is packed into the low 32 bits of its hash so that it survives partitioning.
        """
        min_hashes = None
        for start in range(0, len(occurrence_hashes), _SHINGLES_PER_BLOCK):
            hashes = (
                occurrence_hashes[start : start + _SHINGLES_PER_BLOCK] * multipliers
            )
            hashes.view(np.uint32)[:, ::2] = np.arange(start, start + hashes.shape[1])
            min_hashes = (
                hashes if min_hashes is None else np.hstack([min_hashes, hashes])
            )
            min_hashes.partition(min(self.samples, min_hashes.shape[1]) - 1, axis=1)
            min_hashes = min_hashes[:, : self.samples]
        return np.sort(min_hashes.astype(np.uint32), axis=1)


def assign_duplicate_classes(
    documents: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in each duplicate class, and a ``kept`` flag.

    The document with that id is kept; if several texts share the id, a hash breaks the tie. Null
    ids sort last, so ``class_id`` is null only if every id in the class is null. Words are split on
    ASCII whitespace and lowercased. Texts are never truncated. Texts shorter than one shingle match
    only texts with the same words, so null, empty and blank texts form one class.

    All rows are returned, and rows with the same id and text get the same result. Empty input gives
    empty output. Other columns pass through, but an existing ``class_id`` or ``kept`` is replaced.
    """
    annotated, representative_col = _with_representatives(documents, method, tile_rows)
    sort_key = _document_sort_key()
    representative = coalesce(representative_col, sort_key)
    return annotated.withColumns(
        {"class_id": representative["doc_id"], "kept": representative == sort_key}
    ).drop(representative_col)


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one unchanged row per class: the one ``assign_duplicate_classes`` marks as kept.

    If several rows share that document's id and text, an arbitrary one is returned.
    """
    annotated, representative_col = _with_representatives(documents, method, TILE_ROWS)
    representatives = annotated.filter(
        col(representative_col) == _document_sort_key()
    ).dropDuplicates([representative_col])
    return (
        annotated.filter(col(representative_col).isNull())
        .union(representatives)
        .drop(representative_col)
    )


def _document_sort_key() -> Column:
    """Build a sort key identifying a document. The minimum in each class is its representative."""
    digest = fingerprint(sanitized_text()).alias("digest")
    return struct(col("doc_id").isNull().alias("has_no_id"), document_id(), digest)


def _with_representatives(
    documents: DataFrame, method: OrderMinHash, tile_rows: int
) -> tuple[DataFrame, str]:
    """Add the sort key of each row's class representative, or null if the row has no duplicates.

    Return the DataFrame and the name of the added column.
    """
    digest_col = unique_column_name(documents, "digest")
    representative_col = unique_column_name(documents, "keeper")
    limit_arrow_batch_size(documents.sparkSession)
    with sized_for(documents.sparkSession, documents.count()):
        representatives = Lookup.of(
            _find_representatives(documents, method, tile_rows).toDF(
                digest_col, representative_col
            )
        )
    fingerprinted = documents.withColumn(digest_col, fingerprint(sanitized_text()))
    return (
        representatives.join(fingerprinted, [digest_col], "left").drop(digest_col),
        representative_col,
    )


def _find_representatives(
    documents: DataFrame, method: OrderMinHash, tile_rows: int
) -> DataFrame:
    """Map the ``digest`` of each text with duplicates to its class representative (``keeper``)."""
    band_keys_udf = sliced_udf(method.band_keys, "array<long>")
    # Collapse exact duplicates into a single node before bucketing.
    nodes = stage_to_parquet(
        documents.select(
            _document_sort_key().alias("rank"),
            band_keys_udf(sanitized_text()).alias("keys"),
        )
        .groupBy("rank.digest")
        .agg(
            F.min("rank").alias("rank"),
            count("*").alias("rows"),
            F.first("keys").alias("keys"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "minhash-nodes",
    )
    components = _cluster_nodes(documents, nodes, method, tile_rows)
    clustered = checkpointed(
        nodes.select("node", "digest", "rank", "rows")
        .join(
            components.union(components.select("hub", "hub").distinct()), "node", "left"
        )
        .filter(col("hub").isNotNull() | (col("rows") > 1))
        .select("digest", "rank", coalesce("hub", "node").alias("hub"))
    )
    representatives = Lookup.of(
        clustered.groupBy("hub").agg(F.min("rank").alias("keeper"))
    )
    return representatives.join(clustered, ["hub"]).select("digest", "keeper")


def _cluster_nodes(
    documents: DataFrame, nodes: DataFrame, method: OrderMinHash, tile_rows: int
) -> DataFrame:
    """Map each non-root ``node`` to its ``hub``, the minimum node id in its connected component."""
    bucket_entries = nodes.select("node", explode("keys").alias("key"))
    leaders = Lookup.of(
        bucket_entries.groupBy("key")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    is_leader = (col("node") == col("leader")).alias("is_left")
    members = checkpointed(
        leaders.join(bucket_entries, ["key"]).select("key", "node", "size", is_leader)
    )
    texts = _get_candidate_texts(documents, nodes, members, method)

    def find_candidates(
        clustered: DataFrame, partners: int | None
    ) -> tuple[DataFrame, int, int]:
        # The first pass considers every leader pair in every bucket, so it needs no band keys.
        sketches = texts.drop("text") if partners else texts.drop("text", "keys")
        tiles = assign_tiles_by_size(clustered, "node", tile_rows).join(
            sketches, "node"
        )
        schema = "key long, node long, partner long, has_more boolean"
        candidates = map_tiles(
            tiles, "node", partial(_generate_candidates, method, partners), schema
        )
        return checkpoint_with_metrics(candidates, count("*"), count_if("has_more"))

    singletons = members.withColumns({"hub": col("node"), "lefts": lit(1)})
    checked_pairs = _distinct_pairs(find_candidates(singletons, None)[0])
    components = connected_components(_verify_pairs(checked_pairs, texts, method))
    members = members.filter("NOT is_left AND size > 2").select("key", "node")
    partners = _FIRST_PARTNERS
    while True:
        candidates, num_candidates, num_truncated = find_candidates(
            _with_comparison_sides(members, components), partners
        )
        if num_candidates:
            pairs = _distinct_pairs(candidates)
            edges = _verify_pairs(
                pairs.join(checked_pairs, pairs.columns, "left_anti"), texts, method
            )
            components = connected_components(components.union(edges))
            checked_pairs = checked_pairs.union(pairs)
        if not num_truncated:
            return components
        pending_buckets = Lookup.of(
            candidates.filter("has_more").select("key").distinct()
        )
        members = pending_buckets.join(members, ["key"], "left_semi")
        partners *= _PARTNER_GROWTH


def _get_candidate_texts(
    documents: DataFrame, nodes: DataFrame, members: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the ``text``, band ``keys``, shingle count and bitmap of nodes that share a bucket."""
    candidates = nodes.join(members, "node", "left_semi")
    candidate_lookup = Lookup.of(candidates.select("digest", "node"))
    texts = documents.select(sanitized_text().alias("text")).withColumn(
        "digest", fingerprint("text")
    )
    candidate_texts = (
        candidate_lookup.join(texts, ["digest"])
        .groupBy("node")
        .agg(F.first("text").alias("text"))
    )
    candidate_texts = candidate_texts.join(nodes.select("node", "keys"), "node")
    sketch_udf = sliced_udf(
        partial(_build_bitmaps, method), "length long, bitmap binary"
    )
    return stage_to_parquet(
        with_fields(candidate_texts, sketch_udf("text"), ["length", "bitmap"]),
        "minhash-candidates",
    )


def _with_comparison_sides(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's class, and set ``is_left`` for those outside the bucket's largest class."""
    clustered = checkpointed(
        members.join(components, "node", "left").withColumn(
            "hub", coalesce("hub", "node")
        )
    )
    largest_classes = Lookup.of(
        clustered.groupBy("key", "hub")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "hub"))["hub"].alias("largest"),
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("lefts"),
        )
        .filter(col("lefts") > 0)
    )
    is_outside_largest = col("hub") != col("largest")
    return (
        largest_classes.join(clustered, ["key"])
        .withColumn("is_left", is_outside_largest)
        .drop("largest")
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    pair_cols = least("node", "partner").alias("first"), greatest(
        "node", "partner"
    ).alias("second")
    return candidates.select(*pair_cols).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    A bucket leader is ``first`` in all of its pairs. Its text is joined last to avoid shuffling it
    once per pair, and no later operation prevents AQE from splitting that skewed join.
    """

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                to_ragged_bytes(batch["first_text"])[1], SLICE_BYTES
            ):
                shingles_by_side = (
                    method.shingles(batch[name][row_slice])
                    for name in ("first_text", "second_text")
                )
                sequences = (
                    np.split(shingles, offsets[1:-1])
                    for shingles, offsets in shingles_by_side
                )
                is_similar = list(map(method.are_similar, *sequences))
                yield batch[row_slice].select(["first", "second"]).filter(is_similar)

    for side in ("second", "first"):
        pairs = pairs.join(
            texts.select("node", "text").toDF(side, f"{side}_text"), side
        )
    return pairs.mapInArrow(filter_similar_pairs, "first long, second long")


def _hash_shingle_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence number so that repeats get distinct hashes."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrences = ranks_in_runs(sorted_shingles).view(np.uint64)
    occurrence_hashes = np.empty_like(shingles)
    order = np.argsort(shingles, kind="stable")
    occurrence_hashes[order] = np.where(
        occurrences, mix64(sorted_shingles + occurrences), sorted_shingles
    )
    return occurrence_hashes


def _build_bitmaps(method: OrderMinHash, texts: pa.Array) -> pa.StructArray:
    """Build an XOR bitmap per text, in which each labelled shingle flips one bit.

    The number of 64-bit words is a power of two. The Hamming distance between two bitmaps is a
    lower bound on the number of shingles found in only one of the texts. The bound still holds when
    adjacent words are XOR-folded to compare bitmaps of different sizes.
    """
    shingles, offsets = method.shingles(texts)
    occurrence_hashes = np.concatenate(
        list(map(_hash_shingle_occurrences, np.split(shingles, offsets[1:-1])))
    )
    lengths = np.diff(offsets)
    sizes = 1 << np.ceil(np.log2(lengths * _BITMAP_BITS_PER_SHINGLE / 64)).clip(
        0
    ).astype(np.int64)
    starts = lengths_to_offsets(sizes)
    words = np.zeros(starts[-1], np.uint64)
    word_indices = np.repeat(starts[:-1], lengths) + scale_hashes(
        occurrence_hashes, np.repeat(sizes, lengths)
    )
    np.bitwise_xor.at(
        words, word_indices, np.uint64(1) << (occurrence_hashes & np.uint64(63))
    )
    return to_struct_array(length=lengths, bitmap=to_binary_array(words, starts))


def _generate_candidates(
    method: OrderMinHash, partners: int | None, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each left member's closest candidates from other classes.

    Pairs are pruned by length and bitmap filters, which have no false negatives. If ``partners`` is
    set, it caps the candidates per member, and a pair is considered only in its first matching band.
    """
    band_keys = (
        from_list_array(batch["keys"])[0].reshape(batch.num_rows, -1)
        if partners
        else None
    )
    keys, nodes, component_ids, lengths = numbers(batch, "key", "node", "hub", "length")
    data, byte_offsets = to_ragged_bytes(batch["bitmap"])
    starts = byte_offsets[:-1] // 8
    sizes = np.diff(byte_offsets) // 8
    prefix_xor = np.bitwise_xor.accumulate(
        np.append(np.uint64(0), data.view(np.uint64))
    )

    def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        num_words = np.minimum(sizes[left], sizes[right])
        steps = concat_ranges(0, num_words + 1)
        offsets = lengths_to_offsets(num_words + 1)
        boundary_xor = np.zeros(len(steps), np.uint64)
        for rows in (left, right):
            fold_factor = np.repeat(sizes[rows] // num_words, num_words + 1)
            boundary_xor ^= prefix_xor[
                np.repeat(starts[rows], num_words + 1) + steps * fold_factor
            ]
        return row_sums(
            np.bitwise_count(boundary_xor ^ np.roll(boundary_xor, 1)) * (steps > 0),
            offsets,
        )

    for left, right in tile_pairs(batch, sizes + method.bands):
        if partners:
            is_first_match = (
                band_keys[left, np.argmax(band_keys[left] == band_keys[right], axis=1)]
                == keys[left]
            )
            left, right = left[is_first_match], right[is_first_match]
        max_edits = method.edit_limit(np.maximum(lengths[left], lengths[right]))
        length_diff = np.abs(lengths[left] - lengths[right])
        is_candidate = (component_ids[left] != component_ids[right]) & (
            length_diff <= max_edits
        )
        left, right = left[is_candidate], right[is_candidate]
        # A substitution accounts for two unshared shingles; an insertion or deletion, for one.
        slack = (2 * max_edits - length_diff)[is_candidate] - hamming_distances(
            left, right
        )
        order = np.flatnonzero(slack >= 0)
        order = order[np.lexsort((-slack[order], left[order]))]
        left, right = left[order], right[order]
        within_limit = ranks_in_runs(left) < (partners or len(left))
        columns = [
            keys[left],
            nodes[left],
            nodes[right],
            np.isin(left, left[~within_limit]),
        ]
        yield pa.record_batch(columns, ["key", "node", "partner", "has_more"]).filter(
            within_limit
        )
