"""Corpus-wide removal of exact and near-duplicate lines.

Near duplicates are found by a partition-based edit distance join (Li et al., "Pass-Join", 2011). A
line is split into ``max_edits + 1`` segments, so any line within that distance contains one of the
segments unchanged, close to its original position. Segments are indexed by line length and segment
number, each line probes the indexes of compatible lengths with the few substrings that could match,
and the candidates are verified by banded bit-parallel edit distance. The join is exact.

Candidates are generated from hashes, so only the text of candidate lines is shuffled. When a bucket
is skewed because many lines share a segment, as templated lines do, that segment is removed and the
join is repeated on the remaining text.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    array_size,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from barflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    bounded_slices,
    to_ragged_bytes,
    coalesce_arrays,
    mix64,
    lengths_to_offsets,
    run_offsets,
    scale_hashes,
)
from barflow.llm.buckets import TILE_ROWS, map_tiles, tile_pairs, tiled
from barflow.llm.edit_distance import within_edit_distance
from barflow.llm.tasks import (
    fingerprint,
    numbers,
    release_memory,
    unique_column_name,
    sanitized_text,
)
from barflow.operators.skew import Lookup
from barflow.session import checkpointed, sized_for, stage_to_parquet

_SPACES = " \t\r\x0b\x0c"
_SLICE_BYTES = 256 * 1024
_ENTRIES_PER_TASK = 1_000_000
_ENTRIES_PER_FLUSH = 500_000
# Once a bucket exceeds this many tiles, splitting its lines again is cheaper than comparing them.
_CROWD_TILES = 4
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))

# An index entry is two 64-bit integers: a key, whose lowest bit is set for a segment and clear for
# a probe, and the high half of the line's fingerprint.
_SEGMENT_BIT = np.uint64(1)


def deduplicate_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    count_names: tuple[str, str] = ("exact_repeats", "near_repeats"),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Remove the lines of each ``text`` that duplicate an earlier line in any document.

    Texts are split on line feeds, and lines are compared with ASCII whitespace trimmed. A line is
    removed if it equals an earlier one, or if both have at least ``min_chars`` characters and are
    within edit distance ``max_edits``, even if the earlier line is itself removed. Lines are
    ordered by ``doc_id`` (nulls last), text hash, then line number. Two added columns count each
    document's exact and near duplicates; a line that is both counts as exact.

    Blank lines are always kept, so null and empty texts are unchanged. Lines and texts are never
    truncated. Rows with the same id and text are treated as one document and get the same result.
    Every row is returned, and empty input gives empty output. Other columns pass through unchanged
    unless a count column has the same name.

    ``documents`` is scanned several times, and again on task retry, so pass a materialized table.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    lines = _explode_lines(documents)
    long_lines = lines.filter(F.length("line") >= min_chars)
    key_col, removed_col, near_col = (
        unique_column_name(documents, name) for name in ("key", "removed", "nearly")
    )
    with sized_for(documents.sparkSession, documents.count()):
        occurrences = stage_to_parquet(lines.drop("line"), "line-occurrences")
        near_duplicates = _find_near_duplicate_lines(
            long_lines, occurrences.count(), max_edits, min_chars, tile_rows
        )
        removals = Lookup.of(
            _find_lines_to_remove(occurrences, near_duplicates).toDF(
                key_col, removed_col, near_col
            )
        )

    joined = removals.join(
        documents.withColumn(key_col, _document_key()), [key_col], "left"
    )
    n_removed = array_size(removed_col)
    n_near = array_size(near_col)
    output_columns = {
        "text": when(n_removed > 0, _remove_lines(col(removed_col))).otherwise(
            col("text")
        ),
        count_names[0]: zeroifnull(n_removed - n_near).cast("long"),
        count_names[1]: zeroifnull(n_near).cast("long"),
    }
    return joined.withColumns(output_columns).drop(key_col, removed_col, near_col)


def probe_shifts(max_edits: int) -> list[tuple[int, int, int]]:
    """Return each (length difference, segment, shift) to probe for equal-length or shorter lines.

    If two lines match, some unchanged segment has no more edits before it than segments before it,
    and likewise after it. Both conditions bound how far that segment can have shifted.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _document_key() -> Column:
    id_nulls_last = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return struct(id_nulls_last.alias("id"), xxhash64("text").alias("text_hash"))


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its fingerprint halves and position (``place``)."""
    return (
        documents.select(_document_key().alias("document"), "text")
        .select(
            "document",
            posexplode(split(sanitized_text(), "\n")).alias("number", "line"),
        )
        .select(
            btrim("line", lit(_SPACES)).alias("line"),
            struct("document", "number").alias("place"),
        )
        .filter(col("line") != "")
        .withColumn("fingerprint", fingerprint("line"))
        .select("fingerprint.*", "place", "line")
    )


def _find_near_duplicate_lines(
    lines: DataFrame, line_count: int, max_edits: int, min_chars: int, tile_rows: int
) -> DataFrame:
    """Return the fingerprints of distinct lines whose first occurrence has an earlier near match."""
    num_tasks = ceil(
        max(line_count, 1) * len(probe_shifts(max_edits)) / _ENTRIES_PER_TASK
    )
    hits = checkpointed(
        lines.select("high", "line")
        .mapInArrow(
            partial(_partition_index_entries, max_edits, min_chars, num_tasks),
            "task int, is_hit boolean, entries binary",
        )
        .repartitionById(num_tasks, "task")
        .mapInArrow(_find_bucket_hits, "key long, high long, is_left boolean")
        .groupBy("key", "high")
        .agg(bool_or("is_left").alias("is_left"))
    )
    candidate_lines = checkpointed(
        Lookup.of(hits.select("high").distinct())
        .join(lines, ["high"], "left_semi")
        .groupBy("high", "low")
        .agg(F.min("place").alias("place"), any_value("line").alias("line"))
    )
    tiles = tiled(
        _split_skewed_buckets(
            hits, candidate_lines, max_edits, _CROWD_TILES * tile_rows
        ),
        "high",
        tile_rows,
    )
    verify = partial(_verify_duplicate_lines, max_edits)
    return map_tiles(
        tiles.join(candidate_lines, "high"), "place", verify, "high long, low long"
    )


def _split_skewed_buckets(
    hits: DataFrame, candidate_lines: DataFrame, max_edits: int, max_bucket_rows: int
) -> DataFrame:
    """Split each skewed bucket into smaller ones so that every matching pair still shares a bucket.

    Two lines that match around a shared segment also match without it. The remainder of each line
    (``rest``) is therefore indexed and probed like a line, under keys derived from the bucket key,
    until no skewed bucket is left or its remainders are too short to split.
    """

    def find_skewed_keys(entries: DataFrame) -> Lookup:
        bucket_sizes = entries.filter("is_left").groupBy("key").count()
        return Lookup.of(
            bucket_sizes.filter(col("count") > max_bucket_rows).drop("count")
        )

    if not (skewed_keys := find_skewed_keys(hits)).size_bytes:
        return hits
    finalized = skewed_keys.join(hits, ["key"], "left_anti")
    full_lines = candidate_lines.select(
        "high", col("line").alias("rest"), lit(0).cast("long").alias("scope")
    )
    entries = skewed_keys.join(hits, ["key"]).join(full_lines, "high")
    while (
        skewed_keys := find_skewed_keys(
            entries.filter(F.length("rest") >= 2 * max_edits + 2)
        )
    ).size_bytes:
        finalized = finalized.union(
            skewed_keys.join(entries, ["key"], "left_anti").select(hits.columns)
        )
        refined = skewed_keys.join(entries, ["key"]).mapInArrow(
            partial(_refine_entries, max_edits),
            "key long, high long, is_left boolean, rest string, scope long",
        )
        entries = checkpointed(refined.distinct())
    members = finalized.union(entries.select(hits.columns)).groupBy("key", "high")
    return checkpointed(members.agg(bool_or("is_left").alias("is_left")))


def _find_lines_to_remove(occurrences: DataFrame, near: DataFrame) -> DataFrame:
    """Return each affected document's line numbers to remove, and the near-duplicate subset."""
    duplicates = Lookup.of(
        occurrences.unionByName(near, allowMissingColumns=True)
        .groupBy("high", "low")
        .agg(
            F.min("place").alias("first"),
            bool_or(col("place").isNull()).alias("is_near"),
            count("*").alias("rows"),
        )
        .filter(col("rows") > 1)
        .drop("rows")
    )
    is_first = col("place") == col("first")
    line_number = col("place.number")
    return (
        duplicates.join(occurrences, ["high", "low"])
        .filter(col("is_near") | ~is_first)
        .groupBy("place.document")
        .agg(collect_set(line_number), collect_set(when(is_first, line_number)))
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # The outer transform binds the split result once; otherwise the text is re-split for each line.
    return transform(array(split(sanitized_text(), "\n")), join_remaining_lines)[0]


def _to_code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert lines to a ragged array of code points."""
    code_points = np.frombuffer(
        str(to_ragged_bytes(lines)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(lines).to_numpy())


def _hash_substrings(
    lines: pa.Array, scopes: np.ndarray, max_edits: int, min_chars: int
) -> tuple[np.ndarray, ...]:
    """Return the key, row, start and end of every segment and probe, using prefix-sum hashing."""
    code_points, offsets = _to_code_points(lines)
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        np.cumprod(np.full(len(code_points), GOLDEN_GAMMA)) * code_points,
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(np.full(len(code_points), _GOLDEN_INVERSE))
    results = []
    for length_diff, segment, shift in probe_shifts(max_edits):
        rows = np.flatnonzero(np.diff(offsets) - length_diff >= min_chars)
        length, line_start = np.diff(offsets)[rows] - length_diff, offsets[rows]
        start, end = (
            shift + length * boundary // (max_edits + 1)
            for boundary in (segment, segment + 1)
        )
        hashes = (
            prefix_sums[line_start + end] - prefix_sums[line_start + start]
        ) * inverse_powers[line_start + start]
        keys = mix64(hashes + mix64((length + scopes[rows]).view(np.uint64), segment))
        keys = (
            keys | _SEGMENT_BIT if length_diff == shift == 0 else keys & ~_SEGMENT_BIT
        )
        results.append((keys, rows, start, end))
    return tuple(map(np.concatenate, zip(*results)))


def _build_entries(batch: pa.RecordBatch, max_edits: int, min_chars: int) -> np.ndarray:
    line_hashes = batch["high"].to_numpy()
    keys, rows, *_ = _hash_substrings(
        batch["line"], np.zeros_like(line_hashes), max_edits, min_chars
    )
    return np.column_stack([keys, line_hashes.view(np.uint64)[rows]])


def _decode_bucket_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode each entry key into its bucket and a flag for whether the entry is a segment."""
    return keys.view(np.int64) >> 1, keys & _SEGMENT_BIT != 0


def _refine_entries(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove the substring matching the bucket key from each ``rest``, and index the remainder."""
    for input_batch in batches:
        for batch_slice in bounded_slices(
            to_ragged_bytes(input_batch["rest"])[1], _SLICE_BYTES
        ):
            batch = input_batch[batch_slice]
            parent_keys, high, is_left, scopes = numbers(
                batch, "key", "high", "is_left", "scope"
            )
            keys, rows, starts, ends = _hash_substrings(
                batch["rest"], scopes, max_edits, max_edits + 1
            )
            buckets, is_segment = _decode_bucket_keys(keys)
            is_hit, texts = buckets == parent_keys[rows], batch["rest"].to_pylist()
            rows, spans = rows[is_hit], zip(rows[is_hit], starts[is_hit], ends[is_hit])
            remainders = pa.array(
                [texts[row][:start] + texts[row][end:] for row, start, end in spans]
            )
            parent_keys = parent_keys[rows]
            high = high[rows]
            is_left = is_left[rows] & is_segment[is_hit]

            keys, rows, *_ = _hash_substrings(
                remainders, parent_keys, max_edits, max_edits + 1
            )
            buckets, is_segment = _decode_bucket_keys(keys)
            columns = [
                buckets,
                high[rows],
                is_left[rows] & is_segment,
                remainders.take(rows),
                parent_keys[rows],
            ]
            yield pa.record_batch(columns, ["key", "high", "is_left", "rest", "scope"])


def _by_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries whose key is shared by multiple lines, and one entry per distinct key."""
    entries = entries[np.argsort(entries[:, 0])]
    offsets = run_offsets(entries[:, 0] | _SEGMENT_BIT)
    line_hashes = entries[:, 1]
    is_shared = np.minimum.reduceat(line_hashes, offsets[:-1]) != np.maximum.reduceat(
        line_hashes, offsets[:-1]
    )
    # Keep the last entry per key: a line's segment sorts after its probe and serves as both.
    return entries[np.repeat(is_shared, np.diff(offsets))], entries[offsets[1:] - 1]


def _partition_index_entries(
    max_edits: int, min_chars: int, tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition index entries by key, deduplicating keys within each flush.

    Entries of different lines that share a key within a flush are already known hits. They are
    partitioned by line hash instead, so a hot key cannot skew a task.
    """
    entry_chunks = (
        _build_entries(batch[rows], max_edits, min_chars)
        for batch in batches
        for rows in bounded_slices(to_ragged_bytes(batch["line"])[1], _SLICE_BYTES)
    )
    for buffer in coalesce_arrays(entry_chunks, _ENTRIES_PER_FLUSH):
        hits, distinct = _by_key(buffer)
        for is_hit, entries in (
            (False, distinct),
            (True, hits[np.argsort(hits[:, 1])]),
        ):
            partition_ids = scale_hashes(entries[:, int(is_hit)], tasks).astype(
                np.int32
            )
            offsets = run_offsets(partition_ids)
            yield pa.record_batch(
                {
                    "task": partition_ids[offsets[:-1]],
                    "is_hit": np.full(len(offsets) - 1, is_hit),
                    "entries": to_binary_array(entries.ravel(), 2 * offsets),
                }
            )


def _find_bucket_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def unpack_entries(batch: pa.RecordBatch, mask: pa.Array) -> np.ndarray:
        return (
            to_ragged_bytes(batch["entries"].filter(mask))[0]
            .view(np.uint64)
            .reshape(-1, 2)
        )

    def to_record_batch(entries: np.ndarray) -> pa.RecordBatch:
        (buckets, is_segment), line_hashes = _decode_bucket_keys(
            entries[:, 0]
        ), entries[:, 1].view(np.int64)
        return pa.record_batch(
            {"key": buckets, "high": line_hashes, "is_left": is_segment}
        )

    pending = []
    for batch in batches:
        pending.append(unpack_entries(batch, pc.invert(batch["is_hit"])))
        yield to_record_batch(unpack_entries(batch, batch["is_hit"]))
    if pending:
        yield to_record_batch(_by_key(np.concatenate(pending))[0])
    pending.clear()
    release_memory()


def _verify_duplicate_lines(
    max_edits: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield fingerprints of lines matching an earlier line in their tile. One match is enough."""
    lines = batch["line"].to_pylist()
    is_duplicate = np.zeros(batch.num_rows, bool)
    slices = bounded_slices(to_ragged_bytes(batch["line"])[1], _SLICE_BYTES)
    parities = np.concatenate(
        [_bigram_parities(batch["line"][rows]) for rows in slices]
    )
    for left, right in tile_pairs(batch):
        earlier = np.minimum(left, right)
        later = np.maximum(left, right)
        is_candidate = (
            np.bitwise_count(parities[earlier] ^ parities[later]) <= 4 * max_edits
        )
        is_candidate &= (earlier < later) & ~is_duplicate[later]
        for first, second in zip(
            earlier[is_candidate].tolist(), later[is_candidate].tolist()
        ):
            if not is_duplicate[second]:
                is_duplicate[second] = within_edit_distance(
                    lines[first], lines[second], max_edits
                )
    yield batch.select(["high", "low"]).filter(is_duplicate)


def _bigram_parities(lines: pa.Array) -> np.ndarray:
    """Compute a 64-bit parity signature per line, in which each character bigram flips one bit.

    An edit removes at most two bigrams and adds at most two, so it changes at most four bits.
    """
    code_points, offsets = _to_code_points(lines)
    prev_code_points = np.roll(code_points, 1).astype(np.uint64)
    prev_code_points[offsets[:-1]] = 0
    bit_positions = (
        prev_code_points << np.uint64(21) | code_points
    ) * GOLDEN_GAMMA >> np.uint64(58)
    return np.bitwise_xor.reduceat(np.uint64(1) << bit_positions, offsets[:-1])
