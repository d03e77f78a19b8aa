"""Approximate cosine nearest neighbour search: an inverted file (IVF) index with adaptive pruning.

Vectors are L2-normalized, randomly rotated, and stored in blocks of dimensions. After the rotation,
the distance over the first d of D dimensions estimates the full distance. After each block, a
hypothesis test prunes the candidates that are very unlikely to beat the query's current k-th
nearest neighbour (Gao and Long, "ADSampling", 2023). The remaining candidates are scored on the
original vectors.

Only the index layout (centroids and rotation) is broadcast. Queries are shuffled to their inverted
lists, so there can be any number of them. Large lists are split into segments that are scanned by
different tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from barflow.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    ranks_in_runs,
)
from barflow.llm.tasks import (
    numbers,
    to_struct_array,
    cogroup_lookup,
    sliced_udf,
    with_fields,
)
from barflow.llm.vectors import (
    paired_dot_products,
    sample_by_hash,
    normalize_vectors,
    get_valid_vectors,
    infer_dimension,
)
from barflow.operators.ranking import get_top_n_per_group
from barflow.operators.skew import Lookup
from barflow.session import (
    checkpointed,
    checkpoint_with_metrics,
    sized_for,
    stage_to_parquet,
)

_SAMPLE_ROWS_PER_LIST, _CLUSTERING_PASSES = 16, 8
_VALUES_PER_SLICE = 65_536
_QUERIES_PER_TILE, _ROWS_PER_TILE = 512, 512
# Tolerance for float32 error, so that rounding alone never prunes a candidate.
_SCORE_TOLERANCE = 1e-4
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


class _IndexLayout(NamedTuple):
    """The rotation matrix, each inverted list's centroid, and the number of dimensions per block."""

    rotation: np.ndarray
    centroids: np.ndarray
    block_dimensions: int

    @property
    def block_names(self) -> list[str]:
        return [
            f"block_{n}"
            for n in range(ceil(len(self.rotation) / self.block_dimensions))
        ]

    def blocks(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        boundaries = range(
            self.block_dimensions, len(self.rotation), self.block_dimensions
        )
        return [
            np.ascontiguousarray(b, np.float32)
            for b in np.hsplit(unit_vectors @ self.rotation, boundaries)
        ]

    def lists_by_nearness(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(unit_vectors @ self.centroids.T), axis=1, kind="stable")


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of a table's valid vectors, by list and segment, staged in shared storage."""

    rows: DataFrame
    layout: Broadcast
    segments_per_list: np.ndarray
    max_k: int

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        max_k: int = 100,
        sample_size: int = 32_768,
        block_dimensions: int = 16,
        segment_rows: int = 8192,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index all vectors that ``get_valid_vectors`` accepts. Other columns are ignored.

        About sqrt(row count) inverted lists are fitted by spherical k-means on at most
        ``sample_size`` vectors. Searches can request up to ``max_k`` neighbours. Ties are broken by
        lowest id, so only the first ``max_k`` + 1 copies of a duplicate vector can appear in a
        result. Further copies are indexed but skipped during scans.
        """
        dimension = max(infer_dimension(embeddings_df), 1)
        vectors_df, num_vectors = checkpoint_with_metrics(
            get_valid_vectors(embeddings_df, dimension), count("*")
        )
        sample = sample_by_hash(vectors_df, "vec_id", sample_size, seed)
        unit_vectors = (
            normalize_vectors(sample["vector"])
            if sample.num_rows
            else np.eye(dimension)
        )
        num_lists = max(
            min(ceil(sqrt(num_vectors)), len(unit_vectors) // _SAMPLE_ROWS_PER_LIST), 1
        )
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimension, dimension))
        ).Q
        local_layout = _IndexLayout(
            rotation, _fit_centroids(unit_vectors, num_lists), block_dimensions
        )
        layout = embeddings_df.sparkSession.sparkContext.broadcast(local_layout)

        schema = ", ".join(
            ["list long", *(f"{name} binary" for name in local_layout.block_names)]
        )
        entry = sliced_udf(
            partial(_build_index_entries, layout), schema, _VALUES_PER_SLICE
        )("vector")
        ranked_df = get_top_n_per_group(
            vectors_df, ["vector"], ["vec_id"], max_k + 2, "copy"
        )
        duplicate_cutoffs_df = ranked_df.filter(col("copy") == max_k + 2).select(
            "vector", "vec_id"
        )
        index_df = stage_to_parquet(
            Lookup.of(duplicate_cutoffs_df.toDF("vector", "first_outranked"))
            .join(
                with_fields(vectors_df, entry, ["list", *local_layout.block_names]),
                ["vector"],
                "left",
            )
            .withColumn("can_win", expr("(vec_id >= first_outranked) IS NOT TRUE"))
            .drop("first_outranked"),
            "vector-index",
        )
        segment_counts = np.zeros(len(local_layout.centroids), np.int64)
        for list_id, list_size in (
            index_df.filter("can_win").groupBy("list").count().collect()
        ):
            segment_counts[list_id] = ceil(list_size / segment_rows)
        first_segment, num_segments = (
            lit(values)[col("list")]
            for values in (lengths_to_offsets(segment_counts), segment_counts)
        )
        segment = when(
            col("can_win"), first_segment + pmod(xxhash64("vec_id"), num_segments)
        )
        return cls(
            index_df.withColumn("segment", segment), layout, segment_counts, max_k
        )

    def search(
        self, queries_df: DataFrame, k: int, probes: int, significance: float = 2.1
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours within its ``probes`` nearest lists.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine similarity as ``score``.
        Self-matches are excluded and ties are broken by lowest ``vec_id``. Queries rejected by
        ``get_valid_vectors`` produce no rows, and an empty index gives an empty result. A higher
        ``significance`` prunes candidates less aggressively.
        """
        if not 1 <= k <= self.max_k:
            raise ValueError(f"This index finds 1 to {self.max_k} neighbours")
        valid_queries_df = self._queries(queries_df)
        candidates_df = self.rows.filter("can_win").withColumnRenamed(
            "vector", "stored"
        )
        build_scanner = partial(_SegmentScanner, self.layout, k, significance)

        def scan_lists(requests_df: DataFrame, nearness: slice) -> DataFrame:
            select_segments = partial(
                _segments_to_probe, self.layout, self.segments_per_list, nearness
            )
            segments = sliced_udf(select_segments, "array<long>", _VALUES_PER_SLICE)(
                "vector"
            )
            routed_df = requests_df.withColumn("segment", explode(segments))
            return cogroup_lookup(
                candidates_df, routed_df, "segment", build_scanner, _MATCHES_SCHEMA
            )

        # Scan the nearest list first, so its k-th score can prune the other lists early.
        initial_matches_df = checkpointed(
            _best(
                scan_lists(valid_queries_df.withColumn("bar", lit(-1.0)), slice(1)), k
            )
        )
        thresholds_df = initial_matches_df.filter(col("rank") == k).select(
            "query_id", col("score").alias("bar")
        )
        remaining_matches_df = scan_lists(
            valid_queries_df.join(thresholds_df, "query_id", "left").fillna(
                {"bar": -1.0}
            ),
            slice(1, probes),
        )
        return _best(initial_matches_df.drop("rank").union(remaining_matches_df), k)

    def exact_search(self, queries: pa.Table, k: int) -> DataFrame:
        """Compute the ground truth for ``search`` by brute force, for a sample of valid vectors."""
        spark = self.rows.sparkSession
        if not queries.num_rows:
            return _best(spark.createDataFrame([], _MATCHES_SCHEMA), k)
        broadcast_queries = spark.sparkContext.broadcast(
            (queries[0].to_numpy(), normalize_vectors(queries["vector"]))
        )
        search_partition = partial(_brute_force_search, broadcast_queries, k)
        return _best(
            self.rows.select("vec_id", "vector").mapInArrow(
                search_partition, _MATCHES_SCHEMA
            ),
            k,
        )

    def probes_for(self, k: int, target_recall: float, sample_size: int = 512) -> int:
        """Estimate how many lists to probe for ``target_recall``, from a sample of indexed vectors.

        The result is large enough to cover ``k`` other vectors even if the smallest lists are probed.
        """
        sample = sample_by_hash(
            self.rows.select("vec_id", "vector"), "vec_id", sample_size, seed=1
        )
        ground_truth_df = broadcast(self.exact_search(sample, k))
        query_ids, list_ids = numbers(
            self.rows.join(ground_truth_df, "vec_id")
            .select("query_id", "list")
            .toArrow(),
            "query_id",
            "list",
        )
        if not len(query_ids):
            return k + 1
        sample = sample.sort_by("vec_id")
        list_ranks = np.argsort(
            self.layout.value.lists_by_nearness(normalize_vectors(sample["vector"])),
            axis=1,
        )
        required_probes = (
            list_ranks[
                np.searchsorted(sample["vec_id"].to_numpy(), query_ids), list_ids
            ]
            + 1
        )
        min_probes = k + 1 + np.count_nonzero(self.segments_per_list == 0)
        return int(
            max(
                np.quantile(required_probes, target_recall, method="higher"), min_probes
            )
        )

    def recall_of(
        self,
        matches_df: DataFrame,
        queries_df: DataFrame,
        k: int,
        sample_size: int = 512,
    ) -> float:
        """Measure recall@k of ``matches_df`` against exact search on a sample of ``queries_df``."""
        ground_truth_df = self.exact_search(
            sample_by_hash(self._queries(queries_df), "query_id", sample_size, 2), k
        )
        hits_df = matches_df.select("query_id", "vec_id", lit(1).alias("hit"))
        joined_df = ground_truth_df.join(hits_df, ["query_id", "vec_id"], "left")
        return joined_df.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]

    def _queries(self, queries_df: DataFrame) -> DataFrame:
        valid_df = get_valid_vectors(queries_df, len(self.layout.value.rotation))
        return valid_df.withColumnRenamed("vec_id", "query_id")


def find_nearest_neighbours(
    embeddings_df: DataFrame, queries_df: DataFrame, k: int, min_recall: float = 0.9
) -> DataFrame:
    """Index ``embeddings_df`` and return ``VectorIndex.search`` results with ``audited_recall``.

    The number of probed lists is calibrated to a third of the miss rate that ``min_recall`` allows.
    It is doubled until recall, measured by brute force on a sample of the queries, reaches
    ``min_recall`` or every list is probed.
    """
    with sized_for(
        embeddings_df.sparkSession, embeddings_df.count() + queries_df.count()
    ):
        index = VectorIndex.build(embeddings_df, max_k=k)
        probes = index.probes_for(k, 1 - (1 - min_recall) / 3)
        while True:
            matches_df = checkpointed(index.search(queries_df, k, probes))
            recall = index.recall_of(matches_df, queries_df, k)
            if recall >= min_recall or probes >= len(index.segments_per_list):
                return matches_df.withColumn("audited_recall", lit(recall))
            probes *= 2


class _TopKMatches:
    """Tracks each query's running top-k matches and its score threshold (``bars``) for new ones."""

    def __init__(
        self, query_ids: np.ndarray, unit_vectors: np.ndarray, bars: np.ndarray, k: int
    ):
        self.query_ids = query_ids
        self.units = unit_vectors
        self.bars = bars.copy()
        self.k = k
        self._best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def offer(
        self,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        vec_ids: np.ndarray,
        unit_vectors: np.ndarray,
    ) -> None:
        is_not_self = self.query_ids[query_idx] != vec_ids[row_idx]
        query_idx, row_idx = query_idx[is_not_self], row_idx[is_not_self]
        candidates = (
            query_idx,
            vec_ids[row_idx],
            paired_dot_products(self.units, query_idx, unit_vectors, row_idx),
        )
        query_idx, match_ids, scores = map(np.concatenate, zip(self._best, candidates))
        order = np.lexsort((match_ids, -scores, query_idx))
        ranks = ranks_in_runs(query_idx[order])
        kth = order[ranks == self.k - 1]
        self.bars[query_idx[kth]] = np.maximum(self.bars[query_idx[kth]], scores[kth])
        self._best = tuple(
            column[order[ranks < self.k]] for column in (query_idx, match_ids, scores)
        )

    def matches(self) -> pa.RecordBatch:
        query_idx, match_ids, scores = self._best
        return pa.record_batch(
            {
                "query_id": self.query_ids[query_idx],
                "vec_id": match_ids,
                "score": scores,
            }
        )


class _SegmentScanner:
    """Scans the vectors of one segment for each query's top-k matches."""

    def __init__(
        self, layout: Broadcast, k: int, significance: float, held: pa.RecordBatch
    ):
        self._layout = layout.value
        self._k = k
        self._significance = significance
        self._ids = held["vec_id"].to_numpy()
        self._units = normalize_vectors(held["stored"])
        self._blocks = [
            to_ragged_bytes(held[name])[0].view(np.float32).reshape(held.num_rows, -1)
            for name in self._layout.block_names
        ]

    def __call__(self, requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for tile_start in range(0, requests.num_rows, _QUERIES_PER_TILE):
            tile = requests.slice(tile_start, _QUERIES_PER_TILE)
            query_ids, thresholds = numbers(tile, "query_id", "bar")
            top_k = _TopKMatches(
                query_ids, normalize_vectors(tile["vector"]), thresholds, self._k
            )
            query_blocks, start = self._layout.blocks(top_k.units), 0
            while start < len(self._ids):
                # Start with small row ranges so that queries without a threshold get one quickly.
                end = start + min(max(start, 16 * self._k), _ROWS_PER_TILE)
                blocks = [block[start:end] for block in self._blocks]
                query_idx, row_idx = prune_candidates(
                    query_blocks, blocks, top_k.bars, self._significance
                )
                top_k.offer(query_idx, start + row_idx, self._ids, self._units)
                start = end
            yield top_k.matches()


def prune_candidates(
    query_blocks: list[np.ndarray],
    blocks: list[np.ndarray],
    bars: np.ndarray,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices of the pairs whose cosine may reach the threshold in ``bars``.

    After d of D dimensions, a pair is pruned if its partial distance times sqrt(D / d) exceeds the
    query's threshold distance by more than a factor of 1 + significance / sqrt(d).
    """
    cumulative_dims = np.cumsum([block.shape[1] for block in blocks])
    scales = np.minimum(
        cumulative_dims
        / cumulative_dims[-1]
        * (1 + significance / np.sqrt(cumulative_dims)) ** 2,
        1,
    )
    max_sq_distances = 2 - 2 * bars
    for block_idx, (query_block, block, scale) in enumerate(
        zip(query_blocks, blocks, scales)
    ):
        query_sq_norms = np.square(query_block).sum(axis=1)
        row_sq_norms = np.square(block).sum(axis=1)
        cutoffs = scale * max_sq_distances + _SCORE_TOLERANCE
        if block_idx == 0:
            sq_distances = (
                query_sq_norms[:, None] + row_sq_norms - 2 * query_block @ block.T
            )
            query_idx, row_idx = np.nonzero(sq_distances <= cutoffs[:, None])
            sq_distances = sq_distances[query_idx, row_idx]
        else:
            sq_distances += query_sq_norms[query_idx] + row_sq_norms[row_idx]
            sq_distances -= 2 * paired_dot_products(
                query_block, query_idx, block, row_idx
            )
            keep_mask = sq_distances <= cutoffs[query_idx]
            query_idx = query_idx[keep_mask]
            row_idx = row_idx[keep_mask]
            sq_distances = sq_distances[keep_mask]
    return query_idx, row_idx


def _best(matches_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = matches_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k)


def _fit_centroids(unit_vectors: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means, initialized from the first rows. Empty clusters are dropped."""
    centroids = np.unique(unit_vectors[:num_lists], axis=0)
    for _ in range(_CLUSTERING_PASSES):
        sums = np.zeros_like(centroids)
        for batch in np.array_split(unit_vectors, ceil(len(unit_vectors) / 1024)):
            np.add.at(sums, np.argmax(batch @ centroids.T, axis=1), batch)
        norms = np.linalg.norm(sums, axis=1)
        if norms.any():
            centroids = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def _build_index_entries(layout: Broadcast, vectors: pa.Array) -> pa.StructArray:
    unit_vectors = normalize_vectors(vectors)
    row_offsets = np.arange(len(vectors) + 1)
    blocks = (
        to_binary_array(b.ravel(), row_offsets * b.shape[1])
        for b in layout.value.blocks(unit_vectors)
    )
    list_ids = np.argmax(unit_vectors @ layout.value.centroids.T, axis=1)
    return to_struct_array(list=list_ids, **dict(zip(layout.value.block_names, blocks)))


def _segments_to_probe(
    layout: Broadcast, segments_per_list: np.ndarray, nearness: slice, vectors: pa.Array
) -> pa.ListArray:
    list_ids = layout.value.lists_by_nearness(normalize_vectors(vectors))[:, nearness]
    starts = lengths_to_offsets(segments_per_list)[list_ids]
    counts = segments_per_list[list_ids]
    return to_list_array(
        concat_ranges(starts.ravel(), counts.ravel()),
        lengths_to_offsets(counts.sum(axis=1)),
    )


def _brute_force_search(
    asked: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_ids, query_vectors = asked.value
    top_k = _TopKMatches(query_ids, query_vectors, np.full(len(query_vectors), -1.0), k)
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_TILE):
            tile = batch.slice(start, _ROWS_PER_TILE)
            unit_vectors = normalize_vectors(tile["vector"])
            similarities = query_vectors @ unit_vectors.T
            # Keep k + 1 candidates, since one may be a self-match.
            cutoff_idx = max(len(unit_vectors) - k - 1, 0)
            thresholds = np.maximum(
                top_k.bars,
                np.partition(similarities, cutoff_idx, axis=1)[:, cutoff_idx],
            )
            query_idx, row_idx = np.nonzero(
                similarities >= thresholds[:, None] - _SCORE_TOLERANCE
            )
            top_k.offer(query_idx, row_idx, tile["vec_id"].to_numpy(), unit_vectors)
    yield top_k.matches()
