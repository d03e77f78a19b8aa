"""Similarity search over daily ticker trends using locality-sensitive hashing (LSH).

Each ticker is a vector with +1, -1 or 0 per day. Random hyperplanes (Charikar, 2002) hash it to a
bit signature, and bands of those bits form bucket keys. Only vectors that share a bucket are
compared exactly, which avoids an all-pairs comparison.
"""

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from barflow.analytics.market import compute_daily_returns
from barflow.functions.trends import DOWNTREND, UPTREND
from barflow.operators.skew import lookup_join, salted_join
from barflow.session import checkpointed

# Probability that every band misses a pair exactly at the threshold. Lower for more similar pairs.
_FALSE_NEGATIVE_RATE = 0.005

_NUM_HYPERPLANES = 2048
_SKETCH_WORDS = 4
_SKETCH_BITS = 64 * _SKETCH_WORDS


def find_similar_pairs(
    bars: DataFrame, threshold: float = 0.8, min_moves: int = 60
) -> DataFrame:
    """Find ticker pairs whose trend vectors have a cosine similarity of at least ``threshold``.

    A few pairs may be missed, but there are no false positives and ``similarity`` is exact. Tickers
    with fewer than ``min_moves`` uptrend or downtrend days are excluded.
    """
    vectors = checkpointed(_build_trend_vectors(bars, min_moves))
    # Identical vectors would collide in every band, so deduplicate on the vector hash ("shape").
    unique_vectors = checkpointed(vectors.drop("ticker").dropDuplicates(["shape"]))
    matches = _verify_candidates(
        _find_candidate_pairs(unique_vectors, threshold), unique_vectors, threshold
    )
    duplicates = (
        vectors.groupBy("shape")
        .count()
        .filter(col("count") > 1)
        .select(col("shape").alias("shape_a"), col("shape").alias("shape_b"), lit(1.0))
    )

    pairs = checkpointed(matches.union(duplicates))
    for side in "ab":
        pairs = salted_join(
            pairs,
            _suffix_columns(vectors.select("shape", "ticker"), side),
            f"shape_{side}",
        )
    is_unique_pair = (col("shape_a") != col("shape_b")) | (
        col("ticker_a") < col("ticker_b")
    )
    return pairs.filter(is_unique_pair).select(
        least("ticker_a", "ticker_b").alias("ticker_a"),
        greatest("ticker_a", "ticker_b").alias("ticker_b"),
        "similarity",
    )


def choose_band_layout(vector_count: int, threshold: float) -> tuple[int, int]:
    """Return the number of LSH bands and the number of bits per band.

    Band width grows logarithmically with the vector count to keep random bucket collisions rare.
    The band count is then chosen to meet the target false negative rate at the threshold.
    """
    bits = math.ceil(math.log2(max(vector_count, 2))) + 2
    return (
        math.ceil(
            -math.log(_FALSE_NEGATIVE_RATE)
            / _bit_collision_probability(threshold) ** bits
        ),
        bits,
    )


def _bit_collision_probability(cosine: float) -> float:
    return 1 - math.acos(cosine) / math.pi


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _build_trend_vectors(bars: DataFrame, min_moves: int) -> DataFrame:
    """Collect each ticker's uptrend and downtrend days and hash both arrays into ``shape``.

    Array sizes are bounded by the number of calendar days.
    """

    def collect_days(label: str) -> Column:
        day = when(col("trend_label") == label, unix_date("day"))
        return sort_array(collect_list(day))

    return (
        compute_daily_returns(bars)
        .groupBy("ticker")
        .agg(collect_days(UPTREND).alias("ups"), collect_days(DOWNTREND).alias("downs"))
        .filter(size("ups") + size("downs") >= max(min_moves, 1))
        .withColumn("shape", xxhash64(to_json(struct("ups", "downs"))))
    )


def _find_candidate_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return vector pairs that share an LSH bucket, prefiltered by sketch Hamming distance."""
    words = [
        col("sketch")[index].alias(f"word{index}") for index in range(_SKETCH_WORDS)
    ]
    entries = checkpointed(
        _compute_lsh_hashes(vectors, *choose_band_layout(vectors.count(), threshold))
    ).select("shape", *words, explode("buckets").alias("bucket"))
    left, right = (
        _suffix_columns(entries, s).withColumnRenamed(f"bucket_{s}", "bucket")
        for s in "ab"
    )
    hamming_distance = reduce(
        add,
        (
            bit_count(col(f"word{index}_a").bitwiseXOR(col(f"word{index}_b")))
            for index in range(_SKETCH_WORDS)
        ),
    )
    collision_probability = _bit_collision_probability(threshold)
    expected_distance = _SKETCH_BITS * (1 - collision_probability)
    four_sigma = 4 * math.sqrt(expected_distance * collision_probability)
    return (
        salted_join(left, right, "bucket")
        .filter(col("shape_a") < col("shape_b"))
        .filter(hamming_distance <= expected_distance + four_sigma)
        .select("shape_a", "shape_b")
        .distinct()
    )


def _compute_lsh_hashes(
    vectors: DataFrame, band_count: int, band_bits: int
) -> DataFrame:
    """Compute each vector's ``sketch`` (its leading signature bits) and its bucket in each band."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        bands = [
            rng.choice(_NUM_HYPERPLANES, band_bits, replace=False)
            for _ in range(band_count)
        ]
        bit_weights = 1 << np.arange(band_bits)
        for batch in batches:
            bits = _compute_projection_signs(batch)
            sketch = np.packbits(bits[:, :_SKETCH_BITS], axis=1).view(np.int64)
            buckets = np.column_stack([bits[:, band] @ bit_weights for band in bands])
            buckets += np.arange(band_count) << band_bits
            yield pa.record_batch(
                {
                    "shape": batch["shape"],
                    "sketch": list(sketch),
                    "buckets": list(buckets),
                }
            )

    return vectors.mapInArrow(
        hash_batches, "shape long, sketch array<long>, buckets array<long>"
    )


def _compute_projection_signs(batch: pa.RecordBatch) -> np.ndarray:
    """Return whether each vector lies on the positive side of each random hyperplane.

    Each day's hyperplane coefficients are seeded by that day alone, so they match across batches.
    """
    days_by_sign = {1: batch["ups"], -1: batch["downs"]}
    days = np.unique(
        np.concatenate([day_lists.flatten() for day_lists in days_by_sign.values()])
    )
    vectors = np.zeros((len(batch), len(days)), np.float32)
    for sign, day_lists in days_by_sign.items():
        vectors[
            day_lists.value_parent_indices(), np.searchsorted(days, day_lists.flatten())
        ] = sign
    hyperplanes = [
        np.random.default_rng(day).standard_normal(_NUM_HYPERPLANES, np.float32)
        for day in days.astype(np.uint32)
    ]
    return vectors @ np.array(hyperplanes) > 0


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Keep pairs whose exact cosine similarity, rounded to six decimals, meets the threshold."""
    pairs = checkpointed(candidates)
    for side in "ab":
        pairs = lookup_join(pairs, _suffix_columns(vectors, side), [f"shape_{side}"])

    def count_overlap(left_col: str, right_col: str) -> Column:
        return size(array_intersect(f"{left_col}_a", f"{right_col}_b"))

    def count_moves(side: str) -> Column:
        return (size(f"ups_{side}") + size(f"downs_{side}")).cast("double")

    same_direction = count_overlap("ups", "ups") + count_overlap("downs", "downs")
    opposite_direction = count_overlap("ups", "downs") + count_overlap("downs", "ups")
    similarity = (same_direction - opposite_direction) / sqrt(
        count_moves("a") * count_moves("b")
    )
    scored = pairs.select("shape_a", "shape_b", similarity.alias("similarity"))
    return scored.filter(F.round("similarity", 6) >= threshold)
