"""Embedding validation and double-precision cosine similarity helpers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    exists,
    lit,
    size,
    struct,
    xxhash64,
)

_PAIRS_PER_BLOCK = 2048


def vector_id() -> Column:
    """Return the ``vec_id`` column cast to a 64-bit integer."""
    return col("vec_id").cast("long").alias("vec_id")


def infer_dimension(embeddings: DataFrame) -> int:
    """Return the most common dimension of the valid vectors (largest on ties), or 0 if none."""
    dimension_counts = (
        embeddings.filter(_is_comparable())
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    return (
        dimension_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0
    )


def get_valid_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Filter out invalid embeddings and deduplicate to one ``vector`` per ``vec_id``.

    A row is dropped if its id is null, or if its vector is null, all zeros, of the wrong dimension,
    or contains a null or non-finite component. For duplicate ids, the maximum valid vector is kept.
    """
    valid_df = embeddings.filter(_is_comparable() & (size("embedding") == dimension))
    return valid_df.groupBy(vector_id()).agg(F.max("embedding").alias("vector"))


def sample_by_hash(df: DataFrame, key: str, sample_size: int, seed: int) -> pa.Table:
    """Collect up to ``sample_size`` rows, selected by a seeded hash of ``key``."""
    return df.orderBy(xxhash64(key, lit(seed))).limit(sample_size).toArrow()


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize valid vectors and return them as the rows of a float64 matrix."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def paired_dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute dot products of row pairs. Equal pairs give bit-identical results at any position."""
    products = np.empty(len(left_indices), left.dtype)
    for start in range(0, len(products), _PAIRS_PER_BLOCK):
        block = slice(start, start + _PAIRS_PER_BLOCK)
        terms = left.take(left_indices[block], axis=0) * right.take(
            right_indices[block], axis=0
        )
        products[block] = terms.sum(axis=1)
    return products


def _is_comparable() -> Column:
    # Spark sorts NaN above infinity, so checking the maximum component catches both.
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    has_nulls = exists("embedding", lambda component: component.isNull())
    is_zero = (min_value == 0) & (max_value == 0)
    return col("vec_id").isNotNull() & is_finite & ~is_zero & ~has_nulls
