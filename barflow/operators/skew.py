"""Key skew detection, and joins that avoid sending a hot key to a single task."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from barflow.session import checkpointed, checkpoint_with_metrics

TASK_ROWS_CONF_KEY = "spark.barflow.taskRows"
SORT_ROWS_CONF_KEY = "spark.barflow.sortRows"
BROADCAST_BYTES_CONF_KEY = "spark.barflow.broadcastBytes"

# A key is hot if it exceeds the average rows per task, clamped to these bounds. A key with over a
# fifth of the input would dominate its stage, so a smaller lower bound applies to it.
MIN_TASK_ROWS, MAX_TASK_ROWS = 50_000, 1_000_000
MIN_DOMINANT_ROWS, DOMINANT_SHARE = 5_000, 0.2
TASKS_PER_CORE = 4
SPLITS_PER_TASK = 4
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# The per-task row limit is at least 1 / MAX_SALT_BUCKETS of the input. This bounds the number of
# hot keys and segment boundaries, and therefore everything that is broadcast to handle skew.
MAX_SALT_BUCKETS = 100_000


def get_skew_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is considered hot."""
    avg_task_rows = total_rows // (
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    dominant_threshold = max(int(total_rows * DOMINANT_SHARE), MIN_DOMINANT_ROWS)
    default = min(max(avg_task_rows, MIN_TASK_ROWS), MAX_TASK_ROWS, dominant_threshold)
    threshold = int(spark.conf.get(TASK_ROWS_CONF_KEY, str(default)))
    return max(threshold, ceil(total_rows / MAX_SALT_BUCKETS), 1)


def estimate_sort_partitions(spark: SparkSession, total_rows: int) -> int | None:
    """Return the partition count needed to sort in bounded memory, or None if any count works.

    The count is rounded up to a multiple of the core count. Adaptive query execution (AQE) sizes
    partitions by compressed bytes, and a bar may compress to only a dozen bytes.
    """
    task_rows = int(spark.conf.get(SORT_ROWS_CONF_KEY, str(MAX_TASK_ROWS)))
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * ceil(total_rows / (cores * task_rows))
        if total_rows > task_rows
        else None
    )


class KeyLoad(NamedTuple):
    """Skew statistics: total row count, row count of the largest key, and per-task row limit."""

    total: int
    largest: int
    task_rows: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "KeyLoad":
        """Count rows per key, in one pre-aggregated pass over the key columns."""
        counts = df.groupBy(*keys).agg(count("*").alias("size"))
        total, largest = counts.agg(F.sum("size"), F.max("size")).first()
        return cls.of(df.sparkSession, total or 0, largest or 0)

    @classmethod
    def of(cls, spark: SparkSession, total: int, largest: int) -> "KeyLoad":
        """Build the statistics from precomputed row counts."""
        return cls(total, largest, get_skew_threshold(spark, total))

    @property
    def is_skewed(self) -> bool:
        """Whether any key is too large for one task."""
        return self.largest > self.task_rows

    @property
    def piece_rows(self) -> int:
        """Target rows per hot-key split. Splits are hash-partitioned, so several must fit one task."""
        return max(
            self.task_rows // SPLITS_PER_TASK, ceil(self.total / MAX_SALT_BUCKETS)
        )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row of numbers, strings, numeric arrays and structs."""

    def estimate_bytes(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return sum(
                (
                    estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                lit(16),
            )
        if isinstance(data_type, StringType):
            return 8 + zeroifnull(octet_length(value))
        if isinstance(data_type, ArrayType):
            return 8 + zeroifnull(8 * array_size(value))
        return lit(8)

    return sum(
        (estimate_bytes(col(field.name), field.dataType) for field in df.schema),
        lit(16),
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the broadcast threshold."""
    return Lookup.of_stored(df).is_small


class Lookup(NamedTuple):
    """A materialized lookup table with one row per key, and an upper bound on its size."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint ``df`` and estimate its size in the same pass."""
        return cls(
            *checkpoint_with_metrics(df, zeroifnull(F.sum(estimate_row_bytes(df))))
        )

    @classmethod
    def of_stored(cls, df: DataFrame) -> "Lookup":
        """Wrap an already stored or checkpointed DataFrame and estimate its size."""
        return cls(df, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size_bytes <= int(limit)

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` with this table, handling skewed join keys.

        A small table is broadcast. A large one is shuffled, except for its few hot-key entries,
        which are broadcast so the matching rows of ``df`` avoid the shuffle. ``how`` is inner,
        left, left_semi or left_anti.
        """
        keys, lookup = list(keys), self.rows
        if self.is_small:
            return df.join(broadcast(lookup), keys, how)
        key_stats = KeyLoad.measure(df, keys)
        if not key_stats.is_skewed:
            return df.join(lookup, keys, how)

        counts = df.groupBy(*keys).agg(count("*").alias("size"))
        hot_keys = broadcast(
            checkpointed(counts.filter(col("size") > key_stats.task_rows).select(keys))
        )
        hot_lookup = broadcast(lookup.join(hot_keys, keys, "left_semi"))
        hot_joined = df.join(hot_keys, keys, "left_semi").join(hot_lookup, keys, how)
        return (
            df.join(hot_keys, keys, "left_anti")
            .join(lookup, keys, how)
            .union(hot_joined)
        )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Estimate the size of a stored or checkpointed ``lookup``, then apply :meth:`Lookup.join`."""
    return Lookup.of_stored(lookup).join(df, keys, how)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 1000
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread their matches across tasks.

    Each side of a hot key is hashed into buckets of about ``tile_rows`` rows, and every pair of
    buckets is joined separately, so no match is lost. Both sides are read more than once.
    """
    tagged_keys = left.select(key, lit(True).alias("is_left")).unionByName(
        right.select(key, lit(False).alias("is_left"))
    )
    bucket_counts = checkpointed(
        tagged_keys.groupBy(key)
        .agg(
            F.ceil(count_if("is_left") / tile_rows).alias("_left_tile"),
            F.ceil(count_if(~col("is_left")) / tile_rows).alias("_right_tile"),
        )
        .filter(col("_left_tile") * col("_right_tile") > 1)
    )
    # Force a sort-merge join: a broadcast join would not redistribute rows, whatever their fan-out.
    if bucket_counts.isEmpty():
        return left.join(right.hint("merge"), key)

    salt_columns = ["_left_tile", "_right_tile"]
    # Bucket pairs are small but expensive to join, so AQE must not coalesce their partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        with_counts = lookup_join(df, bucket_counts, [key], "left").fillna(
            1, subset=[own_salt, other_salt]
        )
        salted = with_counts.withColumn(
            own_salt, pmod(xxhash64(*df.columns), col(own_salt))
        )
        replicated = salted.withColumn(
            other_salt, explode(sequence(lit(0), col(other_salt) - 1))
        )
        return replicated.repartition(num_partitions, key, *salt_columns)

    salted_right = add_salt(right, *reversed(salt_columns)).hint("merge")
    return (
        add_salt(left, *salt_columns)
        .join(salted_right, [key, *salt_columns])
        .drop(*salt_columns)
    )
