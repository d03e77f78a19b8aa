"""Deduplication of bars by warehouse key, and key constraint checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, when

from barflow.schemas import BAR_KEY, BAR_VALUE_COLUMNS, SERIES_ORDER

NULL_KEY = "null_key"
REPEATED_IN_BATCH = "repeated_in_batch"
ALREADY_STORED = "already_stored"


def has_complete_key() -> Column:
    """Return whether a row has the non-null date and ticker that the warehouse key requires."""
    return col("date").isNotNull() & col("ticker").isNotNull()


def version_sort_key(bars: DataFrame) -> Column:
    """Return the sort key that ranks duplicates by arrival time, if available, then by value.

    Nulls rank lowest and NaN highest, so the selected row never depends on input order.
    """
    return struct(
        *(name for name in ("arrived_at", *BAR_VALUE_COLUMNS) if name in bars.columns)
    )


def deduplicate_with_counts(bars: DataFrame) -> DataFrame:
    """Return the highest-ranked row per non-null key, with the key's row count in ``deliveries``."""
    # This aggregation sorts by the grouping key. Bars in series order compress well in this and
    # later shuffles.
    return (
        bars.filter(has_complete_key())
        .groupBy("ticker", *SERIES_ORDER)
        .agg(
            F.max(version_sort_key(bars)).alias("winner"),
            count("*").alias("deliveries"),
        )
        .select(*BAR_KEY, "winner.*", "deliveries")
    )


def deduplicate(bars: DataFrame) -> DataFrame:
    """Return the highest-ranked row per non-null key. Bars are not deduplicated across files."""
    return deduplicate_with_counts(bars).drop("deliveries")


def check_key_constraints(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each key in ``batch`` with its ``row_count`` and one flag per violation type."""
    stored_keys = stored.select(*BAR_KEY, lit(True).alias("is_stored"))
    return (
        batch.groupBy(*BAR_KEY)
        .agg(count("*").alias("row_count"))
        .join(stored_keys, list(BAR_KEY), "left")
        .select(
            *BAR_KEY,
            "row_count",
            (~has_complete_key()).alias(NULL_KEY),
            (has_complete_key() & (col("row_count") > 1)).alias(REPEATED_IN_BATCH),
            col("is_stored").isNotNull().alias(ALREADY_STORED),
        )
    )


def find_key_violations(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the violations that appending ``batch`` would cause, one row per key and ``reason``."""
    reasons = [
        when(col(name), name) for name in (NULL_KEY, REPEATED_IN_BATCH, ALREADY_STORED)
    ]
    return (
        check_key_constraints(batch, stored)
        .select(*BAR_KEY, explode(array(*reasons)).alias("reason"), "row_count")
        .filter(col("reason").isNotNull())
    )
