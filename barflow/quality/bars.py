"""Data quality checks for bars that would silently distort features."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lag,
    row_number,
    struct,
    unix_micros,
    when,
)

from barflow.features.trend import DEFAULT_SPEC, add_features
from barflow.functions.dates import MICROS_PER_DAY, utc_day
from barflow.functions.numbers import finite_or_null, is_finite, is_valid_price
from barflow.operators.keys import has_complete_key
from barflow.operators.series import Series
from barflow.operators.skew import lookup_join
from barflow.schemas import BAR_KEY, PRICE_COLUMNS
from barflow.session import checkpointed

# Without this threshold, any move after a period of flat prices would be flagged as an outlier.
_MIN_VOLATILITY = 1e-6


def count_defects(batch_df: DataFrame) -> DataFrame:
    """Count the rows with each type of defect, and the clean rows, per source file."""
    all_finite = reduce(and_, (is_finite(name) for name in PRICE_COLUMNS))
    out_of_range = [
        ~col(name).between(col("low"), col("high")) for name in ("open", "close")
    ]
    defect_conditions = {
        "null_keys": ~has_complete_key(),
        "missing_values": reduce(
            or_, (isnull(name) for name in (*PRICE_COLUMNS, "volume"))
        ),
        "bad_prices": reduce(
            or_, (~is_valid_price(col(name)) for name in PRICE_COLUMNS)
        ),
        "bad_ranges": all_finite & reduce(or_, out_of_range),
        "negative_volumes": col("volume") < 0,
    }
    is_clean = ~reduce(or_, defect_conditions.values())
    return batch_df.groupBy("source_file").agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
        count_if(is_clean).alias("clean_rows"),
    )


def find_cross_file_duplicates(bars_df: DataFrame) -> DataFrame:
    """Find bars that appear in multiple files and flag conflicting prices or volumes.

    Duplicates are rare, so they are found from the keys alone before any values are shuffled.
    """
    key_columns = ["ticker", "date"]
    duplicate_keys_df = checkpointed(
        bars_df.groupBy(key_columns)
        .count()
        .filter(col("count") > 1)
        .select(key_columns)
    )
    ohlcv = struct(*PRICE_COLUMNS, "volume")
    return (
        lookup_join(bars_df, duplicate_keys_df, key_columns, "left_semi")
        .groupBy(key_columns)
        .agg(
            count("*").alias("file_count"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            F.min(finite_or_null("close")).alias("min_close"),
            F.max(finite_or_null("close")).alias("max_close"),
            (F.min(ohlcv) < F.max(ohlcv)).alias("conflicting"),
        )
    )


def find_gaps(bars_df: DataFrame, threshold_days: int = 4) -> DataFrame:
    """Find each ticker's gaps longer than ``threshold_days`` and count the missed market days.

    A market day is one on which any ticker traded. A gap cannot fall within a single day, so each
    series is first aggregated to its first and last timestamp per day.
    """
    if threshold_days < 1:
        raise ValueError("Gaps are at least one day long")
    day = utc_day("date").alias("day")
    gaps_df = (
        bars_df.groupBy("ticker", day)
        .agg(F.min("date").alias("gap_end"), F.max("date").alias("last"))
        .withColumn(
            "gap_start", lag("last").over(Window.partitionBy("ticker").orderBy("day"))
        )
    )
    gap_micros = unix_micros("gap_end") - unix_micros("gap_start")
    gaps_df = gaps_df.filter(gap_micros > threshold_days * MICROS_PER_DAY)

    # At most one row per calendar day, so the unpartitioned window and broadcasts stay small.
    market_days_df = bars_df.select(day).distinct()
    calendar_df = market_days_df.withColumn(
        "number", row_number().over(Window.orderBy("day"))
    )
    for boundary in ("gap_start", "gap_end"):
        day_numbers_df = broadcast(
            calendar_df.toDF(f"{boundary}_day", f"{boundary}_number")
        )
        gaps_df = gaps_df.join(
            day_numbers_df, utc_day(boundary) == col(f"{boundary}_day")
        )
    missed_days = (col("gap_end_number") - col("gap_start_number") - 1).cast("long")
    return gaps_df.select(
        "ticker", "gap_start", "gap_end", missed_days.alias("missed_market_days")
    )


def find_outliers(bars_df: DataFrame, max_score: float = 5.0) -> DataFrame:
    """Find bars whose absolute return exceeds ``max_score`` times the previous bar's volatility."""
    series = Series(bars_df, before=DEFAULT_SPEC.volatility_rows + 1)
    prior_volatility = lag("volatility_10d").over(series.window)
    features_df = add_features(series.rows, series.window).withColumn(
        "prior_volatility", prior_volatility
    )
    valid_volatility = when(
        col("prior_volatility") > _MIN_VOLATILITY, finite_or_null("prior_volatility")
    )
    return (
        series.finish(features_df)
        .withColumn("score", finite_or_null("daily_return") / valid_volatility)
        .filter(F.round(F.abs("score"), 6) > max_score)
        .select(*BAR_KEY, "close", "daily_return", "prior_volatility", "score")
    )
