"""Named feature queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from barflow.features.calendar_spans import compute_calendar_features
from barflow.features.exponential import compute_exponential_averages
from barflow.features.history import lookback
from barflow.features.incremental import (
    compute_batch_features,
    count_cold_start_errors,
    find_pending_repairs,
)
from barflow.features.point_in_time import compute_point_in_time_features
from barflow.features.splits import adjust_for_splits
from barflow.features.trend import FeatureSpec, with_features
from barflow.operators.keys import deduplicate
from barflow.schemas import BAR_KEY, FEATURE_SCHEMA
from barflow.session import checkpointed
from barflow.sources.dataset import read_table, stored_bars

LONG_TERM_SPEC = FeatureSpec(average_rows=(50, 200), volatility_rows=30, threshold=0.5)


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored bar with its return, trend label, moving averages and volatility."""
    return with_features(stored_bars(spark, data_dir)).select(FEATURE_SCHEMA.names)


def custom_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-term features with 50-bar and 200-bar moving averages and a 0.5% trend threshold."""
    return with_features(stored_bars(spark, data_dir), LONG_TERM_SPEC).select(
        *BAR_KEY,
        "close",
        "daily_return",
        "trend_label",
        "ma50",
        "ma200",
        "volatility_30d"
    )


def calendar_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-based 10-day and 20-day averages and volatility, for sparse or intraday series."""
    return compute_calendar_features(stored_bars(spark, data_dir))


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-bar and 20-bar EMAs, which respond faster than simple moving averages."""
    return compute_exponential_averages(stored_bars(spark, data_dir))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes back-adjusted for detected stock splits, so that splits do not distort trends."""
    return adjust_for_splits(stored_bars(spark, data_dir))


def lookback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 stored closes that precede each ticker's first incoming bar."""
    history = lookback(
        stored_bars(spark, data_dir), read_table(spark, data_dir, "incoming_bars")
    )
    return history.select(
        "ticker", "recency", "date", "close", "source_file", "batch_start"
    )


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features for the incoming bars only, using stored history to avoid a cold start."""
    stored = stored_bars(spark, data_dir)
    return compute_batch_features(_read_incoming_batch(spark, data_dir), stored).select(
        FEATURE_SCHEMA.names
    )


def late_bar_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows affected by late-arriving or corrected bars, with old and new features."""
    stored = stored_bars(spark, data_dir)
    return find_pending_repairs(_read_incoming_batch(spark, data_dir), stored)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's latest features as of every delivery, excluding later corrections."""
    deliveries = read_table(spark, data_dir, "incoming_bars")
    return compute_point_in_time_features(stored_bars(spark, data_dir), deliveries)


def cold_start_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of feature values that would be wrong if each file were loaded without history."""
    return count_cold_start_errors(stored_bars(spark, data_dir))


def _read_incoming_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(deduplicate(read_table(spark, data_dir, "incoming_bars")))
