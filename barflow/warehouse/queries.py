"""Named queries that write features or ledgers and read results from the stored tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from barflow.features.trend import with_features
from barflow.functions.dates import Month, collect_months
from barflow.functions.numbers import finite_or_null
from barflow.functions.trends import DOWNTREND, UPTREND
from barflow.schemas import PERIOD_COLUMNS
from barflow.session import checkpointed
from barflow.sources.dataset import read_table, stored_bars
from barflow.sources.lake import compute_archive_checksums
from barflow.warehouse.ledger import get_pending_entries
from barflow.workspace import RUN_TIME, Workspace

CHART_START = datetime(2023, 3, 15, tzinfo=UTC)
CHART_END = datetime(2023, 6, 15, tzinfo=UTC)
CHART_MONTH = Month(2023, 10)
SECOND_LOAD_START = datetime(2023, 7, 1, tzinfo=UTC)


def write_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, overwrite only its latest partition, and aggregate by month."""
    features = Workspace(spark, data_dir).restore("stored_bars").warehouse.features
    for latest_month in collect_months(features.read())[-1:]:
        features.write_months(features.read(month=latest_month))
    return (
        spark.table(features.view)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("ticker").alias("ticker_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_if(col("trend_label") == UPTREND).alias("uptrend_rows"),
            avg(finite_or_null("ma20")).alias("mean_ma20"),
        )
    )


def features_by_date_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = CHART_START,
    end: datetime = CHART_END,
) -> DataFrame:
    """Read a date range from the stored feature table, as a dashboard chart would."""
    features = Workspace(spark, data_dir).restore("stored_bars").warehouse.features
    return features.read(start=start, end=end)


def features_by_month_and_label(
    spark: SparkSession,
    data_dir: str,
    month: Month = CHART_MONTH,
    label: str = DOWNTREND,
) -> DataFrame:
    """Read the stored feature table filtered by month and trend label."""
    features = Workspace(spark, data_dir).restore("stored_bars").warehouse.features
    return features.read(month=month, label=label)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake files that are new or whose checksum changed since they were loaded."""
    checksums = compute_archive_checksums(read_table(spark, data_dir, "lake_files"))
    pending = get_pending_entries(
        checksums, read_table(spark, data_dir, "file_ledger"), ["file_name"]
    )
    return pending.select("file_name", "checksum", "recorded_checksum", "status")


def upsert_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every CSV file in the lake as loaded, and return the file ledger."""
    workspace = Workspace(spark, data_dir).restore("file_ledger")
    workspace.warehouse.file_ledger.record(
        compute_archive_checksums(workspace.table("lake_files")), RUN_TIME
    )
    return workspace.warehouse.file_ledger.read()


def database_append_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the features to a relational table in two loads, and read the table back."""
    table = Workspace(spark, data_dir).database.features
    features = checkpointed(with_features(stored_bars(spark, data_dir)))
    table.append(features.filter(col("date") < SECOND_LOAD_START))
    table.append(features.filter(col("date") >= SECOND_LOAD_START))
    return table.read()


def database_lookback_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the latest 20 closes of each incoming ticker from a relational warehouse."""
    table = Workspace(spark, data_dir).database.features
    table.append(stored_bars(spark, data_dir))
    history = table.lookback(read_table(spark, data_dir, "incoming_bars"))
    return history.select("ticker", "date", "close", "recency")
