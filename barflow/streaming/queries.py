"""Named queries that feed a table to a streaming job over several runs and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barflow.plans.ingest import get_high_water_mark
from barflow.schemas import STORED_BAR_SCHEMA
from barflow.streaming import bars
from barflow.streaming.lake_watch import load_new_files
from barflow.streaming.month_routing import read_routed, route_by_month
from barflow.streaming.quote_board import LatestQuotesTable
from barflow.streaming.runs import replay_as_stream
from barflow.workspace import NEXT_RUN_TIME, RUN_TIME, Workspace


def stream_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files in two runs that share a checkpoint, and return the feature table."""
    workspace = Workspace(spark, data_dir)
    for table_name, run_time in (
        ("lake_files", RUN_TIME),
        ("lake_updates", NEXT_RUN_TIME),
    ):
        workspace.restore(table_name)
        load_new_files(
            workspace.lake, workspace.warehouse, workspace.path("checkpoint"), run_time
        )
    return workspace.warehouse.features.read()


def stream_month_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed source rows by month, and count the published, late and invalid rows."""
    workspace = Workspace(spark, data_dir)
    high_water_mark = get_high_water_mark(workspace.table("month_ledger"))
    for stream in replay_as_stream(
        workspace.table("source_history"), workspace.path("inbox")
    ):
        route_by_month(
            stream,
            high_water_mark,
            workspace.path("routed"),
            workspace.path("checkpoint"),
        )
    return (
        read_routed(spark, workspace.path("routed"))
        .groupBy("route", "period")
        .agg(count("*").alias("row_count"), F.sum("volume").alias("total_volume"))
    )


def stream_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from a stream that includes late, duplicate and corrected bars."""
    workspace = Workspace(spark, data_dir)
    for stream in replay_as_stream(
        workspace.table("incoming_bars"), workspace.path("inbox")
    ):
        bars.maintain_features(
            stream, workspace.warehouse, workspace.path("checkpoint")
        )
    return workspace.warehouse.features.read()


def stream_deduplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed bars, returning one row per distinct version of each bar."""
    workspace = Workspace(spark, data_dir)
    for stream in replay_as_stream(
        workspace.table("incoming_bars"), workspace.path("inbox")
    ):
        bars.write_deduplicated_stream(
            stream, workspace.path("versions"), workspace.path("checkpoint")
        )
    return spark.read.schema(STORED_BAR_SCHEMA).parquet(workspace.path("versions"))


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of daily and intraday bars into weekly candles per ticker."""
    workspace = Workspace(spark, data_dir)
    for stream in replay_as_stream(
        workspace.table("stored_bars"), workspace.path("inbox")
    ):
        bars.maintain_weekly_candles(
            stream, workspace.warehouse, workspace.path("checkpoint")
        )
    return (
        bars.get_weekly_candle_table(workspace.warehouse)
        .read()
        .select(bars.WEEKLY_CANDLE_SCHEMA.names)
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close and features from stored history and streamed updates."""
    workspace = Workspace(spark, data_dir)
    latest_quotes = LatestQuotesTable(workspace.warehouse)
    latest_quotes.start_from(workspace.table("stored_bars"))
    for stream in replay_as_stream(
        workspace.table("incoming_bars"), workspace.path("inbox")
    ):
        latest_quotes.follow(stream, workspace.path("checkpoint"))
    return latest_quotes.read()
