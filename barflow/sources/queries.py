"""Named queries that write to or read from a snapshot, the lake or an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from barflow.functions.dates import in_months, collect_months, period_key, with_period
from barflow.plans.ingest import get_pending_months
from barflow.schemas import CHUNK_SCHEMA
from barflow.session import checkpointed
from barflow.sources import chunks, raw_files
from barflow.sources.dataset import table_path
from barflow.sources.export import export_sorted
from barflow.sources.lake import with_copy_counts
from barflow.sources.snapshot import land_snapshot, read_snapshot, read_vendor_source
from barflow.workspace import Workspace


def land_source_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the vendor's history as CSV and read it back. Later downloads do not overwrite it."""
    location = Workspace(spark, data_dir).path("snapshot")
    for source_table in ("source_history", "source_refresh"):
        land_snapshot(
            read_vendor_source(spark, table_path(data_dir, source_table)), location
        )
    return read_snapshot(spark, location)


def publish_missing_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two downloads to a write-once lake; the second adds only the missing months."""
    workspace = Workspace(spark, data_dir)
    chunk_name = chunks.month_chunk_name()
    for source_table in ("source_history", "source_refresh"):
        chunks.publish_if_absent(
            workspace.lake, workspace.download(source_table), chunk_name
        )
    return chunks.read_chunks(workspace.lake).withColumn("chunk_name", chunk_name)


def export_ticker_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the next pending month as one chunk per ticker and return per-chunk statistics."""
    workspace = Workspace(spark, data_dir)
    bars = workspace.download().dropna(subset="ticker")
    pending_bars = bars.filter(
        in_months(
            get_pending_months(collect_months(bars), workspace.table("month_ledger"))
        )
    )
    chunk_name = chunks.ticker_chunk_name()
    chunks.publish_if_absent(workspace.lake, pending_bars, chunk_name)
    return (
        chunks.read_chunks(workspace.lake)
        .groupBy(chunk_name.alias("chunk_name"), "ticker", period_key().alias("period"))
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def export_sorted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored bars as CSV sorted by ticker and date; return each with its position."""
    workspace = Workspace(spark, data_dir)
    return export_sorted(workspace.table("stored_bars"), workspace.path("export"))


def lake_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, checksum and copy count of each CSV file in the lake."""
    return with_copy_counts(
        Workspace(spark, data_dir).restore("lake_files").lake.manifest()
    )


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lake's valid files into one typed DataFrame, including each row's source file."""
    lake = Workspace(spark, data_dir).restore("lake_files").lake
    bars = raw_files.parse_raw_files(lake.blocks(lake.parts())).bars
    return with_period(bars).select(*CHUNK_SCHEMA.names, "source_file")


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every file in the lake, quarantine invalid ones, and return each file's status."""
    workspace = Workspace(spark, data_dir).restore("lake_files")
    lines = raw_files.parse_lines(workspace.lake.blocks(workspace.lake.parts()))
    file_statuses = checkpointed(raw_files.get_file_statuses(lines))
    workspace.warehouse.rejected_files.add(
        file_statuses.filter(col("status") != raw_files.OK)
    )
    return file_statuses


def infer_raw_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's column names and inferred types to show schema drift across the lake."""
    lake = Workspace(spark, data_dir).restore("lake_files").lake
    return raw_files.infer_column_types(lake.blocks(lake.parts()))
