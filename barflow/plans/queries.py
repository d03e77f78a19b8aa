"""Named queries that run a batch job in an isolated workspace and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from barflow.features.trend import with_features
from barflow.functions.dates import in_months, collect_months, utc_day
from barflow.functions.numbers import finite_or_null
from barflow.operators.skew import lookup_join
from barflow.plans import batches, ingest
from barflow.plans.database_load import load_into_database
from barflow.plans.scheduled import run_once
from barflow.quality.feature_audit import find_stale_rows
from barflow.schemas import FEATURE_SCHEMA, PERIOD_COLUMNS
from barflow.session import checkpointed
from barflow.sources.chunks import month_chunk_name, read_chunks
from barflow.sources.dataset import table_path
from barflow.sources.lake import CSV_SUFFIX
from barflow.sources.snapshot import land_snapshot, read_snapshot
from barflow.warehouse.ledger import CHANGED, NEW, UNCHANGED
from barflow.workspace import NEXT_RUN_TIME, RUN_TIME, Workspace

# Calendar months in three batches. Each later batch falls between months that are already stored.
INTERLEAVED_MONTH_BATCHES = ((3, 6, 9, 12), (2, 5, 8, 11), (1, 4, 7, 10))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job once on a populated warehouse and return the newly loaded month."""
    workspace = Workspace(spark, data_dir).restore(
        "stored_bars", "month_ledger", "file_ledger"
    )
    source_path = table_path(data_dir, "source_history")
    report = run_once(
        spark, source_path, workspace.lake_root, workspace.warehouse.root, at=RUN_TIME
    )
    file_names = [f"{month}{CSV_SUFFIX}" for month in report.months]
    features_df = workspace.warehouse.features.read()
    return features_df.filter(
        in_months(report.months) & col("source_file").isin(file_names)
    )


def full_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake, both ledgers and the feature table from the full history in one run."""
    workspace = Workspace(spark, data_dir)
    source_path = table_path(data_dir, "source_history")
    run_once(
        spark,
        source_path,
        workspace.lake_root,
        workspace.warehouse.root,
        limit=None,
        at=RUN_TIME,
    )
    return workspace.warehouse.features.read()


def ingest_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and record the next pending month of the source CSV, and return its chunk."""
    workspace = Workspace(spark, data_dir).restore("month_ledger")
    land_snapshot(workspace.table("source_history"), workspace.path("snapshot"))
    bars_df = ingest.parse_source_bars(read_snapshot(spark, workspace.path("snapshot")))
    months = ingest.ingest_months(
        bars_df, workspace.lake, workspace.warehouse.month_ledger, at=RUN_TIME
    )
    return read_chunks(workspace.lake, months)


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all pending months to catch up after downtime, and return the month ledger."""
    workspace = Workspace(spark, data_dir).restore("month_ledger")
    ledger = workspace.warehouse.month_ledger
    months = ingest.ingest_months(
        workspace.download(), workspace.lake, ledger, limit=None, at=RUN_TIME
    )
    return _get_ledger_with_chunk_stats(workspace).select(
        *PERIOD_COLUMNS,
        "checksum",
        "processed_date",
        in_months(months).alias("published"),
        "row_count",
    )


def ingest_revised_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two successive snapshots and return the action taken per month for the second."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lake
    ledger = workspace.warehouse.month_ledger
    ingest.ingest_months(workspace.download(), lake, ledger, limit=None, at=RUN_TIME)
    statuses = ingest.ingest_revisions(
        workspace.download("source_refresh"), lake, ledger, NEXT_RUN_TIME
    )

    action_cases = [
        when(
            in_months(month for month in statuses if statuses[month] == status), status
        )
        for status in (NEW, CHANGED, UNCHANGED)
    ]
    action = coalesce(*action_cases, lit("kept")).alias("action")
    return _get_ledger_with_chunk_stats(workspace).select(
        *PERIOD_COLUMNS, action, "row_count", "close_sum", "processed_date"
    )


def resume_interrupted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingest failure between publishing and recording the third month, then rerun."""
    workspace = Workspace(spark, data_dir)
    bars_df = workspace.download()
    lake = workspace.lake
    ledger = workspace.warehouse.month_ledger
    pending_months = ingest.get_pending_months(
        collect_months(bars_df), ledger.read(), limit=3
    )
    ingest.publish_months(bars_df, lake, pending_months)
    ingest.record_months(lake, ledger, pending_months[:2], RUN_TIME)

    ingest.ingest_months(bars_df, lake, ledger, limit=None, at=NEXT_RUN_TIME)
    return _get_ledger_with_chunk_stats(workspace).select(
        *PERIOD_COLUMNS,
        month_chunk_name().alias("chunk_name"),
        "row_count",
        "processed_date",
    )


def load_lake_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the lake's pending files to a populated relational warehouse and return its rows."""
    workspace = Workspace(spark, data_dir).restore("lake_files")
    feature_table, ledger = workspace.database
    feature_table.insert(with_features(workspace.table("stored_bars")))
    ledger.insert(workspace.table("file_ledger"))
    load_into_database(workspace.lake, workspace.database, RUN_TIME)
    checksums_df = checkpointed(
        ledger.read().select(col("file_name").alias("source_file"), "checksum")
    )
    joined_df = lookup_join(feature_table.read(), checksums_df, ["source_file"], "left")
    return joined_df.select(*FEATURE_SCHEMA.names, "checksum")


def append_incoming_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming files that satisfy the key constraints and return each file's status."""
    workspace = Workspace(spark, data_dir).restore("stored_bars")
    file_statuses_df = batches.append_batch(
        workspace.warehouse, workspace.table("incoming_bars")
    )
    features_df = workspace.warehouse.features.read()
    return batches.with_row_counts(
        file_statuses_df, features_df, "source_file", "table_rows"
    )


def stale_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming files, then find stored features made stale by late-arriving bars."""
    workspace = Workspace(spark, data_dir).restore("stored_bars")
    batches.append_batch(workspace.warehouse, workspace.table("incoming_bars"))
    return find_stale_rows(workspace.warehouse.features.read())


def merge_incoming_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected bars, and return the updated feature table."""
    workspace = Workspace(spark, data_dir).restore("stored_bars")
    batches.merge_batch(workspace.warehouse, workspace.table("incoming_bars"))
    return workspace.warehouse.features.read()


def piecewise_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all history in three interleaved batches, producing the same features as a full load."""
    workspace = Workspace(spark, data_dir)
    bars_df = workspace.table("stored_bars")
    for months in INTERLEAVED_MONTH_BATCHES:
        workspace.warehouse.features.merge(
            bars_df.filter(F.month(utc_day("date")).isin(*months))
        )
    return workspace.warehouse.features.read()


def roll_back_unrecorded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows orphaned by failed loads and return the repaired feature table."""
    workspace = Workspace(spark, data_dir).restore("stored_bars", "file_ledger")
    batches.roll_back_unrecorded_rows(workspace.warehouse)
    return workspace.warehouse.features.read()


def _get_ledger_with_chunk_stats(workspace: Workspace) -> DataFrame:
    """Join the month ledger with each lake chunk's row count and sum of close prices."""
    chunks_by_month = read_chunks(workspace.lake).groupBy(*PERIOD_COLUMNS)
    stats_df = chunks_by_month.agg(
        count("*").alias("row_count"), F.sum(finite_or_null("close")).alias("close_sum")
    )
    return workspace.warehouse.month_ledger.read().join(
        stats_df, list(PERIOD_COLUMNS), "left"
    )
