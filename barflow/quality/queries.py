"""Named data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barflow.operators.keys import find_key_violations, deduplicate_with_counts
from barflow.plans.ingest import (
    parse_source_bars,
    parse_source_rows,
    compute_month_checksums,
)
from barflow.quality import bars, deliveries, reconciliation
from barflow.schemas import INCOMING_BAR_SCHEMA
from barflow.sources.dataset import read_table, stored_bars
from barflow.sources.lake import compute_archive_checksums

EXTRA_DATE_FORMATS = {"slashed": "MM/dd/yyyy"}


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values per incoming file before the batch is loaded."""
    return bars.count_defects(read_table(spark, data_dir, "incoming_bars"))


def deduplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest incoming row for each warehouse key, with its delivery count."""
    deduplicated_df = deduplicate_with_counts(
        read_table(spark, data_dir, "incoming_bars")
    )
    return deduplicated_df.select(*INCOMING_BAR_SCHEMA.names, "deliveries")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming keys that cannot be appended: null, duplicated or already stored."""
    incoming_df = read_table(spark, data_dir, "incoming_bars")
    return find_key_violations(incoming_df, stored_bars(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lateness per arrival day, to help decide how long a month must accept late data."""
    return deliveries.count_late_arrivals(read_table(spark, data_dir, "incoming_bars"))


def unknown_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming tickers with no history and suggest a stored ticker for likely misspellings."""
    incoming_df = read_table(spark, data_dir, "incoming_bars")
    return deliveries.find_unknown_tickers(incoming_df, stored_bars(spark, data_dir))


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars loaded from multiple files, which satisfy the key but distort window features."""
    return bars.find_cross_file_duplicates(stored_bars(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 96 hours in each series, which row-based windows silently ignore."""
    return bars.find_gaps(stored_bars(spark, data_dir))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns far beyond a ticker's recent volatility, e.g. bad ticks or unadjusted splits."""
    return bars.find_outliers(stored_bars(spark, data_dir))


def parse_source_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct source date (ISO or MM/DD/YYYY) into a UTC timestamp and period."""
    source_df = read_table(spark, data_dir, "source_history")
    return reconciliation.profile_date_formats(source_df, EXTRA_DATE_FORMATS)


def month_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum per snapshot and month to identify restated months."""
    history_df, refresh_df = (
        compute_month_checksums(_read_source_bars(spark, data_dir, name)).select(
            lit(name).alias("snapshot"), "*"
        )
        for name in ("history", "refresh")
    )
    return history_df.unionByName(refresh_df)


def source_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the vendor added, removed or restated between two snapshots."""
    return reconciliation.diff_snapshots(
        _read_source_bars(spark, data_dir, "history"),
        _read_source_bars(spark, data_dir, "refresh"),
    )


def source_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ingested months are complete in the warehouse and match source close prices."""
    return reconciliation.reconcile_source_with_warehouse(
        parse_source_rows(read_table(spark, data_dir, "source_history")),
        stored_bars(spark, data_dir),
        read_table(spark, data_dir, "month_ledger"),
    )


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lake, ledger and warehouse per file to find missing, stale and partial loads."""
    return reconciliation.build_file_lineage(
        compute_archive_checksums(read_table(spark, data_dir, "lake_files")),
        read_table(spark, data_dir, "file_ledger"),
        stored_bars(spark, data_dir),
    )


def _read_source_bars(
    spark: SparkSession, data_dir: str, snapshot_name: str
) -> DataFrame:
    return parse_source_bars(read_table(spark, data_dir, f"source_{snapshot_name}"))
