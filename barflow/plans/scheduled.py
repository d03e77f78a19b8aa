"""The scheduled job: a single application that loads the vendor CSV into the feature table."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.dates import Month
from barflow.plans import ingest
from barflow.plans.database_load import RelationalWarehouse, load_into_database
from barflow.plans.transform import transform_pending
from barflow.sources import snapshot
from barflow.sources.lake import Lake
from barflow.warehouse.catalog import Warehouse

# Subdirectories of the lake root.
SNAPSHOT, RAW = "snapshot", "raw"


class RunReport(NamedTuple):
    """The months a run ingested and the status of each file it attempted to load."""

    months: list[Month]
    files: DataFrame


def run_once(
    spark: SparkSession,
    source_path: str,
    lake_root: str,
    warehouse_root: str,
    *,
    limit: int | None = 1,
    at: datetime | None = None,
    database: str | None = None,
    date_formats: Sequence[str] = (),
    target: RelationalWarehouse | None = None,
) -> RunReport:
    """Land the source once, ingest its next ``limit`` months (all if None), and load pending files.

    Only the first run scans the full source; later runs read just their months from the snapshot.
    Rows without a valid date or a ticker stay in the snapshot's quarantine directory, since a
    single one would cause its whole month to be rejected. Every step is idempotent: a failed run
    can be retried, and a run with nothing pending is a no-op.

    If ``target`` is set, the features and file ledger are stored there instead of the warehouse.
    """
    warehouse = Warehouse(spark, warehouse_root, database)
    warehouse.set_up()

    snapshot_path = f"{lake_root}/{SNAPSHOT}"
    if not snapshot.snapshot_exists(spark, snapshot_path):
        history_df = snapshot.read_vendor_source(spark, source_path)
        snapshot.land_by_month(history_df, snapshot_path, date_formats)

    lake = Lake(spark, f"{lake_root}/{RAW}")
    ledger = warehouse.month_ledger
    months = ingest.get_pending_months(
        snapshot.list_landed_months(spark, snapshot_path), ledger.read(), limit
    )
    bars_df = ingest.parse_source_bars(
        snapshot.read_snapshot(spark, snapshot_path, months)
    )
    ingest.publish_months(bars_df, lake, months)
    ingest.record_months(lake, ledger, months, at)
    if target:
        return RunReport(months, load_into_database(lake, target, at))
    return RunReport(months, transform_pending(lake, warehouse, at))
