"""Loading of raw lake files into a relational warehouse with an append-only feature table."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from barflow.features.history import CELL_KEY
from barflow.features.incremental import compute_merged_features
from barflow.functions.dates import with_period
from barflow.operators.columns import create_empty_df
from barflow.operators.keys import ALREADY_STORED
from barflow.operators.skew import lookup_join
from barflow.plans.transform import LOAD_REPORT, read_pending
from barflow.schemas import BAR_KEY, FEATURE_SCHEMA
from barflow.session import checkpointed
from barflow.sources.database import DatabaseLedger, DatabaseTable
from barflow.sources.lake import Lake
from barflow.sources.raw_files import OK
from barflow.sources.sqlite import SQLITE_SCHEME, SqliteLedger, SqliteTable


class RelationalWarehouse(NamedTuple):
    """The feature and ledger tables used by a database load."""

    features: DatabaseTable | SqliteTable
    ledger: DatabaseLedger | SqliteLedger

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        url: str,
        features: str = "stock_data",
        ledger: str = "processed_files",
        **settings,
    ) -> "RelationalWarehouse":
        """Return the named tables at a JDBC or ``sqlite:`` URL, applying ``settings`` to both."""
        if url.startswith(SQLITE_SCHEME):
            return cls(
                SqliteTable(spark, url, features, **settings),
                SqliteLedger(spark, url, ledger, **settings),
            )
        return cls(
            DatabaseTable(spark, url, features, **settings),
            DatabaseLedger(spark, url, ledger, **settings),
        )


def load_into_database(
    lake: Lake, warehouse: RelationalWarehouse, at: datetime | None = None
) -> DataFrame:
    """Append features for new and changed lake files, update the ledger, and return a load report.

    New features are computed on top of the stored history, and stored rows are never updated. A
    file is therefore rejected entirely if it is invalid or contains an already stored key, and its
    ledger entry is left unchanged.
    """
    pending = read_pending(lake, lake.parts(), warehouse.ledger.read())
    if pending is None:
        return create_empty_df(lake.spark, LOAD_REPORT)
    bars, report = pending.bars, pending.report
    date_ranges = with_period(bars).groupBy(*CELL_KEY).agg(F.min("date"), F.max("date"))
    history = warehouse.features.history(date_ranges.toDF(*CELL_KEY, "first", "last"))

    # Force a sort-merge join: Spark estimates size from compressed files, so it could broadcast
    # either side regardless of its in-memory size.
    already_stored = bars.join(history.hint("merge"), list(BAR_KEY))
    rejected_files = checkpointed(already_stored.select("source_file").distinct())
    merged = compute_merged_features(
        history, lookup_join(bars, rejected_files, ["source_file"], "left_anti")
    )
    warehouse.features.insert(
        merged.filter("rows_since_batch = 0").select(FEATURE_SCHEMA.names)
    )

    status = when(isnull("source_file"), col("status")).otherwise(ALREADY_STORED)
    flagged_report = report.join(
        rejected_files, col("file_name") == col("source_file"), "left"
    )
    report = checkpointed(
        flagged_report.withColumn("status", status).select(LOAD_REPORT.names)
    )
    warehouse.ledger.record(report.filter(col("status") == OK), at)
    return report
