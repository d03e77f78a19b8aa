"""An isolated lake and warehouse for running a named query."""

from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barflow.plans.database_load import RelationalWarehouse
from barflow.plans.ingest import parse_source_bars
from barflow.plans.scheduled import RAW
from barflow.session import new_work_dir
from barflow.sources.dataset import read_table
from barflow.sources.lake import Lake
from barflow.sources.sqlite import get_or_create_sqlite_database
from barflow.warehouse.catalog import Warehouse

JDBC_URL_SETTING = "spark.barflow.jdbcUrl"

# Named queries use fixed ledger timestamps so that their results are reproducible.
RUN_TIME = datetime(2024, 5, 1, tzinfo=UTC)
NEXT_RUN_TIME = RUN_TIME + timedelta(days=1)


class Workspace:
    """A new directory on shared cluster storage, populated from the tables in ``data_dir``.

    The directory is not cleaned up afterwards, because the query result is read from it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.root = new_work_dir(spark, "workspace")
        self.lake_root = self.path("lake")

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    def download(self, name: str = "source_history") -> DataFrame:
        """Parse a vendor download and return the rows with a valid date."""
        return parse_source_bars(self.table(name))

    @cached_property
    def lake(self) -> Lake:
        """The lake's raw directory, initially empty."""
        return Lake(self.spark, f"{self.lake_root}/{RAW}")

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse, initially empty."""
        return Warehouse(self.spark, self.path("warehouse"))

    @cached_property
    def database(self) -> RelationalWarehouse:
        """Fresh tables in the session's configured database, defaulting to a new SQLite file."""
        # Use a separate directory: each writer creates a journal next to the SQLite file, which a
        # directory created by Spark tasks may not permit.
        db_dir = new_work_dir(self.spark, "database")
        url = self.spark.conf.get(
            JDBC_URL_SETTING, None
        ) or get_or_create_sqlite_database(self.spark, db_dir)
        table_suffix = self.root[-12:]
        return RelationalWarehouse.at(
            self.spark,
            url,
            f"stock_data_{table_suffix}",
            f"processed_files_{table_suffix}",
        )

    def restore(self, *table_names: str) -> "Workspace":
        """Load the named input tables into their lake or warehouse destinations."""
        loaders = {
            "lake_files": lambda files: self.lake.put(files),
            "lake_updates": lambda files: self.lake.put(files),
            "stored_bars": lambda bars: self.warehouse.features.merge(bars),
            "file_ledger": lambda entries: self.warehouse.file_ledger.restore(entries),
            "month_ledger": lambda entries: self.warehouse.month_ledger.restore(
                entries
            ),
        }
        for name in table_names:
            loaders[name](self.table(name))
        return self
