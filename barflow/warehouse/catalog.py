"""Warehouse table definitions and their registration in the Spark SQL catalog."""

import hashlib
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from barflow import schemas
from barflow.schemas import INT, LONG, PERIOD_COLUMNS, SERIES_ORDER, TEXT, build_schema
from barflow.sources import paths
from barflow.warehouse.feature_table import FeatureTable
from barflow.warehouse.ledger import ChecksumLedger
from barflow.warehouse.month_store import INDEX_SCHEMA, MonthPartitionedStore
from barflow.warehouse.quarantine import QuarantineTable
from barflow.warehouse.table import Table

_REJECTED_FILE_SCHEMA = build_schema(
    file_name=TEXT, checksum=TEXT, status=TEXT, line_count=LONG, copies=LONG
)
_REJECTED_BAR_SCHEMA = build_schema(schemas.INCOMING_BAR_SCHEMA, copies=LONG)


class Warehouse:
    """A directory of tables, registered as the SQL database ``database``.

    Each table is created or migrated on first use. The default database name is derived from the
    root path, so that two warehouses never share tables by accident.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = paths.qualify_path(spark, root)
        self.database = (
            database or f"bars_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        if not (self.database.isascii() and self.database.isidentifier()):
            raise ValueError(f"{self.database!r} is not a database name")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{at}}",
            at=self.root,
        )

    def set_up(self) -> list[str]:
        """Create missing core tables and columns, preserving data, and return the view names."""
        self.features.store.recover()
        return [self.features.view, self.month_ledger.view, self.file_ledger.view]

    @cached_property
    def features(self) -> FeatureTable:
        """``stock_data``: bars and features, partitioned by month and sorted by series per file."""
        sort_columns = ("ticker", *SERIES_ORDER)
        # Spark lists partition columns last, so a view restores the column order for SQL users.
        view = f"{self.database}.stock_data"
        location = f"{self.root}/stock_data"
        table = Table(
            self.spark,
            f"{view}_by_month",
            location,
            schemas.FEATURE_SCHEMA,
            PERIOD_COLUMNS,
            sort_columns,
        )
        index = self.table("stock_data_index", INDEX_SCHEMA, PERIOD_COLUMNS, ["ticker"])
        return FeatureTable(
            MonthPartitionedStore(table, index, f"{location}_staging"), view
        )

    @cached_property
    def month_ledger(self) -> ChecksumLedger:
        """``monthly_ingestions``: the months that were published to the lake."""
        log_table = self.table(
            "month_ledger", build_schema(schemas.MONTH_LEDGER_SCHEMA, revision=INT)
        )
        return ChecksumLedger(
            log_table, f"{self.database}.monthly_ingestions", PERIOD_COLUMNS
        )

    @cached_property
    def file_ledger(self) -> ChecksumLedger:
        """``processed_files``: the lake files that were loaded into the feature table."""
        log_table = self.table(
            "file_ledger", build_schema(schemas.FILE_LEDGER_SCHEMA, revision=INT)
        )
        return ChecksumLedger(
            log_table, f"{self.database}.processed_files", ["file_name"]
        )

    @cached_property
    def rejected_files(self) -> QuarantineTable:
        """``rejected_files``: every version of a file that failed validation, with the reason."""
        return QuarantineTable(self.table("rejected_files", _REJECTED_FILE_SCHEMA))

    @cached_property
    def rejected_bars(self) -> QuarantineTable:
        """``rejected_bars``: incoming rows without a date or ticker."""
        return QuarantineTable(self.table("rejected_bars", _REJECTED_BAR_SCHEMA))

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Table:
        """Return the table ``name`` in this warehouse."""
        location = f"{self.root}/{name}"
        return Table(
            self.spark,
            f"{self.database}.{name}",
            location,
            schema,
            partition_by,
            sort_by,
        )
