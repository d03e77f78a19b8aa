"""An external Parquet table registered in the session catalog."""

import json
from collections.abc import Mapping, Sequence
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from barflow.operators.columns import conform_to_schema
from barflow.schemas import DOUBLE
from barflow.session import (
    new_write_attempt_options,
    checkpoint_with_metrics,
    overridden,
)
from barflow.sources import paths
from barflow.warehouse.journal import Journal

_WRITE_SETTINGS = {
    # Unlike Spark's default timestamp encoding, this one lets date filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Keep input splits small: rewrite tasks sort their rows, using several times the on-disk size.
    "spark.sql.files.maxPartitionBytes": "32m",
}
_MAX_ROWS_PER_FILE = 1_000_000


class Table:
    """An external table, created if absent. Missing columns are added and existing rows are kept.

    The files at ``location`` are the source of truth, so a fresh catalog can recover the table.
    A write becomes visible only when its job commits. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.schema = schema
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        # Double columns have too high a cardinality for dictionary encoding to be worth its cost.
        self._settings = _WRITE_SETTINGS | {
            f"parquet.enable.dictionary#{field.name}": "false"
            for field in schema
            if field.dataType == DOUBLE
        }
        if spark.catalog.tableExists(name):
            self._check_location()
            self._add_missing_columns()
        else:
            self._register()
        self._journal = Journal(spark, f"{location}_rewrite")

    def read(self) -> DataFrame:
        """Refresh the table and return its current contents."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._insert(df, overwrite=False)

    def append_if_any(self, df: DataFrame) -> None:
        """Append ``df``, skipping the write if it is empty. It may be derived from this table."""
        df, row_count = checkpoint_with_metrics(df, count("*"))
        if row_count:
            self._insert(
                df.coalesce(ceil(row_count / _MAX_ROWS_PER_FILE)),
                False,
                rebalance=False,
            )

    def replace_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table."""
        if not self._partition_by:
            raise ValueError(f"{self.name} has no partitions")
        self._insert(df, overwrite=True, rebalance=rebalance)

    def write_copy(self, df: DataFrame, location: str, rebalance: bool = True) -> None:
        """Overwrite another directory with ``df``, using this table's layout."""
        writer = self._arranged(df, rebalance).write.option(
            "partitionOverwriteMode", "static"
        )
        with overridden(df.sparkSession, self._settings):
            writer.partitionBy(self._partition_by).mode("overwrite").parquet(location)

    def replace_from_copy(self, location: str) -> None:
        """Replace partitions by moving in the directories written by :meth:`write_copy`.

        Each move is atomic, so calling this again after a crash moves the remaining partitions.
        """
        partition_specs = {"": {}}
        for name in self._partition_by:
            partition_specs = {
                f"{parent}/{dir_name}": spec
                | {name: unquote(dir_name.partition("=")[2])}
                for parent, spec in partition_specs.items()
                for dir_name in paths.iter_dir_names(
                    self.spark, location + parent, f"{name}="
                )
            }
        if partition_specs:
            partition_clauses = " ".join(
                map(_partition_clause, partition_specs.values())
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
            )
        for partition_dir, spec in sorted(partition_specs.items()):
            self.empty_partition(**spec)
            paths.rename(
                self.spark, location + partition_dir, self.location + partition_dir
            )

    def rewrite(self, df: DataFrame) -> None:
        """Like :meth:`replace_partitions`, but staged so that a crash cannot lose a partition.

        Call :meth:`finish_rewrite` before deriving ``df`` from this table.
        """
        self.write_copy(df, self._journal.staging)
        self._journal.begin()
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete any pending :meth:`rewrite` whose data is already staged."""
        if self._journal.unfinished() is not None:
            self.replace_from_copy(self._journal.staging)
            self._journal.finish()

    def empty_partition(self, **values: int | str) -> None:
        """Truncate one partition, which :meth:`replace_partitions` cannot do."""
        nulls = ", ".join(
            "NULL" for name in self._columns() if name not in self._partition_by
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {_partition_clause(values)} SELECT {nulls} WHERE false"
        )

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Update or insert rows by key, rewriting only the affected partitions.

        The key must determine the table's single partition column. ``df`` is read three times.
        """
        self.finish_rewrite()
        (partition_column,) = self._partition_by
        affected_partitions = [
            row[0] for row in df.select(partition_column).distinct().collect()
        ]
        if affected_partitions:
            existing_df = self.read().filter(
                col(partition_column).isin(affected_partitions)
            )
            self.rewrite(
                existing_df.join(df, list(key_columns), "left_anti").unionByName(df)
            )

    def _columns(self) -> list[str]:
        return self.spark.table(self.name).columns

    def _arranged(self, df: DataFrame, rebalance: bool) -> DataFrame:
        df = conform_to_schema(df, self.schema).select(self._columns())
        if rebalance:
            # Rebalancing coalesces a small partition into one file and splits a large one.
            df = df.hint("rebalance", *self._partition_by)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        return df

    def _insert(self, df: DataFrame, overwrite: bool, rebalance: bool = True) -> None:
        with overridden(df.sparkSession, self._settings | new_write_attempt_options()):
            self._arranged(df, rebalance).write.insertInto(
                self.name, overwrite=overwrite
            )

    def _register(self) -> None:
        paths.make_dirs(self.spark, self.location)
        partitioning = ""
        if self._partition_by:
            partitioning = f"PARTITIONED BY ({', '.join(self._partition_by)})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partitioning} LOCATION {{location}}",
            location=paths.qualify_path(self.spark, self.location),
        )
        if self._partition_by and paths.is_file_or_nonempty_dir(
            self.spark, self.location
        ):
            self.spark.catalog.recoverPartitions(self.name)

    def _check_location(self) -> None:
        metadata_json = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).first()[0]
        table_uri = json.loads(metadata_json)["location"]
        variants = [
            paths.qualify_path(self.spark, uri)
            for uri in (table_uri, unquote(table_uri))
        ]
        if paths.qualify_path(self.spark, self.location) not in variants:
            raise ValueError(f"{self.name} already names the table at {table_uri}")

    def _add_missing_columns(self) -> None:
        existing = self._columns()
        missing = StructType(
            [field for field in self.schema if field.name not in existing]
        )
        if missing:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({missing.toDDL()})")


def _partition_clause(values: Mapping[str, int | str]) -> str:
    return f"PARTITION ({', '.join(f'{name} = {value!r}' for name, value in values.items())})"
