"""Input tables for the named queries, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from barflow import schemas

TABLE_SCHEMAS = {
    "stored_bars": schemas.STORED_BAR_SCHEMA,
    "incoming_bars": schemas.INCOMING_BAR_SCHEMA,
    "source_history": schemas.SOURCE_SCHEMA,
    "source_refresh": schemas.SOURCE_SCHEMA,
    "lake_files": schemas.LAKE_FILE_SCHEMA,
    "lake_updates": schemas.LAKE_FILE_SCHEMA,
    "file_ledger": schemas.FILE_LEDGER_SCHEMA,
    "month_ledger": schemas.MONTH_LEDGER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bars stored in the warehouse, the input to most queries."""
    return read_table(spark, data_dir, "stored_bars")
