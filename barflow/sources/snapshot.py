"""Read the vendor's full price history and land it as a write-once snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    lit,
    raise_error,
    when,
)

from barflow.functions.dates import (
    Month,
    format_iso_timestamp,
    parse_timestamp,
    period_key,
    with_period,
)
from barflow.functions.numbers import NUMBER_PARSERS
from barflow.operators.columns import (
    conform_to_schema,
    create_empty_df,
    normalize_columns,
)
from barflow.schemas import SOURCE_SCHEMA
from barflow.session import new_write_attempt_options
from barflow.sources import csv_format, paths
from barflow.sources.vendor_csv import read_csv_text

# Partition value for rows that cannot be loaded, in a snapshot partitioned by month.
QUARANTINE = "quarantine"


def read_vendor_source(spark: SparkSession, location: str) -> DataFrame:
    """Read the vendor's history as Parquet if named ``*.parquet``, otherwise as CSV with a header.

    Dates are returned as strings. Columns are matched by name, ignoring case and order. A missing
    source, unknown column or malformed number raises an error. In CSV, markers such as ``null``
    and ``N/A`` are read as null.
    """
    if location.rstrip("/").endswith(".parquet"):
        return conform_to_schema(spark.read.parquet(location), SOURCE_SCHEMA)

    df = normalize_columns(read_csv_text(spark, location), SOURCE_SCHEMA)
    numeric_columns = {
        name: _parse_number_or_raise(name)
        for name in NUMBER_PARSERS
        if name in df.columns
    }
    return conform_to_schema(df.withColumns(numeric_columns), SOURCE_SCHEMA)


def snapshot_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a complete snapshot exists at ``location``. Raise if partially committed."""
    if not paths.exists(spark, f"{location}/_temporary"):
        return paths.is_file_or_nonempty_dir(spark, location)
    if any(name[0] not in "_." for name in paths.iter_dir_names(spark, location)):
        raise RuntimeError(
            f"The write to {location} was killed while committing; land elsewhere"
        )
    return False


def land_snapshot(source: DataFrame, location: str) -> bool:
    """Write ``source`` as CSV with a header unless a snapshot exists. Return True if written."""
    return _write_snapshot(conform_to_schema(source, SOURCE_SCHEMA), location)


def land_by_month(
    source: DataFrame, location: str, date_formats: Sequence[str] = ()
) -> bool:
    """Like :func:`land_snapshot`, but partitioned by UTC month so months can be read separately.

    Dates matching one of ``date_formats`` are normalized to ISO format. Rows with an invalid date
    or a missing ticker go to the :data:`QUARANTINE` partition.
    """
    df = conform_to_schema(source, SOURCE_SCHEMA)
    df = df.withColumn("instant", parse_timestamp(col("date"), date_formats))
    if date_formats:
        is_custom_format = isnotnull("instant") & parse_timestamp(col("date")).isNull()
        iso_date = format_iso_timestamp("instant")
        df = df.withColumn(
            "date", when(is_custom_format, iso_date).otherwise(col("date"))
        )
    period = coalesce(when(col("ticker") != "", period_key()), lit(QUARANTINE))
    df = with_period(df, "instant").select(*SOURCE_SCHEMA.names, period.alias("period"))
    return _write_snapshot(df.hint("rebalance", "period"), location, "period")


def list_landed_months(spark: SparkSession, location: str) -> list[Month]:
    """List a snapshot's month partitions in order, without reading any data."""
    periods = (
        name.removeprefix("period=")
        for name in paths.iter_dir_names(spark, location, "period=")
    )
    return sorted(Month.parse(period) for period in periods if period != QUARANTINE)


def read_snapshot(
    spark: SparkSession, location: str, periods: Sequence[Month | str] | None = None
) -> DataFrame:
    """Read a landed snapshot, or only the given ``periods`` of one partitioned by month.

    Empty strings are read as null; all other values round-trip unchanged.
    """
    input_paths = (
        [location]
        if periods is None
        else [f"{location}/period={period}" for period in periods]
    )
    if not input_paths:
        return create_empty_df(spark, SOURCE_SCHEMA)
    reader = spark.read.options(**csv_format.READ_OPTIONS).schema(SOURCE_SCHEMA)
    return reader.csv(input_paths).select(SOURCE_SCHEMA.names)


def _parse_number_or_raise(name: str) -> Column:
    error = raise_error(format_string(f"The source has '%s' as a {name}", name))
    return when(isnotnull(name), coalesce(NUMBER_PARSERS[name](col(name)), error))


def _write_snapshot(df: DataFrame, location: str, *partition_by: str) -> bool:
    if snapshot_exists(df.sparkSession, location):
        return False
    writer = df.withColumnsRenamed(csv_format.HEADER_NAME_MAP).write.mode("append")
    writer.options(**csv_format.WRITE_OPTIONS, **new_write_attempt_options())
    writer.partitionBy(list(partition_by)).csv(location)
    return True
