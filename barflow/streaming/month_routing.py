"""Route a stream of vendor rows into monthly CSV partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, when, xxhash64

from barflow.functions.dates import (
    Month,
    month_number,
    parse_timestamp,
    period_key,
    with_period,
)
from barflow.operators.columns import conform_to_schema
from barflow.schemas import INT, SOURCE_SCHEMA, TEXT, build_schema
from barflow.sources import csv_format
from barflow.streaming.runs import run_available_now

PUBLISHED = "published"
LATE = "late"
INVALID = "invalid"

_CSV_SCHEMA = build_schema(SOURCE_SCHEMA, year=INT, month=INT)
_ROUTED_ROW_SCHEMA = build_schema(_CSV_SCHEMA, route=TEXT, period=TEXT)


def route_by_month(
    stream: DataFrame,
    high_water_mark: Month | None,
    output_path: str,
    checkpoint: str,
    max_writers: int | None = None,
) -> None:
    """Append each row to ``route=<route>/period=<YYYY-MM>`` under ``output_path``.

    Rows after ``high_water_mark`` are published. Rows for already ingested months go to
    ``route=late``, and rows without a valid date to ``route=invalid``. One file sink commits all
    three routes atomically, so a restart neither drops nor duplicates rows. Each output partition
    is written by at most ``max_writers`` tasks per batch, by default a quarter of the cores.
    """
    max_writers = max_writers or max(
        stream.sparkSession.sparkContext.defaultParallelism // 4, 1
    )
    parsed = with_period(
        stream.withColumn("instant", parse_timestamp(col("date"))), "instant"
    )
    is_late = (
        month_number() <= high_water_mark.number if high_water_mark else lit(False)
    )
    route = when(isnull("instant"), INVALID).when(is_late, LATE).otherwise(PUBLISHED)
    routed = (
        parsed.withColumns(
            {"route": route, "period": coalesce(period_key(), lit("none"))}
        )
        .select(_ROUTED_ROW_SCHEMA.names)
        .repartition(
            "route", "period", pmod(xxhash64(*SOURCE_SCHEMA.names), lit(max_writers))
        )
        .withColumnsRenamed(csv_format.HEADER_NAME_MAP)
    )
    options = {**csv_format.WRITE_OPTIONS, "path": output_path}
    run_available_now(
        routed,
        checkpoint,
        lambda writer: writer.format("csv")
        .options(**options)
        .partitionBy("route", "period"),
    )


def read_routed(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the committed rows from all routes, including the ``route`` and ``period`` columns."""
    df = (
        spark.read.options(**csv_format.READ_OPTIONS)
        .schema(_CSV_SCHEMA)
        .csv(output_path)
    )
    return conform_to_schema(df, _ROUTED_ROW_SCHEMA)
