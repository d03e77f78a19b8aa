"""Reconcile bars across pipeline stages to find where data was lost or changed.

The inputs are unioned and grouped rather than joined, which needs only one pre-aggregated shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from barflow.functions.dates import (
    in_months,
    collect_months,
    parse_timestamp,
    period_key,
    with_period,
)
from barflow.operators.columns import union_by_name
from barflow.operators.skew import lookup_join
from barflow.schemas import BAR_SCHEMA, PERIOD_COLUMNS
from barflow.session import checkpointed


def profile_date_formats(source_df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Return each distinct date string with its detected format, timestamp, month and row count.

    The ``form`` column is ``iso``, the name of one of the extra ``formats``, or ``invalid``. Rows
    are aggregated first, so each distinct string is parsed only once.
    """
    date_text = col("date_text")
    format_cases = [
        when(parse_timestamp(date_text, patterns).isNotNull(), name)
        for name, patterns in {
            "iso": [],
            **{n: [p] for n, p in formats.items()},
        }.items()
    ]
    parsed_df = (
        source_df.groupBy(coalesce("date", lit("")).alias("date_text"))
        .agg(count("*").alias("row_count"))
        .withColumn("form", coalesce(*format_cases, lit("invalid")))
        .withColumn("date", parse_timestamp(date_text, list(formats.values())))
    )
    return with_period(parsed_df).select(
        "date_text",
        "form",
        "date",
        *PERIOD_COLUMNS,
        period_key().alias("period"),
        "row_count"
    )


def build_file_lineage(
    lake_df: DataFrame, ledger_df: DataFrame, bars_df: DataFrame
) -> DataFrame:
    """Return every file found in the lake, ledger or warehouse, with its ``status``.

    A file in the ledger is ``current``, ``stale`` if its checksum has changed, or ``expired`` if it
    is no longer in the lake. Any other file is ``unrecorded`` if it has stored rows, and
    ``waiting`` otherwise.
    """
    combined_df = union_by_name(
        lake_df.select("file_name", col("checksum").alias("found")),
        ledger_df.select("file_name", col("checksum").alias("recorded")),
        bars_df.groupBy(col("source_file").alias("file_name")).agg(
            count("*").alias("rows")
        ),
    )
    files_df = combined_df.groupBy("file_name").agg(
        (count("found") > 0).alias("in_lake"),
        (count("recorded") > 0).alias("in_ledger"),
        zeroifnull(F.sum("rows")).alias("stored_rows"),
        (F.max("found") == F.max("recorded")).alias("is_current"),
    )
    status = (
        when(col("is_current"), "current")
        .when(col("in_ledger") & col("in_lake"), "stale")
        .when(col("in_ledger"), "expired")
        .when(col("stored_rows") > 0, "unrecorded")
        .otherwise("waiting")
    )
    return files_df.withColumn("status", status).drop("is_current")


def diff_snapshots(history_df: DataFrame, refresh_df: DataFrame) -> DataFrame:
    """Return the distinct bars whose row counts differ between two snapshots, with both counts."""
    combined_df = union_by_name(
        history_df.withColumn("is_refresh", lit(False)),
        refresh_df.withColumn("is_refresh", lit(True)),
    )
    return (
        combined_df.groupBy(BAR_SCHEMA.names)
        .agg(
            count_if(~col("is_refresh")).alias("history_count"),
            count_if("is_refresh").alias("refresh_count"),
        )
        .filter(col("history_count") != col("refresh_count"))
    )


def reconcile_source_with_warehouse(
    source_df: DataFrame, stored_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Count matching, differing, missing and extra bars per source ticker and recorded month.

    Bars are keyed by ticker and timestamp. If a side has duplicates, its maximum close is compared.
    """
    source_df = source_df.dropna(subset="ticker")
    tickers_df = checkpointed(source_df.select("ticker").distinct())
    stored_df = with_period(lookup_join(stored_df, tickers_df, ["ticker"], "left_semi"))
    key_columns = ["ticker", *PERIOD_COLUMNS, "date"]
    is_stored = col("is_stored")
    comparison_df = (
        union_by_name(
            source_df.select(*key_columns, "close", lit(False).alias("is_stored")),
            stored_df.select(*key_columns, "close", lit(True).alias("is_stored")),
        )
        .filter(in_months(collect_months(ledger_df)))
        .groupBy(key_columns)
        .agg(
            bool_and(~is_stored).alias("is_missing"),
            bool_and(is_stored).alias("is_extra"),
            F.max(when(is_stored, col("close")))
            .eqNullSafe(F.max(when(~is_stored, col("close"))))
            .alias("is_equal"),
        )
    )
    on_both_sides = ~col("is_missing") & ~col("is_extra")
    return comparison_df.groupBy("ticker", *PERIOD_COLUMNS).agg(
        count_if(on_both_sides & col("is_equal")).alias("matching_bars"),
        count_if(on_both_sides & ~col("is_equal")).alias("differing_bars"),
        count_if("is_missing").alias("missing_bars"),
        count_if("is_extra").alias("extra_bars"),
    )
