"""Streaming jobs that handle late, duplicate and corrected bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, isnull, sha2, struct, to_json, unhex

from barflow.analytics.summaries import candle_aggregates
from barflow.functions.dates import (
    in_months,
    collect_months,
    utc_day,
    utc_week_start,
    with_period,
)
from barflow.operators.keys import deduplicate, has_complete_key, version_sort_key
from barflow.schemas import (
    BAR_KEY,
    DOUBLE,
    INCOMING_BAR_SCHEMA,
    INT,
    LONG,
    PERIOD_COLUMNS,
    PRICE_COLUMNS,
    STORED_BAR_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from barflow.session import checkpointed, stage_to_parquet
from barflow.streaming.runs import run_available_now, for_each_batch
from barflow.warehouse.catalog import Warehouse
from barflow.warehouse.table import Table

_APPLIED_VERSION_SCHEMA = build_schema(INCOMING_BAR_SCHEMA, year=INT, month=INT)

WEEKLY_CANDLE_SCHEMA = build_schema(
    ticker=TEXT,
    week_start=TIMESTAMP,
    **dict.fromkeys(PRICE_COLUMNS, DOUBLE),
    volume=LONG,
    bar_count=LONG
)


def write_deduplicated_stream(
    stream: DataFrame, output_path: str, checkpoint: str
) -> None:
    """Append each version of a bar to the Parquet directory ``output_path`` exactly once.

    Rows that differ only in ``arrived_at`` are duplicates, however far apart they arrive. The state
    store holds each version's key and a digest of its values, since names can be long.
    """
    # Adding zero normalizes -0.0 to 0.0 so equal prices have the same digest.
    values = struct(
        *((col(name) + 0.0).alias(name) for name in PRICE_COLUMNS), "volume", "name"
    )
    versions = (
        stream.filter(has_complete_key())
        .withColumn("digest", unhex(sha2(to_json(values), 256)))
        .dropDuplicates([*BAR_KEY, "digest"])
        .select(STORED_BAR_SCHEMA.names)
    )
    run_available_now(
        versions,
        checkpoint,
        lambda writer: writer.format("parquet").option("path", output_path),
    )


def maintain_features(stream: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Update the feature table to match a full recompute over each streamed bar's latest version."""
    for_each_batch(
        stream, checkpoint, lambda batch: upsert_newer_versions(warehouse, batch)
    )


def upsert_newer_versions(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert the rows of ``batch`` that supersede all previously applied versions of their key.

    The applied versions table grows with the number of bars, so it is partitioned by month and each
    batch reads only the months it touches. It is written last, which makes replays idempotent.
    """
    batch = stage_to_parquet(batch, "deliveries")
    warehouse.rejected_bars.add(batch.filter(~has_complete_key()))
    applied_table = warehouse.table(
        "applied_versions", _APPLIED_VERSION_SCHEMA, PERIOD_COLUMNS
    )

    incoming = with_period(deduplicate(batch))
    existing = applied_table.read().filter(
        in_months(collect_months(with_period(batch.filter(has_complete_key()))))
    )
    latest_applied = existing.groupBy(*BAR_KEY).agg(
        F.max(version_sort_key(existing)).alias("best")
    )
    updates = checkpointed(
        incoming.join(latest_applied, list(BAR_KEY), "left")
        .filter(isnull("best") | (version_sort_key(incoming) > col("best")))
        .drop("best")
    )
    if not updates.isEmpty():
        warehouse.features.merge(updates.select(STORED_BAR_SCHEMA.names))
        applied_table.append(updates)


def get_weekly_candle_table(warehouse: Warehouse) -> Table:
    """Return the ``weekly_candles`` table, partitioned by the month in which each week starts."""
    schema = build_schema(WEEKLY_CANDLE_SCHEMA, period=TEXT)
    return warehouse.table(
        "weekly_candles", schema, ["period"], ["ticker", "week_start"]
    )


def maintain_weekly_candles(
    stream: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Upsert one candle per ticker and UTC week as new bars arrive.

    The stateful aggregation emits full candles, so replaying a batch does not double-count bars.
    """
    table = get_weekly_candle_table(warehouse)
    key_columns = ["ticker", "week_start"]
    candles = (
        stream.withColumn("week_start", utc_week_start("date"))
        .groupBy(key_columns)
        .agg(*candle_aggregates())
        .withColumn("period", date_format(utc_day("week_start"), "yyyy-MM"))
    )
    for_each_batch(
        candles,
        checkpoint,
        lambda batch: table.upsert(checkpointed(batch), key_columns),
    )
