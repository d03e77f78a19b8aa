"""Ingestion of historical vendor data into monthly chunks in the lake."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    nullif,
    struct,
)

from barflow.functions.dates import (
    Month,
    in_months,
    collect_months,
    parse_timestamp,
    with_period,
)
from barflow.functions.fingerprints import fingerprint
from barflow.schemas import BAR_SCHEMA, PERIOD_COLUMNS
from barflow.sources import chunks
from barflow.sources.lake import Lake
from barflow.warehouse.ledger import UNCHANGED, ChecksumLedger, compare_checksums


def parse_source_rows(source: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse ``date`` as a timestamp, drop rows with invalid dates, and add the UTC year and month."""
    # Predicate pushdown would copy the parsing into every filter on the date or month. Spark cannot
    # push these filters below a generator, so explode ensures each string is parsed only once.
    timestamp = explode(array(parse_timestamp(col("date"), date_formats)))
    return with_period(source.withColumn("date", timestamp).filter(isnotnull("date")))


def parse_source_bars(source: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Convert empty tickers and names to null, then apply :func:`parse_source_rows`.

    This matches CSV chunks, which cannot distinguish an empty string from null.
    """
    empty_to_null = {name: nullif(name, lit("")) for name in ("ticker", "name")}
    return parse_source_rows(source.withColumns(empty_to_null), date_formats)


def get_high_water_mark(ledger_df: DataFrame) -> Month | None:
    """Return the ledger's latest month, regardless of processing time, or None if it is empty."""
    latest = ledger_df.agg(F.max(struct(*PERIOD_COLUMNS))).first()[0]
    return Month(*latest) if latest else None


def get_pending_months(
    available: Iterable[Month], ledger_df: DataFrame, limit: int | None = 1
) -> list[Month]:
    """Return the earliest ``limit`` available months (all if None) after the high-water mark."""
    high_water_mark = get_high_water_mark(ledger_df)
    return sorted(
        month
        for month in available
        if high_water_mark is None or month > high_water_mark
    )[:limit]


def compute_month_checksums(bars: DataFrame) -> DataFrame:
    """Compute each month's ``row_count`` and a ``checksum`` that ignores row order and date format."""
    return bars.groupBy(*PERIOD_COLUMNS).agg(
        count("*").alias("row_count"), fingerprint(*BAR_SCHEMA.names).alias("checksum")
    )


def publish_months(bars: DataFrame, lake: Lake, months: Sequence[Month]) -> None:
    """Publish a chunk for each of ``months`` that has neither a chunk nor a plain file yet."""
    chunks.publish_missing_months(lake, bars, months)


def record_months(
    lake: Lake,
    ledger: ChecksumLedger,
    months: Sequence[Month],
    at: datetime | None = None,
) -> None:
    """Record published months. Checksums are computed from the chunks, so they match the lake."""
    if months:
        ledger.record(
            compute_month_checksums(
                chunks.read_chunks(lake, months).filter(in_months(months))
            ),
            at,
        )


def ingest_months(
    bars: DataFrame,
    lake: Lake,
    ledger: ChecksumLedger,
    limit: int | None = 1,
    at: datetime | None = None,
) -> list[Month]:
    """Publish, record and return the next ``limit`` pending months (all if None).

    Months at or before the high-water mark are never reprocessed. A month that an interrupted run
    published but did not record is recorded without being rewritten.
    """
    months = get_pending_months(collect_months(bars), ledger.read(), limit)
    publish_months(bars, lake, months)
    record_months(lake, ledger, months, at)
    return months


def ingest_revisions(
    bars: DataFrame, lake: Lake, ledger: ChecksumLedger, at: datetime | None = None
) -> dict[Month, str]:
    """Compare each downloaded month's checksum with the ledger, and republish those that differ.

    Returns each month's status: new, changed or unchanged. Months missing from the download are
    left untouched.
    """
    comparison = compare_checksums(
        compute_month_checksums(bars), ledger.read(), PERIOD_COLUMNS
    ).collect()
    statuses = {Month(row.year, row.month): row.status for row in comparison}
    revised_months = [
        month for month, status in statuses.items() if status != UNCHANGED
    ]
    if revised_months:
        chunks.overwrite_chunks(
            lake, bars.filter(in_months(revised_months)), chunks.month_chunk_name()
        )
    record_months(lake, ledger, revised_months, at)
    return statuses
