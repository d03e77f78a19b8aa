"""Timestamp parsing and formatting, and helpers for UTC days, weeks and months."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    timestamp_add,
    timestamp_seconds,
    trim,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# Components of an accepted ISO timestamp. Spark's cast validates that the date exists.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_ZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_MAX_OFFSET_HOURS = 18


class Month(NamedTuple):
    """A UTC calendar month that sorts chronologically and formats as ``YYYY-MM``."""

    year: int
    month: int

    @classmethod
    def parse(cls, period: str) -> "Month":
        """Parse a ``YYYY-MM`` string."""
        year, month = map(int, period.split("-"))
        if not 1 <= month <= 12:
            raise ValueError(f"{period!r} is not a month")
        return cls(year, month)

    @classmethod
    def of(cls, timestamp: datetime) -> "Month":
        """Return the UTC month containing ``timestamp``."""
        utc = as_utc(timestamp)
        return cls(utc.year, utc.month)

    @property
    def number(self) -> int:
        """The month as a ``YYYYMM`` integer, matching :func:`month_number`."""
        return self.year * 100 + self.month

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``text`` as a timestamp, returning null for invalid input.

    Accepts ``YYYY-MM-DD``, optionally with ``HH:MM:SS``, fractional seconds and a time zone (UTC by
    default). Surrounding spaces are ignored. ``formats`` lists fallback Spark datetime patterns,
    which are tried in order and must not include a time zone.
    """
    trimmed = trim(text)
    with_tz = (
        when(trimmed.rlike(rf"\A{_DATE_PATTERN}\z"), concat(trimmed, lit("T00:00:00Z")))
        .when(
            trimmed.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN}\z"),
            trimmed,
        )
        .when(
            trimmed.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            concat(trimmed, lit("Z")),
        )
    )
    return coalesce(
        with_tz.try_cast("timestamp"), *(_parse_as(trimmed, fmt) for fmt in formats)
    )


def _parse_as(text: Column, pattern: str) -> Column:
    timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return when(F.year(utc_day(timestamp)).between(1, 9999), timestamp)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a string that round-trips through :func:`parse_timestamp`.

    The output is in UTC, except for timestamps just outside years 1 to 9999, which use the maximum
    UTC offset to keep the year in range.
    """
    year = F.year(utc_day(timestamp))
    hours = (
        when(year < 1, _MAX_OFFSET_HOURS)
        .when(year > 9999, -_MAX_OFFSET_HOURS)
        .otherwise(0)
    )
    micros = unix_micros(timestamp) + hours * (MICROS_PER_DAY // 24)
    local_time = timestamp_add(
        "MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    tz_suffix = when(hours == 0, "Z").otherwise(format_string("%+03d:00", hours))
    return concat(local_time.cast("string"), tz_suffix)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its week (Monday 00:00 UTC)."""
    day = utc_day(timestamp)
    return timestamp_seconds(
        (unix_date(day) - weekday(day)).cast("long") * SECONDS_PER_DAY
    )


def with_period(df: DataFrame, timestamp_col: str = "date") -> DataFrame:
    """Add or replace the ``year`` and ``month`` columns, derived from ``timestamp_col`` in UTC."""
    day = utc_day(timestamp_col)
    return df.withColumns({"year": F.year(day), "month": F.month(day)})


def month_number() -> Column:
    """Combine ``year`` and ``month`` into a sortable ``YYYYMM`` integer, such as 202401."""
    return col("year") * 100 + col("month")


def period_key() -> Column:
    """Format ``year`` and ``month`` as ``YYYY-MM``, returning null if ``year`` is null."""
    return when(col("year").isNotNull(), format_string("%04d-%02d", "year", "month"))


def in_months(months: Iterable[Month]) -> Column:
    """Build a filter for ``months`` that enables partition pruning on month-partitioned tables."""
    return month_number().isin([month.number for month in months])


def collect_months(df: DataFrame) -> list[Month]:
    """Collect the sorted, distinct months in ``df``. Result size is bounded by the date range."""
    return sorted(
        Month(*row) for row in df.select("year", "month").distinct().collect()
    )
