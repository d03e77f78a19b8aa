"""Row-by-row reference implementations of time series, features and date parsing."""

import math
import re
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from itertools import pairwise

UP = "Uptrend"
DOWN = "Downtrend"
NEUTRAL = "Neutral"
PRICES = ("open", "high", "low", "close")
KEY = ("date", "ticker", "source_file")


def get_values(row: dict, *columns: str) -> tuple:
    return tuple(row[column] for column in columns)


def group_by(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[get_values(row, *columns)].append(row)
    return groups


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_valid_price(value: float | None) -> bool:
    return is_finite(value) and value > 0


def aggregate_finite(agg_func: Callable, rows: Iterable[dict], column: str):
    """Aggregate a column's finite values, or return None if there are none."""
    values = [row[column] for row in rows if is_finite(row[column])]
    return agg_func(values) if values else None


def to_sort_key(*values) -> tuple:
    """Build a sort key that orders nulls first and NaNs last, and treats NaNs as equal."""
    return tuple((0, 0) if v is None else (2, 0) if v != v else (1, v) for v in values)


def label_of(change: float | None) -> str:
    if change is None or -0.1 <= change <= 0.1:
        return NEUTRAL
    return DOWN if change < 0 else UP


def compute_ticker_series(bars: Iterable[dict]) -> list[list[dict]]:
    """Return each ticker's bars in chronological order, with features added."""
    result = []
    for ticker_bars in group_by(bars, "ticker").values():
        rows, prev_close = [], None
        for bar in sorted(
            ticker_bars, key=lambda bar: get_values(bar, "date", "source_file")
        ):
            close = bar["close"]
            change = (
                (close - prev_close) / prev_close * 100
                if prev_close and close is not None
                else None
            )
            rows.append(row := bar | {"prev_close": prev_close, "daily_return": change})
            row |= {"trend_label": label_of(change), "volatility_10d": None}
            row |= {"year": bar["date"].year, "month": bar["date"].month}
            for window_size in (10, 20):
                closes = [
                    r["close"] for r in rows[-window_size:] if r["close"] is not None
                ]
                row[f"ma{window_size}"] = sum(closes) / len(closes) if closes else None
            returns = [
                r["daily_return"] for r in rows[-10:] if r["daily_return"] is not None
            ]
            if len(returns) > 1:
                all_finite = all(map(math.isfinite, returns))
                row["volatility_10d"] = (
                    statistics.stdev(returns) if all_finite else math.nan
                )
            prev_close = close
        result.append(rows)
    return result


def features(bars: Iterable[dict]) -> list[dict]:
    return [row for rows in compute_ticker_series(bars) for row in rows]


def compute_daily_returns(bars: Iterable[dict]) -> list[dict]:
    """Compute each ticker's day-over-day returns in chronological order."""
    returns = []
    for rows in compute_ticker_series(bars):
        closes = {
            row["date"].date(): row["close"]
            for row in rows
            if is_valid_price(row["close"])
        }
        for (_, prev_close), (day, close) in pairwise(closes.items()):
            change = (close - prev_close) / prev_close * 100
            returns.append(
                {
                    "ticker": rows[0]["ticker"],
                    "day": day,
                    "close": close,
                    "change": change,
                }
            )
    return returns


def instant(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    if not re.fullmatch(pattern, text := (text or "").strip(" ")):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_row_dates(source_rows: Iterable[dict]) -> list[dict]:
    return [
        row | {"date": date} for row in source_rows if (date := instant(row["date"]))
    ]
