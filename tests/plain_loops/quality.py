"""Reference audits of bars, files and loads. Each yields the rows of the query of the same name."""

import csv
import re
from collections import Counter
from datetime import timedelta
from hashlib import md5
from itertools import pairwise

from tests.plain_loops.basics import (
    KEY,
    PRICES,
    parse_row_dates,
    features,
    group_by,
    instant,
    is_finite,
    is_valid_price,
    aggregate_finite,
    get_values,
    to_sort_key,
    compute_ticker_series,
)

_COMPARED = ("daily_return", "trend_label", "ma10", "ma20", "volatility_10d")


def _index_by_key(rows) -> dict:
    return {get_values(row, *KEY): row for row in rows}


def _deduplicate_bars(incoming_bars) -> dict:
    keyed_bars = [bar for bar in incoming_bars if None not in get_values(bar, *KEY)]
    sort_columns = ("arrived_at", *PRICES, "volume", "name")
    return _index_by_key(
        sorted(keyed_bars, key=lambda bar: to_sort_key(*get_values(bar, *sort_columns)))
    )


def late_bar_repairs(stored_bars, incoming_bars):
    stored_features = _index_by_key(features(stored_bars))
    batch = _deduplicate_bars(incoming_bars)
    for rows in compute_ticker_series((_index_by_key(stored_bars) | batch).values()):
        distance = 20
        for row in rows:
            key = get_values(row, *KEY)
            distance = 0 if key in batch else distance + 1
            if 1 <= distance <= 19:
                yield *key, distance, *(
                    r[column]
                    for column in _COMPARED
                    for r in (stored_features[key], row)
                )


def point_in_time_features(stored_bars, incoming_bars):
    keyed_bars = [bar for bar in incoming_bars if None not in get_values(bar, *KEY)]
    for (ticker,), ticker_bars in group_by(keyed_bars, "ticker").items():
        stored = _index_by_key(bar for bar in stored_bars if bar["ticker"] == ticker)
        for start, end in pairwise(
            [*sorted({bar["arrived_at"] for bar in ticker_bars}), None]
        ):
            snapshot = stored | _deduplicate_bars(
                bar for bar in ticker_bars if bar["arrived_at"] <= start
            )
            latest = features(snapshot.values())[-1]
            yield ticker, start, end, *get_values(
                latest, "date", "source_file", "close", "prev_close", *_COMPARED
            )


def cold_start_impact(stored_bars):
    def differs(cold: float | None, warm: float | None) -> bool:
        if is_finite(cold) and is_finite(warm):
            return abs(cold - warm) > 1e-9 * abs(warm)
        return is_finite(cold) or is_finite(warm)

    warm_features = _index_by_key(features(stored_bars))
    for (file,), bars in group_by(stored_bars, "source_file").items():
        pairs = [
            (cold, warm_features[get_values(cold, *KEY)]) for cold in features(bars)
        ]
        yield (
            file,
            len(bars),
            sum(
                c["daily_return"] is None and w["daily_return"] is not None
                for c, w in pairs
            ),
            sum(c["trend_label"] != w["trend_label"] for c, w in pairs),
            sum(differs(c["ma20"], w["ma20"]) for c, w in pairs),
        )


def infer_raw_schemas(lake_files):
    type_checks = {
        "bigint": lambda text: re.fullmatch(r"[+-]?\d+", text)
        and -(2**63) <= int(text) < 2**63,
        "double": re.compile(
            r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)"
        ).fullmatch,
        "timestamp": instant,
    }
    for file in (file for file in lake_files if file["file_name"].endswith(".csv")):
        lines = filter(
            None, re.split(r"\r?\n", file["content"].removeprefix("\N{BOM}"))
        )
        header, *data = list(csv.reader(lines)) or [[]]
        for index, column in enumerate(header):
            values = [
                fields[index].strip(" ")
                for fields in data
                if "".join(fields[index:][:1])
            ]
            matching_types = [
                dtype
                for dtype, check in type_checks.items()
                if values and all(map(check, values))
            ]
            null_count = len(data) - len(values)
            yield file["file_name"], index + 1, column, [*matching_types, "string"][
                0
            ], null_count


def constraint_violations(stored_bars, incoming_bars):
    stored = _index_by_key(stored_bars)
    for key, rows in group_by(incoming_bars, *KEY).items():
        if None in key:
            yield *key, "null_key", len(rows)
            continue
        if len(rows) > 1:
            yield *key, "repeated_in_batch", len(rows)
        if key in stored:
            yield *key, "already_stored", len(rows)


def bar_quality_report(incoming_bars):
    def get_quality_flags(bar: dict) -> list[bool]:
        open_price, high, low, close = prices = get_values(bar, *PRICES)
        violations = [
            None in get_values(bar, "date", "ticker"),
            None in (*prices, bar["volume"]),
            any(price is not None and not is_valid_price(price) for price in prices),
            all(map(is_finite, prices))
            and not (low <= open_price <= high and low <= close <= high),
            (bar["volume"] or 0) < 0,
        ]
        return [*violations, not any(violations)]

    for (file,), bars in group_by(incoming_bars, "source_file").items():
        yield file, len(bars), *map(sum, zip(*map(get_quality_flags, bars)))


def cross_file_duplicates(stored_bars):
    for key, rows in group_by(stored_bars, "ticker", "date").items():
        if len(rows) > 1:
            files = sorted(row["source_file"] for row in rows)
            close_range = aggregate_finite(min, rows, "close"), aggregate_finite(
                max, rows, "close"
            )
            versions = {
                to_sort_key(*get_values(row, *PRICES, "volume")) for row in rows
            }
            yield *key, len(rows), files[0], files[-1], *close_range, len(versions) > 1


def series_gaps(stored_bars):
    market_days = {bar["date"].date() for bar in stored_bars}
    for (ticker,), rows in group_by(stored_bars, "ticker").items():
        for start, end in pairwise(sorted({row["date"] for row in rows})):
            if end - start > timedelta(hours=96):
                yield ticker, start, end, sum(
                    start.date() < day < end.date() for day in market_days
                )


def return_outliers(stored_bars):
    for prev_row, row in (
        pair for rows in compute_ticker_series(stored_bars) for pair in pairwise(rows)
    ):
        change = row["daily_return"]
        prev_volatility = prev_row["volatility_10d"]
        has_score = (
            is_finite(change) and is_finite(prev_volatility) and prev_volatility > 1e-6
        )
        if has_score and round(abs(change / prev_volatility), 6) > 5:
            yield *get_values(
                row, *KEY, "close"
            ), change, prev_volatility, change / prev_volatility


def lineage_audit(stored_bars, lake_files, file_ledger):
    files = [file for file in lake_files if file["file_name"].endswith(".csv")]
    lake_checksums = {
        file["file_name"]: md5(file["content"].encode()).hexdigest() for file in files
    }
    ledger_checksums = dict(
        get_values(entry, "file_name", "checksum") for entry in file_ledger
    )
    stored_counts = Counter(bar["source_file"] for bar in stored_bars)
    for name in {*lake_checksums, *ledger_checksums, *stored_counts}:
        if name not in ledger_checksums:
            status = "unrecorded" if stored_counts[name] else "waiting"
        elif name not in lake_checksums:
            status = "expired"
        else:
            status = (
                "current" if lake_checksums[name] == ledger_checksums[name] else "stale"
            )
        yield name, name in lake_checksums, name in ledger_checksums, stored_counts[
            name
        ], status


def source_snapshot_diff(source_history, source_refresh):
    values_by_key, counts = {}, [Counter(), Counter()]
    for snapshot, counter in zip((source_history, source_refresh), counts):
        for row in parse_row_dates(snapshot):
            text_values = row["ticker"] or None, row["name"] or None
            values = *get_values(row, "date", *PRICES, "volume"), *text_values
            values_by_key[to_sort_key(*values)] = values
            counter[to_sort_key(*values)] += 1
    for key, values in values_by_key.items():
        if counts[0][key] != counts[1][key]:
            yield *values, counts[0][key], counts[1][key]


def source_warehouse_reconciliation(source_history, stored_bars, month_ledger):
    source = group_by(
        (r for r in parse_row_dates(source_history) if r["ticker"] is not None),
        "ticker",
        "date",
    )
    stored = group_by(stored_bars, "ticker", "date")
    months = set(group_by(month_ledger, "year", "month"))
    tickers = {ticker for ticker, _ in source}
    status_counts = {}
    for ticker, date in {*source, *stored}:
        if ticker in tickers and (date.year, date.month) in months:
            source_closes, stored_closes = (
                [to_sort_key(r["close"]) for r in groups[ticker, date]]
                for groups in (source, stored)
            )
            status_index = (
                3
                if not source_closes
                else (
                    2
                    if not stored_closes
                    else int(max(source_closes) != max(stored_closes))
                )
            )
            status_counts.setdefault((ticker, date.year, date.month), [0] * 4)[
                status_index
            ] += 1
    yield from ((*key, *counts) for key, counts in status_counts.items())


def delivery_lateness(incoming_bars):
    delays_by_day = {}
    for (date, ticker, _), rows in group_by(incoming_bars, *KEY).items():
        if date is not None and ticker is not None:
            arrival = min(row["arrived_at"] for row in rows)
            delays_by_day.setdefault(arrival.date(), []).append(
                (arrival - date) / timedelta(days=1)
            )
    for day, delays in delays_by_day.items():
        yield day, len(delays), *(
            sum(d > limit for d in delays) for limit in (1, 7, 31, 366)
        ), max(delays)


def unknown_tickers(stored_bars, incoming_bars):
    known_tickers = {bar["ticker"] for bar in stored_bars}
    for ticker, count in Counter(bar["ticker"] for bar in incoming_bars).items():
        if ticker is not None and ticker not in known_tickers:
            matches = [
                name
                for name in known_tickers
                if name.strip(" ").upper() == ticker.strip(" ").upper()
            ]
            yield ticker, count, matches[0] if len(matches) == 1 else None
