"""Reference dashboards and baseline models. Each yields the expected rows of the same-named query."""

import statistics
from collections import Counter
from itertools import groupby, pairwise
from operator import itemgetter

from barflow.schemas import FEATURE_SCHEMA
from tests.plain_loops.basics import (
    DOWN,
    KEY,
    NEUTRAL,
    UP,
    compute_daily_returns,
    features,
    group_by,
    is_finite,
    is_valid_price,
    label_of,
    aggregate_finite,
    get_values,
    compute_ticker_series,
)


def trend_rollup(stored_bars):
    bars = [
        row | {"period": period}
        for row in features(stored_bars)
        for period in (f"{row['date']:%Y-%m}", f"{row['date']:%Y}", "all")
    ]
    period_counts = Counter(row["period"] for row in bars)
    for (period, label), rows in group_by(bars, "period", "trend_label").items():
        counts = (
            len(rows),
            len(rows) / period_counts[period],
            len(group_by(rows, "ticker")),
        )
        mean_return = aggregate_finite(statistics.fmean, rows, "daily_return")
        yield period, label, *counts, mean_return, aggregate_finite(sum, rows, "volume")


def monthly_ticker_summary(stored_bars):
    aggregations = {
        "open": itemgetter(0),
        "high": max,
        "low": min,
        "close": itemgetter(-1),
        "volume": sum,
    }
    for key, rows in group_by(features(stored_bars), "ticker", "year", "month").items():
        label_counts = Counter(row["trend_label"] for row in rows)
        ohlcv = (
            aggregate_finite(agg_func, rows, column)
            for column, agg_func in aggregations.items()
        )
        yield *key, *ohlcv, len(rows), label_counts[UP], label_counts[DOWN]


def latest_ticker_snapshot(stored_bars):
    for rows in compute_ticker_series(stored_bars):
        yield *get_values(rows[-1], *FEATURE_SCHEMA.names), len(rows), rows[0]["date"]


def month_end_features(stored_bars):
    months = {(bar["date"].year, bar["date"].month) for bar in stored_bars}
    output_columns = ("date", "close", "trend_label", "ma10", "ma20", "volatility_10d")
    for rows in compute_ticker_series(stored_bars):
        for month in months:
            for latest in [
                row for row in rows if get_values(row, "year", "month") <= month
            ][-1:]:
                is_forward_filled = get_values(latest, "year", "month") < month
                yield latest["ticker"], *month, *get_values(
                    latest, *output_columns
                ), is_forward_filled


def daily_market_breadth(stored_bars):
    advance_decline_line = 0
    for (day,), rows in sorted(
        group_by(compute_daily_returns(stored_bars), "day").items()
    ):
        returns = [row["change"] for row in rows]
        label_counts = Counter(map(label_of, returns))
        advance_decline_line += label_counts[UP] - label_counts[DOWN]
        yield day, label_counts[UP], label_counts[DOWN], label_counts[
            NEUTRAL
        ], statistics.median(returns), advance_decline_line


def daily_top_movers(stored_bars):
    for (day,), rows in group_by(compute_daily_returns(stored_bars), "day").items():
        for side, sign in (("gainer", 1), ("loser", -1)):
            movers = [
                (-sign * r["change"], *get_values(r, "ticker", "close", "change"))
                for r in rows
            ]
            for rank, mover in enumerate(
                sorted(m for m in movers if m[0] < -0.1)[:10], 1
            ):
                yield day, side, rank, *mover[1:]


def market_beta(stored_bars):
    medians = {day: median for day, *_, median, _ in daily_market_breadth(stored_bars)}
    for (ticker,), rows in group_by(
        compute_daily_returns(stored_bars), "ticker"
    ).items():
        ticker_returns = [row["change"] for row in rows]
        market_returns = [medians[row["day"]] for row in rows]
        if len(rows) < 20:
            continue
        if (
            min(statistics.stdev(ticker_returns), statistics.stdev(market_returns))
            < 1e-6
        ):
            yield ticker, len(rows), None, None
        else:
            beta = statistics.covariance(
                ticker_returns, market_returns
            ) / statistics.variance(market_returns)
            yield ticker, len(rows), beta, statistics.correlation(
                ticker_returns, market_returns
            )


def _find_crossovers(stored_bars):
    for rows in compute_ticker_series(stored_bars):
        prev_signal = None
        for index, row in enumerate(rows[19:], 19):
            short_ma, long_ma = get_values(row, "ma10", "ma20")
            if (
                is_finite(short_ma)
                and is_finite(long_ma)
                and abs(short_ma - long_ma) > 1e-9 * abs(long_ma)
            ):
                signal = "golden" if short_ma > long_ma else "death"
                if prev_signal and signal != prev_signal:
                    yield row | {"signal": signal}, rows[index:]
                prev_signal = signal


def crossover_signals(stored_bars):
    for row, _ in _find_crossovers(stored_bars):
        yield get_values(row, *KEY, "signal", "close", "ma10", "ma20")


def crossover_forward_returns(stored_bars):
    outcomes = [
        row
        | {
            "horizon": horizon,
            "change": (future_row["close"] - row["close"]) / row["close"] * 100,
        }
        for row, remaining_rows in _find_crossovers(stored_bars)
        for horizon in (1, 5, 20)
        for future_row in remaining_rows[horizon : horizon + 1]
        if is_valid_price(row["close"]) and is_valid_price(future_row["close"])
    ]
    for key, rows in group_by(outcomes, "year", "month", "signal", "horizon").items():
        returns = [row["change"] for row in rows]
        hits = [ret > 0 if "golden" in key else ret < 0 for ret in returns]
        yield *key, len(rows), statistics.fmean(returns), statistics.fmean(hits)


def trend_streaks(stored_bars):
    for rows in compute_ticker_series(stored_bars):
        for streak_id, (label, streak) in enumerate(
            groupby(rows, itemgetter("trend_label")), 1
        ):
            streak = list(streak)
            date_range = streak[0]["date"], streak[-1]["date"]
            yield rows[0]["ticker"], streak_id, label, *date_range, len(streak), streak[
                -1
            ]["close"]


def trend_transitions(stored_bars):
    for rows in compute_ticker_series(stored_bars):
        labels = [row["trend_label"] for row in rows]
        for (from_label, to_label), count in Counter(pairwise(labels)).items():
            yield rows[0]["ticker"], from_label, to_label, count, count / labels[
                :-1
            ].count(from_label)


def max_drawdown(stored_bars):
    for rows in compute_ticker_series(
        bar for bar in stored_bars if is_valid_price(bar["close"])
    ):
        peak, worst_drawdown = rows[0], (0.0, None, None, None)
        for index, row in enumerate(rows):
            peak = row if row["close"] > peak["close"] else peak
            if (
                drawdown := (peak["close"] - row["close"]) / peak["close"] * 100
            ) > worst_drawdown[0]:
                recovery_dates = (
                    future_row["date"]
                    for future_row in rows[index:]
                    if future_row["close"] >= peak["close"]
                )
                worst_drawdown = (
                    drawdown,
                    peak["date"],
                    row["date"],
                    next(recovery_dates, None),
                )
        yield rows[0]["ticker"], *worst_drawdown


def monthly_volatility_ranking(stored_bars):
    valid_rows = [
        row for row in features(stored_bars) if is_finite(row["volatility_10d"])
    ]
    for month, rows in group_by(valid_rows, "year", "month").items():
        means = [
            (ticker, aggregate_finite(statistics.fmean, ticker_rows, "volatility_10d"))
            for (ticker,), ticker_rows in group_by(rows, "ticker").items()
        ]
        for index, entry in enumerate(
            sorted(means, key=lambda e: (-round(e[1], 6), e[0]))
        ):
            yield *month, *entry, index + 1, 1 + index * 5 // len(means)


def approx_volume_leaders(stored_bars):
    traded_rows = [row for row in features(stored_bars) if (row["volume"] or 0) > 0]
    for month, rows in group_by(traded_rows, "year", "month").items():
        total_volume = aggregate_finite(sum, rows, "volume")
        for (ticker,), ticker_rows in group_by(rows, "ticker").items():
            if (
                1000 * (volume := aggregate_finite(sum, ticker_rows, "volume"))
                >= total_volume
            ):
                yield *month, ticker, volume, total_volume


def walk_forward_trend_baseline(stored_bars):
    def get_most_common_label(labels: list[str]) -> str:
        return max(sorted(set(labels)), key=labels.count, default=NEUTRAL)

    transitions = [
        (get_values(curr, "year", "month"), prev["trend_label"], curr["trend_label"])
        for rows in compute_ticker_series(stored_bars)
        for prev, curr in pairwise(rows)
    ]
    for test_month in sorted({transition[0] for transition in transitions})[1:]:
        train_pairs = [
            (prev, curr) for month, prev, curr in transitions if month < test_month
        ]
        test_pairs = [
            (prev, curr) for month, prev, curr in transitions if month == test_month
        ]
        predictions = {
            label: get_most_common_label([b for a, b in train_pairs if a == label])
            for label in (UP, DOWN, NEUTRAL)
        }
        baseline = get_most_common_label([curr for _, curr in train_pairs])
        hits = zip(
            *(
                (predictions[prev] == curr, baseline == curr)
                for prev, curr in test_pairs
            )
        )
        yield *test_month, len(train_pairs), len(test_pairs), *map(
            statistics.fmean, hits
        )


def ticker_momentum_models(stored_bars):
    for (ticker,), rows in group_by(
        compute_daily_returns(stored_bars), "ticker"
    ).items():
        returns = [row["change"] for row in rows]
        if len(returns) <= 20:
            continue
        if statistics.stdev(returns[:-1]) < 1e-6:
            yield ticker, len(returns) - 1, None, None, None
        else:
            slope, intercept = statistics.linear_regression(returns[:-1], returns[1:])
            yield ticker, len(
                returns
            ) - 1, slope, intercept, intercept + slope * returns[-1]


def portfolio_backtest(stored_bars):
    positions = []
    for bars in compute_ticker_series(stored_bars):
        signals = [
            (row["date"].date(), row["signal"]) for row, _ in _find_crossovers(bars)
        ]
        trading_days = sorted(
            {bar["date"].date() for bar in bars if is_valid_price(bar["close"])}
        )
        was_held = False
        for prev_day, row in zip(trading_days, compute_daily_returns(bars)):
            is_held = [signal for day, signal in signals if day <= prev_day][-1:] == [
                "golden"
            ]
            positions.append(row | {"held": is_held, "trade": is_held != was_held})
            was_held = is_held
    portfolio_values = [1.0, 1.0]
    for (day,), rows in sorted(group_by(positions, "day").items()):
        holdings = [row for row in rows if row["held"]]
        returns = [
            sum(row["change"] for row in portfolio) / len(rows)
            for portfolio in (holdings, rows)
        ]
        portfolio_values = [
            value * (1 + ret / 100) for value, ret in zip(portfolio_values, returns)
        ]
        yield day, len(rows), len(holdings), sum(
            row["trade"] for row in rows
        ), *returns, *portfolio_values
