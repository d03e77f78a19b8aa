"""Test swings, sketches and ticker similarity against brute-force implementations."""

import math
import re
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.analytics import queries
from barflow.analytics.similarity import choose_band_layout, find_similar_pairs
from barflow.analytics.summaries import get_month_end_snapshots
from barflow.analytics.swings import SwingRecurrence
from barflow.operators.recurrence import SegmentCloses
from barflow.operators.skew import SORT_ROWS_CONF_KEY
from barflow.session import overridden
from barflow.sources.dataset import stored_bars
from barflow.sql import DAY_RETURNS, STORED_FEATURES
from tests.builders import (
    LARGE_SCALE_SETTINGS,
    make_daily_bars,
    make_df,
    get_physical_plan,
    collect_records,
    collect_by_ticker,
)
from tests.comparison import assert_same_rows, run_sql


def reference_swings(bars: list[dict]) -> list[dict]:
    valid_bars = [
        bar for bar in bars if bar["close"] is not None and 0 < bar["close"] < math.inf
    ]
    swings = []
    direction = "up"
    start = valid_bars[0]
    extreme = valid_bars[0]
    for bar in valid_bars:
        close = bar["close"]
        extreme_close = extreme["close"]
        if direction == "up":
            is_new_extreme = close > extreme_close
            is_reversal = close <= extreme_close * 0.95
        else:
            is_new_extreme = close < extreme_close
            is_reversal = close >= extreme_close * 1.05
        if is_reversal:
            swing = {
                "ticker": bar["ticker"],
                "swing": len(swings) + 1,
                "direction": direction,
            }
            for prefix, row in (("start", start), ("end", extreme), ("confirmed", bar)):
                swing |= {
                    f"{prefix}_date": row["date"],
                    f"{prefix}_close": row["close"],
                }
            swings.append(swing)
            direction = "down" if direction == "up" else "up"
            start = extreme
        if is_new_extreme or is_reversal:
            extreme = bar
    return swings


@pytest.mark.parametrize("is_cut", [False, True])
def test_swings_match_reference(spark, awkward_dir, sample_dir, request, is_cut):
    if is_cut:
        request.getfixturevalue("as_if_huge")
    for data_dir in (awkward_dir, sample_dir):
        series = collect_by_ticker(stored_bars(spark, data_dir)).values()
        actual = queries.trend_swings(spark, data_dir)
        expected = [swing for bars in series for swing in reference_swings(bars)]
        assert_same_rows(actual, make_df(spark, expected, actual.schema))


# Closes at the boundaries of the price range that allows a 5% rise but not a 5% fall.
BOUNDARY_CLOSES = st.sampled_from(
    [94.0, 94.9, 95.0, 95.05, 95.1, 97.0, 99.7, 99.8, 99.9, 100.0, 100.1]
)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.lists(BOUNDARY_CLOSES, min_size=1, max_size=7), min_size=2, max_size=4)
)
def test_segment_summary_yields_same_swing_state_as_full_scan(segments):
    recurrence = SwingRecurrence(0.05)
    state = None
    offset = 0
    for values in segments:
        closes = SegmentCloses(
            np.arange(offset, offset + len(values)), np.array(values)
        )
        expected = recurrence.follow(state, closes)[0]
        assert recurrence.advance(state, recurrence.condense(closes)) == expected
        state, offset = expected, offset + len(values)


@pytest.mark.parametrize("tables", ["awkward_dir", "market_dir"])
def test_quantile_estimates_are_observed_returns_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT year, month, list(daily_return) AS returns FROM {STORED_FEATURES}
        WHERE isfinite(daily_return) GROUP BY ALL"""
    returns_by_month = {
        (m["year"], m["month"]): m["returns"]
        for m in run_sql(query, data_dir).to_pylist()
    }
    estimates = queries.approx_return_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * len(returns_by_month)
    for row in estimates:
        returns = np.array(returns_by_month[row.year, row.month])
        quantile = row.percentile / 100
        assert row.return_count == len(returns) and row.estimate in returns
        assert (returns < row.estimate).sum() <= (quantile + 0.001) * len(returns) + 1
        assert (returns <= row.estimate).sum() >= (quantile - 0.001) * len(returns) - 1


@pytest.mark.parametrize("tables", ["awkward_dir", "market_dir"])
def test_active_ticker_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    tickers_by_day = defaultdict(list)
    for bar in collect_records(stored_bars(spark, data_dir).filter("volume > 0")):
        tickers_by_day[bar["date"].date()].append(bar["ticker"])
    estimates = queries.approx_active_tickers(spark, data_dir).collect()
    assert {row.day: row.active_bars for row in estimates} == {
        d: len(tickers_by_day[d]) for d in tickers_by_day
    }
    for row in estimates:
        tickers_30d = {
            ticker
            for lag in range(30)
            for ticker in tickers_by_day.get(row.day - timedelta(lag), ())
        }
        assert row.tickers_1d == pytest.approx(
            len(set(tickers_by_day[row.day])), rel=0.03
        )
        assert row.tickers_30d == pytest.approx(len(tickers_30d), rel=0.03)


def assert_similar_pairs(actual_df, trends: dict[str, np.ndarray]) -> None:
    unit_vectors = {
        t: v / np.linalg.norm(v) for t, v in trends.items() if np.count_nonzero(v) >= 60
    }
    cosines = {
        (a, b): unit_vectors[a] @ unit_vectors[b]
        for a, b in combinations(sorted(unit_vectors), 2)
    }
    expected_pairs = {
        pair for pair, cosine in cosines.items() if round(cosine, 6) >= 0.8
    }
    rows = actual_df.collect()
    pairs = {(row.ticker_a, row.ticker_b): row.similarity for row in rows}
    assert expected_pairs and set(pairs) <= expected_pairs
    assert len(rows) == len(pairs) >= 0.95 * len(expected_pairs)
    assert pairs == pytest.approx({pair: cosines[pair] for pair in pairs})


def test_finds_similar_tickers_in_sample_market(spark, market_dir):
    trends = defaultdict(lambda: np.zeros(1000))
    for row in run_sql(
        f"FROM {DAY_RETURNS} WHERE abs(day_return) > 0.1", market_dir
    ).to_pylist():
        trends[row["ticker"]][row["day"].toordinal() % 1000] = np.sign(
            row["day_return"]
        )
    assert_similar_pairs(queries.approx_similar_tickers(spark, market_dir), trends)


@pytest.mark.usefixtures("as_if_huge")
def test_finds_similar_tickers_among_identical_noisy_and_inverse_series(spark):
    rng = np.random.default_rng(0)
    base_trend = rng.choice([-1, 0, 1], 100, p=[0.45, 0.1, 0.45])
    trends = {f"copy{index}": base_trend for index in range(4)}
    trends |= {
        f"near{n}": base_trend * rng.choice([1, -1], 100, p=[0.95, 0.05])
        for n in range(15)
    }
    trends |= {f"other{index}": rng.choice([-1, 1], 100) for index in range(10)}
    trends |= {
        "opposite": -base_trend,
        "brief": np.where(np.arange(100) < 59, base_trend, 0),
    }
    bars = [
        bar
        for ticker, returns in trends.items()
        for bar in make_daily_bars(np.cumprod([100, *(1 + returns / 100)]), ticker)
    ]
    assert_similar_pairs(find_similar_pairs(make_df(spark, bars)), trends)


def test_random_collisions_per_vector_and_band_stay_bounded_at_scale():
    for num_vectors in (10**3, 10**6, 10**9):
        assert num_vectors / 2 ** choose_band_layout(num_vectors, 0.8)[1] <= 0.25


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_SETTINGS])
def test_month_end_snapshots_sort_once_in_bounded_partitions(spark, settings):
    bars_df = make_df(
        spark,
        make_daily_bars(range(1, 391))
        + make_daily_bars(range(1, 11), "B", step_days=45),
    )
    expected = collect_records(
        get_month_end_snapshots(bars_df), "ticker", "year", "month"
    )
    with overridden(spark, {**settings, SORT_ROWS_CONF_KEY: "50"}):
        snapshots_df = get_month_end_snapshots(bars_df)
        assert re.search(
            r"hashpartitioning\(ticker[^)]*, 8\)", get_physical_plan(snapshots_df)
        )
        assert "SortAggregate" not in get_physical_plan(snapshots_df)
        assert collect_records(snapshots_df, "ticker", "year", "month") == expected
