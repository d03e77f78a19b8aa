"""Test trend features against hand-computed values and recursive ones against reference loops."""

import math
from random import Random

import pytest

from barflow.features.calendar_spans import compute_calendar_features
from barflow.features.exponential import compute_exponential_averages
from barflow.features.incremental import compute_batch_features
from barflow.features.queries import (
    exponential_moving_averages,
    lookback_rows,
    trend_features,
)
from barflow.features.trend import FeatureSpec, with_features
from barflow.operators.keys import deduplicate
from barflow.schemas import BAR_KEY
from barflow.sources.dataset import stored_bars
from tests.builders import (
    make_daily_bars,
    make_df,
    get_physical_plan,
    collect_records,
    collect_by_ticker,
)
from tests.comparison import assert_same_rows


def collect_feature_rows(bars_df) -> list[list]:
    columns = ("daily_return", "trend_label", "ma10", "ma20", "volatility_10d")
    return [
        [row[column] for column in columns]
        for row in collect_records(with_features(bars_df), "date")
    ]


def test_linear_series_features_ignore_date_gaps_and_other_tickers(spark):
    bars_df = make_df(
        spark,
        make_daily_bars(range(100, 125), step_days=9)
        + make_daily_bars([1, 2], ticker="a"),
    )
    rows = [row for row in collect_feature_rows(bars_df) if row[2] >= 100]
    assert rows[0] == [None, "Neutral", 100, 100, None]
    assert rows[1] == [1.0, "Uptrend", 100.5, 100.5, None]
    assert rows[10] == pytest.approx(
        [0.917431, "Uptrend", 105.5, 105, 0.027771], abs=1e-6
    )
    assert rows[24] == pytest.approx(
        [0.813008, "Uptrend", 119.5, 114.5, 0.021588], abs=1e-6
    )


def test_null_close_counts_toward_window_size_but_not_averages(spark):
    rows = collect_feature_rows(make_df(spark, make_daily_bars([10, None, 12, 15, 12])))
    assert rows[2] == [None, "Neutral", 11, 11, None]
    assert rows[4] == pytest.approx([-20, "Downtrend", 12.25, 12.25, 31.819805])


def test_duplicates_are_removed_before_windowing(spark):
    bars = make_daily_bars([10, 20, 60])
    rows = collect_feature_rows(deduplicate(make_df(spark, [*bars, bars[1]])))
    assert [row[2] for row in rows] == [10, 15, 30]


def test_lookback_is_derived_from_window_sizes():
    assert FeatureSpec().lookback == 19
    assert FeatureSpec(average_rows=(3,), volatility_rows=30).lookback == 30
    with pytest.raises(ValueError):
        FeatureSpec(average_rows=(0,))


def test_trend_features_plan_has_one_shuffle_and_one_sort(spark, sample_dir):
    plan = get_physical_plan(trend_features(spark, sample_dir))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)


@pytest.mark.usefixtures("as_if_huge")
def test_splitting_skewed_tickers_adds_no_shuffle_or_scan(spark, sample_dir):
    plan = get_physical_plan(trend_features(spark, sample_dir))
    assert (plan.count("Exchange hashpartitioning"), plan.count("FileScan")) == (1, 1)


def test_lookback_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "20, Partial" in get_physical_plan(lookback_rows(spark, sample_dir))


@pytest.mark.parametrize("spec", [FeatureSpec(), FeatureSpec((2, 5), 40, 1.0)])
def test_incremental_features_match_full_recompute(spark, spec):
    rng = Random(1)
    bars = [
        bar
        for days in (1, 3, 11, 40)
        for bar in make_daily_bars(
            rng.choices(range(1, 99), k=90), f"T{days}", step_days=days
        )
    ]
    batch = rng.sample(bars, 12)
    superseded = [{**bar, "close": 1000.0} for bar in batch[:6]]
    stored = [bar for bar in bars if bar not in batch] + superseded

    recomputed_df = with_features(make_df(spark, bars), spec)
    expected = recomputed_df.join(make_df(spark, batch), list(BAR_KEY), "left_semi")
    actual = compute_batch_features(make_df(spark, batch), make_df(spark, stored), spec)
    assert_same_rows(actual.select(expected.columns), expected)


def test_calendar_window_excludes_start_and_is_unaffected_by_earlier_spike(spark):
    features_df = compute_calendar_features(
        make_df(spark, make_daily_bars([1, 1e18, *[2] * 30]))
    )
    last_row = collect_records(features_df, "date")[-1]
    assert [last_row[column] for column in features_df.columns[3:]] == [2, 2, 0, 10]


@pytest.mark.parametrize("is_cut", [False, True])
def test_exponential_averages_match_reference(spark, awkward_dir, request, is_cut):
    if is_cut:
        request.getfixturevalue("as_if_huge")
    expected = []
    for bars in collect_by_ticker(stored_bars(spark, awkward_dir)).values():
        averages = {}
        for bar in bars:
            if (close := bar["close"]) is not None and math.isfinite(close):
                for column, alpha in (("ema10", 2 / 11), ("ema20", 2 / 21)):
                    averages[column] = alpha * close + (1 - alpha) * averages.get(
                        column, close
                    )
            expected.append(bar | averages)
    actual = exponential_moving_averages(spark, awkward_dir)
    assert_same_rows(actual, make_df(spark, expected, actual.schema))


@pytest.mark.usefixtures("as_if_huge")
def test_exponential_averages_carry_forward_across_segments_without_valid_closes(spark):
    closes = [None] * 60 + [11] + [math.nan] * 60 + [22]
    averages = collect_records(
        compute_exponential_averages(make_df(spark, make_daily_bars(closes)), [10]),
        "date",
    )
    assert [row["ema10"] for row in averages] == pytest.approx(
        [None] * 60 + [11] * 61 + [13]
    )
