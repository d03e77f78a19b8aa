"""Test that stock splits are distinguished from bad ticks and normal moves, on synthetic prices."""

import pytest

from barflow.features.splits import adjust_for_splits
from tests.builders import make_daily_bars, make_df, collect_by_ticker

NOISE_FACTORS = (1.0, 1.01, 0.99, 1.005, 0.995, 1.0)


def make_noisy_prices(*prices: float) -> list[float]:
    return [price * factor for price in prices for factor in NOISE_FACTORS]


# Maps each case name to its closing prices and expected splits, as {row index: split ratio}.
CASES = {
    "three for two": (make_noisy_prices(90, 60), {6: 1.5}),
    "seven, then twenty": (make_noisy_prices(1400, 200, 10), {6: 7, 12: 20}),
    "reverse": (make_noisy_prices(0.5, 5), {6: 0.1}),
    "a fall during a pause": (
        [33.3, 32.9, 32.9, 32.7, 32.2, 7.25, 7.0, 6.9, 6.8, 7.1],
        {5: 4},
    ),
    "an overshoot": ([15.5, 15.4, 15.6, 16.0, 16.1, 3.43, 3.6, 3.7, 3.8, 3.8], {5: 4}),
    "a bad tick right after": ([100.0] * 6 + [25.0, 250.0] + [25.0] * 6, {6: 4}),
    "a bad tick": (make_noisy_prices(10) + [100.0] + make_noisy_prices(10), {}),
    "a bad first and last tick": ([100.0] + make_noisy_prices(10) + [1.0], {}),
    "a crash of no usual ratio": (make_noisy_prices(100, 40), {}),
    "a slow slide": ([100 * 0.9**day for day in range(20)], {}),
}


@pytest.fixture(scope="module")
def adjusted(spark) -> dict[str, list[dict]]:
    bars = [
        bar
        for name, (closes, _) in CASES.items()
        for bar in make_daily_bars(closes, name)
    ]
    spike_bars = make_daily_bars(
        [*make_noisy_prices(10), 100.0, 10.0], "a bad tick from two files"
    )
    return collect_by_ticker(
        adjust_for_splits(
            make_df(
                spark, [*bars, *spike_bars, spike_bars[-2] | {"source_file": "again"}]
            )
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_detected_splits_match_expected(adjusted, name):
    actual = {
        i: row["split_ratio"]
        for i, row in enumerate(adjusted[name])
        if row["split_ratio"]
    }
    assert actual == CASES[name][1]


def test_historical_closes_are_back_adjusted(adjusted):
    closes = [row["adjusted_close"] for row in adjusted["seven, then twenty"]]
    assert closes == pytest.approx(make_noisy_prices(10, 10, 10))


def test_duplicate_bad_tick_is_not_detected_as_split(adjusted):
    rows = adjusted["a bad tick from two files"]
    assert len(rows) == 9 and all(row["adjusted_close"] == row["close"] for row in rows)
