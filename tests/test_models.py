"""Test that models beat their baselines on held-out bars, avoid leakage and handle edge cases."""

import math
from itertools import product

import numpy as np
import pytest

from barflow.functions.trends import LABELS
from barflow.models import queries, regimes, tuning
from barflow.models.clusters import RISK_FEATURE_COLUMNS, cluster_risk_profiles
from barflow.models.next_trend import (
    WindowSizes,
    predict_next_trend,
    build_trend_examples,
)
from barflow.models.queries import SCORING_FROM
from barflow.models.regimes import (
    DEGREES_OF_FREEDOM,
    INITIAL_MODEL,
    TURBULENT,
    label_regimes,
)
from barflow.models.sql import RISK_PROFILES
from barflow.models.volatility import forecast_volatility, build_volatility_examples
from barflow.schemas import BAR_KEY, DOUBLE, TEXT, build_schema
from barflow.sources.dataset import stored_bars
from barflow.sql import KEY, SERIES_WINDOW, STORED_FEATURES
from tests.builders import make_daily_bars, make_df, collect_records, utc
from tests.comparison import assert_same_rows, run_sql

NEXT_LABELS_SQL = f"""
    SELECT {KEY}, lead(trend_label) OVER series AS actual_label, lead(date) OVER series AS outcome
    FROM {STORED_FEATURES} {SERIES_WINDOW} QUALIFY outcome IS NOT NULL"""

FUTURE_VOLATILITY_SQL = f"""
    SELECT {KEY}, lead(volatility_10d, 10) OVER series AS actual_volatility,
        lead(date, 10) OVER series AS outcome
    FROM {STORED_FEATURES} {SERIES_WINDOW} QUALIFY isfinite(actual_volatility)"""


def split_train_test(examples_sql: str, data_dir: str):
    cutoff = f"TIMESTAMPTZ '{SCORING_FROM}'"
    train_set = run_sql(
        f"FROM ({examples_sql}) WHERE outcome < {cutoff}", data_dir
    ).to_pandas()
    test_set = run_sql(
        f"SELECT * EXCLUDE (outcome) FROM ({examples_sql}) WHERE date >= {cutoff}",
        data_dir,
    )
    return train_set, test_set


def run_and_check_trend_predictions(spark, data_dir):
    train_set, test_set = split_train_test(NEXT_LABELS_SQL, data_dir)
    result = queries.next_trend_classifier(spark, data_dir).toArrow()
    assert_same_rows(result.select(test_set.column_names), test_set)
    probs = np.column_stack([result[f"p_{label.lower()}"] for label in LABELS])
    assert (probs > 0).all() and np.allclose(probs.sum(axis=1), 1, rtol=0, atol=1e-9)
    assert result["predicted_label"].to_pylist() == [
        LABELS[i] for i in probs.argmax(axis=1)
    ]
    return train_set, result["actual_label"].to_pylist(), probs


def run_and_check_volatility_forecasts(spark, data_dir):
    train_set, test_set = split_train_test(FUTURE_VOLATILITY_SQL, data_dir)
    result = queries.volatility_forecast(spark, data_dir).toArrow()
    assert_same_rows(result.select(test_set.column_names), test_set)
    forecasts = result["predicted_volatility"].to_numpy()
    assert np.isfinite(forecasts).all() and (forecasts >= 0).all()
    return train_set, result["actual_volatility"].to_numpy(), forecasts


def test_trend_classifier_beats_label_frequency_baseline(spark, market_dir):
    train_set, actual, probs = run_and_check_trend_predictions(spark, market_dir)
    frequencies = train_set["actual_label"].value_counts(normalize=True)
    loss = -np.log(
        probs[np.arange(len(actual)), [LABELS.index(label) for label in actual]]
    )
    assert loss.mean() < -np.log(frequencies[actual]).mean()


def test_volatility_forecast_beats_median_baseline(spark, market_dir):
    train_set, actual, forecasts = run_and_check_volatility_forecasts(spark, market_dir)
    baseline_error = np.median(abs(actual - train_set["actual_volatility"].median()))
    assert np.median(abs(actual - forecasts)) < 0.8 * baseline_error


def test_forecast_is_accurate_for_high_volatility_ticker(spark, tmp_path):
    rng, bars = np.random.default_rng(0), []
    for sigma in (0.005, 0.01, 0.02, 0.04, 0.4):
        bars += make_daily_bars(
            np.exp(np.cumsum(rng.normal(0, sigma, 300))), str(sigma)
        )
    forecast_df = forecast_volatility(
        make_df(spark, bars), utc(2020, 8, 1), str(tmp_path / "model")
    )
    medians = forecast_df.where("ticker = '0.4'").toPandas().median(numeric_only=True)
    assert medians["predicted_volatility"] == pytest.approx(
        medians["actual_volatility"], rel=0.25
    )
    assert medians["predicted_volatility"] > 30


@pytest.mark.usefixtures("as_if_huge")
def test_predictions_are_valid_for_edge_cases(spark, awkward_dir):
    run_and_check_trend_predictions(spark, awkward_dir)
    run_and_check_volatility_forecasts(spark, awkward_dir)


def test_features_do_not_leak_future_data(spark):
    closes = list(np.random.default_rng(0).uniform(90, 110, 100))
    inputs = []
    for future_closes in (closes[70:], [500.0] * 30):
        bars = make_df(spark, make_daily_bars(closes[:70] + future_closes))
        examples_df = build_trend_examples(bars, [WindowSizes(10, 20)]).join(
            build_volatility_examples(bars), "date"
        )
        inputs.append(
            collect_records(examples_df.select("date", "state", "inputs"), "date")
        )
    assert inputs[0][:70] == inputs[1][:70] and inputs[0][70] != inputs[1][70]


@pytest.mark.parametrize("split", [utc(2020, 1, 1), utc(2020, 2, 1)])
def test_models_handle_constant_or_empty_training_data(spark, tmp_path, split):
    bars = make_df(spark, make_daily_bars([5.0] * 31 + [6.0, 4.0] * 10))
    trends = predict_next_trend(bars, split, str(tmp_path / "trend")).collect()
    assert trends and all(
        min(row.p_uptrend, row.p_downtrend, row.p_neutral) > 0 for row in trends
    )
    forecasts = forecast_volatility(bars, split, str(tmp_path / "risk")).collect()
    assert forecasts and all(
        0 <= row.predicted_volatility < math.inf for row in forecasts
    )


def test_tuning_ranks_all_combinations_on_same_validation_period(spark, sample_dir):
    ranking = collect_records(queries.tune_trend_model(spark, sample_dir), "place")
    validation_sql = (
        f"FROM ({NEXT_LABELS_SQL}) WHERE outcome >= TIMESTAMPTZ '{SCORING_FROM}'"
    )
    assert len(ranking) == len(tuning.WINDOW_GRID) * len(tuning.MODEL_GRID)
    assert {row["examples"] for row in ranking} == {
        len(run_sql(validation_sql, sample_dir))
    }
    assert [row for row in ranking if row["chosen"]] == [
        min(ranking, key=lambda row: row["log_loss"])
    ]
    assert ranking[0]["log_loss"] < math.log(len(LABELS))


def test_tuning_selects_model_that_fits_pattern(spark):
    bars = make_df(spark, make_daily_bars([100, 101] * 40))
    configs = [tuning.ModelConfig("logistic", 1000.0), tuning.ModelConfig("tree", 2)]
    best = (
        tuning.tune_hyperparameters(bars, [WindowSizes(2, 4)], configs, folds=1)
        .where("chosen")
        .first()
    )
    assert (best.model, best.accuracy) == ("tree", 1.0)


def test_risk_clusters_are_compact_and_converged(spark, market_dir):
    result = queries.ticker_risk_clusters(spark, market_dir).toArrow()
    assert_same_rows(result.drop_columns("cluster"), run_sql(RISK_PROFILES, market_dir))
    points = np.column_stack([result[name] for name in RISK_FEATURE_COLUMNS])
    clusters = np.array(result["cluster"])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert (
        distances.min(axis=1).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("distinct", [1, 5, 6])
def test_cluster_count_matches_distinct_profiles_up_to_k(spark, distinct):
    shares = [0.0] * 300 + [index / 10 for index in range(distinct)]
    rows = [
        {"ticker": str(n), **dict.fromkeys(RISK_FEATURE_COLUMNS, share)}
        for n, share in enumerate(shares)
    ]
    schema = build_schema(ticker=TEXT, **dict.fromkeys(RISK_FEATURE_COLUMNS, DOUBLE))
    clustered_df = cluster_risk_profiles(make_df(spark, rows, schema))
    assignments = clustered_df.select("up_share", "cluster").distinct().collect()
    assert len(assignments) == distinct
    assert {row.cluster for row in assignments} == set(range(min(distinct, 5)))


def student_t_pdf(x, squared_scales):
    n = DEGREES_OF_FREEDOM
    normalizer = (
        math.gamma((n + 1) / 2)
        / math.gamma(n / 2)
        / np.sqrt(n * np.pi * squared_scales)
    )
    return normalizer * (1 + x**2 / (n * squared_scales)) ** (-(n + 1) / 2)


@pytest.mark.parametrize("block_rows", [1, 7, 512, 5000])
def test_blockwise_inference_matches_full_forward_backward(spark, block_rows):
    rng = np.random.default_rng(0)
    closes = 100 * np.cumprod(
        1 + rng.normal(0, np.where(np.arange(5000) // 70 % 2, 0.02, 0.01))
    )
    closes[2000] *= 10
    returns = np.diff(closes) / closes[:-1] * 100
    scaled_returns = returns / np.exp(np.log(np.abs(returns)).mean())
    transitions, squared_scales = INITIAL_MODEL
    emissions = [np.ones(2), *student_t_pdf(scaled_returns[:, None], squared_scales)]
    forward = [np.linalg.matrix_power(transitions, 2000)[0]]
    backward = [np.ones(2)]
    for forward_emission, backward_emission in zip(emissions[1:], emissions[:0:-1]):
        forward.append(forward[-1] / forward[-1].sum() @ transitions * forward_emission)
        backward.append(
            transitions @ (backward_emission * backward[-1] / backward[-1].sum())
        )
    joint = np.array(forward) * backward[::-1]

    labelled_df = label_regimes(
        make_df(spark, make_daily_bars(closes)), INITIAL_MODEL, block_rows
    )
    actual = [row["p_turbulent"] for row in collect_records(labelled_df, "date")]
    assert actual == pytest.approx(joint[:, 1] / joint.sum(axis=1), abs=1e-9)


def test_regime_posteriors_match_sum_over_all_paths():
    returns = np.array([0.3, -4.0, np.nan, 6.0, 0.1])
    transitions, squared_scales = INITIAL_MODEL
    initial_probs = np.linalg.matrix_power(transitions, 2000)[0]
    weights = {}
    for path in product((0, 1), repeat=len(returns)):
        densities = student_t_pdf(returns, squared_scales[list(path)])
        path_prob = initial_probs[path[0]] * transitions[path[:-1], path[1:]].prod()
        weights[path] = path_prob * np.nanprod(densities)
    likelihood = sum(weights.values())

    padded = np.append(returns, [np.nan] * 2)[:, None]
    identity = np.eye(2)[None]
    posteriors, statistics = INITIAL_MODEL.infer(
        padded, np.arange(7)[:, None] < 5, identity, identity
    )
    expected = (
        sum(np.array(path) * weight for path, weight in weights.items()) / likelihood
    )
    assert posteriors[:5, 0, 1] == pytest.approx(expected)
    assert statistics[0] == pytest.approx(math.log(likelihood))
    assert statistics[1:5].sum() == pytest.approx(4)


def test_detects_synthetic_regimes_regardless_of_base_volatility(spark):
    rng = np.random.default_rng(0)
    is_turbulent = np.arange(600) // 50 % 3 == 2
    bars = []
    for ticker, sigma in (("quiet", 0.002), ("lively", 0.02)):
        closes = 100 * np.cumprod(
            1 + rng.normal(0, sigma * np.where(is_turbulent, 4, 1))
        )
        bars += make_daily_bars(closes, ticker)
    labelled = collect_records(label_regimes(make_df(spark, bars)), "ticker", "date")
    predicted = np.array([row["regime"] == TURBULENT for row in labelled])
    assert (predicted == np.tile(is_turbulent, 2)).mean() > 0.95


@pytest.mark.usefixtures("as_if_huge")
def test_assigns_regime_to_every_edge_case_bar(spark, awkward_dir):
    labelled_df = queries.volatility_regimes(spark, awkward_dir).where(
        "p_turbulent BETWEEN 0 AND 1"
    )
    assert_same_rows(
        labelled_df.select(*BAR_KEY), stored_bars(spark, awkward_dir).select(*BAR_KEY)
    )


def test_inference_batch_size_is_bounded(spark):
    class MemoryLimitedModel(regimes.RegimeModel):
        def infer(self, returns, *args):
            if returns.size > 250_000:
                raise MemoryError(f"{returns.size} bars at once")
            return super().infer(returns, *args)

    short_series = [
        bar for i in range(1500) for bar in make_daily_bars([4, 5, 3], f"T{i}")
    ]
    bars = make_df(spark, short_series + make_daily_bars(range(1, 513), "LONG"))
    labelled = collect_records(
        label_regimes(bars, MemoryLimitedModel(*INITIAL_MODEL)), "ticker", "date"
    )
    reference = collect_records(
        label_regimes(make_df(spark, short_series[:3]), INITIAL_MODEL), "date"
    )
    assert [row["p_turbulent"] for row in labelled[512:]] == pytest.approx(
        [row["p_turbulent"] for row in reference] * 1500, abs=1e-12
    )
