"""Baseline models, fitted by aggregation and used to benchmark the other models."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    max_by,
    regr_intercept,
    regr_slope,
    stddev_samp,
    when,
)

from barflow.analytics.market import (
    MIN_STDDEV,
    ticker_day_window,
    compute_daily_returns,
)
from barflow.analytics.signals import get_label_transitions
from barflow.functions.dates import with_period
from barflow.functions.trends import LABELS, NEUTRAL
from barflow.schemas import PERIOD_COLUMNS

# Transition counts keyed by (from_label, to_label).
StepCounts = Mapping[tuple[str, str], Column]


def compute_walk_forward_accuracy(bars: DataFrame) -> DataFrame:
    """Compute monthly next-label accuracy, training on the label transitions of all prior months.

    The model predicts what most often followed the current label; the baseline predicts the
    majority class. Both need only nine counts per month, so all months are evaluated in one pass.
    """
    pairs = list(product(LABELS, LABELS))
    conditions = [
        (col("from_label") == src) & (col("to_label") == dst) for src, dst in pairs
    ]
    # An unpartitioned window is safe here: there is only one row per calendar month.
    train_window = Window.orderBy(*PERIOD_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    monthly_df = (
        with_period(get_label_transitions(bars))
        .groupBy(*PERIOD_COLUMNS)
        .agg(array(*map(count_if, conditions)).alias("own"))
    )
    test = {pair: col("own")[index] for index, pair in enumerate(pairs)}
    monthly_df = monthly_df.withColumn(
        "seen", array(*(F.sum(n).over(train_window) for n in test.values()))
    )
    train = {pair: col("seen")[index] for index, pair in enumerate(pairs)}

    test_count = sum(test.values())
    return monthly_df.select(
        *PERIOD_COLUMNS,
        sum(train.values()).alias("train_count"),
        test_count.alias("test_count"),
        (
            sum(_count_correct_predictions(train, test, after=[src]) for src in LABELS)
            / test_count
        ).alias("accuracy"),
        (_count_correct_predictions(train, test, after=LABELS) / test_count).alias(
            "baseline_accuracy"
        ),
    ).filter(col("train_count") > 0)


def _count_correct_predictions(
    train: StepCounts, test: StepCounts, after: Sequence[str]
) -> Column:
    """Count test transitions from the ``after`` labels to their most common successor in training.

    Ties are broken alphabetically. With no training transitions, the prediction is Neutral.
    """
    train_counts = {dst: sum(train[src, dst] for src in after) for dst in LABELS}
    test_counts = {dst: sum(test[src, dst] for src in after) for dst in LABELS}
    max_count = greatest(*train_counts.values())
    cases = (
        when(train_counts[dst] == max_count, test_counts[dst]) for dst in sorted(LABELS)
    )
    return coalesce(when(max_count == 0, test_counts[NEUTRAL]), *cases)


def fit_momentum_models(bars: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Fit a least-squares AR(1) model of daily returns per ticker and forecast the next return."""
    lagged_df = (
        compute_daily_returns(bars)
        .withColumn("earlier", lag("day_return").over(ticker_day_window()))
        .filter(isnotnull("earlier"))
    )
    has_variance = stddev_samp("earlier") >= MIN_STDDEV
    slope = when(has_variance, regr_slope("day_return", "earlier"))
    intercept = when(has_variance, regr_intercept("day_return", "earlier"))
    return (
        lagged_df.groupBy("ticker")
        .agg(
            count("*").alias("pair_count"),
            slope.alias("slope"),
            intercept.alias("intercept"),
            (intercept + slope * max_by("day_return", "day")).alias("next_return"),
        )
        .filter(col("pair_count") >= min_pairs)
    )
