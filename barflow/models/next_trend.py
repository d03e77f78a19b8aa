"""Classifier for the next bar's trend label.

Each bar is encoded as a *state*: a combination of binned features. There are only a few thousand
states, so one pass counts the examples per state and next label, and the estimator trains with
those counts as sample weights. This is equivalent to fitting on the individual bars, but the cost
of the fit does not grow with the number of bars.
"""

from collections.abc import Sequence
from datetime import datetime
from math import prod
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    avg,
    broadcast,
    col,
    element_at,
    floor,
    isnotnull,
    lead,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from barflow.features.history import since
from barflow.features.trend import add_returns
from barflow.functions import trends
from barflow.functions.numbers import finite_or_null
from barflow.functions.trends import LABELS, NEUTRAL
from barflow.operators.series import Series
from barflow.schemas import BAR_KEY
from barflow.session import checkpointed

# Inclusive upper bin edges per feature. Values above the last edge go to an overflow bin, and bin 0
# is reserved for null or non-finite values.
_BIN_EDGES = {
    "daily_return": (-2.0, -0.5, -0.1, -1e-12, 0.0, 0.1, 0.5, 2.0),
    "volatility": (0.05, 0.25, 0.5, 1.0, 2.0, 4.0),
    "neutral_share": (0.05, 0.15, 0.3, 0.6),
    "average_gap": (-0.01, 0.01),
    "close": (0.0,),
}

# A state is a mixed-radix integer whose digits are the features' bin indices.
_BASES = [len(edges) + 2 for edges in _BIN_EDGES.values()]
_PLACE_VALUES = [prod(_BASES[:index]) for index in range(len(_BASES))]
STATE_COUNT = prod(_BASES)

# Probability mass spread uniformly across labels so that no label has zero probability.
_PROBABILITY_EPSILON = 1e-4


class WindowSizes(NamedTuple):
    """Short and long rolling window sizes, in rows, used to compute a state."""

    short: int
    long: int


DEFAULT_WINDOW_SIZES = WindowSizes(10, 20)


def build_trend_examples(
    bars: DataFrame, window_grid: Sequence[WindowSizes]
) -> DataFrame:
    """Build examples whose ``actual_label`` and ``outcome_date`` come from the next bar.

    Bars with no next bar are dropped. The rest appear once per ``variant``, an index into
    ``window_grid``. The ``state`` uses only the current and earlier bars, so it has no look-ahead.
    """
    series = Series(bars, before=max(map(max, window_grid)), after=1)
    window = series.window
    labeled_df = add_returns(series.rows, window).withColumns(
        {
            "variants": array(
                *(_windowed_features(window, sizes) for sizes in window_grid)
            ),
            "actual_label": lead("trend_label").over(window),
            "outcome_date": lead("date").over(window),
        }
    )
    state = sum(
        _bin_index(name) * value for name, value in zip(_BIN_EDGES, _PLACE_VALUES)
    )
    return (
        series.finish(labeled_df)
        .filter(isnotnull("outcome_date"))
        .select("*", posexplode("variants").alias("variant", "windowed"))
        .select("*", "windowed.*")
        .select(
            *BAR_KEY, "variant", state.alias("state"), "actual_label", "outcome_date"
        )
    )


def aggregate_examples_by_state(examples: DataFrame, *extra_keys: str) -> DataFrame:
    """Group examples by state, label and ``extra_keys`` into count-weighted model inputs."""
    label = (array_position(lit(list(LABELS)), col("actual_label")) - 1).cast("double")
    # Declare all three classes so the model includes any that are missing from the training data.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(LABELS)}}
    counts = examples.groupBy("state", "actual_label", *extra_keys).count()
    # The aggregate is small. A single sorted partition makes the summation order deterministic.
    counts = counts.repartition(1).sortWithinPartitions(counts.columns)
    return checkpointed(
        counts.select(
            *extra_keys,
            _one_hot_encode_state().alias("features"),
            label.alias("label", metadata=label_metadata),
            col("count").cast("double").alias("weight"),
        )
    )


def logistic_learner(penalty: float = 1e-3) -> LogisticRegression:
    """Create a multinomial logistic regression estimator with an L2 ``penalty``.

    It expects the output of :func:`aggregate_examples_by_state`.
    """
    return LogisticRegression(
        family="multinomial", weightCol="weight", regParam=penalty, maxIter=30, tol=1e-5
    )


def label_probabilities() -> Column:
    """Return a scored row's smoothed, strictly positive class probabilities in ``LABELS`` order."""
    probabilities = vector_to_array(col("probability"))
    return transform(
        probabilities,
        lambda p: p * (1 - _PROBABILITY_EPSILON) + _PROBABILITY_EPSILON / len(LABELS),
    )


def predict_next_trend(
    bars: DataFrame,
    split: datetime,
    model_path: str,
    window_sizes: WindowSizes = DEFAULT_WINDOW_SIZES,
) -> DataFrame:
    """Train on outcomes before ``split``, save the model, and score bars from ``split`` onward.

    If the training set is empty, no model is saved and all labels get equal probability.
    """
    train_df = aggregate_examples_by_state(
        build_trend_examples(bars.filter(col("date") < split), [window_sizes])
    )
    states = bars.sparkSession.range(STATE_COUNT, numPartitions=1).toDF("state")
    if train_df.isEmpty():
        probabilities = array_repeat(lit(1 / len(LABELS)), len(LABELS))
    else:
        logistic_learner().fit(train_df).save(model_path)
        model = LogisticRegressionModel.load(model_path)
        states = model.transform(states.withColumn("features", _one_hot_encode_state()))
        probabilities = label_probabilities()

    argmax_position = array_position("chances", array_max("chances")).cast("int")
    predictions = states.withColumn("chances", probabilities).select(
        "state",
        element_at(lit(list(LABELS)), argmax_position).alias("predicted_label"),
        *(
            col("chances")[i].alias(f"p_{label.lower()}")
            for i, label in enumerate(LABELS)
        ),
    )
    return (
        build_trend_examples(since(bars, split, max(window_sizes)), [window_sizes])
        .filter(col("date") >= split)
        .join(broadcast(predictions), "state")
        .select(*BAR_KEY, "actual_label", *predictions.columns[1:])
    )


def _windowed_features(window: WindowSpec, sizes: WindowSizes) -> Column:
    is_neutral = (col("trend_label") == NEUTRAL).cast("int")
    short_avg, long_avg = (trends.moving_average(window, size) for size in sizes)
    return struct(
        trends.volatility(window, sizes.short).alias("volatility"),
        avg(is_neutral)
        .over(trends.trailing_window(window, sizes.long))
        .alias("neutral_share"),
        (try_divide(short_avg, long_avg) * 100 - 100).alias("average_gap"),
    )


def _bin_index(feature_name: str) -> Column:
    edges = _BIN_EDGES[feature_name]
    cases = when(finite_or_null(feature_name).isNull(), 0)
    for index, edge in enumerate(edges, start=1):
        cases = cases.when(col(feature_name) <= edge, index)
    return cases.otherwise(len(edges) + 1)


def _one_hot_encode_state() -> Column:
    """One-hot encode ``state`` as a vector with one indicator per feature bin."""
    digits = [
        floor(col("state") / value) % base for value, base in zip(_PLACE_VALUES, _BASES)
    ]
    indicators = [
        digit == index for digit, base in zip(digits, _BASES) for index in range(base)
    ]
    return array_to_vector(array(*indicators).cast("array<double>"))
