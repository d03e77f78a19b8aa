"""Volatility forecasting from absolute returns over several lookback windows (Corsi, 2009).

Features and labels are log-transformed and the model uses Huber loss. This limits the influence of
bad ticks while still giving high forecasts for highly volatile tickers. Outliers are not clipped.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    lead,
    least,
    lit,
    log1p,
)

from barflow.features.history import since
from barflow.features.trend import DEFAULT_SPEC, add_features
from barflow.functions.numbers import finite_or_null, is_finite
from barflow.functions.trends import trailing_window
from barflow.operators.series import Series
from barflow.schemas import BAR_KEY
from barflow.session import checkpointed

HORIZON = DEFAULT_SPEC.volatility_rows

_LOOKBACK_WINDOWS = (5, 20, 60)

# Default absolute return, in percent, for a ticker with no history.
_TYPICAL_MOVE = 1.0

# Log-space residuals above this limit are penalized linearly rather than quadratically. The fit is
# iteratively reweighted least squares: each pass solves the normal equations using weights from
# the previous pass.
_HUBER_LIMIT, _PASSES = 0.2, 4
_LOG_MAX_DOUBLE = 709.0


def build_volatility_examples(bars: DataFrame) -> DataFrame:
    """Build examples with trailing ``inputs`` and a finite ``actual_volatility`` ten bars ahead."""
    series = Series(bars, before=max(_LOOKBACK_WINDOWS), after=HORIZON)
    window = series.window
    log_abs_return = log1p(F.abs(finite_or_null("daily_return")))
    rolling_means = {
        f"move{size}": avg(log_abs_return).over(trailing_window(window, size))
        for size in _LOOKBACK_WINDOWS
    }
    labeled_df = add_features(series.rows, window).withColumns(
        {
            **rolling_means,
            "actual_volatility": lead("volatility_10d", HORIZON).over(window),
            "outcome_date": lead("date", HORIZON).over(window),
        }
    )
    fallback = coalesce(f"move{max(_LOOKBACK_WINDOWS)}", log1p(lit(_TYPICAL_MOVE)))
    features = [log1p(finite_or_null("volatility_10d")), *rolling_means]
    inputs = array(*(coalesce(feature, fallback) for feature in features))
    examples = series.finish(labeled_df).filter(is_finite("actual_volatility"))
    return examples.select(
        *BAR_KEY, inputs.alias("inputs"), "actual_volatility", "outcome_date"
    )


def forecast_volatility(bars: DataFrame, split: datetime, model_path: str) -> DataFrame:
    """Train on outcomes before ``split``, save the model, and score bars from ``split`` onward.

    If the training set is empty, no model is saved and the forecast is the current volatility.
    """
    history_df = _build_model_inputs(bars.filter(col("date") < split))
    train_df = checkpointed(history_df.select("inputs", "features", "label"))
    test_df = _build_model_inputs(since(bars, split, max(_LOOKBACK_WINDOWS))).filter(
        col("date") >= split
    )
    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", col("inputs")[0])
    else:
        _fit(train_df).save(model_path)
        scored_df = LinearRegressionModel.load(model_path).transform(test_df)

    forecast = expm1(least(greatest("prediction", lit(0)), lit(_LOG_MAX_DOUBLE)))
    return scored_df.select(
        *BAR_KEY, "actual_volatility", forecast.alias("predicted_volatility")
    )


def _build_model_inputs(bars: DataFrame) -> DataFrame:
    label = log1p("actual_volatility")
    features = array_to_vector(col("inputs"))
    return build_volatility_examples(bars).withColumns(
        {"features": features, "label": label}
    )


def _fit(train_df: DataFrame) -> LinearRegressionModel:
    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    weight = lit(1.0)
    for _ in range(_PASSES):
        model = regression.fit(train_df.withColumn("weight", weight))
        terms = (
            float(coef) * col("inputs")[i] for i, coef in enumerate(model.coefficients)
        )
        abs_residual = F.abs(col("label") - sum(terms, lit(model.intercept)))
        weight = _HUBER_LIMIT / greatest(abs_residual, lit(_HUBER_LIMIT))
    return model
