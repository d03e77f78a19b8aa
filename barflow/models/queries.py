"""Named modelling queries over the stored bars for an input data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.models import baselines, clusters, next_trend, regimes, tuning, volatility
from barflow.session import new_work_dir
from barflow.sources.dataset import stored_bars

SCORING_FROM = datetime(2023, 10, 1, tzinfo=UTC)


def next_trend_classifier(
    spark: SparkSession, data_dir: str, split: datetime = SCORING_FROM
) -> DataFrame:
    """Train on bars before ``split`` and predict next-trend probabilities for the rest."""
    model_path = new_work_dir(spark, "trend-model")
    return next_trend.predict_next_trend(
        stored_bars(spark, data_dir), split, model_path
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, split: datetime = SCORING_FROM
) -> DataFrame:
    """Return predicted and actual volatility over the next ten bars, from ``split`` onward."""
    model_path = new_work_dir(spark, "volatility-model")
    return volatility.forecast_volatility(
        stored_bars(spark, data_dir), split, model_path
    )


def tune_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank window sizes, models and hyperparameters by walk-forward validation loss."""
    return tuning.tune_hyperparameters(stored_bars(spark, data_dir))


def walk_forward_trend_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly accuracy of a label transition model with a majority-class baseline."""
    return baselines.compute_walk_forward_accuracy(stored_bars(spark, data_dir))


def ticker_momentum_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per ticker that predicts each daily return from the previous one."""
    return baselines.fit_momentum_models(stored_bars(spark, data_dir))


def ticker_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into five clusters by their shares of uptrend, downtrend and volatile bars."""
    return clusters.cluster_risk_profiles(
        clusters.compute_risk_profiles(stored_bars(spark, data_dir))
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with its most likely volatility regime, calm or turbulent."""
    return regimes.label_regimes(stored_bars(spark, data_dir))
