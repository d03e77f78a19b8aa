"""Clustering of tickers by their shares of uptrend, downtrend and high-volatility bars."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, count_if, lit

from barflow.features.trend import with_features
from barflow.functions.numbers import finite_or_null
from barflow.functions.trends import DOWNTREND, UPTREND
from barflow.session import checkpointed

RISK_FEATURE_COLUMNS = ("up_share", "down_share", "volatile_share")

_MAX_FIT_ATTEMPTS = 10


def compute_risk_profiles(
    bars: DataFrame, min_bars: int = 20, volatility_threshold: float = 2.0
) -> DataFrame:
    """Compute uptrend, downtrend and volatile shares per ticker with at least ``min_bars`` bars."""
    conditions = (
        col("trend_label") == UPTREND,
        col("trend_label") == DOWNTREND,
        F.round(finite_or_null("volatility_10d"), 6) > volatility_threshold,
    )
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(RISK_FEATURE_COLUMNS, conditions)
    ]
    profiles = (
        with_features(bars).groupBy("ticker").agg(*shares, count("*").alias("bars"))
    )
    return profiles.filter(col("bars") >= min_bars).drop("bars")


def cluster_risk_profiles(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Add a zero-based k-means ``cluster``. No cluster is empty, given enough distinct points."""
    points = checkpointed(profiles).withColumn("point", array(*RISK_FEATURE_COLUMNS))
    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(k + 1)
    )
    if len(distinct_points) <= k:
        cluster_id = (
            array_position(
                lit(distinct_points).cast("array<array<double>>"), col("point")
            )
            - 1
        )
        return points.select(*profiles.columns, cluster_id.cast("int").alias("cluster"))

    points = points.withColumn("features", array_to_vector(col("point")))
    # A poor initialization can leave a cluster empty, so retry with a different seed.
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(k=k, seed=seed, maxIter=100, predictionCol="cluster").fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(points).select(*profiles.columns, "cluster")
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_FIT_ATTEMPTS} attempts"
    )
