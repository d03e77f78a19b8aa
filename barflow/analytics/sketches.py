"""Market-wide monitoring metrics with bounded aggregation state, regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from barflow.features.trend import with_returns
from barflow.functions.dates import utc_day, with_period
from barflow.functions.numbers import is_finite
from barflow.schemas import PERIOD_COLUMNS

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_return_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of finite returns per month. Each ``estimate`` is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("daily_return", fractions, _QUANTILE_ACCURACY)
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        with_returns(bars)
        .filter(is_finite("daily_return"))
        .groupBy(*PERIOD_COLUMNS)
        .agg(count("*").alias("return_count"), estimates.alias("estimates"))
        .select("*", explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select(*PERIOD_COLUMNS, "percentile", "return_count", "estimate")
    )


def estimate_active_tickers(bars: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct traded tickers for each day with trades and its trailing ``window_days``.

    Bars are read once into a HyperLogLog sketch per day; the rolling count merges those sketches.
    """
    daily_sketches = (
        bars.filter(col("volume") > 0)
        .groupBy(utc_day("date").alias("day"))
        .agg(
            count("*").alias("bars"),
            hll_sketch_agg(xxhash64("ticker"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    is_current_day = col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", col("age")).alias("day"))
        .agg(
            F.max(when(is_current_day, col("bars"))).alias("active_bars"),
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                "tickers_1d"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"tickers_{window_days}d"
            ),
        )
        .filter(isnotnull("active_bars"))
    )


def find_volume_leaders(bars: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the tickers with at least ``min_share`` of each month's traded volume.

    Partial aggregation leaves one row per ticker and month to shuffle, so volumes are computed
    exactly.
    """
    active_bars = with_period(bars.filter(col("volume") > 0))
    ticker_totals = active_bars.groupBy(*PERIOD_COLUMNS, "ticker").agg(
        F.sum("volume").alias("estimated_volume")
    )
    # Small enough to broadcast: one row per calendar month.
    month_totals = ticker_totals.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("estimated_volume").alias("month_volume")
    )
    min_volume = col("month_volume") * lit(min_share).cast("decimal(13,12)")
    volumes = ticker_totals.join(broadcast(month_totals), list(PERIOD_COLUMNS))
    return volumes.filter(col("estimated_volume") >= min_volume)
