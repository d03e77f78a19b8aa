"""Market-wide metrics, resampled to daily frequency so intraday and daily series are comparable.

Each ticker has at most one row per calendar day, so windows partitioned by ticker are small. Each
day has a row for every ticker, so these queries avoid shuffling a whole day into a single task.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    covar_samp,
    isnotnull,
    max_by,
    stddev_samp,
    struct,
    var_samp,
    when,
)

from barflow.functions.dates import utc_day
from barflow.functions.numbers import is_valid_price
from barflow.functions.trends import (
    DOWNTREND,
    NEUTRAL,
    UPTREND,
    percent_change,
    previous_close,
    trend_label,
)
from barflow.operators.ranking import compute_exact_medians, get_top_n_per_group
from barflow.schemas import SERIES_ORDER
from barflow.session import checkpointed

# A series with a standard deviation below this threshold is treated as constant.
MIN_STDDEV = 1e-6


def ticker_day_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by day."""
    return Window.partitionBy("ticker").orderBy("day")


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last valid ``close`` per ticker and UTC ``day``."""
    return (
        bars.filter(is_valid_price(col("close")))
        .groupBy("ticker", utc_day("date").alias("day"))
        .agg(max_by("close", struct(*SERIES_ORDER)).alias("close"))
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute the last valid ``close``, ``day_return`` and trend label per ticker and UTC ``day``.

    Returns are relative to the ticker's previous available day, regardless of gaps. Each ticker's
    first day has no return and is dropped.
    """
    return (
        get_daily_closes(bars)
        .withColumn(
            "day_return",
            percent_change(col("close"), previous_close(ticker_day_window())),
        )
        .filter(isnotnull("day_return"))
        .withColumn("trend_label", trend_label(col("day_return")))
    )


def with_market_return(df: DataFrame, returns: DataFrame) -> DataFrame:
    """Add a ``median`` column with the exact median return for each row's day."""
    medians = compute_exact_medians(returns, ["day"], "day_return", identity="ticker")
    # Small enough to broadcast: one row per calendar day.
    return df.join(broadcast(medians), "day")


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily ticker counts by trend, the median return and the advance-decline line."""
    returns = checkpointed(compute_daily_returns(bars))
    labels = {"advancers": UPTREND, "decliners": DOWNTREND, "neutral": NEUTRAL}
    counts = returns.groupBy("day").agg(
        *(
            count_if(col("trend_label") == label).alias(name)
            for name, label in labels.items()
        )
    )
    ad_line = F.sum(col("advancers") - col("decliners")).over(Window.orderBy("day"))
    return with_market_return(counts, returns).select(
        "day",
        *labels,
        col("median").alias("median_return"),
        ad_line.alias("advance_decline_line")
    )


def get_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, breaking ties by ascending ticker."""
    side = when(col("trend_label") == UPTREND, "gainer").otherwise("loser")
    movers = (
        compute_daily_returns(bars)
        .filter(col("trend_label") != NEUTRAL)
        .withColumn("side", side)
    )
    top_movers = get_top_n_per_group(
        movers, ["day", "side"], [F.abs("day_return").desc(), "ticker"], top_n, "place"
    )
    return top_movers.select("day", "side", "place", "ticker", "close", "day_return")


def compute_betas(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute each ticker's beta and correlation relative to the median market return."""
    returns = checkpointed(
        compute_daily_returns(bars).select("ticker", "day", "day_return")
    )
    ticker_stddev = stddev_samp("day_return")
    market_stddev = stddev_samp("median")
    has_variance = (ticker_stddev >= MIN_STDDEV) & (market_stddev >= MIN_STDDEV)
    covariance = covar_samp("day_return", "median")
    return (
        with_market_return(returns, returns)
        .groupBy("ticker")
        .agg(
            count("*").alias("day_count"),
            when(has_variance, covariance / var_samp("median")).alias("beta"),
            when(has_variance, covariance / (ticker_stddev * market_stddev)).alias(
                "correlation"
            ),
        )
        .filter(col("day_count") >= min_days)
    )
