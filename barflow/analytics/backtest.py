"""Backtest of the moving-average crossover strategy against an equal-weight market benchmark."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lit,
    max_by,
    product,
    struct,
    when,
)

from barflow.analytics.market import ticker_day_window, get_daily_closes
from barflow.analytics.signals import GOLDEN, detect_crossovers
from barflow.functions.dates import utc_day
from barflow.functions.trends import percent_change, previous_close
from barflow.schemas import SERIES_ORDER


def backtest_crossover_strategy(bars: DataFrame) -> DataFrame:
    """Compute the return and compounded value of the strategy and the market per UTC day.

    All tickers with a return that day are weighted equally. To avoid look-ahead bias, the strategy
    invests a ticker's allocation only if its latest signal as of the previous close was a golden
    cross.
    """
    signals = (
        detect_crossovers(bars)
        .groupBy("ticker", utc_day("date").alias("day"))
        .agg(max_by(col("signal") == GOLDEN, struct(*SERIES_ORDER)).alias("is_golden"))
    )
    window = ticker_day_window()
    is_held = col("is_held")
    day_return = col("day_return")
    latest_is_golden = coalesce(
        last("is_golden", ignorenulls=True).over(window), lit(False)
    )
    positions = (
        get_daily_closes(bars)
        .join(signals, ["ticker", "day"], "full")
        .withColumn("is_golden", latest_is_golden)
        .dropna(subset="close")
        .withColumns(
            {
                "day_return": percent_change(col("close"), previous_close(window)),
                "is_held": lag("is_golden", 1, False).over(window),
                "was_held": lag("is_golden", 2, False).over(window),
            }
        )
        .dropna(subset="day_return")
    )
    daily_stats = positions.groupBy("day").agg(
        count("*").alias("ticker_count"),
        count_if(is_held).alias("held_count"),
        count_if(is_held != col("was_held")).alias("trades"),
        avg(when(is_held, day_return).otherwise(0.0)).alias("strategy_return"),
        avg(day_return).alias("market_return"),
    )
    return daily_stats.withColumns(
        {
            f"{prefix}_value": _compounded_value(prefix)
            for prefix in ("strategy", "market")
        }
    )


def _compounded_value(prefix: str) -> Column:
    # An unpartitioned window is safe because there is only one row per calendar day.
    return product(1 + col(f"{prefix}_return") / 100).over(Window.orderBy("day"))
