"""Moving averages and volatility over time-based rather than row-based windows.

A sliding range frame rescans the whole window for every row, which is quadratic for an intraday
series. Instead, time is bucketed into blocks the length of the short window, and each bar is
replicated one and two blocks later. Within a block, a bar's window then consists of the newer
replicas up to its timestamp and the older replicas after it. Both parts are running aggregates, so
the cost is linear. Nothing is subtracted, so an outlier causes no floating-point error after it
leaves the window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from barflow.features.trend import with_returns
from barflow.functions.dates import MICROS_PER_DAY
from barflow.functions.numbers import finite_or_null
from barflow.operators import folds
from barflow.operators.folds import WindowFrame
from barflow.operators.series import Series
from barflow.schemas import BAR_KEY

# A replica's age is its offset in blocks (0 to 2). Each bar's output row has the sentinel age
# _READER, which sorts after all replicas at that timestamp, so bars with equal dates share a window.
_SHORT, _LONG, _READER = 1, 2, 3


def compute_calendar_features(bars: DataFrame, days: int = 10) -> DataFrame:
    """Compute moving averages over ``days`` and ``2 * days``, and volatility over ``days``.

    For a bar at time t, an N-day window covers the ticker's bars in ``(t - N * 24 hours, t]``.
    Non-finite closes and returns are ignored; ``bars_<N>d`` counts all rows.
    """
    series = Series(
        _replicate_to_time_blocks(bars, days),
        ["ticker", "block"],
        ["time", "age", "source_file"],
    )
    close = col("close")
    has_close = col("close").isNotNull().cast("int")
    measures = {
        "bars": (folds.total, lit(1), _SHORT),
        "returns": (folds.moments, col("daily_return"), _SHORT),
        "short_sum": (folds.total, close, _SHORT),
        "short_count": (folds.total, has_close, _SHORT),
        "long_sum": (folds.total, close, _LONG),
        "long_count": (folds.total, has_close, _LONG),
    }
    partial_aggs, merged_aggs = {}, {}
    for name, (agg_fn, value, num_blocks) in measures.items():
        newer_agg = agg_fn(
            _when_age_between(value, 0, num_blocks - 1), WindowFrame.EARLIER
        )
        older_agg = agg_fn(_when_age_between(value, 1, num_blocks), WindowFrame.LATER)
        partial_aggs |= {f"young_{name}": newer_agg, f"old_{name}": older_agg}
        merged_aggs[name] = older_agg.merge(col(f"old_{name}"), col(f"young_{name}"))

    moments = col("returns")
    stddev = when(moments["n"] > 1, sqrt(moments["m2"] / (moments["n"] - 1)))
    return (
        series.running(series.rows, **partial_aggs)
        .filter(col("age") == _READER)
        .withColumns({**merged_aggs, "date": timestamp_micros("time")})
        .select(
            *BAR_KEY,
            try_divide("short_sum", "short_count").alias(f"ma_{days}d"),
            try_divide("long_sum", "long_count").alias(f"ma_{2 * days}d"),
            stddev.alias(f"volatility_{days}d"),
            col("bars").alias(f"bars_{days}d"),
        )
    )


def _replicate_to_time_blocks(bars: DataFrame, days: int) -> DataFrame:
    block_micros = days * MICROS_PER_DAY
    offset = when(col("age") == _READER, 0).otherwise(col("age")) * block_micros
    shifted_time = unix_micros("date") + offset
    return (
        with_returns(bars)
        .withColumn("age", explode(sequence(lit(0), lit(_READER))))
        .select(
            "ticker",
            (shifted_time - pmod(shifted_time, lit(block_micros))).alias("block"),
            shifted_time.alias("time"),
            "age",
            "source_file",
            finite_or_null("close").alias("close"),
            finite_or_null("daily_return").alias("daily_return"),
        )
    )


def _when_age_between(value: Column, min_age: int, max_age: int) -> Column:
    return when(col("age").between(min_age, max_age), value)
