"""Column expressions for trend features. Window frames are row-based and ignore calendar gaps."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import avg, lag, stddev_samp, try_divide, when

UPTREND = "Uptrend"
DOWNTREND = "Downtrend"
NEUTRAL = "Neutral"
LABELS = (UPTREND, DOWNTREND, NEUTRAL)

# Absolute percent change that a price move must exceed to count as a trend.
TREND_THRESHOLD = 0.1


def previous_close(window: WindowSpec) -> Column:
    """Return the previous row's close, without skipping nulls."""
    return lag("close").over(window)


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change from ``old`` to ``new``; null if either is null or ``old`` is zero.

    The order of operations matters: a move from 1000 to 999 must fall exactly on the threshold.
    """
    return try_divide(new - old, old) * 100


def trend_label(change: Column, threshold: float = TREND_THRESHOLD) -> Column:
    """Return Uptrend if above ``threshold`` or NaN, Downtrend below its negative, else Neutral."""
    return (
        when(change > threshold, UPTREND)
        .when(change < -threshold, DOWNTREND)
        .otherwise(NEUTRAL)
    )


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a window frame over the last ``num_rows`` rows, including the current row."""
    return window.rowsBetween(1 - num_rows, 0)


def moving_average(window: WindowSpec, num_rows: int) -> Column:
    """Compute the mean close over the last ``num_rows`` rows, ignoring nulls."""
    return avg("close").over(trailing_window(window, num_rows))


def volatility(window: WindowSpec, num_rows: int) -> Column:
    """Compute the sample standard deviation of non-null returns over the last ``num_rows`` rows."""
    return stddev_samp("daily_return").over(trailing_window(window, num_rows))
