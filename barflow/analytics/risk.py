"""Drawdown and volatility metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from barflow.features.trend import with_features
from barflow.functions.numbers import is_finite, is_valid_price
from barflow.operators import folds
from barflow.operators.folds import WindowFrame
from barflow.operators.ranking import with_row_numbers
from barflow.operators.series import Series
from barflow.schemas import PERIOD_COLUMNS, SERIES_ORDER
from barflow.session import checkpointed


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown in percent, with its peak, trough and recovery dates.

    Only finite positive closes are used. The dates are null for tickers with no drawdown.
    """
    series = Series(bars.filter(is_valid_price(col("close"))))
    # Negate the timestamp so that max breaks ties in favour of the earliest close.
    peak = struct("close", (-unix_micros("date")).alias("earliness"))
    with_peak = series.running(series.rows, peak=folds.max_aggregator(peak))
    date_at_peak = when(col("close") == col("peak.close"), col("date"))
    with_recovery = series.running(
        with_peak, recovery_date=folds.least(date_at_peak, WindowFrame.LATER)
    )

    drawdown = (col("peak.close") - col("close")) / col("peak.close") * 100
    dates = struct(
        timestamp_micros(-col("peak.earliness")).alias("peak_date"),
        col("date").alias("trough_date"),
        "recovery_date",
    )
    sort_key = when(drawdown > 0, struct(-drawdown, *SERIES_ORDER))
    return (
        with_recovery.groupBy("ticker")
        .agg(
            F.max(drawdown).alias("max_drawdown"),
            min_by(dates, sort_key).alias("dates"),
        )
        .select("ticker", "max_drawdown", "dates.*")
    )


def rank_by_volatility(bars: DataFrame, num_bands: int = 5) -> DataFrame:
    """Assign each ticker a monthly rank (``place``) and ``band`` by descending mean volatility.

    Means are compared at six decimals so floating-point summation order does not affect the ranks.
    """
    monthly_volatility = checkpointed(
        with_features(bars)
        .filter(is_finite("volatility_10d"))
        .groupBy(*PERIOD_COLUMNS, "ticker")
        .agg(avg("volatility_10d").alias("mean_volatility"))
        .withColumn("calmness", -F.round("mean_volatility", 6))
    )
    band = floor((col("place") - 1) * num_bands / col("group_size")) + 1
    return with_row_numbers(
        monthly_volatility, PERIOD_COLUMNS, ["calmness", "ticker"]
    ).select(
        *PERIOD_COLUMNS,
        "ticker",
        "mean_volatility",
        "place",
        band.cast("int").alias("band")
    )
