"""Per-ticker returns, trend labels, moving averages and volatility."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import col

from barflow.functions import trends
from barflow.functions.dates import with_period
from barflow.operators.series import Series
from barflow.operators.skew import KeyLoad


@dataclass(frozen=True)
class FeatureSpec:
    """Feature configuration: window lengths in rows and the trend threshold in percent."""

    average_rows: tuple[int, ...] = (10, 20)
    volatility_rows: int = 10
    threshold: float = trends.TREND_THRESHOLD

    def __post_init__(self):
        if not self.average_rows or min(*self.average_rows, self.volatility_rows) < 1:
            raise ValueError("Every window needs a length of at least one row")
        if not self.threshold >= 0:
            raise ValueError("The trend threshold cannot be negative")

    @property
    def lookback(self) -> int:
        """Number of preceding closes a row's features depend on. N returns need N prior closes."""
        return max(max(self.average_rows) - 1, self.volatility_rows)


DEFAULT_SPEC = FeatureSpec()


def add_returns(
    df: DataFrame, window: WindowSpec, threshold: float = trends.TREND_THRESHOLD
) -> DataFrame:
    """Add ``prev_close``, ``daily_return`` and ``trend_label`` over a given window."""
    return (
        df.withColumn("prev_close", trends.previous_close(window))
        .withColumn(
            "daily_return", trends.percent_change(col("close"), col("prev_close"))
        )
        .withColumn("trend_label", trends.trend_label(col("daily_return"), threshold))
    )


def add_features(
    df: DataFrame, window: WindowSpec, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add the returns, one ``ma<N>`` per average and ``volatility_<N>d`` over a given window."""
    columns = {
        f"ma{length}": trends.moving_average(window, length)
        for length in spec.average_rows
    }
    columns[f"volatility_{spec.volatility_rows}d"] = trends.volatility(
        window, spec.volatility_rows
    )
    return add_returns(df, window, spec.threshold).withColumns(columns)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add the return, trend label, year and month to each bar."""
    series = Series(bars, before=1)
    return with_period(series.finish(add_returns(series.rows, series.window)))


def with_features(
    bars: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, load: KeyLoad | None = None
) -> DataFrame:
    """Add all trend features, year and month to each bar using a single shuffle.

    A ticker's bars are ordered by ``date``, then ``source_file``; there must be one row per key.
    """
    series = Series(bars, before=spec.lookback, load=load)
    return with_period(series.finish(add_features(series.rows, series.window, spec)))
