"""Time-series signals: moving-average crossovers, trend streaks and label transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from barflow.features.trend import DEFAULT_SPEC, add_features, add_returns
from barflow.functions.dates import with_period
from barflow.functions.numbers import is_finite, is_valid_price
from barflow.functions.trends import percent_change
from barflow.operators import folds
from barflow.operators.folds import WindowFrame
from barflow.operators.series import Series
from barflow.schemas import BAR_KEY, PERIOD_COLUMNS, SERIES_ORDER

GOLDEN, DEATH = "golden", "death"

# Moving averages within this relative tolerance are treated as equal and do not signal a crossover.
_CROSSOVER_TOLERANCE = 1e-9


def detect_crossovers(bars: DataFrame, horizons: Sequence[int] = ()) -> DataFrame:
    """Return the bars where ``ma10`` crosses above (golden cross) or below (death cross) ``ma20``.

    The averages are compared only once the long window is full. For each N in ``horizons``,
    ``close_after_<N>`` holds the close N bars later.
    """
    series = Series(bars, before=DEFAULT_SPEC.lookback, after=max(horizons, default=0))
    window = series.window
    spread = col("ma10") - col("ma20")
    has_signal = (
        (row_number().over(window) > DEFAULT_SPEC.lookback)
        & is_finite("ma10")
        & is_finite("ma20")
        & (F.abs(spread) > _CROSSOVER_TOLERANCE * F.abs("ma20"))
    )
    signal = when(has_signal, when(spread > 0, GOLDEN).otherwise(DEATH))
    forward_closes = {
        f"close_after_{n}": lead("close", n).over(window) for n in horizons
    }
    signals = (
        add_features(series.rows, window)
        .withColumns({"signal": signal, **forward_closes})
        .filter(isnotnull("signal"))
    )
    previous_signal = folds.max_aggregator(
        struct(*SERIES_ORDER, "signal"), WindowFrame.EARLIER
    )
    return (
        series.running(signals, previous=previous_signal)
        .filter(col("signal") != col("previous.signal"))
        .select(*BAR_KEY, "signal", "close", "ma10", "ma20", *forward_closes)
    )


def evaluate_crossovers(
    bars: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute the mean forward return and hit rate of crossovers per month, signal and horizon."""
    closes_by_horizon = create_map(
        *(expr for n in horizons for expr in (lit(n), col(f"close_after_{n}")))
    )
    forward_return = percent_change(col("later_close"), col("close"))
    is_hit = when(col("signal") == GOLDEN, forward_return > 0).otherwise(
        forward_return < 0
    )
    return (
        with_period(detect_crossovers(bars, horizons))
        .select("*", explode(closes_by_horizon).alias("horizon", "later_close"))
        .filter(is_valid_price(col("close")) & is_valid_price(col("later_close")))
        .groupBy(*PERIOD_COLUMNS, "signal", "horizon")
        .agg(
            count("*").alias("signal_count"),
            avg(forward_return).alias("mean_return"),
            avg(is_hit.cast("int")).alias("hit_rate"),
        )
    )


def _with_previous_label(bars: DataFrame) -> tuple[Series, DataFrame]:
    series = Series(bars, before=2)
    labelled = add_returns(series.rows, series.window)
    return series, labelled.withColumn(
        "from_label", lag("trend_label").over(series.window)
    )


def find_streaks(bars: DataFrame) -> DataFrame:
    """Return each ticker's maximal runs of the same trend label, numbered from 1."""
    series, labelled = _with_previous_label(bars)
    is_streak_start = ~col("trend_label").eqNullSafe(col("from_label"))
    return (
        series.running(labelled, streak=folds.total(is_streak_start.cast("int")))
        .groupBy("ticker", "streak", "trend_label")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("bar_count"),
            max_by("close", struct(*SERIES_ORDER)).alias("end_close"),
        )
    )


def get_label_transitions(bars: DataFrame) -> DataFrame:
    """Return ``from_label`` and ``to_label`` for consecutive bars, keyed by the later bar."""
    series, labelled = _with_previous_label(bars)
    transitions = series.finish(labelled).filter(isnotnull("from_label"))
    return transitions.select(
        *BAR_KEY, "from_label", col("trend_label").alias("to_label")
    )


def compute_transition_probabilities(bars: DataFrame) -> DataFrame:
    """Compute trend label transition counts and probabilities per ticker."""
    from_label_total = F.sum("transitions").over(
        Window.partitionBy("ticker", "from_label")
    )
    return (
        get_label_transitions(bars)
        .groupBy("ticker", "from_label", "to_label")
        .agg(count("*").alias("transitions"))
        .withColumn("probability", col("transitions") / from_label_total)
    )
