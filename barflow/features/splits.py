"""Detect and adjust for stock splits in vendor data, which would otherwise look like crashes."""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    exp,
    get,
    lag,
    least,
    lit,
    median,
    shiftright,
    signum,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from barflow.functions.numbers import is_valid_price
from barflow.operators import folds
from barflow.operators.folds import WindowFrame
from barflow.operators.series import Series
from barflow.schemas import BAR_KEY
from barflow.session import stage_to_parquet

# Common split and reverse split ratios, in new shares per old share.
_INTEGER_RATIOS = (2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100)
SPLIT_RATIOS = (
    1.5,
    *map(float, _INTEGER_RATIOS),
    *(1 / ratio for ratio in _INTEGER_RATIOS),
)

# Window size for the median price level, and the minimum size that is robust to one bad tick.
LEVEL_CLOSES, LEAST_LEVEL_CLOSES = 5, 3
_SPLIT_NEIGHBOUR_ROWS = LEVEL_CLOSES // 2


def adjust_for_splits(
    bars: DataFrame, ratios: Sequence[float] = SPLIT_RATIOS, tolerance: float = 0.1
) -> DataFrame:
    """Return bars with a valid close, adding ``adjusted_close`` on the ticker's latest share basis.

    Closes with the same timestamp are aggregated to their median. The change between consecutive
    closes is capped at the shift between the median price levels before and after it, which filters
    out bad ticks. A change is a split if, in log space, it is within the relative ``tolerance`` of
    the nearest value in ``ratios``. ``split_ratio`` is set on all bars at that timestamp.
    """
    valid_bars = bars.filter(is_valid_price(col("close"))).select(*BAR_KEY, "close")
    log_closes = valid_bars.groupBy("ticker", "date").agg(
        F.log(median("close")).alias("level")
    )
    preceding_rows = LEVEL_CLOSES + _SPLIT_NEIGHBOUR_ROWS
    series = Series(
        stage_to_parquet(log_closes, "closes"),
        order=["date"],
        before=preceding_rows,
        after=LEVEL_CLOSES,
    )
    window = series.window

    def collect_sorted_levels(start: int, end: int) -> Column:
        return sort_array(collect_list("level").over(window.rowsBetween(start, end)))

    price_steps = series.rows.withColumns(
        {
            "step": lag("level").over(window) - col("level"),
            "before": collect_sorted_levels(-LEVEL_CLOSES, -1),
            "after": collect_sorted_levels(0, LEVEL_CLOSES - 1),
        }
    )
    step = col("step")
    level_shift = _upper_median("before") - _upper_median("after")
    sustained_step = when(
        step * level_shift > 0, signum(step) * least(F.abs(step), F.abs(level_shift))
    )
    candidates = price_steps.withColumn("lasting", sustained_step).withColumn(
        "ratio", _nearest_ratio(col("lasting"), ratios, tolerance)
    )
    # The trailing median lags a split, so a bad tick right after it could detect the split again.
    is_duplicate = (
        count("ratio").over(window.rowsBetween(-_SPLIT_NEIGHBOUR_ROWS, -1)) > 0
    )
    splits = candidates.select(
        *series.rows.columns, when(~is_duplicate, col("ratio")).alias("split_ratio")
    )
    factors = series.running(
        splits, log_ratio=folds.total(F.log("split_ratio"), WindowFrame.LATER)
    )
    adjusted_close = col("close") / exp(zeroifnull("log_ratio"))
    return valid_bars.join(factors, ["ticker", "date"]).select(
        *BAR_KEY, "close", "split_ratio", adjusted_close.alias("adjusted_close")
    )


def _upper_median(sorted_array_col: str) -> Column:
    size = F.size(sorted_array_col)
    return when(size >= LEAST_LEVEL_CLOSES, get(sorted_array_col, shiftright(size, 1)))


def _nearest_ratio(
    log_step: Column, ratios: Sequence[float], tolerance: float
) -> Column:
    nearest = array_min(
        transform(
            lit(list(map(float, ratios))),
            lambda ratio: struct(
                F.abs(log_step - F.log(ratio)).alias("gap"), ratio.alias("ratio")
            ),
        )
    )
    meets_min_step = F.abs(log_step) >= (1 - tolerance) * min(
        abs(log(ratio)) for ratio in ratios
    )
    is_within_tolerance = nearest["gap"] <= tolerance * F.abs(F.log(nearest["ratio"]))
    return when(meets_min_step & is_within_tolerance, nearest["ratio"])
