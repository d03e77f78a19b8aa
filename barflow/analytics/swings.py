"""ZigZag swing detection: split each series into up and down swings, ignoring small reversals."""

from typing import TypedDict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, timestamp_micros, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from barflow.functions.numbers import is_valid_price
from barflow.operators import folds
from barflow.operators.folds import WindowFrame
from barflow.operators.recurrence import SegmentCloses, apply_recurrence
from barflow.operators.series import Series
from barflow.schemas import BOOLEAN, DOUBLE, LONG, SERIES_ORDER, build_schema
from barflow.session import checkpointed


def detect_swings(bars: DataFrame, reversal_threshold: float = 0.05) -> DataFrame:
    """Return each ticker's completed swings.

    A swing ends at its extreme close once the price reverses from it by the fraction
    ``reversal_threshold``. Only finite positive closes are used, and every series starts in an
    upswing.
    """
    series = Series(bars.where(is_valid_price(col("close"))))
    pivots = apply_recurrence(series, SwingRecurrence(reversal_threshold))
    swings = series.running(
        checkpointed(pivots) if series.is_cut else pivots,
        swing=folds.total(lit(1), WindowFrame.EARLIER),
        previous=folds.max_aggregator(
            struct(*SERIES_ORDER, "turn"), WindowFrame.EARLIER
        ),
    )
    return swings.where(isnotnull("swing")).select(
        "ticker",
        "swing",
        when(col("turn.rising"), "up").otherwise("down").alias("direction"),
        timestamp_micros("previous.turn.time").alias("start_date"),
        col("previous.turn.close").alias("start_close"),
        timestamp_micros("turn.time").alias("end_date"),
        col("turn.close").alias("end_close"),
        col("date").alias("confirmed_date"),
    )


class SwingState(TypedDict):
    """The direction of a swing, and the time and value of its extreme close so far."""

    rising: bool
    time: int
    close: float


class SwingRecurrence:
    """Recurrence that detects swing pivots, tracking the current :class:`SwingState`."""

    state_type = build_schema(rising=BOOLEAN, time=LONG, close=DOUBLE)
    digest_type = build_schema(
        alone=state_type, times=ArrayType(LONG), values=ArrayType(DOUBLE)
    )
    result_columns = build_schema(turn=state_type)

    def __init__(self, reversal_threshold: float):
        if not 0 < reversal_threshold < 1:
            raise ValueError("The reversal must lie between 0 and 1")
        self.fall = 1 - reversal_threshold
        self.rise = 1 + reversal_threshold

    def run(
        self, state: SwingState | None, closes: SegmentCloses
    ) -> tuple[np.ndarray, list[pa.Array]]:
        """Return the indices of the rows that confirm a pivot, and the corresponding pivots."""
        pivots = self.follow(state, closes)[1]
        pivot_array = pa.array(pivots.values(), to_arrow_type(self.state_type))
        return np.fromiter(pivots, np.int64), [pivot_array]

    def follow(
        self, state: SwingState | None, closes: SegmentCloses
    ) -> tuple[SwingState, dict[int, SwingState]]:
        """Scan the closes and return the final state and the pivots keyed by confirming row index.

        The first close of a series counts as a pivot because the first swing starts there.
        """
        times = closes.times.tolist()
        values = closes.values.tolist()
        pivots = {}
        if state is None:
            state = pivots[0] = SwingState(rising=True, time=times[0], close=values[0])
        for index, (time, close) in enumerate(zip(times, values)):
            rising, extreme = state["rising"], state["close"]
            is_new_extreme = close > extreme if rising else close < extreme
            is_reversal = (
                close <= extreme * self.fall if rising else close >= extreme * self.rise
            )
            if is_reversal:
                pivots[index] = state
            if is_new_extreme or is_reversal:
                state = SwingState(rising=rising != is_reversal, time=time, close=close)
        return state, pivots

    def condense(self, closes: SegmentCloses) -> dict:
        """Return a segment's standalone final state and the rows to replay from any other state.

        If the price range spans a full downward reversal, the final state is independent of the
        initial state, so no rows are kept. For a narrower range, only the highest and lowest closes
        are needed, plus any low from which the price rose by the reversal threshold before making a
        new low, together with the peak of that rise.
        """
        values, indices = closes.values, set()
        if values.min() > values.max() * self.fall:
            indices = {values.argmin(), values.argmax()}
            running_min = np.minimum.accumulate(values)
            for low in np.unique(running_min[values >= running_min * self.rise]):
                run_indices = np.flatnonzero(running_min == low)
                indices |= {run_indices[0], run_indices[values[run_indices].argmax()]}
        replay_indices = sorted(indices)
        end_state = self.follow(None, closes)[0]
        return {
            "alone": end_state,
            "times": closes.times[replay_indices],
            "values": values[replay_indices],
        }

    def advance(self, state: SwingState | None, digest: dict) -> SwingState:
        """Apply a segment's digest to ``state`` and return the state at the end of the segment."""
        if state is None or not len(digest["times"]):
            return digest["alone"]
        return self.follow(
            state, SegmentCloses(np.array(digest["times"]), np.array(digest["values"]))
        )[0]
