"""Exponential moving averages (EMAs) over each ticker's full history."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from barflow.operators.recurrence import SegmentCloses, apply_recurrence
from barflow.operators.series import Series
from barflow.schemas import BAR_KEY, DOUBLE, LONG, build_schema


def compute_exponential_averages(
    bars: DataFrame, spans: Sequence[int] = (10, 20)
) -> DataFrame:
    """Return each bar's key, close and one ``ema<N>`` per span, with ``alpha = 2 / (N + 1)``.

    Each EMA is seeded with the ticker's first finite close. For null and non-finite closes, the
    previous EMA is carried forward.
    """
    recurrence = EmaRecurrence(spans)
    emas = apply_recurrence(Series(bars), recurrence)
    return emas.select(*BAR_KEY, "close", *recurrence.result_columns.names)


class EmaRecurrence:
    """A recurrence whose state is the current EMA for each span.

    The recurrence is linear: the EMA after a segment equals the initial EMA times a decay factor,
    plus the segment's EMA when seeded with zero.
    """

    state_type = ArrayType(DOUBLE)
    digest_type = build_schema(count=LONG, first=DOUBLE, from_zero=ArrayType(DOUBLE))

    def __init__(self, spans: Sequence[int]):
        self.spans = np.array(spans)
        self.result_columns = build_schema(**{f"ema{span}": DOUBLE for span in spans})

    def run(
        self, state: list[float] | None, closes: SegmentCloses
    ) -> tuple[np.ndarray, list[pa.Array]]:
        """Return the row indices and EMAs for every close in the segment."""
        seeds = state or [np.nan] * len(self.spans)
        emas = [
            _compute_ema(seed, closes.values, span)
            for seed, span in zip(seeds, self.spans)
        ]
        return np.arange(len(closes.values)), [
            pa.array(ema, from_pandas=True) for ema in emas
        ]

    def condense(self, closes: SegmentCloses) -> dict | None:
        """Return the count, first value and zero-seeded EMAs of the finite closes, if any."""
        finite_closes = closes.values[np.isfinite(closes.values)]
        if not len(finite_closes):
            return None
        zero_seeded_emas = [
            _compute_ema(0.0, finite_closes, span)[-1] for span in self.spans
        ]
        return {
            "count": len(finite_closes),
            "first": finite_closes[0],
            "from_zero": zero_seeded_emas,
        }

    def advance(
        self, state: list[float] | None, digest: dict | None
    ) -> list[float] | None:
        """Apply a segment's digest to ``state`` and return the EMAs at the end of the segment."""
        if digest is None:
            return state
        decay_factors = (1 - 2 / (self.spans + 1)) ** digest["count"]
        return (
            np.array(state or digest["first"]) * decay_factors + digest["from_zero"]
        ).tolist()


def _compute_ema(seed: float, closes: np.ndarray, span: int) -> np.ndarray:
    """Return the EMA after each close. NaN means the EMA has not been seeded yet."""
    values = np.concatenate([[seed], np.where(np.isfinite(closes), closes, np.nan)])
    return (
        pd.Series(values)
        .ewm(span=span, adjust=False, ignore_na=True)
        .mean()
        .to_numpy()[1:]
    )
