"""Broadcastable bitmasks of the cells (ticker-month pairs) that a load reads and rewrites.

A large load affects most months of most tickers. With one row per cell, the lookup table quickly
becomes too large to broadcast, and the join has to shuffle every stored row. To avoid that, each
row packs the flags of 31 months into one bitmask.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    col,
    floor,
    lit,
    pmod,
    zeroifnull,
)

from barflow.functions.dates import Month, month_number
from barflow.operators.skew import Lookup

_FLAGS = ("is_read", "is_stale")
_MONTHS_PER_ROW = 63 // len(_FLAGS)


class CellFlags:
    """A bit-packed lookup of each cell's ``is_read`` and ``is_stale`` flags.

    ``cells`` must be distinct and fall within ``months``.
    """

    def __init__(self, cells: DataFrame, months: Sequence[Month]):
        month_numbers = lit([month.number for month in months]).cast("array<int>")
        month_index = array_position(month_numbers, month_number()) - 1
        self._span = floor(month_index / _MONTHS_PER_ROW)
        self._first_bit = (pmod(month_index, lit(_MONTHS_PER_ROW)) * len(_FLAGS)).cast(
            "int"
        )
        bitmask = sum(col(flag).cast("long") * self._bit(flag) for flag in _FLAGS)
        packed = cells.groupBy("ticker", self._span.alias("_span")).agg(
            F.sum(bitmask).alias("_bits")
        )
        self._packed = Lookup.of(packed)

    def mark(self, df: DataFrame) -> DataFrame:
        """Join both flags onto ``df`` by ticker, year and month. Unmatched rows get false."""
        df = df.withColumn("_span", self._span)
        joined = self._packed.join(df, ["ticker", "_span"], "left")
        flags = {
            flag: zeroifnull("_bits").bitwiseAND(self._bit(flag)) != 0
            for flag in _FLAGS
        }
        return joined.withColumns(flags).drop("_span", "_bits")

    def _bit(self, flag: str) -> Column:
        bit_position = self._first_bit + _FLAGS.index(flag)
        return call_function("shiftleft", lit(1).cast("long"), bit_position)
