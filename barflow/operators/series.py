"""Exact window functions over arbitrarily long ordered series.

``Window.partitionBy("ticker")`` sends all rows of a ticker to one task. A :class:`Series` splits
hot keys into consecutive segments and evaluates the window per segment:

* For bounded frames, each segment includes enough overlap rows from adjacent segments to fill them.
* For running aggregates, each segment merges in the partial aggregates of the other segments.

If there are no hot keys, nothing is split and the query plan is that of a plain window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    get,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from barflow.operators.folds import Aggregator, AggregateScope, WindowFrame
from barflow.operators.skew import KeyLoad, estimate_sort_partitions
from barflow.schemas import SERIES_ORDER
from barflow.session import checkpointed, checkpoint_with_metrics

SEGMENT_COLUMN = "_segment"
_OWNER_SEGMENT_COLUMN = "_home_segment"

# Samples per segment: enough to balance segments and keep overlap to about an eighth of their size.
_MIN_SAMPLES = 64
_SAMPLES_PER_OVERLAP_ROW = 8


class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``, ready for window functions.

    ``before`` and ``after`` are the numbers of preceding and following rows the window functions
    need. Compute them on :attr:`rows` over :attr:`window`, then call :meth:`finish`::

        series = Series(bars, before=1)
        lagged = series.rows.withColumn("prev_close", F.lag("close").over(series.window))
        result = series.finish(lagged)

    ``keys`` and ``order`` together must uniquely identify a row. Unless ``load`` is provided, the
    constructor scans the key columns once to detect skew.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str] = ("ticker",),
        order: Sequence[str] = SERIES_ORDER,
        before: int = 0,
        after: int = 0,
        load: KeyLoad | None = None,
    ):
        self.keys, self.order = list(keys), list(order)
        load = load or KeyLoad.measure(rows, keys)
        self.row_count = load.total
        self.longest = load.largest
        self.is_cut = load.is_skewed
        if self.is_cut:
            boundaries = self._choose_cuts(rows, load.piece_rows, before, after)
            self._cuts, max_boundaries = checkpoint_with_metrics(
                boundaries, zeroifnull(F.max(size("_cuts")))
            )
            self.rows = self._place(rows, max_boundaries)
            self._partition = [*keys, SEGMENT_COLUMN]
        else:
            self.rows = rows.withColumn(SEGMENT_COLUMN, lit(0))
            self._partition = self.keys
        if num_partitions := estimate_sort_partitions(rows.sparkSession, load.total):
            self.rows = self.rows.repartition(num_partitions, *self._partition)
        self.window = Window.partitionBy(*self._partition).orderBy(*order)

    def finish(self, rows: DataFrame) -> DataFrame:
        """Drop the overlap rows and the segment columns."""
        return _drop_overlap_rows(rows).drop(SEGMENT_COLUMN)

    def of_cut_keys(self, rows: DataFrame) -> DataFrame:
        """Filter to the keys that were split. One row per segment of these is safe to broadcast."""
        return rows.join(
            broadcast(self._cuts.select(self.keys)), self.keys, "left_semi"
        )

    def running(self, rows: DataFrame, **folds: Aggregator) -> DataFrame:
        """Add one column per aggregator, computed over the whole series rather than per segment.

        ``rows`` must derive from :attr:`rows` and may have been filtered. Overlap rows are dropped,
        and the rows of split keys are computed twice.
        """
        rows = _drop_overlap_rows(rows)
        local_aggregates = {
            name: agg.of_rows(
                _window_scope(
                    _ordered_window(self._partition, self.order, agg.span), agg.span
                )
            )
            for name, agg in folds.items()
        }
        if not self.is_cut:
            return rows.withColumns(local_aggregates)

        merged_aggregates = {}
        for name, agg in folds.items():
            carry_in = col("_carried")[name]
            local = col(name)
            combined = (
                carry_in
                if agg.span is WindowFrame.WHOLE
                else agg.merge(carry_in, local)
            )
            merged_aggregates[name] = when(carry_in.isNull(), local).otherwise(combined)
        return (
            rows.withColumns(local_aggregates)
            .join(
                broadcast(checkpointed(self._carries(rows, folds))),
                self._partition,
                "left",
            )
            .withColumns(merged_aggregates)
            .drop("_carried")
        )

    def _carries(self, rows: DataFrame, folds: dict[str, Aggregator]) -> DataFrame:
        """Compute the cross-segment (carry-in) aggregates for each segment of a split key."""
        partials = (
            self.of_cut_keys(rows)
            .groupBy(*self._partition)
            .agg(
                *(
                    agg.of_rows(lambda expr: expr).alias(name)
                    for name, agg in folds.items()
                )
            )
        )
        carry_ins = {}
        for name, agg in folds.items():
            window = _ordered_window(self.keys, [SEGMENT_COLUMN], agg.span)
            if agg.span is WindowFrame.WHOLE:
                carry_ins[name] = agg.of_parts(
                    _window_scope(window, WindowFrame.WHOLE), col(name)
                )
            else:
                previous = lag(name).over(window)
                carry_ins[name] = agg.of_parts(
                    _window_scope(window, WindowFrame.SO_FAR), previous
                )
        return partials.withColumns(carry_ins).select(
            *self._partition, struct(*folds).alias("_carried")
        )

    def _choose_cuts(
        self, rows: DataFrame, segment_rows: int, before: int, after: int
    ) -> DataFrame:
        """Compute the sorted segment boundaries and their overlap ranges for each large key.

        As in range partitioning, boundaries come from a random sample, which affects only load
        balancing. Samples are actual rows, so going back ``before`` samples from a boundary is
        guaranteed to cover at least ``before`` rows. There is about one boundary per
        ``segment_rows`` rows, and ``skew.MAX_SALT_BUCKETS`` bounds their number.
        """
        target_samples = max(_MIN_SAMPLES, _SAMPLES_PER_OVERLAP_ROW * (before + after))
        stride = max(min(target_samples, segment_rows), before, after)
        window = Window.partitionBy(*self.keys).orderBy("at")
        samples = (
            rows.select(*self.keys, struct(*self.order).alias("at"))
            .sample(fraction=min(1.0, stride / segment_rows), seed=0)
            .withColumns(
                {
                    "passed": row_number().over(window) - 1,
                    "lent_from": lag("at", before).over(window),
                    "lent_until": lead("at", after).over(window),
                }
            )
        )
        boundaries = sort_array(collect_list(struct("at", "lent_from", "lent_until")))
        return (
            samples.filter((col("passed") > 0) & (col("passed") % stride == 0))
            .groupBy(*self.keys)
            .agg(
                boundaries["at"].alias("_cuts"),
                boundaries["lent_from"].alias("_lent_from"),
                boundaries["lent_until"].alias("_lent_until"),
            )
        )

    def _place(self, rows: DataFrame, max_boundaries: int) -> DataFrame:
        """Assign rows to segments by binary search, and copy overlap rows to adjacent segments."""
        sort_key = struct(*self.order)
        owner = col(_OWNER_SEGMENT_COLUMN)
        assigned = rows.join(broadcast(self._cuts), self.keys, "left").withColumn(
            _OWNER_SEGMENT_COLUMN, lit(0)
        )
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate = owner + (1 << bit)
            is_reached = get("_cuts", candidate - 1) <= sort_key
            assigned = assigned.withColumn(
                _OWNER_SEGMENT_COLUMN, when(is_reached, candidate).otherwise(owner)
            )

        overlap_end = get("_lent_until", owner - 1)
        overlaps_previous = (owner > 0) & (
            overlap_end.isNull() | (sort_key < overlap_end)
        )
        first = when(overlaps_previous, owner - 1).otherwise(owner)
        last = when(get("_lent_from", owner) <= sort_key, owner + 1).otherwise(owner)
        return assigned.select(
            *rows.columns, owner, explode(sequence(first, last)).alias(SEGMENT_COLUMN)
        )


def _drop_overlap_rows(rows: DataFrame) -> DataFrame:
    """Keep each row only in the segment that owns it."""
    if _OWNER_SEGMENT_COLUMN not in rows.columns:
        return rows
    return rows.filter(col(SEGMENT_COLUMN) == col(_OWNER_SEGMENT_COLUMN)).drop(
        _OWNER_SEGMENT_COLUMN
    )


def _ordered_window(
    partition_columns: Sequence[str], order: Sequence[str], span: WindowFrame
) -> WindowSpec:
    # Spark evaluates a frame with a fixed start incrementally, but recomputes one with a fixed end
    # for every row. Reverse the sort order so that following rows become preceding rows.
    direction = desc if span is WindowFrame.LATER else asc
    return Window.partitionBy(*partition_columns).orderBy(*map(direction, order))


def _window_scope(window: WindowSpec, span: WindowFrame) -> AggregateScope:
    end = {
        WindowFrame.SO_FAR: Window.currentRow,
        WindowFrame.WHOLE: Window.unboundedFollowing,
    }.get(span, -1)
    return lambda aggregate: aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, end)
    )
