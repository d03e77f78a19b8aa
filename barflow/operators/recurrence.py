"""Stateful recurrences over close prices that window functions cannot express.

Close prices are passed to Python in whole segments. When a series is split, a first pass reduces
each segment to a small digest of its state transition. Applying the digests in order gives each
segment's initial state, so the segments can then be processed in parallel.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from barflow.operators.series import SEGMENT_COLUMN, Series
from barflow.schemas import DOUBLE, INT, LONG, SERIES_ORDER, TEXT, build_schema

_SEGMENT_KEY_SCHEMA = build_schema(ticker=TEXT, **{SEGMENT_COLUMN: INT})
_CLOSE_SCHEMA = build_schema(
    _SEGMENT_KEY_SCHEMA, date=LONG, source_file=TEXT, close=DOUBLE
)
_SORT_KEYS = [
    (name, "ascending") for name in (*_SEGMENT_KEY_SCHEMA.names, *SERIES_ORDER)
]
_ROWS_PER_BATCH = 5_000


class SegmentCloses(NamedTuple):
    """A sorted segment's timestamps in microseconds and its close prices, with NaN for null."""

    times: np.ndarray
    values: np.ndarray


class Recurrence(Protocol):
    """A stateful calculation over close prices. The initial state of a series is None."""

    state_type: DataType
    digest_type: DataType
    result_columns: StructType

    def run(
        self, state: Any, closes: SegmentCloses
    ) -> tuple[np.ndarray, list[pa.Array]]:
        """Return the indices of the rows that have a result, and their ``result_columns``."""

    def condense(self, closes: SegmentCloses) -> Any:
        """Summarize the segment as a digest for :meth:`advance`."""

    def advance(self, state: Any, digest: Any) -> Any:
        """Return a segment's final state, given its initial ``state`` and its ``digest``."""


def apply_recurrence(series: Series, recurrence: Recurrence) -> DataFrame:
    """Apply a recurrence to a per-ticker series.

    Returns the key, segment, close and result columns of the rows that have a result.
    """
    schema = build_schema(_CLOSE_SCHEMA, recurrence.result_columns)
    df = series.rows.withColumn("date", unix_micros("date")).select(_CLOSE_SCHEMA.names)
    if series.is_cut:
        initial_states = _compute_initial_states(series.of_cut_keys(df), recurrence)
        df = df.join(broadcast(initial_states), _SEGMENT_KEY_SCHEMA.names, "left")

    def process_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(_SORT_KEYS)
        result_indices, results = [], []
        for start, closes in _iter_segments(batch):
            state = (
                batch["entry"][start].as_py() if "entry" in batch.column_names else None
            )
            indices, columns = recurrence.run(state, closes)
            result_indices.append(start + indices)
            results.append(columns)
        input_columns = (
            batch.select(_CLOSE_SCHEMA.names)
            .take(np.concatenate(result_indices))
            .columns
        )
        return pa.table(
            [*input_columns, *map(pa.concat_arrays, zip(*results))], schema.names
        )

    # Batch the segments: most series are short, so Python call overhead exceeds their compute time.
    num_batches = series.row_count // _ROWS_PER_BATCH + 1
    batches = df.groupBy(pmod(xxhash64(*_SEGMENT_KEY_SCHEMA.names), lit(num_batches)))
    return batches.applyInArrow(process_batch, schema).withColumn(
        "date", timestamp_micros("date")
    )


def _compute_initial_states(df: DataFrame, recurrence: Recurrence) -> DataFrame:
    digest_type, state_type = map(
        to_arrow_type, (recurrence.digest_type, recurrence.state_type)
    )

    def compute_digest(segment: pa.Table) -> pa.Table:
        _, closes = next(_iter_segments(segment.sort_by(_SORT_KEYS)))
        digest = pa.array([recurrence.condense(closes)], digest_type)
        return segment.select(_SEGMENT_KEY_SCHEMA.names)[:1].append_column(
            "digest", digest
        )

    def propagate_states(digests: pa.Table) -> pa.Table:
        digests = digests.sort_by(SEGMENT_COLUMN)
        states = [None]
        for digest in digests["digest"].to_pylist()[:-1]:
            states.append(recurrence.advance(states[-1], digest))
        return digests.select(_SEGMENT_KEY_SCHEMA.names).append_column(
            "entry", pa.array(states, state_type)
        )

    return (
        df.groupBy(_SEGMENT_KEY_SCHEMA.names)
        .applyInArrow(
            compute_digest,
            build_schema(_SEGMENT_KEY_SCHEMA, digest=recurrence.digest_type),
        )
        .groupBy("ticker")
        .applyInArrow(
            propagate_states,
            build_schema(_SEGMENT_KEY_SCHEMA, entry=recurrence.state_type),
        )
    )


def _iter_segments(table: pa.Table) -> Iterator[tuple[int, SegmentCloses]]:
    """Yield the start index and close prices of each segment in a sorted table."""
    tickers = table["ticker"]
    segment_ids = table[SEGMENT_COLUMN].to_numpy()
    is_boundary = pc.not_equal(tickers[1:], tickers[:-1]).to_numpy() | (
        segment_ids[1:] != segment_ids[:-1]
    )
    times = table["date"].to_numpy()
    values = table["close"].to_numpy()
    for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(table)]):
        yield start, SegmentCloses(times[start:end], values[start:end])
