"""Helpers for running NumPy code inside Spark tasks with bounded memory."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from barflow.llm.arrays import bounded_slices, lengths_to_offsets, run_offsets

# An operator's working memory is a small multiple of the size of the text slice it processes.
SLICE_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default of 10,000 rows is tens of megabytes of documents, and each task holds several
    off-heap copies. The setting is not restored afterwards because plans are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS. Otherwise a worker stays at its peak usage until it exits."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit hash of ``text`` as a struct of ``high`` and ``low`` 64-bit halves."""
    return struct(xxhash64(text).alias("high"), xxhash64(lit(1), text).alias("low"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def sliced_udf(
    func: Callable[[pa.Array], pa.Array | np.ndarray],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of about ``slice_size`` bytes or items.

    A single value is never split across slices.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch.type)
                else pc.binary_length
            )
            for row_slice in bounded_slices(
                lengths_to_offsets(length_fn(batch).to_numpy()), slice_size
            ):
                yield pa.array(func(batch[row_slice]))
        release_memory()

    return arrow_udf(apply_to_slices, return_type)


def with_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given fields of ``struct_col`` as columns, replacing any with the same name."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def numbers(table: pa.Table | pa.RecordBatch, *column_names: str) -> list[np.ndarray]:
    """Convert the given columns to NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in column_names]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by integer ``keys`` so that no group spans two batches."""
    pending = None
    for batch in batches:
        if batch.num_rows:
            pending = batch if pending is None else pa.concat_batches([pending, batch])
            if last_group_start := int(run_offsets(*numbers(pending, *keys))[-2]):
                yield pending.slice(0, last_group_start)
                pending = pending.slice(last_group_start)
    if pending is not None:
        yield pending


def iter_key_runs(
    batch: pa.RecordBatch, key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the key value and rows of each consecutive run with the same integer ``key``."""
    values = batch[key].to_numpy()
    for start, end in pairwise(run_offsets(values).tolist()):
        yield int(values[start]), batch[start:end]


def cogroup_lookup(
    lookup_df: DataFrame,
    requests_df: DataFrame,
    key: str,
    build_handler: Callable[
        [pa.RecordBatch], Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
    ],
    schema: str,
) -> DataFrame:
    """Stream ``requests_df`` against the ``lookup_df`` rows with the same integer ``key``.

    ``build_handler`` takes a key's lookup rows, which must fit in memory, and returns a function
    that processes a batch of its requests. Unlike a cogroup, this allows any number of requests
    per key.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_runs = (
            key_run for batch in batches for key_run in iter_key_runs(batch, key)
        )
        for _, group in groupby(key_runs, itemgetter(0)):
            lookup_batches, handler = [], None
            for is_request, rows in (
                run
                for _, key_batch in group
                for run in iter_key_runs(key_batch, "is_request")
            ):
                if not is_request:
                    lookup_batches.append(rows)
                elif lookup_batches:
                    handler = handler or build_handler(
                        pa.concat_batches(lookup_batches)
                    )
                    yield from handler(rows)

    return (
        lookup_df.withColumn("is_request", lit(0))
        .unionByName(
            requests_df.withColumn("is_request", lit(1)), allowMissingColumns=True
        )
        .repartition(get_shuffle_partitions(lookup_df.sparkSession), key)
        .sortWithinPartitions(key, "is_request")
        .mapInArrow(process_partition, schema)
    )


class WorkerSingleton[T]:
    """An object that is built lazily, once per Python worker, and reused across tasks.

    Everything ``factory`` captures is broadcast, so it must be bounded in size.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], T]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        state = self._slot.value
        if "built" not in state:
            state["built"] = pickle.loads(state["recipe"])()
            release_memory()
        return state["built"]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Pass this explicitly when repartitioning small but compute-heavy data, so that adaptive query
    execution does not coalesce the partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
