"""Helpers for running ``availableNow`` streaming queries and replaying a table as a stream."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from barflow.session import overridden

MAX_FILES_PER_BATCH = 10_000

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Late data is never dropped, so state is unbounded. RocksDB keeps it on disk, off the JVM heap.
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    stream: DataFrame,
    checkpoint_dir: str,
    configure_sink: Callable[..., DataStreamWriter],
) -> None:
    """Process all available data in ``stream`` since the last checkpoint, then stop.

    ``configure_sink`` takes the stream writer and returns it with its sink configured.

    The first run fixes a checkpoint's number of state partitions: the session's
    ``spark.sql.shuffle.partitions`` if set, otherwise one per core.
    """
    spark = stream.sparkSession
    shuffle_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    settings = {
        key: spark.conf.get(key, value)
        for key, value in (_STATE_DEFAULTS | shuffle_defaults).items()
    }
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    with overridden(spark, settings):
        query = configure_sink(writer).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame, checkpoint_dir: str, process_batch: Callable[[DataFrame], None]
) -> None:
    """Call ``process_batch`` on each available micro-batch, then stop.

    Delivery is at-least-once: a batch may be replayed after a failure.
    """
    run_available_now(
        stream,
        checkpoint_dir,
        lambda writer: writer.outputMode("update").foreachBatch(
            lambda batch, _: process_batch(batch)
        ),
    )


def replay_as_stream(
    df: DataFrame, landing_dir: str, deliveries: int = 3
) -> Iterator[DataFrame]:
    """Write ``df`` to ``landing_dir`` in ``deliveries`` chunks, yielding a file stream after each.

    Running a job on every yielded stream makes it stop and resume from its checkpoint. Rows are
    assigned to chunks by hash, so they arrive late and out of order, and corrections can arrive
    before the rows they correct.
    """
    reader = df.sparkSession.readStream.option(
        "maxFilesPerTrigger", MAX_FILES_PER_BATCH
    )
    assigned_chunk = pmod(xxhash64(*df.columns), lit(deliveries))
    for chunk_id in range(deliveries):
        df.filter(assigned_chunk == chunk_id).write.mode("append").parquet(landing_dir)
        yield reader.schema(df.schema).parquet(landing_dir)
