"""Load new raw files incrementally, without checksumming the whole lake on every run.

Spark's file source would track every file name it has seen in a single JVM, and would skip empty
files and names starting with ``_``. Instead, tasks list the raw directory once per run and append
new file names to a small log, which serves as the streaming source.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barflow.plans.transform import load_files, record_files
from barflow.session import checkpointed, new_write_attempt_options
from barflow.sources import paths
from barflow.sources.lake import Lake
from barflow.sources.raw_files import UNREADABLE
from barflow.streaming.runs import for_each_batch
from barflow.warehouse.catalog import Warehouse


def load_new_files(
    lake: Lake,
    warehouse: Warehouse,
    checkpoint: str,
    at: datetime | None = None,
    max_files_per_batch: int | None = None,
) -> None:
    """Load the files whose names are new since the last run on ``checkpoint``, then stop.

    Each file name is processed once, even if rejected; only unreadable files are retried. Files
    modified in place are handled by ``transform_pending``. Replaying a batch is a no-op because
    its files are already recorded.
    """
    new_parts = checkpointed(_filter_unprocessed_files(lake.parts(), warehouse))

    def load_batch(file_names: DataFrame) -> None:
        parts = checkpointed(
            new_parts.join(
                _filter_unprocessed_files(file_names, warehouse),
                "file_name",
                "left_semi",
            )
        )
        if not parts.isEmpty():
            record_files(warehouse, load_files(lake, warehouse, parts), at)

    stream = _log_and_stream_file_names(
        new_parts, f"{checkpoint}/arrivals", max_files_per_batch
    )
    for_each_batch(stream, f"{checkpoint}/progress", load_batch)


def _log_and_stream_file_names(
    parts: DataFrame, log_path: str, max_files_per_batch: int | None
) -> DataFrame:
    """Append the file names in ``parts`` to the log and return a stream of all logged names."""
    file_names = parts.select("file_name").distinct().hint("rebalance")
    paths.make_dirs(parts.sparkSession, log_path)
    if not parts.isEmpty():
        writer = file_names.write.options(
            maxRecordsPerFile=max_files_per_batch or 0, **new_write_attempt_options()
        )
        writer.mode("append").parquet(log_path)
    reader = parts.sparkSession.readStream.schema(file_names.schema)
    if max_files_per_batch:
        reader.option("maxFilesPerTrigger", 1)
    return reader.parquet(log_path)


def _filter_unprocessed_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    rejected = warehouse.rejected_files.read().filter(col("status") != UNREADABLE)
    processed = (
        warehouse.file_ledger.log.read()
        .select("file_name")
        .union(rejected.select("file_name"))
    )
    return files.join(processed, "file_name", "left_anti")
