"""SparkSession setup and helpers for materializing intermediate results in a shared directory."""

import secrets
import tempfile
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # A job builds many query plans. These settings reduce the cost of building and compiling each.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_OBSERVATION_SECONDS = 5
_INPUT_ROWS_PER_FILE = 15_000
_MOST_FILES: ContextVar[int | None] = ContextVar("most_files", default=None)


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. spark-submit sets ``master`` if omitted."""
    builder = SparkSession.builder.appName("barflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_write_attempt_options() -> dict[str, str]:
    """Return write options that prevent an append from committing files left by a killed write.

    Hadoop stages output in a directory named after the attempt ID, which is otherwise always 0.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which every executor must be able to access.

    It may be left unset only in local mode, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="barflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def sized_for(spark: SparkSession, input_rows: int) -> Iterator[None]:
    """Scale the file count of intermediate results to the input size within a ``with`` block.

    Otherwise each result may write one file per shuffle partition, however small, and a multi-step
    job produces thousands of small files. The target is at least one file per core.
    """
    max_files = max(
        spark.sparkContext.defaultParallelism, ceil(input_rows / _INPUT_ROWS_PER_FILE)
    )
    token = _MOST_FILES.set(max_files)
    try:
        yield
    finally:
        _MOST_FILES.reset(token)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return _reduce_output_files(rows).checkpoint()


def checkpoint_with_metrics(rows: DataFrame, *aggregates: Column) -> tuple:
    """Return the :func:`checkpointed` rows followed by ``aggregates`` observed in the same job."""
    observation = Observation()
    metrics = {f"value{index}": aggregate for index, aggregate in enumerate(aggregates)}
    checkpointed_df = checkpointed(
        rows.observe(observation, *(metrics[name].alias(name) for name in metrics))
    )
    # Observed metrics arrive via the listener bus, which drops events when overloaded.
    deadline = time.monotonic() + _OBSERVATION_SECONDS
    future = observation._jo.future()
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return checkpointed_df, *checkpointed_df.agg(*aggregates).first()
        time.sleep(0.002)
    return checkpointed_df, *map(observation.get.get, metrics)


def stage_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Stage ``rows`` as Parquet in the shared directory, so the result survives executor loss.

    Unlike a checkpoint, the staged copy is compressed and supports column pruning.
    """
    path = new_work_dir(rows.sparkSession, label)
    _reduce_output_files(rows).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _reduce_output_files(rows: DataFrame) -> DataFrame:
    # coalesce() would avoid this shuffle, but a task retains the buffers of all its partitions.
    max_files = _MOST_FILES.get()
    if (
        max_files
        and int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > 4 * max_files
    ):
        return rows.repartition(max_files)
    return rows
