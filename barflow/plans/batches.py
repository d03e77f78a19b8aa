"""Batch loading of typed but unvalidated bars, and rollback of incomplete loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from barflow.functions.dates import in_months, collect_months, with_period
from barflow.operators.keys import (
    ALREADY_STORED,
    NULL_KEY,
    deduplicate,
    has_complete_key,
    check_key_constraints,
)
from barflow.operators.skew import lookup_join
from barflow.quality.feature_audit import find_stale_rows
from barflow.schemas import BAR_KEY, STORED_BAR_SCHEMA
from barflow.session import checkpointed
from barflow.warehouse.catalog import Warehouse

APPENDED = "appended"


def merge_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    """Deduplicate and upsert a batch, and recompute later features. Null-key rows are quarantined."""
    warehouse.rejected_bars.add(batch.filter(~has_complete_key()))
    warehouse.features.merge(
        checkpointed(deduplicate(batch).select(STORED_BAR_SCHEMA.names))
    )


def append_batch(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Load the files of a batch into an append-only table. Stored rows are never rewritten.

    A file with a null key or an already stored key is rejected entirely. Returns each
    ``source_file`` with its ``status`` and ``input_rows``.
    """
    warehouse.features.store.recover()
    months = collect_months(with_period(batch.filter(has_complete_key())))
    stored = warehouse.features.read().filter(in_months(months))
    status = (
        when(F.max(NULL_KEY), NULL_KEY)
        .when(F.max(ALREADY_STORED), ALREADY_STORED)
        .otherwise(APPENDED)
    )
    file_statuses = checkpointed(
        check_key_constraints(batch, stored)
        .groupBy("source_file")
        .agg(status.alias("status"), F.sum("row_count").alias("input_rows"))
    )
    rejected_files = file_statuses.filter(col("status") != APPENDED).select(
        "source_file"
    )
    accepted_rows = lookup_join(batch, rejected_files, ["source_file"], "left_anti")
    bars = checkpointed(deduplicate(accepted_rows).select(STORED_BAR_SCHEMA.names))
    warehouse.features.append(bars)
    return file_statuses


def roll_back_unrecorded_rows(warehouse: Warehouse) -> DataFrame:
    """Delete rows whose source file is missing from the ledger, and recompute later features.

    These rows are left behind when a load fails before writing to the ledger. Returns the
    ``source_file`` values that were removed.
    """
    warehouse.features.store.recover()
    recorded_files = warehouse.file_ledger.read().select(
        col("file_name").alias("source_file")
    )
    loaded_files = (
        warehouse.features.store.index.read().select("source_file").distinct()
    )
    unrecorded_files = checkpointed(
        loaded_files.join(recorded_files, "source_file", "left_anti")
    )
    if not unrecorded_files.isEmpty():
        warehouse.features.delete_files(unrecorded_files)
    return unrecorded_files


def repair_stale_features(warehouse: Warehouse) -> int:
    """Repair stored rows whose features differ from a full recomputation, and return their count."""
    warehouse.features.store.recover()
    stored = warehouse.features.read()
    bars = stored.select(STORED_BAR_SCHEMA.names)
    stale_bars = checkpointed(
        bars.join(find_stale_rows(stored), list(BAR_KEY), "left_semi")
    )
    count = stale_bars.count()
    if count:
        warehouse.features.merge(stale_bars)
    return count


def with_row_counts(
    files: DataFrame, df: DataFrame, file_column: str, count_column: str
) -> DataFrame:
    """Add ``count_column`` with the number of rows in ``df`` from each file, defaulting to 0."""
    counts = df.groupBy(col("source_file").alias(file_column)).agg(
        F.count("*").alias(count_column)
    )
    return files.join(counts, file_column, "left").fillna(0, subset=count_column)
