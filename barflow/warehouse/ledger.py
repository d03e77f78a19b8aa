"""Ledgers that track which version of each month or file has been processed, and when."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from barflow.functions.dates import as_utc
from barflow.warehouse.table import Table

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"


def compare_checksums(
    incoming: DataFrame, recorded: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each ``incoming`` key and checksum with its ``recorded_checksum`` and ``status``.

    An entry recorded with a null checksum counts as changed. Other columns of ``recorded`` are
    passed through.
    """
    entries = recorded.withColumnRenamed("checksum", "recorded_checksum")
    status = (
        when(isnull("is_recorded"), NEW)
        .when(col("checksum") == col("recorded_checksum"), UNCHANGED)
        .otherwise(CHANGED)
    )
    return (
        incoming.select(*key, "checksum")
        .join(entries.withColumn("is_recorded", lit(True)), list(key), "left")
        .withColumn("status", status)
        .drop("is_recorded")
    )


def get_pending_entries(
    incoming: DataFrame, recorded: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of :func:`compare_checksums` that are new or changed."""
    return compare_checksums(incoming, recorded, key).filter(col("status") != UNCHANGED)


class ChecksumLedger:
    """An append-only log that tracks the current ``checksum`` and ``processed_date`` per key.

    An upsert appends changed entries with an incremented ``revision``, and a view exposes the
    latest revision per key. As a result, a failed write cannot corrupt existing entries, write cost
    scales with the number of changes rather than the ledger size, and load history is retained.
    """

    def __init__(self, log_table: Table, view: str, key: Sequence[str]):
        self.log = log_table
        self.view = view
        self.key = list(key)
        key_columns = ", ".join(key)
        self._latest = f"""
            SELECT {key_columns}, latest.* FROM (
                SELECT {key_columns}, max(struct(revision, checksum, processed_date)) AS latest
                FROM {log_table.name} GROUP BY {key_columns})"""
        log_table.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view} AS "
            f"SELECT {key_columns}, checksum, processed_date FROM ({self._latest})"
        )

    def read(self) -> DataFrame:
        """Return the current entry for each key."""
        return self._with_revisions().drop("revision")

    def restore(self, entries: DataFrame) -> None:
        """Seed an empty ledger with existing entries, preserving their timestamps."""
        self.log.append(entries)

    def record(self, incoming: DataFrame, processed_at: datetime | None = None) -> None:
        """Upsert keys and checksums with the timestamp ``processed_at``, which defaults to now.

        Unchanged entries keep their original timestamp.
        """
        changes = get_pending_entries(
            incoming, self._with_revisions(), self.key
        ).select(
            *self.key,
            "checksum",
            lit(as_utc(processed_at or datetime.now(UTC))).alias("processed_date"),
            (coalesce("revision", lit(0)) + 1).alias("revision"),
        )
        self.log.append_if_any(changes)

    def _with_revisions(self) -> DataFrame:
        self.log.spark.catalog.refreshTable(self.log.name)
        return self.log.spark.sql(self._latest)
