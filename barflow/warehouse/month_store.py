"""Crash-safe writes to the feature table's month partitions.

Overwriting a plain Parquet partition is not atomic: the old files are deleted before the new ones
are in place. New partitions are therefore written to a staging directory, recorded as complete in
a journal, and only then swapped in. After a crash, the next writer finds the pending journal entry
and completes the write.

The journal also protects the index, which stores row counts per source file, ticker and month so
that loads can be planned without scanning the table.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barflow.functions.dates import Month, in_months
from barflow.schemas import INT, LONG, PERIOD_COLUMNS, TEXT, TIMESTAMP, build_schema
from barflow.session import overridden
from barflow.sources import paths
from barflow.warehouse.journal import Journal
from barflow.warehouse.table import Table

INDEX_SCHEMA = build_schema(
    ticker=TEXT,
    source_file=TEXT,
    row_count=LONG,
    last_date=TIMESTAMP,
    year=INT,
    month=INT,
)
TARGET_FILE_BYTES = 128 * 1024 * 1024


class MonthPartitionedStore:
    """A month-partitioned table and its index. ``journal_dir`` holds the journal and staged rows."""

    def __init__(self, table: Table, index: Table, journal_dir: str):
        self.table = table
        self.index = index
        self.spark = table.spark
        self._journal = Journal(self.spark, journal_dir)
        self.staging = self._journal.staging

    def recover(self) -> None:
        """Complete an interrupted write, or build the index of an externally populated table.

        Recovery modifies data, so only the table's single writer may call it.
        """
        if entry := self._journal.unfinished():
            months, emptied_months = (
                [Month(*year_month) for year_month in entry[key]]
                for key in ("months", "emptied")
            )
            if entry["is_staged"]:
                self._swap_in(emptied_months)
            self._recount(months or self.months())
        elif not self._has_months(self.index) and self.is_filled():
            self._begin([])
            self._recount(self.months())

    def is_filled(self) -> bool:
        """Return whether the table has ever been populated."""
        return self._has_months(self.table)

    def months(self) -> list[Month]:
        """List the month partitions from directory names, without reading data files."""
        return self._months_at(self.table.location)

    def fill(self, df: DataFrame, rebalance: bool = True) -> None:
        """Write the initial load to an empty table."""
        self._begin([])
        self.table.replace_partitions(df, rebalance)
        self._recount(self.months())

    def append(
        self, df: DataFrame, months: Sequence[Month], index_keys: DataFrame
    ) -> None:
        """Append ``df`` to ``months`` without rewriting files, and index ``index_keys``."""
        self._begin(months)
        self.table.append(df)
        self.index.append(_build_index_rows(index_keys))
        self._journal.finish()

    def replace(
        self, df: DataFrame, months: Sequence[Month], rebalance: bool = True
    ) -> None:
        """Overwrite the ``months`` partitions with ``df``, which may be derived from this table."""
        self.table.write_copy(df, self.staging, rebalance)
        emptied_months = sorted(set(months) - set(self._months_at(self.staging)))
        self._journal.begin(months=list(months), emptied=emptied_months, is_staged=True)
        self._swap_in(emptied_months)
        self._recount(months)

    def file_sizes(self) -> DataFrame:
        """Return the data file count (``files``) and total size (``bytes``) per month."""
        self.spark.catalog.refreshTable(self.table.name)
        file_columns = (*PERIOD_COLUMNS, "_metadata.file_name", "_metadata.file_size")
        files = self.spark.table(self.table.name).select(*file_columns).distinct()
        agg_exprs = count("*").alias("files"), F.sum("file_size").alias("bytes")
        return files.groupBy(*PERIOD_COLUMNS).agg(*agg_exprs)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[Month]:
        """Compact partitions that have too many files for their size, and return their months.

        Each task coalesces about ``target_bytes`` of one month's files, which avoids a shuffle.
        """
        self.recover()
        target_file_counts = {
            Month(year, month): ceil(total_bytes / target_bytes)
            for year, month, num_files, total_bytes in self.file_sizes().collect()
            if num_files > ceil(total_bytes / target_bytes)
        }
        if target_file_counts:
            df = self.table.read()
            coalesced = [
                df.filter(in_months([month])).coalesce(num_files)
                for month, num_files in target_file_counts.items()
            ]
            # Otherwise Spark would run all months coalesced to one file in a single task.
            with overridden(self.spark, {"spark.sql.unionOutputPartitioning": "false"}):
                self.replace(
                    _union_all(coalesced), [*target_file_counts], rebalance=False
                )
        return sorted(target_file_counts)

    def _begin(self, months: Sequence[Month]) -> None:
        """Journal an unstaged write to ``months``. An empty sequence means any month may change."""
        self._journal.begin(months=list(months), emptied=[], is_staged=False)

    def _swap_in(self, emptied_months: Sequence[Month]) -> None:
        self.table.replace_from_copy(self.staging)
        for month in emptied_months:
            for table in (self.table, self.index):
                table.empty_partition(**month._asdict())

    def _recount(self, months: Sequence[Month]) -> None:
        index_rows = _build_index_rows(self.table.read().filter(in_months(months)))
        self.index.replace_partitions(index_rows, rebalance=False)
        self._journal.finish()

    def _has_months(self, table: Table) -> bool:
        return any(paths.iter_dir_names(self.spark, table.location, "year="))

    def _months_at(self, location: str) -> list[Month]:
        return sorted(
            Month(
                int(year_dir.removeprefix("year=")),
                int(month_dir.removeprefix("month=")),
            )
            for year_dir in paths.iter_dir_names(self.spark, location, "year=")
            for month_dir in paths.iter_dir_names(
                self.spark, f"{location}/{year_dir}", "month="
            )
        )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` as a balanced tree to keep plan analysis fast with hundreds of inputs."""
    mid = len(dfs) // 2
    return _union_all(dfs[:mid]).union(_union_all(dfs[mid:])) if mid else dfs[0]


def _build_index_rows(df: DataFrame) -> DataFrame:
    agg_exprs = count("*").alias("row_count"), F.max("date").alias("last_date")
    return df.groupBy("ticker", "source_file", *PERIOD_COLUMNS).agg(*agg_exprs)
