"""The month-partitioned feature table, maintained incrementally to match a full recompute."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from barflow.features.history import CELL_KEY, filter_affected_cells
from barflow.features.incremental import compute_merged_features
from barflow.features.trend import DEFAULT_SPEC, with_features
from barflow.functions.dates import (
    Month,
    as_utc,
    in_months,
    month_number,
    collect_months,
    with_period,
)
from barflow.operators.columns import conform_to_schema, create_empty_df, union_by_name
from barflow.operators.skew import KeyLoad, Lookup, estimate_sort_partitions
from barflow.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    FEATURE_SCHEMA,
    PERIOD_COLUMNS,
    STORED_BAR_SCHEMA,
)
from barflow.session import checkpoint_with_metrics
from barflow.warehouse.cell_flags import CellFlags
from barflow.warehouse.month_store import MonthPartitionedStore

# Rebalance features by month only if output files would otherwise average fewer rows than this.
MIN_FILE_ROWS = 10_000


class _LoadScope(NamedTuple):
    """The cells (ticker-month pairs) and partitions a load affects, planned from the index."""

    cells: CellFlags
    load: KeyLoad
    needed: list[Month]
    stale: list[Month]
    only_continues: bool
    # Replaced files that share a cell with retained rows. Fully replaced cells are not read.
    mixed_in: Lookup | None


class FeatureTable:
    """Bars with their trend features, one row per date, ticker and source file.

    ``view`` is the table's SQL view name. Every write first recovers any interrupted write.
    """

    def __init__(self, store: MonthPartitionedStore, view: str):
        self.store = store
        self.table = store.table
        self.view = view
        columns = ", ".join(FEATURE_SCHEMA.names)
        store.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view} AS SELECT {columns} FROM {self.table.name}"
        )

    def read(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        month: Month | None = None,
        label: str | None = None,
    ) -> DataFrame:
        """Return rows filtered by the date range ``[start, end)``, ``month`` and trend ``label``.

        All filters are optional. Date bounds are also applied to the partition columns to enable
        partition pruning.
        """
        df = self.table.read()
        if start:
            df = df.filter(month_number() >= Month.of(start).number)
            df = df.filter(col("date") >= as_utc(start))
        if end:
            df = df.filter(month_number() <= Month.of(end).number)
            df = df.filter(col("date") < as_utc(end))
        if month:
            df = df.filter((col("year") == month.year) & (col("month") == month.month))
        if label:
            df = df.filter(col("trend_label") == label)
        return df

    def write_months(self, features: DataFrame) -> None:
        """Overwrite the month partitions present in the precomputed ``features``."""
        self.store.recover()
        if months := collect_months(features):
            self.store.replace(features, months)

    def merge(
        self, bars: DataFrame, replacing: DataFrame | Lookup | None = None
    ) -> None:
        """Upsert ``bars`` by key, and recompute the features of the stored rows that follow them.

        Stored rows whose ``source_file`` is in ``replacing`` are deleted in the same operation.
        The merge is idempotent and accepts arbitrarily late bars. Both inputs must be unique by
        key and are read several times, so pass materialized or checkpointed DataFrames.

        Bars that only extend their series are appended. Otherwise only partitions with inserts,
        deletes or stale features are rewritten, and only the affected tickers are recomputed.
        Reads are limited to those partitions and the ones that hold their lookback history.
        """
        bars = conform_to_schema(bars, STORED_BAR_SCHEMA)
        if isinstance(replacing, DataFrame):
            replacing = Lookup.of_stored(replacing)
        self.store.recover()
        if not self.store.is_filled():
            self._fill(bars)
        elif (scope := self._reach_of(bars, replacing)).only_continues:
            self._append(bars, scope)
        else:
            self._rewrite(bars, scope)

    def append(self, bars: DataFrame) -> None:
        """Append bars with new keys, including late bars, without recomputing stored features."""
        bars = conform_to_schema(bars, STORED_BAR_SCHEMA)
        self.store.recover()
        self._append(bars, self._reach_of(bars))

    def delete_files(self, source_files: DataFrame) -> None:
        """Delete the rows of the given ``source_file`` values and recompute affected features."""
        self.merge(
            create_empty_df(source_files.sparkSession, STORED_BAR_SCHEMA),
            replacing=source_files,
        )

    def _fill(self, bars: DataFrame) -> None:
        load = KeyLoad.measure(bars, ["ticker"])
        features = with_features(bars, load=load)
        max_months = _max_months_per_task(bars.sparkSession, load)
        self.store.fill(
            features,
            rebalance=not max_months
            or len(collect_months(with_period(bars))) > max_months,
        )

    def _reach_of(self, bars: DataFrame, replacing: Lookup | None = None) -> _LoadScope:
        index = self.store.index.read()
        if replacing is None:
            index = index.withColumn("loses_rows", lit(False))
        else:
            replaced_files = replacing._replace(
                rows=replacing.rows.withColumn("loses_rows", lit(True))
            )
            index = replaced_files.join(index, ["source_file"], "left")
        has_deletes = count_if("loses_rows") > 0
        ticker_window = Window.partitionBy("ticker")
        cell_stats = (
            union_by_name(index, with_period(bars).select(*CELL_KEY, "date"))
            .groupBy(*CELL_KEY)
            .agg(
                zeroifnull(F.sum("row_count")).alias("size"),
                count("date").alias("added"),
                (has_deletes | (count("date") > 0)).alias("changed"),
                has_deletes.alias("loses_rows"),
                (count("row_count") > count_if("loses_rows")).alias("is_read"),
                F.min("date").alias("first_added"),
                F.max("last_date").alias("last_stored"),
            )
            .withColumn(
                "is_late",
                col("first_added") <= F.max("last_stored").over(ticker_window),
            )
            .withColumn(
                "rows", col("size") * col("is_read").cast("long") + col("added")
            )
        )
        affected_cells = filter_affected_cells(cell_stats, DEFAULT_SPEC.lookback)
        is_partial_delete = col("loses_rows") & col("is_read")
        (
            affected_cells,
            total_rows,
            max_ticker_rows,
            read_months,
            stale_months,
            late_or_delete_count,
            partial_delete_count,
        ) = checkpoint_with_metrics(
            affected_cells.withColumn("ticker_rows", F.sum("rows").over(ticker_window)),
            zeroifnull(F.sum("rows")),
            zeroifnull(F.max("ticker_rows")),
            collect_set(month_number()),
            collect_set(when(col("is_stale"), month_number())),
            count_if(col("loses_rows") | col("is_late")),
            count_if(is_partial_delete),
        )
        excluded_files = index.filter("loses_rows").join(
            affected_cells.filter(is_partial_delete), list(CELL_KEY), "left_semi"
        )
        read_months, stale_months = (
            [Month(*divmod(yyyymm, 100)) for yyyymm in months]
            for months in (read_months, stale_months)
        )
        return _LoadScope(
            CellFlags(affected_cells, read_months),
            KeyLoad.of(bars.sparkSession, total_rows, max_ticker_rows),
            read_months,
            stale_months,
            only_continues=not late_or_delete_count,
            mixed_in=(
                Lookup.of(excluded_files.select("source_file").distinct())
                if partial_delete_count
                else None
            ),
        )

    def _append(self, bars: DataFrame, scope: _LoadScope) -> None:
        if scope.stale:
            history = scope.cells.mark(
                self.read().filter(in_months(scope.needed))
            ).filter("is_read")
            merged = compute_merged_features(
                history.select(*BAR_KEY, "close"), bars, load=scope.load
            )
            new_rows = merged.filter(col("rows_since_batch") == 0).select(
                FEATURE_SCHEMA.names
            )
            self.store.append(new_rows, scope.stale, with_period(bars))

    def _rewrite(self, bars: DataFrame, scope: _LoadScope) -> None:
        stored = self.read()
        history = scope.cells.mark(stored.filter(in_months(scope.needed))).filter(
            "is_read"
        )
        if scope.mixed_in is not None:
            history = scope.mixed_in.join(history, ["source_file"], "left_anti")
        # Lookback-only rows need just the close, so null their other values to shrink the shuffle.
        masked_columns = [name for name in BAR_VALUE_COLUMNS if name != "close"]
        mask_exprs = {name: when(col("is_stale"), col(name)) for name in masked_columns}
        recomputed = compute_merged_features(
            history.withColumns(mask_exprs).select(
                *STORED_BAR_SCHEMA.names, "is_stale"
            ),
            bars.withColumn("is_stale", lit(True)),
            load=scope.load,
        )
        stale_month_rows = scope.cells.mark(stored.filter(in_months(scope.stale)))
        unchanged_rows = stale_month_rows.filter(~col("is_stale")).select(
            FEATURE_SCHEMA.names
        )
        updated_rows = recomputed.filter("is_stale").select(FEATURE_SCHEMA.names)
        if len(scope.stale) > _max_months_per_task(bars.sparkSession, scope.load):
            updated_rows = updated_rows.hint("rebalance", *PERIOD_COLUMNS)
        self.store.replace(
            updated_rows.unionByName(unchanged_rows), scope.stale, rebalance=False
        )


def _max_months_per_task(spark: SparkSession, load: KeyLoad) -> int:
    """Return how many months a task can write while averaging ``MIN_FILE_ROWS`` rows per file."""
    num_tasks = estimate_sort_partitions(spark, load.total)
    return load.total // (num_tasks * MIN_FILE_ROWS) if num_tasks else 0
