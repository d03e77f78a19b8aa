"""Select only the stored history that a batch needs, to avoid shuffling the full table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, coalesce, col, desc, lit, when

from barflow.features.trend import DEFAULT_SPEC, add_features
from barflow.operators.ranking import get_top_n_per_group
from barflow.operators.skew import Lookup, can_broadcast
from barflow.schemas import PERIOD_COLUMNS, SERIES_ORDER

# The current row plus the lookback rows that its features depend on.
TAIL_ROWS = DEFAULT_SPEC.lookback + 1

# History is selected by cell, where a cell is one ticker's rows for one month.
CELL_KEY = ("ticker", *PERIOD_COLUMNS)


def get_latest_rows(bars: DataFrame, num_rows: int = TAIL_ROWS) -> DataFrame:
    """Return each ticker's latest ``num_rows`` bars, ranked by ``recency`` (1 is the latest)."""
    return get_top_n_per_group(
        bars, ["ticker"], [desc(name) for name in SERIES_ORDER], num_rows, "recency"
    )


def with_tail_features(latest_bars: DataFrame) -> DataFrame:
    """Add features to the result of :func:`get_latest_rows`.

    Only each ticker's latest bar is guaranteed to have its full lookback.
    """
    return add_features(
        latest_bars, Window.partitionBy("ticker").orderBy(*SERIES_ORDER)
    )


def lookback(
    stored: DataFrame, batch: DataFrame, num_rows: int = TAIL_ROWS
) -> DataFrame:
    """Return the last ``num_rows`` stored bars before each batch ticker's ``batch_start``."""
    batch_starts = (
        batch.groupBy("ticker").agg(F.min("date").alias("batch_start")).dropna()
    )
    history = stored.select("ticker", "date", "close", "source_file")
    history = Lookup.of(batch_starts).join(history, ["ticker"])
    return get_latest_rows(history.filter(col("date") < col("batch_start")), num_rows)


def since(bars: DataFrame, start: datetime, lookback_rows: int) -> DataFrame:
    """Return the bars at or after ``start``, plus each ticker's previous ``lookback_rows`` bars."""
    history = get_latest_rows(bars.filter(col("date") < start), lookback_rows).drop(
        "recency"
    )
    return history.unionByName(bars.filter(col("date") >= start))


def find_affected_cells(
    stored: DataFrame, changes: DataFrame, lookback_rows: int
) -> DataFrame:
    """Find the cells affected by inserts, updates or deletes in the cells of ``changes``.

    ``feeds`` flags the changed cells and those containing any of the preceding ``lookback_rows``
    rows, which new rows need as history. ``is_stale`` flags the changed cells and those containing
    any of the following ``lookback_rows`` rows, whose stored features may be out of date.

    Only per-cell row counts are shuffled, and each ticker has at most one cell per month.
    """
    changed_tickers = changes.select("ticker").distinct()
    # Unchanged tickers are dropped later anyway, so only prefilter if it needs no shuffle.
    if can_broadcast(changed_tickers):
        stored = stored.join(broadcast(changed_tickers), "ticker", "left_semi")
    cell_stats = (
        stored.select(*CELL_KEY, lit(1).alias("size"), lit(False).alias("changed"))
        .unionByName(
            changes.select(*CELL_KEY, lit(0).alias("size"), lit(True).alias("changed"))
        )
        .groupBy(*CELL_KEY)
        .agg(F.sum("size").alias("size"), F.max("changed").alias("changed"))
    )
    return filter_affected_cells(cell_stats, lookback_rows).drop("size", "changed")


def filter_affected_cells(cell_stats: DataFrame, lookback_rows: int) -> DataFrame:
    """Filter cells as in :func:`find_affected_cells`, using precomputed ``size`` and ``changed``."""
    flags = {
        "feeds": _follows_change(
            [desc(name) for name in PERIOD_COLUMNS], lookback_rows
        ),
        "is_stale": _follows_change(
            [asc(name) for name in PERIOD_COLUMNS], lookback_rows
        ),
    }
    return cell_stats.withColumns(flags).filter(col("feeds") | col("is_stale"))


def _follows_change(order_by: list[Column], lookback_rows: int) -> Column:
    """Check whether a cell changed or starts fewer than ``lookback_rows`` rows after one that did."""
    running_window = (
        Window.partitionBy("ticker")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.sum("size").over(running_window)
    rows_between = (
        end_offset
        - col("size")
        - F.max(when(col("changed"), end_offset)).over(running_window)
    )
    return coalesce(rows_between < lookback_rows, lit(False))
