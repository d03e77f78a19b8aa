"""Incremental features for a batch and the stored rows it affects, matching a full recompute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from barflow.features.history import CELL_KEY, find_affected_cells
from barflow.features.trend import (
    DEFAULT_SPEC,
    FeatureSpec,
    add_features,
    with_features,
)
from barflow.functions.dates import month_number, with_period
from barflow.functions.numbers import finite_or_null
from barflow.operators.columns import union_by_name
from barflow.operators.series import Series
from barflow.operators.skew import KeyLoad, Lookup, estimate_row_bytes
from barflow.schemas import BAR_KEY, SERIES_ORDER
from barflow.session import checkpointed, checkpoint_with_metrics

_COMPARED_COLUMNS = ("daily_return", "trend_label", "ma10", "ma20", "volatility_10d")
_RELATIVE_TOLERANCE = 1e-9


def compute_merged_features(
    stored: DataFrame,
    batch: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    load: KeyLoad | None = None,
) -> DataFrame:
    """Compute features over the result of upserting ``batch`` into ``stored``.

    ``rows_since_batch`` is 0 for a batch row. For a stored row it is the distance to the nearest
    preceding batch row, or null if that exceeds the lookback. Deduplication reuses the sort that
    the window functions already need, which avoids a join.
    """
    combined = union_by_name(stored, batch.withColumn("is_new", lit(True))).fillna(
        False, "is_new"
    )
    # Double the lookback, since deduplication may drop up to half of the rows.
    preceding_rows = 2 * spec.lookback + 1
    series = Series(
        combined,
        order=(*SERIES_ORDER, "is_new"),
        before=preceding_rows,
        after=1,
        load=load,
    )
    window = series.window
    key = struct(*SERIES_ORDER)
    deduplicated = (
        series.rows.withColumn("is_replaced", lead(key).over(window).eqNullSafe(key))
        .filter(~col("is_replaced"))
        .withColumn("place", row_number().over(window))
    )
    distance = col("place") - F.max(when(col("is_new"), col("place"))).over(window)
    features = add_features(deduplicated, window, spec).withColumn(
        "rows_since_batch", when(distance <= spec.lookback, distance)
    )
    return with_period(series.finish(features)).drop("is_new", "is_replaced", "place")


def compute_batch_features(
    batch: DataFrame, stored: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the rows of ``batch`` with features matching a full recompute over both inputs.

    A batch row replaces the stored row with the same key and may be arbitrarily late. The batch
    must have one row per key. It is read several times, so pass a stored or checkpointed DataFrame.
    """
    stored = _by_month(stored)
    lookback_cells = find_affected_cells(
        stored, with_period(batch), spec.lookback
    ).filter("feeds")
    merged = compute_merged_features(
        checkpointed(_get_closes_in_cells(stored, lookback_cells)), batch, spec
    )
    return merged.filter(col("rows_since_batch") == 0).drop("rows_since_batch")


def find_pending_repairs(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return stored rows whose lookback includes a batch row, with ``old_`` and ``new_`` features.

    This is a dry run of a merge: it shows which published values would change because of
    late-arriving or corrected bars.
    """
    stored = _by_month(stored)
    affected_closes = _get_closes_in_cells(
        stored, find_affected_cells(stored, with_period(batch), DEFAULT_SPEC.lookback)
    )
    old_features = with_features(checkpointed(affected_closes)).select(
        *BAR_KEY,
        "close",
        *(col(name).alias(f"old_{name}") for name in _COMPARED_COLUMNS),
    )
    column_pairs = [
        (col(f"old_{name}"), col(name).alias(f"new_{name}"))
        for name in _COMPARED_COLUMNS
    ]
    return (
        compute_merged_features(old_features, batch.select(*BAR_KEY, "close"))
        .filter(col("rows_since_batch") > 0)
        .select(
            *BAR_KEY,
            "rows_since_batch",
            *(column for pair in column_pairs for column in pair),
        )
    )


def _by_month(stored: DataFrame) -> DataFrame:
    """Add year and month columns if missing. Existing ones are kept for partition pruning."""
    return stored if "month" in stored.columns else with_period(stored)


def _get_closes_in_cells(stored: DataFrame, cells: DataFrame) -> DataFrame:
    cells = cells.select(*CELL_KEY)
    cells, size_bytes, months = checkpoint_with_metrics(
        cells, F.sum(estimate_row_bytes(cells)), collect_set(month_number())
    )
    pruned_bars = stored.filter(month_number().isin(list(months)))
    matched_bars = Lookup(cells, size_bytes or 0).join(
        pruned_bars, CELL_KEY, "left_semi"
    )
    return matched_bars.select(*BAR_KEY, "close")


def count_cold_start_errors(bars: DataFrame) -> DataFrame:
    """Count the feature values that would be wrong if each file were loaded without history."""
    warm_features = with_features(bars).select(
        *BAR_KEY,
        "close",
        col("daily_return").alias("warm_return"),
        col("trend_label").alias("warm_label"),
        finite_or_null("ma20").alias("warm_ma20"),
    )
    file_series = Series(
        warm_features, ["ticker", "source_file"], ["date"], before=DEFAULT_SPEC.lookback
    )
    cold_features = file_series.finish(
        add_features(file_series.rows, file_series.window)
    )

    cold_ma20 = finite_or_null("ma20")
    warm_ma20 = col("warm_ma20")
    ma20_differs = coalesce(
        F.abs(cold_ma20 - warm_ma20) > _RELATIVE_TOLERANCE * F.abs(warm_ma20),
        cold_ma20.isNull() != warm_ma20.isNull(),
    )
    return cold_features.groupBy("source_file").agg(
        count("*").alias("row_count"),
        count_if(isnull("daily_return") & isnotnull("warm_return")).alias(
            "lost_returns"
        ),
        count_if(col("trend_label") != col("warm_label")).alias("wrong_labels"),
        count_if(ma20_differs).alias("wrong_ma20"),
    )
