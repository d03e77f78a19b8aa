"""Point-in-time features for each ticker as of every delivery, without look-ahead bias.

A ticker's latest features depend only on its last 20 bars, and bars are upserted but never deleted.
Each delivery is therefore reduced to its last 20 bars (its tail), and the tails are merged
cumulatively in arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    equal_null,
    flatten,
    get,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from barflow.features.history import TAIL_ROWS, get_latest_rows
from barflow.features.trend import add_features
from barflow.operators import folds
from barflow.operators.columns import union_by_name
from barflow.operators.keys import has_complete_key
from barflow.operators.ranking import get_top_n_per_group
from barflow.operators.scans import with_exclusive_scan
from barflow.operators.series import Series
from barflow.schemas import BAR_KEY, FEATURES, PRICE_COLUMNS, SERIES_ORDER
from barflow.session import checkpointed


def compute_point_in_time_features(
    stored: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each ticker's latest bar and its features as of every ``arrived_at``.

    A row is valid from ``known_from`` until ``known_to``, the ticker's next delivery. A delivered
    bar replaces any stored or previously delivered bar with the same key. Bars without a date or
    ticker are ignored.
    """
    # Volume and name are omitted because they only break ties between versions with the same close.
    delivered_closes = (
        deliveries.filter(has_complete_key())
        .groupBy(*BAR_KEY, col("arrived_at").alias("known_from"))
        .agg(F.max(struct(*PRICE_COLUMNS))["close"].alias("close"))
    )
    newest_first = [desc(name) for name in SERIES_ORDER]
    delivery_key = ["ticker", "known_from"]
    # Treat stored bars as a delivery with a null known_from, which sorts first.
    bars = union_by_name(
        get_top_n_per_group(
            delivered_closes, delivery_key, newest_first, TAIL_ROWS, "recency"
        ),
        get_latest_rows(stored.select(*BAR_KEY, "close")),
    )
    bar_struct = struct(*SERIES_ORDER, "known_from", "close")
    tails = checkpointed(
        bars.groupBy(delivery_key).agg(collect_list(bar_struct).alias("value"))
    )

    series = Series(tails, order=["known_from"], after=1)
    with_validity = series.rows.withColumn(
        "known_to", lead("known_from").over(series.window)
    )
    numbered = series.finish(series.running(with_validity, place=folds.total(lit(1))))
    with_history = with_exclusive_scan(
        checkpointed(numbered), ["ticker"], _merge_tails, series.longest + 1
    )

    merged_tail = _merge_tails(array("earlier", "value"))
    snapshot_bars = (
        with_history.dropna(subset="known_from")
        .select(*delivery_key, "known_to", posexplode(merged_tail).alias("age", "bar"))
        .select(
            *delivery_key, "known_to", "age", "bar.date", "bar.source_file", "bar.close"
        )
    )
    features = add_features(
        snapshot_bars, Window.partitionBy(delivery_key).orderBy(desc("age"))
    )
    return features.filter("age = 0").select(
        *delivery_key, "known_to", *SERIES_ORDER, "close", *FEATURES
    )


def _merge_tails(tails: Column) -> Column:
    """Merge tails, keeping the latest version of the last ``TAIL_ROWS`` keys, newest first."""

    def get_latest_versions(sorted_bars: Column) -> Column:
        def is_first_of_key(bar: Column, index: Column) -> Column:
            keys = (
                struct(b["date"], b["source_file"])
                for b in (bar, get(sorted_bars, index - 1))
            )
            return ~equal_null(*keys)

        return F.slice(F.filter(sorted_bars, is_first_of_key), 1, TAIL_ROWS)

    # Bind the sorted array once via transform; an inline expression would re-sort for every bar.
    return transform(array(sort_array(flatten(tails), asc=False)), get_latest_versions)[
        0
    ]
