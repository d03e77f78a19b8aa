"""Prefix scans of any associative operation over arbitrarily long series."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    floor,
    sort_array,
    struct,
)

FAN_IN = 64


def with_exclusive_scan(
    rows: DataFrame,
    keys: Sequence[str],
    combine: Callable[[Column], Column],
    max_length: int,
) -> DataFrame:
    """Add ``earlier``, the exclusive prefix scan of ``value`` per key, ordered by ``place``.

    ``place`` is a 0-based index below ``max_length``. ``combine`` reduces an ordered, possibly
    empty array to one value of bounded size. Rows are combined recursively in groups of
    ``FAN_IN``, so no task ever holds more than that many values of a key.
    """
    group_id = floor(col("place") / FAN_IN).alias("group")
    rows = rows.select("*", group_id)
    window = Window.partitionBy(*keys, "group").orderBy("place")
    preceding = collect_list("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    if max_length <= FAN_IN:
        return rows.withColumn("earlier", combine(preceding)).drop("group")

    ordered_values = sort_array(collect_list(struct("place", "value")))["value"]
    totals = rows.groupBy(*keys, col("group").alias("place")).agg(
        ordered_values.alias("value")
    )
    totals = totals.withColumn("value", combine(col("value")))
    prefixes = with_exclusive_scan(totals, keys, combine, ceil(max_length / FAN_IN))
    joined = rows.join(
        prefixes.drop("value").withColumnRenamed("place", "group"), [*keys, "group"]
    )
    return joined.withColumn(
        "earlier", combine(concat(array("earlier"), preceding))
    ).drop("group")
