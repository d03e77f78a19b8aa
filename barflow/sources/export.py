"""Export all series as globally sorted CSV."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from barflow.operators.skew import get_skew_threshold
from barflow.schemas import SERIES_ORDER
from barflow.session import checkpointed
from barflow.sources import csv_format

EXPORT_ORDER = ("ticker", *SERIES_ORDER)

# Spark pads part numbers to five digits; beyond that, file name order would not match row order.
_MAX_RANGES = 100_000


def export_sorted(bars: DataFrame, location: str) -> DataFrame:
    """Write ``bars`` as CSV sorted by ticker, date and source file, across files in name order.

    Returns the bars with their 1-based ``position`` in that order. Range partitioning uses the full
    sort key, so a long series spans multiple partitions. Each position is the partition's offset
    plus the row's index within the partition.
    """
    row_count = bars.count()
    num_partitions = min(
        ceil(row_count / get_skew_threshold(bars.sparkSession, row_count)) or 1,
        _MAX_RANGES,
    )
    sorted_df = checkpointed(
        bars.repartitionByRange(num_partitions, *EXPORT_ORDER)
        .sortWithinPartitions(*EXPORT_ORDER)
        .withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    sorted_df.select(bars.columns).write.options(**csv_format.WRITE_OPTIONS).csv(
        location
    )

    preceding_row_count = F.sum("size").over(Window.orderBy("range")) - col("size")
    offsets_df = (
        sorted_df.groupBy("range")
        .agg(count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select(
            "range", (preceding_row_count + 1 - col("first_serial")).alias("offset")
        )
    )
    position = (col("serial") + col("offset")).alias("position")
    return sorted_df.join(broadcast(offsets_df), "range").select(
        position, *bars.columns
    )
