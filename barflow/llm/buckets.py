"""Exhaustive pairwise comparison within hash buckets of any size, using bounded-size tiles.

Rows are bucketed by ``key``. Each row flagged ``is_left`` must be compared with every other row in
its bucket. Large buckets are split into tiles and distributed across tasks. Candidate pairs are
generated in small batches within a task, and only the caller's results are materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from barflow.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)
from barflow.llm.tasks import numbers, get_shuffle_partitions, rebatch_by_group
from barflow.operators.skew import Lookup

TILE_ROWS = 1024

_TILE = ("key", "left_group", "right_group")


def tiled(members: DataFrame, item: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Split each bucket into tiles of about ``tile_rows`` rows per side.

    Each left row is paired with every other row of its bucket in exactly one tile. ``item`` names
    the member ID column. Buckets with no pairs are dropped. ``members`` is scanned more than once.
    """
    sizes_df = members.groupBy("key").agg(count_if("is_left"), count("*"))
    size_lookup = Lookup.of(
        sizes_df.toDF("key", "lefts", "size").filter("lefts > 0 AND size > 1")
    )
    return assign_tiles_by_size(size_lookup.join(members, ["key"]), item, tile_rows)


def assign_tiles_by_size(
    members: DataFrame, item: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Assign tiles like :func:`tiled`, using precomputed bucket counts ``size`` and ``lefts``."""
    left_groups, right_groups = (
        ceil(col(name) / tile_rows) for name in ("lefts", "size")
    )
    replica = col("copy")
    left_salt = pmod(xxhash64(item), left_groups)
    right_salt = pmod(F.hash(item), right_groups)
    # Replicate each row to the right side of one tile per left group. Left rows also go to the left
    # side of every tile in their own left group, one of which already has a replica.
    num_replicas = left_groups + when(col("is_left"), right_groups - 1).otherwise(0)
    is_right = replica < left_groups
    return (
        members.withColumn("copy", explode(sequence(lit(0), num_replicas - 1)))
        .withColumns(
            {
                "left_group": when(is_right, replica).otherwise(left_salt),
                "right_group": (
                    right_salt + greatest(replica - left_groups + 1, lit(0))
                )
                % right_groups,
                "is_left": col("is_left") & (~is_right | (replica == left_salt)),
                "is_right": is_right,
            }
        )
        .drop("lefts", "size", "copy")
    )


def map_tiles(
    tiles_df: DataFrame,
    sort_col: str,
    compare: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, with each tile sorted by ``sort_col``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, *_TILE):
            yield from compare(batch)

    partitioned_df = tiles_df.repartition(
        get_shuffle_partitions(tiles_df.sparkSession), *_TILE
    )
    return partitioned_df.sortWithinPartitions(*_TILE, sort_col).mapInArrow(
        process_partition, schema
    )


def tile_pairs(
    batch: pa.RecordBatch, costs: np.ndarray | int = 1, budget: int = 500_000
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of left and right row indices for all pairs in a batch of complete tiles.

    Each pair has the cost of its left row. A chunk covers as many left rows as ``budget`` allows
    and always includes all of their pairs. Rows on both sides also produce self-pairs.
    """
    tile_ids = lengths_to_row_indices(np.diff(run_offsets(*numbers(batch, *_TILE))))
    left_idx, right_idx = map(np.flatnonzero, numbers(batch, "is_left", "is_right"))
    starts = np.searchsorted(tile_ids[right_idx], tile_ids[left_idx])
    counts = np.searchsorted(tile_ids[right_idx], tile_ids[left_idx], "right") - starts
    for chunk in bounded_slices(
        lengths_to_offsets(counts * np.broadcast_to(costs, len(tile_ids))[left_idx]),
        budget,
    ):
        yield np.repeat(left_idx[chunk], counts[chunk]), right_idx[
            concat_ranges(starts[chunk], counts[chunk])
        ]
