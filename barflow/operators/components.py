"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically with path length rather than linearly.
"""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from barflow.operators.skew import TASK_ROWS_CONF_KEY, lookup_join
from barflow.session import checkpointed, checkpoint_with_metrics

_EDGES_PER_TASK = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``hub``, the minimum node in its connected component.

    The input is a two-column undirected edge list. Hubs themselves, including isolated nodes, have
    no output row.
    """
    input_edges, edge_count = checkpoint_with_metrics(
        input_edges.toDF("node", "hub").filter("node != hub"), count("*")
    )
    if not edge_count:
        return input_edges
    num_partitions = ceil(
        edge_count
        / int(
            input_edges.sparkSession.conf.get(TASK_ROWS_CONF_KEY, str(_EDGES_PER_TASK))
        )
    )
    edges = checkpointed(
        input_edges.repartition(num_partitions).mapInArrow(
            _contract_local_edges, input_edges.schema
        )
    )
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(checkpointed(_large_star(edges))))
    return edges


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract the edges within a partition using union-find to reduce later shuffle work."""
    parents: dict = {}
    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            root, node = sorted(_find_root(parents, endpoint) for endpoint in edge)
            if node != root:
                parents[node] = root
    if nodes := list(parents):
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]], batch.schema
        )


def _find_root(parents: dict, node):
    path = []
    while node in parents:
        path.append(node)
        node = parents[node]
    parents.update(dict.fromkeys(path, node))
    return node


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a hub has degree one."""
    endpoints = edges.select(posexplode(array("node", "hub")).alias("side", "end"))
    has_extra_edges = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _get_min_hubs(edges: DataFrame) -> DataFrame:
    return checkpointed(edges.groupBy("node").agg(F.min("hub").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's hub with the minimum node that the hub points to, if any."""
    min_hubs = _get_min_hubs(edges).withColumnRenamed("node", "hub")
    joined_df = lookup_join(edges, min_hubs, ["hub"], "left")
    return joined_df.select("node", coalesce("least", "hub").alias("hub")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its hubs to the minimum of those hubs."""
    return (
        lookup_join(edges, _get_min_hubs(edges), ["node"])
        .select(explode(array("node", "hub")).alias("node"), col("least").alias("hub"))
        .filter(col("node") != col("hub"))
        .distinct()
    )
