"""Near-duplicate embedding detection using a k-NN graph built by NN-descent (Dong et al., 2011).

Random-projection trees initialize each vector's neighbour list. Each iteration generates candidates
from the forward and reverse neighbours of its neighbours, scores them, and keeps the best. A link
is an edge that meets the similarity threshold, and a list that fills up with links doubles in
capacity. When an iteration finds no new link, recall is estimated against a brute-force search on
a sample; if it is below the target, the search continues with new trees.

Large duplicate clusters have linear cost. Identical vectors collapse into one node. Vectors within
half the threshold angle of a common centroid form a clique: by the triangle inequality they are all
linked, so their links are counted without being materialized.
"""

from collections.abc import Callable, Iterator
from itertools import count
from math import acos, ceil, cos, log, log2, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from barflow.llm.arrays import (
    from_list_array,
    to_list_array,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from barflow.llm.tasks import (
    numbers,
    iter_key_runs,
    cogroup_lookup,
    get_shuffle_partitions,
    unique_column_name,
    rebatch_by_group,
)
from barflow.llm.vectors import (
    paired_dot_products,
    sample_by_hash,
    normalize_vectors,
    get_valid_vectors,
    infer_dimension,
    vector_id,
)
from barflow.operators.columns import create_empty_df
from barflow.operators.components import connected_components
from barflow.operators.skew import Lookup
from barflow.session import checkpointed, checkpoint_with_metrics, sized_for

_NODES_PER_BLOCK = 16_384
_AUDIT_BLOCK_ROWS = 1024
_TREE_DEPTH, _MOST_TREES = 64, 64
_PROPOSALS = "node long, neighbours array<long>, cosines array<double>"


class NNDescentConfig(NamedTuple):
    """Cosine similarity threshold and search parameters for NN-descent.

    ``neighbours`` is the initial capacity of a neighbour list. Recall is estimated on at most
    ``audit_rows`` vectors, and the search runs up to ``attempts`` times to reach the target
    ``recall``.
    """

    threshold: float = 0.95
    neighbours: int = 8
    leaf_rows: int = 128
    trees: int | None = None
    recall: float = 0.99
    audit_rows: int = 2000
    attempts: int = 4

    def tree_count(self, num_nodes: int) -> int:
        """Return ``trees`` if set, else aim for 99% of pairs at the threshold to share a leaf."""
        depth = max(log2(num_nodes / self.leaf_rows), 0) + 1
        collision_prob = min((1 - acos(self.threshold) / pi) ** depth, 0.99)
        return self.trees or min(ceil(log(0.01) / log(1 - collision_prob)), _MOST_TREES)


def find_near_duplicate_vectors(
    embeddings: DataFrame, method: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Link near-duplicate vectors by cosine similarity and group them into connected components.

    Adds ``n_links``, the number of other ids linked directly; ``component_id``, the minimum id in
    the component; ``kept``, true for that id; and ``audited_recall``, the mean recall over sampled
    vectors. The threshold is inclusive, and pairs below it are never linked.

    Rows that ``get_valid_vectors`` filters out have no links and are kept. Rows that share an id
    are treated as one vector and get the same result. Every row is returned, and empty input gives
    empty output. Other columns pass through unchanged unless an output column has the same name.
    """
    if not 0 < method.threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    key_col = unique_column_name(embeddings, "key")
    result_col = unique_column_name(embeddings, "result")
    with sized_for(embeddings.sparkSession, embeddings.count()):
        vectors = checkpointed(
            get_valid_vectors(embeddings, infer_dimension(embeddings))
        )
        nodes = vectors.groupBy("vector").agg(F.min("vec_id"), F.count("*"))
        node_results, recall = _run_nn_descent(
            nodes.toDF("vector", "node", "copies"), method
        )
        linked_nodes = Lookup.of(
            node_results.filter("n_links > 0").drop("node", "copies")
        )
        linked_vectors = linked_nodes.join(vectors, ["vector"])
        results = Lookup.of(
            linked_vectors.select("vec_id", struct("n_links", "component")).toDF(
                key_col, result_col
            )
        )
    component = coalesce(col(result_col)["component"], col(key_col))
    output_columns = {
        "n_links": zeroifnull(col(result_col)["n_links"]),
        "component_id": component,
        "kept": component.eqNullSafe(col(key_col)),
        "audited_recall": lit(recall),
    }
    joined = results.join(
        embeddings.withColumn(key_col, vector_id()), [key_col], "left"
    )
    return joined.withColumns(output_columns).drop(key_col, result_col)


def _run_nn_descent(
    nodes: DataFrame, method: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Return the nodes with their ``n_links`` and ``component``, and the estimated recall."""
    nodes, total = checkpoint_with_metrics(nodes, greatest(F.count("*"), lit(1)))
    graph = create_empty_df(nodes.sparkSession, StructType.fromDDL(_PROPOSALS))
    iterations = count()
    for attempt in range(method.attempts):
        graph, link_count = _merged(
            graph, _find_leaf_neighbours(nodes, method, total, attempt), method
        )
        components = connected_components(_extract_links(graph))
        clique_nodes = _with_cliques(nodes, components, method)
        initial_link_count = link_count
        for iteration in iterations:
            proposals = _find_two_hop_neighbours(
                clique_nodes, graph, method, total, iteration
            )
            prev_link_count, (graph, link_count) = link_count, _merged(
                graph, proposals, method
            )
            if link_count == prev_link_count:
                break
        if link_count > initial_link_count:
            components = connected_components(_extract_links(graph))
        node_results = _with_results(clique_nodes, graph, components)
        if (recall := _estimate_recall(node_results, method, attempt)) >= method.recall:
            break
    return node_results, recall


def _extract_links(graph: DataFrame) -> DataFrame:
    return graph.select(
        "node", explode(F.slice("neighbours", 1, "links")).alias("other")
    )


def _to_adjacency_lists(
    nodes: np.ndarray, neighbours: np.ndarray, cosines: np.ndarray
) -> pa.RecordBatch:
    """Convert edges to adjacency lists, one row per run of consecutive equal node ids."""
    offsets = run_offsets(nodes)
    list_columns = {
        "neighbours": to_list_array(neighbours, offsets),
        "cosines": to_list_array(cosines, offsets),
    }
    return pa.record_batch({"node": nodes[offsets[:-1]], **list_columns})


def _find_leaf_neighbours(
    nodes: DataFrame, method: NNDescentConfig, total: int, seed: int
) -> DataFrame:
    """Find each node's nearest neighbours within its leaf of every random-projection tree.

    A node's path encodes which side of each random hyperplane it falls on. Nodes are sorted by path
    and split into equal-sized leaves, so skewed data cannot produce an oversized leaf or task.
    """
    num_trees = method.tree_count(total)

    def compute_paths(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_vectors(vectors)
        planes = np.random.default_rng(seed).normal(
            size=(num_trees, unit_vectors.shape[1], _TREE_DEPTH)
        )
        paths = np.hstack(
            [
                np.packbits(unit_vectors @ tree > 0, axis=1).view(">i8")
                for tree in planes
            ]
        )
        return to_list_array(
            paths.astype(np.int64).ravel(), np.arange(len(unit_vectors) + 1) * num_trees
        )

    def find_nearest_in_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in (
            run for batch in batches for run in iter_key_runs(batch, "tree")
        ):
            num_leaves, edges = ceil(rows.num_rows / method.leaf_rows), []
            columns = rows["node"].to_numpy(), normalize_vectors(rows["vector"])
            for ids, unit_vectors in zip(
                *(np.array_split(column, num_leaves) for column in columns)
            ):
                cosines = unit_vectors @ unit_vectors.T
                # Take one extra, since a node is among its own nearest neighbours.
                k = min(method.neighbours + 1, len(ids))
                top_indices = np.argpartition(cosines, -k, axis=1)[:, -k:]
                top_cosines = np.take_along_axis(cosines, top_indices, 1)
                edges.append(
                    (np.repeat(ids, k), ids[top_indices].ravel(), top_cosines.ravel())
                )
            yield _to_adjacency_lists(*map(np.concatenate, zip(*edges)))

    sort_cols = ("tree", "path", "node")
    path = posexplode(arrow_udf(compute_paths, "array<long>")("vector")).alias(
        "tree", "path"
    )
    return (
        nodes.select("node", "vector", path)
        .repartitionByRange(get_shuffle_partitions(nodes.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(find_nearest_in_leaves, _PROPOSALS)
    )


def _merged(
    graph: DataFrame, proposals: DataFrame, method: NNDescentConfig
) -> tuple[DataFrame, int]:
    """Merge proposals into the graph and return it with the total number of stored links.

    Each node keeps its top distinct neighbours, nearest first. ``links`` counts those at or above
    the threshold, and ``floor`` is the minimum similarity a candidate needs to enter the list.
    """

    def merge_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "node"):
            neighbours, offsets = from_list_array(batch["neighbours"])
            cosines, _ = from_list_array(batch["cosines"])
            nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
            order = np.lexsort((-cosines, neighbours, nodes))
            order = order[run_offsets(nodes[order], neighbours[order])[:-1]]
            order = order[nodes[order] != neighbours[order]]
            order = order[np.lexsort((-cosines[order], nodes[order]))]
            offsets = run_offsets(nodes[order])
            link_counts = row_sums(cosines[order] >= method.threshold, offsets)
            doublings = (
                np.ceil(np.log2((link_counts + 1) / method.neighbours))
                .clip(0)
                .astype(np.int64)
            )
            capacity = method.neighbours << doublings
            sizes = np.minimum(np.diff(offsets), capacity)
            min_cosines = np.where(
                sizes == capacity, cosines[order[offsets[:-1] + sizes - 1]], -np.inf
            )
            order = order[concat_ranges(offsets[:-1], sizes)]
            adjacency = _to_adjacency_lists(
                nodes[order], neighbours[order], cosines[order]
            )
            yield adjacency.append_column(
                "links", pa.array(link_counts, pa.int32())
            ).append_column("floor", pa.array(min_cosines))

    merged = (
        graph.select(proposals.columns)
        .union(proposals)
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(merge_neighbours, f"{_PROPOSALS}, links int, floor double")
    )
    return checkpoint_with_metrics(merged, zeroifnull(F.sum("links")))


def _find_two_hop_neighbours(
    nodes: DataFrame,
    graph: DataFrame,
    method: NNDescentConfig,
    total: int,
    iteration: int,
) -> DataFrame:
    """Find the two-hop pairs similar enough to enter either node's neighbour list.

    Each node samples its neighbours, and takes all of their neighbours and a sample of their
    reverse neighbours as candidates. Every iteration resamples. Candidates are shuffled as ids,
    without their vectors, until they have been deduplicated.
    """

    def sampling_hash(neighbour: Column) -> Column:
        return xxhash64("node", neighbour, lit(iteration))

    permuted = sort_array(
        transform("neighbours", lambda n: struct(sampling_hash(n), n.alias("id")))
    )
    sampled_edges = graph.select(
        "node", explode(F.slice(permuted["id"], 1, method.neighbours)).alias("host")
    )
    sample_rank = row_number().over(
        Window.partitionBy("host").orderBy(sampling_hash(col("host")))
    )
    reverse_neighbours = (
        sampled_edges.withColumn("arrival", sample_rank)
        .filter(col("arrival") <= method.neighbours)
        .groupBy("host")
        .agg(collect_list("node").alias("offered"))
    )
    neighbour_lists = reverse_neighbours.union(graph.select("node", "neighbours"))
    candidates = (
        sampled_edges.join(neighbour_lists, "host")
        .groupBy("node")
        .agg(flatten(collect_list("offered")).alias("offered"))
        .join(graph, "node")
        .join(nodes, "node")
        .withColumn(
            "candidates",
            array_except("offered", array_append("neighbours", col("node"))),
        )
    )
    num_blocks = ceil(total / _NODES_PER_BLOCK)

    def get_block_id(node: Column) -> Column:
        return pmod(xxhash64(node), lit(num_blocks))

    node_cols = ["block", "node", "vector", "clique", "floor"]
    block_candidates = F.filter(
        "candidates", lambda node: get_block_id(node) == col("block")
    )
    requests = candidates.withColumn(
        "block", explode(array_distinct(transform("candidates", get_block_id)))
    ).select(*node_cols, block_candidates.alias("candidates"))
    node_blocks = (
        nodes.join(graph, "node")
        .withColumn("block", get_block_id(col("node")))
        .select(node_cols)
    )
    return cogroup_lookup(
        node_blocks, requests, "block", _make_candidate_scorer, _PROPOSALS
    )


def _make_candidate_scorer(
    held: pa.RecordBatch,
) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    held = held.sort_by("node")
    ids, cliques, min_cosines = numbers(held, "node", "clique", "floor")
    unit_vectors = normalize_vectors(held["vector"])

    def score_candidates(requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        query_ids, query_cliques, query_min_cosines = numbers(
            requests, "node", "clique", "floor"
        )
        candidates, offsets = from_list_array(requests["candidates"])
        query_rows = lengths_to_row_indices(np.diff(offsets))
        rows = np.searchsorted(ids, candidates)
        is_cross_clique = query_cliques[query_rows] != cliques[rows]
        query_rows = query_rows[is_cross_clique]
        rows = rows[is_cross_clique]
        cosines = paired_dot_products(
            normalize_vectors(requests["vector"]), query_rows, unit_vectors, rows
        )
        forward = cosines >= query_min_cosines[query_rows]
        yield _to_adjacency_lists(
            query_ids[query_rows[forward]], ids[rows[forward]], cosines[forward]
        )
        reverse = np.flatnonzero(cosines >= min_cosines[rows])
        reverse = reverse[np.argsort(rows[reverse])]
        yield _to_adjacency_lists(
            ids[rows[reverse]], query_ids[query_rows[reverse]], cosines[reverse]
        )

    return score_candidates


def _with_cliques(
    nodes: DataFrame, components: DataFrame, method: NNDescentConfig
) -> DataFrame:
    """Add ``clique``: nodes near a component centroid share their minimum id; others use their own."""
    members = nodes.join(
        components.union(components.select("hub", "hub").distinct()), "node"
    )

    def to_unit_vectors(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            normalize_vectors(vectors).ravel(), from_list_array(vectors)[1]
        )

    def dot(left: str, right: str) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    members = checkpointed(
        members.select(
            "node",
            "hub",
            arrow_udf(to_unit_vectors, "array<double>")("vector").alias("unit"),
        )
    )
    centroids = Lookup.of(
        members.select("hub", posexplode("unit"))
        .groupBy("hub", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("hub")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("centre"))
    )
    min_cosine = cos(acos(method.threshold) / 2) + 1e-9
    clique_members = checkpointed(
        centroids.join(members, ["hub"])
        .filter(dot("unit", "centre") > min_cosine * sqrt(dot("centre", "centre")))
        .select("node", "hub")
    )
    clique_ids = Lookup.of(
        clique_members.groupBy("hub").agg(F.min("node").alias("clique"))
    )
    clique_nodes = nodes.join(
        clique_ids.join(clique_members, ["hub"]).drop("hub"), "node", "left"
    )
    return checkpointed(clique_nodes.withColumn("clique", coalesce("clique", "node")))


def _with_results(
    nodes: DataFrame, graph: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``component`` and ``n_links``, which counts other clique members and cross-clique links."""
    links = _extract_links(graph)
    neighbours = nodes.select("node", "clique", "copies").toDF(
        "other", "other_clique", "other_copies"
    )
    cross_clique_counts = (
        links.union(links.select("other", "node"))
        .distinct()
        .join(neighbours, "other")
        .join(nodes.select("node", "clique"), "node")
        .filter(col("clique") != col("other_clique"))
        .groupBy("node")
        .agg(F.sum("other_copies").alias("leaving"))
    )
    clique_sizes = Lookup.of(
        nodes.groupBy("clique").agg(F.sum("copies").alias("clique_size"))
    )
    n_links = (col("clique_size") - 1 + zeroifnull("leaving")).alias("n_links")
    return checkpointed(
        clique_sizes.join(nodes, ["clique"])
        .join(cross_clique_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "node",
            "vector",
            "copies",
            n_links,
            coalesce("hub", "node").alias("component"),
        )
    )


def _estimate_recall(
    node_results: DataFrame, method: NNDescentConfig, seed: int
) -> float:
    """Return the mean recall against brute force, over sampled nodes that have true links."""
    sample = sample_by_hash(node_results, "node", method.audit_rows, seed)
    if not sample.num_rows:
        return 1.0
    probes = node_results.sparkSession.sparkContext.broadcast(
        normalize_vectors(sample["vector"])
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match_counts = np.zeros(len(probes.value), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _AUDIT_BLOCK_ROWS):
                block = batch.slice(start, _AUDIT_BLOCK_ROWS)
                probe_rows, block_rows = np.nonzero(
                    probes.value @ normalize_vectors(block["vector"]).T
                    >= method.threshold
                )
                np.add.at(
                    match_counts, probe_rows, block["copies"].to_numpy()[block_rows]
                )
        yield pa.record_batch(
            {
                "probe": np.flatnonzero(match_counts),
                "near": match_counts[match_counts > 0],
            }
        )

    partial_counts = node_results.select("vector", "copies").mapInArrow(
        count_matches, "probe long, near long"
    )
    totals = partial_counts.groupBy("probe").agg(F.sum("near").alias("near")).toArrow()
    probe_rows, match_counts = numbers(totals, "probe", "near")
    copies, n_links = (
        column[probe_rows] for column in numbers(sample, "copies", "n_links")
    )
    has_links = match_counts > copies
    recalls = (n_links + 1 - copies)[has_links] / (match_counts - copies)[has_links]
    return float(recalls.mean()) if len(recalls) else 1.0
