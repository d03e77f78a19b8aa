"""Test embedding deduplication and vector search against brute force."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from barflow.llm import embedding_dedup, queries
from barflow.llm.embedding_dedup import NNDescentConfig, find_near_duplicate_vectors
from barflow.llm.vector_search import (
    VectorIndex,
    find_nearest_neighbours,
    prune_candidates,
)
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns

NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [NAN, 1.0],
    [1.0, -INFINITY],
    [1.0, 0.0, 0.0],
]
EDGE_CASE_ROWS = [
    *enumerate(INVALID_VECTORS, 100),
    (None, [1.0, 0.0]),
    *[(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [1.0, 0.0])],
    *[(3, [1e300, 1e299]), (4, [0.0, 1e-300])],
]


def embeddings(spark: SparkSession, rows) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities, with the diagonal lowered so self-matches rank last."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.round(unit_vectors @ unit_vectors.T, 13) - 3 * np.eye(len(unit_vectors))


def reference_components(vectors: np.ndarray) -> list[tuple]:
    adjacency = cosine_similarity_matrix(vectors) >= 0.95
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), min(component), vec_id == min(component))
        for vec_id, component in components.items()
    ]


def collect_components(result_df: DataFrame) -> list[tuple]:
    return to_sorted_tuples(
        result_df.select("vec_id", "n_links", "component_id", "kept")
    )


def test_nn_descent_recovers_cluster_and_chain_edges_missed_by_small_leaves(spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(150, 16))
    loose_cluster = random_vectors[0] + rng.normal(0, 0.2, (80, 16))
    angles = np.linspace(0, 3, 40)[:, None]
    chain = np.cos(angles) * random_vectors[1] + np.sin(angles) * random_vectors[2]
    vectors = rng.permutation(
        np.vstack([random_vectors, loose_cluster, loose_cluster[:5], chain])
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), NNDescentConfig(leaf_rows=8, trees=3)
    )
    assert collect_components(result_df) == to_sorted_tuples(
        reference_components(vectors)
    )
    assert result_df.first().audited_recall == 1


def test_counts_dense_cluster_edges_without_materializing_all_pairs(
    spark, as_if_huge, monkeypatch
):
    rng = np.random.default_rng(1)
    graphs = []
    original_merge = embedding_dedup._merged
    monkeypatch.setattr(
        embedding_dedup,
        "_merged",
        lambda *args: graphs.append(original_merge(*args)) or graphs[-1],
    )
    vectors = np.vstack(
        [rng.normal(size=(100, 16)), 1 + rng.normal(0, 0.05, (600, 16))]
    )
    result_df = find_near_duplicate_vectors(embeddings(spark, enumerate(vectors)))
    assert collect_components(result_df) == to_sorted_tuples(
        reference_components(vectors)
    )
    assert max(edge_count for _, edge_count in graphs) < 600 * 50


def test_audit_reports_low_recall_for_weak_search_config(spark):
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.normal(size=(150, 32)), (2, 1)) + rng.normal(
        0, 0.17, (300, 32)
    )
    weak_config = NNDescentConfig(neighbours=1, leaf_rows=2, trees=1, attempts=1)
    rows = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), weak_config
    ).collect()
    recall = sum(row.n_links for row in rows) / sum(
        row[1] for row in reference_components(vectors)
    )
    assert recall < 0.9 and rows[0].audited_recall == pytest.approx(recall)


def test_invalid_vectors_have_no_edges(spark):
    df = with_conflicting_columns(
        embeddings(spark, EDGE_CASE_ROWS), ["key", "result", "vector", "kept"]
    )
    result_df = find_near_duplicate_vectors(df)
    assert collect_components(result_df) == to_sorted_tuples(
        (
            (vec_id, 2, 1, vec_id == 1)
            if vec_id in (1, 2, 3)
            else (vec_id, 0, vec_id, True)
        )
        for vec_id, _ in EDGE_CASE_ROWS
    )
    assert set(to_sorted_tuples(result_df.select("key", "result", "vector"))) == {
        ("clash",) * 3
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert find_near_duplicate_vectors(empty_df).collect() == []
    assert (
        find_nearest_neighbours(empty_df, embeddings(spark, [(1, [1.0])]), 5).collect()
        == []
    )


def test_prunes_distant_candidates_after_first_block():
    near = np.full(64, 0.125, np.float32)
    far = np.full(64, 0.125, np.float32)
    near[63] *= -1
    far[0] *= -1
    query = np.hsplit(np.abs(near)[None], 4)
    candidates = np.hsplit(np.array([near, far, -near]), 4)
    # `near` and `far` have equal cosine similarity, but all of `far`'s distance is in the first block.
    assert prune_candidates(query, candidates, np.array([0.96]), significance=2.1)[
        1
    ].tolist() == [0]
    assert prune_candidates(query, candidates, np.array([0.96]), significance=99)[
        1
    ].tolist() == [0, 1]


def test_probing_all_lists_is_exact_with_skew_and_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(300, 40)), np.ones((200, 40))])
    )
    df = embeddings(spark, enumerate(vectors))
    index = VectorIndex.build(df, max_k=149, segment_rows=40)
    assert index.rows.filter("NOT can_win").count() == 50
    assert index.segments_per_list.max() > 3 and index.rows.count() == len(vectors)
    similarities = cosine_similarity_matrix(vectors)
    results = index.search(df, 5, probes=1000, significance=99).collect()
    expected = np.argsort(-similarities, axis=1, kind="stable")[:, :5].tolist()
    assert to_sorted_tuples(row[:3] for row in results) == to_sorted_tuples(
        (query_id, rank, vec_id)
        for query_id, neighbours in enumerate(expected)
        for rank, vec_id in enumerate(neighbours, 1)
    )
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-12
        for row in results
    )


def test_search_excludes_invalid_vectors(spark):
    df = with_conflicting_columns(
        embeddings(spark, EDGE_CASE_ROWS), ["vector", "list", "score", "rank"]
    )
    results = find_nearest_neighbours(df, df, 5).orderBy("query_id", "rank").collect()
    expected = {1: (2, 3, 4), 2: (1, 3, 4), 3: (1, 2, 4), 4: (3, 1, 2)}
    assert [(row.query_id, row.vec_id) for row in results] == [
        (query_id, vec_id)
        for query_id, neighbours in expected.items()
        for vec_id in neighbours
    ]


def test_query_meets_recall_target_on_sample(spark, market_dir):
    table = pq.read_table(f"{market_dir}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    similarities = cosine_similarity_matrix(np.array(table["embedding"].to_pylist()))
    ground_truth = {
        (ids[q], ids[n])
        for q in np.flatnonzero(ids % 50 == 0)
        for n in np.argsort(-similarities[q])[:5]
    }
    rows = queries.embedding_neighbours(spark, market_dir).collect()
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )
    assert len(rows) == len(ground_truth) and recall >= 0.9
    assert rows[0].audited_recall == pytest.approx(recall)
