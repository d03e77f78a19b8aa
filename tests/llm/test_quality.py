"""Test that the byte-level quality classifier learns the labels and scores the full text."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow.llm import queries
from barflow.llm.quality import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    required_chunk_counts,
    fit_quality_model,
    keep_good_documents,
    score_quality,
    spread_chunks,
)
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    """Generate synthetic text, deliberately corrupted for these tests."""
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark) -> ByteNetwork:
    rows = [(n, (junk, prose)[n % 2](n, 80)) for n in range(100)]
    labels = [(n, n % 2) for n in [*range(102), 5, 500]] + [
        (None, 1),
        (3, None),
        (7, 9),
    ]
    df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (100, None)]), ["label"]
    )
    return fit_quality_model(df, spark.createDataFrame(labels, LABELS_SCHEMA), steps=60)


def test_chunks_cover_every_filter_window():
    for length in [*range(400), 10_000]:
        starts, _ = spread_chunks(
            np.array([0, length]), required_chunk_counts(np.array([length]))
        )
        assert starts[0] == 0 and starts[-1] == max(length - CHUNK_BYTES, 0)
        assert (np.diff(starts) <= CHUNK_BYTES - FILTER_BYTES + 1).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [weight.shape for weight in ByteNetwork.untrained(rng)]
    network = ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    chunks = rng.integers(0, 256, (4, CHUNK_BYTES), np.uint16)
    labels = np.array([0, 1, 1, 0])
    texts = pa.array([chunk.astype(np.uint8).tobytes() for chunk in chunks])

    def compute_loss(**overrides) -> float:
        return -np.log(
            np.abs(1 - labels - network._replace(**overrides).probabilities(texts))
        ).mean()

    for name, weight, gradient in zip(
        network._fields, network, network.gradients(chunks, labels)
    ):
        step = 1e-7 * rng.normal(size=weight.shape)
        loss_delta = compute_loss(**{name: weight + step}) - compute_loss(
            **{name: weight - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_long_text_score_reflects_majority_content_not_prefix(model):
    texts = [prose(1, 500) + junk(2, 20_000), junk(3, 500) + prose(4, 20_000)]
    corrupted_score, clean_score = model.probabilities(pa.array(texts))
    assert corrupted_score < 0.1 and clean_score > 0.9


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = make_edge_case_rows()
    df = with_conflicting_columns(documents(spark, rows), ["score"])
    scored_rows = score_quality(df, model).collect()
    assert to_sorted_tuples(row[:2] for row in scored_rows) == to_sorted_tuples(rows)
    for row in scored_rows:
        assert 0 <= row.score <= 1
        assert row.score == pytest.approx(
            model.probabilities(pa.array([row.text or ""]))[0]
        )
    assert to_sorted_tuples(keep_good_documents(df, model, 0.3)) == to_sorted_tuples(
        (*row[:2], "clash", "clash") for row in scored_rows if row.score >= 0.3
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, []), model).collect() == []
    assert keep_good_documents(documents(spark, [(1, "a")]), model, 0.5).count() == 1


def test_query_is_accurate_on_held_out_labels(spark, market_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, market_dir).collect()
    }
    assert all(
        r.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, r in rows_by_id.items()
    )
    labels = pq.read_table(f"{market_dir}/labels.parquet").to_pylist()
    for quality in (0, 1):
        class_rows = [
            rows_by_id[label["doc_id"]]
            for label in labels
            if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= 0.9
        )
