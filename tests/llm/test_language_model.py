"""Test the Bloom-filter language model against exact n-gram counts."""

import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow.parquet as pq
import pytest

from barflow.llm import bloom, queries
from barflow.llm.arrays import from_byte_planes, mix64, to_byte_planes
from barflow.llm.language_model import LanguageModel, Smoothing
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

END, BEFORE = ("end",), ("before",)


def tokenize(text: str | None) -> list:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), END]


class ReferenceNgramModel:
    """Reference model that stores exact n-gram counts in a dictionary."""

    def __init__(self, texts, order: int):
        self.order = order
        self.counts = Counter(
            gram[-n:]
            for text in texts
            for gram in self.grams(text)
            for n in range(1, order + 1)
        )
        word_counts = [count for gram, count in self.counts.items() if len(gram) == 1]
        self.tokens = sum(word_counts)
        self.mass = sum(word_counts) + 0.1 * (len(word_counts) + 1)

    def grams(self, text: str | None) -> list[tuple]:
        padded = [BEFORE] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[n:] for n in range(self.order))))

    def baseline(self, text: str | None) -> tuple[int, int, float]:
        counts = [self.counts[(token,)] for token in tokenize(text)]
        score = sum(log10((count + 0.1) / self.mass) for count in counts)
        return len(counts), sum(count > 0 for count in counts), score

    def score(self, text: str | None) -> float:
        def get_quantized_count(gram: tuple) -> float:
            count = self.counts[(END,) if gram[-1] == BEFORE else gram]
            return float(
                bloom.dequantize_levels(bloom.quantize_counts(np.array(count)))
            )

        log_prob, (max_weight, half_weight_count) = 0.0, Smoothing()
        for gram in self.grams(text):
            count = get_quantized_count(gram[-1:])
            prob = (count + 0.1) / self.mass
            for n in range(2, self.order + 1):
                if context_count := get_quantized_count(gram[-n:-1]):
                    weight = (
                        max_weight * context_count / (context_count + half_weight_count)
                    )
                    prob += weight * (
                        get_quantized_count(gram[-n:]) / context_count - prob
                    )
            log_prob += log10(min(prob, 1))
        return log_prob


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = mix64(np.arange(40_000, dtype=np.uint64))
    counts = np.random.default_rng(0).zipf(1.7, 20_000)
    bitset = bloom.build_filter(keys[:20_000], counts, bloom.BITS_PER_ENTRY)
    errors = bloom.probe_levels(bitset, keys) - np.append(
        bloom.quantize_counts(counts), np.zeros(20_000)
    )
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.015
        and (errors > 1).mean() < 0.001
    )
    assert np.allclose(
        bloom.dequantize_levels(bloom.quantize_counts(counts)), counts, rtol=0.2
    )


def test_byte_planes_round_trip():
    values = mix64(np.arange(10, dtype=np.uint64))
    assert (
        from_byte_planes(to_byte_planes(values, np.array([0, 1, 1, 7, 10]))) == values
    ).all()


@pytest.mark.parametrize("order, broadcast_bytes", [(1, 2**30), (3, 2**30), (3, 0)])
def test_edge_case_scores_match_reference_with_and_without_broadcast(
    spark, order, broadcast_bytes
):
    train_rows = make_edge_case_rows()
    rows = [*train_rows, (99, prose(99, 60) + " Unseen WORDS")]
    # With this many bits per entry, the Bloom filter's false positive rate is negligible.
    model = LanguageModel.fit(
        documents(spark, train_rows), order, 2048, text_bytes_per_shard=100_000
    )
    df = with_conflicting_columns(
        documents(spark, rows), ["block", "row", "scores", "score"]
    )
    scored = model.score(df, max_broadcast_bytes=broadcast_bytes).collect()
    reference = ReferenceNgramModel([text for _, text in train_rows], order)
    assert model.tokens == reference.tokens and model.shard_count > 1
    assert to_sorted_tuples(row[:5] for row in scored) == to_sorted_tuples(
        (*row, *["clash"] * 3) for row in rows
    )
    for row in scored:
        baseline = row.n_tokens, row.n_known, row.base_score
        assert baseline == pytest.approx(reference.baseline(row.text))
        assert row.score == pytest.approx(reference.score(row.text))


@pytest.mark.parametrize("broadcast_bytes", [2**30, 0])
def test_empty_tables(spark, broadcast_bytes):
    model = LanguageModel.fit(documents(spark, []))
    assert (
        model.score(documents(spark, []), max_broadcast_bytes=broadcast_bytes).collect()
        == []
    )
    scored = model.score(
        documents(spark, [(1, "a b")]), max_broadcast_bytes=broadcast_bytes
    )
    assert to_sorted_tuples(scored) == [(1, "a b", 3, 0, 0.0, 0.0)]


def test_query_baselines_are_exact_and_model_beats_them_on_held_out_texts(
    spark, market_dir
):
    table = pq.read_table(f"{market_dir}/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    train_ids = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10}
    reference = ReferenceNgramModel([texts[doc_id] for doc_id in train_ids], 1)
    rows = queries.language_model_scores(spark, market_dir).collect()
    assert {row.doc_id for row in rows if not row.held_out} == train_ids and len(
        rows
    ) == len(texts)
    for row in rows:
        actual = row.n_tokens, row.n_known, row.base_score, row.train_tokens
        assert actual == pytest.approx(
            (*reference.baseline(texts[row.doc_id]), reference.tokens), rel=1e-9
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
