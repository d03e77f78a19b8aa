"""Test that Order MinHash finds the same duplicate classes as all-pairs alignment."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from barflow.llm import near_duplicates
from barflow.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    assign_duplicate_classes,
)
from tests.llm.brute_force import edit_distance, find_connected_components
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)

WORDS = prose(0, 500).split()


def reference_clusters(rows) -> list[tuple]:
    shingles = {
        doc_id: list(zip(*(text.lower().split()[i:] for i in range(5))))
        for doc_id, text in rows
    }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if set(left) & set(right)
        and 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    return [
        (doc_id, min(component), doc_id == min(component))
        for doc_id, component in find_connected_components(shingles, edges).items()
    ]


def make_near_duplicate_groups(
    seed: int, count: int, size: int
) -> list[tuple[int, str]]:
    """Generate groups of successively edited texts on both sides of the similarity threshold."""
    rng, texts = random.Random(seed), []
    for group_index in range(count):
        variants = [prose(seed + group_index, 50 + 10 * group_index).split()]
        while len(variants) < size:
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 4), WORDS, rng)
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


def band_match_rate(first: str, second: str) -> float:
    keys = OrderMinHash(bands=400).band_keys(pa.array([first, second])).to_pylist()
    return np.mean(np.equal(*keys))


def test_band_keys_are_sensitive_to_shingle_order_and_repetition():
    parts = [prose(seed, 300) for seed in range(8)]
    assert band_match_rate(" ".join(parts), "\n".join(parts).upper()) == 1
    assert band_match_rate(" ".join(parts), " ".join(reversed(parts))) < 0.02
    assert band_match_rate(" ".join([parts[0]] * 2), " ".join([parts[0]] * 10)) < 0.02


def test_duplicate_classes_match_brute_force(spark):
    rows = make_near_duplicate_groups(1, count=5, size=14)
    expected = reference_clusters(rows)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 40
    result_df = assign_duplicate_classes(documents(spark, rows), tile_rows=4)
    assert to_sorted_tuples(result_df.drop("text")) == to_sorted_tuples(expected)


def test_skewed_group_matches_brute_force_without_broadcast(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_FIRST_PARTNERS", 1)
    rows = make_near_duplicate_groups(2, count=1, size=50)
    result_df = assign_duplicate_classes(
        documents(spark, rows), OrderMinHash(samples=1, bands=8), 16
    )
    assert to_sorted_tuples(result_df.drop("text")) == to_sorted_tuples(
        reference_clusters(rows)
    )


def test_handles_edge_case_rows(spark):
    long_words = prose(1, 30_000).split()
    text = prose(2, 54)
    long_copy = " ".join(apply_random_edits(long_words, 300, WORDS, random.Random(0)))
    expected = [
        *[(1, None, 1, True), (2, "", 1, False), (3, " \n", 1, False)],
        *[(4, "two words", 4, True), (5, "Two  WORDS", 4, False), (6, "two", 6, True)],
        *[(7, " ".join(long_words), 7, True), (8, long_copy, 7, False)],
        *[(9, "twice", 9, True), (9, "twice", 9, True), (9, "its other text", 9, True)],
        *[(None, "twice", 9, False), (None, "alone", None, True)],
        # Dropping 10 of 50 shingles puts the pair exactly at the threshold.
        *[(10, text, 10, True), (11, " ".join(text.split()[:44]), 10, False)],
        (12, " ".join(text.split()[11:]), 12, True),
    ]
    df = documents(spark, [row[:2] for row in expected])
    df = with_conflicting_columns(df, ["digest", "keeper", "node", "rank", "kept"])
    result_df = assign_duplicate_classes(df).select(
        "doc_id", "text", "class_id", "kept", "keeper"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (*row, "clash") for row in expected
    )
    expected_deduplicated = {(*row[:2], *["clash"] * 6) for row in expected if row[3]}
    assert to_sorted_tuples(drop_near_duplicates(df)) == to_sorted_tuples(
        expected_deduplicated
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_duplicate_classes(documents(spark, [])).collect() == []
