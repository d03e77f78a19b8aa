"""Test that the edit-distance join removes the same lines as an all-pairs comparison."""

import random
from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm import line_dedup
from barflow.llm.buckets import map_tiles, tile_pairs, tiled
from barflow.llm.edit_distance import within_edit_distance
from barflow.llm.line_dedup import deduplicate_lines, probe_shifts
from tests.llm.brute_force import edit_distance
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def reference_line_dedup(rows, max_edits: int, min_chars: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        kept_lines, exact_repeats, near_repeats = [], 0, 0
        for raw_line in text.split("\n"):
            if (line := raw_line.strip()) and line in seen:
                exact_repeats += 1
            elif any(
                min(len(line), len(seen_line)) >= min_chars
                and abs(len(line) - len(seen_line)) <= max_edits
                and edit_distance(line, seen_line) <= max_edits
                for seen_line in seen
            ):
                near_repeats += 1
            else:
                kept_lines.append(raw_line)
            seen.add(line)
        results.append((doc_id, "\n".join(kept_lines), exact_repeats, near_repeats))
    return results


@given(st.text("abc", max_size=30), st.text("abc", max_size=30))
@settings(max_examples=1000, deadline=None)
def test_banded_edit_distance_matches_full_matrix(first, second):
    distance = edit_distance(first, second)
    assert all(
        within_edit_distance(first, second, n) == (distance <= n)
        for n in range(distance + 3)
    )


def test_banded_edit_distance_is_exact_for_wide_bands():
    rng = random.Random(0)
    first = rng.choices(range(50), k=900)
    second = apply_random_edits(first, 400, range(50), rng)
    distance = edit_distance(first, second)
    assert distance > 256 and within_edit_distance(first, second, distance)
    assert not within_edit_distance(first, second, distance - 1)


def test_probes_only_substrings_that_can_match():
    assert [len(probe_shifts(edits)) for edits in range(4)] == [1, 4, 12, 26]


def test_tiles_pair_each_left_member_with_every_member_once(spark):
    rows = [(1, n, n % 3 == 0) for n in range(60)] + [
        (2, 0, True),
        (3, 0, False),
        (3, 1, False),
    ]
    members_df = spark.createDataFrame(rows, "key long, item long, is_left boolean")

    def generate_pairs(batch):
        for left, right in tile_pairs(batch, budget=7):
            yield pa.record_batch(
                [batch["item"].take(left), batch["item"].take(right)], ["a", "b"]
            )

    tiles_df = tiled(members_df, "item", tile_rows=5)
    pair_counts = Counter(
        to_sorted_tuples(map_tiles(tiles_df, "item", generate_pairs, "a long, b long"))
    )
    assert pair_counts == Counter((a, b) for a in range(0, 60, 3) for b in range(60))
    assert (
        max(
            Counter(
                to_sorted_tuples(tiles_df.select("left_group", "right_group"))
            ).values()
        )
        < 20
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_random_near_duplicate_lines_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [rng.choices("abé 日", k=rng.randint(4, 30)) for _ in range(40)]

    def make_line() -> str:
        return "".join(
            apply_random_edits(
                rng.choice(base_lines), rng.randint(0, max_edits + 2), "abé 日", rng
            )
        )

    rows = [(doc_id, "\n".join(make_line() for _ in range(6))) for doc_id in range(60)]
    expected = reference_line_dedup(rows, max_edits, 6)
    assert sum(row[3] for row in expected) > 20
    result_df = deduplicate_lines(
        documents(spark, rows), max_edits, min_chars=6, tile_rows=4
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_deduplicates_shared_line_and_template_without_broadcast(spark, as_if_huge):
    template = "The very same line.\nThis page has been served as request {}"
    rows = [(n, template.format(10_000 + n * 7919 % 90_000)) for n in range(90)]
    result_df = deduplicate_lines(documents(spark, rows), tile_rows=16)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_line_dedup(rows, 2, 20)
    )


def test_splits_skewed_template_buckets_to_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng, digits = random.Random(0), "0123456789"
    lines = [
        f"Order {rng.randrange(10**4)} shipped, no. {rng.randrange(10**4)}"
        for _ in range(160)
    ]
    lines += [
        "".join(apply_random_edits(line, rng.randint(1, 3), digits, rng))
        for line in lines[:80]
    ]
    monkeypatch.setattr(line_dedup, "tiled", tiled_spy := Mock(wraps=tiled))
    result_df = deduplicate_lines(documents(spark, enumerate(lines)), tile_rows=3)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_line_dedup(enumerate(lines), 2, 20)
    )
    segment_counts = Counter(
        to_sorted_tuples(tiled_spy.call_args.args[0].filter("is_left").select("key"))
    )
    assert max(segment_counts.values()) <= 12


def test_handles_edge_case_rows(spark):
    long_line = prose(1, 20_000)
    expected_changes = {
        (50, f"x{long_line}x\n\n a \r\nlast"): ("\nlast", 1, 1),
        (None, "least"): ("", 1, 0),
        (51, "again\n" * 20_000): ("again\n", 19_999, 0),
    }
    rows = [*make_edge_case_rows(), *expected_changes]
    df = with_conflicting_columns(
        documents(spark, rows), ["key", "removed", "line", "near_repeats"]
    )
    result_df = deduplicate_lines(df).select(
        "doc_id", "text", "exact_repeats", "near_repeats", "key"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (row[0], *expected_changes.get(row, (row[1], 0, 0)), "clash") for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
