"""Test that best-fit packing preserves tokens, wastes little space and matches a naive version."""

import random
import zlib
from collections import defaultdict
from math import ceil

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barflow.llm import queries
from barflow.llm.packing import OpenBins, assemble_sequences, pack_documents
from barflow.llm.tokenizer import packed_ids, resolve_tokenizer_path
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

TOKENIZER_FILE = resolve_tokenizer_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def reference_packing(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    packed_ids(piece_tokens),
                )
            )
    return pieces


def sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_placement_matches_linear_scan_of_open_bins(limit):
    bins, bin_loads = OpenBins(100, limit), []
    for length in random.Random(limit).choices(range(1, 101), k=2000):
        load = max((load for load in bin_loads if load + length <= 100), default=0)
        if load:
            bin_loads.remove(load)
        elif len(bin_loads) == limit and length < 100:
            bin_loads.remove(max(bin_loads))
        if load + length < 100:
            bin_loads.append(load + length)
        assert bins.place(length)[1] == load and bins.open == len(bin_loads) <= limit


def test_breaks_ties_by_most_recently_used_bin():
    bins = OpenBins(10, 4)
    assert [bins.place(length) for length in (6, 6, 4, 4)] == [
        (0, 0),
        (1, 0),
        (1, 6),
        (0, 6),
    ]


def test_preserves_all_tokens_of_edge_case_rows_across_streams(spark):
    rows = make_edge_case_rows()
    df = with_conflicting_columns(
        documents(spark, rows), ["ids", "piece", "length", "offset"]
    )
    packed_df = pack_documents(
        df, TOKENIZER_FILE, capacity=64, open_bins=3, documents_per_stream=5
    )
    pieces = packed_df.collect()
    assert to_sorted_tuples(piece[:5] for piece in pieces) == to_sorted_tuples(
        reference_packing(rows, 64)
    )
    assert max(sequence_lengths(pieces)) == 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_document_at_exact_capacity_is_not_split(spark):
    packed_df = pack_documents(
        documents(spark, [(1, "a b c"), (2, "a b c d")]), TOKENIZER_FILE, capacity=4
    )
    lengths = to_sorted_tuples(packed_df.select("doc_id", "piece", "length"))
    assert lengths == [(1, 0, 4), (2, 0, 4), (2, 1, 1)]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_FILE).collect() == []


def test_sample_sequence_count_is_within_one_percent_of_lower_bound(spark, market_dir):
    table = pq.read_table(f"{market_dir}/documents.parquet")
    expected = reference_packing(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), 2048
    )
    pieces = queries.packed_sequences(spark, market_dir).collect()
    assert to_sorted_tuples(piece[:5] for piece in pieces) == to_sorted_tuples(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * ceil(sum(lengths) / 2048)
