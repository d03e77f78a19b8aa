"""Test that token shards round-trip exactly through ordered scans and key lookups."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from barflow.llm import queries
from barflow.llm.perfect_hash import PerfectHash
from barflow.llm.token_store import TokenStore
from barflow.llm.tokenizer import packed_ids, resolve_tokenizer_path
from barflow.session import overridden
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

TOKENIZER_FILE = resolve_tokenizer_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def expected_packed_ids(text: str | None, end_id: int = 1) -> bytes:
    return packed_ids(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, end_id]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) * np.uint64(1024)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(size))
    assert 8 * len(serialized) < 6 * size + 2000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([1, 1], np.uint64))


def test_stores_all_edge_case_rows_in_order(spark, tmp_path):
    rows = make_edge_case_rows()
    df = with_conflicting_columns(
        documents(spark, rows), ["ids", "shard", "origin", "start"]
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        store = TokenStore.write(
            df, str(tmp_path), TOKENIZER_FILE, 1, keys_per_part=4, tokens_per_shard=9
        )
        stored_rows = sorted(store.fetch_all().collect(), key=lambda row: row.start)
    assert to_sorted_tuples((r.doc_id, r.ids) for r in stored_rows) == to_sorted_tuples(
        (doc_id, expected_packed_ids(text)) for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])
    assert [r.start for r in stored_rows] == [
        0,
        *accumulate(r.n_tokens for r in stored_rows[:-1]),
    ]
    shards = sorted(tmp_path.glob("shards/*.ids"))
    ids_on_disk = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 2 and packed_ids(ids_on_disk) == b"".join(
        row.ids for row in stored_rows
    )


def test_fetch_returns_matching_documents_and_ignores_unknown_keys(spark, tmp_path):
    texts = {3 * n: prose(n, 5) for n in range(1000)}
    TokenStore.write(
        documents(spark, texts.items()), str(tmp_path), TOKENIZER_FILE, end_id=70_000
    )
    store = TokenStore(spark, str(tmp_path))
    lookup_keys = [0, 0, 2997, 300, None, *range(1, 3000, 3)]
    result_df = store.fetch(
        documents(spark, [(key, None) for key in lookup_keys])
    ).select("doc_id", "ids")
    assert store.id_bytes == 4
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (n, expected_packed_ids(texts[n], 70_000)) for n in (0, 300, 2997)
    )


def test_empty_input_creates_empty_store_that_rejects_overwrite(spark, tmp_path):
    store = TokenStore.write(
        documents(spark, []), str(tmp_path), TOKENIZER_FILE, end_id=1
    )
    assert (
        store.fetch_all().collect()
        == store.fetch(documents(spark, [(1, "")])).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, []), str(tmp_path), TOKENIZER_FILE, end_id=1)


def test_truncated_shard_raises_error(spark, tmp_path):
    store = TokenStore.write(
        documents(spark, [(1, "a b c")]), str(tmp_path), TOKENIZER_FILE, end_id=1
    )
    next(tmp_path.glob("shards/*.ids")).write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="cut short"):
        store.fetch_all().collect()


def test_query_matches_reference_tokenizer_on_sample(spark, sample_dir):
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    payloads = [expected_packed_ids(row["text"]) for row in rows]
    starts = accumulate((len(ids) // 4 for ids in payloads), initial=0)
    assert to_sorted_tuples(
        queries.token_shards(spark, sample_dir)
    ) == to_sorted_tuples(
        (row["doc_id"], start, len(ids) // 4, zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, payloads)
    )
