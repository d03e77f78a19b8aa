"""Test token IDs, BPE and token counts against the tokenizers library."""

import hashlib
import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from barflow.llm import queries, tokenizer
from barflow.llm.bpe import BytePairModel, BytePairTokenizer
from barflow.llm.token_counts import (
    count_chunks,
    count_tokens,
    find_single_token_strings,
)
from barflow.llm.tokenizer import (
    ChunkCache,
    token_ids,
    resolve_tokenizer_path,
    supports_chunked_encoding,
)
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

BYTE_TOKENIZER_FILE = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
WORD_TOKENIZER_FILE = resolve_tokenizer_path(queries.WORD_TOKENIZER)
BYTE_LIBRARY = Tokenizer.from_file(BYTE_TOKENIZER_FILE)
WORD_LIBRARY = Tokenizer.from_file(WORD_TOKENIZER_FILE)
MODEL = BytePairModel.load(BYTE_TOKENIZER_FILE)
WHOLE = find_single_token_strings(MODEL)

FRAGMENTS = [*" \n\t\r\x0b\x1c\u0085   　aeΣ'1.é́", "'s", "<|endoftext|>"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5
)


def encode_token_ids(hf_tokenizer: Tokenizer, text: str | None) -> list[int]:
    return hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def make_bpe_tokenizer(
    merges: list[tuple[str, str]], prefix_space: bool = False
) -> Tokenizer:
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *(a + b for a, b in merges)]
    hf_tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    hf_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=prefix_space)
    return hf_tokenizer


@given(TEXTS)
@settings(max_examples=300, deadline=None)
def test_token_ids_and_counts_match_reference_tokenizer(texts):
    text_array = pa.array(texts, pa.string())
    expected = [encode_token_ids(BYTE_LIBRARY, t) for t in texts]
    ids, offsets = ChunkCache(MODEL.encode_chunks).concatenated(text_array)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    counts = ChunkCache(lambda chunks: count_chunks(MODEL, WHOLE, chunks)).summed(
        text_array
    )
    assert counts.tolist() == list(map(len, expected))


@given(TEXTS)
@settings(max_examples=300, deadline=None)
def test_chunking_preserves_ids_with_normalizing_tokenizer(texts):
    chunks, _ = tokenizer.split_into_chunks(pa.array(texts, pa.string()))
    chunked_ids = [
        token_id
        for chunk in chunks.to_pylist()
        for token_id in encode_token_ids(WORD_LIBRARY, chunk.decode())
    ]
    assert chunked_ids == [
        token_id for text in texts for token_id in encode_token_ids(WORD_LIBRARY, text)
    ]


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHE_BYTES", 2000)
    cache = ChunkCache(MODEL.encode_chunks)
    for text in (prose(seed % 3, 50) for seed in range(7)):
        assert cache.concatenated(pa.array([text]))[0].tolist() == encode_token_ids(
            BYTE_LIBRARY, text
        )


def test_single_token_fast_path_excludes_unreachable_vocabulary_entries():
    hf_tokenizer = make_bpe_tokenizer([("b", "c"), ("a", "b"), ("ab", "c")])
    model = BytePairModel(json.loads(hf_tokenizer.to_str()))
    single_tokens = find_single_token_strings(model)
    assert "ab" in single_tokens and "abc" in model.ids and "abc" not in single_tokens
    assert (
        count_chunks(model, single_tokens, ["abc", "ab"])
        == [len(encode_token_ids(hf_tokenizer, "abc")), 1]
        == [2, 1]
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairModel.load(WORD_TOKENIZER_FILE)
    with pytest.raises(ValueError, match="ranks before"):
        BytePairModel(
            json.loads(make_bpe_tokenizer([("ab", "c"), ("a", "b")]).to_str())
        )


def test_encodes_full_text_when_chunked_encoding_is_unsupported(spark, tmp_path):
    hf_tokenizer = make_bpe_tokenizer([("a", "b")], prefix_space=True)
    text = "ab\nab ab"
    hf_tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert not supports_chunked_encoding(json.loads(hf_tokenizer.to_str()))
    packed = documents(spark, [(1, text)]).select(token_ids(spark, path, 7)).first()[0]
    assert np.frombuffer(packed, "<u4").tolist() == [
        *encode_token_ids(hf_tokenizer, text),
        7,
    ]


def test_encodes_and_decodes_edge_case_rows(spark):
    rows = make_edge_case_rows()
    codec = BytePairTokenizer(spark, BYTE_TOKENIZER_FILE)
    df = with_conflicting_columns(documents(spark, rows), ["ids", "decoded"])
    expected = [
        (doc_id, text, encode_token_ids(BYTE_LIBRARY, text), text or "", "clash")
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(codec.round_trip(df)) == to_sorted_tuples(expected)
    assert to_sorted_tuples(codec.decode(codec.encode(df))) == to_sorted_tuples(
        expected
    )
    assert codec.round_trip(documents(spark, [])).collect() == []


def test_decoding_malformed_id_lists_matches_reference_tokenizer(spark):
    id_lists = [encode_token_ids(BYTE_LIBRARY, "😀日本")[1:-1], [50256, 64, 99_999], []]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -5, 64]]], "ids array<int>"
    )
    decoded = [
        row.decoded
        for row in BytePairTokenizer(spark, BYTE_TOKENIZER_FILE).decode(df).collect()
    ]
    expected = [BYTE_LIBRARY.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert decoded == [*expected, "", "a"]


def test_counts_tokens_in_edge_case_rows(spark):
    rows = make_edge_case_rows()
    df = with_conflicting_columns(documents(spark, rows), ["n_bytes", "n_tokens"])
    assert to_sorted_tuples(count_tokens(df, BYTE_TOKENIZER_FILE)) == to_sorted_tuples(
        (
            doc_id,
            text,
            len((text or "").encode()),
            len(encode_token_ids(BYTE_LIBRARY, text)),
            "clash",
        )
        for doc_id, text in rows
    )
    assert count_tokens(documents(spark, []), BYTE_TOKENIZER_FILE).collect() == []


def test_invalid_utf8_counts_as_replacement_character(spark):
    # Synthetic text, deliberately corrupted for this test.
    df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert count_tokens(df, BYTE_TOKENIZER_FILE).select("n_tokens").first()[0] == len(
        encode_token_ids(BYTE_LIBRARY, "a�b")
    )


def test_queries_match_reference_tokenizer_on_sample(spark, sample_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    encoded = [
        (row["doc_id"], row["text"], encode_token_ids(BYTE_LIBRARY, row["text"]))
        for row in rows
    ]
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, sample_dir)
    ) == to_sorted_tuples(
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    )
    assert to_sorted_tuples(
        queries.token_counts(spark, sample_dir)
    ) == to_sorted_tuples(
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for doc_id, text, ids in encoded
    )
