"""Word-level cached tokenization that produces the same ids as the ``tokenizers`` library.

Word-level pre-tokenizers never join a character to the whitespace after it, nor a letter to a
following period or comma. Text can be split at those boundaries into chunks that are tokenized
independently. Chunks repeat so often in a corpus that most of the work becomes a cache lookup.
"""

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from barflow.llm.arrays import (
    to_binary_array,
    bounded_slices,
    to_ragged_bytes,
    is_space,
    row_sums,
)
from barflow.llm.tasks import (
    WorkerSingleton,
    limit_arrow_batch_size,
    sliced_udf,
    sanitized_text,
)

ID_BYTES = 4
CHUNKED_SLICE_BYTES = 8 * 1024 * 1024

_CACHE_BYTES = 48 * 1024 * 1024
_NEW_BYTES_PER_CALL = 256 * 1024
_ENCODINGS_AT_ONCE = 1024

# Lead bytes of the UTF-8 sequences that can encode non-ASCII whitespace.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE3)

# Normalizer and pre-tokenizer configs, in tokenizer file format, that never cross a chunk boundary.
_CHUNKWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
BYTE_LEVEL_WORDS = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_CHUNKWISE_PRE_TOKENIZERS = (
    BYTE_LEVEL_WORDS,
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def packed_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def supports_chunked_encoding(config: dict) -> bool:
    """Return whether encoding chunk by chunk is known to match encoding the full text."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def matches_any(step: dict, supported: Sequence[dict]) -> bool:
        return any(settings.items() <= step.items() for settings in supported)

    normalizers = get_steps(config["normalizer"], "normalizers")
    first_step, *remaining_steps = get_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    return (
        all(matches_any(step, _CHUNKWISE_NORMALIZERS) for step in normalizers)
        and matches_any(first_step, _CHUNKWISE_PRE_TOKENIZERS)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not config["model"].get("dropout")
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning a flat chunk array and each text's offsets into it.

    Splits between an ASCII letter and a period or comma, and before ASCII whitespace unless the
    previous character may also be whitespace. Skipping a boundary only makes a chunk longer.
    """
    data, offsets = to_ragged_bytes(texts)
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    is_boundary[2:-1] &= data[:-2] != _TWO_BYTE_SPACE_LEAD
    min_lead, max_lead = _THREE_BYTE_SPACE_LEADS
    is_boundary[3:-1] &= (data[:-3] < min_lead) | (data[:-3] > max_lead)
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class ChunkCache:
    """Applies a function to text chunks and memoizes the results in a size-bounded cache.

    Results are stored as Arrow columns, which use a quarter of the memory of a Python dict.
    """

    def __init__(
        self, compute_fn: Callable[[list[str]], list], split_texts: bool = True
    ):
        self._compute, self._cut = compute_fn, split_texts
        self._known: pa.Table | None = None

    def concatenated(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids as a ragged array. ``compute_fn`` must return packed ids."""
        results, offsets = self._per_chunk(texts, pa.binary())
        data, chunk_offsets = to_ragged_bytes(results)
        return data.view("<u4"), chunk_offsets[offsets] // ID_BYTES

    def summed(self, texts: pa.Array) -> np.ndarray:
        """Sum the per-chunk results for each text. ``compute_fn`` must return counts."""
        results, offsets = self._per_chunk(texts, pa.int32())
        return row_sums(results.to_numpy(), offsets)

    def _per_chunk(
        self, texts: pa.Array, kind: pa.DataType
    ) -> tuple[pa.Array, np.ndarray]:
        if self._cut:
            chunks, offsets = split_into_chunks(texts)
        else:
            chunks = texts.cast(pa.binary())
            offsets = np.arange(len(texts) + 1)
        encoded = pc.dictionary_encode(chunks)
        distinct = encoded.dictionary
        cached = (
            self._computed(distinct[:0], kind) if self._known is None else self._known
        )
        match_indices = pc.index_in(cached["chunk"], value_set=distinct)
        is_miss = np.ones(len(distinct), bool)
        hit_indices = match_indices.drop_null().to_numpy()
        is_miss[hit_indices] = False

        new_entries = self._computed(distinct.filter(is_miss), kind)
        batch_entries = pa.concat_tables(
            [cached.filter(match_indices.is_valid()), new_entries]
        )
        # When the cache is full, evict all but this batch's chunks, which include the frequent ones.
        self._known = (
            batch_entries
            if cached.nbytes > _CACHE_BYTES
            else pa.concat_tables([cached, new_entries])
        )
        order = np.argsort(np.append(hit_indices, np.flatnonzero(is_miss)))
        return (
            batch_entries["result"].combine_chunks().take(order).take(encoded.indices),
            offsets,
        )

    def _computed(self, chunks: pa.Array, kind: pa.DataType) -> pa.Table:
        slices = bounded_slices(to_ragged_bytes(chunks)[1], _NEW_BYTES_PER_CALL)
        texts = chunks.cast(pa.string())
        results = [
            pa.array(self._compute(texts[row_slice].to_pylist()), kind)
            for row_slice in slices
        ]
        return pa.table(
            {
                "chunk": chunks,
                "result": pa.chunked_array(results, kind).combine_chunks(),
            }
        )


def load_library_tokenizer(
    spark: SparkSession, tokenizer_file: str
) -> WorkerSingleton[ChunkCache]:
    """Return a cached per-worker tokenizer that encodes full texts without adding special tokens.

    Accepts any ``tokenizers`` library file. Its truncation and padding settings are ignored.
    """
    limit_arrow_batch_size(spark)
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    split_texts = supports_chunked_encoding(json.loads(source))
    return WorkerSingleton(
        spark, lambda: ChunkCache(_make_library_encoder(source), split_texts)
    )


def token_ids(spark: SparkSession, tokenizer_file: str, end_id: int) -> Column:
    """Encode the full ``text`` column as packed token ids followed by ``end_id``.

    Null text is treated as empty. Unpack a value with ``numpy.frombuffer(value, "<u4")``.
    """
    cache = load_library_tokenizer(spark, tokenizer_file)
    encode_udf = sliced_udf(
        lambda texts: to_binary_array(*cache.get().concatenated(texts)),
        "binary",
        CHUNKED_SLICE_BYTES,
    )
    return concat(encode_udf(sanitized_text()), lit(packed_ids([end_id])))


def _make_library_encoder(source: str) -> Callable[[list[str]], list[bytes]]:
    # Spark allocates one core per task, so the library must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[str]) -> list[bytes]:
        return [
            packed_ids(encoding.ids)
            for batch in batched(chunks, _ENCODINGS_AT_ONCE)
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    return encode
