"""Byte-level BPE encoding and decoding. Encoding uses an inverted index of symbol pairs.

Instead of merging word by word, each task concatenates its uncached pre-tokens, indexes the
positions of every mergeable pair, and applies the indexed merges in ascending rank order. Each
merge adds the two adjacent pairs it creates to the index.
"""

import heapq
import json
import re
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from barflow.llm.arrays import to_ragged_bytes, to_list_array, lengths_to_offsets
from barflow.llm.tasks import (
    WorkerSingleton,
    limit_arrow_batch_size,
    to_struct_array,
    sliced_udf,
    sanitized_text,
    with_fields,
)
from barflow.llm.tokenizer import (
    BYTE_LEVEL_WORDS,
    CHUNKED_SLICE_BYTES,
    ChunkCache,
    packed_ids,
    supports_chunked_encoding,
)

# Sentinel that separates pre-tokens and replaces symbols merged into their predecessor.
_GAP = -1

# A byte-level vocabulary maps these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNSUPPORTED_MODEL_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class BytePairModel:
    """Vocabulary and merge rules from a byte-level BPE file in the ``tokenizers`` format."""

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or config["normalizer"]
            or not BYTE_LEVEL_WORDS.items() <= (config["pre_tokenizer"] or {}).items()
            or not supports_chunked_encoding(config)
            or any(token["lstrip"] or token["single_word"] for token in added_tokens)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        self.ids: dict[str, int] = model["vocab"]
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(self._merges)}
        rank_by_id = {merge[2]: rank for rank, merge in enumerate(self._merges)}
        if any(
            rank_by_id.get(i, -1) > rank
            for pair, rank in self._ranks.items()
            for i in pair
        ):
            raise ValueError("A merge ranks before a merge that makes one of its parts")
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pre_tokenizer = ByteLevel(add_prefix_space=False)

    @classmethod
    def load(cls, tokenizer_file: str) -> "BytePairModel":
        """Load a tokenizer file. Raises ValueError unless it is plain byte-level BPE."""
        return cls(json.loads(Path(tokenizer_file).read_text(encoding="utf-8")))

    def split(self, text: str) -> list[str | int]:
        """Split text into pre-tokens in the byte-level alphabet, with special tokens as ids."""
        parts: list[str | int] = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                parts.append(self.special_ids[part])
            else:
                parts += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
        return parts

    def merge(self, words: Sequence[str]) -> list[list[int]]:
        """Apply the BPE merges and return the token ids for each pre-token."""
        symbols, boundaries = [_GAP], [0]
        for word in words:
            symbols += map(self.ids.__getitem__, word)
            boundaries.append(len(symbols))
            symbols.append(_GAP)
        self._apply_ranks(symbols)
        return [
            [s for s in symbols[start:end] if s != _GAP]
            for start, end in pairwise(boundaries)
        ]

    def encode_chunks(self, chunks: Sequence[str]) -> list[bytes]:
        """Encode each text chunk as packed token ids."""
        splits = [self.split(chunk) for chunk in chunks]
        words = list(
            {part for parts in splits for part in parts if isinstance(part, str)}
        )
        packed: dict[str | int, bytes] = dict(
            zip(words, map(packed_ids, self.merge(words)))
        )
        packed |= {
            token_id: packed_ids([token_id]) for token_id in self.special_ids.values()
        }
        return [b"".join(map(packed.__getitem__, parts)) for parts in splits]

    def token_bytes(self) -> pa.Array:
        """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(non_printable)
        }
        vocab = self.ids | self.special_ids
        table = [b""] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            all_mapped = all(char in char_to_byte for char in token)
            table[token_id] = (
                bytes(map(char_to_byte.get, token)) if all_mapped else token.encode()
            )
        return pa.array(table, pa.large_binary())

    def _apply_ranks(self, symbols: list[int]) -> None:
        """Merge ``symbols`` in place in rank order, skipping stale entries in the pair index."""
        get_rank = self._ranks.get
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        positions_by_rank: dict[int, list[int]] = {}
        for position, rank in enumerate(map(get_rank, pairwise(symbols))):
            if rank is not None:
                positions_by_rank.setdefault(rank, []).append(position)
        rank_heap = sorted(positions_by_rank)

        def index_pair(position: int, rank: int | None) -> None:
            if rank in positions_by_rank:
                positions_by_rank[rank].append(position)
            elif rank is not None:
                positions_by_rank[rank] = [position]
                heapq.heappush(rank_heap, rank)

        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left_id, right_id, merged_id = self._merges[rank]
            # Merge left to right to resolve overlapping pairs, as in "aaa".
            for left_pos in sorted(positions_by_rank.pop(rank)):
                right_pos = next_pos[left_pos]
                if symbols[left_pos] == left_id and symbols[right_pos] == right_id:
                    predecessor = prev_pos[left_pos]
                    successor = next_pos[right_pos]
                    symbols[left_pos], symbols[right_pos] = merged_id, _GAP
                    next_pos[left_pos], prev_pos[successor] = successor, left_pos
                    index_pair(predecessor, get_rank((symbols[predecessor], merged_id)))
                    index_pair(left_pos, get_rank((merged_id, symbols[successor])))


class _Codec:
    """Per-worker encoder and decoder for Arrow batches."""

    def __init__(self, model: BytePairModel):
        self._chunks = ChunkCache(model.encode_chunks)
        self._token_bytes = model.token_bytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._chunks.concatenated(texts)
        return to_list_array(ids.view("<i4"), offsets)

    def decode(self, batch: pa.ListArray) -> pa.Array:
        ids = batch.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._token_bytes) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, token_offsets = to_ragged_bytes(self._token_bytes.take(lookup_ids))
        spans = pairwise(
            token_offsets[lengths_to_offsets(batch.value_lengths().to_numpy())].tolist()
        )
        return pa.array(
            [str(data[a:b], "utf-8", "replace") for a, b in spans], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))


class BytePairTokenizer:
    """Encodes and decodes columns exactly as the ``tokenizers`` library does, without a shuffle.

    Rows are processed independently of their other columns, so duplicates are preserved and empty
    input gives empty output. Existing columns pass through, unless overwritten by an output column
    of the same name. Texts are never truncated.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        limit_arrow_batch_size(spark)
        model = BytePairModel.load(tokenizer_file)
        self._codec = WorkerSingleton(spark, lambda: _Codec(model))

    def encode(self, documents_df: DataFrame) -> DataFrame:
        """Tokenize ``text`` into an ``ids`` column. Null or empty text gives an empty array.

        No special tokens are added, but any that appear in the text are mapped to their ids.
        """
        encode_udf = self._function(_Codec.encode, "array<int>")
        return documents_df.withColumn("ids", encode_udf(sanitized_text()))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column, including special tokens.

        Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
        replaced with U+FFFD.
        """
        ids = coalesce(col("ids").try_cast("array<int>"), array())
        return encoded_df.withColumn(
            "decoded", self._function(_Codec.decode, "string")(ids)
        )

    def round_trip(self, documents_df: DataFrame) -> DataFrame:
        """Run ``encode`` followed by ``decode`` in a single Python UDF."""
        round_trip_udf = self._function(
            _Codec.round_trip, "ids array<int>, decoded string"
        )
        return with_fields(
            documents_df, round_trip_udf(sanitized_text()), ["ids", "decoded"]
        )

    def _function(self, method, return_type: str):
        codec = self._codec
        return sliced_udf(
            lambda rows: method(codec.get(), rows), return_type, CHUNKED_SLICE_BYTES
        )
