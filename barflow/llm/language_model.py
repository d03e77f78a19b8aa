"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, without pruning. The hash space is partitioned into
shards of bounded size, each with its own filter. A small model is broadcast, so scoring needs no
shuffle. Otherwise the distinct n-grams of each block of texts are shuffled to their shards for
lookup. Both paths query the same filters and produce the same scores.

Texts are split on ASCII whitespace, ASCII letters are lowercased, and one end token is appended.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, octet_length, struct, zeroifnull
from pyspark.sql.types import StructType

from barflow.llm import bloom
from barflow.llm.arrays import (
    bounded_slices,
    to_ragged_bytes,
    from_byte_planes,
    coalesce_arrays,
    mix64,
    row_sums,
    run_offsets,
    scale_hashes,
    to_byte_planes,
    hash_words,
)
from barflow.llm.tasks import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    to_struct_array,
    iter_key_runs,
    cogroup_lookup,
    sliced_udf,
    unique_column_name,
    sanitized_text,
    with_fields,
)
from barflow.session import stage_to_parquet

MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# Each shard is sized for the n-grams of one order in this much text, about two million.
TEXT_BYTES_PER_SHARD = 12 * 1024 * 1024

_MAX_BROADCAST_SHARDS = 512
_KEYS_PER_FLUSH = 2_000_000
_KEYS_PER_BATCH = 250_000
_BLOCK_BYTES = 8 * 1024 * 1024
_PSEUDOCOUNT = 0.1

# A word's key is its 64-bit hash with the lowest bit set. Higher-order keys need only 48 bits: they
# are only looked up in the Bloom filter, whose false positive rate far exceeds the collision rate.
_WORD_BIT = np.uint64(1)
_NGRAM_BITS = np.uint64(0xFFFFFFFFFFFF0000)
_END, _BEFORE_TEXT = np.uint64(1), np.uint64(0)

_SCORE_NAMES = ("n_tokens", "n_known", "base_score", "score")
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_SHARD_SCHEMA = (
    "shard long, filter binary, words binary, counts binary, tokens long, types long"
)


class Smoothing(NamedTuple):
    """Parameters for interpolating with the next lower order, down to add-0.1 smoothed unigrams.

    A context that was seen c times gets the weight ``weight * c / (c + half_weight_count)``.
    """

    weight: float = 0.2
    half_weight_count: float = 1.0


class _Shard(NamedTuple):
    """A Bloom filter and the exact word counts needed for the unigram baseline."""

    filter: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, filter_bytes: bytes, word_bytes: bytes, count_bytes: bytes) -> "_Shard":
        count_dtype = (
            f"<u{8 * len(count_bytes) // len(word_bytes) if word_bytes else 1}"
        )
        return cls(
            *map(
                np.frombuffer,
                (filter_bytes, word_bytes, count_bytes),
                ("<u8", "<u8", count_dtype),
            )
        )

    def answer(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's quantized count in the low byte, with any exact word count above it."""
        packed_counts = bloom.probe_levels(self.filter, keys).astype(np.int64)
        word_indices = np.flatnonzero(keys & _WORD_BIT if len(self.words) else ())
        positions = np.searchsorted(self.words[:-1], keys[word_indices])
        in_vocab = self.words[positions] == keys[word_indices]
        packed_counts[word_indices[in_vocab]] |= (
            self.counts[positions[in_vocab]].astype(np.int64) << 8
        )
        return packed_counts


class _Scorer(NamedTuple):
    order: int
    tokens: int
    types: int
    smoothing: Smoothing

    def scores(
        self, texts: pa.Array, answer: Callable[[np.ndarray], np.ndarray]
    ) -> pa.StructArray:
        """Score texts, calling ``answer`` once with their distinct keys in ascending order."""
        ngrams, offsets = _ngram_keys(texts, self.order)
        keys, inverse = np.unique(ngrams, return_inverse=True)
        packed_counts = answer(keys)[inverse]
        counts = bloom.dequantize_levels(packed_counts & 0xFF)
        exact_counts = packed_counts[0] >> 8
        normalizer = self.tokens + _PSEUDOCOUNT * (self.types + 1)
        probability = (counts[0] + _PSEUDOCOUNT) / normalizer
        weight, half_weight_count = self.smoothing
        for lower_order, higher_order in pairwise(counts):
            context = np.roll(lower_order, 1)
            context[offsets[:-1]] = counts[0, -1]
            # An n-gram's count cannot exceed that of its prefix or suffix. Clamping to that bound
            # removes many false positives.
            np.minimum(higher_order, np.minimum(context, lower_order), out=higher_order)
            probability += (
                weight
                * (higher_order - context * probability)
                / (context + half_weight_count)
            )
        return to_struct_array(
            n_tokens=np.diff(offsets),
            n_known=row_sums(exact_counts > 0, offsets),
            base_score=np.add.reduceat(
                np.log10((exact_counts + _PSEUDOCOUNT) / normalizer), offsets[:-1]
            ),
            score=np.add.reduceat(np.log10(np.minimum(probability, 1)), offsets[:-1]),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sharded Bloom filters, with the training token count and vocabulary size (``types``)."""

    shards: DataFrame
    shard_count: int
    order: int
    tokens: int
    types: int
    size_bytes: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 2,
        bits_per_entry: int = bloom.BITS_PER_ENTRY,
        text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    ) -> "LanguageModel":
        """Count all n-grams up to ``order`` in the ``text`` column, without truncation.

        A null text is treated as empty and adds one end token, and duplicate rows each count.
        Counts are pre-aggregated before the shuffle, so frequent words do not cause skew.
        """
        limit_arrow_batch_size(documents.sparkSession)
        text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 1
        shard_count = ceil(text_bytes * max(order - 1, 1) / text_bytes_per_shard)
        shards = stage_to_parquet(
            documents.select(sanitized_text().alias("text"))
            .mapInArrow(
                partial(_count_ngrams, order, shard_count),
                "shard long, keys binary, counts binary",
            )
            .repartitionById(shard_count, col("shard").cast("int"))
            .mapInArrow(partial(_build_shard, bits_per_entry), _SHARD_SCHEMA),
            "language-model",
        )
        shard_bytes = length("filter") + length("words") + length("counts")
        totals = shards.agg(
            *(zeroifnull(F.sum(column)) for column in ("tokens", "types", shard_bytes))
        )
        return cls(shards, shard_count, order, *totals.first())

    def score(
        self,
        documents: DataFrame,
        smoothing: Smoothing = Smoothing(),
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Add ``score``, the log10 probability of each full ``text`` under the model.

        Also adds ``n_tokens``, the token count; ``n_known``, the in-vocabulary token count; and
        ``base_score``, the log10 probability under exact unigram counts with add-0.1 smoothing.

        A null or empty text is scored as a single end token, and a model trained on no texts gives
        the score 0. Each row is scored independently, so duplicates are preserved and empty input
        gives empty output. Other columns pass through unchanged unless an output column has the
        same name.
        """
        scorer = _Scorer(self.order, self.tokens, self.types, smoothing)
        if (
            self.size_bytes > max_broadcast_bytes
            or self.shard_count > _MAX_BROADCAST_SHARDS
        ):
            return self._score_by_shuffle(documents, scorer)
        sc = documents.sparkSession.sparkContext
        shard_rows = self.shards.select(
            "shard", "filter", "words", "counts"
        ).toLocalIterator()
        shards = {shard_id: sc.broadcast(arrays) for shard_id, *arrays in shard_rows}
        lookup_counts = partial(_query_broadcast_shards, shards)
        score_udf = sliced_udf(
            partial(scorer.scores, answer=lookup_counts),
            _SCORES_SCHEMA,
            SLICE_BYTES // 2,
        )
        return with_fields(documents, score_udf(sanitized_text()), _SCORE_NAMES)

    def _score_by_shuffle(self, documents: DataFrame, scorer: _Scorer) -> DataFrame:
        # Materialize the blocks so lookup and scoring see the same ones even if tasks are retried.
        block_id = sliced_udf(_BlockIdGenerator(), "long", _BLOCK_BYTES)(
            sanitized_text()
        ).alias("block")
        blocks = stage_to_parquet(
            documents.select(block_id, struct("*").alias("row")), "scoring-blocks"
        )
        texts = blocks.withColumn("text", col("row.text")).withColumn(
            "text", sanitized_text()
        )
        requests = texts.drop("row").mapInArrow(
            partial(_build_shard_requests, self.order, self.shard_count),
            "shard long, keys binary, block long",
        )
        responses = cogroup_lookup(
            self.shards,
            requests,
            "shard",
            _make_shard_lookup,
            "block long, keys binary, answers binary",
        )
        scores_col = unique_column_name(documents, "scores")
        schema = StructType([texts.schema["row"]]).add(
            scores_col, StructType.fromDDL(_SCORES_SCHEMA)
        )
        scored = (
            texts.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(
                lambda rows, counts: _score_block(scorer, scores_col, rows, counts),
                schema,
            )
        )
        return with_fields(
            scored.select("row.*", scores_col), col(scores_col), _SCORE_NAMES
        ).drop(scores_col)


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token for every order, and the text offsets."""
    words, offsets = hash_words(pc.ascii_lower(texts))
    ngrams = np.empty((order, len(words) + len(texts)), np.uint64)
    ngrams[0] = np.insert(words | _WORD_BIT, offsets[1:], _END)
    offsets += np.arange(len(offsets))
    for seed, (lower_order, higher_order) in enumerate(pairwise(ngrams)):
        context = np.roll(lower_order, 1)
        context[offsets[:-1]] = _BEFORE_TEXT
        higher_order[:] = mix64(mix64(context, seed) + ngrams[0]) & _NGRAM_BITS
    return ngrams, offsets


def _group_by_shard(
    shard_count: int, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack keys and their columns into one row per shard. Keys must be in ascending order."""
    shard_ids = scale_hashes(keys, shard_count)
    offsets = run_offsets(shard_ids)
    packed = {
        name: to_byte_planes(column, offsets)
        for name, column in {"keys": keys, **columns}.items()
    }
    return pa.record_batch({"shard": shard_ids[offsets[:-1]], **packed})


def _count_ngrams(
    order: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngrams = (
        _ngram_keys(batch["text"][rows], order)[0].ravel()
        for batch in batches
        for rows in bounded_slices(to_ragged_bytes(batch["text"])[1], SLICE_BYTES)
    )
    for buffer in coalesce_arrays(ngrams, _KEYS_PER_FLUSH):
        keys, counts = np.unique(buffer, return_counts=True)
        for start in range(0, len(keys), _KEYS_PER_BATCH):
            batch_slice = slice(start, start + _KEYS_PER_BATCH)
            yield _group_by_shard(
                shard_count, keys[batch_slice], counts=counts[batch_slice]
            )


def _build_shard(
    bits_per_entry: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build this task's shard, aggregating incrementally so memory scales with distinct keys."""
    keys = counts = np.empty(0, np.uint64)
    partial_counts = (
        np.column_stack(
            [from_byte_planes(batch[name][rows]) for name in ("keys", "counts")]
        )
        for batch in batches
        for rows in bounded_slices(to_ragged_bytes(batch["keys"])[1], SLICE_BYTES)
    )
    for buffer in coalesce_arrays(partial_counts, _KEYS_PER_FLUSH // 2):
        keys = np.append(keys, buffer[:, 0])
        counts = np.append(counts, buffer[:, 1])
        sort_order = np.argsort(keys)
        run_starts = run_offsets(keys[sort_order])[:-1]
        keys = keys[sort_order[run_starts]]
        counts = np.add.reduceat(counts[sort_order], run_starts)
    is_word = keys & _WORD_BIT != 0
    words = keys[is_word]
    word_counts = counts[is_word]
    shard = {
        "shard": TaskContext.get().partitionId(),
        "filter": bloom.build_filter(
            keys, counts.view(np.int64), bits_per_entry
        ).tobytes(),
        "words": words.tobytes(),
        "counts": word_counts.astype(
            np.min_scalar_type(word_counts.max(initial=0))
        ).tobytes(),
        "tokens": int(word_counts.sum()),
        "types": len(words),
    }
    yield pa.RecordBatch.from_pylist([shard])


def _query_broadcast_shards(
    shards: dict[int, Broadcast], keys: np.ndarray
) -> np.ndarray:
    shard_ids = scale_hashes(keys, len(shards))
    spans = pairwise(run_offsets(shard_ids))
    return np.concatenate(
        [
            _Shard.of(*shards[shard_ids[start]].value).answer(keys[start:end])
            for start, end in spans
        ]
    )


class _BlockIdGenerator:
    """Assigns each batch of texts a block id that is unique across calls and tasks."""

    calls = 0

    def __call__(self, texts: pa.Array) -> np.ndarray:
        self.calls += 1
        return np.full(len(texts), TaskContext.get().partitionId() << 32 | self.calls)


def _build_shard_requests(
    order: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, rows in iter_key_runs(batch, "block"):
            keys = np.sort(_ngram_keys(rows["text"], order)[0], axis=None)
            requests = _group_by_shard(shard_count, keys[run_offsets(keys)[:-1]])
            yield requests.append_column(
                "block", pa.array(np.full(requests.num_rows, block_id))
            )


def _make_shard_lookup(
    held: pa.RecordBatch,
) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    shard = _Shard.of(*(held[name][0].as_py() for name in _Shard._fields))

    def lookup_counts(requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = to_ragged_bytes(requests["keys"])[1] // 8
        packed_counts = to_byte_planes(
            shard.answer(from_byte_planes(requests["keys"])), offsets
        )
        yield requests.select(["block", "keys"]).append_column("answers", packed_counts)

    return lookup_counts


def _score_block(
    scorer: _Scorer, scores_col: str, rows: pa.Table, counts: pa.Table
) -> pa.Table:
    keys, first_indices = np.unique(
        from_byte_planes(counts["keys"].combine_chunks()), return_index=True
    )
    packed_counts = from_byte_planes(counts["answers"].combine_chunks()).view(np.int64)[
        first_indices
    ]
    texts = rows["text"].combine_chunks()
    scores = scorer.scores(
        texts, lambda query_keys: packed_counts[np.searchsorted(keys, query_keys)]
    )
    return pa.table({"row": rows["row"], scores_col: scores})
