"""Document quality classification using a small byte-level convolutional network.

Each document is split into overlapping chunks. Each filter is convolved over a chunk's bytes and
max-pooled over each half of the chunk. A hidden layer scores the chunk from the larger of the two
maxima and their absolute difference, which is zero for repetitive text regardless of its content.
Chunk logits are averaged into one probability, so one bad line cannot dominate a long document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from barflow.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from barflow.llm.tasks import (
    limit_arrow_batch_size,
    document_id,
    sliced_udf,
    sanitized_text,
)

CHUNK_BYTES = 67
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 32

# Padding symbol for documents shorter than one chunk, outside the range of byte values.
_PADDING = 256
# Number of chunks convolved at once, sized to keep the feature maps in the CPU cache.
_CHUNKS_PER_BLOCK = 64

_BATCH_ROWS, _BATCH_CHUNKS_PER_ROW = 64, 5
_LEARNING_RATE, _ADAM_DECAYS = 0.01, (0.9, 0.99)


class ByteNetwork(NamedTuple):
    """Network weights, about 140 kB. Each filter has one weight per symbol and kernel position."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random weights with a zero output layer, so every text scores 0.5."""
        weights = (
            rng.normal(0, 0.2, (FILTER_BYTES, _PADDING + 1, FILTERS)) - 0.2,
            rng.normal(0, FILTERS**-0.5, (2 * FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is high quality, using the full text."""
        data, offsets = to_ragged_bytes(texts)
        counts = required_chunk_counts(np.diff(offsets))
        starts, ends = spread_chunks(offsets, counts)
        chunk_logits = np.empty(len(starts))
        for block_start in range(0, len(starts), _CHUNKS_PER_BLOCK):
            block = slice(block_start, block_start + _CHUNKS_PER_BLOCK)
            maxima = self._responses(
                _extract_symbols(data, starts[block], ends[block])
            ).max(axis=1)
            chunk_logits[block] = self._units(_pool_features(maxima)) @ self.output
        return _sigmoid(
            np.add.reduceat(chunk_logits, lengths_to_offsets(counts)[:-1]) / counts
            + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute mean log loss gradients. Each labelled row must have equally many ``chunks``."""
        feature_maps = self._responses(chunks)
        maxima = feature_maps.max(axis=1)
        pooled = _pool_features(maxima)
        activations = self._units(pooled)
        logits = (activations @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias

        grad_chunk_logits = np.repeat(
            _sigmoid(logits) - labels, len(chunks) // len(labels)
        ) / len(chunks)
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (activations > 0)
        grad_larger, grad_abs_diff = np.hsplit(grad_hidden @ self.hidden.T, 2)
        is_larger = np.stack([maxima[0] >= maxima[1], maxima[0] < maxima[1]])
        grad_maxima = np.where(is_larger, grad_larger + grad_abs_diff, -grad_abs_diff)
        max_positions = feature_maps.argmax(axis=1)
        max_positions[1] += feature_maps.shape[1]
        grad_filters = np.empty_like(self.filters)
        chunk_indices = np.arange(len(chunks))[:, None]
        for kernel_pos, grad_slice in enumerate(grad_filters):
            flat_indices = chunks[
                chunk_indices, max_positions + kernel_pos
            ] * FILTERS + np.arange(FILTERS)
            grad_slice.flat = np.bincount(
                flat_indices.ravel(), grad_maxima.ravel(), grad_slice.size
            )
        grad_output = grad_chunk_logits @ activations
        grad_output_bias = grad_chunk_logits.sum(keepdims=True)
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            grad_output,
            grad_output_bias,
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Convolve ``chunks`` into feature maps with axes (half, position, chunk, filter)."""
        symbols = np.ascontiguousarray(chunks.T, np.intp)
        num_positions = CHUNK_BYTES - FILTER_BYTES + 1
        feature_maps = self.filters[0].take(symbols[:num_positions], axis=0)
        for kernel_pos in range(1, FILTER_BYTES):
            feature_maps += self.filters[kernel_pos].take(
                symbols[kernel_pos : kernel_pos + num_positions], axis=0
            )
        return feature_maps.reshape(2, -1, len(chunks), FILTERS)

    def _units(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def required_chunk_counts(lengths: np.ndarray) -> np.ndarray:
    """Return the number of chunks each text needs to cover every ``FILTER_BYTES``-byte window."""
    overlap = FILTER_BYTES - 1
    return np.maximum(-((overlap - lengths) // (CHUNK_BYTES - overlap)), 1)


def spread_chunks(
    offsets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Space ``counts`` chunks evenly over each text; return chunk starts and their texts' ends."""
    max_starts = np.repeat(np.maximum(np.diff(offsets) - CHUNK_BYTES, 0), counts)
    relative_starts = (
        concat_ranges(0, counts)
        * max_starts
        // np.repeat(np.maximum(counts - 1, 1), counts)
    )
    return np.repeat(offsets[:-1], counts) + relative_starts, np.repeat(
        offsets[1:], counts
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    chunks_per_row: int = 30,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from text, joining on ``doc_id``.

    Training uses at most ``sample_rows`` labelled documents, sampled by id hash, and at most
    ``chunks_per_row`` evenly spaced chunks from each: 32 MB by default. Labels with a null id or a
    value other than 0 or 1 are ignored, and multiple labels for one id are averaged. If there are
    no labelled documents, every text scores 0.5.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy(document_id())
        .agg(avg("quality").alias("label"))
        .join(documents.select(document_id()).distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(sample_rows)
    )
    sample_chunks_udf = sliced_udf(
        lambda texts: _sample_chunks(texts, chunks_per_row), "binary"
    )
    sample = (
        documents.select(document_id(), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", sample_chunks_udf(sanitized_text()).alias("chunks"))
        .distinct()
        .orderBy(xxhash64("doc_id", "chunks"))
        .limit(sample_rows)
        .toArrow()
    )
    data, offsets = to_ragged_bytes(sample["chunks"].combine_chunks())
    chunks = data.view(np.uint16).reshape(-1, CHUNK_BYTES)
    offsets = offsets // (2 * CHUNK_BYTES)
    return _train(
        chunks, offsets, sample["label"].to_numpy(), steps, np.random.default_rng(seed)
    )


def quality_score(model: ByteNetwork) -> Column:
    """Return the probability that a document is high quality, based only on its full ``text``."""
    return sliced_udf(model.probabilities, "double")(sanitized_text())


def score_quality(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add each document's quality ``score`` between 0 and 1, without a shuffle.

    Null and empty texts are scored as one chunk of padding. Texts are never truncated. Rows are
    scored independently, so duplicates are preserved and empty input gives empty output. Other
    columns pass through unchanged, but an existing ``score`` is replaced.
    """
    limit_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("score", quality_score(model))


def keep_good_documents(
    documents: DataFrame, model: ByteNetwork, threshold: float
) -> DataFrame:
    """Return the unchanged rows that ``score_quality`` scores at or above ``threshold``."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.filter(quality_score(model) >= threshold)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _pool_features(maxima: np.ndarray) -> np.ndarray:
    return np.hstack(
        [np.maximum(*maxima), np.abs(maxima[0] - maxima[1])], dtype=np.float64
    )


def _extract_symbols(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    byte_indices = starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = byte_indices < ends[:, None]
    symbols = np.full(byte_indices.shape, _PADDING, np.uint16)
    symbols[in_bounds] = data[byte_indices[in_bounds]]
    return symbols


def _sample_chunks(texts: pa.Array, max_chunks: int) -> pa.Array:
    data, offsets = to_ragged_bytes(texts)
    counts = np.minimum(required_chunk_counts(np.diff(offsets)), max_chunks)
    symbols = _extract_symbols(data, *spread_chunks(offsets, counts))
    return to_binary_array(symbols.ravel(), lengths_to_offsets(counts) * CHUNK_BYTES)


def _train(
    chunks: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> ByteNetwork:
    """Train with Adam on random mini-batches of chunks, decaying the learning rate to zero."""
    network = ByteNetwork.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    beta1, beta2 = _ADAM_DECAYS
    for step in range(1, steps + 1 if len(labels) else 0):
        batch_rows = rng.integers(len(labels), size=_BATCH_ROWS)
        chunk_rows = np.repeat(batch_rows, _BATCH_CHUNKS_PER_ROW)
        batch_chunks = chunks[
            rng.integers(offsets[chunk_rows], offsets[chunk_rows + 1])
        ]
        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * (step - 1) / steps)
        learning_rate *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        gradients = network.gradients(batch_chunks, labels[batch_rows])
        for weight, first_moment, second_moment, gradient in zip(
            network, first_moments, second_moments, gradients
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
