"""Exact BPE token counts that skip merging for pre-tokens known to encode as a single token."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from barflow.llm.bpe import BytePairModel
from barflow.llm.tasks import (
    WorkerSingleton,
    limit_arrow_batch_size,
    sliced_udf,
    sanitized_text,
)
from barflow.llm.tokenizer import CHUNKED_SLICE_BYTES, ChunkCache


def find_single_token_strings(model: BytePairModel) -> frozenset[str]:
    """Return the vocabulary strings that encode as one token, verified by running BPE on each.

    Being in the vocabulary is not enough: lower-rank merges may split a string differently.
    """
    vocab = list(model.ids)
    return frozenset(
        token for token, ids in zip(vocab, model.merge(vocab)) if len(ids) == 1
    )


def count_chunks(
    model: BytePairModel, whole: frozenset[str], chunks: Sequence[str]
) -> list[int]:
    """Count the tokens in each text chunk. Special tokens and strings in ``whole`` count as one."""
    splits = [model.split(chunk) for chunk in chunks]
    to_merge = list(
        {part for parts in splits for part in parts if isinstance(part, str)} - whole
    )
    token_counts = dict(zip(to_merge, map(len, model.merge(to_merge))))
    return [sum([token_counts.get(part, 1) for part in parts]) for parts in splits]


def count_tokens(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, using a byte-level BPE tokenizer.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that
    appears literally in the text counts as one. Null or empty text has zero bytes and tokens. There
    is one output row per input row, so duplicates are preserved and empty input gives empty output.
    Existing ``n_bytes`` and ``n_tokens`` columns are overwritten; all others pass through unchanged.
    """
    limit_arrow_batch_size(documents_df.sparkSession)
    model = BytePairModel.load(tokenizer_file)
    count_fn = partial(count_chunks, model, find_single_token_strings(model))
    cache = WorkerSingleton(documents_df.sparkSession, lambda: ChunkCache(count_fn))
    count_udf = sliced_udf(
        lambda texts: cache.get().summed(texts), "long", CHUNKED_SLICE_BYTES
    )
    return documents_df.withColumns(
        {
            "n_bytes": octet_length(sanitized_text()).cast("long"),
            "n_tokens": count_udf(sanitized_text()),
        }
    )
