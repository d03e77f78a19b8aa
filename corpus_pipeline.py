"""Build training sequences from raw documents: filter by quality, deduplicate, and pack.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last return the columns of ``documents``. Each stage's output is written to shared storage as
Parquet and read back, so losing an executor only requires recomputing part of one stage.

Empty input produces empty output. Columns other than ``doc_id``, ``text`` and ``n_chars`` pass
through unchanged, regardless of name or content. Null text is treated as empty, and text is never
truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from barflow.llm.line_dedup import deduplicate_lines
from barflow.llm.near_duplicates import drop_near_duplicates
from barflow.llm.packing import pack_documents
from barflow.llm.quality import keep_good_documents
from barflow.llm.queries import (
    QUALITY_THRESHOLD,
    WORD_TOKENIZER,
    train_quality_classifier,
)
from barflow.llm.tasks import unique_column_name
from barflow.llm.tokenizer import resolve_tokenizer_path
from barflow.session import stage_to_parquet
from barflow.sources.dataset import table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``labels`` and drop documents scoring below the quality threshold.

    Documents scoring exactly the threshold are kept. Duplicate rows are kept or dropped together.
    If there are no labels, all documents are kept.
    """
    return keep_good_documents(
        docs, train_quality_classifier(docs, sf_dir), QUALITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed when the text changes. Rows with the same id and text count as one
    document, and documents with a null id are ordered last.
    """
    count_cols = unique_column_name(docs, "exact_repeats"), unique_column_name(
        docs, "near_repeats"
    )
    is_changed = col(count_cols[0]) + col(count_cols[1]) > 0
    return (
        deduplicate_lines(docs, count_names=count_cols)
        .withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
        .filter(~is_changed | col("text").rlike(r"\S"))
        .drop(*count_cols)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the chunks of token ids into 2,048-token sequences."""
    return pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality_filter", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    df = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        df = stage_to_parquet(stage(spark, df, sf_dir), name)
    return df
