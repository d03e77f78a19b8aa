"""Named queries that apply each operator to a full table with production settings.

Each takes a directory containing ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
Tokenizer files are loaded from the directory set by TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from barflow.llm.bpe import BytePairTokenizer
from barflow.llm.embedding_dedup import find_near_duplicate_vectors
from barflow.llm.language_model import LanguageModel
from barflow.llm.line_dedup import deduplicate_lines
from barflow.llm.near_duplicates import assign_duplicate_classes
from barflow.llm.packing import pack_documents
from barflow.llm.quality import ByteNetwork, fit_quality_model, score_quality
from barflow.llm.token_counts import count_tokens
from barflow.llm.token_store import TokenStore
from barflow.llm.tokenizer import resolve_tokenizer_path
from barflow.llm.vector_search import find_nearest_neighbours
from barflow.session import new_work_dir
from barflow.sources.dataset import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_LIMIT = 1024
LANGUAGE_MODEL_FOLDS, QUALITY_FOLDS = 10, 5
QUALITY_THRESHOLD = 0.3


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under an n-gram model fit on 90% of the corpus."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", held_out(LANGUAGE_MODEL_FOLDS)
    )
    model = LanguageModel.fit(documents.filter(~col("held_out")))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels of 80% of the ids."""
    documents = _read_documents(spark, data_dir)
    return score_quality(
        documents, train_quality_classifier(documents, data_dir)
    ).select(
        "doc_id",
        held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    return deduplicate_lines(_read_documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes and flag the document to keep in each."""
    return assign_duplicate_classes(_read_documents(spark, data_dir)).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    checksum = crc32("ids").alias("ids_crc32")
    tokenizer_file = resolve_tokenizer_path(WORD_TOKENIZER)
    return pack_documents(
        _read_documents(spark, data_dir), tokenizer_file, payload=[checksum]
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all token ids in binary shards, and read each document back through the index."""
    store_dir = new_work_dir(spark, "token-store")
    tokenizer_file = resolve_tokenizer_path(WORD_TOKENIZER)
    store = TokenStore.write(
        _read_documents(spark, data_dir), store_dir, tokenizer_file, end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.fetch_all().select("doc_id", "start", "n_tokens", checksum)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and decoded text."""
    tokenizer = BytePairTokenizer(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    return tokenizer.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 1,024-token context limit."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    over_limit = (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.95 and group them into connected components."""
    embeddings = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return find_near_duplicate_vectors(embeddings).drop("embedding")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = _table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def held_out(num_folds: int) -> Column:
    """Return whether a row is held out of training: its id hashes to fold 0 or is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def train_quality_classifier(documents: DataFrame, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on ``documents``, excluding held-out labels."""
    labels = _table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~held_out(QUALITY_FOLDS)))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")
