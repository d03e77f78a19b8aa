"""Test that each pipeline stage passes its filtered and transformed output to the next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

import corpus_pipeline
from barflow.session import stage_to_parquet
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

CONFLICTING_COLUMNS = [
    "score",
    "exact_repeats",
    "near_repeats",
    "kept",
    "keeper",
    "key",
    "ids",
    "length",
]


def write_tables(spark: SparkSession, data_dir, rows, labels) -> DataFrame:
    df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    df = with_conflicting_columns(
        df.withColumn("lang", lit(None).cast("string")), CONFLICTING_COLUMNS
    )
    df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def collect_stage_results(
    spark: SparkSession, input_df: DataFrame, data_dir
) -> list[list]:
    results, stage_df = [], input_df
    for name, stage in corpus_pipeline.STAGES:
        stage_df = stage_to_parquet(stage(spark, stage_df, str(data_dir)), name)
        assert stage_df.dtypes == input_df.dtypes or name == "packing"
        results.append(stage_df.collect())
    return results


def test_removes_only_low_quality_documents_and_duplicates(spark, tmp_path):
    clean = {n: f"{prose(n, 100)}\nA footer on every page" for n in range(20)}
    # Synthetic texts, deliberately corrupted for this test.
    corrupted = {n: prose(n, 100).replace(" ", "### ") for n in range(20, 40)}
    duplicates = {40: clean[1], 41: f"A few more words {clean[2]}"}
    labels = [(n, int(n in clean)) for n in range(40)]
    df = write_tables(spark, tmp_path, (clean | corrupted | duplicates).items(), labels)
    results = collect_stage_results(spark, df, tmp_path)
    doc_ids_by_stage = [sorted(row.doc_id for row in rows) for rows in results]
    assert doc_ids_by_stage == [[*clean, 40, 41], [*clean, 41], [*clean], [*clean]]
    assert [row.doc_id for row in results[2] if "footer" in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in results[2])


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows()
    scored, cleaned, deduplicated, packed = collect_stage_results(
        spark, write_tables(spark, tmp_path, rows, []), tmp_path
    )
    # Deduplication drops the duplicate row and four of the five texts without words.
    assert len(scored) == len(cleaned) == len(rows) == len(deduplicated) + 5
    assert all(
        row[name] == "clash" for row in deduplicated for name in CONFLICTING_COLUMNS
    )
    assert sum(piece.piece == 0 for piece in packed) == len(deduplicated)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
