"""Test checkpointing and staging of intermediate results in the shared directory."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count

from barflow import session
from barflow.operators import scans
from barflow.session import (
    checkpoint_with_metrics,
    overridden,
    sized_for,
    stage_to_parquet,
)


@pytest.mark.parametrize("patience", [5, -1])
@pytest.mark.parametrize(("size", "total"), [(0, None), (100, 4950)])
def test_checkpoint_returns_aggregate_metrics(
    spark, monkeypatch, patience, size, total
):
    monkeypatch.setattr(session, "_OBSERVATION_SECONDS", patience)
    df, *metrics = checkpoint_with_metrics(
        spark.range(size).distinct(), count("*"), F.sum("id")
    )
    assert metrics == [df.count(), total]


def test_small_input_writes_one_file_per_core_regardless_of_shuffle_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "40"}), sized_for(
        spark, 1000
    ):
        staged_df = stage_to_parquet(spark.range(1000).repartition(40, "id"), "numbers")
    assert len(staged_df.inputFiles()) == spark.sparkContext.defaultParallelism
    assert staged_df.count() == 1000


def test_exclusive_scan_preserves_order_across_levels(spark, monkeypatch):
    monkeypatch.setattr(scans, "FAN_IN", 3)
    words = ("abcdefghijklmnopqrst", "x")
    rows = [
        (word, position, letter)
        for word in words
        for position, letter in enumerate(word)
    ]
    letters_df = spark.createDataFrame(rows, "word string, place long, value string")
    scanned_df = scans.with_exclusive_scan(
        letters_df, ["word"], lambda values: array_join(values, ""), 20
    )
    expected = [(*row, row[0][: row[1]]) for row in rows]
    assert (
        sorted(scanned_df.select(*letters_df.columns, "earlier").collect()) == expected
    )
