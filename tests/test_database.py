"""Test the relational warehouse on embedded Derby. All tickers and prices are synthetic."""

import math
import re
import sys
import uuid

import pytest
from py4j.protocol import Py4JJavaError

from barflow.features.trend import with_features
from barflow.plans.database_load import RelationalWarehouse, load_into_database
from barflow.plans.scheduled import run_once
from barflow.schemas import FEATURE_SCHEMA, STORED_BAR_SCHEMA
from barflow.sources.database import DatabaseTable, get_embedded_database_url
from tests.builders import (
    to_csv,
    make_daily_bars,
    make_df,
    collect_records,
    upload_files,
    utc,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def database(spark) -> RelationalWarehouse:
    table_names = (f"t{uuid.uuid4().hex}" for _ in range(2))
    return RelationalWarehouse.at(
        spark, get_embedded_database_url(spark), *table_names, connections=3
    )


def test_values_round_trip_and_repeated_append_adds_only_new_rows(spark, database):
    max_float = sys.float_info.max
    table = database.features
    closes = [
        1 / 3,
        None,
        math.nan,
        math.inf,
        -math.inf,
        max_float,
        -max_float,
        5e-324,
        -0.0,
        0.0,
    ]
    start = utc(2020, 1, 1, 0, 0, 0, 123_456)
    rows = make_daily_bars(
        closes, "O'Å " * 10_000, start, name=" 長" * 2000, volume=2**62
    )
    table.append(make_df(spark, rows[:3]))
    table.append(make_df(spark, rows))
    assert_same_rows(table.read().select(STORED_BAR_SCHEMA.names), make_df(spark, rows))
    assert [
        repr(row["close"]) for row in collect_records(table.read(), "date")
    ] == list(map(repr, closes))
    raw_jdbc_df = spark.read.jdbc(table.url, table.name)
    assert raw_jdbc_df.columns == FEATURE_SCHEMA.names and raw_jdbc_df.count() == len(
        rows
    )


def test_lookback_matches_tickers_exactly_and_deduplicates_retried_rows(
    spark, database
):
    table = database.features
    batch_df = make_df(spark, [{"ticker": "O'A"}, {"ticker": None}])
    assert table.lookback(batch_df).collect() == []
    table.insert(
        make_df(
            spark,
            make_daily_bars(range(30), "O'A") * 2 + make_daily_bars([99] * 90, "O'A "),
        )
    )
    closes = [
        row["close"] for row in collect_records(table.lookback(batch_df), "recency")
    ]
    assert closes == list(range(29, 9, -1))


def test_history_pushes_down_same_queries_for_5_and_500_tickers(
    spark, database, monkeypatch
):
    table = database.features
    original_load = DatabaseTable._load
    reads = []
    table.insert(
        make_df(
            spark,
            [bar for n in range(9) for bar in make_daily_bars(range(200), f"T{n}")],
        )
    )

    def spy_load(self, source: str, **options: str):
        if source.startswith("("):
            reads[-1].append((re.sub(r"barflow_\w+", "", source), options))
        return original_load(self, source, **options)

    monkeypatch.setattr(DatabaseTable, "_load", spy_load)
    for num_tickers in (5, 500):
        reads.append([])
        batch_df = make_df(spark, [{"ticker": f"T{n}"} for n in range(num_tickers)])
        date_ranges_df = batch_df.selectExpr("ticker", "date AS first", "date AS last")
        assert (
            20 * min(num_tickers, 9)
            <= table.history(date_ranges_df).count()
            <= 41 * min(num_tickers, 9)
        )
    assert reads[0] == reads[1]
    assert all(
        "partitionColumn" in options or "MIN(" in source for source, options in reads[0]
    )


def test_reads_subquery_as_table_and_deduplicates_retried_rows(spark, database):
    table = database.features
    table.append(make_df(spark, make_daily_bars([1, 2, 3])))
    query = f'SELECT "date", "close" FROM {table.name} WHERE "close" > 1'
    union_table = DatabaseTable(
        spark, table.url, f"({query} UNION ALL {query}) AS chosen"
    )
    assert sorted(row.close for row in union_table.read().collect()) == [2, 3]


def test_unreachable_database_raises_instead_of_cold_starting(spark):
    table = DatabaseTable(spark, "jdbc:derby:memory:never_created", "stock_data")
    with pytest.raises(Py4JJavaError):
        table.lookback(make_df(spark, [{"ticker": "A"}]))


def test_load_extends_history_rejects_existing_keys_and_upserts_ledger(
    spark, lake, database
):
    bars = make_daily_bars(range(1, 61))
    first_load_time = utc(2021, 1, 1)
    second_load_time = utc(2021, 1, 2)
    upload_files(
        lake, {"A_2020-01.csv": to_csv(bars[:31]), "A_2020-02.csv": to_csv([])}
    )
    load_into_database(lake, database, first_load_time)
    upload_files(
        lake, {"A_2020-01.csv": to_csv(bars[:5]), "A_2020-02.csv": to_csv(bars[31:])}
    )
    for load_time, statuses in (
        (second_load_time, ["already_stored", "ok"]),
        (utc(2022, 1, 1), ["already_stored"]),
    ):
        report = collect_records(
            load_into_database(lake, database, load_time), "file_name"
        )
        assert [row["status"] for row in report] == statuses
        entries = collect_records(database.ledger.read(), "file_name")
        assert [entry["processed_date"] for entry in entries] == [
            first_load_time,
            second_load_time,
        ]
    expected = with_features(make_df(spark, bars)).select(FEATURE_SCHEMA.names)
    assert_same_rows(database.features.read(), expected)


def test_scheduled_job_supports_database_target(spark, database, tmp_path):
    (tmp_path / "vendor.csv").write_text(to_csv(make_daily_bars(range(1, 41))))
    paths = (str(tmp_path / name) for name in ("vendor.csv", "lake", "warehouse"))
    run_once(spark, *paths, target=database)
    assert database.features.read().count() == 31
