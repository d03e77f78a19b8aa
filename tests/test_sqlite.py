"""Test the SQLite-backed warehouse. All tickers, prices and corrupt files are synthetic."""

import math
import sqlite3
import sys
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from barflow.features.trend import with_features
from barflow.plans.database_load import RelationalWarehouse, load_into_database
from barflow.plans.queries import load_lake_into_database
from barflow.plans.sql import LOAD_LAKE_INTO_DATABASE
from barflow.schemas import FEATURE_SCHEMA, STORED_BAR_SCHEMA
from barflow.session import checkpointed, overridden
from barflow.sources.sqlite import (
    SQLITE_SCHEME,
    SqliteTable,
    get_or_create_sqlite_database,
)
from barflow.warehouse.queries import database_append_features, database_lookback_read
from barflow.warehouse.sql import DATABASE_APPEND_FEATURES, DATABASE_LOOKBACK_READ
from barflow.workspace import Workspace
from tests.builders import (
    to_csv,
    make_daily_bars,
    make_df,
    get_physical_plan,
    collect_records,
    upload_files,
    utc,
)
from tests.comparison import assert_same_rows, run_sql

UMASK_SETTING = "fs.permissions.umask-mode"


@pytest.fixture
def url(spark, tmp_path) -> str:
    return get_or_create_sqlite_database(spark, str(tmp_path / "odd #name? 100%"))


@pytest.fixture
def database(spark, url) -> RelationalWarehouse:
    return RelationalWarehouse.at(spark, url, batch_rows=7)


@pytest.fixture
def as_if_on_a_cluster(spark, monkeypatch) -> None:
    """Fake a cluster master URL. Tasks that open the file already run in separate processes."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.invalid:7077")


def test_append_works_on_cluster_without_database_server(
    spark, awkward_dir, as_if_on_a_cluster
):
    actual = database_append_features(spark, awkward_dir)
    assert_same_rows(actual, run_sql(DATABASE_APPEND_FEATURES, awkward_dir))


def test_values_round_trip_and_repeated_append_adds_only_new_rows(spark, url, database):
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
        closes, "O'Å " * 10_000, start, name=" 長\0" * 2000, volume=2**63 - 1
    )
    rows[0] |= {"date": utc(1, 1, 1), "name": "NaN", "volume": None}
    rows[-1] |= {"date": utc(9999, 12, 31, 23, 59, 59, 999_999), "name": "007"}
    assert table.read().collect() == []
    table.append(make_df(spark, rows[:3]))
    table.append(make_df(spark, rows))
    assert_same_rows(table.read().select(STORED_BAR_SCHEMA.names), make_df(spark, rows))
    assert [
        repr(row["close"]) for row in collect_records(table.read(), "date")
    ] == list(map(repr, closes))
    with closing(sqlite3.connect(url.removeprefix(SQLITE_SCHEME))) as connection:
        cursor = connection.execute("SELECT * FROM stock_data")
        assert [column[0] for column in cursor.description] == FEATURE_SCHEMA.names
        assert len(cursor.fetchall()) == len(rows)


def test_append_deduplicates_keys_containing_nulls(spark, database):
    (bar,) = make_daily_bars([1])
    rows = [bar, *(bar | {name: None} for name in ("date", "ticker", "source_file"))]
    rows += [bar | {"ticker": ""}]
    database.features.append(make_df(spark, rows * 2))
    database.features.append(make_df(spark, [row | {"close": 2} for row in rows]))
    assert_same_rows(
        database.features.read().select(STORED_BAR_SCHEMA.names), make_df(spark, rows)
    )


def test_table_is_not_auto_broadcast(spark, database):
    table = database.features
    table.append(make_df(spark, make_daily_bars(range(10))))
    assert "Broadcast" not in get_physical_plan(table.read().join(table.read(), "date"))


def test_lookback_works_on_cluster_without_database_server(
    spark, awkward_dir, as_if_on_a_cluster
):
    actual = database_lookback_read(spark, awkward_dir)
    assert_same_rows(actual, run_sql(DATABASE_LOOKBACK_READ, awkward_dir))


def test_lookback_matches_tickers_exactly_and_counts_retried_rows_once(spark, database):
    table = database.features
    batch_df = make_df(spark, [{"ticker": "O'A"}, {"ticker": None}])
    assert table.lookback(batch_df).collect() == []
    similar_ticker_bars = make_daily_bars([99] * 90, "O'A ") + make_daily_bars(
        [99] * 90, "o'a"
    )
    table.insert(
        make_df(spark, make_daily_bars(range(30), "O'A") * 3 + similar_ticker_bars)
    )
    closes = [
        row["close"] for row in collect_records(table.lookback(batch_df), "recency")
    ]
    assert closes == list(range(29, 9, -1))


def test_lookback_tolerates_invalid_utf8_ticker(spark, database):
    bars = make_df(spark, make_daily_bars([1, 2]))
    database.features.insert(bars)
    # Add a synthetic ticker that is not valid UTF-8.
    batch_df = bars.union(bars.withColumn("ticker", lit(b"A\xff").cast("string")))
    assert [
        row["close"]
        for row in collect_records(database.features.lookback(batch_df), "recency")
    ] == [2, 1]


def test_invalid_utf8_is_stored_and_matched_byte_for_byte(spark, database):
    # The synthetic tickers include two in Latin-1 and the value lossy decoding would map both to.
    tickers = [b"A\xe8", b"A\xe9", "A\ufffd".encode(), b"A\0", b"A", b""]
    bars = spark.createDataFrame(enumerate(tickers), "close int, ticker binary").select(
        "close", col("ticker").cast("string"), lit(utc(2020, 1, 1)).alias("date")
    )
    database.features.insert(bars)
    for df in (database.features.lookback(bars), database.features.read()):
        actual = df.select("close", col("ticker").cast("binary")).collect()
        assert sorted(actual) == list(enumerate(tickers))


def test_history_fetches_only_rows_near_date_range(spark, database):
    bars = make_daily_bars(range(200))
    database.features.insert(make_df(spark, bars))
    ranges_df = make_df(spark, [bars[100], bars[101]]).selectExpr(
        "ticker", "date first", "date last"
    )
    closes = [
        row["close"]
        for row in collect_records(database.features.history(ranges_df), "date")
    ]
    assert closes == list(range(80, 102))


def test_lookback_raises_on_missing_or_corrupt_database(spark, tmp_path):
    (tmp_path / "broken.db").write_text("no database " * 100)
    for name in ("missing.db", "broken.db"):
        table = SqliteTable(spark, f"{SQLITE_SCHEME}{tmp_path / name}", "stock_data")
        with pytest.raises(sqlite3.DatabaseError):
            table.lookback(make_df(spark, [{"ticker": "A"}]))


@pytest.mark.parametrize(("umask", "mode"), [("002", 0o664), ("077", 0o600)])
def test_new_database_respects_configured_umask(spark, tmp_path, umask, mode):
    with overridden(spark, {UMASK_SETTING: umask}):
        db_path = Path(
            get_or_create_sqlite_database(spark, str(tmp_path)).removeprefix(
                SQLITE_SCHEME
            )
        )
    assert db_path.stat().st_mode & 0o777 == mode


def test_existing_database_keeps_permissions_and_rows(spark, url, database):
    db_path = Path(url.removeprefix(SQLITE_SCHEME))
    database.features.insert(make_df(spark, make_daily_bars([1, 2])))
    db_path.chmod(0o600)
    with overridden(spark, {UMASK_SETTING: "002"}):
        assert get_or_create_sqlite_database(spark, str(db_path.parent)) == url
    assert db_path.stat().st_mode & 0o777 == 0o600
    assert [
        row["close"] for row in collect_records(database.features.read(), "date")
    ] == [1, 2]


def test_lake_load_works_on_cluster_without_database_server(
    spark, awkward_dir, as_if_on_a_cluster
):
    actual = load_lake_into_database(spark, awkward_dir)
    assert_same_rows(actual, run_sql(LOAD_LAKE_INTO_DATABASE, awkward_dir))


def test_database_respects_umask_when_lake_is_written_first(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    # A cached file system would keep the umask that the session started with.
    with overridden(
        spark, {UMASK_SETTING: "007", "fs.file.impl.disable.cache": "true"}
    ):
        upload_files(workspace.lake, {"A_2020-01.csv": to_csv(make_daily_bars([1]))})
        db_path = Path(workspace.database.features.url.removeprefix(SQLITE_SCHEME))
    assert db_path.parent.stat().st_mode & 0o777 == 0o770
    assert db_path.stat().st_mode & 0o777 == 0o660


def test_incremental_load_extends_history_rejects_existing_keys_and_upserts_ledger(
    spark, lake, database
):
    bars = make_daily_bars(range(1, 61))
    first_run = utc(2021, 1, 1)
    second_run = utc(2021, 1, 2)
    upload_files(
        lake, {"A_2020-01.csv": to_csv(bars[:31]), "A_2020-02.csv": to_csv([])}
    )
    load_into_database(lake, database, first_run)
    upload_files(
        lake, {"A_2020-01.csv": to_csv(bars[:5]), "A_2020-02.csv": to_csv(bars[31:])}
    )
    for run_time, statuses in (
        (second_run, ["already_stored", "ok"]),
        (utc(2022, 1, 1), ["already_stored"]),
    ):
        report = collect_records(
            load_into_database(lake, database, run_time), "file_name"
        )
        assert [row["status"] for row in report] == statuses
        entries = collect_records(database.ledger.read(), "file_name")
        assert [entry["processed_date"] for entry in entries] == [first_run, second_run]
    expected = with_features(make_df(spark, bars)).select(FEATURE_SCHEMA.names)
    assert_same_rows(database.features.read(), expected)


def test_load_detects_existing_keys_without_broadcasting_bars(
    spark, lake, database, monkeypatch
):
    bars = make_daily_bars(range(1, 11))
    plan_lines = []

    def capture_plan_and_checkpoint(df):
        plan_lines.extend(get_physical_plan(df).splitlines())
        return checkpointed(df)

    monkeypatch.setattr(
        "barflow.plans.database_load.checkpointed", capture_plan_and_checkpoint
    )
    database.features.insert(make_df(spark, bars[:5]))
    upload_files(lake, {"A_2020-01.csv": to_csv(bars)})
    report = load_into_database(lake, database)
    assert [row.status for row in report.collect()] == ["already_stored"]
    (join_by_key,) = (line for line in plan_lines if "Join" in line and "date#" in line)
    assert "Broadcast" not in join_by_key
