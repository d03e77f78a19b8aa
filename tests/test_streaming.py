"""Tests for streaming jobs when a micro-batch is replayed, as after a crash before its commit."""

from unittest.mock import Mock

import pytest

from barflow.schemas import INCOMING_BAR_SCHEMA
from barflow.streaming import bars as bar_streams
from barflow.streaming import lake_watch
from barflow.streaming.quote_board import LatestQuotesTable
from barflow.streaming.runs import replay_as_stream
from barflow.warehouse.table import Table
from tests.builders import (
    to_csv,
    make_daily_bars,
    get_file_mtimes,
    make_df,
    collect_records,
    upload_files,
    utc,
)
from tests.comparison import assert_matches_full_recompute


def crash_after(func):
    def wrapper(*args):
        func(*args)
        raise OSError("lost")

    return wrapper


def test_file_batch_replay_is_idempotent(lake, warehouse, tmp_path, monkeypatch):
    bars = make_daily_bars(range(1, 41))
    checkpoint = str(tmp_path / "checkpoint")
    upload_files(lake, {"A_2020-02.csv": to_csv(bars[31:])})
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(lake_watch, "record_files", crash_after(lake_watch.record_files))
        lake_watch.load_new_files(lake, warehouse, checkpoint)
    mtimes_before = get_file_mtimes(warehouse.root)
    lake_watch.load_new_files(lake, warehouse, checkpoint)
    assert get_file_mtimes(warehouse.root) == mtimes_before

    upload_files(
        lake, {"A_2020-01.csv": to_csv(bars[:31]), "A_2020-02.csv": to_csv([])}
    )
    lake_watch.load_new_files(lake, warehouse, checkpoint, max_files_per_batch=1)
    assert_matches_full_recompute(warehouse, bars)


def test_loads_file_hidden_by_spark_when_it_is_the_only_new_file(
    lake, warehouse, tmp_path
):
    bars = make_daily_bars([1, 2], source_file="_manual.csv")
    upload_files(lake, {"_manual.csv": to_csv(bars)})
    lake_watch.load_new_files(lake, warehouse, str(tmp_path / "checkpoint"))
    assert_matches_full_recompute(warehouse, bars)


def test_multi_batch_run_lists_lake_once(lake, warehouse, tmp_path, monkeypatch):
    bars = make_daily_bars(range(1, 41))
    upload_files(
        lake, {"A_2020-01.csv": to_csv(bars[:31]), "A_2020-02.csv": to_csv(bars[31:])}
    )
    monkeypatch.setattr(lake, "parts", list_spy := Mock(wraps=lake.parts))
    monkeypatch.setattr(
        lake_watch, "load_files", load_spy := Mock(wraps=lake_watch.load_files)
    )
    lake_watch.load_new_files(
        lake, warehouse, str(tmp_path / "checkpoint"), max_files_per_batch=1
    )
    assert (list_spy.call_count, load_spy.call_count) == (1, 2)
    assert_matches_full_recompute(warehouse, bars)


def test_upsert_ignores_replayed_and_stale_bars(spark, warehouse):
    corrected = make_daily_bars([1, 2], arrived_at=utc(2020, 2, 2))
    stale = make_daily_bars([8, 9], arrived_at=utc(2020, 2, 1))
    null_key_bars = make_daily_bars([3], ticker=None, arrived_at=utc(2020, 2, 1))
    bar_streams.upsert_newer_versions(
        warehouse, make_df(spark, corrected + null_key_bars, INCOMING_BAR_SCHEMA)
    )
    mtimes_before = get_file_mtimes(warehouse.root)
    for rows in (corrected + null_key_bars, stale):
        bar_streams.upsert_newer_versions(
            warehouse, make_df(spark, rows, INCOMING_BAR_SCHEMA)
        )
    assert get_file_mtimes(warehouse.root) == mtimes_before
    assert warehouse.rejected_bars.read().count() == 1
    assert_matches_full_recompute(warehouse, corrected)


def test_batch_replay_does_not_double_count_bars_in_candle(
    spark, warehouse, tmp_path, monkeypatch
):
    week_df = make_df(
        spark, make_daily_bars([1, 2, 3, 4, None], start=utc(2020, 1, 6), volume=10)
    )
    checkpoint = str(tmp_path / "checkpoint")
    streams = replay_as_stream(week_df, str(tmp_path / "inbox"), deliveries=2)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(Table, "upsert", crash_after(Table.upsert))
        bar_streams.maintain_weekly_candles(next(streams), warehouse, checkpoint)
    bar_streams.maintain_weekly_candles(next(streams), warehouse, checkpoint)
    (candle,) = collect_records(bar_streams.get_weekly_candle_table(warehouse).read())
    assert (candle["close"], candle["volume"], candle["bar_count"]) == (4, 50, 5)


def test_latest_quotes_retain_twenty_bars_and_apply_late_corrections(spark, warehouse):
    initial_bars = make_daily_bars([10] * 50)
    latest_quotes = LatestQuotesTable(warehouse)
    latest_quotes.start_from(make_df(spark, initial_bars))
    late_bars = [
        {**initial_bars[i], "close": 0.0, "arrived_at": utc(2021, 1, 1)}
        for i in (29, 30)
    ]
    for _ in range(3):
        latest_quotes.update(make_df(spark, late_bars, INCOMING_BAR_SCHEMA))
        (row,) = collect_records(latest_quotes.current())
        assert (row["date"], row["ma10"], row["ma20"]) == (
            initial_bars[-1]["date"],
            10,
            9.5,
        )
        assert len(row["tail"]) == 20
    assert latest_quotes.table.read().count() == 2
