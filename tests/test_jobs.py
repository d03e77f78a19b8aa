"""Test batch job input selection, idempotency and failure recovery."""

import re

import pytest
from pyspark.sql.functions import col, when

from barflow.functions.dates import Month, collect_months
from barflow.plans import batches, ingest, queries, sql
from barflow.plans.scheduled import run_once
from barflow.quality.queries import month_fingerprints
from barflow.schemas import INCOMING_BAR_SCHEMA, MONTH_LEDGER_SCHEMA, SOURCE_SCHEMA
from barflow.sources import chunks
from barflow.sources.snapshot import QUARANTINE, read_snapshot
from barflow.sql import HISTORY, REFRESH
from barflow.warehouse.ledger import ChecksumLedger
from tests.builders import (
    to_csv,
    make_daily_bars,
    get_file_mtimes,
    make_df,
    local_path,
    utc,
)
from tests.comparison import assert_matches_full_recompute, assert_same_rows, run_sql

DECEMBER = Month(2019, 12)
JANUARY = Month(2020, 1)
MARCH = Month(2020, 3)


def download(spark, january_close: float = 2.0):
    closes = {
        "2019-12-05": 1.0,
        "2020-01-05": january_close,
        "2020-03-05": 3.0,
        "junk": 4.0,
    }
    rows = [
        {"date": date, "close": close, "ticker": "A"} for date, close in closes.items()
    ]
    return ingest.parse_source_bars(make_df(spark, rows, SOURCE_SCHEMA))


def fail(*_):
    raise OSError("lost")


@pytest.mark.parametrize(
    ("recorded", "due"),
    [
        ([], [DECEMBER]),
        ([DECEMBER], [JANUARY]),
        ([JANUARY], [MARCH]),
        ([MARCH, DECEMBER], []),
    ],
)
def test_pending_month_is_first_nonempty_month_after_latest_recorded(
    spark, recorded, due
):
    ledger_df = make_df(
        spark, [month._asdict() for month in recorded], MONTH_LEDGER_SCHEMA
    )
    assert ingest.get_pending_months(collect_months(download(spark)), ledger_df) == due


def test_ingest_recovers_after_ledger_write_failure(
    spark, lake, warehouse, monkeypatch
):
    ledger = warehouse.month_ledger
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ChecksumLedger, "record", fail)
        ingest.ingest_months(download(spark), lake, ledger, limit=None)
    mtimes_before = get_file_mtimes(lake.root)

    restated_df = download(spark, january_close=9.0)
    assert ingest.ingest_months(restated_df, lake, ledger, limit=None) == [
        DECEMBER,
        JANUARY,
        MARCH,
    ]
    assert ingest.ingest_months(restated_df, lake, ledger, limit=None) == []
    assert get_file_mtimes(lake.root) == mtimes_before

    statuses = ingest.ingest_revisions(restated_df, lake, ledger)
    assert statuses == {DECEMBER: "unchanged", JANUARY: "changed", MARCH: "unchanged"}
    assert [row.close for row in chunks.read_chunks(lake, [JANUARY]).collect()] == [9.0]
    changed_files = set(get_file_mtimes(lake.root).items()) ^ set(mtimes_before.items())
    assert {path.split("/")[0] for path, _ in changed_files} == {"chunk=2020-01.csv"}


def test_backlog_ingest_records_source_fingerprints(spark, awkward_dir):
    ledger_df = queries.ingest_backlog(spark, awkward_dir)
    old_checksums_df = ledger_df.withColumn(
        "checksum", when(~col("published"), col("checksum"))
    )
    assert_same_rows(
        old_checksums_df, run_sql(sql.BACKLOG_WITHOUT_NEW_CHECKSUMS, awkward_dir)
    )
    source_df = month_fingerprints(spark, awkward_dir).filter("snapshot = 'history'")
    published_df = ledger_df.filter("published")
    assert published_df.join(
        source_df, ["year", "month", "checksum"], "left_anti"
    ).isEmpty()


def test_month_fingerprints_match_iff_contents_match(spark, awkward_dir):
    query = f"""
        SELECT snapshot, year, month, count(*) AS size, list(bars ORDER BY bars)::VARCHAR AS content
        FROM (SELECT 'history' AS snapshot, year, month, bars FROM {HISTORY} AS bars
              UNION ALL SELECT 'refresh', year, month, bars FROM {REFRESH} AS bars)
        GROUP BY ALL"""
    months = [tuple(row.values()) for row in run_sql(query, awkward_dir).to_pylist()]
    contents = {month[:4]: month[4] for month in months}
    checksums = {
        row[:4]: row.checksum
        for row in month_fingerprints(spark, awkward_dir).collect()
    }
    assert checksums.keys() == contents.keys()
    assert all(
        re.fullmatch("[0-9a-f]{32}", checksum) for checksum in checksums.values()
    )
    distinct_pairs = {(contents[month], checksums[month]) for month in contents}
    assert (
        len(distinct_pairs)
        == len(set(contents.values()))
        == len(set(checksums.values()))
    )
    assert len(distinct_pairs) < len(months)


def test_monthly_runs_match_full_recompute_and_rerun_is_noop(
    spark, warehouse, tmp_path
):
    bars = [
        bar | {"source_file": f"{bar['date']:%Y-%m}.csv"}
        for bar in make_daily_bars(range(1, 61))
    ]
    source = tmp_path / "vendor.csv"
    source.write_text(
        to_csv(bars[:-1]) + "29.02.2020,60,A\nnot a date,1,A\n2020-01-01,1,\n"
    )

    def run_job():
        lake_root = str(tmp_path / "lake")
        return run_once(
            spark, str(source), lake_root, warehouse.root, date_formats=["dd.MM.yyyy"]
        )

    assert [run_job().months, run_job().months] == [[JANUARY], [Month(2020, 2)]]
    assert_matches_full_recompute(warehouse, bars)
    assert (
        read_snapshot(spark, str(tmp_path / "lake" / "snapshot"), [QUARANTINE]).count()
        == 2
    )
    mtimes_before = get_file_mtimes(tmp_path)
    report = run_job()
    assert (report.months, report.files.collect(), get_file_mtimes(tmp_path)) == (
        [],
        [],
        mtimes_before,
    )


def corrupt_month_partitions(warehouse, *months: int) -> None:
    """Deliberately corrupt these months' Parquet files so that any test reading them fails."""
    table_path = local_path(warehouse.features.table.location)
    for month in months:
        for file in table_path.glob(f"*/month={month}/*.parquet"):
            file.write_bytes(b"damaged")


def test_loads_min_and_max_sentinel_dates(spark, warehouse, tmp_path):
    dates = ["0001-01-01 00:00:00+05:30", "2020-01-01", "9999-12-31 23:59:59-05:00"]
    source = tmp_path / "vendor.csv"
    source.write_text(
        to_csv({"date": date, "close": "null", "ticker": "A"} for date in dates)
    )
    report = run_once(
        spark, str(source), str(tmp_path / "lake"), warehouse.root, limit=None
    )
    months = [Month(0, 12), JANUARY, Month(10_000, 1)]
    assert report.months == collect_months(warehouse.month_ledger.read()) == months
    assert collect_months(warehouse.features.read()) == months


def test_merge_batch_is_idempotent(spark, warehouse):
    stored = make_daily_bars([1, 2, 3], name="Acme")
    corrected = {
        **stored[1],
        "close": None,
        "name": None,
        "arrived_at": utc(2020, 2, 2),
    }
    outdated = {**stored[1], "close": 99.0, "arrived_at": utc(2020, 2, 1)}
    null_key_bar = {**outdated, "ticker": None}
    warehouse.features.merge(make_df(spark, stored))
    for _ in range(2):
        batch_df = make_df(
            spark,
            [outdated, corrected, null_key_bar, null_key_bar],
            INCOMING_BAR_SCHEMA,
        )
        batches.merge_batch(warehouse, batch_df)
        assert_matches_full_recompute(warehouse, [stored[0], corrected, stored[2]])
        assert [row.copies for row in warehouse.rejected_bars.read().collect()] == [2]


def test_append_extends_history_without_rewriting_existing_files(spark, warehouse):
    bars = make_daily_bars(range(1, 41))
    warehouse.features.merge(make_df(spark, bars[:31]))
    existing_files = {
        file for file in get_file_mtimes(warehouse.root).items() if "year=" in file[0]
    }
    rejected_bars = [
        *make_daily_bars([5], "B"),
        {"source_file": "B_2020-01.csv"},
        bars[0],
    ]
    report_df = batches.append_batch(
        warehouse, make_df(spark, bars[31:] + rejected_bars, INCOMING_BAR_SCHEMA)
    )

    statuses = sorted(row.status for row in report_df.collect())
    assert statuses == ["already_stored", "appended", "null_key"]
    assert existing_files <= set(get_file_mtimes(warehouse.root).items())
    assert_matches_full_recompute(warehouse, bars)


def test_repairs_stale_features_after_late_append(spark, warehouse):
    bars = make_daily_bars(range(1, 61))
    warehouse.features.merge(make_df(spark, bars[31:]))
    batches.append_batch(warehouse, make_df(spark, bars[:31], INCOMING_BAR_SCHEMA))
    assert [batches.repair_stale_features(warehouse) for _ in range(2)] == [19, 0]
    assert_matches_full_recompute(warehouse, bars)
