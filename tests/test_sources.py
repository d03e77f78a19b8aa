"""Test snapshots, the lake, chunks, exports and JDBC. The malformed files are synthetic."""

import csv
import hashlib
import re
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, collect_set, lit, substring_index

from barflow.functions.dates import Month, in_months, with_period
from barflow.schemas import BAR_SCHEMA, LAKE_FILE_SCHEMA, SOURCE_SCHEMA
from barflow.session import overridden
from barflow.sources import chunks
from barflow.sources.export import export_sorted
from barflow.sources.lake import Lake
from barflow.sources.object_store import ObjectStore
from barflow.sources.raw_files import parse_lines, parse_raw_files
from barflow.sources.snapshot import land_snapshot, read_snapshot, read_vendor_source
from tests.awkward_tables import EDGE_CASE_FILES, COMPANY_NAMES
from tests.builders import (
    KILLED_TASK_FOLDER,
    to_csv,
    make_daily_bars,
    get_file_mtimes,
    make_df,
    get_physical_plan,
    upload_files,
    utc,
)
from tests.comparison import assert_same_rows


def test_source_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "vendor.csv"
    text = '\ufeffTICKER,Close,Date,Volume\r\n007,1.5, junk ,3\r\n"A,B",,x,100.0\r\n'
    path.write_bytes(text.encode())
    df = read_vendor_source(spark, str(path))
    assert df.schema == SOURCE_SCHEMA
    assert [
        tuple(row) for row in df.select("ticker", "close", "date", "volume").collect()
    ] == [
        ("007", 1.5, " junk ", 3),
        ("A,B", None, "x", 100),
    ]


def test_null_markers_require_exact_match(spark, tmp_path):
    path = tmp_path / "vendor.csv"
    path.write_text(
        'Date,Close,Volume,name\nn/a,null,"N/A",Null\nx,NaN,, NA\ny,1,2,5" disk\nz\n'
    )
    assert read_vendor_source(spark, str(path)).select(
        "date", "close", "volume", "name"
    ).collect() == [
        (None, None, None, "Null"),
        ("x", None, None, " NA"),
        ("y", 1, 2, '5" disk'),
        ("z", None, None, None),
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "names", [COMPANY_NAMES[:6], (*COMPANY_NAMES, '"\n"\n\n,', "x\n" * 900)]
)
def test_vendor_file_is_read_in_parallel_with_multiline_fields(spark, tmp_path, names):
    rows = [(str(n), float(n), names[n % len(names)]) for n in range(200)]
    with (tmp_path / "vendor.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("Date", "Close", "name"), *rows])
    sc = spark.sparkContext
    sc.setJobGroup(str(tmp_path), "")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        df = read_vendor_source(spark, str(tmp_path / "vendor.csv")).select(
            "date", "close", "name"
        )
        assert sorted(df.collect()) == sorted(
            (*row[:2], row[2] or None) for row in rows
        )
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
    assert max(tracker.getStageInfo(job.stageIds[-1]).numTasks for job in jobs) > 2


@pytest.mark.parametrize("body", ["1,2,3", '1,"never closed\n2,x'])
def test_malformed_vendor_record_raises(spark, tmp_path, body):
    (tmp_path / "vendor.csv").write_text(f"Date,name\n{body}\n")
    with pytest.raises(Exception, match="More fields|Unbalanced"):
        read_vendor_source(spark, str(tmp_path / "vendor.csv")).collect()


def test_missing_source_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_vendor_source(spark, str(tmp_path / "absent.csv"))


def test_corrupt_source_is_landed_only_after_repair(spark, tmp_path):
    source_path = tmp_path / "vendor.csv"
    snapshot_path = str(tmp_path / "snapshot")
    source_path.write_text("Date,Close\n2020-01-01,oops\n")
    with pytest.raises(Exception, match="oops"):
        land_snapshot(read_vendor_source(spark, str(source_path)), snapshot_path)
    source_path.write_text("Date,Close\n2020-01-01,1\n")
    assert land_snapshot(read_vendor_source(spark, str(source_path)), snapshot_path)
    assert not land_snapshot(read_vendor_source(spark, str(source_path)), snapshot_path)
    assert [row.close for row in read_snapshot(spark, snapshot_path).collect()] == [1]


def test_special_characters_round_trip_through_snapshot_and_chunk(spark, tmp_path):
    chars = '",\n\r\\ \t#a\x00\x85\u2028\ufeff😀'
    texts = [
        "".join(text) for length in (1, 2, 3) for text in product(chars, repeat=length)
    ]
    source_df = make_df(
        spark,
        [dict.fromkeys(["date", "ticker", "name"], t) for t in texts],
        SOURCE_SCHEMA,
    )
    land_snapshot(source_df, str(tmp_path / "snapshot"))
    assert_same_rows(read_snapshot(spark, str(tmp_path / "snapshot")), source_df)

    lake = Lake(spark, str(tmp_path / "raw"), block_bytes=333)
    bars = source_df.withColumn("date", lit(utc(2020, 1, 1)))
    chunks.publish_if_absent(lake, with_period(bars), chunks.month_chunk_name())
    assert_same_rows(
        parse_raw_files(lake.blocks(lake.parts())).bars.drop("source_file"), bars
    )


def test_partial_snapshot_raises(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-00000.csv").write_text("Date\n")
    with pytest.raises(RuntimeError):
        land_snapshot(make_df(spark, [{}], SOURCE_SCHEMA), str(tmp_path))


def test_snapshot_killed_before_commit_is_rewritten(spark, tmp_path):
    source_df = make_df(spark, [{"ticker": "A"}], SOURCE_SCHEMA)
    land_snapshot(source_df, f"{tmp_path}/{KILLED_TASK_FOLDER}")
    assert land_snapshot(source_df, str(tmp_path))
    assert_same_rows(read_snapshot(spark, str(tmp_path)), source_df)


def test_manifest_is_empty_when_lake_directory_is_missing(lake):
    assert lake.manifest().collect() == []


def test_manifest_lists_all_committed_csv_files(lake):
    upload_files(lake, EDGE_CASE_FILES)
    upload_files(
        lake,
        {"_temporary/0/a.csv": "x", ".spark-staging-1/chunk=a.csv/part-0.csv": "x"},
    )
    expected = {
        (name, len(text.encode()), hashlib.md5(text.encode()).hexdigest())
        for name, text in EDGE_CASE_FILES.items()
        if name.endswith(".csv")
    }
    assert {tuple(row) for row in lake.manifest().collect()} == expected


def test_lake_blocks_are_not_auto_broadcast(spark, lake):
    upload_files(lake, {"A_1.csv": "Date\n"})
    blocks = lake.blocks(lake.parts())
    names_df = spark.range(5).select(col("id").cast("string").alias("file_name"))
    assert "Broadcast" not in get_physical_plan(
        names_df.join(blocks, "file_name", "left_anti")
    )


def test_put_rejects_paths_outside_lake(spark, lake):
    with pytest.raises(Exception, match="below the lake"):
        lake.put(
            make_df(
                spark,
                [{"file_name": "../escaped.csv", "content": ""}],
                LAKE_FILE_SCHEMA,
            )
        )


def test_each_file_gets_first_matching_status(lake):
    upload_files(lake, EDGE_CASE_FILES)
    bars, status_df = parse_raw_files(lake.blocks(lake.parts()))
    stem = substring_index("file_name", ".", 1)
    by_status = status_df.groupBy("status").agg(collect_set(stem))
    rejected = {
        status: set(names) for status, names in by_status.collect() if status != "ok"
    }
    assert rejected == {
        "bad_header": {
            "empty",
            "blank",
            "page",
            "TWICE_1",
            "EXTRA_1",
            "PAD_1",
            "NODATE_1",
        },
        "no_ticker": {"headonly", "_nameless", "gap"},
        "bad_date": {"DAY_1", "SPACES_1"},
        "bad_number": {"HEX_1", "HALF_1", "HUGE_1"},
    }
    tickers = {row.ticker for row in bars.collect()}
    assert tickers == {"ACME", "^G SPC+%41", "X", "Å [1]:{2}#?", "SHORT"}


@pytest.mark.parametrize("ending", ["", "\n"])
def test_byte_ranges_of_any_size_yield_every_line_once(spark, tmp_path, ending):
    body = f"1,é\r\n\n22,long line\n3{ending}".encode()
    content = "\ufeff\n\r\nA,B\r\n".encode() + body
    (tmp_path / "a.csv").write_bytes(content)
    store = ObjectStore.at(spark, str(tmp_path))
    for step in range(1, len(content) + 1):
        blocks = [
            store.read_lines("a.csv", offset, offset + step)
            for offset in range(0, len(content), step)
        ]
        assert {header for header, _ in blocks} == {b"A,B\r\n"}
        assert b"".join(lines for _, lines in blocks) == body


def test_large_file_is_read_in_blocks_and_rejected_at_file_level(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), block_bytes=500)
    text = to_csv(make_daily_bars(range(200)))
    upload_files(lake, {"good.csv": text, "bad.csv": text + "junk,1,A\n"})
    blocks = lake.blocks(lake.parts())
    bars, status_df = parse_raw_files(blocks)
    assert blocks.count() > 20
    assert sorted(row.close for row in bars.collect()) == list(range(200))
    assert sorted(status_df.collect()) == [
        ("bad.csv", "bad_date", 201),
        ("good.csv", "ok", 200),
    ]


def test_chunks_preserve_special_characters_and_are_not_overwritten(spark, lake):
    tickers = ["a/b", "..", "_x", "*?[", "Å=%20", " +", "長" * 200, "A", "a"]
    rows = [
        make_daily_bars([1], ticker, name=name or None)[0]
        for ticker, name in zip(tickers, COMPANY_NAMES)
    ]
    bars = with_period(make_df(spark, rows, BAR_SCHEMA))
    chunks.publish_if_absent(lake, bars, chunks.ticker_chunk_name())
    original_mtimes = get_file_mtimes(lake.root)
    chunks.publish_if_absent(
        lake, bars.withColumn("close", lit(2.0)), chunks.ticker_chunk_name()
    )

    assert get_file_mtimes(lake.root) == original_mtimes
    assert_same_rows(chunks.read_chunks(lake), bars)
    loaded_df = parse_raw_files(lake.blocks(lake.parts())).bars
    assert_same_rows(loaded_df.select(BAR_SCHEMA.names), bars.select(BAR_SCHEMA.names))
    file_names = {f"{ticker}_2020-01.csv" for ticker in tickers}
    assert {row.source_file for row in loaded_df.collect()} == file_names
    assert {row.file_name for row in lake.manifest().collect()} == file_names


def test_multipart_chunk_is_one_logical_file(spark, lake, monkeypatch):
    monkeypatch.setitem(chunks.csv_format.WRITE_OPTIONS, "maxRecordsPerFile", "4")
    bars = with_period(make_df(spark, make_daily_bars(range(10)), BAR_SCHEMA))
    chunks.publish_if_absent(lake, bars, chunks.month_chunk_name())
    assert lake.parts().count() == 3
    assert [row.file_name for row in lake.manifest().collect()] == ["2020-01.csv"]
    assert tuple(parse_raw_files(lake.blocks(lake.parts())).verdicts.first()) == (
        "2020-01.csv",
        "ok",
        10,
    )


@pytest.mark.usefixtures("as_if_huge")
def test_export_is_globally_sorted_across_part_files(spark, tmp_path):
    rows = make_daily_bars(range(100, 300), "b") + make_daily_bars(range(100), "B")
    export_sorted(make_df(spark, rows), str(tmp_path / "export"))
    parts = sorted((tmp_path / "export").glob("*.csv"))
    records = [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert len(parts) > 5 and [float(row["close"]) for row in records] == list(
        range(300)
    )


def test_parse_lines_codegen_stays_below_jit_method_size_limit(spark, lake):
    upload_files(lake, {"a.csv": to_csv(make_daily_bars([1, 2]))})
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        execution = parse_lines(lake.blocks(lake.parts()))._jdf.queryExecution()
        code = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_bars_from_multiple_files_are_staged_in_key_order(spark, lake):
    rows = make_daily_bars([1, 2], "B") + make_daily_bars([3, 4], "A")
    upload_files(lake, {"one.csv": to_csv(rows), "two.csv": to_csv(rows * 2)})
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        bars = parse_raw_files(lake.blocks(lake.parts()), one_per_key=True).bars
    keys = bars.select("ticker", "date", "source_file").collect()
    assert len(keys) == 8 and keys == sorted(keys)


def test_month_filter_does_not_reparse_plain_file(spark, lake):
    upload_files(lake, {"2020-01.csv": to_csv(make_daily_bars(range(1, 40)))})
    months = [Month(2020, 1)]
    df = chunks.read_chunks(lake, months)
    january_df = df.filter(in_months(months))
    assert (
        get_physical_plan(january_df).count("RLIKE")
        == get_physical_plan(df).count("RLIKE")
        > 0
    )
    assert (df.count(), january_df.count()) == (39, 31)
