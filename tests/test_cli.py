"""Test the CLI and the Spark session's shared directory."""

from types import SimpleNamespace

import pytest

from barflow import cli
from barflow.session import CHECKPOINT_SETTING, get_shared_dir
from tests.builders import to_csv, make_daily_bars


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test session and returns its stdout."""
    monkeypatch.setattr(cli, "create_session", lambda: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_ingests_vendor_file_and_restates_month_end_to_end(run, tmp_path):
    source = tmp_path / "vendor.csv"
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    path_args = ("--lake", tmp_path / "lake", *warehouse_args)

    source.write_text(to_csv(make_daily_bars(range(40))))
    output = run("run", "--source", source, *path_args, "--months", "all")
    assert output == "Months ingested: 2020-01, 2020-02\nFiles: 2 ok\n"

    source.write_text(to_csv(make_daily_bars([*range(39), 1.25])))
    assert (
        run("ingest", "--source", source, *path_args, "--revisions")
        == "Months ingested: 2020-02\n"
    )
    assert run("transform", *path_args) == "Files: 1 ok\n"
    assert "1.25" in run(
        "read", *warehouse_args, "--month", "2020-02", "--label", "Downtrend"
    )
    assert run("roll-back", *warehouse_args) == "Files rolled back: 0\n"
    assert run("watch", *path_args, "--checkpoint", tmp_path / "checkpoint") == ""
    assert run("compact", *warehouse_args) == "Months compacted: none\n"
    assert run("repair", *warehouse_args) == "Rows repaired: 0\n"


def test_lists_named_queries_and_writes_results(run, spark, sample_dir, tmp_path):
    assert "trend_features: Every stored bar" in run("list")
    run("query", "pending_files", "--data", sample_dir, "--output", tmp_path / "result")
    assert "recorded_checksum" in spark.read.parquet(str(tmp_path / "result")).columns


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_shared_dir():
    assert (
        get_shared_dir(make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///jobs/"}))
        == "hdfs:///jobs"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_fake_cluster_session({}))
