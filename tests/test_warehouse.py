"""Tests for warehouse tables, ledgers and feature table maintenance."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from barflow.functions.dates import Month
from barflow.operators.skew import BROADCAST_BYTES_CONF_KEY, SORT_ROWS_CONF_KEY
from barflow.plans.batches import merge_batch
from barflow.schemas import (
    FEATURE_SCHEMA,
    FILE_LEDGER_SCHEMA,
    INCOMING_BAR_SCHEMA,
    MONTH_LEDGER_SCHEMA,
)
from barflow.session import overridden
from barflow.sources import paths
from barflow.warehouse import feature_table
from barflow.warehouse.catalog import Warehouse
from barflow.warehouse.ledger import get_pending_entries
from tests.builders import (
    KILLED_TASK_FOLDER,
    make_daily_bars,
    get_file_mtimes,
    make_df,
    local_path,
    get_physical_plan,
    collect_records,
    utc,
)
from tests.comparison import assert_matches_full_recompute, assert_same_rows

FIRST, SECOND = utc(2021, 1, 2), utc(2021, 1, 1)


def make_checksums_df(spark, **checksums: str | None):
    rows = [
        {"file_name": name, "checksum": checksum}
        for name, checksum in checksums.items()
    ]
    return make_df(spark, rows, FILE_LEDGER_SCHEMA)


def get_rewritten_months(warehouse, mtimes_before: dict) -> set[str]:
    changed = set(get_file_mtimes(warehouse.features.table.location).items()) ^ set(
        mtimes_before.items()
    )
    return {path.split("/")[1] for path, _ in changed if path.startswith("year=")}


def assert_index_matches_table(warehouse) -> None:
    group_cols = ("ticker", "source_file", "year", "month")
    index_counts_df = (
        warehouse.features.store.index.read()
        .groupBy(*group_cols)
        .agg(F.sum("row_count").alias("count"))
    )
    assert_same_rows(
        index_counts_df, warehouse.features.read().groupBy(*group_cols).count()
    )


@pytest.fixture
def written(warehouse, monkeypatch) -> list[str]:
    """Capture the physical plan of each write to the feature table."""
    plans = []
    original_arranged = warehouse.features.table._arranged

    def capture_plan(df, rebalance):
        df = original_arranged(df, rebalance)
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(warehouse.features.table, "_arranged", capture_plan)
    return plans


def test_set_up_creates_empty_tables_readable_from_sql(spark, warehouse):
    features_df, months_df, files_df = (
        spark.table(name) for name in warehouse.set_up()
    )
    assert features_df.columns == FEATURE_SCHEMA.names
    assert (months_df.columns, files_df.columns) == (
        MONTH_LEDGER_SCHEMA.names,
        FILE_LEDGER_SCHEMA.names,
    )
    assert features_df.isEmpty() and months_df.isEmpty() and files_df.isEmpty()


def test_set_up_adds_checksum_column_to_legacy_month_ledger_and_preserves_rows(
    spark, warehouse
):
    entry = {"year": 2020, "month": 1, "checksum": None, "processed_date": FIRST}
    legacy_df = make_df(spark, [entry], MONTH_LEDGER_SCHEMA).drop("checksum")
    warehouse.table("month_ledger", legacy_df.schema).append(legacy_df)
    mtimes_before = get_file_mtimes(warehouse.root)
    for database in (
        warehouse.database,
        warehouse.database,
        f"{warehouse.database}_anew",
    ):
        reopened = Warehouse(spark, warehouse.root, database)
        reopened.set_up()
        assert collect_records(reopened.month_ledger.read()) == [entry]
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_new_catalog_discovers_existing_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "o'dd {folder}"))
    warehouse.features.merge(make_df(spark, make_daily_bars(range(40))))
    assert Warehouse(spark, warehouse.root).features.read().count() == 40
    assert (
        Warehouse(spark, warehouse.root, f"{warehouse.database}_2")
        .features.read()
        .count()
        == 40
    )


def test_set_up_rejects_name_registered_to_another_location(spark, warehouse, tmp_path):
    warehouse.set_up()
    with pytest.raises(ValueError, match="already names"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.database).set_up()


def test_pending_entries_exclude_only_matching_checksums(spark):
    source_df = make_checksums_df(
        spark, equal="1", different="2", unknown="3", absent="1"
    )
    ledger_df = make_checksums_df(
        spark, equal="1", different="1", unknown=None, expired="1"
    )
    pending_df = get_pending_entries(source_df, ledger_df, ["file_name"])
    assert dict(pending_df.select("file_name", "status").collect()) == {
        "different": "changed",
        "unknown": "changed",
        "absent": "new",
    }


def test_ledger_upserts_only_new_and_changed_entries_despite_clock_rollback(
    spark, warehouse
):
    ledger = warehouse.file_ledger
    ledger.record(make_checksums_df(spark, kept="1", same="1", changed="9"), FIRST)
    ledger.record(make_checksums_df(spark, same="1", changed="2", added="3"), SECOND)
    assert [
        tuple(row.values())
        for row in collect_records(spark.table(ledger.view), "file_name")
    ] == [
        ("added", "3", SECOND),
        ("changed", "2", SECOND),
        ("kept", "1", FIRST),
        ("same", "1", FIRST),
    ]
    mtimes_before = get_file_mtimes(warehouse.root)
    ledger.record(make_checksums_df(spark, changed="2"))
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_failed_write_leaves_ledger_and_table_unchanged(spark, warehouse):
    warehouse.file_ledger.record(make_checksums_df(spark, a="1"), FIRST)
    warehouse.features.merge(make_df(spark, make_daily_bars([1, 2])))
    error_col = raise_error("lost").cast("string")
    with pytest.raises(Exception, match="lost"):
        warehouse.file_ledger.log.append(
            make_checksums_df(spark, a="2").withColumn("checksum", error_col)
        )
    with pytest.raises(Exception, match="lost"):
        warehouse.features.write_months(
            warehouse.features.read().withColumn("name", error_col)
        )
    assert [row.checksum for row in warehouse.file_ledger.read().collect()] == ["1"]
    assert_matches_full_recompute(warehouse, make_daily_bars([1, 2]))


def test_append_does_not_commit_orphan_files_from_killed_write(spark, warehouse):
    table = warehouse.table("entries", FILE_LEDGER_SCHEMA)
    df = make_checksums_df(spark, a="1")
    df.write.parquet(f"{table.location}/{KILLED_TASK_FOLDER}")
    table.append(df)
    assert table.read().count() == 1


def test_read_prunes_partitions_and_pushes_down_filters(spark, warehouse):
    warehouse.features.merge(make_df(spark, make_daily_bars(range(1, 150))))
    filtered_df = warehouse.features.read(
        start=utc(2020, 2, 29), end=utc(2020, 3, 2), label="Uptrend"
    )
    plan = get_physical_plan(filtered_df)
    assert "InMemoryFileIndex(2 paths)" in plan
    assert "GreaterThanOrEqual(date" in plan and "EqualTo(trend_label,Uptrend)" in plan
    assert [row["date"] for row in collect_records(filtered_df, "date")] == [
        utc(2020, 2, 29),
        utc(2020, 3, 1),
    ]
    assert warehouse.features.read(month=Month(2020, 2)).count() == 29


def test_late_bar_rewrites_only_partitions_with_affected_windows(spark, warehouse):
    bars = make_daily_bars(range(1, 180)) + make_daily_bars(range(1, 180), "B")
    warehouse.features.merge(make_df(spark, bars))
    mtimes_before = get_file_mtimes(warehouse.features.table.location)

    bars[58] = {**bars[58], "close": 500.0}
    warehouse.features.merge(make_df(spark, [bars[58]]))
    assert get_rewritten_months(warehouse, mtimes_before) == {"month=2", "month=3"}
    assert_matches_full_recompute(warehouse, bars)


@pytest.mark.parametrize("stored", [50, 60])
def test_in_order_bars_do_not_rewrite_existing_files(spark, warehouse, stored):
    bars = make_daily_bars(range(1, 92)) + make_daily_bars([1, 2], "NEWCOMER")
    warehouse.features.merge(make_df(spark, bars[:stored]))
    mtimes_before = get_file_mtimes(f"{warehouse.features.table.location}/year=2020")
    warehouse.features.merge(make_df(spark, bars[stored:]))
    assert (
        mtimes_before.items()
        < get_file_mtimes(f"{warehouse.features.table.location}/year=2020").items()
    )
    assert_matches_full_recompute(warehouse, bars)


def test_late_bar_recomputes_sparse_ticker_across_many_months(spark, warehouse):
    bars = make_daily_bars(range(1, 45), step_days=16)
    warehouse.features.merge(make_df(spark, bars[:21] + bars[22:]))
    warehouse.features.merge(make_df(spark, [bars[21]]))
    assert_matches_full_recompute(warehouse, bars)


def test_delete_files_empties_partition_and_allows_reload(spark, warehouse):
    bars = make_daily_bars(range(1, 92))
    february_bars = [bar for bar in bars if bar["date"].month == 2]
    warehouse.features.merge(make_df(spark, bars))
    warehouse.features.delete_files(
        make_df(spark, february_bars[:1]).select("source_file")
    )
    assert_matches_full_recompute(
        warehouse, [bar for bar in bars if bar not in february_bars]
    )
    assert (
        spark.read.parquet(warehouse.features.table.location)
        .filter("month = 2")
        .isEmpty()
    )
    warehouse.features.merge(make_df(spark, february_bars))
    assert_matches_full_recompute(warehouse, bars)


def test_random_upserts_and_replacements_match_full_recompute(spark, warehouse):
    rng = Random(0)
    candidate_bars = [
        {**bar, "source_file": f"file{index // 25}"}
        for days in (1, 4, 12)
        for index, bar in enumerate(
            make_daily_bars([None] * (300 // days), f"T{days}", step_days=days)
        )
    ]
    expected = {}
    for batch_size in (300, 3, 1, 40):
        replaced_bar = rng.choice(candidate_bars)
        batch_indices = rng.sample(range(len(candidate_bars)), batch_size)
        batch = {
            index: {**candidate_bars[index], "close": rng.uniform(1, 9)}
            for index in batch_indices
        }
        replaced_files_df = make_df(spark, [replaced_bar]).select("source_file")
        warehouse.features.merge(
            make_df(spark, list(batch.values())), replaced_files_df
        )

        retained_indices = [
            i
            for i in expected
            if expected[i]["source_file"] != replaced_bar["source_file"]
        ]
        expected = {index: expected[index] for index in retained_indices} | batch
        assert_matches_full_recompute(warehouse, list(expected.values()))
    assert_index_matches_table(warehouse)


def test_crash_between_append_and_index_update_does_not_duplicate_rows(
    spark, warehouse, monkeypatch
):
    bars = make_daily_bars(range(1, 50))
    warehouse.features.merge(make_df(spark, bars[:20]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.features.store.index, "append", lambda _: 1 / 0)
        warehouse.features.merge(make_df(spark, bars[20:]))
    warehouse.features.merge(make_df(spark, bars[20:]))
    assert_matches_full_recompute(warehouse, bars)
    assert_index_matches_table(warehouse)


def test_compaction_merges_small_files_and_skips_compact_partitions(spark, warehouse):
    bars = make_daily_bars(range(1, 35))
    for batch in (bars[:32], bars[32:33], bars[33:]):
        warehouse.features.merge(make_df(spark, batch))
    store = warehouse.features.store
    mtimes_before = get_file_mtimes(warehouse.features.table.location)
    assert [store.compact(), store.compact()] == [[Month(2020, 2)], []]
    assert get_rewritten_months(warehouse, mtimes_before) == {"month=2"}
    assert [row.files for row in store.file_sizes().collect()] == [1, 1]
    assert_matches_full_recompute(warehouse, bars)


def test_compaction_avoids_shuffle_and_uses_one_task_per_month(
    spark, warehouse, written
):
    batches = [make_daily_bars(range(1, 92), ticker) for ticker in "AB"]
    for batch in batches:
        warehouse.features.merge(make_df(spark, batch))
    assert len(warehouse.features.store.compact()) == 3
    assert "Exchange" not in written[-1]
    files = list(local_path(warehouse.features.table.location).rglob("*.parquet"))
    assert len(files) == len({file.name.split("-")[1] for file in files}) == 3
    assert_matches_full_recompute(warehouse, batches[0] + batches[1])


def test_large_load_shuffles_bars_once_without_shuffling_features(
    spark, warehouse, written, monkeypatch
):
    monkeypatch.setattr(feature_table, "MIN_FILE_ROWS", 10)
    bars = [bar for ticker in "ABCD" for bar in make_daily_bars(range(1, 92), ticker)]
    with overridden(spark, {SORT_ROWS_CONF_KEY: "100"}):
        for batch in (bars[::2], bars[1::2]):
            warehouse.features.merge(make_df(spark, batch))
    assert [plan.count("Exchange hashpartitioning") for plan in written] == [1, 1]
    assert_matches_full_recompute(warehouse, bars)
    assert_index_matches_table(warehouse)


def test_merge_into_many_partitions_avoids_sort_merge_join(spark, warehouse, written):
    bars = make_daily_bars(range(1, 100), step_days=11) + make_daily_bars(
        range(1, 20), "B", step_days=50
    )
    late_bars = bars[1:99:3]
    warehouse.features.merge(
        make_df(spark, [bar for bar in bars if bar not in late_bars])
    )
    low_broadcast_conf = {
        BROADCAST_BYTES_CONF_KEY: "500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, low_broadcast_conf):
        warehouse.features.merge(make_df(spark, late_bars))
    assert "SortMergeJoin" not in written[-1]
    assert_matches_full_recompute(warehouse, bars)


def test_reloading_many_files_avoids_sort_merge_join_on_file_name(
    spark, warehouse, written
):
    retained_bars = make_daily_bars([7, 8], source_file="staying.csv")
    bars = make_daily_bars(range(1, 60), step_days=10)
    warehouse.features.merge(make_df(spark, bars + retained_bars))
    replaced_files_df = make_df(spark, bars).select("source_file").distinct()
    low_broadcast_conf = {
        BROADCAST_BYTES_CONF_KEY: "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, low_broadcast_conf):
        warehouse.features.merge(
            make_df(spark, bars[1::2]), replacing=replaced_files_df
        )
    assert "SortMergeJoin" not in written[-1]
    assert_matches_full_recompute(warehouse, bars[1::2] + retained_bars)
    assert_index_matches_table(warehouse)


def test_parquet_files_dictionary_encode_strings_but_not_doubles(spark, warehouse):
    bars = make_daily_bars([1, 2] * 15)
    warehouse.features.merge(make_df(spark, bars))
    (file,) = local_path(warehouse.features.table.location).rglob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    dict_encoded_types = {
        col["physical_type"]
        for col in columns
        if "DICTIONARY" in "".join(col["encodings"])
    }
    assert "BYTE_ARRAY" in dict_encoded_types and "DOUBLE" not in dict_encoded_types
    assert_matches_full_recompute(warehouse, bars)


def test_late_bar_does_not_shuffle_other_tickers_in_same_month(
    spark, warehouse, written
):
    bars = make_daily_bars(range(1, 20)) + make_daily_bars(range(1, 20), "B")
    warehouse.features.merge(make_df(spark, bars[1:]))
    merge_batch(
        warehouse,
        make_df(spark, [bars[0] | {"arrived_at": FIRST}], INCOMING_BAR_SCHEMA),
    )
    plan_above_union, union, _ = written[-1].partition("Union")
    assert union and "Exchange" not in plan_above_union
    assert_matches_full_recompute(warehouse, bars)
