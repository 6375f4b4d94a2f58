"""Tests that warehouse writes overwrite only the targeted data and leave it unchanged on failure."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from saldora import Ledger
from saldora.model.tables import BALANCES, FORM101, SNAPSHOTS
from saldora.runlog.recorder import logged_run
from saldora.session import override_settings
from saldora.sources.files import HadoopFileSystem
from saldora.sources.scratch import create_scratch_folder, scratch_scope
from tests.support import (
    Stop,
    list_data_files,
    create_df,
    jan,
    get_logged_runs,
    collect_sorted_rows,
)

EXISTING_ROWS = [(jan(1), 1, 10, 10), (jan(2), 1, 20, 20), (jan(3), 1, 30, 30)]


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "balance_out", F.expr("if(account_rk > 0, raise_error('broken'), 0)")
    )


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    for df in (warehouse.read(BALANCES), warehouse.read_days(BALANCES, [jan(1)])):
        assert df.schema == BALANCES.schema and df.isEmpty()


@pytest.mark.parametrize("table", [SNAPSHOTS, BALANCES], ids=["plain", "partitioned"])
def test_table_can_be_repeatedly_overwritten_from_itself(spark, warehouse, table):
    warehouse.replace(table, create_df(spark, table, EXISTING_ROWS))
    for row_count in (2, 1, 0):
        assert (
            warehouse.replace(
                table,
                warehouse.read(table).filter(F.dayofmonth("on_date") <= row_count),
            )
            == row_count
        )
        assert collect_sorted_rows(warehouse.read(table)) == EXISTING_ROWS[:row_count]


def test_staged_rows_are_invisible_until_published(spark, warehouse):
    warehouse.replace(
        SNAPSHOTS, create_df(spark, SNAPSHOTS, EXISTING_ROWS), label="first"
    )
    staged = warehouse.stage(
        SNAPSHOTS,
        create_df(spark, SNAPSHOTS, EXISTING_ROWS[:1]),
        largest=F.max("balance_out"),
    )
    assert (staged.row_count, staged.metrics) == (1, {"largest": 10})
    assert (
        collect_sorted_rows(warehouse.read(SNAPSHOTS)),
        warehouse.release(SNAPSHOTS).label,
    ) == (EXISTING_ROWS, "first")
    warehouse.publish(staged, "second")
    assert (
        collect_sorted_rows(warehouse.read(SNAPSHOTS)),
        warehouse.release(SNAPSHOTS).label,
    ) == (EXISTING_ROWS[:1], "second")


def test_failed_writes_preserve_existing_rows(spark, warehouse):
    df = create_df(spark, BALANCES, EXISTING_ROWS)
    warehouse.replace(BALANCES, df)
    with pytest.raises(Exception, match="broken"):
        warehouse.replace(BALANCES, with_failing_column(df))
    with pytest.raises(Exception, match="broken"):
        warehouse.replace_days(BALANCES, with_failing_column(df.limit(1)), [jan(1)])
    assert collect_sorted_rows(warehouse.read(BALANCES)) == EXISTING_ROWS


def test_replace_days_clears_partitions_without_new_rows_and_does_not_rewrite_others(
    spark, warehouse
):
    warehouse.replace_days(
        BALANCES, create_df(spark, BALANCES, EXISTING_ROWS), [jan(1), jan(2), jan(3)]
    )
    untouched_files = {
        path
        for path in list_data_files(warehouse, BALANCES)
        if "2018-01-03" in str(path)
    }
    new_rows = [(jan(1), 7, 1, 1), (jan(1), 8, 2, 2)]
    row_counts = warehouse.replace_days(
        BALANCES, create_df(spark, BALANCES, new_rows), [jan(1), jan(2), jan(9)]
    )
    assert row_counts == {jan(1): 2, jan(2): 0, jan(9): 0}
    assert collect_sorted_rows(warehouse.read(BALANCES)) == [
        *new_rows,
        EXISTING_ROWS[2],
    ]
    assert untouched_files and untouched_files <= list_data_files(warehouse, BALANCES)


def test_row_counts_are_exact_for_many_partitions(spark, warehouse):
    row_counts = {jan(day): 1 + day % 5 for day in range(96)}
    rows = [
        (day, key, 0, 0)
        for day, row_count in row_counts.items()
        for key in range(row_count)
    ]
    assert (
        warehouse.replace_days(BALANCES, create_df(spark, BALANCES, rows), row_counts)
        == row_counts
    )


def test_calendar_boundary_partitions_round_trip(spark, warehouse):
    days = [date.min, date(1582, 10, 10), date.max]
    rows = [(day, 1, 0, 0) for day in days]
    assert warehouse.replace_days(
        BALANCES, create_df(spark, BALANCES, rows), days
    ) == dict.fromkeys(days, 1)
    assert collect_sorted_rows(warehouse.read(BALANCES)) == rows


def test_write_fails_on_row_outside_target_partitions(spark, warehouse):
    warehouse.replace_days(
        BALANCES, create_df(spark, BALANCES, EXISTING_ROWS[1:2]), [jan(2)]
    )
    with pytest.raises(Exception, match="was given a row for 2018-01-0[23]"):
        warehouse.replace_days(
            BALANCES, create_df(spark, BALANCES, EXISTING_ROWS), [jan(1)]
        )
    assert collect_sorted_rows(warehouse.read(BALANCES)) == EXISTING_ROWS[1:2]


def test_overlapping_periods_are_separate_partitions(spark, warehouse):
    periods = [(jan(1), jan(31)), (jan(1), jan(45))]
    rows = [
        {"from_date": from_date, "to_date": to_date} for from_date, to_date in periods
    ]
    warehouse.replace_partitions(FORM101, create_df(spark, FORM101, rows), periods)
    warehouse.replace_partitions(FORM101, create_df(spark, FORM101, []), periods[:1])
    assert (
        collect_sorted_rows(warehouse.read(FORM101), "from_date", "to_date")
        == periods[1:]
    )


def test_runs_are_logged_with_status_and_timestamps(warehouse):
    with logged_run(warehouse, BALANCES, "первый") as run:
        assert get_logged_runs(warehouse, "status", "end_time") == [("STARTED", None)]
        run.rows = 3
    with pytest.raises(Stop), logged_run(warehouse, SNAPSHOTS, "second"):
        raise Stop("line one\nline two")
    assert get_logged_runs(
        warehouse, "table_name", "status", "rows_loaded", "message"
    ) == [
        ("dm.dm_account_balance_f", "SUCCESS", 3, "первый"),
        ("ds.ft_balance_f", "FAILED", 0, "second failed: Stop: line one\nline two"),
    ]
    assert all(
        start < end
        for start, end in get_logged_runs(warehouse, "start_time", "end_time")
    )


def test_scratch_folder_is_created_under_configured_checkpoint_dir(spark, tmp_path):
    with override_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with override_settings(spark, {"spark.checkpoint.dir": tmp_path}):
            assert create_scratch_folder(spark, "test").startswith(f"{tmp_path}/")


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = create_scratch_folder(spark, "test")
    fs = HadoopFileSystem(spark, unscoped_dir)
    with scratch_scope():
        outer_dir = create_scratch_folder(spark, "test")
        with pytest.raises(Stop), scratch_scope():
            inner_dir = create_scratch_folder(spark, "test")
            raise Stop
        assert (fs.exists(outer_dir), fs.exists(inner_dir)) == (True, False)
    assert (fs.exists(unscoped_dir), fs.exists(outer_dir)) == (True, False)


def test_partition_validation_ignores_rows_filtered_out_by_join(spark, warehouse):
    target_dates_df = (
        create_df(spark, BALANCES, EXISTING_ROWS[:1]).repartition(2).select("on_date")
    )
    joined_df = (
        create_df(spark, BALANCES, EXISTING_ROWS)
        .repartition(2)
        .join(target_dates_df, "on_date")
    )
    assert warehouse.replace_days(BALANCES, joined_df, [jan(1)]) == {jan(1): 1}


def test_ledger_from_catalog_casts_to_declared_schema(spark):
    mistyped_df = create_df(spark, SNAPSHOTS, EXISTING_ROWS).withColumn(
        "balance_out", F.col("balance_out").cast("double")
    )
    mistyped_df.createOrReplaceGlobalTempView(SNAPSHOTS.name)
    snapshots_df = Ledger.from_catalog(spark, "global_temp").snapshots
    assert (snapshots_df.schema, collect_sorted_rows(snapshots_df)) == (
        SNAPSHOTS.schema,
        EXISTING_ROWS,
    )


def test_open_reader_is_isolated_from_subsequent_loads(spark, warehouse):
    warehouse.replace(SNAPSHOTS, create_df(spark, SNAPSHOTS, EXISTING_ROWS))
    ledger = warehouse.ledger()
    assert ledger.snapshots.count() == 3
    for row_count in (2, 1):
        warehouse.replace(
            SNAPSHOTS, create_df(spark, SNAPSHOTS, EXISTING_ROWS[:row_count])
        )
        warehouse.stage(SNAPSHOTS, create_df(spark, SNAPSHOTS, []))
    assert (
        collect_sorted_rows(ledger.snapshots),
        collect_sorted_rows(ledger.reopened().snapshots),
    ) == (EXISTING_ROWS, EXISTING_ROWS[:1])


def test_patches_are_compacted_only_into_heavily_changed_partitions(spark, warehouse):
    expected = {
        (jan(day), key): 0
        for day, row_count in ((1, 100), (2, 2))
        for key in range(row_count)
    }

    def to_rows(balances_by_key):
        return sorted(
            (*key, balance, balance) for key, balance in balances_by_key.items()
        )

    warehouse.replace(BALANCES, create_df(spark, BALANCES, to_rows(expected)))
    large_partition_files = {
        path
        for path in list_data_files(warehouse, BALANCES)
        if "2018-01-01" in str(path)
    }
    for step in range(1, 10):
        expected |= (changes := {(jan(1), step % 3): step, (jan(2), step): step})
        warehouse.patch(
            BALANCES, create_df(spark, BALANCES, to_rows(changes)), f"step {step}"
        )
    release = warehouse.release(BALANCES)
    assert (release.label, [patch.row_count for patch in release.patches]) == (
        "step 9",
        [3],
    )
    assert collect_sorted_rows(warehouse.read(BALANCES)) == to_rows(
        expected
    ) and large_partition_files < list_data_files(warehouse, BALANCES)

    warehouse.replace_days(
        BALANCES, create_df(spark, BALANCES, EXISTING_ROWS[:1]), [jan(1)]
    )
    assert (
        collect_sorted_rows(warehouse.read_days(BALANCES, [jan(1)]))
        == EXISTING_ROWS[:1]
    )


def test_daily_marts_use_zstd_compression(spark, warehouse):
    warehouse.replace_days(
        BALANCES, create_df(spark, BALANCES, EXISTING_ROWS), [jan(1), jan(2), jan(3)]
    )
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in list_data_files(warehouse, BALANCES)
    }
    assert (codecs, collect_sorted_rows(warehouse.read(BALANCES))) == (
        {"ZSTD"},
        EXISTING_ROWS,
    )
