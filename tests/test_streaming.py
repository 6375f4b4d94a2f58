"""Tests that streaming results match batch results, regardless of micro-batch boundaries or replays."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from saldora.ingest.feeds import ACCOUNT_FEED
from saldora.marts.jobs import refresh_turnover
from saldora.model.defaults import QUARTER
from saldora.model.tables import (
    ACCOUNTS,
    LOG_EVENTS,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    TURNOVER,
)
from saldora.runlog.recorder import logged_run
from saldora.session import override_settings
from saldora.streaming import feeds, monitors, totals
from saldora.streaming.batches import read_table_stream
from tests.support import (
    SMALL_BANK_DATA,
    Stop,
    make_account,
    create_arrow_table,
    list_data_files,
    create_df,
    jan,
    create_ledger,
    make_posting,
    collect_sorted_rows,
    inject_failure_once,
    write_files,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def run_with_a_crash(monkeypatch, warehouse):
    """Fail a stream after its second micro-batch is written but before it is checkpointed, then restart it."""

    def is_second_batch_success(_journal, records):
        return (records[0]["message"], records[0]["status"]) == (
            "stream batch 1",
            "SUCCESS",
        )

    def run(start_query):
        inject_failure_once(
            monkeypatch, warehouse, "append_records", is_second_batch_success
        )
        with pytest.raises(StreamingQueryException, match="Stop"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def create_three_batch_stream(spark, landing, postings):
    batch_size = len(postings) // 3 + 1
    for batch_id in range(3):
        pq.write_table(
            postings.slice(batch_id * batch_size, batch_size),
            landing / f"{batch_id}.parquet",
        )
    return read_table_stream(spark, landing, POSTINGS, files_per_batch=1)


def test_streamed_balances_record_last_modified_batch_id(spark, warehouse, landing):
    for batch_id, row in enumerate(SMALL_BANK_DATA[POSTINGS][1:]):
        pq.write_table(
            create_arrow_table(POSTINGS, [row]), landing / f"{batch_id}.parquet"
        )
        stream_df = read_table_stream(spark, landing, POSTINGS)
        totals.stream_balances(
            warehouse, create_ledger(spark, SMALL_BANK_DATA), stream_df, QUARTER
        ).awaitTermination()
    changes = collect_sorted_rows(
        warehouse.read(totals.CURRENT_BALANCES), "account_rk", "changed_in_batch"
    )
    assert changes == [(1, 0), (2, 0), (3, 1), (4, None), (5, 1)]


def test_streamed_ledger_turnover(spark, warehouse, landing, run_with_a_crash):
    stream_df = create_three_batch_stream(
        spark, landing, create_arrow_table(POSTINGS, SMALL_BANK_DATA[POSTINGS] * 3)
    )
    run_with_a_crash(
        lambda: totals.stream_ledger_turnover(
            warehouse, create_ledger(spark, SMALL_BANK_DATA), stream_df
        )
    )
    assert collect_sorted_rows(
        warehouse.read(totals.LEDGER_TURNOVER).drop("characteristic")
    ) == [
        (jan(1), "30102", 360, 0, 360, 180, 0, 180),
        (jan(1), "30111", 0, 3, 3, 90, 360, 450),
    ]


def test_hourly_window_spanning_batches_produces_one_row(
    spark, warehouse, landing, run_with_a_crash
):
    postings = [
        make_posting(jan(day), 1, 2, loaded_at=datetime(2018, 2, 2, 9, day))
        for day in (33, 32, 33, 20, 34, 33)
    ]
    postings.append(make_posting(jan(34), 1, 2, loaded_at=datetime(2018, 2, 2, 10)))
    stream_df = create_three_batch_stream(
        spark, landing, create_arrow_table(POSTINGS, postings)
    )
    run_with_a_crash(lambda: monitors.monitor_arrivals(warehouse, stream_df))
    assert collect_sorted_rows(warehouse.read(monitors.HOURLY_ARRIVALS)) == [
        (datetime(2018, 2, 2, 9), 6, 2, 1, 13, jan(20)),
        (datetime(2018, 2, 2, 10), 1, 0, 0, -1, None),
    ]


def test_small_state_store_uses_few_partitions_without_changing_session_settings(
    spark, warehouse, landing
):
    pq.write_table(
        create_arrow_table(POSTINGS, SMALL_BANK_DATA[POSTINGS]), landing / "1.parquet"
    )
    with override_settings(spark, {"spark.sql.shuffle.partitions": 200}):
        monitors.monitor_arrivals(
            warehouse, read_table_stream(spark, landing, POSTINGS)
        ).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    state_metadata_df = spark.read.load(
        warehouse.stream_checkpoint(monitors.HOURLY_ARRIVALS.name), "state-metadata"
    )
    assert collect_sorted_rows(state_metadata_df, "numPartitions") == [(4,)]


def test_later_events_update_and_clear_alerts(spark, warehouse, landing):
    def process_and_get_alerts(name, *events):
        rows = [
            {
                "run_id": run_id,
                "status": status,
                "logged_at": datetime(2018, 1, 1, hour),
            }
            for run_id, status, hour in events
        ]
        pq.write_table(
            create_arrow_table(LOG_EVENTS, rows), landing / f"{name}.parquet"
        )
        monitors.watch_runs(
            warehouse, read_table_stream(spark, landing, LOG_EVENTS)
        ).awaitTermination()
        return dict(
            collect_sorted_rows(warehouse.read(monitors.RUN_ALERTS), "run_id", "alert")
        )

    early_events = [
        (1, "STARTED", 1),
        (2, "STARTED", 1),
        (3, "SUCCESS", 3),
        (4, "STARTED", 2),
    ]
    assert process_and_get_alerts("early", *early_events) == {
        1: "hung",
        2: "hung",
        3: "no_start",
    }
    late_events = [
        (1, "SUCCESS", 2),
        (2, "SUCCESS", 3),
        (3, "STARTED", 3),
        (4, "SUCCESS", 2),
        (4, "FAILED", 2),
    ]
    assert process_and_get_alerts("late", *late_events, *early_events) == {
        2: "overran",
        4: "failed",
    }
    assert process_and_get_alerts("quiet", (5, "STARTED", 9), (5, "SUCCESS", 9)) == {
        2: "overran",
        4: "failed",
    }
    # The state of run 1 and the event time of run 5 are retained after those runs complete.
    old_events = [(6, "STARTED", 5), (1, "FAILED", 2)]
    assert process_and_get_alerts("old", *old_events) == {
        1: "failed",
        2: "overran",
        4: "failed",
        6: "hung",
    }
    assert (
        "RocksDB"
        in Path(
            warehouse.stream_checkpoint(monitors.RUN_ALERTS.name), "offsets", "0"
        ).read_text()
    )


def test_warehouse_can_monitor_its_own_run_log(spark, warehouse):
    with pytest.raises(Stop), logged_run(warehouse, SNAPSHOTS, "load"):
        raise Stop
    events_df = read_table_stream(
        spark, warehouse.journal_folder(LOG_EVENTS), LOG_EVENTS, "json"
    )
    monitors.watch_runs(warehouse, events_df).awaitTermination()
    assert collect_sorted_rows(warehouse.read(monitors.RUN_ALERTS), "alert") == [
        ("failed",)
    ]


def test_landed_postings_are_ingested_or_quarantined_exactly_once(
    warehouse, landing, run_with_a_crash
):
    # Each file contains one synthetic malformed line.
    files = {
        "2/postings-1.csv": "oper_date;credit_account_rk;debet_account_rk\n1-1-2018;1;2\n1-1-2018;1;2\n;1;2",
        "1/postings-1.csv": "DEBET_ACCOUNT_RK;OPER_DATE;CREDIT_ACCOUNT_RK\r\n\r\n4;2-1-2018;3\r\nx;2-1-2018;3\r\n",
        "1/postings-2.csv": "oper_date;credit_account_rk;debet_account_rk\n3-1-2018;5;6;7\n3-1-2018;5;6",
    }
    run_with_a_crash(
        lambda: feeds.ingest_postings(
            warehouse, write_files(landing, files), files_per_batch=1
        )
    )
    assert [
        row[:6] for row in collect_sorted_rows(warehouse.read(feeds.LANDED_POSTINGS))
    ] == [
        (1, 1, 3, jan(2), 3, 4),
        (1, 2, 3, jan(3), 5, 6),
        (2, 1, 2, jan(1), 1, 2),
        (2, 1, 3, jan(1), 1, 2),
    ]
    assert collect_sorted_rows(
        warehouse.read(feeds.LANDED_QUARANTINE),
        "delivery",
        "file_no",
        "line_no",
        "reason",
    ) == [
        (1, 1, 4, "bad_number"),
        (1, 2, 2, "extra_fields"),
        (2, 1, 4, "missing_required"),
    ]


def test_older_delivery_does_not_overwrite_newer_delivery(spark, warehouse, landing):
    def write_and_merge_file(name, *accounts):
        lines = [
            ";".join(map(str, (jan(1), jan(9), key, account_number, "П", 1, "643")))
            for key, account_number in accounts
        ]
        write_files(landing, {name: "\n".join([";".join(ACCOUNTS.columns), *lines])})
        feeds.merge_files(warehouse, ACCOUNT_FEED, landing).awaitTermination()

    warehouse.replace(
        ACCOUNTS,
        create_df(spark, ACCOUNTS, [make_account(1, jan(1)), make_account(2, jan(1))]),
    )
    write_and_merge_file("5/accounts-2.csv", (1, "newer"), (3, "second file"))
    write_and_merge_file(
        "4/accounts-1.csv", (1, "older"), (4, "first line"), (4, "second line")
    )
    write_and_merge_file("5/accounts-1.csv", (3, "first file"))
    assert collect_sorted_rows(
        warehouse.read(ACCOUNT_FEED.merged_table),
        "account_rk",
        "account_number",
        "delivery",
    ) == [
        (1, "newer", 5),
        (2, "30102643000000000002", None),
        (3, "first file", 5),
        (4, "first line", 4),
    ]


def test_running_stream_writes_incrementally_and_uses_reloaded_rates(
    spark, warehouse, landing
):
    for table, rows in SMALL_BANK_DATA.items():
        warehouse.replace(table, create_df(spark, table, rows))
    refresh_turnover(warehouse, warehouse.ledger(), [jan(1), jan(2), jan(3)])
    files_before = list_data_files(warehouse, TURNOVER)
    query = totals.stream_turnover(
        warehouse,
        warehouse.ledger(),
        read_table_stream(spark, landing, POSTINGS),
        "1 second",
    )
    try:
        for day in (1, 2, 3):
            warehouse.replace(
                RATES, create_df(spark, RATES, [(jan(day), None, 2, 10 * day, "840")])
            )
            pq.write_table(
                create_arrow_table(POSTINGS, [make_posting(jan(day), 4, 9)]),
                landing / ".draft",
            )
            (landing / ".draft").rename(landing / f"{day}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        warehouse.read(TURNOVER).filter("account_rk = 4"), "debet_amount_rub"
    ) == [(10,), (20,), (30,)]
    assert list_data_files(warehouse, TURNOVER) == files_before
    assert [patch.row_count for patch in warehouse.release(TURNOVER).patches] == [
        2,
        2,
        2,
    ]
