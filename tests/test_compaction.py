"""Tests that compaction rewrites files without changing rows, even when interrupted."""

from __future__ import annotations

from datetime import datetime

import pytest

from saldora.model.tables import LOG_EVENTS, POSTINGS
from saldora.operators.skew import TASK_ROWS_SETTING
from saldora.plans.compaction import CompactionMismatchError, compact
from saldora.session import override_settings
from saldora.sources.folders import DataFolder
from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    create_df,
    jan,
    make_posting,
    inject_failure_once,
)
from tests.writes import record_writes

BATCHES = [
    [make_posting(jan(1), 1, 2), make_posting(jan(2), 1, 2)],
    [make_posting(jan(1), 1, 2)],
    [make_posting(jan(1), 1, 2, None)],
]
ALL_ROWS = sum(BATCHES, [])


@pytest.fixture
def scattered(spark, warehouse):
    for batch in BATCHES:
        warehouse.append(POSTINGS, create_df(spark, POSTINGS, batch))
    return warehouse


def test_rewrites_only_fragmented_partitions_and_is_idempotent(scattered):
    unchanged_files = {
        path
        for path in list_data_files(scattered, POSTINGS)
        if "2018-01-02" in str(path)
    }
    assert [partition[:3] for partition in compact(scattered, POSTINGS)] == [
        ("2018-01-01", 3, 1),
        ("2018-01-02", 1, 1),
    ]
    assert unchanged_files < (compacted_files := list_data_files(scattered, POSTINGS))
    compact(scattered, POSTINGS)
    assert list_data_files(scattered, POSTINGS) == compacted_files
    assert_same_rows(scattered.read(POSTINGS).collect(), ALL_ROWS)


def test_crash_after_deleting_old_files_loses_no_data(monkeypatch, spark, scattered):
    def clear_partition_before_crash(folder, *_):
        if folder.path == scattered.location(POSTINGS):
            folder.clear((jan(1),))
            return True

    inject_failure_once(monkeypatch, DataFolder, "_write", clear_partition_before_crash)
    with pytest.raises(Stop):
        compact(scattered, POSTINGS)
    assert_same_rows(scattered.read(POSTINGS).collect(), ALL_ROWS)
    scattered.append(POSTINGS, create_df(spark, POSTINGS, BATCHES[1]))
    assert compact(scattered, POSTINGS)[0][:3] == ("2018-01-01", 2, 1)
    assert_same_rows(scattered.read(POSTINGS).collect(), ALL_ROWS + BATCHES[1])


def test_mismatched_copy_does_not_replace_original(monkeypatch, scattered):
    monkeypatch.setattr(
        DataFolder,
        "write_copy",
        lambda folder, _: folder.copy.write(folder.read().distinct(), "overwrite"),
    )
    with pytest.raises(CompactionMismatchError):
        compact(scattered, POSTINGS)
    assert_same_rows(scattered.read(POSTINGS).collect(), ALL_ROWS)


def test_compacts_run_log_to_one_file_and_preserves_events(warehouse):
    events = [
        (1, "", "STARTED", None, datetime(2018, 1, 1, 0, 0, 0, 7), "а\nб")
    ] * 2 + [(2, *[None] * 5)]
    for event in events:
        warehouse.append_records(LOG_EVENTS, [dict(zip(LOG_EVENTS.columns, event))])
    assert [partition[:3] for partition in compact(warehouse, LOG_EVENTS)] == [
        ("all", 3, 1)
    ]
    assert_same_rows(warehouse.read_journal(LOG_EVENTS).collect(), events)


def test_adjusts_split_size_for_large_row_counts(monkeypatch, spark, scattered):
    writes = record_writes(monkeypatch)
    with override_settings(spark, {TASK_ROWS_SETTING: 1}):
        assert [
            partition.files_after for partition in compact(scattered, POSTINGS)
        ] == [1, 1]
    assert [write.split_bytes for write in writes if "Exchange" in write.plan] == [
        str(16 << 20)
    ] * 2
    assert_same_rows(scattered.read(POSTINGS).collect(), ALL_ROWS)
