"""Tests for loading and merging from directories of CSV files. The malformed lines are synthetic."""

from __future__ import annotations

import pytest
from saldora.ingest import feeds
from saldora.ingest.feeds import BALANCE_FEED
from saldora.ingest.files import FeedFiles
from saldora.ingest.merge import merge_delivery, merge_feed
from saldora.ingest.profiling import preview_reload
from saldora.ingest.quarantine import QUARANTINE, validate_files
from saldora.model.tables import ACCOUNTS, CURRENCIES, POSTINGS, RATES, SNAPSHOTS
from saldora.sources.releases import ReleaseChain
from tests.support import (
    Stop,
    list_data_files,
    create_df,
    jan,
    get_logged_runs,
    collect_sorted_rows,
    inject_failure_once,
    write_files,
)

BALANCE_HEADER = "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n"
CURRENCY_HEADER = b"currency_rk;data_actual_date;currency_code;code_iso_char\n"
POSTING_HEADER = (
    "oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount\n"
)
EXISTING_BALANCES = [(jan(0), 1, 1, 100), (jan(0), 2, None, 200), (jan(0), 3, 1, 300)]


@pytest.fixture
def folder(tmp_path):
    return lambda files: write_files(tmp_path / "delivery", files)


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.replace(SNAPSHOTS, create_df(spark, SNAPSHOTS, EXISTING_BALANCES))
    return warehouse


UPDATES_CSV = (
    BALANCE_HEADER
    + "31.12.2017;1;;\n31.12.2017;1;1;5\n31.12.2017;2;;200\n31.12.2017;3;1;oops\r\n31.12.2017;4;1;4"
)
MERGED_BALANCES = [(jan(0), 1, None, None), *EXISTING_BALANCES[1:], (jan(0), 4, 1, 4)]


def test_merge_counts_every_line_and_is_idempotent(stocked, folder):
    source_dir = folder({"ft_balance_f.csv": UPDATES_CSV})
    assert merge_delivery(stocked, source_dir)[-1] == ("ft_balance_f", 1, 1, 1, 1, 1, 4)
    assert merge_feed(stocked, BALANCE_FEED, source_dir) == (
        "ft_balance_f",
        1,
        1,
        0,
        0,
        3,
        4,
    )
    assert collect_sorted_rows(stocked.read(SNAPSHOTS)) == MERGED_BALANCES
    quarantined_rows = collect_sorted_rows(
        stocked.read(QUARANTINE), "line_no", "line_bytes", "reason"
    )
    assert quarantined_rows == [(5, b"31.12.2017;3;1;oops\r", "bad_number")]


def test_failed_merge_can_be_retried_without_data_loss(monkeypatch, stocked, folder):
    source_dir = folder({"ft_balance_f.csv": UPDATES_CSV})
    inject_failure_once(monkeypatch, ReleaseChain, "add", lambda *_: True)
    with pytest.raises(Stop):
        merge_feed(stocked, BALANCE_FEED, source_dir)
    assert collect_sorted_rows(stocked.read(SNAPSHOTS)) == EXISTING_BALANCES
    merge_feed(stocked, BALANCE_FEED, source_dir)
    assert collect_sorted_rows(stocked.read(SNAPSHOTS)) == MERGED_BALANCES
    assert get_logged_runs(stocked, "status", "rows_loaded") == [
        ("FAILED", 0),
        ("SUCCESS", 3),
    ]


def test_postings_cannot_be_merged(warehouse, folder):
    with pytest.raises(ValueError, match="no key"):
        merge_feed(warehouse, feeds.POSTING_FEED, folder({}))


def test_validating_corrected_delivery_clears_quarantine(spark, stocked, folder):
    for content, invalid_count in (
        (UPDATES_CSV, 1),
        (UPDATES_CSV.replace("oops", "3"), 0),
    ):
        files = FeedFiles.from_folder(spark, folder({"ft_balance_f.csv": content}))
        assert (
            validate_files(stocked, files, [BALANCE_FEED])
            == stocked.read(QUARANTINE).count()
            == invalid_count
        )
    assert collect_sorted_rows(stocked.read(SNAPSHOTS)) == EXISTING_BALANCES


def test_single_row_merge_does_not_rewrite_existing_files(stocked, folder):
    files_before = list_data_files(stocked, SNAPSHOTS)
    merge_feed(
        stocked,
        BALANCE_FEED,
        folder({"ft_balance_f.csv": BALANCE_HEADER + "31.12.2017;3;1;7"}),
    )
    assert list_data_files(stocked, SNAPSHOTS) == files_before and [
        row_count for _, row_count in stocked.release(SNAPSHOTS).patches
    ] == [1]


def test_preview_shows_no_changes_for_skipped_or_rejected_loads(spark, stocked, folder):
    files = {
        "md_currency_d.csv": CURRENCY_HEADER + b"1;2018-1-1;643;RUB",
        "ft_posting_f.csv": POSTING_HEADER + "1-1-2018;1;2;5;5\n1-1-2018;1;2;oops;5",
        "ft_balance_f.csv": BALANCE_HEADER + "1.1.2018;1;1;5",
    }
    preview_df = preview_reload(
        FeedFiles.from_folder(spark, folder(files)), stocked.ledger()
    )
    assert collect_sorted_rows(
        preview_df.filter("outcome != 'EMPTY'").drop("delivery")
    ) == [
        ("ft_balance_f", "SKIPPED", 0, 0, 3, 0),
        ("ft_posting_f", "REJECTED", 0, 0, 0, 0),
        ("md_currency_d", "LOADED", 1, 0, 0, 0),
    ]
