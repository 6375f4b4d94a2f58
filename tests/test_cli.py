"""Tests for CLI commands that query or update a warehouse. See ``test_month_end`` for month-end close commands."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from saldora.cli import main
from saldora.model.tables import INTEREST_RATES, POSTINGS, SNAPSHOTS, TURNOVER
from saldora.streaming.feeds import LANDED_POSTINGS
from saldora.streaming.monitors import HOURLY_ARRIVALS, RUN_ALERTS
from saldora.streaming.totals import CURRENT_BALANCES, LEDGER_TURNOVER
from tests.support import (
    SMALL_BANK_DATA,
    create_arrow_table,
    create_df,
    jan,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture
def run(spark, warehouse):
    for table, rows in SMALL_BANK_DATA.items():
        warehouse.replace(table, create_df(spark, table, rows))
    return lambda *args: main(["--warehouse", warehouse.root, *map(str, args)])


def test_marts_are_queryable_with_sql_after_catch_up(run, capsys):
    run("catch-up", "2017-12-31", "2018-01-01", "2018-01-03")
    run(
        "sql",
        "SELECT max(balance_out) FROM dm_account_balance_f JOIN md_account_d USING (account_rk)",
    )
    stdout = capsys.readouterr().out
    assert (
        "recomputed for 2018-01-01 to 2018-01-03" in stdout
        and "1120.00000000" in stdout
    )


def test_analyse_writes_only_to_new_directory(spark, run, tmp_path):
    def run_analysis(name, *extra_args):
        run("analyse", name, "--output", tmp_path / name, *extra_args)
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / name)), "account_rk"
        )

    assert run_analysis("busy-accounts") == [(1,), (2,), (3,), (5,)]
    assert run_analysis("stranded-balances", "--period", jan(1), jan(31)) == [
        (3,),
        (6,),
    ]
    assert (6,) in run_analysis("orphans")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run_analysis("orphans")
    with pytest.raises(SystemExit, match="--period"):
        run_analysis("statements")


def test_follow_updates_aggregates_from_landed_postings(warehouse, run, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {})
    pq.write_table(
        create_arrow_table(POSTINGS, SMALL_BANK_DATA[POSTINGS]),
        f"{landing_dir}/1.parquet",
    )
    for aggregate in ("turnover", "balances", "ledger-turnover", "arrivals"):
        run("follow", aggregate, landing_dir, "--period", jan(1), jan(31))
    output_tables = (TURNOVER, CURRENT_BALANCES, LEDGER_TURNOVER, HOURLY_ARRIVALS)
    assert [warehouse.read(table).count() for table in output_tables] == [6, 5, 2, 3]


def test_ingest_appends_or_upserts_feed_files(warehouse, run, tmp_path):
    posting_files = {
        "1/1.csv": "oper_date;credit_account_rk;debet_account_rk\n5-1-2018;1;2"
    }
    balance_files = {"1/1.csv": "on_date;account_rk;balance_out\n31.12.2017;1;4000"}
    run("ingest", POSTINGS.name, write_files(tmp_path / "postings", posting_files))
    run("ingest", SNAPSHOTS.name, write_files(tmp_path / "balances", balance_files))
    run("compact", SNAPSHOTS.name)
    assert not warehouse.release(SNAPSHOTS).patches
    assert collect_sorted_rows(warehouse.read(LANDED_POSTINGS), "oper_date") == [
        (jan(5),)
    ]
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS)) == [
        (jan(0), 1, None, 4000),
        *SMALL_BANK_DATA[SNAPSHOTS][1:],
    ]


def test_rejected_load_sets_exit_code_and_raises_alert(warehouse, run, tmp_path):
    # The date is deliberately invalid.
    feed_dir = write_files(
        tmp_path / "feeds", {"ft_balance_f.csv": "on_date;account_rk\n31.02.2018;1"}
    )
    assert run("load", feed_dir, "--feed", SNAPSHOTS.name) == 1
    assert run("watch") == 0
    assert collect_sorted_rows(warehouse.read(RUN_ALERTS), "alert") == [("failed",)]


def test_accrues_later_month_interest_on_carried_forward_balances(
    run, tmp_path, capsys
):
    pq.write_table(
        create_arrow_table(INTEREST_RATES, [(30102, 1, jan(1), None, 0, "0.365")]),
        tmp_path / "rates.parquet",
    )
    run("accrue", tmp_path / "rates.parquet", jan(32), jan(41))
    assert "10.60000000" in capsys.readouterr().out
