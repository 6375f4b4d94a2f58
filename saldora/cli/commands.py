"""CLI command handlers. Each docstring is used as the command's help text, and the return value as its exit code."""

from __future__ import annotations

import json
from argparse import Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.analytics.interest import compute_accrued_interest
from saldora.cli import analyses
from saldora.controls.completeness import count_table_rows, count_rows_per_date
from saldora.ingest.feeds import FEEDS, KEYED_FEEDS, LINEAGE_FIELDS, Feed
from saldora.ingest.files import Delivery
from saldora.ingest.load import LoadResult, Outcome, load_delivery
from saldora.ingest.merge import merge_delivery
from saldora.ingest.profiling import build_constraint_report, preview_reload
from saldora.ingest.quarantine import validate_files
from saldora.marts.jobs import load_opening_balances, refresh_balances, refresh_turnover
from saldora.marts.views import StoredMarts
from saldora.model.periods import Period
from saldora.model.tables import (
    FORM101,
    INTEREST_RATES,
    LOG_EVENTS,
    POSTINGS,
    RUN_LOG,
    WAREHOUSE_TABLES,
)
from saldora.plans.backfill import backfill, resume_backfill
from saldora.plans.catch_up import catch_up
from saldora.plans.compaction import compact
from saldora.plans.database_sync import close_month_in_database
from saldora.plans.month_end import Opening, close_month
from saldora.plans.restatement import restate
from saldora.reports.branches import import_branch_files
from saldora.reports.exchange import export_report, import_report
from saldora.reports.form101 import ReportOptions
from saldora.reports.jobs import refresh_form101
from saldora.reports.summaries import report_preview, report_stats
from saldora.runlog.history import MartHistory
from saldora.runlog.summary import refresh_run_log
from saldora.sources.database import Database
from saldora.sources.ledger import Ledger
from saldora.sources.warehouse import Warehouse
from saldora.streaming import monitors, totals
from saldora.streaming.batches import read_table_stream
from saldora.streaming.feeds import ingest_postings, merge_files

# Table definitions by name, including all the metadata columns added on write.
STORED_TABLES = {
    table.name: table
    for table in (
        *WAREHOUSE_TABLES,
        *(feed.loaded_table.extended(*LINEAGE_FIELDS) for feed in KEYED_FEEDS),
        totals.CURRENT_BALANCES,
        totals.LEDGER_TURNOVER,
        LOG_EVENTS,
    )
}


def validate_feeds(warehouse: Warehouse, args: Namespace) -> int:
    """Validate feed files without loading them: preview the changes and quarantine invalid lines."""
    feeds = _select_feeds(args, FEEDS)
    files = _read_delivery(warehouse, args, feeds).files
    build_constraint_report(files).show()
    preview_reload(files, warehouse.ledger(), feeds).show()
    return int(validate_files(warehouse, files, feeds) > 0)


def load(warehouse: Warehouse, args: Namespace) -> int:
    """Overwrite detail tables with the feed files in a folder."""
    feeds = _select_feeds(args, FEEDS)
    return _show_load_results(
        warehouse,
        load_delivery(warehouse, _read_delivery(warehouse, args, feeds), feeds),
    )


def upsert_feeds(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert the feed files in a folder into the keyed detail tables."""
    feeds = _select_feeds(args, KEYED_FEEDS)
    print(
        *merge_delivery(warehouse, _read_delivery(warehouse, args, feeds), feeds),
        sep="\n",
    )


def init_balance_mart(warehouse: Warehouse, args: Namespace) -> None:
    """Initialize the balance mart from a source snapshot."""
    print(
        load_opening_balances(
            warehouse, warehouse.ledger(), args.opening_date, args.currency_from
        ),
        "rows",
    )


def turnover(warehouse: Warehouse, args: Namespace) -> None:
    """Compute turnover for a date or date range."""
    print(
        refresh_turnover(
            warehouse, warehouse.ledger(), _parse_period(args), args.rate_match
        ),
        "rows",
    )


def balances(warehouse: Warehouse, args: Namespace) -> None:
    """Roll balances forward over a date or date range."""
    print(refresh_balances(warehouse, warehouse.ledger(), _parse_period(args)), "rows")


def fill_marts(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill both daily marts for a date range."""
    job = resume_backfill if args.resume else backfill
    period = _parse_period(args)
    job(
        warehouse,
        warehouse.ledger(),
        args.opening_date,
        period,
        **_parse_conversion_options(args),
    )
    count_rows_per_date(StoredMarts(warehouse), period).orderBy("on_date").show(
        len(period)
    )


def restate_days(warehouse: Warehouse, args: Namespace) -> None:
    """Restate previously computed days to include back-dated postings."""
    changes_df = restate(
        warehouse, warehouse.ledger(), _parse_period(args), args.since, args.rate_match
    )
    print(changes_df.count(), "balances changed")


def rerun_stale_days(warehouse: Warehouse, args: Namespace) -> None:
    """Rerun the days in a date range that are stale according to the run log."""
    turnover_days, stale_period = catch_up(
        warehouse,
        warehouse.ledger(),
        args.opening_date,
        _parse_period(args),
        **_parse_conversion_options(args),
    )
    print(
        f"{len(turnover_days)} turnover days rerun, balances recomputed for {stale_period}"
        if stale_period
        else "nothing was out of date"
    )


def build_form101(warehouse: Warehouse, args: Namespace) -> None:
    """Compute and store Form 101."""
    refresh_form101(
        warehouse, warehouse.ledger(), args.report_dates, _parse_report_options(args)
    )
    for report_date in args.report_dates:
        _show_report(warehouse, report_date)


def export_form101(warehouse: Warehouse, args: Namespace) -> None:
    """Export all stored periods of Form 101 to CSV."""
    print(export_report(warehouse, args.folder, args.single_file), "rows")


def import_form101_copy(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the copy of Form 101 with the contents of CSV files."""
    print(import_report(warehouse, args.path), "rows")


def import_branches(warehouse: Warehouse, args: Namespace) -> None:
    """Import the Form 101 files returned by branches."""
    import_branch_files(warehouse, args.folder).groupBy("status").count().show()


def close(warehouse: Warehouse, args: Namespace) -> int:
    """Run the full month-end pipeline, from loading the feeds to exporting and re-importing the report."""
    deliveries = (
        Delivery.from_folder(
            warehouse.spark, folder, FEEDS, delivery_number, args.fallback
        )
        for delivery_number, folder in enumerate(args.deliveries, start=1)
    )
    close_kwargs = {
        "options": _parse_report_options(args),
        **_parse_conversion_options(args),
    }
    load_results = close_month(
        warehouse,
        deliveries,
        args.report_date,
        args.export_to,
        _parse_opening(args),
        **close_kwargs,
    )
    _show_report(warehouse, args.report_date)
    return _show_load_results(warehouse, load_results)


def close_in_database(warehouse: Warehouse, args: Namespace) -> None:
    """Close a month from the detail tables of a database, and publish the marts and the report back to it."""
    properties = (
        json.loads(args.properties.read_text("utf-8")) if args.properties else {}
    )
    database = Database(warehouse.spark, args.url, properties)
    close_month_in_database(database, warehouse, args.report_date, _parse_opening(args))
    _show_report(warehouse, args.report_date)


def run_analysis(warehouse: Warehouse, args: Namespace) -> None:
    """Run a control or an analysis on the detail layer."""
    ledger = _load_ledger(warehouse, args)
    analysis_name = args.analysis
    if analysis_name in analyses.POSTING_ANALYSES:
        result_df = analyses.POSTING_ANALYSES[analysis_name](ledger.postings)
    elif analysis_name in analyses.LEDGER_ANALYSES:
        result_df = analyses.LEDGER_ANALYSES[analysis_name](ledger)
    else:
        result_df = analyses.PERIOD_ANALYSES[analysis_name](
            ledger, _parse_required_period(args)
        )
    _write_or_show(result_df, args.output)


def accrue_interest(warehouse: Warehouse, args: Namespace) -> None:
    """Accrue daily interest on the closing balances and aggregate it by account and month."""
    rates_df = warehouse.spark.read.schema(INTEREST_RATES.schema).parquet(args.rates)
    _write_or_show(
        compute_accrued_interest(
            _load_ledger(warehouse, args), rates_df, _parse_period(args)
        ),
        args.output,
    )


def compact_table(warehouse: Warehouse, args: Namespace) -> None:
    """Compact a stored table's small files. No other job may write to the table during compaction."""
    print(
        *compact(warehouse, STORED_TABLES[args.table], args.file_size << 20), sep="\n"
    )


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Query the stored tables with Spark SQL."""
    warehouse.create_views(*WAREHOUSE_TABLES)
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def ingest_feed(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest a feed's CSV files as they arrive. Postings are appended; other feeds are upserted by key."""
    feed = next(feed for feed in FEEDS if feed.name == args.feed)
    if feed.table.key:
        query = merge_files(
            warehouse, feed, args.landing, args.every, fallback=args.fallback
        )
    else:
        query = ingest_postings(
            warehouse, args.landing, args.every, fallback=args.fallback
        )
    query.awaitTermination()


def stream_totals(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update totals from a stream of Parquet posting files."""
    ledger = _load_ledger(warehouse, args)
    postings_df = read_table_stream(warehouse.spark, args.landing, POSTINGS)
    match args.total:
        case "turnover":
            query = totals.stream_turnover(warehouse, ledger, postings_df, args.every)
        case "balances":
            query = totals.stream_balances(
                warehouse, ledger, postings_df, _parse_required_period(args), args.every
            )
        case "ledger-turnover":
            query = totals.stream_ledger_turnover(
                warehouse, ledger, postings_df, args.every
            )
        case _:
            query = monitors.monitor_arrivals(warehouse, postings_df, args.every)
    query.awaitTermination()


def monitor_runs(warehouse: Warehouse, args: Namespace) -> None:
    """Monitor warehouse runs and record alerts for those that fail, run too long or never finish."""
    events_df = read_table_stream(
        warehouse.spark, warehouse.journal_folder(LOG_EVENTS), LOG_EVENTS, "json"
    )
    monitors.watch_runs(warehouse, events_df, args.every).awaitTermination()
    warehouse.read(monitors.RUN_ALERTS).orderBy(F.desc("start_time")).show()


def show_run_log(warehouse: Warehouse, _args: Namespace) -> None:
    """Rebuild the run log table and show the latest runs."""
    refresh_run_log(warehouse)
    warehouse.read(RUN_LOG).orderBy(F.desc("start_time")).show(truncate=80)


def _select_feeds(args: Namespace, default_feeds: Sequence[Feed]) -> Sequence[Feed]:
    return (
        [feed for feed in FEEDS if feed.name in args.feed]
        if args.feed
        else default_feeds
    )


def _read_delivery(
    warehouse: Warehouse, args: Namespace, feeds: Sequence[Feed]
) -> Delivery:
    return Delivery.from_folder(
        warehouse.spark, args.folder, feeds, args.delivery, args.fallback
    )


def _parse_period(args: Namespace) -> Period:
    return Period(args.first, args.last or args.first)


def _parse_required_period(args: Namespace) -> Period:
    if args.period is None:
        raise SystemExit("this needs --period FIRST LAST")
    return Period(*args.period)


def _load_ledger(warehouse: Warehouse, args: Namespace) -> Ledger:
    """Load the ledger. The opening date defaults to that of the stored marts so that results match them."""
    return warehouse.ledger(
        args.opening_date
        or min(MartHistory.of(warehouse).balance_days(date.max), default=None)
    )


def _parse_opening(args: Namespace) -> Opening:
    return Opening(args.opening_date, args.open_empty)


def _parse_conversion_options(args: Namespace) -> dict[str, str]:
    return {"rate_match": args.rate_match, "currency_from": args.currency_from}


def _parse_report_options(args: Namespace) -> ReportOptions:
    return ReportOptions(
        include_closed=args.include_closed, balance_fanout=args.balance_fanout
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _show_load_results(warehouse: Warehouse, results: Sequence[LoadResult]) -> int:
    for result in results:
        print(
            f"{result.feed}: {result.outcome}, {result.problem or f'{result.rows_loaded} rows'}"
        )
    count_table_rows(warehouse.ledger()).orderBy("table_name").show()
    return int(any(result.outcome is Outcome.REJECTED for result in results))


def _show_report(warehouse: Warehouse, report_date: date) -> None:
    report_df = warehouse.read(FORM101)
    period = Period.for_report_date(report_date)
    report_stats(report_df, period).show()
    report_preview(report_df, period).show(truncate=False)
