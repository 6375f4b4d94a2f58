"""CLI subcommand and argument definitions."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

from saldora.cli import commands
from saldora.cli.analyses import ANALYSES
from saldora.functions.encodings import FALLBACK_ENCODINGS, LATIN_1
from saldora.ingest.feeds import FEEDS
from saldora.marts.balances import CurrencySource
from saldora.marts.rates import RateMatch
from saldora.sources.warehouse import Warehouse

Handler = Callable[[Warehouse, Namespace], int | None]

_DATE_ARG_OPTIONS = {"type": date.fromisoformat}
_FEED_NAMES = [feed.name for feed in FEEDS]
_ARGUMENTS = {
    "folder": {"help": "folder of CSV files"},
    "path": {"help": "CSV file, or folder of them"},
    "deliveries": {
        "nargs": "*",
        "help": "folders of feed files to load first, oldest first",
    },
    "opening_date": {
        **_DATE_ARG_OPTIONS,
        "help": "date of the source snapshot that opens the balances",
    },
    "first": {**_DATE_ARG_OPTIONS, "help": "first day, as yyyy-mm-dd"},
    "last": {
        **_DATE_ARG_OPTIONS,
        "nargs": "?",
        "help": "last day; by default the first",
    },
    "report_dates": {
        **_DATE_ARG_OPTIONS,
        "nargs": "+",
        "help": "the day after each period",
    },
    "analysis": {
        "choices": list(ANALYSES),
        "metavar": "analysis",
        "help": f"one of {', '.join(ANALYSES)}",
    },
    "statement": {"help": "a query; tables go by their names without the layer"},
    "feed": {"choices": _FEED_NAMES, "help": "the feed whose files land"},
    "total": {
        "choices": ["turnover", "balances", "ledger-turnover", "arrivals"],
        "help": "what to keep current",
    },
    "landing": {"help": "folder in which the files land"},
    "url": {"help": "JDBC address of the database"},
    "rates": {"help": "Parquet table of tiered interest rates"},
    "table": {
        "choices": list(commands.STORED_TABLES),
        "help": "a stored table, by its name without the layer",
    },
    "--properties": {
        "type": Path,
        "help": "JSON file of JDBC connection properties, such as user and password",
    },
    "--period": {
        **_DATE_ARG_OPTIONS,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "the days to cover",
    },
    "--opening-date": {
        **_DATE_ARG_OPTIONS,
        "help": "snapshot that the balances begin with; by default that of the marts",
    },
    "--open-empty": {
        "action": "store_true",
        "help": "begin from zero if the opening date has no snapshot",
    },
    "--file-size": {
        "type": int,
        "default": 128,
        "help": "target size of a file in MiB",
    },
    "--output": {
        "help": "new folder for the result as Parquet; by default its first rows are shown"
    },
    "--every": {
        "help": "trigger interval, such as '1 minute'; by default work off what has landed and end"
    },
    "--report-date": {
        **_DATE_ARG_OPTIONS,
        "required": True,
        "help": "the day after the month",
    },
    "--export-to": {"required": True, "help": "folder for the exported report"},
    "--since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "when the days were last computed",
    },
    "--feed": {
        "action": "append",
        "choices": _FEED_NAMES,
        "help": "only this feed; repeatable",
    },
    "--delivery": {
        "type": int,
        "default": 1,
        "help": "number under which bad lines are set aside",
    },
    "--fallback": {
        "choices": FALLBACK_ENCODINGS,
        "default": LATIN_1,
        "help": "encoding of files that are not UTF-8",
    },
    "--rate-match": {
        "choices": list(RateMatch),
        "default": RateMatch.EXACT,
        "help": "days that a rate applies to",
    },
    "--currency-from": {
        "choices": list(CurrencySource),
        "default": CurrencySource.ACCOUNT,
        "help": "whose currency converts the opening balances",
    },
    "--resume": {
        "action": "store_true",
        "help": "record progress and skip the days that are complete",
    },
    "--include-closed": {
        "action": "store_true",
        "help": "also report accounts closed during the period",
    },
    "--balance-fanout": {
        "action": "store_true",
        "help": "count balances once per turnover day, as old filings did",
    },
    "--single-file": {"action": "store_true", "help": "write one file"},
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="saldora", description="Bank ledger jobs on Apache Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Handler, *arg_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    feed_args = ("folder", "--feed", "--delivery", "--fallback")
    closing_args = ("deliveries", "--report-date", "--export-to", "--fallback")
    opening_args = ("--opening-date", "--open-empty")
    conversion_args = ("--rate-match", "--currency-from")
    report_args = ("--include-closed", "--balance-fanout")
    add_command("screen", commands.validate_feeds, *feed_args)
    add_command("load", commands.load, *feed_args)
    add_command("merge", commands.upsert_feeds, *feed_args)
    add_command("open", commands.init_balance_mart, "opening_date", "--currency-from")
    add_command("turnover", commands.turnover, "first", "last", "--rate-match")
    add_command("balances", commands.balances, "first", "last")
    add_command(
        "backfill",
        commands.fill_marts,
        "opening_date",
        "first",
        "last",
        "--resume",
        *conversion_args,
    )
    add_command(
        "restate", commands.restate_days, "first", "last", "--since", "--rate-match"
    )
    add_command(
        "catch-up",
        commands.rerun_stale_days,
        "opening_date",
        "first",
        "last",
        *conversion_args,
    )
    add_command("form101", commands.build_form101, "report_dates", *report_args)
    add_command("export", commands.export_form101, "folder", "--single-file")
    add_command("import", commands.import_form101_copy, "path")
    add_command("import-branches", commands.import_branches, "folder")
    add_command(
        "close-month",
        commands.close,
        *closing_args,
        *opening_args,
        *conversion_args,
        *report_args,
    )
    add_command(
        "close-in-database",
        commands.close_in_database,
        "url",
        "--report-date",
        "--properties",
        *opening_args,
    )
    add_command(
        "analyse",
        commands.run_analysis,
        "analysis",
        "--period",
        "--opening-date",
        "--output",
    )
    add_command(
        "accrue",
        commands.accrue_interest,
        "rates",
        "first",
        "last",
        "--opening-date",
        "--output",
    )
    add_command("compact", commands.compact_table, "table", "--file-size")
    add_command("sql", commands.sql, "statement", "--output")
    add_command(
        "ingest", commands.ingest_feed, "feed", "landing", "--every", "--fallback"
    )
    add_command(
        "follow",
        commands.stream_totals,
        "total",
        "landing",
        "--every",
        "--period",
        "--opening-date",
    )
    add_command("watch", commands.monitor_runs, "--every")
    add_command("log", commands.show_run_log)
    return parser
