"""Form 101: opening balance, turnover and closing balance per ledger account, all in roubles.

The marts are pre-aggregated to one row per account and period (the account sheet) before the rollup to ledger
accounts. This counts each balance once, regardless of how many days of turnover the account has.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.accounts import ROUBLE_CODES, is_rouble
from saldora.functions.dates import day
from saldora.functions.money import to_money, coalesce_zero, sum_columns
from saldora.marts.dimensions import account_versions, chart_on
from saldora.marts.views import Marts
from saldora.model.periods import Period
from saldora.model.tables import ACCOUNTS, FORM101, MEASURES
from saldora.operators.keyed import union_by_name
from saldora.operators.sizing import materialize_if_large
from saldora.sources.ledger import Ledger

PERIOD_COLUMNS = ["from_date", "to_date"]


@dataclass(frozen=True)
class ReportOptions:
    """Options for building Form 101.

    ``include_closed`` includes every account that was open at any point in the period, rather than only those
    open on its last day, and adds a ``closed_accounts`` column.

    ``balance_fanout`` reproduces reports filed by the legacy system, which counted an account's balances
    once per day with turnover. The overstatement is reported in ``excess_in`` and ``excess_out``.
    """

    include_closed: bool = False
    balance_fanout: bool = False
    rouble_codes: tuple[str, ...] = ROUBLE_CODES


DEFAULT_OPTIONS = ReportOptions()


def account_sheet(
    ledger: Ledger,
    marts: Marts,
    periods: Collection[Period],
    include_closed: bool = False,
) -> DataFrame:
    """Return one row per period and reported account, with its four rouble measures and ``turnover_days``."""
    balances = marts.balances(
        {on_date for period in periods for on_date in (period.eve, period.last)}
    )
    turnover = marts.turnover({on_date for period in periods for on_date in period})
    entries = union_by_name(
        [
            _explode_periods(balances, periods)
            .filter("on_date IN (date_sub(from_date, 1), to_date)")
            .selectExpr(
                *PERIOD_COLUMNS,
                "account_rk",
                "if(on_date < from_date, balance_out_rub, NULL) AS balance_in",
                "if(on_date = to_date, balance_out_rub, NULL) AS balance_out",
            ),
            _explode_periods(turnover, periods)
            .filter("on_date BETWEEN from_date AND to_date")
            .selectExpr(
                *PERIOD_COLUMNS,
                "account_rk",
                "on_date",
                "debet_amount_rub AS turn_deb",
                "credit_amount_rub AS turn_cre",
            ),
        ]
    )
    amounts = entries.groupBy(*PERIOD_COLUMNS, "account_rk").agg(
        *sum_columns(*MEASURES), F.expr("count(on_date) AS turnover_days")
    )
    sheet = _reported_accounts(ledger, periods, include_closed).join(
        amounts, [*PERIOD_COLUMNS, "account_rk"], "left"
    )
    zero_filled = sheet.withColumns(
        {name: coalesce_zero(name) for name in (*MEASURES, "turnover_days")}
    )
    return materialize_if_large(
        zero_filled, ledger.row_count(ACCOUNTS) * len(periods) * len(MEASURES)
    )


def trial_balance(
    ledger: Ledger,
    marts: Marts,
    periods: Collection[Period],
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build Form 101 for all periods in a single pass, excluding accounts that are not in the chart of accounts."""
    sheet = account_sheet(ledger, marts, periods, options.include_closed)
    extra_aggregates = []
    if options.balance_fanout:
        sheet = sheet.withColumns(
            {
                f"excess_{suffix}": to_money(
                    f"balance_{suffix} * int(greatest(turnover_days - 1, 0))"
                )
                for suffix in ("in", "out")
            }
        ).withColumns(
            {
                f"balance_{suffix}": F.expr(f"balance_{suffix} + excess_{suffix}")
                for suffix in ("in", "out")
            }
        )
        extra_aggregates += sum_columns("excess_in", "excess_out")
    if options.include_closed:
        extra_aggregates.append(F.count_if("closed").alias("closed_accounts"))
    report = split_by_currency(
        sheet,
        FORM101.key,
        MEASURES,
        *extra_aggregates,
        rouble_codes=options.rouble_codes,
    )
    columns = dict.fromkeys([*FORM101.columns, *report.columns])
    return with_chart_attributes(report, ledger, periods, ["chapter"]).selectExpr(
        *columns
    )


def split_by_currency(
    accounts: DataFrame,
    group_columns: Sequence[str],
    measures: Sequence[str],
    *extra_aggregates: Column,
    rouble_codes: Sequence[str] = ROUBLE_CODES,
) -> DataFrame:
    """Sum each measure per group over rouble (``_rub``), foreign currency (``_val``) and all (``_total``) accounts."""
    templates = {
        "rub": "if(is_rouble, {}, NULL)",
        "val": "if(is_rouble, NULL, {})",
        "total": "{}",
    }
    sums = {
        f"{measure}_{suffix}": template.format(measure)
        for measure in measures
        for suffix, template in templates.items()
    }
    classified = accounts.withColumn("is_rouble", is_rouble(codes=rouble_codes))
    return classified.groupBy(*group_columns).agg(
        *sum_columns(**sums), *extra_aggregates
    )


def with_chart_attributes(
    report: DataFrame,
    ledger: Ledger,
    periods: Collection[Period],
    attributes: Sequence[str],
) -> DataFrame:
    """Add chart of accounts attributes as of ``to_date``, dropping rows whose ledger account has no match."""
    chart = chart_on(ledger, [period.last for period in periods]).withColumnRenamed(
        "on_date", "to_date"
    )
    return report.join(
        chart.select("to_date", "ledger_account", *attributes),
        ["to_date", "ledger_account"],
    )


def filter_to_period(report: DataFrame, period: Period) -> DataFrame:
    return report.filter(
        (F.col("from_date") == day(period.first))
        & (F.col("to_date") == day(period.last))
    )


def sort_by_ledger_account(report: DataFrame) -> DataFrame:
    return report.orderBy(*FORM101.key)


def _explode_periods(df: DataFrame, periods: Collection[Period]) -> DataFrame:
    bounds = (
        f"struct(DATE '{p.first}' AS from_date, DATE '{p.last}' AS to_date)"
        for p in sorted(set(periods))
    )
    return df.selectExpr("*", f"inline(array({', '.join(bounds)}))")


def _reported_accounts(
    ledger: Ledger, periods: Collection[Period], include_closed: bool
) -> DataFrame:
    """Return each account's version as of its last open day in each period."""
    versions = (
        _explode_periods(account_versions(ledger), periods)
        .withColumn("last_open", F.least("data_actual_end_date", "to_date"))
        .filter("last_open >= greatest(data_actual_date, from_date)")
        .withColumn("closed", F.expr("last_open < to_date"))
    )
    if not include_closed:
        versions = versions.filter("NOT closed")
    latest_first = Window.partitionBy(*PERIOD_COLUMNS, "account_rk").orderBy(
        F.desc("last_open"), F.desc("data_actual_date")
    )
    return (
        versions.withColumn("_rank", F.row_number().over(latest_first))
        .filter("_rank = 1")
        .selectExpr(
            *PERIOD_COLUMNS,
            "account_rk",
            "ledger_account",
            "char_type AS characteristic",
            "currency_code",
            "closed",
        )
    )
