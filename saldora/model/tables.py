"""Table definitions for the warehouse.

Column names and lengths match the bank's feed files and the submitted report, so that existing
files load unchanged. ``debet`` and ``reduced_cource`` are the feeds' spellings of debit and exchange
rate, and ``_rk`` marks a surrogate key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(23, 8)
# MONEY * RATE is exactly decimal(38, 16), so a currency conversion is rounded only once.
RATE = DecimalType(14, 8)


@dataclass(frozen=True)
class Field:
    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. Parquet enforces no constraints, so the loaders validate the ones declared here."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def qualified_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def extended(self, *extra_fields: Field) -> Table:
        """Return this table's definition with extra metadata columns that its other readers do not see."""
        return replace(self, fields=self.fields + extra_fields)


POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", DATE, required=True),
        Field("credit_account_rk", BIGINT, required=True),
        Field("debet_account_rk", BIGINT, required=True),
        Field("credit_amount", MONEY),
        Field("debet_amount", MONEY),
        Field("loaded_at", TIMESTAMP, required=True),
    ),
    partition_by=("oper_date",),
)

SNAPSHOTS = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("currency_rk", BIGINT),
        Field("balance_out", MONEY),
    ),
    key=("on_date", "account_rk"),
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("account_number", TEXT, required=True, max_length=20),
        Field("char_type", TEXT, required=True, max_length=1),
        Field("currency_rk", BIGINT, required=True),
        Field("currency_code", TEXT, required=True, max_length=3),
    ),
    key=("data_actual_date", "account_rk"),
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", BIGINT, required=True),
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_code", TEXT, max_length=3),
        Field("code_iso_char", TEXT, max_length=3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_rk", BIGINT, required=True),
        Field("reduced_cource", RATE),
        Field("code_iso_num", TEXT, max_length=3),
    ),
    key=("data_actual_date", "currency_rk"),
)

CHART = Table(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", TEXT, max_length=1),
        Field("chapter_name", TEXT, max_length=16),
        Field("section_number", INT),
        Field("section_name", TEXT, max_length=22),
        Field("subsection_name", TEXT, max_length=21),
        Field("ledger1_account", INT),
        Field("ledger1_account_name", TEXT, max_length=47),
        Field("ledger_account", BIGINT, required=True),
        Field("ledger_account_name", TEXT, max_length=153),
        Field("characteristic", TEXT, max_length=1),
        Field("is_resident", INT),
        Field("is_reserve", INT),
        Field("is_reserved", INT),
        Field("is_loan", INT),
        Field("is_reserved_assets", INT),
        Field("is_overdue", INT),
        Field("is_interest", INT),
        Field("pair_account", TEXT, max_length=5),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
        Field("is_rub_only", INT),
        Field("min_term", TEXT, max_length=1),
        Field("min_term_measure", TEXT, max_length=1),
        Field("max_term", TEXT, max_length=1),
        Field("max_term_measure", TEXT, max_length=1),
        Field("ledger_acc_full_name_translit", TEXT, max_length=1),
        Field("is_revaluation", TEXT, max_length=1),
        Field("is_correct", TEXT, max_length=1),
    ),
    key=("ledger_account", "start_date"),
)

DETAIL_TABLES = (ACCOUNTS, CURRENCIES, RATES, CHART, POSTINGS, SNAPSHOTS)

# Rows with the same ledger account, currency and start date are the tiers of one version. The table has no feed.
INTEREST_RATES = Table(
    "ds",
    "md_interest_rate_d",
    (
        Field("ledger_account", BIGINT, required=True),
        Field("currency_rk", BIGINT, required=True),
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("tier_from", MONEY, required=True),
        Field("annual_rate", DecimalType(9, 8)),
    ),
    key=("ledger_account", "currency_rk", "data_actual_date", "tier_from"),
)

# In the daily marts ``_rub`` means "converted to roubles".
TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", DATE),
        Field("account_rk", BIGINT),
        Field("credit_amount", MONEY),
        Field("credit_amount_rub", MONEY),
        Field("debet_amount", MONEY),
        Field("debet_amount_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
)

BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", DATE),
        Field("account_rk", BIGINT),
        Field("balance_out", MONEY),
        Field("balance_out_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
)

# In Form 101 every amount is in roubles: ``_rub`` comes from rouble accounts, ``_val`` from foreign-currency ones.
MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_AMOUNTS = tuple(
    f"{measure}_{suffix}" for measure in MEASURES for suffix in ("rub", "val", "total")
)
REPORT_TOTALS = tuple(f"{measure}_total" for measure in MEASURES)

FORM101 = Table(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", DATE),
        Field("to_date", DATE),
        Field("chapter", TEXT, max_length=1),
        Field("ledger_account", TEXT, max_length=5),
        Field("characteristic", TEXT, max_length=1),
        *(Field(name, MONEY) for name in REPORT_AMOUNTS),
    ),
    key=("from_date", "to_date", "ledger_account", "characteristic"),
    partition_by=("from_date", "to_date"),
)

# Imported files may have been edited by hand, so this table has no primary key.
FORM101_COPY = Table("dm", "dm_f101_round_f_v2", FORM101.fields)

BRANCH_REPORTS = Table(
    "dm",
    "dm_f101_branch_f",
    (
        Field("branch_no", BIGINT),
        Field("revision", BIGINT),
        Field("line_no", BIGINT),
        *FORM101.fields,
    ),
    key=("branch_no", "line_no"),
)

LOG_EVENTS = Table(
    "logs",
    "etl_log_events",
    (
        Field("run_id", BIGINT, required=True),
        Field("table_name", TEXT),
        Field("status", TEXT),
        Field("rows_loaded", BIGINT),
        Field("logged_at", TIMESTAMP),
        Field("message", TEXT),
    ),
)

RUN_LOG = Table(
    "logs",
    "etl_logs",
    (
        Field("run_id", BIGINT, required=True),
        Field("table_name", TEXT),
        Field("status", TEXT),
        Field("rows_loaded", BIGINT),
        Field("start_time", TIMESTAMP),
        Field("end_time", TIMESTAMP),
        Field("message", TEXT),
    ),
    key=("run_id",),
)

WAREHOUSE_TABLES = (
    *DETAIL_TABLES,
    TURNOVER,
    BALANCES,
    FORM101,
    FORM101_COPY,
    BRANCH_REPORTS,
    RUN_LOG,
)
