"""Generators for a small random bank dataset with every data quality issue the schemas allow. All data,
including the corrupted text, is synthetic."""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import product
from random import Random

from saldora.functions.accounts import ASSET, LIABILITY
from saldora.ingest.feeds import FEEDS, NULL_MARKERS, Feed
from saldora.model import tables
from saldora.model.tables import FORM101, Table
from tests.support import OPEN_END_DATE, create_arrow_table, make_chart_entry, jan

HOT_ACCOUNT = 1
KNOWN_ACCOUNTS = range(1, 41)
LEDGER_ACCOUNTS = ("30102", "30109", "40702", "45201", "99999", " 3010", "301")
ACCOUNT_TYPES = (
    *[ASSET, LIABILITY] * 6,
    "A",
    LIABILITY.lower(),
    " ",
    '"',
    ",",
    "\n",
    "",
)
CURRENCY_CODES = {1: "643", 2: "810", 3: "840", 4: "036", 5: "978", 9: "999"}
MALFORMED_VALUES = (
    "1,5",
    "12 500",
    "+1",
    "1.",
    ".5",
    "1e",
    "31.02.2018",
    "2018-02-30",
    "9" * 30,
    "x" * 200,
    " ",
    "١٢",
    "",
)


def _generate_interest_rates(rng: Random) -> Iterator[tuple]:
    for ledger_account, currency_rk in product(
        (30102, 40702, 45201, 99999, 301), (1, 2, 3, 4)
    ):
        for start, end in _generate_validity_intervals(rng, 4, None):
            for tier in rng.sample([-5, 0, 100, 5000, 10**9], rng.randint(1, 4)):
                rate = rng.choice([None, 0, "-0.005", "0.0725", "0.12345678"])
                yield ledger_account, currency_rk, start, rng.choice(
                    [end, end, jan(45)]
                ), tier, rate


def _generate_detail_tables(rng: Random, postings: int = 900) -> dict[Table, list]:
    return {
        tables.POSTINGS: list(_generate_postings(rng, postings)),
        tables.ACCOUNTS: list(_generate_accounts(rng)),
        tables.SNAPSHOTS: [
            (
                jan(day),
                account_rk,
                rng.choice([None, *CURRENCY_CODES]),
                _random_amount(rng),
            )
            for day in (-31, 0, 20)
            for account_rk in rng.sample(range(1, 45), 36)
        ],
        tables.CURRENCIES: [
            (
                currency_rk,
                start,
                end,
                CURRENCY_CODES[currency_rk],
                rng.choice([None, "AAA", "BÉB"]),
            )
            for currency_rk in range(1, 6)
            for start, end in _generate_validity_intervals(rng, 3, None)
        ],
        tables.RATES: [
            (
                jan(day),
                rng.choice([None, jan(day + rng.randint(-2, 9))]),
                currency_rk,
                _random_rate(rng),
                "036",
            )
            for currency_rk in (1, 3, 4)
            for day in {0, *rng.sample(range(-20, 95), 25)}
        ],
        tables.CHART: [
            make_chart_entry(
                ledger_account,
                rng.choice([ASSET, "Б", None, ""]),
                start,
                end,
                section_number=rng.choice([None, 3, 4]),
                ledger1_account=rng.choice([None, ledger_account // 100]),
                ledger_account_name=rng.choice([None, 'Счета; "прочие", ']),
                characteristic=rng.choice([None, ASSET, LIABILITY]),
            )
            for ledger_account in (30102, 30109, 40702, 45201, 3010, 301)
            for start, end in _generate_validity_intervals(rng, 3, None)
        ],
    }


def _random_amount(rng: Random) -> Decimal | None:
    amount = Decimal(rng.randint(1, 10**6)).scaleb(-2)
    high_precision = Decimal(rng.randint(1, 10**18)).scaleb(-8)
    return rng.choice(
        [
            None,
            Decimal(0),
            Decimal(100),
            Decimal(100),
            -amount,
            amount,
            amount,
            amount,
            high_precision,
        ]
    )


def _random_rate(rng: Random) -> Decimal | None:
    return rng.choice(
        [None, Decimal("0.5"), *[Decimal(rng.randint(1, 10**10)).scaleb(-8)] * 4]
    )


def _generate_validity_intervals(
    rng: Random, max_intervals: int, open_end: date | None
) -> Iterator[tuple[date, date | None]]:
    """Yield validity intervals that may overlap, nest, leave gaps or end before they start."""
    for start in {
        rng.choice([-60, -60, -60, 1]),
        *rng.sample(range(-10, 95), rng.randrange(max_intervals)),
    }:
        yield jan(start), rng.choice(
            [open_end, jan(start + rng.randint(-3, 12)), jan(start + 100)]
        )


def _generate_accounts(rng: Random) -> Iterator[tuple]:
    for account_rk in KNOWN_ACCOUNTS:
        attributes = None
        for start, end in (
            [(jan(-60), OPEN_END_DATE)]
            if account_rk == HOT_ACCOUNT
            else _generate_validity_intervals(rng, 6, OPEN_END_DATE)
        ):
            if attributes is None or rng.random() < 0.4:
                ledger_account = rng.choice(LEDGER_ACCOUNTS)
                currency_rk = rng.choice(list(CURRENCY_CODES))
                account_number = (
                    ledger_account
                    if len(ledger_account) < 5
                    else f"{ledger_account}{account_rk:015}"
                )
                account_type = (
                    ASSET if account_rk == HOT_ACCOUNT else rng.choice(ACCOUNT_TYPES)
                )
                attributes = (
                    account_number,
                    account_type,
                    currency_rk,
                    CURRENCY_CODES[currency_rk],
                )
            yield (start, end, account_rk, *attributes)


def _generate_postings(rng: Random, count: int) -> Iterator[tuple]:
    """Yield skewed postings: the hot account is on a third of the legs, some accounts go dormant, and one posting is heavily duplicated."""
    for i in range(count):
        day = rng.randint(-30, 100)
        accounts = [*[HOT_ACCOUNT] * 20, *range(2, 41 if day < 25 else 33), 42, 43]
        credit_account = rng.choice(accounts)
        debit_account = rng.choice(accounts)
        credit_amount = _random_amount(rng)
        debit_amount = credit_amount if rng.random() < 0.8 else _random_amount(rng)
        loaded_at = datetime.combine(
            jan(day + rng.choice([0, 0, 0, 0, -1, 2, 33])), time(rng.choice([0, 9]))
        )
        yield from [
            (
                jan(day),
                credit_account,
                debit_account,
                credit_amount,
                debit_amount,
                loaded_at,
            )
        ] * rng.choice([1] * 9 + [3])
        if i % 15 == 0:
            yield from [
                (
                    jan(day + rng.randint(-2, 2)),
                    debit_account,
                    credit_account,
                    debit_amount,
                    credit_amount,
                    loaded_at,
                )
            ] * 2
    yield from [
        (jan(15), HOT_ACCOUNT, 2, Decimal(7), Decimal(7), datetime(2018, 1, 15, 9))
    ] * (count // 9)
    yield from [
        (jan(16), 2, HOT_ACCOUNT, Decimal(7), Decimal(7), datetime(2018, 2, 1))
    ] * (count // 18)


def _generate_feed_lines(rng: Random) -> Iterator[tuple]:
    """Yield raw feed lines. Deliveries 10 and 20 are valid, 30 is corrupted, and 40 has no loadable rows."""
    for delivery in (10, 20, 30):
        rows_by_table = _generate_detail_tables(rng, postings=120)
        for feed in FEEDS:
            rows = create_arrow_table(feed.table, rows_by_table[feed.table]).to_pylist()
            if feed.keeps_first or delivery == 30:
                rows += [
                    {**row, feed.table.value_columns[-2]: None} for row in rows[:4]
                ] + rows[4:6]
            for file_no in (1, 2, 3):
                lines = _build_feed_file(
                    rng, feed, rows[file_no - 1 :: 3], corrupt=delivery == 30
                )
                yield from (
                    (delivery, feed.name, file_no, 3 * i, line)
                    for i, line in enumerate(lines, start=1)
                )
    yield from [
        (40, "ft_balance_f", 1, 1, b"on_date;account_rk"),
        (40, "md_account_d", 1, 1, b"\r"),
    ]
    yield from [
        (40, "notes", 1, 1, "ТЕМА; b".encode()),
        (40, "notes", 1, 2, b'"NA";x;y'),
    ]
    yield from [
        (30, "ft_posting_f", 9, 1, codecs.BOM_UTF8),
        (30, "ft_posting_f", 9, 2, bytes(range(128, 256))),
    ]
    yield (30, "md_currency_d", 9, 1, bytes(range(128, 256)).replace(b"\x98", b""))


def _build_feed_file(
    rng: Random, feed: Feed, rows: list[dict], corrupt: bool
) -> list[bytes]:
    columns = rng.sample(feed.columns, len(feed.columns))
    header = [rng.choice([name, name.upper()]) for name in columns]
    if corrupt:
        header = rng.choice(
            [
                header,
                header,
                header,
                header[1:],
                [*header, "note"],
                [*header, columns[0]],
            ]
        )

    def format_value(value: object) -> str:
        if corrupt and rng.random() < 0.3 / len(columns):
            return rng.choice(MALFORMED_VALUES)
        if isinstance(value, date):
            parts = [
                value.year,
                *(f"{part:0{rng.choice([1, 2])}}" for part in (value.month, value.day)),
            ]
            return feed.date_format.separator.join(
                map(str, parts[::-1] if feed.date_format.day_first else parts)
            )
        return (
            rng.choice(NULL_MARKERS)
            if value is None
            else str(value).replace("\n", "") or "?"
        )

    records = [header, *([format_value(row[name]) for name in columns] for row in rows)]
    if corrupt:
        records += [header, records[-1][:-1], [*records[-1], ""]]
    line_ending = rng.choice(["", "\r"])
    lines = [_format_csv_line(rng, record, ";") + line_ending for record in records]
    lines.insert(rng.randrange(len(lines)), line_ending)
    if corrupt and rng.random() < 0.4:
        return [line.encode("windows-1251", "replace") for line in lines]
    return [
        rng.choice([b"", codecs.BOM_UTF8]) + lines[0].encode(),
        *(line.encode() for line in lines[1:]),
    ]


def _format_csv_line(rng: Random, fields: list[str], separator: str) -> str:
    def format_field(text: str) -> str:
        needs_quotes = separator in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return separator.join(map(format_field, fields))


def _generate_report_lines(rng: Random) -> Iterator[tuple]:
    for branch in range(1, 13):
        for revision in rng.sample(range(1, 9), rng.randint(1, 4)):
            columns = rng.sample(FORM101.columns, rng.choice([17, 17, 15]))
            header = [*map(rng.choice([str, str.upper]), columns)]
            header += rng.choice([[]] * 8 + [["note"], columns[:1]])
            records = [header]
            for _ in range(rng.randrange(7)):
                row = {
                    "from_date": rng.choice(["2017-10-01"] * 8 + [""]),
                    "to_date": "2017-10-31",
                    "chapter": rng.choice([ASSET, "", ","]),
                    "ledger_account": rng.choice(["30102", "40702", " 301 "]),
                    "characteristic": rng.choice([ASSET, LIABILITY, "A", ""]),
                }
                amounts = ["0E-8"] * 6 + ["", "-1.5", "2.000000005", "1e3"]
                records.append([row.get(name, rng.choice(amounts)) for name in columns])
                if rng.random() < 0.08:
                    records[-1][rng.randrange(15) :] = rng.choices(
                        MALFORMED_VALUES, k=rng.randint(1, 3)
                    )
            yield from (
                (branch, revision, 2 * i + 5, _format_csv_line(rng, record, ","))
                for i, record in enumerate(records)
            )


def _generate_log_events(rng: Random) -> Iterator[tuple]:
    for _ in range(500):
        logged_at = datetime(2018, 2, 1) + timedelta(
            minutes=rng.choice([0, 30, 60, 61, 200, rng.random() * 99])
        )
        yield (
            rng.choice([1, *[rng.randint(2, 120)] * 2]),
            rng.choice(
                [
                    None,
                    "DM.DM_ACCOUNT_TURNOVER_F",
                    "dm.dm_account_turnover_f",
                    "ds.ft_posting_f ",
                ]
            ),
            rng.choice(
                [
                    None,
                    "success",
                    "STARTED",
                    "STARTED",
                    "STARTED",
                    "SUCCESS",
                    "SUCCESS",
                    "FAILED",
                ]
            ),
            rng.choice([None, 0, 5, 70]),
            rng.choice([None, *[logged_at] * 9]),
            rng.choice(
                [
                    None,
                    "",
                    "ошибка\nline two",
                    f"computed for {jan(rng.randint(1, 40))}",
                    "computed for 2018-1-5",
                ]
            ),
        )
