"""Tests for WARC reading, writing and recovery, using synthetic pages and deliberately corrupted archives."""

from __future__ import annotations

import gzip
import hashlib
import tracemalloc
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldora.llm.queries import archived_pages
from saldora.llm.warc import (
    build_archive_index,
    quarantine_log,
    read_archives,
    write_archives,
)
from saldora.llm.warc_records import (
    Gap,
    Record,
    compress_gzip_member,
    serialize_record,
    recover_records,
)
from saldora.sources.ledger import from_records
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
PAYLOADS = [
    f"{generate_text(seed, 30)} WARC/1.1\r\n\r\n".encode() + b"\x1f\x8b\x08"
    for seed in range(5)
]
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
RECORDS = [serialize_record(WARC_HEADERS, payload) for payload in PAYLOADS]


@settings(max_examples=300, deadline=None)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 500), st.binary(max_size=30))
def test_recovers_intact_records_and_accounts_for_all_bytes(
    compressed, relative_offset, num_removed, inserted_bytes
):
    chunks = list(map(compress_gzip_member, RECORDS)) if compressed else RECORDS
    original = b"".join(chunks)
    offset = int(relative_offset * len(original))
    corrupted = original[:offset] + inserted_bytes + original[offset + num_removed :]
    entries = list(recover_records(corrupted))
    assert list(recover_records(corrupted, window=7)) == entries
    intact_payloads = [
        entry.payload
        for entry in recover_records(original)
        if entry.end <= offset or entry.start >= offset + num_removed
    ]
    recovered_payloads = {
        entry.payload for entry in entries if isinstance(entry, Record)
    }
    assert set(intact_payloads) <= recovered_payloads <= set(PAYLOADS)
    assert (entries[0].start, entries[-1].end) == (0, len(corrupted)) and all(
        a.end == b.start for a, b in pairwise(entries)
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"junk", "no version line"),
        (RECORDS[1][:40], "malformed header"),
        (RECORDS[1][:-20], "wrong content length"),
        (RECORDS[1].replace(b"\x1f", b"?"), "wrong block digest"),
        (compress_gzip_member(RECORDS[1])[:-8] + bytes(8), "corrupt gzip member"),
        (compress_gzip_member(bytes(5000)), "oversized gzip member"),
        pytest.param(
            serialize_record(WARC_HEADERS, bytes(5000)),
            "oversized record",
            id="oversized record",
        ),
    ],
)
def test_gap_reports_byte_range_and_failure_reason(damaged, reason):
    first, gap, last = recover_records(
        RECORDS[0] + damaged + RECORDS[2], longest_member=2000
    )
    assert gap == Gap(len(RECORDS[0]), len(RECORDS[0]) + len(damaged), reason)
    assert (first.payload, last.payload) == (PAYLOADS[0], PAYLOADS[2])


def test_finds_next_record_across_read_boundary():
    for length in range(8175, 8200):
        gap, record = recover_records(b"?" * length + RECORDS[0], window=100)
        assert (gap.end, record.payload) == (length, PAYLOADS[0])


def test_reads_archive_over_2gb_with_bounded_memory(tmp_path):
    with open(tmp_path / "sparse.warc.gz", "w+b") as file:
        file.write(compress_gzip_member(RECORDS[0]))
        file.seek(2**31)
        file.write(compress_gzip_member(RECORDS[1]))
        tracemalloc.start()
        first, gap, last = recover_records(file)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert (first.payload, gap.end, last.payload) == (
        PAYLOADS[0],
        2**31,
        PAYLOADS[1],
    ) and peak_bytes < 32 << 20


def test_streamed_read_matches_whole_file_read(spark, tmp_path):
    (tmp_path / "small.warc").write_bytes(RECORDS[0])
    (tmp_path / "100% größer #1.warc.gz").write_bytes(
        b"junk".join(map(compress_gzip_member, RECORDS))
    )
    whole_file_rows = collect_sorted_rows(read_archives(spark, str(tmp_path)))
    assert (
        len(whole_file_rows) == 10
        and collect_sorted_rows(read_archives(spark, str(tmp_path), len(RECORDS[0])))
        == whole_file_rows
    )


def test_reads_multiple_records_from_single_gzip_member():
    assert [
        record.payload for record in recover_records(gzip.compress(b"".join(RECORDS)))
    ] == PAYLOADS


@pytest.mark.usefixtures("as_if_huge")
def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path):
    shared_html, small_html = "é" * 50, "x" * 99
    pages = [
        (page_id, "http://example.org/ü\r\nX: 1", shared_html)
        for page_id in (*range(60, 9, -1), 10, 11, None)
    ]
    pages += [
        (1, None, small_html),
        (2, "", small_html),
        (3, None, None),
        (-(2**63), None, ""),
    ]
    add_conflicting_columns(from_records(spark, pages, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def build_expected_row(page_id, _url, html):
        payload = (html or "").encode()
        is_revisit = html == shared_html and page_id not in (10, None)
        type_and_reference = ("revisit", 10) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
        )

    assert_same_rows(
        archived_pages(spark, str(tmp_path)).collect(),
        [build_expected_row(*page) for page in pages],
    )


def test_writes_standard_gzip_and_quarantines_corrupt_records(spark, tmp_path):
    pages = [
        (0, None, generate_text(0, 99)),
        (1, None, "long " * 3_400_000),
        (2, None, generate_text(0, 99)),
        (3, None, "\0"),
    ]
    write_archives(
        from_records(spark, pages, PAGE_SCHEMA).coalesce(1), str(tmp_path / "sound")
    )
    (data,) = [path.read_bytes() for path in (tmp_path / "sound").glob("part-*")]
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 4
    (tmp_path / "damaged.warc.gz").write_bytes(data[:50] + bytes(9) + data[59:])
    entries_df = read_archives(spark, str(tmp_path / "damaged.warc.gz"))
    assert collect_sorted_rows(quarantine_log(entries_df), "start", "end") == [
        (0, next(recover_records(data)).end)
    ]
    assert collect_sorted_rows(
        build_archive_index(entries_df),
        "page_id",
        "record_type",
        "payload_bytes",
        "refers_to",
    ) == [
        (None, "quarantined", None, None),
        (1, "response", 17_000_000, None),
        (2, "revisit", None, None),
        (3, "response", 1, None),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    from_records(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).isEmpty()
