"""Tests that file lines are read back exactly, regardless of Spark's input splits."""

from __future__ import annotations

import codecs
import gzip

import pytest

from saldora.session import override_settings
from saldora.sources.text_lines import (
    merge_multiline_records,
    extract_path_numbers,
    read_lines,
)
from tests.support import collect_sorted_rows, write_files


def group_lines_by_file(lines_df):
    lines_by_file = {}
    for name, line_no, content in collect_sorted_rows(
        lines_df, "file_name", "line_no", "line_bytes"
    ):
        lines_by_file.setdefault(name.rpartition("/")[2], {})[line_no] = content
    return lines_by_file


def number_lines(*lines):
    return dict(enumerate(lines, start=1))


def test_line_numbers_are_consecutive_across_splits(spark, tmp_path):
    lines = [b"x" * (line_no % 17) for line_no in range(1, 3000)]
    source_dir = write_files(
        tmp_path, {"long.csv": b"\n".join(lines), "short.csv": b"a\nb\n"}
    )
    with override_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert group_lines_by_file(read_lines(spark, source_dir)) == {
            "long.csv": number_lines(*lines),
            "short.csv": number_lines(b"a", b"b"),
        }


@pytest.mark.parametrize("ending", [b"", b"\n"])
@pytest.mark.usefixtures("as_if_huge")
def test_preserves_raw_bytes(spark, tmp_path, ending):
    lines = [codecs.BOM_UTF8 + b"a;b\r", b"", b"\xc9\x98\rx"]
    source_dir = write_files(tmp_path, {"odd.csv": b"\n".join(lines) + ending})
    assert group_lines_by_file(read_lines(spark, source_dir)) == {
        "odd.csv": number_lines(*lines)
    }


def test_concatenates_text_parts_but_reads_csv_parts_and_gzip_files_separately(
    spark, tmp_path
):
    files = {
        "big.csv/part-1.txt": "c\n",
        "big.csv/part-0.txt": "a\nb\n",
        "export.csv/part-0.csv": "d\n",
        "packed.csv.gz": gzip.compress(b"e\nf\n"),
    }
    assert group_lines_by_file(read_lines(spark, write_files(tmp_path, files))) == {
        "big.csv": number_lines(b"a", b"b", b"c"),
        "part-0.csv": number_lines(b"d"),
        "packed.csv.gz": number_lines(b"e", b"f"),
    }


def test_merges_quoted_multiline_records_but_ignores_unmatched_quotes(spark, tmp_path):
    source_dir = write_files(
        tmp_path, {"r.csv": 'h\n"\n","\n"\nplain\n"stray\n1\n2\n3"\n'}
    )
    assert group_lines_by_file(
        merge_multiline_records(read_lines(spark, source_dir), most_breaks=2)
    ) == {
        "r.csv": {
            1: b"h",
            2: b'"\n","\n"',
            5: b"plain",
            6: b'"stray',
            7: b"1",
            8: b"2",
            9: b'3"',
        }
    }


def test_extracts_delivery_and_file_numbers_from_path(spark):
    def extract_numbers(path):
        return collect_sorted_rows(
            spark.sql("SELECT ? AS file_name", [path]).select(
                *extract_path_numbers("delivery", "file_no")
            )
        )

    assert extract_numbers("hdfs://node1/landing/17/ft_posting_f-012.csv") == [(17, 12)]
    with pytest.raises(Exception, match="expected delivery and file_no"):
        extract_numbers("hdfs://node1/landing/17/ft_posting_f.csv")
