"""Read text files as numbered lines of raw bytes.

Files are split across tasks like any large text input. A file may also be a folder named ``*.csv`` containing
part files without that extension, which are concatenated in name order, as with ``hadoop fs -getmerge``.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldora.operators.running import with_running_totals
from saldora.operators.skew import lookup_join, materialize_lookup
from saldora.operators.staging import materialize, materialize_with_metrics

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_BLOCK_KEY = ["piece", "block_start"]


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], *file_columns: Column
) -> DataFrame:
    """Read files and folders as ``file_name``, 1-based ``line_no`` and ``line_bytes`` without the line feed.

    ``file_columns`` are extra columns derived only from ``file_name``. They are evaluated per block, not per line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return number_lines(
        _with_file_metadata(spark.read.options(**_READ_OPTIONS).text(paths)),
        *file_columns,
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files as they arrive in a folder. Pass each micro-batch to ``number_lines``.

    Leave ``files_per_batch`` unset for multi-part files, since each part file counts toward the limit.
    """
    reader = spark.readStream.options(**_READ_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(str(folder)))


def number_lines(raw_df: DataFrame, *file_columns: Column) -> DataFrame:
    """Assign line numbers without shuffling the lines, offsetting each file block by the line count before it."""
    # Input splits depend on the available executors, so materialize the scan to keep both passes consistent.
    lines_df = materialize(
        raw_df.select(
            "*",
            F.monotonically_increasing_id().alias("row_id"),
            F.length("line_bytes").alias("length"),
        )
    )
    # A block row holds two paths and is about four times as wide as a typical row.
    blocks_df, is_small = materialize_lookup(
        _block_offsets(lines_df).withColumn(
            "file", F.struct("file_name", *file_columns)
        ),
        width=4,
    )
    line_with_bom = F.concat(F.lit(codecs.BOM_UTF8), "line_bytes")
    return lookup_join(lines_df, blocks_df, _BLOCK_KEY, "inner", small=is_small).select(
        "file.*",
        F.expr("lines_before + row_id - first_id + 1").alias("line_no"),
        F.when(F.expr("had_mark AND row_id = first_id"), line_with_bom)
        .otherwise(F.col("line_bytes"))
        .alias("line_bytes"),
    )


def merge_multiline_records(lines_df: DataFrame, most_breaks: int) -> DataFrame:
    """Merge multiline CSV records whose quoted fields contain at most ``most_breaks`` line feeds in total.

    Such a record starts and ends with a line that has an odd number of quotes, and only those few lines
    are shuffled. A record whose quotes stay open for longer is malformed, and its lines are left unchanged.
    """
    quote_count = F.length("line_bytes") - F.length(
        F.replace(F.decode("line_bytes", "ISO-8859-1"), F.lit('"'))
    )
    unbalanced_df, metrics = materialize_with_metrics(
        lines_df.filter(quote_count % 2 == 1).select("file_name", "line_no"),
        lines=F.count("*"),
    )
    if not metrics["lines"]:
        return lines_df
    record_lines_df = (
        with_running_totals(unbalanced_df, ["file_name"], ["line_no"], ordinal=F.lit(1))
        .groupBy("file_name", F.ceil(F.col("ordinal") / 2))
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .filter(F.expr("last_line - first_line") <= most_breaks)
        .selectExpr(
            "file_name",
            "first_line",
            "explode(sequence(first_line, last_line)) AS line_no",
        )
    )
    sorted_lines = F.array_sort(
        F.collect_list(
            F.struct("line_no", F.col("line_bytes").cast("string").alias("text"))
        )
    )
    merged_df = (
        lines_df.join(record_lines_df, ["file_name", "line_no"])
        .groupBy(*lines_df.drop("line_no", "line_bytes").columns, "first_line")
        .agg(
            F.array_join(sorted_lines["text"], "\n").cast("binary").alias("line_bytes")
        )
        .withColumnRenamed("first_line", "line_no")
    )
    return lines_df.join(record_lines_df, ["file_name", "line_no"], "anti").unionByName(
        merged_df
    )


def extract_path_numbers(*column_names: str) -> list[Column]:
    """Extract the last numbers in ``file_name``, one per column name. The read fails if a path has too few."""
    pattern = (
        "(?<![0-9])" + "[^0-9]+".join("([0-9]+)" for _ in column_names) + "[^0-9/]*$"
    )
    invalid_path_error = F.raise_error(
        F.concat(
            F.lit(f"expected {' and '.join(column_names)} in the path "), "file_name"
        )
    )
    return [
        F.when(
            F.col("file_name").rlike(pattern),
            F.regexp_extract("file_name", pattern, group).cast("bigint"),
        )
        .otherwise(invalid_path_error)
        .alias(name)
        for group, name in enumerate(column_names, start=1)
    ]


def _block_offsets(lines_df: DataFrame) -> DataFrame:
    """Return each block's ``file_name``, ``first_id``, line offset (``lines_before``) and BOM flag (``had_mark``)."""
    file_name = F.regexp_replace("piece", r"(?i)(?<=\.csv)/(?![^/]*\.csv)[^/]*$", "")
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy(*_BLOCK_KEY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Hadoop's line reader strips the byte-order mark (BOM). Detect it as three bytes that no line accounts for,
    # or two if the last line has no line feed.
    unread_bytes = F.col("piece_size") - F.sum("bytes").over(
        Window.partitionBy("file_name", "piece")
    )
    return (
        lines_df.groupBy(*_BLOCK_KEY, "piece_size")
        .agg(
            F.min("row_id").alias("first_id"),
            F.count("*").alias("lines"),
            F.expr("sum(length + 1) AS bytes"),
        )
        .withColumn("file_name", file_name)
        .select(
            *_BLOCK_KEY,
            "file_name",
            "first_id",
            F.coalesce(F.sum("lines").over(preceding_window), F.lit(0)).alias(
                "lines_before"
            ),
            (unread_bytes.isin(2, 3) & (F.col("block_start") == 0)).alias("had_mark"),
        )
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS piece",
        "_metadata.file_size AS piece_size",
        "_metadata.file_block_start AS block_start",
        "CAST(value AS binary) AS line_bytes",
    )
