"""Read feed files, detecting the encoding and header of each file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from saldora.functions.encodings import (
    LATIN_1,
    UTF_8,
    decode,
    detect_file_encoding,
    is_blank,
    strip_bom,
    strip_carriage_return,
)
from saldora.functions.fields import parse_header_names, split_fields, unquote
from saldora.ingest.feeds import (
    FEEDS,
    FILE_KEY,
    LINE_KEY,
    NULL_FIELD_VALUES,
    SEPARATOR,
    Feed,
)
from saldora.ingest.typing_rules import build_binding, with_typed_columns
from saldora.operators.headers import FileProfiles, select_parsed
from saldora.sources.files import HadoopFileSystem
from saldora.sources.scratch import create_scratch_folder
from saldora.sources.text_lines import read_lines


@dataclass(frozen=True)
class FeedFiles:
    """The raw lines of a set of feed files, with per-file metadata from an initial profiling pass.

    One byte-order mark and one carriage return are stripped from each line, and lines left empty are skipped.
    The first remaining line is the header. Multiline records are not supported.
    """

    lines: DataFrame
    profiles: FileProfiles

    @classmethod
    def from_lines(
        cls, lines: DataFrame, fallback_encoding: str = LATIN_1
    ) -> FeedFiles:
        """Build from rows of ``delivery``, ``feed``, ``file_no``, ``line_no``, ``line_bytes`` and, optionally,
        ``file_name``. A file that is not entirely valid UTF-8 is decoded with ``fallback_encoding``.
        """
        if "file_name" not in lines.columns:
            lines = lines.withColumn("file_name", F.lit(None).cast("string"))
        return cls(
            lines,
            FileProfiles.store(_profile_files(lines, fallback_encoding), FILE_KEY),
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        feeds: Sequence[Feed] = FEEDS,
        delivery: int = 1,
        fallback_encoding: str = LATIN_1,
    ) -> FeedFiles:
        """Read one delivery's folder. A feed's files match ``<feed>*.csv`` or are located in ``<feed>/``.

        Files are numbered in natural sort order, so numbers in file names are compared by value.
        """
        return cls.from_lines(
            _read_folder_lines(spark, str(folder).rstrip("/"), feeds, delivery),
            fallback_encoding,
        )

    def split(self) -> FeedFiles:
        """Write the known feeds partitioned by delivery and feed, so that each load scans only its own partition."""
        spark = self.lines.sparkSession
        folder = create_scratch_folder(spark, "loads")
        known_lines = self.lines.filter(
            F.col("feed").isin([feed.name for feed in FEEDS])
        )
        known_lines.write.mode("append").partitionBy("delivery", "feed").parquet(folder)
        return replace(self, lines=spark.read.schema(self.lines.schema).parquet(folder))

    def deliveries(self) -> list[Delivery]:
        """Return the deliveries in the order they were sent."""
        return [
            Delivery(number, self)
            for number in sorted({number for number, _ in self.loads})
        ]

    def line_count(self, feed: Feed, delivery: int | None = None) -> int:
        """Return the number of data lines for a feed, in one delivery or across all deliveries."""
        loads = self.loads.items()
        return sum(
            load.lines
            for (number, name), load in loads
            if name == feed.name and delivery in (None, number)
        )

    def cells(self) -> DataFrame:
        """Return raw string values, one row per data line and header position, with null markers as null."""
        exploded = self._records("header").selectExpr(
            *LINE_KEY, "fields", "posexplode(header) AS (index, column_name)"
        )
        cells = exploded.selectExpr(
            *LINE_KEY,
            "index + 1 AS position",
            "column_name",
            "get(fields, index) AS value",
        )
        field = F.col("value")
        return cells.withColumn(
            "value", F.when(~field.isin(*NULL_FIELD_VALUES), unquote(field))
        )

    def typed(self, feed: Feed, delivery: int | None = None) -> DataFrame:
        """Parse a feed's data lines into rows of lineage columns, typed values and a ``reason`` if invalid."""
        predicate = f"feed = '{feed.name}'" + (
            "" if delivery is None else f" AND delivery = {delivery}"
        )
        line_count = self.line_count(feed, delivery)
        profiles = replace(
            self.profiles,
            rows=self.profiles.rows.filter(predicate),
            line_count=line_count,
        )
        lines = FeedFiles(self.lines.filter(predicate), profiles)._records(
            *build_binding(feed).layout
        )
        lineage_columns = [*LINE_KEY, "file_name", "line_bytes"]
        return select_parsed(
            with_typed_columns(lines, feed), lineage_columns, [*feed.columns, "reason"]
        )

    @cached_property
    def loads(self) -> dict[tuple[int, str | None], Row]:
        """The data line count (``lines``) and first ``bad_header`` for each delivery and known feed."""
        known_feed = F.when(
            F.col("feed").isin([feed.name for feed in FEEDS]), F.col("feed")
        )
        mismatch_cases = " ".join(
            f"WHEN '{feed.name}' THEN {build_binding(feed).misfit}" for feed in FEEDS
        )
        loads = self.profiles.rows.groupBy("delivery", known_feed.alias("feed")).agg(
            F.sum("data_lines").alias("lines"),
            F.expr(
                f"min(struct(file_no, file_name, header_no)) FILTER (WHERE data_lines > 0 AND CASE feed {mismatch_cases} END)"
            ).alias("bad_header"),
        )
        return {(load.delivery, load.feed): load for load in loads.collect()}

    def _records(self, *profile_columns: Column | str) -> DataFrame:
        blank, text, fields = _line_parsing_columns()
        lines = self.profiles.data_lines(self.lines, "encoding", *profile_columns)
        return (
            lines.filter(~blank).withColumn("text", text).withColumn("fields", fields)
        )


@dataclass(frozen=True)
class Delivery:
    """One batch of feed files."""

    number: int
    files: FeedFiles

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        feeds: Sequence[Feed] = FEEDS,
        number: int = 1,
        fallback_encoding: str = LATIN_1,
    ) -> Delivery:
        return cls(
            number,
            FeedFiles.from_folder(spark, folder, feeds, number, fallback_encoding),
        )

    def has_data(self, feed: Feed) -> bool:
        return self.files.line_count(feed, self.number) > 0

    def bad_header(self, feed: Feed) -> Row | None:
        """Return the location of the first header that invalidates its whole file, without parsing any data lines."""
        load = self.files.loads.get((self.number, feed.name))
        return load and load.bad_header

    def typed(self, feed: Feed) -> DataFrame:
        return self.files.typed(feed, self.number)


def decode_lines(lines: DataFrame, fallbacks: dict[str, str]) -> DataFrame:
    """Decode every line under several fallback encodings at once, without stripping anything.

    Adds ``<prefix>encoding`` and ``<prefix>text`` for each prefix and fallback encoding in ``fallbacks``.
    """
    aggs = [
        detect_file_encoding("line_bytes", fallbacks[prefix]).alias(f"{prefix}encoding")
        for prefix in fallbacks
    ]
    encodings = FileProfiles.store(
        lines.groupBy(*FILE_KEY).agg(*aggs, F.expr("count(*) AS data_lines")), FILE_KEY
    )
    return encodings.attach(
        lines, *(f"{prefix}encoding" for prefix in fallbacks)
    ).withColumns(
        {
            f"{prefix}text": decode(F.col("line_bytes"), F.col(f"{prefix}encoding"))
            for prefix in fallbacks
        }
    )


def _decode_line(line_bytes: Column) -> Column:
    return strip_bom(decode(strip_carriage_return(line_bytes), F.col("encoding")))


@cache
def _line_parsing_columns() -> tuple[Column, Column, Column]:
    """Return the blank-line flag and decoded text, which need ``encoding``, and the fields split from ``text``."""
    line = F.col("line_bytes")
    return (
        is_blank(line, F.col("encoding") == UTF_8),
        _decode_line(line),
        split_fields(F.col("text"), SEPARATOR),
    )


def _profile_files(lines: DataFrame, fallback_encoding: str) -> DataFrame:
    """Compute each file's ``encoding``, ``header_no``, ``header`` and ``data_lines`` in a single aggregation."""
    line = F.col("line_bytes")

    def build_file_stats(is_utf8: bool) -> Column:
        non_blank = ~is_blank(line, F.lit(is_utf8))
        non_blank_line_no = F.when(non_blank, F.col("line_no"))
        return F.struct(
            F.min(non_blank_line_no).alias("header_no"),
            F.min_by(line, non_blank_line_no).alias("header_bytes"),
            F.greatest(F.count_if(non_blank) - 1, F.lit(0)).alias("data_lines"),
        )

    # A BOM-only line is blank only in UTF-8, and the encoding is unknown until the aggregation ends, so compute both.
    encoding = detect_file_encoding("line_bytes", fallback_encoding)
    return (
        lines.groupBy(*FILE_KEY)
        .agg(
            encoding.alias("encoding"),
            F.min("file_name").alias("file_name"),
            F.when(encoding == UTF_8, build_file_stats(True))
            .otherwise(build_file_stats(False))
            .alias("contents"),
        )
        .select(
            *FILE_KEY,
            "file_name",
            "encoding",
            "contents.header_no",
            "contents.data_lines",
            F.coalesce(
                parse_header_names(
                    _decode_line(F.col("contents.header_bytes")), SEPARATOR
                ),
                F.array(),
            ).alias("header"),
        )
    )


def _read_folder_lines(
    spark: SparkSession, folder: str, feeds: Sequence[Feed], delivery: int
) -> DataFrame:
    fs = HadoopFileSystem(spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(f"no such feed folder: {folder}")
    patterns = [
        f"{folder}/{feed.name}{suffix}"
        for feed in feeds
        for suffix in ("*.csv", "*.csv.gz", "")
    ]
    feed_name = F.regexp_extract(
        "file_name", f".*/({'|'.join(feed.name for feed in feeds)})", 1
    )
    padded_name = F.regexp_replace(
        F.regexp_replace("file_name", "[0-9]+", "0" * 20 + "$0"), "0*([0-9]{20,})", "$1"
    )
    file_no = F.dense_rank().over(
        Window.partitionBy(feed_name).orderBy(padded_name, "file_name")
    )
    return read_lines(
        spark,
        [path for pattern in patterns for path in fs.matching(pattern)],
        F.lit(delivery).cast("bigint").alias("delivery"),
        feed_name.alias("feed"),
        file_no.cast("bigint").alias("file_no"),
    )
