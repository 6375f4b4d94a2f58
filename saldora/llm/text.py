"""Shared helpers for the corpus operators: table reads, tokenization and batched Python UDFs over text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Item = TypeVar("Item")

_MAX_BATCH_CHARS = 500_000
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to pass to Python: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text gives an empty array."""
    # Splitting on a single character avoids the regex engine and is several times faster.
    normalized = text_or_empty(text)
    for whitespace in "\t\n\x0b\x0c\r":
        normalized = F.replace(normalized, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``limit``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += size_fn(item)
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 4 MiB, unless the session already configures a limit.

    Spark's default suits short rows. With documents, the copies of one batch take hundreds of megabytes per core.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def map_texts(
    text: Column | str, batch_fn: Callable[[list[str]], Iterable], return_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of texts in an Arrow UDF, producing one ``return_type`` value per text.

    Texts are cleaned with ``sanitize_utf8`` and never split. Each batch holds about half a million characters,
    which bounds worker memory.
    """
    limit_arrow_batches(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        batches = batch_by_size(
            (value.as_py() for value in texts), len, _MAX_BATCH_CHARS
        )
        chunks = [pa.array(list(batch_fn(batch)), arrow_type) for batch in batches]
        return pa.concat_arrays(chunks) if chunks else pa.array([], arrow_type)

    return map_texts_udf(sanitize_utf8(text))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column with the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def pack_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack the input into a ``row`` struct alongside ``columns``, avoiding name clashes with intermediate columns."""
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and add ``result_columns``, replacing any with the same name."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *result_columns,
    )
