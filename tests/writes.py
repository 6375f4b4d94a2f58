"""Test helpers that record the query plan and partition settings of each Spark write."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


class RecordedWrite(NamedTuple):
    path: str
    plan: str
    shuffle_partitions: int
    split_bytes: str


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def record_writes(monkeypatch: pytest.MonkeyPatch) -> list[RecordedWrite]:
    """Patch ``DataFrameWriter`` and return a list that records each subsequent ``save`` or ``parquet`` call."""
    writes = []

    def wrap_write_method(original_write):
        def wrapper(writer, path, *args):
            get_conf = writer._df.sparkSession.conf.get
            num_partitions = int(
                get_conf(INITIAL_PARTITION_NUM_KEY, None)
                or get_conf("spark.sql.shuffle.partitions")
            )
            writes.append(
                RecordedWrite(
                    path,
                    get_query_plan(writer._df),
                    num_partitions,
                    get_conf(MAX_PARTITION_BYTES_KEY),
                )
            )
            original_write(writer, path, *args)

        return wrapper

    for method_name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            wrap_write_method(getattr(DataFrameWriter, method_name)),
        )
    return writes
