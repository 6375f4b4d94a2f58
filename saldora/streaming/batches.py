"""Helpers for starting streaming queries and applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saldora.model.tables import Table
from saldora.runlog.recorder import STREAM_BATCH, Run, logged_run
from saldora.session import override_settings
from saldora.sources.scratch import scratch_scope
from saldora.sources.warehouse import Warehouse

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A streaming query copies the session settings at startup, so they are overridden only while it starts.
_stream_start_lock = Lock()


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they arrive in a folder, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).format(file_format)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(str(folder))


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: Table,
    apply_batch: Callable[[DataFrame, int], int],
    trigger_interval: str | None = None,
    *,
    logged: bool = True,
    state_partitions: int | None = None,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Pass each micro-batch to ``apply_batch``, which returns the number of rows written, and log a run for each.

    ``trigger_interval`` is a duration such as ``"1 minute"``. Without it, the query processes all available data
    and stops. Either way, it resumes from the checkpoint of the last stream into ``target``.

    A streaming aggregation writes one checkpoint file per batch for each of its ``state_partitions``. Their
    number is fixed on first start and defaults to the session's shuffle partitions. Set ``state_on_disk`` to
    keep unbounded state in RocksDB instead of on the executor heap.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        message = f"{STREAM_BATCH}{batch_id}"
        with (
            logged_run(warehouse, target, message)
            if logged
            else nullcontext(Run(message))
        ) as run, scratch_scope():
            run.rows = apply_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with _stream_start_lock, override_settings(
        stream_df.sparkSession,
        shuffle_settings | (_ROCKSDB_STATE_SETTINGS if state_on_disk else {}),
    ):
        return writer.option(
            "checkpointLocation", warehouse.stream_checkpoint(target.name)
        ).start()


def apply_patch_idempotently(
    warehouse: Warehouse,
    table: Table,
    batch_id: int,
    compute_updates: Callable[[], DataFrame],
) -> int:
    """Upsert the totals changed by a micro-batch, unless that batch has already been applied to the table.

    The batch ID is committed atomically with the rows, so the two stay consistent.
    """
    label = f"batch {batch_id}"
    return (
        0
        if warehouse.release(table).label == label
        else warehouse.patch(table, compute_updates(), label)["row_count"]
    )
