"""Truncate lineage by writing intermediate results to shared storage, where they survive executor loss."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from saldora.sources.scratch import (
    create_removable_scratch_folder,
    create_scratch_folder,
)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once. Later plans read the Parquet copy, which also gives them accurate size statistics."""
    return _read_materialized(rows, create_scratch_folder(rows.sparkSession, "stage"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the aggregate ``metrics`` collected during the write."""
    observed, observation = observe(rows, **metrics)
    return materialize(observed), observation.get


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return ``rows`` with an attached observation that holds the aggregate ``metrics`` once an action has run."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


class IterationCheckpoint:
    """Checkpoints the state of an iterative algorithm. Each new checkpoint deletes the previous one."""

    def __init__(self) -> None:
        self._remove_previous = lambda: None

    def store(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``materialize_with_metrics``. The DataFrame returned by the previous call can no longer be read."""
        folder, remove_folder = create_removable_scratch_folder(
            rows.sparkSession, "step"
        )
        observed, observation = observe(rows, **metrics)
        materialized = _read_materialized(observed, folder)
        self._remove_previous()
        self._remove_previous = remove_folder
        return materialized, observation.get


def _read_materialized(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
