"""Folders for intermediate results, in the shared space that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import SparkSession

from saldora.sources.files import HadoopFileSystem

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a new, empty folder that is accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits or, if there is none, when the application exits.
    """
    return create_removable_scratch_folder(spark, label)[0]


def create_removable_scratch_folder(
    spark: SparkSession, label: str
) -> tuple[str, Callable[[], None]]:
    """Like ``create_scratch_folder``, but also return a cleanup function that deletes the folder early."""
    folder = f"{_scratch_root(spark).rstrip('/')}/saldora-{label}-{uuid.uuid4().hex}"
    cleanup = HadoopFileSystem(spark, folder).create_temporary_folder(folder)
    if (scope := _current_scope.get()) is not None:
        scope.callback(cleanup)
    return folder, cleanup


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context. DataFrames that read them must not outlive it.

    Jobs that end by writing their result run in a scope, so that a long-running application does not fill the disk.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()
