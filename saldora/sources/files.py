"""Metadata file I/O and path listing through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system that contains ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return (
            self.exists(path) and self._system.getFileStatus(self._path(path)).isFile()
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, target_path):
            raise OSError(f"could not create {path}")

    def create_temporary_folder(self, path: str) -> Callable[[], None]:
        """Create a folder that is deleted when the application exits. The path must not already exist.

        Returns a cleanup function that deletes it early.
        """
        folder = self._path(path)
        if self._system.exists(folder):
            raise FileExistsError(path)
        self._system.mkdirs(folder)
        self._system.deleteOnExit(folder)

        def cleanup() -> None:
            self._system.delete(folder, True)
            self._system.cancelDeleteOnExit(folder)

        return cleanup
