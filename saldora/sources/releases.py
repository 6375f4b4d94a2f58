"""Table versioning: a log of small, numbered manifests, the latest of which defines the table's current files."""

from __future__ import annotations

import json
from typing import NamedTuple

from saldora.sources.files import HadoopFileSystem


class Patch(NamedTuple):
    """A set of upserted rows, identified by the number of the release that added them."""

    number: int
    row_count: int


class Release(NamedTuple):
    """A table version: its generation (count of full overwrites), the patches since, and the last writer's label."""

    number: int = 0
    label: str | None = None
    generation: int = 0
    patches: tuple[Patch, ...] = ()


class ReleaseChain:
    def __init__(self, file_system: HadoopFileSystem, folder: str) -> None:
        self._files, self._folder = file_system, folder
        self._last_seen = Release()

    def latest(self) -> Release:
        """Return the latest release. Numbers are contiguous, so exponential search avoids listing the manifests."""
        release = self._last_seen
        number, step = release.number, 1
        while step:
            if self._files.exists(self._path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != release.number:
            manifest = json.loads(self._files.read_text(self._path(number)))
            release = self._last_seen = Release(
                **manifest | {"patches": tuple(map(Patch._make, manifest["patches"]))}
            )
        return release

    def add(self, **changes: object) -> Release:
        """Atomically commit a new release that applies ``changes`` to the latest one."""
        latest = self.latest()
        release = latest._replace(number=latest.number + 1, **changes)
        self._files.create_text(
            self._path(release.number), json.dumps(release._asdict())
        )
        return release

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number}.json"
