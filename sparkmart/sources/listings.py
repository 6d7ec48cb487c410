"""Versioned JSON manifests for committing state changes atomically."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass

from sparkmart.runtime.files import HadoopPath


@dataclass(frozen=True)
class ManifestStore:
    """A folder of immutable manifests. The one with the highest ``version`` is current."""

    folder: HadoopPath

    def exist(self) -> bool:
        return self._file(0).exists()

    def newest(self) -> dict:
        """Return the latest manifest, or ``{"version": -1}`` if none has been published."""

        # Versions are consecutive from 0, so binary search finds the latest without listing the folder.
        def is_missing(version: int) -> bool:
            return not self._file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(upper_bound), True, key=is_missing) - 1
        return (
            json.loads(self._file(version).read_text())
            if version >= 0
            else {"version": version}
        )

    def publish(self, previous: dict, **changes: object) -> dict:
        """Commit an updated copy of ``previous`` as the next version. Fails if another writer committed it first."""
        manifest = {**previous, **changes, "version": previous["version"] + 1}
        self._file(manifest["version"]).create_text(json.dumps(manifest))
        return manifest

    def _file(self, version: int) -> HadoopPath:
        return self.folder / f"{version:010d}.json"
