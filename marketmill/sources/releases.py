"""Publish a run's tables atomically, so readers never see a mix of two runs.

Each run writes to a new folder that is invisible to readers until published and immutable
afterwards. Publishing renames a small manifest into place, and the highest-numbered manifest is
the current release. A reader loads the manifest once and then has a consistent snapshot of that
run's tables for as long as needed.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketmill import filesystem
from marketmill.sources.output import OutputFolder

log = logging.getLogger(__name__)

_RUNS, _MANIFESTS = "runs", "releases"


@dataclass(frozen=True)
class Release:
    """The ``results`` of a completed run and the ``settings`` recorded when it was published."""

    number: int
    folder: OutputFolder
    results: tuple[str, ...]
    settings: Mapping[str, object]

    def read_table(self, name: str) -> DataFrame:
        """Read a table from this release."""
        if name not in self.results:
            raise KeyError(f"release {self.number} has no table {name}")
        return self.folder.read_table(name)


@dataclass(frozen=True)
class DraftRelease:
    """An in-progress run that writes its results to ``folder``."""

    releases: ReleaseStore
    number: int
    folder: OutputFolder

    def publish(self, **settings: object) -> Release:
        """Atomically publish the run's results as the current release.

        Raises ``FileExistsError`` if another run was published since this one began, so a slow
        run on stale inputs cannot replace a newer one.
        """
        spark = self.folder.spark
        staging_path = self.folder.path_of(f"_{uuid.uuid4().hex}.json")
        manifest = {
            "run": self.folder.path.rpartition("/")[2],
            "results": sorted(
                filesystem.list_matching_names(spark, self.folder.path, "[^_.]*")
            ),
            "settings": settings,
        }
        filesystem.write_text(
            spark, staging_path, json.dumps(manifest, indent=2, default=str)
        )
        filesystem.publish(
            spark, staging_path, self.releases.manifest_path(self.number)
        )
        log.info("Published release %d from %s", self.number, self.folder.path)
        return self.releases.get(self.number)


@dataclass(frozen=True)
class ReleaseStore:
    """Stores run data in ``runs`` and manifests in ``releases``, both under ``output``.

    Nothing is ever deleted, because readers may still be using it; see :meth:`obsolete_runs`.
    """

    output: OutputFolder

    def begin(self) -> DraftRelease:
        """Start a run. No recovery is needed if it fails before publishing."""
        number = max(self.numbers(), default=0) + 1
        return DraftRelease(
            self, number, self._run_folder(f"{number:06}-{uuid.uuid4().hex}")
        )

    def current(self) -> Release:
        """Return the latest release, raising ``FileNotFoundError`` if there is none."""
        if not (numbers := self.numbers()):
            raise FileNotFoundError(f"nothing has been published in {self.output.path}")
        return self.get(numbers[-1])

    def get(self, number: int) -> Release:
        """Return a published release by its 1-based number."""
        manifest = json.loads(
            filesystem.read_text(self.output.spark, self.manifest_path(number))
        )
        folder = self._run_folder(manifest["run"])
        return Release(number, folder, tuple(manifest["results"]), manifest["settings"])

    def numbers(self) -> list[int]:
        """List all release numbers, oldest first."""
        return sorted(
            int(name.removesuffix(".json")) for name in self._list(_MANIFESTS, "*.json")
        )

    def obsolete_runs(self, keep: int = 2) -> list[str]:
        """List the folders that can be deleted if readers need only the last ``keep`` releases.

        These are older releases and unfinished runs that can no longer be published.
        """
        if keep < 1:
            raise ValueError("the current release must be kept")
        numbers = self.numbers()
        candidate_runs = (
            run for run in self._list(_RUNS, "*-*") if int(run.split("-")[0]) in numbers
        )
        retained_paths = {self.get(number).folder.path for number in numbers[-keep:]}
        return sorted(
            {self._run_folder(run).path for run in candidate_runs} - retained_paths
        )

    def manifest_path(self, number: int) -> str:
        """Return the path of a release's manifest."""
        return self.output.path_of(f"{_MANIFESTS}/{number:06}.json")

    def _run_folder(self, run: str) -> OutputFolder:
        return OutputFolder(self.output.spark, self.output.path_of(f"{_RUNS}/{run}"))

    def _list(self, folder: str, pattern: str) -> list[str]:
        return filesystem.list_matching_names(
            self.output.spark, self.output.path_of(folder), pattern
        )
