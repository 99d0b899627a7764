"""Versioned snapshot tables whose contents are replaced atomically.

    <table>/00000002-<random>-<tag>/part-...      data files of one version
    <table>/_published/00000002-<random>-<tag>    empty commit marker, created after the data files

Readers ignore versions without a commit marker, so an interrupted job leaves the previous version
intact. Publishing never renames or deletes files, which suits object stores and lets in-flight reads
finish. A job may delete versions that it published itself, but never those of an earlier run. Each
table supports only one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from maltlens.sources.files import (
    ClaimedPath,
    create_marker,
    list_directory,
    rename_path,
)
from maltlens.sources.formats import PARQUET, FileFormat

log = logging.getLogger(__name__)

_VERSION_NAME_PATTERN = re.compile(r"[0-9]{8}-[0-9a-f]{8}-.+")


class SnapshotVersion(NamedTuple):
    """A published table version. The writer sets `tag` to identify its own versions later."""

    number: int
    tag: str
    path: str


class SnapshotTable:
    """A versioned table at `path`. Reads return the most recently published version."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self._own: dict[str, tuple[ClaimedPath, ClaimedPath]] = {}

    def versions(self) -> list[SnapshotVersion]:
        """Return all published versions, oldest first."""
        published = []
        for name in list_directory(self.spark, f"{self.path}/_published"):
            number, _, tag = name.split("-", 2)
            published.append(SnapshotVersion(int(number), tag, f"{self.path}/{name}"))
        return sorted(published)

    def current(self) -> SnapshotVersion | None:
        """Return the latest published version, or None if there is none."""
        return max(self.versions(), default=None)

    def read(self, default: DataFrame | None = None) -> DataFrame:
        """Read the current version, falling back to `default` if nothing has been published."""
        version = self.current()
        if version is not None:
            return self.file_format.read(self.spark, version.path)
        if default is None:
            raise FileNotFoundError(f"nothing is published at {self.path}")
        return default

    def publish(
        self,
        df: DataFrame,
        tag: str = "data",
        build_extra_rows: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Publish `df` as a new version and return a DataFrame that reads from it.

        Args:
            build_extra_rows: Takes the rows already written and returns additional rows to append
                to the same version before it is committed.
        """
        name = self._next_name(tag)
        data_dir = ClaimedPath(self.spark, f"{self.path}/{name}")
        marker = ClaimedPath(self.spark, f"{self.path}/_published/{name}")
        self.file_format.write(df, data_dir.path)
        if build_extra_rows:
            written = self.file_format.read(self.spark, data_dir.path, schema=df.schema)
            self.file_format.write(
                build_extra_rows(written), data_dir.path, mode="append"
            )
        create_marker(self.spark, marker.path)
        self._own[data_dir.path] = marker, data_dir
        log.info("published %s", data_dir.path)
        return self.file_format.read(self.spark, data_dir.path, schema=df.schema)

    def export(self, df: DataFrame) -> DataFrame:
        """Publish `df` so that tools unaware of commit markers also see only the new version.

        Files are staged in `_unfinished`. Previous versions and staging leftovers from killed runs
        are archived in `_superseded`, with `.old` appended to each file name.
        """
        name = self._next_name("data")
        staging_dir = ClaimedPath(self.spark, f"{self.path}/_unfinished/{name}")
        try:
            self.file_format.write(df, staging_dir.path)
            rename_path(self.spark, staging_dir.path, f"{self.path}/{name}")
        finally:
            staging_dir.remove()
        create_marker(self.spark, f"{self.path}/_published/{name}")
        for parent in (self.path, f"{self.path}/_unfinished"):
            for entry in list_directory(self.spark, parent):
                if entry != name and _VERSION_NAME_PATTERN.fullmatch(entry):
                    self._set_aside(
                        f"{parent}/{entry}", f"{self.path}/_superseded/{entry}"
                    )
        return self.file_format.read(
            self.spark, f"{self.path}/{name}", schema=df.schema
        )

    def free(self, superseded: Iterable[SnapshotVersion]) -> None:
        """Delete the given versions, markers first, skipping any this instance didn't publish."""
        for version in superseded:
            for owned_path in self._own.pop(version.path, ()):
                owned_path.remove()

    def _next_name(self, tag: str) -> str:
        previous = self.current()
        return (
            f"{previous.number + 1 if previous else 1:08d}-{uuid.uuid4().hex[:8]}-{tag}"
        )

    def _set_aside(self, src_dir: str, archive_dir: str) -> None:
        rename_path(self.spark, src_dir, archive_dir)
        for name in list_directory(self.spark, archive_dir):
            rename_path(
                self.spark, f"{archive_dir}/{name}", f"{archive_dir}/{name}.old"
            )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Publish `df` as a new version of the Parquet table at `path` and read it back."""
    return SnapshotTable(df.sparkSession, path).publish(df)
