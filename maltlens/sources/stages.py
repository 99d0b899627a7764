"""Named stage checkpoints that let a long-running job resume after an interruption."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from maltlens.sources.formats import PARQUET
from maltlens.sources.scratch import create_scratch_folder
from maltlens.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)


def fingerprint(spark: SparkSession, paths: Sequence[str], settings: object) -> str:
    """Return a short digest that changes when `settings` or any file under `paths` changes.

    Only file paths, sizes and modification times are hashed; file contents are not read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    listing_hash = listing.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(f"{listing_hash} {settings!r}".encode()).hexdigest()[:16]


class Stages:
    """Manages the stage tables of one run, stored under `base_dir`.

    Runs with the same `run_key` reuse finished stages; a different key rebuilds them.
    """

    def __init__(self, spark: SparkSession, base_dir: str, run_key: str):
        self.spark = spark
        self.folder = base_dir
        self.run_key = run_key
        self._tables: dict[str, SnapshotTable] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Stages":
        """Create stages in scratch storage, for runs that don't need to be resumable."""
        return cls(spark, create_scratch_folder(spark), "temporary")

    def _table(self, name: str) -> SnapshotTable:
        return self._tables.setdefault(
            name, SnapshotTable(self.spark, f"{self.folder}/{name}")
        )

    def under(self, run_key: str) -> "Stages":
        """Return a copy with the same tables and a new run key, for jobs that rebuild them."""
        stages = copy(self)
        stages.run_key = run_key
        return stages

    def free_all_but(self, num_versions: int) -> None:
        """Delete versions this job wrote, except for the latest `num_versions` of each stage."""
        for table in self._tables.values():
            table.free(table.versions()[:-num_versions])

    def is_finished(self, name: str) -> bool:
        """Return whether the stage's current version is tagged with this run key."""
        version = self._table(name).current()
        return version is not None and version.tag == self.run_key

    def read(self, name: str) -> DataFrame:
        """Read this run's version of a stage, even if a later run has superseded it."""
        versions = self._table(name).versions()
        return PARQUET.read(
            self.spark, max(v for v in versions if v.tag == self.run_key).path
        )

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's output, calling `build` only if the stage isn't finished."""
        if self.is_finished(name):
            log.info("reusing finished stage %s", name)
            return self.read(name)
        return self._table(name).publish(build(), self.run_key)


class SavedStages(Stages):
    """Read-only access to the stages of the latest run that finished `last_stage`."""

    def __init__(self, spark: SparkSession, base_dir: str, last_stage: str):
        version = SnapshotTable(spark, f"{base_dir}/{last_stage}").current()
        if version is None:
            raise FileNotFoundError(f"no run has finished {last_stage} in {base_dir}")
        super().__init__(spark, base_dir, version.tag)

    def is_finished(self, name: str) -> bool:
        """Always return True, so that no stage is ever built."""
        return True
