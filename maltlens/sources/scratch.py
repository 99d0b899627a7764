"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from maltlens.session import setting_unless_chosen
from maltlens.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _create_temp_folder(
    spark: SparkSession, scope: ExitStack | None
) -> TemporaryFolder:
    temp_dir = TemporaryFolder(spark, _get_scratch_root(spark))
    if scope:
        scope.callback(temp_dir.remove)
    return temp_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` ends, or else until the application does.
    """
    return _create_temp_folder(spark, _scope.get()).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Intended for long-running applications."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def _materialize_to_parquet(df: DataFrame, directory: str) -> DataFrame:
    spark = df.sparkSession
    # The upstream shuffle files are no longer needed once the table is written.
    with setting_unless_chosen(spark, _SHUFFLE_CLEANUP_CONF_KEY, "true"):
        df.write.parquet(f"{directory}/rows")
    return spark.read.schema(df.schema).parquet(f"{directory}/rows")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage like a reliable checkpoint. Unlike a checkpoint, the table supports
    column pruning and gives the optimizer accurate size statistics, which all downstream broadcast
    decisions rely on.
    """
    return _materialize_to_parquet(df, create_scratch_folder(df.sparkSession))


class IterationCheckpointer:
    """Checkpoints an iterative computation to scratch tables, retaining only the latest.

    The tables belong to the `scratch_scope` that was active when the checkpointer was created.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._scope = _scope.get()
        self._latest: TemporaryFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, which may read the previous checkpoint, then delete that checkpoint."""
        temp_dir = _create_temp_folder(self._spark, self._scope)
        materialized = _materialize_to_parquet(df, temp_dir.path)
        if self._latest:
            self._latest.remove()
        self._latest = temp_dir
        return materialized
