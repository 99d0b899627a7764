"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's non-hidden entries, or `[]` if it doesn't exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name for name in names if not name.startswith(".")]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a directory or glob pattern."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file. Fails if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path, False).close()


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or directory. Fails if the destination already exists."""
    fs, src_path = _locate(spark, src)
    dst_path = _locate(spark, dst)[1]
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {src} to {dst}")


class ClaimedPath:
    """A path that did not exist when this run claimed it, so the run owns its contents."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _locate(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Recursively delete the path, if it exists."""
        self._system.delete(self._location, True)


class TemporaryFolder:
    """A new, randomly named directory under `parent`, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/maltlens-{uuid.uuid4().hex}"
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory now instead of on exit."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
