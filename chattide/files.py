"""Utilities for listing and moving directories on any Hadoop-compatible file system.

Only directories created by the current run are ever deleted. Data from earlier runs is preserved.
"""

import uuid

from pyspark.sql import SparkSession

# Current paths of the directories created by this run.
_created_paths: set[str] = set()


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the normalized absolute path, without the URI scheme or authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one string: a Py4J call per entry is slow for long-lived tables.
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [line.rpartition("/")[2] for line in listing.splitlines()]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target` in a single rename. `target` must not exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source_path} to {target_path}.")
    _created_paths.discard(target)
    if source in _created_paths or source.rpartition("/")[0] in _created_paths:
        _created_paths.add(target)
    _created_paths.discard(source)


def replace(spark: SparkSession, source: str, target: str, attic: str) -> None:
    """Replace `target` with `source`. A target from an earlier run is archived under `attic`."""
    retire(spark, target)
    if exists(spark, target):
        move(spark, target, f"{attic}/{target.rpartition('/')[2]}-{uuid.uuid4().hex}")
    move(spark, source, target)


def retire(spark: SparkSession, path: str) -> None:
    """Delete a directory only if the current run created it."""
    if path in _created_paths:
        _created_paths.discard(path)
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


class ScratchFolder:
    """A unique temporary directory under `parent`. All deletable directories originate from one."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        _created_paths.add(self.path)

    def move_to(self, target: str, entry: str | None = None) -> None:
        """Rename the directory, or one `entry` in it, to `target`, which must not exist."""
        move(self._spark, f"{self.path}/{entry}" if entry else self.path, target)

    def discard(self) -> None:
        """Delete the directory and any remaining contents."""
        retire(self._spark, self.path)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)
