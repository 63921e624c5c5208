"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chattide.files import ScratchFolder
from chattide.session import is_local
from chattide.sizes import is_small

_working_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="chattide-"))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return `output_dir` if set, otherwise a unique path in the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and return a DataFrame that reads it.

    This truncates the lineage, allows column pruning per reader and gives downstream joins accurate
    size statistics. The table is deleted by `release` or when the application exits.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, get_shared_folder(spark), "step")
    rows.write.parquet(folder.path)
    folder.discard_at_exit()
    table = spark.read.schema(rows.schema).parquet(folder.path)
    _working_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _working_folders.pop(table, None):
            folder.discard()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute the aggregate `metric` in the same pass."""
    observation = Observation()
    table = materialize(rows.observe(observation, metric.alias("figure")))
    return table, observation.get["figure"]


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` if large, to avoid expensive recomputation in multi-pass operators."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows`, unless known to be small, to give joins accurate size statistics.

    Intended for streaming queries, which must not accumulate temporary tables.
    """
    if is_small(rows):
        yield rows
        return
    with cached(rows):
        rows.count()
        yield rows.select("*")
