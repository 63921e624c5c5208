"""Output folders with atomic writes."""

from collections.abc import Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chattide.files import ScratchFolder, absolute_path, list_names, replace, retire

_PARTITION_PREFIX = "batch_id="


class BatchFolder:
    """A standard partitioned dataset with one `batch_id=N` partition per write.

    Each batch is written to a hidden staging folder and renamed on completion. Batches that
    already exist are skipped, and committed data is immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format

    def batch_ids(
        self, before: int | None = None, after: int | None = None
    ) -> list[int]:
        """Return committed batch ids in ascending order, within the optional exclusive bounds."""
        names = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(_PARTITION_PREFIX)
        ]
        ids = sorted(int(name.removeprefix(_PARTITION_PREFIX)) for name in names)
        return [
            n
            for n in ids
            if (before is None or n < before) and (after is None or n > after)
        ]

    def batch_path(self, batch_id: int | str) -> str:
        """Return the partition path of a batch."""
        return f"{self.path}/{_PARTITION_PREFIX}{batch_id}"

    def commit(
        self,
        rows: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
        keep_empty: bool = False,
    ) -> None:
        """Write a batch idempotently. Empty batches are discarded unless `keep_empty` is set."""
        latest_id = max(self.batch_ids(), default=-1)
        if latest_id > batch_id:
            raise ValueError(
                f"{self.path} holds batch {latest_id}, so batch {batch_id} comes from another job "
                "or checkpoint. Write it to a new folder."
            )
        if latest_id == batch_id:
            return
        staging = ScratchFolder(self.spark, self.path, "_pending")
        metrics = Observation()
        observed_df = rows.select(*self.schema.names).observe(
            metrics, F.count("*").alias("rows")
        )
        try:
            observed_df.write.format(self.file_format).partitionBy(*partition_by).save(
                staging.path
            )
            if keep_empty or metrics.get["rows"]:
                staging.move_to(self.batch_path(batch_id))
        finally:
            staging.discard()

    def retire(self, before: int) -> None:
        """Remove superseded batches with ids below `before`, but only those written by this run."""
        for batch_id in self.batch_ids(before):
            retire(self.spark, self.batch_path(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch_id` column."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        if not batch_ids:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [self.batch_path(batch_id) for batch_id in batch_ids]
        return reader.load(paths, self.file_format).select(*schema.names)

    def read_newest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for folders in which each batch is a full snapshot."""
        return self.read(self.batch_ids(before)[-1:]).drop("batch_id")

    def read_stream(self) -> DataFrame:
        """Read the committed rows as a stream."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.load(self.batch_path("*"), self.file_format)


def publish(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to `<folder>/<name>.parquet` and return a DataFrame that reads it back.

    An existing table is replaced only after the write completes. A version from an earlier run
    is archived under `_replaced`. Raises `ValueError` if the target table is an input of `rows`.
    """
    spark = rows.sparkSession
    path = f"{folder}/{name}.parquet"
    prefix = f"{absolute_path(spark, path)}/"
    if any(
        f"{unquote(urlparse(file).path)}/".startswith(prefix)
        for file in rows.inputFiles()
    ):
        raise ValueError(f"{path} is an input of this job. Write to another folder.")
    staging = ScratchFolder(spark, folder, "_pending")
    try:
        rows.write.partitionBy(*partition_by).parquet(staging.path)
        replace(spark, staging.path, path, f"{folder}/_replaced")
    finally:
        staging.discard()
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
