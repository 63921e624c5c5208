"""Replay a landed topic in controlled batches, since batching affects what a watermark drops."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from chattide import schemas
from chattide.files import ScratchFolder
from chattide.sinks.folders import BatchFolder


class PacedReplay:
    """A streaming source that delivers each batch atomically when the caller requests it."""

    def __init__(self, spark: SparkSession, path: str):
        self._landed = BatchFolder(spark, path, schemas.SCHEMAS[schemas.TOPIC])

    def read_stream(self) -> DataFrame:
        """Return a stream of both already delivered and future records."""
        return self._landed.read_stream()

    def deliver(self, records: DataFrame, batch_id_expr: Column) -> Iterator[int]:
        """Commit batches in ascending order of the integer `batch_id_expr`, yielding each id.

        Batches committed by an earlier run are skipped. The last of their ids is yielded first,
        since the consumer may not have finished processing that batch.
        """
        committed_ids = self._landed.batch_ids()
        if committed_ids:
            yield committed_ids[-1]
            records = records.filter(batch_id_expr > committed_ids[-1])
        spark = self._landed.spark
        staging = ScratchFolder(spark, self._landed.path, "_waiting")
        try:
            batched_df = records.withColumn("batch_id", batch_id_expr)
            batched_df.write.partitionBy("batch_id").parquet(staging.path)
            for batch_id in BatchFolder(
                spark, staging.path, self._landed.schema
            ).batch_ids():
                staging.move_to(
                    self._landed.batch_path(batch_id), entry=f"batch_id={batch_id}"
                )
                yield batch_id
        finally:
            staging.discard()
