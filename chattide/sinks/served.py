"""Serving tables in plain Parquet, with one current row per key, readable by any tool.

Each table `<name>.parquet` is partitioned into `part=N` subfolders, and a batch rewrites only the
affected partitions. The batch is fully staged before its partitions replace the existing ones. If
it fails in between, a replay completes it from the staged partitions. A scan that runs during a
swap may miss the partition or need to be retried.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide import schemas
from chattide.files import absolute_path, exists, list_names, replace
from chattide.functions.times import HOUR, period_number
from chattide.operators.joins import union_by_name
from chattide.operators.merge import STORED_VERSION, current_rates, current_sessions
from chattide.operators.rates import RATE_KEY
from chattide.schemas import PART
from chattide.session import TIMESTAMP_PUSHDOWN_SETTINGS, configured
from chattide.sinks.folders import BatchFolder, publish
from chattide.sinks.store import ParquetStore
from chattide.sources.tables import has_table, read_table

_SESSION_PARTITIONS = 16


class ServedStore:
    """Serving tables in `folder`, initialized as copies of those in `seed_dir`, or empty.

    Messages are partitioned by batch, rates by hour, and sessions into fixed hash buckets by id.
    """

    def __init__(self, spark: SparkSession, folder: str, seed_dir: str | None = None):
        if seed_dir and absolute_path(spark, seed_dir) == absolute_path(spark, folder):
            raise ValueError(
                f"{folder} holds the input. Serve the tables from another folder."
            )
        self._spark = spark
        self._folder = folder
        self._seeds = ParquetStore(spark, folder, seed_dir)
        with configured(spark, TIMESTAMP_PUSHDOWN_SETTINGS):
            for name in schemas.STORED_TABLES:
                if not has_table(spark, folder, name):
                    publish(
                        _with_partition_column(
                            name, self._seeds.read(name), STORED_VERSION
                        ),
                        folder,
                        name,
                        [PART],
                    )

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        return read_table(self._spark, self._folder, name)

    def unlogged(self, event_ids: DataFrame) -> DataFrame:
        """Filter a stream of event ids to those not seen in the seed or an earlier batch."""
        return self._seeds.unlogged(event_ids)

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Apply a batch as described in `Store.write`."""
        schema = f"{schemas.SCHEMAS[name]}, {PART} bigint"
        staging = BatchFolder(self._spark, f"{self._folder}/{name}.staged", schema)
        if batch_id not in staging.batch_ids():
            output_df = (
                rows if name == schemas.MESSAGES else self._merged(name, rows, batch_id)
            )
            staging.commit(
                _with_partition_column(name, output_df, batch_id),
                batch_id,
                [PART],
                keep_empty=True,
            )
        source_dir = staging.batch_path(batch_id)
        archive_dir = f"{self._folder}/_replaced/{name}"
        for entry in list_names(self._spark, source_dir):
            if entry.startswith(f"{PART}="):
                replace(
                    self._spark,
                    f"{source_dir}/{entry}",
                    self._path(name, entry),
                    archive_dir,
                )
        staging.retire(before=batch_id)

    def _path(self, name: str, entry: str) -> str:
        return f"{self._folder}/{name}.parquet/{entry}"

    def _merged(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the contents of the affected partitions with `rows` merged in."""
        affected_partitions = (
            rows.select(_partition_expr(name, batch_id)).distinct().collect()
        )
        paths = [
            self._path(name, f"{PART}={partition}")
            for (partition,) in affected_partitions
        ]
        versions_df = rows.withColumn("batch_id", F.lit(batch_id))
        if paths := [path for path in paths if exists(self._spark, path)]:
            existing_df = self._spark.read.schema(schemas.SCHEMAS[name]).parquet(*paths)
            versions_df = union_by_name(
                versions_df, existing_df.withColumn("batch_id", F.lit(STORED_VERSION))
            )
        if name == schemas.SESSIONS:
            return current_sessions(versions_df, ["stream_id"])
        return current_rates(versions_df, RATE_KEY)


def _partition_expr(name: str, batch_id: int) -> Column:
    if name == schemas.MESSAGES:
        return F.lit(batch_id).cast("long")
    if name == schemas.SESSIONS:
        return F.pmod(F.xxhash64("stream_id"), F.lit(_SESSION_PARTITIONS))
    return period_number("start_window", HOUR)


def _with_partition_column(name: str, rows: DataFrame, batch_id: int) -> DataFrame:
    partitioned_df = rows.withColumn(PART, _partition_expr(name, batch_id))
    # Rebalance to write few files per partition while still splitting large ones across tasks.
    return (
        partitioned_df
        if name == schemas.MESSAGES
        else partitioned_df.hint("rebalance", PART)
    )
