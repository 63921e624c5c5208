"""DataFrame size estimates from query plan statistics."""

from pyspark.sql import DataFrame

# Typical maximum row group size. Parquet files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 128 * 2**20
# Below this size, decoding in a single task is faster than shuffling first.
_MIN_REPARTITION_BYTES = 2**19


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes and cached data, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Whether `rows` fit under `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def is_underpartitioned(scan: DataFrame) -> bool:
    """Return whether a file scan of nontrivial size has too few splits to use half of the cores."""
    min_parallelism = scan.sparkSession.sparkContext.defaultParallelism / 2
    size_bytes = estimated_bytes(scan)
    return (
        _MIN_REPARTITION_BYTES < size_bytes < min_parallelism * _ROW_GROUP_BYTES
        and len(scan.inputFiles()) < min_parallelism
    )
