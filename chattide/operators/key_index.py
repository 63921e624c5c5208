"""Exact streaming deduplication by key, with no state expiry.

Keys are kept in Spark's state store, which on a cluster is a partitioned RocksDB. Historical keys
are loaded once, in the first batch. Later batches shuffle and look up only their own keys, and the
checkpoint ensures that a replayed batch detects the same new keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattide.operators.joins import union_by_name

_IS_NEW_KEY_COLUMN = "_is_new_key"

_INDEX_SETTINGS = {
    # A changelog would contain the full history, and each restart would replay it key by key.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Counting the keys for the progress report costs a second lookup before each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def detect_new_keys(key_stream: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Emit each key once, in the batch where it first appears, excluding keys in `known`.

    `dropDuplicates` would shuffle all copies of a key to one task, whereas partial aggregation
    merges them first. The current timestamp is constant within a batch, so a key is new if its
    first-seen and last-seen times match. Keys from the `known` stream count as seen at time 0.
    """
    timestamped_keys = key_stream.withColumn(
        "_seen", F.unix_millis(F.current_timestamp())
    )
    if known is not None:
        timestamped_keys = union_by_name(
            timestamped_keys, known.select(*key_stream.columns, F.lit(0).alias("_seen"))
        )
    is_new = (F.min("_seen") > 0) & (F.min("_seen") == F.max("_seen"))
    return (
        timestamped_keys.groupBy(*key_stream.columns)
        .agg(is_new.alias(_IS_NEW_KEY_COLUMN))
        .filter(_IS_NEW_KEY_COLUMN)
        .drop(_IS_NEW_KEY_COLUMN)
    )


def with_new_keys(rows: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Flag `new_keys` and union them with `rows`, so that each batch contains both."""
    return union_by_name(rows, new_keys.withColumn(_IS_NEW_KEY_COLUMN, F.lit(True)))


def index_settings(stream: DataFrame) -> dict[str, str]:
    """Return the Spark settings for starting a `with_new_keys` stream, or {} for other streams."""
    return dict(_INDEX_SETTINGS) if _IS_NEW_KEY_COLUMN in stream.columns else {}


def get_input_rows(batch: DataFrame) -> DataFrame:
    """Return the original input rows from a `with_new_keys` batch."""
    return batch.filter(F.isnull(_IS_NEW_KEY_COLUMN)).drop(_IS_NEW_KEY_COLUMN)


def first_per_new_key(
    batch: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row by `order_cols` for each new key in a `with_new_keys` batch."""
    value_cols = [
        name
        for name in batch.columns
        if name not in (*keys, *order_cols, _IS_NEW_KEY_COLUMN)
    ]
    first_row = F.min(
        F.when(F.isnull(_IS_NEW_KEY_COLUMN), F.struct(*order_cols, *value_cols))
    ).alias("_row")
    by_key = batch.groupBy(*keys).agg(
        first_row, F.bool_or(_IS_NEW_KEY_COLUMN).alias(_IS_NEW_KEY_COLUMN)
    )
    return by_key.filter(_IS_NEW_KEY_COLUMN).select(*keys, "_row.*")
