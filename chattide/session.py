"""SparkSession setup and default settings. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The legacy INT96 encoding has no statistics, so it prevents data skipping on timestamp filters.
TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    **TIMESTAMP_PUSHDOWN_SETTINGS,
    # The default of 100 is too small for multiple streams, causing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A backlog keeps all its windows open at once, so at cluster scale the state exceeds the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if previous_settings[key] != settings[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            if previous_settings[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_settings[key])


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session; without `master`, spark-submit decides where it runs."""
    builder = SparkSession.builder.appName("chattide")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, default in (
        local_settings if is_local(spark) else CLUSTER_SETTINGS
    ).items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark
