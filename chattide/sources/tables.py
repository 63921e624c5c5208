"""Readers for the tables in a data folder, each a Parquet file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from chattide import schemas
from chattide.files import list_names
from chattide.sizes import is_underpartitioned


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists. A new installation has no stored tables and no topic."""
    return f"{name}.parquet" in list_names(spark, data_dir)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    df = spark.read.schema(schemas.SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df.drop(schemas.PART)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive.

    `options` are passed to Spark's file source, for example `maxBytesPerTrigger`.
    """
    # The file source requires a directory or a glob, and a glob also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schemas.SCHEMAS[name]).options(**options)
    return reader.parquet(pattern, recursiveFileLookup=True)


def read_payloads(
    spark: SparkSession, data_dir: str, name: str, stream: bool = False
) -> DataFrame:
    """Read rows that are costly to process, repartitioning across all cores if underpartitioned."""
    batch_df = read_table(spark, data_dir, name)
    df = stream_table(spark, data_dir, name) if stream else batch_df
    if is_underpartitioned(batch_df):
        return df.repartition(
            spark.sparkContext.defaultParallelism, "_metadata.row_index"
        )
    return df


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log."""
    return read_table(spark, data_dir, schemas.MESSAGES)


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log as a stream, processing each file once."""
    return stream_table(spark, data_dir, schemas.MESSAGES)


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log for text processing jobs, repartitioning if needed."""
    return read_payloads(spark, data_dir, schemas.MESSAGES)


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broadcast sessions."""
    return read_table(spark, data_dir, schemas.SESSIONS)


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed topic records."""
    return read_payloads(spark, data_dir, schemas.TOPIC)


def stream_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed topic as a stream, starting from its earliest record."""
    return read_payloads(spark, data_dir, schemas.TOPIC, stream=True)


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed socket frames."""
    return read_payloads(spark, data_dir, schemas.FRAMES)


def stream_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed socket frames as a stream."""
    return read_payloads(spark, data_dir, schemas.FRAMES, stream=True)


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed live-status polls."""
    return read_table(spark, data_dir, schemas.POLLS)


def stream_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed live-status polls as a stream."""
    return stream_table(spark, data_dir, schemas.POLLS)


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each collector's configured logins and their lookup response."""
    return read_table(spark, data_dir, schemas.COLLECTORS)
