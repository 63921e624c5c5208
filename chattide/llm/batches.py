"""Utilities for processing text in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from chattide.session import configured

Columns = Mapping[str, Any]

BATCH_BYTES = 2**21
# Per-row overhead, so that batches of empty strings are also bounded.
_ROW_BYTES = 32
_TEXT_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def text_or_empty(name: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_output_schema(rows: DataFrame, extra_fields: str) -> StructType:
    """Build a schema with all columns of `rows` except `text`, followed by `extra_fields`."""
    passthrough = [
        StructField(field.name, field.dataType) for field in rows.drop("text").schema
    ]
    return StructType([*passthrough, *StructType.fromDDL(extra_fields)]).toNullable()


def get_passthrough_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return all columns of a batch except `text`."""
    return {name: batch[name] for name in batch.schema.names if name != "text"}


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to the Arrow schema Spark expects for results."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def small_batches(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily reduce the Parquet reader and Arrow transfer batch sizes.

    Spark's defaults suit narrow rows. With text they produce batches of up to 64 MB, of which the
    JVM and the Python worker hold several off-heap copies. Explicit session settings are preserved.
    """
    spark = rows.sparkSession
    settings = {
        key: spark.conf.get(key, value) for key, value in _TEXT_BATCH_SETTINGS.items()
    }
    return configured(spark, settings)


def release_buffers() -> None:
    """Release unused Arrow pool memory that a reused worker would otherwise retain."""
    pa.default_memory_pool().release_unused()


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches containing about `batch_bytes` of `text` each.

    Evaluate the result inside `small_batches` so that Spark's input batches are also small.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, batch_bytes):
            yield from pa.table(func(batch), output_schema).to_batches()
        release_buffers()

    return rows.mapInArrow(process_batches, schema)


def sized_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting each batch as soon as it reaches or exceeds `limit` bytes."""
    buffer, remaining_bytes = [], limit
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(byte_lengths(batch["text"]) + _ROW_BYTES)
            count = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffer.append(batch[:count])
            batch = batch[count:]
            remaining_bytes = remaining_bytes - cumulative_bytes[count - 1]
            if remaining_bytes <= 0:
                full_batch = pa.concat_batches(buffer)
                buffer = []
                remaining_bytes = limit
                yield full_batch
    if buffer:
        yield pa.concat_batches(buffer)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets delimiting each text."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` delimited by `bounds`. Empty segments sum to 0."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
