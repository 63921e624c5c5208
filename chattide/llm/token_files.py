"""Store a corpus as a single stream of token ids in compressed files that support random access.

A token folder holds two Parquet tables, so it works with Spark's commit protocol on any file system:

- `segments`: one file per `part`, sorted by `doc_id`. Each row holds consecutive whole documents:
  their `doc_ids` and `lengths`, the `offset` of the row's first token within the part, and the
  token ids as the binary fields of `pfor.PackedSequence`.
- `parts`: the number of tokens before each part. Written last, it also marks the folder complete.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattide.llm.batches import (
    arrow_schema,
    lengths_to_offsets,
    release_buffers,
    sized_batches,
    small_batches,
    text_or_empty,
)
from chattide.llm.blocks import LARGE_VALUE_OPTIONS
from chattide.llm.pfor import PackedSequence, decode, encode
from chattide.llm.tokenizing import TextEncoder
from chattide.operators.joins import lookup
from chattide.sizes import estimated_bytes

_SEGMENT_SCHEMA = (
    "offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    + (", ".join(f"{name} binary" for name in PackedSequence._fields))
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Keep row groups small, since a reader holds several copies of one in memory at once.
_WRITER_OPTIONS = {**LARGE_VALUE_OPTIONS, "parquet.block.size": str(2**23)}
_INPUT_BYTES_PER_PART = 2**27
# Spark can vastly overestimate the size of a join, so cap the partition count by the task count.
_MAX_PARTS_PER_TASK = 4


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    percentile: float = 90,
    parts: int | None = None,
    segment_bytes: int = 2**22,
) -> None:
    """Tokenize each `text`, append `eos_token_id`, and write to a new `folder` in `doc_id` order.

    A null or empty text yields only the EOS token. Null document ids sort first, rows with the same
    id are ordered by a hash of their text, and duplicate rows are kept. Each block is bit-packed at
    the width of its value at `percentile`. A segment holds about `segment_bytes` of text. By
    default there is one part per 128 MB of input, and at least one per core.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    output_schema = arrow_schema(_SEGMENT_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_broadcast.value)
        offset = 0
        for batch in sized_batches(batches, segment_bytes):
            ids, doc_offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], eos_token_id)
            row = [
                offset,
                len(ids),
                batch["doc_id"].to_pylist(),
                np.diff(doc_offsets) + 1,
            ]
            yield pa.record_batch(
                [[value] for value in (*row, *encode(ids, percentile))], output_schema
            )
            offset += len(ids)
            release_buffers()
        del encoder
        release_buffers()

    texts = documents.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = texts.repartitionByRange(
        parts or _default_parts(documents), *sort_keys
    )
    segments = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_partition, _SEGMENT_SCHEMA
    )
    writer = segments.withColumn("part", F.spark_partition_id()).write
    with small_batches(documents):
        writer.options(**_WRITER_OPTIONS).parquet(f"{folder}/segments")

    written_segments = _read_segments(documents.sparkSession, folder)
    part_sizes = written_segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def _default_parts(documents: DataFrame) -> int:
    spark = documents.sparkSession
    num_tasks = max(
        len(documents.inputFiles()), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    parts_by_size = math.ceil(estimated_bytes(documents) / _INPUT_BYTES_PER_PART)
    return max(
        spark.sparkContext.defaultParallelism,
        min(parts_by_size, _MAX_PARTS_PER_TASK * num_tasks),
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, part int").parquet(
        f"{folder}/segments"
    )


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Return each document's `doc_id`, `start` offset in the stream, `n_tokens` and token `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Only documents that overlap the token range
    [`start`, `stop`) are returned, and only their blocks are decoded.
    """
    output_schema = arrow_schema(_DOCUMENT_SCHEMA)

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                (segment,) = batch[row_index : row_index + 1].to_pylist()
                yield pa.record_batch(
                    _decode_segment_documents(segment, start, stop), output_schema
                )

    parts = spark.read.schema("part int, part_start bigint").parquet(f"{folder}/parts")
    segment_start = F.col("part_start") + F.col("offset")
    segments = lookup(_read_segments(spark, folder), parts, ["part"]).withColumn(
        "origin", segment_start
    )
    overlapping = segments.filter(
        (segment_start < stop) & (segment_start + F.col("n_tokens") > start)
    )
    return overlapping.mapInArrow(decode_segments, _DOCUMENT_SCHEMA)


def _decode_segment_documents(segment: dict, start: int, stop: int) -> list:
    segment_start = segment["origin"]
    offsets = lengths_to_offsets(segment["lengths"])
    start_doc = np.searchsorted(offsets[1:], start - segment_start, "right")
    stop_doc = np.searchsorted(offsets[:-1], stop - segment_start)
    offsets = offsets[start_doc : stop_doc + 1]
    ids = decode(
        PackedSequence(*(segment[name] for name in PackedSequence._fields)),
        offsets[0],
        offsets[-1],
    )
    buffers = [
        None,
        pa.py_buffer(4 * (offsets - offsets[0])),
        pa.py_buffer(ids.astype("<u4")),
    ]
    ids_by_doc = pa.Array.from_buffers(pa.large_binary(), stop_doc - start_doc, buffers)
    return [
        segment["doc_ids"][start_doc:stop_doc],
        segment_start + offsets[:-1],
        np.diff(offsets),
        ids_by_doc,
    ]
