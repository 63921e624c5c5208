"""Join keys extracted from text against large tables without shuffling the text.

Exploding a corpus to one row per token shuffles many times its size. Instead, the corpus is written
once as compressed blocks in a bucketed table. Each block emits only its distinct keys, these are
looked up with regular joins, and only the results are shuffled back to the blocks. A key produces
at most one row per block, regardless of its frequency.
"""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chattide.files import ScratchFolder
from chattide.llm.batches import (
    Columns,
    arrow_schema,
    map_texts,
    release_buffers,
    shuffle_partitions,
    small_batches,
)
from chattide.workspace import get_shared_folder

# Larger blocks mean fewer files and lookups. A task needs about 30x the block size in memory.
BLOCK_BYTES_SETTING = "spark.chattide.llm.blockBytes"
_DEFAULT_BLOCK_BYTES = 2**23

# Parquet write options for large, already compressed values.
LARGE_VALUE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


class TextBlocks:
    """Blocks of rows with non-null `text`, kept in the shared directory until `discard` or exit."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        block_bytes = int(
            spark.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES))
        )
        serialized_df = map_texts(rows, _serialize_batch, "payload binary", block_bytes)
        self._folder = ScratchFolder(spark, get_shared_folder(spark), "blocks")
        # Bucketing requires a catalog table. The scan stays bucketed after the table is dropped.
        table_name = f"text_blocks_{uuid.uuid4().hex}"
        writer = serialized_df.withColumn(
            "block", F.monotonically_increasing_id()
        ).write
        with small_batches(rows):
            writer.bucketBy(shuffle_partitions(rows), "block").saveAsTable(
                table_name,
                format="parquet",
                path=self._folder.path,
                **LARGE_VALUE_OPTIONS,
            )
        self._folder.discard_at_exit()
        self._blocks = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")

    def ask(
        self, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
    ) -> DataFrame:
        """Apply `func` to each block and tag the output rows with their source `block` ID."""
        schema = _add_block_field(schema)
        output_schema = arrow_schema(schema)

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"], batch["payload"]):
                    yield from _build_block_table(
                        func(_deserialize_batch(payload)), block_id, output_schema
                    ).to_batches()
            release_buffers()

        return self._blocks.mapInArrow(process_blocks, schema)

    def answer(
        self,
        lookup_df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], Columns],
        schema: StructType | str,
    ) -> DataFrame:
        """Like `ask`, but also pass `func` any rows of `lookup_df` with a matching `block` ID."""
        schema = _add_block_field(schema)
        output_schema = arrow_schema(schema)

        def process_cogroup(block_table: pa.Table, lookup_table: pa.Table) -> pa.Table:
            columns = func(_deserialize_batch(block_table["payload"][0]), lookup_table)
            release_buffers()
            return _build_block_table(columns, block_table["block"][0], output_schema)

        cogrouped = self._blocks.groupBy("block").cogroup(lookup_df.groupBy("block"))
        return cogrouped.applyInArrow(process_cogroup, schema)

    def discard(self) -> None:
        """Delete the blocks. Call this only after all dependent results are materialized."""
        self._folder.discard()


def _add_block_field(schema: StructType | str) -> StructType:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([*fields, StructField("block", LongType())])


def _build_block_table(
    columns: Columns, block_id: pa.Scalar, schema: pa.Schema
) -> pa.Table:
    num_rows = len(columns[schema.names[0]])
    return pa.table({**columns, "block": pa.repeat(block_id, num_rows)}, schema)


def _serialize_batch(batch: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return {"payload": [sink.getvalue().to_pybytes()]}


def _deserialize_batch(payload: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
