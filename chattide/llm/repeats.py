"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A single suffix array would be many times the size of the corpus. Only suffixes with a common prefix
need to be compared, so the array is built in independent shards:

1. Split texts into overlapping segments so that identical windows fall in segments with the same
   anchor (minimizer). Segments whose anchor occurs once contain no repeats and are dropped, and
   identical segments are deduplicated.
2. Shard the remaining segments by anchor and sort each shard's suffixes by bucket-pointer
   refinement. Suffixes that end up in the same bucket are exact repeats.
3. Split skewed anchors, which have too many distinct segments for one shard (for example, a line
   found in most documents), by recursing on their segments as separate texts with longer anchors.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from chattide.llm.batches import (
    Columns,
    arrow_schema,
    lengths_to_offsets,
    get_passthrough_columns,
    build_output_schema,
    shuffle_partitions,
    text_bytes,
    text_or_empty,
)
from chattide.llm.blocks import TextBlocks
from chattide.llm.suffix_buckets import split_into_segments, find_repeated_windows
from chattide.operators.joins import lookup
from chattide.workspace import materialize, materialize_with_metric

_SPANS_SCHEMA = "spans array<struct<start: bigint, stop: bigint>>"


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, shard_bytes: int = 2**17
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each row.

    A byte is removed if it is part of a window of `min_bytes` UTF-8 bytes that also occurs at
    another position, in the same document or any other. All occurrences are removed, so duplicate
    rows lose all their text unless it is shorter than `min_bytes`. Spans are maximal, sorted and
    half-open. They may split a multi-byte character, which is why `kept` is binary. Null text is
    treated as empty.

    `shard_bytes` controls how much text is sorted at a time. It does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")
    texts = documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
    blocks = TextBlocks(texts.withColumn("copies", F.lit(1)))
    # Short anchors produce fewer segments; a window-length anchor separates all distinct windows.
    gram_sizes = sorted(
        {max(min_bytes // 4, 1), min_bytes - min_bytes // 16, min_bytes}
    )
    repeated_spans = _find_repeated_spans(blocks, min_bytes, gram_sizes, shard_bytes)
    schema = build_output_schema(texts, f"n_bytes bigint, {_SPANS_SCHEMA}, kept binary")
    return blocks.answer(repeated_spans, _remove_spans, schema).drop("block")


def _find_repeated_spans(
    blocks: TextBlocks, length: int, gram_sizes: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return the `block`, `start` and `stop` of spans that together cover all repeated windows."""
    occurrences = materialize(_find_shared_segments(blocks, length, gram_sizes[0]))
    first_start = F.min_by(F.col("starts")[0], "block").alias("start")
    segments, total_bytes = materialize_with_metric(
        occurrences.groupBy("segment", "anchor", "size").agg(
            F.sum("copies").alias("copies"), F.min("block").alias("block"), first_start
        ),
        F.sum("size"),
    )
    bytes_per_anchor = segments.groupBy("anchor").agg(F.sum("size").alias("load"))
    should_split = F.lit(len(gram_sizes) > 1) & (F.col("load") > shard_bytes)
    skewed_anchors = materialize(bytes_per_anchor.filter(should_split).select("anchor"))

    def fetch_texts(chosen: DataFrame) -> DataFrame:
        schema = "segment binary, anchor bigint, copies bigint, text binary"
        return blocks.answer(chosen, _segment_texts, schema).drop("block")

    num_shards = max(shuffle_partitions(occurrences), (total_bytes or 0) // shard_bytes)
    if skewed_anchors.isEmpty():
        spans = _find_repeats_by_shard(fetch_texts(segments), length, num_shards)
    else:
        unskewed_segments = fetch_texts(
            lookup(segments, skewed_anchors, ["anchor"], "left_anti")
        )
        skewed_blocks = TextBlocks(
            fetch_texts(lookup(segments, skewed_anchors, ["anchor"], "left_semi"))
        )
        block_spans = _find_repeated_spans(
            skewed_blocks, length, gram_sizes[1:], shard_bytes
        )
        skewed_spans = skewed_blocks.answer(
            block_spans, _with_spans, f"segment binary, {_SPANS_SCHEMA}"
        ).drop("block")
        spans = _find_repeats_by_shard(
            unskewed_segments, length, num_shards
        ).unionByName(materialize(skewed_spans))
        skewed_blocks.discard()
    return (
        occurrences.select("segment", "block", "starts")
        .join(spans.select("segment", F.inline("spans")), "segment")
        .withColumn("place", F.explode("starts"))
        .selectExpr("block", "place + start AS start", "place + stop AS stop")
    )


def _find_shared_segments(blocks: TextBlocks, length: int, gram: int) -> DataFrame:
    """Return the per-block `starts` of each distinct segment whose anchor occurs more than once."""
    anchor_counts = blocks.ask(
        partial(_count_anchors, length, gram), "anchor bigint, n bigint"
    )
    totals = anchor_counts.groupBy("anchor").agg(
        F.sum("n").alias("n"), F.min("block").alias("block")
    )
    return blocks.answer(
        totals.filter("n = 1").select("block", "anchor"),
        partial(_list_segments, length, gram),
        "segment binary, anchor bigint, size int, copies bigint, starts array<bigint>",
    )


def _find_repeats_by_shard(
    segments: DataFrame, length: int, num_shards: int
) -> DataFrame:
    """Shard segments by anchor and return the `spans` of repeated windows in each `segment`."""
    schema = f"segment binary, {_SPANS_SCHEMA}"
    pa_schema = arrow_schema(schema)

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        data, offsets = text_bytes(shard["text"].combine_chunks())
        starts = find_repeated_windows(
            data, offsets, shard["copies"].to_numpy(), length
        )
        spans = _spans_by_text(offsets, *_merge(offsets, starts, starts + length))
        return pa.table({"segment": shard["segment"], "spans": spans}, pa_schema)

    sharded = segments.select(
        F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).alias("shard"), "*"
    )
    return (
        sharded.drop("anchor").groupBy("shard").applyInArrow(find_shard_repeats, schema)
    )


def _build_segment_table(length: int, gram: int, batch: pa.RecordBatch) -> pa.Table:
    data, offsets = text_bytes(batch["text"])
    anchors, starts, stops, anchor_recurs = split_into_segments(
        data, offsets, length, gram
    )
    copies = batch["copies"].to_numpy()[np.searchsorted(offsets, starts, "right") - 1]
    columns = [anchors, starts, stops - starts, copies, copies + anchor_recurs]
    return pa.table(columns, ["anchor", "start", "size", "copies", "sightings"])


def _count_anchors(length: int, gram: int, batch: pa.RecordBatch) -> Columns:
    by_anchor = _build_segment_table(length, gram, batch).group_by(
        "anchor", use_threads=False
    )
    totals = by_anchor.aggregate([("sightings", "sum")])
    return {"anchor": totals["anchor"], "n": totals["sightings_sum"]}


def _list_segments(
    length: int, gram: int, batch: pa.RecordBatch, lone: pa.Table
) -> Columns:
    segments = _build_segment_table(length, gram, batch)
    shared_segments = segments.filter(
        ~pc.field("anchor").isin(lone["anchor"].combine_chunks())
    )
    digests = pa.array(
        map(xxh3_128_digest, _extract_segment_bytes(batch, shared_segments)),
        pa.binary(),
    )
    distinct_segments = (
        shared_segments.append_column("segment", digests)
        .group_by(["segment", "anchor", "size"], use_threads=False)
        .aggregate([("copies", "sum"), ("start", "list")])
        .rename_columns({"copies_sum": "copies", "start_list": "starts"})
    )
    return {name: distinct_segments[name] for name in distinct_segments.column_names}


def _extract_segment_bytes(batch: pa.RecordBatch, segments: pa.Table) -> list[bytes]:
    data = text_bytes(batch["text"])[0].tobytes()
    starts, sizes = (segments[name].to_numpy().tolist() for name in ("start", "size"))
    return [data[start : start + size] for start, size in zip(starts, sizes)]


def _segment_texts(batch: pa.RecordBatch, chosen: pa.Table) -> Columns:
    names = ("segment", "anchor", "copies")
    return {
        **{name: chosen[name] for name in names},
        "text": _extract_segment_bytes(batch, chosen),
    }


def _merge(
    offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping and adjacent spans within each text."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_stops[:-1]
    is_boundary[np.searchsorted(starts, offsets)] = True
    return starts[is_boundary[:-1]], max_stops[is_boundary[1:]]


def _spans_by_text(
    offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    list_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(list_offsets, spans)


def _with_spans(batch: pa.RecordBatch, covered: pa.Table) -> Columns:
    _, offsets = text_bytes(batch["text"])
    merged = _merge(offsets, covered["start"].to_numpy(), covered["stop"].to_numpy())
    return {**get_passthrough_columns(batch), "spans": _spans_by_text(offsets, *merged)}


def _remove_spans(batch: pa.RecordBatch, covered: pa.Table) -> Columns:
    data, offsets = text_bytes(batch["text"])
    starts, stops = _merge(
        offsets, covered["start"].to_numpy(), covered["stop"].to_numpy()
    )
    run_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    kept_offsets = (
        offsets - lengths_to_offsets(stops - starts)[np.searchsorted(starts, offsets)]
    )
    buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(data[keep_mask])]
    return {
        **get_passthrough_columns(batch),
        "n_bytes": np.diff(offsets),
        "spans": _spans_by_text(offsets, starts, stops),
        "kept": pa.Array.from_buffers(pa.large_binary(), batch.num_rows, buffers),
    }
