"""Detect benchmark contamination in documents using approximate string matching.

An item that allows k edits is split into k + 1 segments, at least one of which must match exactly.
Texts are scanned for exact segment hits, and only the words around each hit are verified with the
bit-parallel edit distance of Myers (1999). No match within the edit limit is missed.

Texts are lowercased and tokenized on whitespace and ASCII punctuation. An edit is the insertion,
deletion or substitution of one word.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattide.llm.batches import (
    Columns,
    lengths_to_offsets,
    get_passthrough_columns,
    build_output_schema,
    map_texts,
    small_batches,
    split_words,
    text_bytes,
    text_or_empty,
)
from chattide.workspace import materialize

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    index_bytes: int = 2**25,
) -> DataFrame:
    """Return a `contaminated` flag and the `matches` (`item_id`, `distance`) for each `doc_id`.

    An item of n words matches if some passage is within floor(`error_rate` * n) edits of it, and
    `distance` is the minimum edit distance. Items that are null or have no words never match, nor
    do empty or null texts. Rows sharing an ID (including null) are treated as one document, and
    their matches are merged.

    The benchmark is broadcast in shards of about `index_bytes`, and the documents are scanned once
    per shard. Document text is never shuffled.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    items = benchmark.select("item_id", text_or_empty()).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_shards = math.ceil(total_bytes / index_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    texts = documents.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    shard_matches = [
        _find_benchmark_matches(texts, items.filter(shard_id == i), error_rate)
        for i in range(num_shards)
    ]
    matches = F.array_sort(F.array_distinct(F.flatten(F.collect_set("matches"))))
    doc_matches = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("doc_id")
        .agg(matches.alias("matches"))
    )
    return doc_matches.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def _find_benchmark_matches(
    texts: DataFrame, items: DataFrame, error_rate: float
) -> DataFrame:
    table = items.withColumn("text", F.make_valid_utf8("text")).toArrow()
    index = texts.sparkSession.sparkContext.broadcast(_index_items(table, error_rate))

    def match_batch(batch: pa.RecordBatch) -> Columns:
        return {
            **get_passthrough_columns(batch),
            "matches": _match_texts(batch["text"], index.value),
        }

    schema = build_output_schema(
        texts, "matches array<struct<item_id: bigint, distance: int>>"
    )
    with small_batches(texts):
        matches = materialize(map_texts(texts, match_batch, schema))
    index.destroy()
    return matches


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = text_bytes(pc.utf8_lower(texts))
    normalized = pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE))
    return split_words(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )


def _iter_ngram_hashes(token_ids: np.ndarray, lengths: Sequence[int]):
    """Yield each of `lengths` in ascending order, with the n-gram hash at every start position."""
    hashes = np.zeros(len(token_ids) + 1, np.uint64)
    token_ids = token_ids.astype(np.uint64) + np.uint64(1)
    for length in range(1, min(max(lengths, default=0), len(token_ids)) + 1):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + token_ids[length - 1 :]
        if length in lengths:
            yield length, hashes


def _index_items(items: pa.Table, error_rate: float) -> dict:
    """Build an index of the items' token IDs, edit limits and segment hashes grouped by length."""
    words, offsets = _tokenize(items["text"].combine_chunks())
    encoded = words.dictionary_encode()
    item_lengths = np.diff(offsets)
    max_edits = np.floor(np.round(item_lengths * error_rate, 9)).astype(np.int64)
    segment_counts = np.minimum(max_edits + 1, item_lengths)
    item_idx = np.repeat(np.arange(len(item_lengths)), segment_counts)
    segment_idx = (
        np.arange(len(item_idx)) - lengths_to_offsets(segment_counts)[item_idx]
    )
    starts, stops = (
        n * item_lengths[item_idx] // segment_counts[item_idx]
        for n in (segment_idx, segment_idx + 1)
    )
    segments = {}
    for length, hashes in _iter_ngram_hashes(
        encoded.indices.to_numpy(), np.unique(stops - starts)
    ):
        mask = stops - starts == length
        segment_hashes = hashes[offsets[item_idx[mask]] + starts[mask]]
        order = np.argsort(segment_hashes)
        segments[length] = (
            segment_hashes[order],
            item_idx[mask][order],
            starts[mask][order],
        )
    return {
        "ids": items["item_id"].to_pylist(),
        "vocabulary": encoded.dictionary,
        "codes": encoded.indices.to_numpy(),
        "bounds": offsets,
        "budgets": max_edits,
        "pieces": segments,
    }


def _find_exact_hits(token_ids: np.ndarray, segments: dict) -> np.ndarray:
    """Return each exact hit's position in `token_ids`, item index and offset within the item."""
    hits = [np.empty((3, 0), np.int64)]
    for length, hashes in _iter_ngram_hashes(token_ids, list(segments)):
        segment_hashes, item_idx, offsets = segments[length]
        positions = np.flatnonzero(pc.is_in(hashes, pa.array(segment_hashes)))
        left, right = (
            np.searchsorted(segment_hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        hit_offsets = lengths_to_offsets(right - left)
        entries = np.arange(hit_offsets[-1]) + np.repeat(
            left - hit_offsets[:-1], right - left
        )
        hits.append(
            np.stack(
                [
                    np.repeat(positions, right - left),
                    item_idx[entries],
                    offsets[entries],
                ]
            )
        )
    return np.concatenate(hits, axis=1)


def _match_texts(texts: pa.Array, index: dict) -> list[list[tuple[int, int]]]:
    words, text_offsets = _tokenize(texts)
    token_ids = (
        pc.index_in(words, index["vocabulary"])
        .fill_null(len(index["vocabulary"]))
        .to_numpy()
    )
    positions, items, segment_offsets = _find_exact_hits(token_ids, index["pieces"])
    rows = np.searchsorted(text_offsets, positions, "right") - 1
    max_edits = index["budgets"][items]
    item_lengths = np.diff(index["bounds"])[items]
    starts = np.maximum(positions - segment_offsets - max_edits, text_offsets[rows])
    stops = np.minimum(
        positions - segment_offsets + item_lengths + max_edits, text_offsets[rows + 1]
    )

    candidate_spans: dict[tuple[int, int], list[list[int]]] = {}
    for row, item, start, stop in sorted(
        np.column_stack([rows, items, starts, stops]).tolist()
    ):
        spans = candidate_spans.setdefault((row, item), [])
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    matches = [[] for _ in range(len(texts))]
    for (row, item), spans in candidate_spans.items():
        pattern = index["codes"][
            index["bounds"][item] : index["bounds"][item + 1]
        ].tolist()
        distance = min(
            myers_distance(pattern, token_ids[start:stop].tolist())
            for start, stop in spans
        )
        if distance <= index["budgets"][item]:
            matches[row].append((index["ids"][item], distance))
    return matches


def myers_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between a non-empty `pattern` and any substring of `text`.

    Each column of the distance matrix is stored as two bit vectors, `vp` and `vn`, marking its
    positive and negative vertical deltas. `hp` and `hn` mark the horizontal deltas, and `d0` marks
    where the diagonal delta is zero.
    """
    symbol_masks: dict = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance
