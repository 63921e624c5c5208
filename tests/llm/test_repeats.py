"""Test exact substring deduplication against a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chattide.llm.queries import repeat_report
from chattide.llm.repeats import remove_repeats
from chattide.llm.suffix_buckets import bucket_pointers, split_into_segments
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    collect_sorted_rows,
    read_parquet_rows,
    table,
)


def reference_repeats(texts: list[str | None], length: int) -> list[dict]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(encoded[i : i + length]) for i in range(len(encoded) - length + 1)]
        for encoded in encoded_texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    expected = []
    for data, doc_hashes in zip(encoded_texts, window_hashes):
        duplicate_mask = bytearray(len(data))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        kept = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        expected.append({"n_bytes": len(data), "spans": spans, "kept": kept})
    return expected


def assert_matches_reference(spark, texts: list, length: int, **options: int) -> None:
    actual = collect_sorted_rows(
        remove_repeats(documents(spark, texts), length, **options)
    )
    assert actual == [
        {"doc_id": n, **row} for n, row in enumerate(reference_repeats(texts, length))
    ]


@given(st.lists(st.sampled_from(b"\x00ab"), max_size=80), st.integers(1, 30))
def test_bucket_pointers_order_suffixes_by_prefix(symbols, depth):
    data = bytes(symbols * 2)
    pointers = bucket_pointers(
        np.frombuffer(data, np.uint8), np.arange(len(data), 0, -1), depth
    )
    buckets = sorted(
        {(pointers[i], data[i : i + depth]) for i in range(len(data) - depth + 1)}
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(buckets, buckets[1:]))


def test_each_window_belongs_to_exactly_one_segment():
    data = np.frombuffer(
        generate_random_text(random.Random(1), 20_000).encode(), np.uint8
    )
    offsets = np.array([0, 0, 19, 39, 70_000, len(data)])
    _, starts, stops, _ = split_into_segments(data, offsets, 20, 5)
    window_starts = [
        i for start, stop in zip(starts, stops) for i in range(start, stop - 19)
    ]
    assert window_starts == [
        i for start, end in zip(offsets, offsets[1:]) for i in range(start, end - 19)
    ]


def test_handles_edge_cases_duplicates_and_min_length_boundary(cluster):
    rng = random.Random(2)
    passage = generate_random_text(rng, 100)
    other_passage = generate_random_text(rng, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{other_passage[:199]}{delimiter}" for delimiter in "34"),
        # A passage split across adjacent documents must not count as a duplicate.
        *(other_passage[250:500], other_passage[250:375], other_passage[375:500]),
        *("a" * 200, "b" * 201, "éa" * 40_000, f"{passage[300:]}|{passage[300:]}"),
        *(f"{delimiter}{passage[220:430]}" for delimiter in "äĤ"),
        generate_random_text(rng, 30_000),
    ]
    assert_matches_reference(cluster, texts, 200)


def test_sharding_frequent_lines_preserves_exact_results(spark):
    rng = random.Random(3)
    short, near_threshold, long = (
        generate_random_text(rng, 40)[:size] for size in (20, 47, 90)
    )
    texts = [
        f"{generate_random_text(rng, 9)}{line}{generate_random_text(rng, 9)}"
        for line in (short, near_threshold, long) * 40
    ]
    assert_matches_reference(spark, texts, 48, shard_bytes=600)


@pytest.mark.parametrize("texts, length", [([], 200), (["ab", "bc", None, "d"], 1)])
def test_handles_empty_corpus_and_single_byte_repeats(spark, texts, length):
    assert_matches_reference(spark, texts, length)


def test_removes_repeats_across_duplicate_rows_and_null_ids(spark):
    rows = [{"doc_id": 1, "text": "abcdef"}] * 2 + [{"doc_id": None, "text": "xabcdy"}]
    actual = collect_sorted_rows(remove_repeats(table(spark, "documents", rows), 4))
    assert [(row["doc_id"], row["kept"]) for row in actual] == [
        (1, b""),
        (1, b""),
        (None, b"xy"),
    ]


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    texts = [row["text"] for row in read_parquet_rows(sample_dir, "documents")]
    expected = [
        (n, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for n, (size, spans, kept) in enumerate(
            row.values() for row in reference_repeats(texts, 200)
        )
    ]
    assert [
        tuple(row.values())
        for row in collect_sorted_rows(repeat_report(spark, sample_dir))
    ] == expected
