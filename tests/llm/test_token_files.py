"""Test that token files round-trip the exact IDs produced by tokenizing each full text."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from chattide.llm import pfor, tokenizing
from chattide.llm.queries import END_ID, TOKENIZER_NAME, token_manifest
from chattide.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    collect_sorted_rows,
    read_parquet_rows,
    table,
)


def encode_token_ids(tokenizer_path: str, texts: list[str | None]) -> list[list[int]]:
    texts = [text or "" for text in texts]
    return [
        e.ids
        for e in Tokenizer.from_file(tokenizer_path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), min_size=1, max_size=60),
    st.integers(1, 12),
    st.sampled_from([0, 50, 90, 100]),
    st.data(),
)
def test_pfor_round_trips_arbitrary_values_and_ranges(
    numbers, repeats, percentile, data
):
    values = np.repeat(np.array(numbers, np.uint32), repeats)
    packed = pfor.encode(values, percentile)
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert pfor.decode(packed, 0, len(values)).tolist() == values.tolist()
    assert pfor.decode(packed, start, stop).tolist() == values[start:stop].tolist()


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(2 * pfor.BLOCK) % 8
    values[[5, 200]] = 4_000_000_000
    packed = pfor.encode(values)
    assert np.frombuffer(packed.minima, "<u4").tolist() == [1_000_000] * 2
    assert np.frombuffer(packed.block_starts, "<u4").tolist() == [0, 3 * 16, 6 * 16]
    assert list(packed.exception_places) == [5, 200 - pfor.BLOCK]


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    rng = random.Random(1)
    tokenizer_path = f"{tokenizer_dir}/{name}"
    fragments = [
        *" \t\n\xa0\u2003\x1c\x85aJΣİ1.!\u0301\u030c😂",
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    with open(tokenizer_path, encoding="utf-8") as tokenizer_file:
        encoder = tokenizing.TextEncoder(tokenizer_file.read())
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(100)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == encode_token_ids(tokenizer_path, texts)


def test_unicode_pretokenization_matches_reference_tokenizer(tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/{TOKENIZER_NAME}"
    texts = [f"{c} a{c}b 1{c}{c}. '{c}" for c in map(chr, range(0x3100))]
    with open(tokenizer_path, encoding="utf-8") as tokenizer_file:
        token_ids, offsets = tokenizing.TextEncoder(tokenizer_file.read()).encode(
            pa.array(texts)
        )
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == encode_token_ids(tokenizer_path, texts)


def test_edge_cases_round_trip_in_order_and_support_range_reads(
    cluster, tokenizer_dir, tmp_path
):
    rng = random.Random(2)
    tokenizer_path = f"{tokenizer_dir}/{TOKENIZER_NAME}"
    output_dir = str(tmp_path)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 100_000),
        *(generate_random_text(rng, 40) for _ in range(60)),
    ]
    rows = [{"doc_id": 7 * n - 20, "text": text} for n, text in enumerate(texts)]
    rows = [{"doc_id": None, "text": "first"}, *rows, rows[-1]]
    unordered_df = table(cluster, "documents", rng.sample(rows, len(rows)))
    write_token_files(
        unordered_df, output_dir, tokenizer_path, END_ID, parts=3, segment_bytes=1000
    )

    token_ids = [
        [*doc_tokens, END_ID]
        for doc_tokens in encode_token_ids(
            tokenizer_path, [row["text"] for row in rows]
        )
    ]
    offsets = [0, *accumulate(map(len, token_ids))]
    expected = [
        (row["doc_id"], start, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for row, start, doc_tokens in zip(rows, offsets, token_ids)
    ]

    def read_rows(*token_range: int) -> list[tuple]:
        actual = collect_sorted_rows(
            read_token_files(cluster, output_dir, *token_range), "start"
        )
        return [tuple(row.values()) for row in actual]

    assert read_rows() == expected
    assert read_rows(offsets[20] + 1, offsets[31]) == expected[20:31]
    part_files = sorted(tmp_path.glob("segments/part-*"))
    segment_doc_ids = [
        doc_ids
        for part_file in part_files
        for doc_ids in pq.read_table(part_file)["doc_ids"].to_pylist()
    ]
    stored_doc_ids = [doc_id for doc_ids in segment_doc_ids for doc_id in doc_ids]
    assert len(part_files) == 3 and stored_doc_ids == [row["doc_id"] for row in rows]


def test_writes_empty_corpus_and_fails_if_output_exists(spark, tokenizer_dir, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        f"{tokenizer_dir}/{TOKENIZER_NAME}",
        END_ID,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)


def test_manifest_matches_reference_on_sample_data(spark, sample_dir, tokenizer_dir):
    texts = [row["text"] for row in read_parquet_rows(sample_dir, "documents")]
    token_ids = [
        [*doc_tokens, END_ID]
        for doc_tokens in encode_token_ids(f"{tokenizer_dir}/{TOKENIZER_NAME}", texts)
    ]
    expected = [
        (n, start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for n, (doc_tokens, start) in enumerate(
            zip(token_ids, accumulate(map(len, token_ids), initial=0))
        )
    ]
    assert [
        tuple(row.values())
        for row in collect_sorted_rows(token_manifest(spark, sample_dir))
    ] == expected
