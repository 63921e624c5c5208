"""Test benchmark decontamination against a dynamic programming edit distance reference."""

import random
import re
import string

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chattide.llm.decontamination import find_contamination, myers_distance
from chattide.llm.queries import contamination_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    collect_sorted_rows,
    read_parquet_rows,
    table,
    split_words,
)


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def split_normalized_words(text: str | None) -> list[str]:
    return split_words(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", text or "").lower()
    )


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_myers_distance_matches_reference(pattern, text):
    assert myers_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "error_rate, index_bytes", [(0.2, 2**20), (0.35, 400), (0, 2**20)]
)
def test_finds_exactly_the_matches_within_error_rate(cluster, error_rate, index_bytes):
    rng = random.Random(1)
    items = [generate_random_text(rng, size) for size in (1, 4, 5, 10, 21, 80)] + [
        "the " * 12,
        None,
        "?!",
    ]

    def make_contaminated_text(item: str, n_edits: int) -> str:
        words = item.split()
        for _ in range(n_edits):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        padding = [generate_random_text(rng, rng.choice([0, 15])) for _ in range(2)]
        return f"{padding[0]} {',\n'.join(words).upper()} {padding[1]}"

    texts = [
        make_contaminated_text(item, n_edits)
        for item in items[:7]
        for n_edits in (0, 1, 2, 3, 5, 8, 20, 40)
    ]
    # An item split across adjacent documents must not count as a match.
    texts += [
        *EDGE_CASE_TEXTS,
        items[5][:200],
        items[5][200:],
        f"{generate_random_text(rng, 3000)} {items[4]}",
    ]

    def get_expected_matches(text: str | None) -> list[dict]:
        candidates = [
            (n, split_normalized_words(item))
            for n, item in enumerate(items)
            if split_normalized_words(item)
        ]
        candidates = [
            (
                n,
                len(words),
                reference_edit_distance(words, split_normalized_words(text)),
            )
            for n, words in candidates
        ]
        return [
            {"item_id": n, "distance": d}
            for n, size, d in candidates
            if d <= size * error_rate
        ]

    benchmark = [{"item_id": n, "text": item} for n, item in enumerate(items)] * 2
    inputs = documents(cluster, texts), table(cluster, "benchmark", benchmark)
    actual = collect_sorted_rows(find_contamination(*inputs, error_rate, index_bytes))
    assert [row["matches"] for row in actual] == [
        get_expected_matches(text) for text in texts
    ]
    assert all(row["contaminated"] == bool(row["matches"]) for row in actual)


def test_handles_duplicate_ids_null_ids_and_empty_tables(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "clean"), (2, "clean"), (None, "x a b c")]
    corpus = table(
        spark, "documents", [{"doc_id": n, "text": text} for n, text in rows]
    )
    benchmark = table(spark, "benchmark", [{"item_id": None, "text": "a b c"}])
    actual = collect_sorted_rows(find_contamination(corpus, benchmark))
    assert [(row["doc_id"], len(row["matches"])) for row in actual] == [
        (1, 1),
        (2, 0),
        (None, 1),
    ]
    assert (
        find_contamination(corpus, benchmark.limit(0))
        .filter("NOT contaminated")
        .count()
        == 3
    )
    assert find_contamination(corpus.limit(0), benchmark).count() == 0


def test_flags_verbatim_matches_in_sample_data_with_few_false_positives(
    spark, sample_dir
):
    items = [row["text"] for row in read_parquet_rows(sample_dir, "benchmark")]
    corpus = read_parquet_rows(sample_dir, "documents")
    verbatim_ids = {
        row["doc_id"] for row in corpus if any(item in row["text"] for item in items)
    }
    report = collect_sorted_rows(contamination_report(spark, sample_dir))
    flagged_ids = {row["doc_id"] for row in report if row["contaminated"]}
    assert len(report) == len(corpus)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
