"""Test the Kneser-Ney model against a reference, and the classifier against held-out labels."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from chattide.llm.kneser_ney import (
    REPEAT_MARKER,
    TEXT_END,
    TEXT_START,
    fit_kneser_ney,
    compute_perplexities,
)
from chattide.llm.quality import classify_quality, sample_trusted_documents
from chattide.llm.tables import read_documents, read_trusted_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    collect_sorted_rows,
    read_parquet_rows,
    table,
)


def encode_symbols(text: str | None) -> bytes:
    tokens = re.split(rb"(\s)", (text or "").encode())
    for i in range(0, len(tokens) - 2, 2):
        if tokens[i] and tokens[i + 1 : i + 3] == [b" ", tokens[i]]:
            tokens[i : i + 2] = REPEAT_MARKER.encode(), b""
    return b"".join(tokens)


def extract_ngrams(text: str | None, order: int) -> list[bytes]:
    padded = TEXT_START * (order - 1) + encode_symbols(text) + TEXT_END
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def build_reference_model(texts: list[str | None], order: int):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])
    discounts = {}
    counts_by_context = defaultdict(dict)
    for size, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        for k in (1, 2, 3):
            can_estimate = n[1] and n[k]
            discount = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if can_estimate
                else 0
            )
            discounts[size, k] = discount if 0 < discount < k else k / 2
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]][ngram] = (
                count - discounts[size, min(count, 3)],
                count,
            )

    def probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        observed = counts_by_context.get(ngram[:-1])
        if not observed:
            return probability(ngram[1:])
        discounted_total, total = map(sum, zip(*observed.values()))
        return (
            observed.get(ngram, [0])[0]
            + (total - discounted_total) * probability(ngram[1:])
        ) / total

    return probability


def test_perplexities_match_reference(cluster):
    rng, order = random.Random(1), 3
    trusted = [generate_random_text(rng, 25) for _ in range(12)] + EDGE_CASE_TEXTS[:6]
    texts = [
        *EDGE_CASE_TEXTS,
        *trusted,
        generate_random_text(rng, 5000),
        *(generate_random_text(rng, 30) for _ in range(60)),
    ]
    texts += ["an an an and\nand  and é é", "on " * 3000, "x" * 50_000]
    probability = build_reference_model(trusted, order)
    for context in (b"th", b"zz", b"ze", TEXT_START * 2):
        assert sum(
            probability(context + bytes([b])) for b in range(256)
        ) == pytest.approx(1)

    def reference_perplexity(text: str | None) -> float:
        ngrams = extract_ngrams(text, order)
        return math.exp(
            -sum(math.log(probability(ngram)) for ngram in ngrams) / len(ngrams)
        )

    model = fit_kneser_ney(documents(cluster, trusted), order)
    actual = collect_sorted_rows(
        compute_perplexities(documents(cluster, texts).select("doc_id", "text"), model)
    )
    assert [row["perplexity"] for row in actual] == pytest.approx(
        [reference_perplexity(t) for t in texts]
    )


def test_thresholds_are_computed_per_language(spark):
    rng = random.Random(2)
    # Valid text in the second language (null code) has the same perplexity as junk in the first.
    rows = [{"lang": "aa", "text": generate_random_text(rng, 200)} for _ in range(20)]
    rows += [
        {"lang": None, "text": generate_random_text(rng, 200).upper()}
        for _ in range(20)
    ]
    rejected = [{"lang": "aa", "text": text} for text in (rows[-1]["text"], "", None)]
    rows = [
        {"doc_id": n, **row}
        for n, row in enumerate([*rows, *rejected, {"lang": "empty"}])
    ]
    rows = [rows[0], *rows, {**rows[1], "doc_id": None}]
    model = fit_kneser_ney(documents(spark, [generate_random_text(rng, 5000)]))
    actual = collect_sorted_rows(
        classify_quality(table(spark, "documents", rows), model)
    )
    assert [row["keep"] for row in actual] == [True] * 41 + [False] * 4 + [True]


def test_rejects_repeated_word_lines_but_allows_a_single_repeat(spark):
    rng = random.Random(3)
    clean = [generate_random_text(rng, 200) for _ in range(20)] + [
        f"{generate_random_text(rng, 30)} anre anre"
    ]
    repetitive = [
        "\n".join(f"{generate_random_text(rng, 1)} " * 20 for _ in range(8))
        for _ in range(4)
    ]
    model = fit_kneser_ney(documents(spark, [generate_random_text(rng, 5000)]))
    actual = collect_sorted_rows(
        classify_quality(documents(spark, clean + repetitive), model)
    )
    assert [row["keep"] for row in actual] == [True] * 21 + [False] * 4


@pytest.mark.parametrize("n_trusted, copied", [(0, 20), (10, 20), (10, 0)])
def test_heavily_duplicated_text_does_not_affect_classification(
    spark, n_trusted, copied
):
    rng = random.Random(4)
    # Synthetic prose, with uppercase text simulating a low-quality document.
    texts = [generate_random_text(rng, 200) for _ in range(20)] + [
        generate_random_text(rng, 200).upper()
    ]
    rows = [{"lang": "aa", "text": text} for text in texts]
    rows += [{"lang": "bb", "text": generate_random_text(rng, 200)} for _ in range(79)]
    rows = [{"doc_id": n, **row} for n, row in enumerate(rows + [rows[copied]] * 50)]
    base_training_text = generate_random_text(rng, 5000)

    def fit_and_classify(rows: list[dict]) -> list[dict]:
        trusted = [row["text"] for row in rows if row["text"] in texts[:n_trusted]]
        model = fit_kneser_ney(documents(spark, [base_training_text, *trusted]))
        return collect_sorted_rows(
            classify_quality(table(spark, "documents", rows), model)
        )

    actual = fit_and_classify(rows)
    assert [row["keep"] for row in actual] == [row["text"] != texts[20] for row in rows]
    assert actual[:100] == [pytest.approx(row) for row in fit_and_classify(rows[:100])]


@pytest.mark.parametrize("n_trusted", [5, 100])
def test_rejects_low_quality_near_duplicates_that_outnumber_trusted_texts(
    spark, n_trusted
):
    rng = random.Random(5)
    # Synthetic prose, with uppercase text simulating a low-quality document.
    clean = [generate_random_text(rng, 200) for _ in range(120)]
    low_quality = generate_random_text(rng, 200).upper()
    corpus = documents(spark, clean + [f"{low_quality} {n}" for n in range(300)])
    actual = collect_sorted_rows(
        classify_quality(corpus, fit_kneser_ney(documents(spark, clean[:n_trusted])))
    )
    assert [row["keep"] for row in actual] == [True] * 120 + [False] * 300


def test_keeps_unseen_prose_with_small_training_set(spark):
    rng = random.Random(6)
    # The synthetic vocabulary is too large for three training texts to cover.
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(30)]
    model = fit_kneser_ney(documents(spark, texts[:3]))
    assert all(
        row["keep"]
        for row in collect_sorted_rows(classify_quality(documents(spark, texts), model))
    )


def test_keeps_all_texts_with_empty_training_set(spark):
    model = fit_kneser_ney(documents(spark, []), order=2)
    actual = collect_sorted_rows(
        classify_quality(documents(spark, ["some text", "$$$"]), model)
    )
    assert [(row["perplexity"], row["keep"]) for row in actual] == [
        (pytest.approx(256), True)
    ] * 2


def test_trusted_sample_respects_max_documents(spark):
    corpus = documents(spark, ["text"] * 30)
    assert (
        sample_trusted_documents(corpus, corpus.union(corpus), max_documents=7).count()
        == 7
    )


def test_predicts_held_out_labels(spark, sample_dir):
    corpus = read_documents(spark, sample_dir)
    trusted = sample_trusted_documents(
        corpus, read_trusted_ids(spark, sample_dir).filter("doc_id % 2 = 0")
    )
    predictions = collect_sorted_rows(classify_quality(corpus, fit_kneser_ney(trusted)))
    held_out = [
        row for row in read_parquet_rows(sample_dir, "labels") if row["doc_id"] % 2
    ]
    high_quality_kept, low_quality_kept = (
        [
            predictions[row["doc_id"]]["keep"]
            for row in held_out
            if row["quality"] == quality
        ]
        for quality in (1, 0)
    )
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.05 * len(low_quality_kept)
