"""Test class model scores against reference formulas, and clustering on a synthetic grammar."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chattide.llm.class_model import (
    DISCOUNT,
    fit_class_model,
    score_documents,
    lookup_slots,
    hash_words,
)
from chattide.llm.queries import class_model_scores
from chattide.llm.word_classes import RARE_SLOT
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    collect_sorted_rows,
    read_parquet_rows,
    table,
    split_words,
)


def tokenize(text: str | None) -> list[str]:
    return [*split_words(text), ""]


def get_word_classes(model, words: list[str]) -> list[int]:
    return model.class_of[
        lookup_slots(hash_words(pa.array(words)), model.frequent)
    ].tolist()


def compute_unigram_stats(tokens: list[str], counts: Counter, total: int) -> dict:
    base_score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    num_known = sum(token in counts for token in tokens)
    return {
        "n_tokens": len(tokens),
        "n_known": num_known,
        "train_tokens": total,
        "base_score": base_score,
    }


def test_scores_match_reference_formulas(cluster):
    rng, num_classes = random.Random(1), 5
    training_texts = [
        *EDGE_CASE_TEXTS[:8],
        *(generate_random_text(rng, 60) for _ in range(40)),
    ]
    model = fit_class_model(documents(cluster, training_texts), num_classes, sweeps=1)
    counts = Counter(token for text in training_texts for token in tokenize(text))
    class_sequences = [
        get_word_classes(model, tokenize(text)) for text in training_texts
    ]
    transition_counts = Counter(
        pair for sequence in class_sequences for pair in zip([0, *sequence], sequence)
    )
    class_counts = Counter(
        class_id for sequence in class_sequences for class_id in sequence
    )
    class_vocab_sizes = Counter(get_word_classes(model, list(counts)))

    def compute_expected_row(doc_id: int | None, text: str | None) -> dict:
        tokens = tokenize(text)
        sequence = get_word_classes(model, tokens)
        score = 0
        for token, prev_class_id, class_id in zip(tokens, [0, *sequence], sequence):
            pseudocount = (
                DISCOUNT
                * class_vocab_sizes[class_id]
                / (class_vocab_sizes[class_id] + 1)
            )
            emission_prob = (
                max(counts[token] - DISCOUNT, 0) + pseudocount
            ) / class_counts[class_id]
            transition_prob = (transition_counts[prev_class_id, class_id] + 1) / (
                class_counts[prev_class_id] + num_classes
            )
            score += math.log10(transition_prob * (emission_prob if token else 1))
        scores = {"score": score, "perplexity": 10 ** (-score / len(tokens))}
        return {
            "doc_id": doc_id,
            **compute_unigram_stats(tokens, counts, counts.total()),
            **scores,
        }

    texts = [*EDGE_CASE_TEXTS, *training_texts, generate_random_text(rng, 20_000)]
    rows = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    rows += [rows[-1], {"doc_id": None, "text": "the"}]
    actual = collect_sorted_rows(
        score_documents(table(cluster, "documents", rows), model)
    )
    assert actual == [pytest.approx(compute_expected_row(**row)) for row in rows]


def test_exchange_clustering_recovers_grammar_regardless_of_partitioning(spark):
    rng = random.Random(2)
    groups = [[f"{letter}{n}" for n in range(25)] for letter in "abc"]
    texts = [" ".join(rng.choice(group) for group in groups * 20) for _ in range(120)]
    training_docs = documents(spark, texts[:100])
    model = fit_class_model(training_docs, classes=6, sweeps=2)
    classes_per_group = [set(get_word_classes(model, group)) for group in groups]
    assert sum(map(len, classes_per_group)) == len(set().union(*classes_per_group))
    for row in collect_sorted_rows(
        score_documents(documents(spark, texts[100:]), model)
    ):
        assert (row["score"] - row["base_score"]) / row["n_tokens"] > 0.9 * math.log10(
            3
        )
    single_partition_model = fit_class_model(
        training_docs.coalesce(1), classes=6, sweeps=2
    )
    assert np.array_equal(single_partition_model.class_of, model.class_of)


def test_frequent_words_get_unique_slots_and_others_get_rare_slot(spark):
    frequent, rare = ([f"{letter}{n}" for n in range(5000)] for letter in "fr")
    texts = [" ".join(frequent)] * 20 + [" ".join(rare)] * 19
    model = fit_class_model(documents(spark, texts), sweeps=1)
    assert set(
        get_word_classes(model, [*rare, *(f"unseen{n}" for n in range(5000))])
    ) == {RARE_SLOT}
    assert min(get_word_classes(model, frequent)) > RARE_SLOT
    assert len(
        set(lookup_slots(hash_words(pa.array(frequent)), model.frequent))
    ) == len(frequent)


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = fit_class_model(documents(spark, []), sweeps=1)
    (row,) = collect_sorted_rows(
        score_documents(documents(spark, ["new words"]), model)
    )
    assert (row["n_known"], row["base_score"]) == (0, 0) and -math.inf < row[
        "score"
    ] < 0
    assert score_documents(documents(spark, []), model).count() == 0


def test_outperforms_unigram_baseline_on_held_out_sample_data(spark, sample_dir):
    tokenized_docs = [
        tokenize(row["text"]) for row in read_parquet_rows(sample_dir, "documents")
    ]
    held_out_mask = [
        zlib.crc32(str(n).encode()) % 7 == 2 for n in range(len(tokenized_docs))
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    actual = collect_sorted_rows(class_model_scores(spark, sample_dir))
    total = counts.total()
    for row, tokens, is_held_out in zip(
        actual, tokenized_docs, held_out_mask, strict=True
    ):
        assert row == pytest.approx(
            row
            | compute_unigram_stats(tokens, counts, total)
            | {"held_out": is_held_out}
        )
        assert -math.inf < row["score"] < 0
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )
