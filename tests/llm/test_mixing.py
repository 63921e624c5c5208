"""Test source targets against a reference capped allocation, and sampling against a full sort."""

import math
import random
from collections import defaultdict

import pytest

from chattide.llm.mixing import cyclic_weights, mix_sources
from chattide.llm.queries import source_mix
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    read_parquet_rows,
    table,
    split_words,
)


def allocate_with_caps(total: float, weights: dict, caps: dict) -> dict:
    scale = total / sum(weights.values()) if weights else 0
    capped = {key: caps[key] for key in weights if scale * weights[key] > caps[key]}
    if not capped:
        return {key: scale * weight for key, weight in weights.items()}
    uncapped_weights = {
        key: weight for key, weight in weights.items() if key not in capped
    }
    return capped | allocate_with_caps(
        total - sum(capped.values()), uncapped_weights, caps
    )


def group_by_source(rows: list[dict]) -> dict[str | None, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["source"] is None, row["source"])):
        groups[row["source"]].append(row)
    return groups


def assert_matches_source_targets(corpus: list[dict], actual: list[dict]) -> None:
    assert [row["size"] for row in actual] == [
        len(split_words(row["text"])) for row in corpus
    ]
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in group_by_source(actual).items()
    }
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sizes)}
    targets = allocate_with_caps(
        1.5 * sum(sizes.values()), weights, {s: 2 * sizes[s] for s in sizes}
    )
    for source, rows in group_by_source(actual).items():
        for row in rows:
            assert row["source_size"] == sizes[source]
            assert row["target"] == pytest.approx(targets[source])
            assert (
                row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
            )
        deviation = abs(sum(row["taken"] for row in rows) - targets[source])
        assert deviation <= max(row["size"] for row in rows) / 2 + 1e-6


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    assert_matches_source_targets(
        read_parquet_rows(sample_dir, "documents"),
        collect_sorted_rows(source_mix(spark, sample_dir)),
    )


def test_handles_edge_cases_and_source_skew_deterministically(cluster):
    rng = random.Random(1)
    sources = ["hot"] * 4 + [None, "", "Z", "a", "é", "\uff5e", "😂"]
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 100_000,
        *("w " * rng.randrange(1, 900) for _ in range(700)),
    ]
    rows = [
        {"doc_id": n, "text": t, "source": rng.choice(sources)}
        for n, t in enumerate(texts)
    ]
    rows += [{"doc_id": 900, "text": None, "source": "wordless"}] * 2
    rows += [{"doc_id": 901, "text": "a b", "source": "hot"}] * 2
    rows += [{"doc_id": None, "text": "a b c", "source": "single"}]
    corpus = table(cluster, "documents", rows)
    weights = cyclic_weights(corpus, (3, 1, 2))
    actual = collect_sorted_rows(mix_sources(corpus, weights))
    assert_matches_source_targets(rows, actual)
    assert collect_sorted_rows(mix_sources(corpus.repartition(5), weights)) == actual


def test_selects_fixed_size_sample_with_lowest_odds_ratios(spark):
    rng = random.Random(2)
    sizes = dict(enumerate([3000, *(rng.randrange(1, 100) for _ in range(400))]))
    corpus = documents(spark, ["w " * size for size in sizes.values()])
    hashes = dict(values(corpus.selectExpr("doc_id", "xxhash64(7, 0, doc_id) AS hash")))
    squared_sizes = {n: size**2 for n, size in sizes.items()}
    allocations = allocate_with_caps(0.7 * sum(sizes.values()), squared_sizes, sizes)
    inclusion_probs = {
        n: allocations[n] / sizes[n] for n in sizes if allocations[n] < sizes[n]
    }

    def odds_ratio(n: int) -> float:
        uniform = hashes[n] % 2**64 / 2**64
        return uniform / (1 - uniform) / (inclusion_probs[n] / (1 - inclusion_probs[n]))

    unsampled_ids = sorted(inclusion_probs, key=odds_ratio)[
        math.floor(sum(inclusion_probs.values()) + 0.5) :
    ]
    mixed_df = mix_sources(
        corpus, cyclic_weights(corpus, [1]), 1.7, size_power=1, draws=1, seed=7
    )
    assert 0 not in inclusion_probs
    assert [row["copies"] for row in collect_sorted_rows(mixed_df)] == [
        2 - (n in unsampled_ids) for n in sizes
    ]


def test_handles_zero_or_missing_weights_and_capped_targets(spark):
    rows = [
        {"doc_id": n, "text": "a b", "source": source} for n, source in enumerate("xyz")
    ]
    weights = spark.createDataFrame(
        [("x", 1.0), ("y", 0.0), ("other", 5.0)], ["source", "weight"]
    )
    actual = collect_sorted_rows(mix_sources(table(spark, "documents", rows), weights))
    assert [(row["target"], row["copies"]) for row in actual] == [
        (4, 2),
        (0, 0),
        (0, 0),
    ]
    assert mix_sources(documents(spark, []), weights).count() == 0
