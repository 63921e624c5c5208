"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from chattide.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    hamming_links,
)
from chattide.llm.queries import near_copy_groups
from chattide.llm.simhash import group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    collect_sorted_rows,
    read_parquet_rows,
    table,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        return node if parent[node] == node else find_root(parent[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def brute_force_close_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "distance, crowd, partitions",
    [(2, 128, None), (2, 4, None), (2, 128, 2), (3, 4, 3)],
)
def test_hamming_links_yield_same_components_as_brute_force(
    spark, distance, crowd, partitions
):
    rng, fingerprints = random.Random(distance), set()
    for size in (1, 1, 2, 3, 5, 20, 300, *[4] * 40):
        centre = rng.getrandbits(64)
        for _ in range(size):
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints = sorted(fingerprints)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = hamming_links(fingerprints_df, distance, crowd, partitions).collect()
    edges = {tuple(sorted(map(fingerprints.index, edge))) for edge in edges}
    close_pairs = brute_force_close_pairs(fingerprints, distance)
    assert edges <= set(close_pairs)
    assert reference_connected_components(
        len(fingerprints), edges
    ) == reference_connected_components(len(fingerprints), close_pairs)


def test_threshold_allocation_minimizes_cost_under_sum_constraint():
    costs = np.random.default_rng(1).exponential(size=(3, 200, 3)).cumsum(axis=2) ** 3
    feasible = [
        thresholds
        for thresholds in itertools.product(range(-1, 3), repeat=3)
        if sum(thresholds) == 0
    ]
    actual = [tuple(thresholds) for thresholds in allocate_thresholds(list(costs), 2)]
    for row, allocation in enumerate(actual):
        total_costs = [
            sum(costs[p, row, t] for p, t in enumerate(thresholds) if t >= 0)
            for thresholds in feasible
        ]
        assert allocation == feasible[np.argmin(total_costs)]
    assert len(set(actual)) > 3


def test_correlated_bits_share_a_partition():
    correlations = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4).astype(float)
    assert group_correlated_bits(correlations, 4) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_handles_edge_cases_and_transitive_near_duplicates(cluster):
    rng = random.Random(3)
    words = generate_random_text(rng, 3000).split()
    near_duplicates = []
    for _ in range(30):
        words[rng.randrange(len(words))] = "changed"
        near_duplicates.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\n\nwords ",
        *near_duplicates,
        generate_random_text(rng, 70_000),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = reference_connected_components(
        len(texts), brute_force_close_pairs(fingerprints, 2)
    )
    assert len(set(components)) < len(set(fingerprints))
    expected = list(zip(range(len(texts)), fingerprints, components))

    rows = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    rows += [rows[-1], {"doc_id": None, "text": "one"}]
    actual = collect_sorted_rows(
        group_near_duplicates(table(cluster, "documents", rows))
    )
    actual = [
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in actual
    ]
    assert actual == [
        *expected,
        expected[-1],
        (None, *expected[texts.index("one")][1:]),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_groups_match_reference_on_sample_data(spark, sample_dir):
    fingerprints = [
        reference_fingerprint(row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    components = reference_connected_components(
        len(fingerprints), brute_force_close_pairs(fingerprints, 2)
    )
    expected = [
        (n, f"{value:016x}", components[n]) for n, value in enumerate(fingerprints)
    ]
    assert [
        tuple(row.values())
        for row in collect_sorted_rows(near_copy_groups(spark, sample_dir))
    ] == expected
