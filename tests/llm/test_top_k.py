"""Test threshold-based top-k inner product search against brute-force scoring."""

import math
import random

import pytest

from chattide.llm.queries import nearest_embeddings
from chattide.llm.top_k import quantize, top_inner_products
from tests.compare import values
from tests.llm.corpus import read_parquet_rows, table


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    expected = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in vectors.items()
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return expected


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, vector array<long>"
    ).coalesce(2)


@pytest.mark.parametrize("spread, slices", [(2, 2), (2**28, 3)])
def test_handles_ties_duplicates_zeros_and_ragged_vectors(cluster, spread, slices):
    rng = random.Random(spread)
    embeddings = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(300)]
    embeddings += [
        *[embeddings[0]] * 100,
        *[[0] * 6] * 9,
        [],
        [spread],
        [1] * 9,
        [-spread] * 6,
    ]
    vectors = dict(zip(rng.sample(range(-500, 500), len(embeddings)), embeddings))
    queries = dict(
        [*vectors.items()][::9] + [*vectors.items()][-5:] + [(999, [1] * 12)]
    )
    inputs = make_vectors_df(cluster, queries.items()), make_vectors_df(
        cluster, vectors.items()
    )
    actual = top_inner_products(*inputs, k=4, slices=slices, tile_size=32)
    assert values(actual) == brute_force_top_k(queries, vectors, 4)


def test_handles_fewer_than_k_rows_and_invalid_embeddings(spark):
    embeddings = [
        [1, -0.001],
        [-1, 0.5],
        [-1, -1],
        None,
        [None, 1],
        [math.nan, 1],
        [-math.inf, 1],
    ]
    rows = [
        {"vec_id": n, "embedding": embedding} for n, embedding in enumerate(embeddings)
    ]
    quantized_df = quantize(
        table(spark, "embeddings", [*rows, rows[0], {"embedding": [9, 9]}])
    )
    expected = {0: [256, -1], 1: [-256, 128], 2: [-256, -256]}
    assert values(top_inner_products(quantized_df, quantized_df)) == brute_force_top_k(
        expected, expected, 5
    )


@pytest.mark.parametrize("queries, rows", [([], [(1, [1])]), ([(1, [1])], [])])
def test_returns_no_rows_when_either_input_is_empty(spark, queries, rows):
    assert (
        top_inner_products(
            make_vectors_df(spark, queries), make_vectors_df(spark, rows)
        ).count()
        == 0
    )


def test_nearest_neighbours_match_reference_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in read_parquet_rows(sample_dir, "embeddings")
    }
    queries = {n: vector for n, vector in vectors.items() if n % 50 == 0}
    actual = nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert values(actual) == brute_force_top_k(queries, vectors, 5)
