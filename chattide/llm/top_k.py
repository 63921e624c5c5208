"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

This follows Cao and Wang (2004). The dimensions are split into m slices, so that a score is the sum
of m partial scores, and each slice defines a list of all items ranked by partial score.

1. Gather and score the top entries of the local lists. The k-th best score is a safe cutoff.
2. Send the cutoff with its query. An item that reaches it has a partial score of at least
   cutoff / m, so collect only those entries, then prune most of them by their upper bounds.
3. Compute exact scores for the remaining candidates.

Queries and items are cogrouped in tiles of bounded size, so neither has to fit on one machine.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattide.operators.ranking import first_per_key, top_n_per_key
from chattide.workspace import materialize, materialize_with_metric

_PAIR_KEYS = ["query_id", "vec_id"]
# Scoring k times this many top entries per list gives an initial cutoff close to the final one.
_HEAD_ENTRIES_PER_RANK = 8
_QUERIES_PER_CHUNK = 64
_NO_CUTOFF = -(2**62)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, with floor(`scale` * x) for each component x of `embedding`.

    Embeddings that are null or contain a null or non-finite value are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    slices: int = 2,
    tile_size: int = 2**15,
) -> DataFrame:
    """Return up to `k` top-scoring items per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`, and scores must fit in 62 bits. A query
    never matches the item with its own id, and ties go to the smaller id. Shorter vectors are
    zero-padded. Rows with a null id or vector are dropped, and duplicate ids keep their smallest
    vector.
    """
    query_vectors = _deduplicate_vectors(queries).selectExpr(
        "vec_id AS query_id", "vector AS query"
    )
    query_vectors, query_count = materialize_with_metric(query_vectors, F.count("*"))
    # Among identical vectors, only the first k other than the query's own can reach the top k.
    eligible_items = top_n_per_key(
        _deduplicate_vectors(corpus), ["vector"], ["vec_id"], k + 1
    ).drop("place")
    items = materialize(eligible_items)
    item_count, dimensions = items.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("vector")))
    ).first()
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    block_counts = query_count // tile_size + 1, max(
        item_count // tile_size + 1, parallelism
    )
    score_lists = _PartialScoreLists(items, dimensions, slices, *block_counts)

    def score_pairs(pairs: DataFrame) -> DataFrame:
        products = F.zip_with("query", "vector", lambda a, b: F.zeroifnull(a * b))
        score = F.aggregate(products, F.lit(0).cast("long"), lambda acc, x: acc + x)
        joined = (
            pairs.select(*_PAIR_KEYS)
            .distinct()
            .join(items, "vec_id")
            .join(query_vectors, "query_id")
        )
        return joined.select(*_PAIR_KEYS, score.alias("score"))

    local_heads = score_lists.entries(query_vectors, partial(_select_list_heads, k))
    global_heads = top_n_per_key(
        local_heads, ["query_id", "slice"], _ranking_order(), _HEAD_ENTRIES_PER_RANK * k
    )
    initial_cutoffs = _get_kth_best(score_pairs(global_heads), k).toDF(
        "query_id", "last_id", "cutoff"
    )
    queries_with_cutoffs = materialize(
        query_vectors.join(initial_cutoffs, "query_id", "left").fillna(
            {"cutoff": _NO_CUTOFF, "last_id": 0}
        )
    )

    entries = score_lists.entries(
        queries_with_cutoffs, partial(_select_by_cutoff, slices)
    )
    partial_sums = materialize(
        entries.groupBy(*_PAIR_KEYS).agg(
            F.sum("score").alias("score"), (slices - F.count("*")).alias("unseen")
        )
    )
    refined_cutoffs = _get_kth_best(partial_sums.filter("unseen = 0"), k).selectExpr(
        "query_id", "score AS kth"
    )
    threshold = F.expr(f"(cutoff - pmod(cutoff, {slices})) DIV {slices}")
    candidates = (
        partial_sums.join(queries_with_cutoffs.select("query_id", "cutoff"), "query_id")
        .join(refined_cutoffs, "query_id", "left")
        .filter(
            F.col("score") + F.col("unseen") * threshold >= F.greatest("cutoff", "kth")
        )
    )

    top_k = top_n_per_key(score_pairs(candidates), ["query_id"], _ranking_order(), k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    return first_per_key(vectors.dropna(), ["vec_id"], ["vector"])


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc("vec_id")]


def _get_kth_best(scored_pairs: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_key(scored_pairs, ["query_id"], _ranking_order(), k)
    return top_k.filter(F.col("place") == k).select(*_PAIR_KEYS, "score")


@dataclass(frozen=True)
class _PartialScoreLists:
    """Per-slice lists of partial scores, computed tile by tile and never materialized."""

    items: DataFrame
    dimensions: int
    slices: int
    query_blocks: int
    item_blocks: int

    def entries(self, queries: DataFrame, selector: Callable) -> DataFrame:
        """Return `query_id`, `vec_id`, `slice` and partial `score` for entries `selector` picks."""

        def hash_to_block(key: str, num_blocks: int) -> Column:
            return F.pmod(F.hash(key), F.lit(num_blocks))

        def explode_blocks(num_blocks: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

        tiled_queries = queries.withColumn(
            "query_block", hash_to_block("query_id", self.query_blocks)
        )
        tiled_queries = tiled_queries.withColumn(
            "item_block", explode_blocks(self.item_blocks)
        )
        tiled_items = self.items.withColumn(
            "item_block", hash_to_block("vec_id", self.item_blocks)
        )
        tiled_items = tiled_items.withColumn(
            "query_block", explode_blocks(self.query_blocks)
        )
        tile_keys = ["query_block", "item_block"]
        dim_slices = np.array_split(np.arange(self.dimensions), self.slices)

        def score_tile(asking: pa.Table, items: pa.Table) -> pa.Table:
            chunks = [
                np.empty((4, 0), np.int64),
                *_tile_entries(asking, items, dim_slices, selector),
            ]
            return pa.table(
                list(np.concatenate(chunks, axis=1)), [*_PAIR_KEYS, "slice", "score"]
            )

        schema = "query_id bigint, vec_id bigint, slice bigint, score bigint"
        return (
            tiled_queries.groupBy(tile_keys)
            .cogroup(tiled_items.groupBy(tile_keys))
            .applyInArrow(score_tile, schema)
        )


def _tile_entries(
    asking: pa.Table, items: pa.Table, dim_slices: list[np.ndarray], selector: Callable
) -> Iterator[np.ndarray]:
    dimensions = sum(map(len, dim_slices))
    items = items.sort_by("vec_id")
    ids, vectors = items["vec_id"].to_numpy(), _to_matrix(items["vector"], dimensions)
    queries = _to_matrix(asking["query"], dimensions)
    # Floating point is much faster, and exact as long as no sum can reach 2 ** 53.
    if (
        dimensions * math.prod(int(abs(m).max(initial=0)) for m in (queries, vectors))
        < 2**53
    ):
        queries, vectors = queries.astype(float), vectors.astype(float)
    for slice_index, dim_slice in enumerate(dim_slices if len(ids) else []):
        item_matrix = vectors[:, dim_slice].T
        for start in range(0, len(queries), _QUERIES_PER_CHUNK):
            chunk = asking.slice(start, _QUERIES_PER_CHUNK)
            query_ids = chunk["query_id"].to_numpy()
            scores = (
                queries[start : start + len(chunk), dim_slice] @ item_matrix
            ).astype(np.int64)
            rows, columns = selector(chunk, ids, scores)
            entries = [
                query_ids[rows],
                ids[columns],
                np.full(len(rows), slice_index),
                scores[rows, columns],
            ]
            yield np.stack(entries)[:, entries[0] != entries[1]]


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().fill_null(
        0
    )
    return matrix[:, :dimensions]


def _select_list_heads(
    k: int, _: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> tuple:
    """Select the top k entries of each list, plus one in case they include a self-match."""
    depth = min(k + 1, len(ids))
    sort_keys = np.arange(len(ids)) / len(ids) - scores
    top_indices = np.argpartition(sort_keys, depth - 1, axis=1)[:, :depth]
    return np.repeat(np.arange(len(scores)), depth), top_indices.ravel()


def _select_by_cutoff(
    slices: int, asking: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> tuple:
    """Select entries above the per-slice threshold, and those equal to it that win the tie-break."""
    threshold, remainder = np.divmod(asking["cutoff"].to_numpy(), slices)
    rows, columns = np.nonzero(scores >= threshold[:, None])
    wins_tie = (remainder[rows] == 0) & (
        ids[columns] <= asking["last_id"].to_numpy()[rows]
    )
    is_candidate = (scores[rows, columns] > threshold[rows]) | wins_tie
    return rows[is_candidate], columns[is_candidate]
