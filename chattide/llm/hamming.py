"""Link 64-bit fingerprints by Hamming distance using the general pigeonhole principle.

Following Qin et al. (2018), the bits are split into m partitions. If the per-partition thresholds
(each at least -1) sum to `max_distance` - m + 1, any two matching fingerprints are within the
threshold in at least one partition. Each fingerprint uses the thresholds that minimize its
estimated number of candidates.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattide.operators.joins import lookup
from chattide.workspace import materialize

BITS = 64
_BUCKET_KEYS = ["part", "key"]
_CELL_BITS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A threshold above the even split is considered only if it needs at most this many probes.
_PROBE_BUDGET = 1024
_ROWS_PER_CHUNK = 1024


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int = 128,
    partitions: int | None = None,
) -> DataFrame:
    """Return edges (`source`, `target`) connecting distinct `fingerprint`s within `max_distance`.

    Hot buckets, with more than `max_bucket_size` fingerprints, skip pairwise comparison and are
    linked exactly in time linear in their size. Neither that limit nor the number of `partitions`
    affects the connected components.
    """
    count, correlations = _bit_correlations(fingerprints)
    # Partitions of about log2(count) bits keep random collisions rare.
    default_partitions = min(
        max_distance + 1, max(BITS // max(count.bit_length(), 1), 2)
    )
    bit_groups = group_correlated_bits(correlations, partitions or default_partitions)
    keys = [
        F.col("fingerprint").bitwiseAND(int(_build_bit_mask(group)))
        for group in bit_groups
    ]
    index = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*keys)).alias(*_BUCKET_KEYS)
    )
    probes = materialize(
        _generate_probes(fingerprints, bit_groups, max_distance, count)
    )
    hot_buckets = materialize(
        index.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(F.col("count") > max_bucket_size)
        .select(*_BUCKET_KEYS)
    )
    if hot_buckets.isEmpty():
        return _find_verified_links(probes, index, max_distance)
    non_skewed = (
        lookup(df, hot_buckets, _BUCKET_KEYS, "left_anti") for df in (probes, index)
    )
    skewed = lookup(index.unionByName(probes), hot_buckets, _BUCKET_KEYS, "left_semi")
    midpoint_links = _link_via_midpoints(
        skewed.select("fingerprint").distinct(), max_distance
    )
    return _find_verified_links(*non_skewed, max_distance).unionByName(midpoint_links)


def _find_verified_links(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    candidates = probes.withColumnRenamed("fingerprint", "source").join(
        index.withColumnRenamed("fingerprint", "target"), _BUCKET_KEYS
    )
    match_condition = (
        f"target < source AND bit_count(source ^ target) <= {max_distance}"
    )
    return candidates.filter(match_condition).select("source", "target")


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link the fingerprints of hot buckets without enumerating all pairs.

    Each fingerprint is expanded to its Hamming ball of half the distance, so any matching pair
    shares a midpoint. Both also match the fingerprint nearest to that midpoint, so linking to that
    one is enough. The number of rows per midpoint is bounded by the size of the ball.
    """
    flip_masks = np.concatenate(
        _build_flip_masks(range(BITS), math.ceil(max_distance / 2))
    ).tolist()
    expanded = fingerprints.withColumn(
        "flip", F.explode(F.lit(flip_masks).cast("array<bigint>"))
    )
    distance = F.bit_count("flip")
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    return (
        expanded.withColumn(
            "host",
            F.min(F.struct(distance.alias("steps"), "fingerprint")).over(
                midpoint_window
            ),
        )
        .filter(F.col("host.steps") + distance <= max_distance)
        .selectExpr("fingerprint AS source", "host.fingerprint AS target")
        .filter("source != target")
    )


def _sum_batch_counts(fingerprints: DataFrame, count_fn, num_cells: int) -> np.ndarray:
    """Sum the `num_cells` counts that `count_fn` returns for each batch of fingerprints."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(num_cells),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "n": totals[totals != 0]}
        )

    partial_counts = fingerprints.mapInArrow(count_partition, "cell bigint, n double")
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        cell_counts["cell"].to_numpy(), cell_counts["n"].to_numpy(), num_cells
    )


def _bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the absolute correlation between each pair of bits."""

    def sum_bit_products(values: np.ndarray) -> np.ndarray:
        bits = np.column_stack(
            [values[:, None] >> np.arange(BITS) & 1, np.ones(len(values))]
        )
        return (bits.T @ bits).ravel()

    sums = _sum_batch_counts(fingerprints, sum_bit_products, (BITS + 1) ** 2).reshape(
        BITS + 1, -1
    )
    moments = sums / max(sums[BITS, BITS], 1)
    covariance = (moments - np.outer(moments[BITS], moments[BITS]))[:BITS, :BITS]
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return int(sums[BITS, BITS]), np.abs(covariance) / np.outer(stddev, stddev)


def group_correlated_bits(correlations: np.ndarray, partitions: int) -> list[list[int]]:
    """Greedily group the most correlated bits into evenly sized partitions.

    This concentrates the skew in a few partitions, which can then be skipped when probing.
    """
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, partitions)):
        group = []
        while len(group) < size:
            affinity = correlations[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(affinity.argmax())))
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray], max_distance: int) -> np.ndarray:
    """Return the per-partition thresholds that minimize each fingerprint's total cost.

    `costs[part][row, t]` is the cost of threshold t. Threshold -1 skips a partition at no cost.
    """
    num_rows, budget = len(costs[0]), max_distance + 1
    min_cost = np.where(np.arange(budget + 1) == 0, np.zeros((num_rows, 1)), np.inf)
    choices = []
    for cost in costs:
        options = np.full((cost.shape[1] + 1, *min_cost.shape), np.inf)
        options[0] = min_cost
        for allocated in range(1, len(options)):
            options[allocated, :, allocated:] = (
                min_cost[:, :-allocated] + cost[:, allocated - 1, None]
            )
        choices.append(options.argmin(axis=0))
        min_cost = options.min(axis=0)
    remaining = np.full(num_rows, budget)
    thresholds = []
    for choice in reversed(choices):
        allocated = choice[np.arange(num_rows), remaining]
        thresholds.append(allocated - 1)
        remaining -= allocated
    return np.column_stack(thresholds[::-1])


def _generate_probes(
    fingerprints: DataFrame,
    bit_groups: list[list[int]],
    max_distance: int,
    num_fingerprints: int,
) -> DataFrame:
    """Return the buckets to probe for each `fingerprint`."""
    masks = [_build_bit_mask(group) for group in bit_groups]
    flip_masks = [
        _build_flip_masks(
            group, _max_probe_radius(len(group), len(bit_groups), max_distance)
        )
        for group in bit_groups
    ]

    def build_histogram(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.bincount(_hash_to_cell(values & m), None, 2**_CELL_BITS) for m in masks]
        )

    cell_counts = _sum_batch_counts(
        fingerprints, build_histogram, len(masks) << _CELL_BITS
    ).reshape(len(masks), -1)
    # Probe cost = one row + expected random collisions + the cell's count above the median.
    expected_collisions = np.array(
        [[num_fingerprints / 2 ** len(group)] for group in bit_groups]
    )
    excess = np.maximum(cell_counts - np.median(cell_counts, axis=1, keepdims=True), 0)
    probe_costs = fingerprints.sparkSession.sparkContext.broadcast(
        1 + expected_collisions + excess
    )

    def generate_chunk_probes(values: np.ndarray) -> Iterator[pa.RecordBatch]:
        probe_keys = [
            [(values & m)[:, None] ^ flips for flips in part_flips]
            for m, part_flips in zip(masks, flip_masks)
        ]
        costs = [
            np.column_stack(
                [cell_costs[_hash_to_cell(keys)].sum(axis=1) for keys in part_keys]
            ).cumsum(axis=1)
            for cell_costs, part_keys in zip(probe_costs.value, probe_keys)
        ]
        thresholds = allocate_thresholds(costs, max_distance)
        for part, part_keys in enumerate(probe_keys):
            for radius, keys in enumerate(part_keys):
                selected = thresholds[:, part] >= radius
                queries = np.repeat(values[selected], keys.shape[1])
                columns = [
                    queries,
                    np.full(len(queries), part, np.int32),
                    keys[selected].ravel(),
                ]
                yield pa.record_batch(columns, ["fingerprint", *_BUCKET_KEYS])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _ROWS_PER_CHUNK):
                yield from generate_chunk_probes(
                    batch["fingerprint"].slice(offset, _ROWS_PER_CHUNK).to_numpy()
                )

    return fingerprints.mapInArrow(
        process_batches, "fingerprint bigint, part int, key bigint"
    )


def _max_probe_radius(width: int, partitions: int, max_distance: int) -> int:
    radius = max_distance // partitions
    while radius < max_distance and math.comb(width, radius + 1) <= _PROBE_BUDGET:
        radius += 1
    return radius


def _build_bit_mask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _build_flip_masks(bits: Sequence[int], radius: int) -> list[np.ndarray]:
    """Return all masks with exactly n of `bits` set, for each n from 0 to `radius`."""
    return [
        np.fromiter(map(_build_bit_mask, combinations(bits, n)), np.int64)
        for n in range(radius + 1)
    ]


def _hash_to_cell(keys: np.ndarray) -> np.ndarray:
    return (
        keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(BITS - _CELL_BITS)
    ).view(np.int64)
