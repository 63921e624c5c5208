"""Distributed exchange clustering (Kneser and Ney, 1993) of words into Brown classes.

Each frequent word has an integer slot. Slot bigrams are counted once and sharded by slot. In each
step, a subset of the shards moves each of its slots to the class that most increases the likelihood
of a class bigram model, as in Uszkoreit and Brants (2008). The driver collects only the class
transition counts and at most one move per slot, and broadcasts one byte per slot.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattide.llm.batches import (
    Columns,
    arrow_schema,
    lengths_to_offsets,
    run_starts,
    shuffle_partitions,
)
from chattide.workspace import materialize, release

# Slot 0 and class 0 are reserved for the end-of-text marker, which also precedes the first word.
BOUNDARY_SLOT = 0
# The slot and class for words that are unknown or too rare to have meaningful neighbour counts.
RARE_SLOT = 1
# Two slots and a side bit pack into a signed 64-bit key.
SLOT_BITS = 31
# Counts are shuffled as compressed runs of sorted keys: a row per pair would be ten times as large.
RUNS_SCHEMA = "shard bigint, keys binary, counts binary"
# Slots updated in the same round see stale counts, so each round updates only one in this many.
_ROUNDS_PER_SWEEP = 3
_SLOTS_PER_CHUNK = 2048


def count_pairs(slots: np.ndarray, num_shards: int) -> Columns:
    """Return slot bigram counts as `RUNS_SCHEMA` columns. Each text must end in `BOUNDARY_SLOT`."""
    keys, counts = np.unique(np.roll(slots, 1) << SLOT_BITS | slots, return_counts=True)
    return _encode_runs(keys, counts, (keys + 7919 * (keys >> SLOT_BITS)) % num_shards)


def cluster_slots(
    pair_counts: DataFrame, slot_counts: np.ndarray, num_classes: int, num_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster slots by `pair_counts`, and return each slot's class and the class transition counts.

    `slot_counts` holds the frequency of each slot after `RARE_SLOT`.
    """
    adjacency = materialize(
        _build_adjacency_lists(pair_counts, shuffle_partitions(pair_counts))
    )
    sc = pair_counts.sparkSession.sparkContext
    assignments = _initialize_classes(slot_counts, num_classes)
    for step in range(num_sweeps * _ROUNDS_PER_SWEEP + 1):
        assignments_broadcast = sc.broadcast(assignments)
        transitions = _count_transitions(adjacency, assignments_broadcast, num_classes)
        if step < num_sweeps * _ROUNDS_PER_SWEEP:
            active_shards = adjacency.filter(
                F.col("shard") % _ROUNDS_PER_SWEEP == step % _ROUNDS_PER_SWEEP
            )
            moves = _limit_moves_per_class(
                _find_moves(active_shards, assignments_broadcast, transitions),
                transitions.sum(axis=1),
            )
            assignments[moves["slot"].to_numpy()] = moves["best"].to_numpy()
        assignments_broadcast.destroy()
    release(adjacency)
    return assignments, transitions


def _build_adjacency_lists(pair_counts: DataFrame, num_shards: int) -> DataFrame:
    """Build one run per shard and round, keyed by slot, side (1 for left) and neighbour.

    Pairs are pre-aggregated by a hash of both slots to limit skew: even the most frequent word
    then contributes at most two entries per neighbouring slot to its shard.
    """
    output_schema = arrow_schema(RUNS_SCHEMA)

    def emit_both_directions(runs: pa.Table) -> pa.Table:
        keys, counts = _sum_runs(runs)
        left, right = np.divmod(keys, 1 << SLOT_BITS)
        keys = np.concatenate(
            [2 * left << SLOT_BITS | right, 2 * right + 1 << SLOT_BITS | left]
        )
        slots = np.concatenate([left, right])
        return pa.table(
            _encode_runs(
                keys, np.tile(counts, 2), slots // _ROUNDS_PER_SWEEP % num_shards
            ),
            output_schema,
        )

    def merge_runs(runs: pa.Table) -> pa.Table:
        keys, counts = _sum_runs(runs)
        return pa.table(
            _encode_runs(
                keys, counts, (keys >> SLOT_BITS + 1) % (_ROUNDS_PER_SWEEP * num_shards)
            ),
            output_schema,
        )

    partial_runs = pair_counts.groupBy("shard").applyInArrow(
        emit_both_directions, RUNS_SCHEMA
    )
    return partial_runs.groupBy("shard").applyInArrow(merge_runs, RUNS_SCHEMA)


def _iter_shard_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the slots, sides, neighbours and counts of each shard."""
    for batch in batches:
        for keys, counts in _decode_runs(batch):
            yield keys >> SLOT_BITS + 1, keys >> SLOT_BITS & 1, keys & (
                1 << SLOT_BITS
            ) - 1, counts


def _initialize_classes(slot_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Assign the non-reserved slots to classes round-robin, most frequent first."""
    sorted_slots = RARE_SLOT + 1 + np.argsort(-slot_counts, kind="stable")
    assignments = np.full(RARE_SLOT + 1 + len(slot_counts), RARE_SLOT, np.uint8)
    assignments[sorted_slots] = np.resize(
        np.arange(RARE_SLOT + 1, num_classes), len(sorted_slots)
    )
    assignments[BOUNDARY_SLOT] = BOUNDARY_SLOT
    return assignments


def _count_transitions(
    adjacency: DataFrame, assignments_broadcast: Broadcast, num_classes: int
) -> np.ndarray:
    def count_partition_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        assignments = assignments_broadcast.value
        totals = np.zeros(2 * num_classes**2)
        for slots, sides, neighbours, counts in _iter_shard_entries(batches):
            cells = (
                sides * num_classes + assignments[slots]
            ) * num_classes + assignments[neighbours]
            totals += np.bincount(cells, counts, len(totals))
        nonzero_cells = np.flatnonzero(totals[: num_classes**2])
        yield pa.record_batch({"cell": nonzero_cells, "count": totals[nonzero_cells]})

    partial_counts = adjacency.mapInArrow(
        count_partition_transitions, "cell bigint, count double"
    )
    transitions = np.zeros(num_classes**2)
    for cell, total in partial_counts.groupBy("cell").sum("count").collect():
        transitions[cell] = total
    return transitions.reshape(num_classes, num_classes)


def _find_moves(
    adjacency: DataFrame, assignments_broadcast: Broadcast, transitions: np.ndarray
) -> pa.Table:
    """Return each `slot` whose move has a positive `gain`, with its `best` class and count `n`."""
    num_classes = len(transitions)

    def find_partition_moves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        assignments = assignments_broadcast.value
        for entries in _iter_shard_entries(batches):
            is_movable = assignments[entries[0]] > RARE_SLOT
            slots, sides, neighbours, counts = (
                column[is_movable] for column in entries
            )
            slot_offsets = np.append(run_starts(slots), len(slots))
            columns = sides * num_classes + assignments[neighbours]
            for start in range(0, len(slot_offsets) - 1, _SLOTS_PER_CHUNK):
                chunk_offsets = slot_offsets[start : start + _SLOTS_PER_CHUNK + 1]
                chunk_slots = slots[chunk_offsets[:-1]]
                chunk_slice = slice(chunk_offsets[0], chunk_offsets[-1])
                rows = np.repeat(np.arange(len(chunk_slots)), np.diff(chunk_offsets))
                cells = rows * 2 * num_classes + columns[chunk_slice]
                context_counts = np.bincount(
                    cells, counts[chunk_slice], len(chunk_slots) * 2 * num_classes
                )
                context_counts = context_counts.reshape(len(chunk_slots), -1)
                best_classes, gains = find_best_classes(
                    context_counts, assignments[chunk_slots], transitions
                )
                moves = {
                    "slot": chunk_slots,
                    "best": best_classes,
                    "gain": gains,
                    "n": context_counts.sum(axis=1) / 2,
                }
                yield pa.record_batch(moves).filter(gains > 0)

    return adjacency.mapInArrow(
        find_partition_moves, "slot bigint, best bigint, gain double, n double"
    ).toArrow()


def _limit_moves_per_class(moves: pa.Table, class_sizes: np.ndarray) -> pa.Table:
    """Keep the highest-gain moves into each class until it has grown by 50%.

    Each move is evaluated independently of the others. Without a limit, all words would move at
    once into a nearly empty class that is the best choice for each of them in isolation.
    """
    moves = moves.sort_by(
        [("best", "ascending"), ("gain", "descending"), ("slot", "ascending")]
    )
    targets = moves["best"].to_numpy()
    prefix_sums = lengths_to_offsets(moves["n"].to_numpy())[:-1]
    return moves.filter(
        prefix_sums - prefix_sums[np.searchsorted(targets, targets)]
        <= class_sizes[targets] / 2
    )


def find_best_classes(
    context_counts: np.ndarray, current_classes: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's best class and the log-likelihood gain over its current class.

    Each row of `context_counts` counts the classes of a word's right neighbours, then its left
    ones. Up to a constant, the log likelihood is the sum of n log n over all class pairs, minus
    twice that sum over all classes. Moving a word into a class adds its context counts to that
    class's row and column of `transitions`, which are evaluated independently.
    """
    num_classes = len(transitions)
    word_stats = np.column_stack(
        [context_counts, context_counts[:, :num_classes].sum(axis=1)]
    )
    class_stats = np.column_stack([transitions, transitions.T, transitions.sum(axis=1)])
    gains = np.zeros((len(word_stats), num_classes))
    baseline = np.zeros(len(word_stats))
    for column, weight in enumerate([1] * 2 * num_classes + [-2]):
        words = np.flatnonzero(word_stats[:, column])
        deltas = word_stats[words, column]
        counts = class_stats[:, column]
        unique_deltas, inverse = np.unique(deltas, return_inverse=True)
        gains[words] += (
            weight * (_n_log_n(counts + unique_deltas[:, None]) - _n_log_n(counts))
        )[inverse]
        current_counts = counts[current_classes[words]]
        baseline[words] += weight * (
            _n_log_n(current_counts) - _n_log_n(current_counts - deltas)
        )
    gains[np.arange(len(word_stats)), current_classes] = baseline
    gains[:, [BOUNDARY_SLOT, RARE_SLOT]] = -np.inf
    return gains.argmax(axis=1), gains.max(axis=1) - baseline


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _encode_runs(
    keys: np.ndarray, counts: np.ndarray, shard_ids: np.ndarray
) -> Columns:
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    runs = np.split(order, run_starts(shard_ids[order])[1:])
    return {
        "shard": [shard_ids[run[0]] for run in runs],
        "keys": [_compress(np.diff(keys[run], prepend=0)) for run in runs],
        "counts": [_compress(counts[run]) for run in runs],
    }


def _decode_runs(
    runs: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for keys, counts in zip(runs["keys"], runs["counts"]):
        yield np.cumsum(_decompress(keys.as_py())), _decompress(counts.as_py())


def _sum_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*_decode_runs(runs)))
    order = np.argsort(keys)
    starts = run_starts(keys := keys[order])
    return keys[starts], np.add.reduceat(counts[order], starts)


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, low bytes first, to group the mostly equal high bytes."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return np.stack(byte_planes, axis=1).view("<i8").ravel()
