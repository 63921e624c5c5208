"""NumPy routines for `repeats`: minimizer-based text segmentation and suffix sorting."""

from collections.abc import Callable

import numpy as np

from chattide.llm.batches import run_starts

# Number of positions hashed at a time. Fits in the CPU cache and bounds the segment length.
_CHUNK_SIZE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST_GRAM_BYTES = 8


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> np.ndarray:
    """Return the anchor, start, stop and recurrence flag of each run of windows sharing an anchor.

    A window is `length` bytes of one text. Its anchor (minimizer) is the minimum hash of its
    q-grams of `gram` bytes. Every window belongs to exactly one segment, and identical windows have
    the same anchor. Two identical windows can share a segment only if its anchor recurs, meaning
    that another occurrence of it enters a later window.
    """
    sizes = np.diff(offsets)
    window_counts = np.maximum(sizes - length + 1, 0)
    run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
    segments = [np.empty((4, 0), np.int64)]
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = _rolling_reduce(
            data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1].astype(
                np.uint64
            ),
            gram,
            _combine_hashes,
        )
        hashes = (hashes * _HASH_MULTIPLIER).view(np.int64) | 1
        anchors = _rolling_reduce(hashes, length - gram + 1, np.minimum)
        anchors = anchors * is_window_start[chunk_start : chunk_start + len(anchors)]
        starts = run_starts(anchors)
        stops = np.append(starts[1:], len(anchors)) + length - 1
        is_new_occurrence = hashes[length - gram :] == anchors
        is_new_occurrence[starts] = False
        anchor_recurs = np.logical_or.reduceat(is_new_occurrence, starts)
        runs = np.stack(
            [anchors[starts], chunk_start + starts, chunk_start + stops, anchor_recurs]
        )
        segments.append(runs[:, runs[0] != 0])
    return np.concatenate(segments, axis=1)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first `depth` bytes with bucket-pointer refinement.

    This follows Schürmann and Stoye (2007). A suffix's pointer is the start index of its bucket in
    the suffix array. The initial buckets group identical q-grams. A bucket is refined by sorting it
    on the pointers of the suffixes at a fixed offset. Those have been refined as well, so each pass
    doubles the sorted depth. Singleton buckets need no further refinement.

    `suffix_lengths` gives the number of bytes from each position to the end of its text. Two
    suffixes of at least `depth` bytes get the same pointer if and only if their first `depth` bytes
    match.
    """
    sorted_depth = min(_FIRST_GRAM_BYTES, depth)
    padded = np.concatenate([data, np.zeros(_FIRST_GRAM_BYTES, np.uint8)])
    grams = np.ndarray(len(data), ">u8", padded, strides=1)
    unsorted = np.flatnonzero(suffix_lengths >= sorted_depth)
    keys = grams[unsorted] >> np.uint64(8 * (_FIRST_GRAM_BYTES - sorted_depth))
    pointers = np.zeros(len(data), np.int64)
    while True:
        order = np.argsort(keys)
        unsorted = _split_buckets(pointers, unsorted[order], keys[order])
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        unsorted = unsorted[suffix_lengths[unsorted] >= sorted_depth]
        if not offset or not len(unsorted):
            return pointers
        keys = pointers[unsorted] * len(data) + pointers[unsorted + offset]


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets in place by runs of equal keys; return suffixes in non-singleton buckets."""
    old_pointers = pointers[suffixes]
    old_starts = run_starts(old_pointers)
    new_starts = run_starts(keys)
    old_sizes = np.diff(old_starts, append=len(keys))
    new_sizes = np.diff(new_starts, append=len(keys))
    pointers[suffixes] = (
        old_pointers
        + np.repeat(new_starts, new_sizes)
        - np.repeat(old_starts, old_sizes)
    )
    return suffixes[np.repeat(new_sizes > 1, new_sizes)]


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, length: int
) -> np.ndarray:
    """Return the starts of repeated `length`-byte windows, counting each text `copies` times."""
    sizes = np.diff(offsets)
    suffix_lengths = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    starts = np.flatnonzero(suffix_lengths >= length)
    buckets = bucket_pointers(data, suffix_lengths, length)[starts]
    occurrences = np.bincount(buckets, np.repeat(copies, sizes)[starts])
    return starts[occurrences[buckets] > 1]
