"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128. Each block stores its minimum and each value's delta from it,
bit-packed at the width needed for a given percentile of the deltas. Wider deltas are patched from
an exception list. An index of block offsets allows random access to any range.
"""

from typing import NamedTuple

import numpy as np

from chattide.llm.batches import lengths_to_offsets

BLOCK = 128
_PLANE_BYTES = BLOCK // 8
_WORD = "<u4"


class PackedSequence(NamedTuple):
    """The byte buffers of an encoded sequence. All integers are little-endian."""

    minima: bytes
    """Minimum value of each block, as uint32."""
    block_starts: bytes
    """Byte offset of each block in `planes`, followed by the end offset, as uint32."""
    planes: bytes
    """Bit planes of each block, least significant first. Each holds one bit of all 128 deltas."""
    exception_starts: bytes
    """Number of exceptions before each block, followed by the total, as uint32."""
    exception_places: bytes
    """Position of each exception within its block, as uint8."""
    exception_highs: bytes
    """High bits of each exception above its block's bit width, all as uint8, uint16 or uint32."""


def encode(values: np.ndarray, percentile: float = 90) -> PackedSequence:
    """Encode a non-empty array, padding the final block with the last value."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK), "edge"
    ).reshape(-1, BLOCK)
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    rank = max(int(np.ceil(BLOCK * percentile / 100)), 1) - 1
    widths = np.frexp(np.sort(deltas, axis=1)[:, rank])[1].astype(np.uint32)

    planes = np.empty((len(blocks), widths.max(), _PLANE_BYTES), np.uint8)
    byte_planes = [
        (deltas >> shift).astype(np.uint8) for shift in range(0, widths.max(), 8)
    ]
    for bit in range(widths.max()):
        plane = np.packbits(byte_planes[bit // 8] & 1 << bit % 8, bitorder="little")
        planes[:, bit] = plane.reshape(-1, _PLANE_BYTES)
    high_bits = deltas >> widths[:, None]
    exception_idx = np.flatnonzero(high_bits > 0)
    high_dtype = np.min_scalar_type(high_bits.max()).newbyteorder("<")
    return PackedSequence(
        minima.astype(_WORD).tobytes(),
        lengths_to_offsets(widths * _PLANE_BYTES).astype(_WORD).tobytes(),
        planes[np.arange(widths.max()) < widths[:, None]].tobytes(),
        np.searchsorted(exception_idx, BLOCK * np.arange(len(blocks) + 1))
        .astype(_WORD)
        .tobytes(),
        (exception_idx % BLOCK).astype(np.uint8).tobytes(),
        high_bits.ravel()[exception_idx].astype(high_dtype).tobytes(),
    )


def decode(packed: PackedSequence, start: int, stop: int) -> np.ndarray:
    """Decode the values in [`start`, `stop`), unpacking only the blocks that contain them."""
    start_block = start // BLOCK
    stop_block = -(-stop // BLOCK)
    block_starts = np.frombuffer(packed.block_starts, _WORD)[
        start_block : stop_block + 1
    ]
    widths = np.diff(block_starts) // _PLANE_BYTES
    max_width = int(widths.max(initial=0))
    packed_planes = np.frombuffer(packed.planes, np.uint8)[
        block_starts[0] : block_starts[-1]
    ]
    planes = np.zeros((len(widths), max_width, _PLANE_BYTES), np.uint8)
    planes[np.arange(max_width) < widths[:, None]] = packed_planes.reshape(
        -1, _PLANE_BYTES
    )

    byte_planes = np.zeros((4, len(widths) * BLOCK), np.uint8)
    for bit in range(max_width):
        byte_planes[bit // 8] += np.unpackbits(planes[:, bit], bitorder="little") * (
            1 << bit % 8
        )
    values = np.stack(byte_planes, axis=1).view(_WORD).reshape(-1, BLOCK)
    if packed.exception_places:
        starts = np.frombuffer(packed.exception_starts, _WORD)[
            start_block : stop_block + 1
        ]
        block_idx = np.repeat(np.arange(len(widths)), np.diff(starts))
        high_dtype = f"<u{len(packed.exception_highs) // len(packed.exception_places)}"
        high_bits = np.frombuffer(packed.exception_highs, high_dtype)[
            starts[0] : starts[-1]
        ]
        positions = np.frombuffer(packed.exception_places, np.uint8)[
            starts[0] : starts[-1]
        ]
        values[block_idx, positions] |= high_bits.astype(np.uint32) << widths[block_idx]
    values += np.frombuffer(packed.minima, _WORD)[start_block:stop_block, None]
    return values.ravel()[start - start_block * BLOCK : stop - start_block * BLOCK]
