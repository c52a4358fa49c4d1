"""Row bitsets packed along the last axis of an array, so that one bitwise operation routes 64 rows through a tree."""

from __future__ import annotations

import numpy as np

ALL_ROWS_MASK = ~np.uint64(0)


def to_bitsets(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean row mask into uint64 bitsets along the last axis."""
    packed = np.packbits(mask, axis=-1, bitorder="little")
    bitsets = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8)), np.uint64)
    bitsets.view(np.uint8)[..., : packed.shape[-1]] = packed
    return bitsets


def get_row_set_indices(bitsets: np.ndarray, num_rows: int) -> np.ndarray:
    """Return, for each row, the first-axis index of the bitset that contains it.

    The bitsets must be disjoint and are overwritten in place.
    """
    indices = np.zeros(
        (*bitsets.shape[1:-1], num_rows), np.min_scalar_type(len(bitsets) - 1)
    )
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        bitsets, upper = bitsets[: 1 << bit], bitsets[1 << bit :]
        bitsets[: len(upper)] |= upper
        indices += indices
        indices += np.unpackbits(
            np.bitwise_or.reduce(upper).view(np.uint8),
            axis=-1,
            count=num_rows,
            bitorder="little",
        )
    return indices
