"""Build Burrows-Wheeler transforms of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014) and also computes longest common prefix (LCP) lengths, as in Egidi and
Manzini (2017). Those algorithms refine the interleave by one symbol per pass. This implementation uses prefix
doubling, so a depth of 400 symbols takes nine passes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fairnight.llm.arrays import change_mask, lengths_to_offsets

# Ends each string and sorts before all bytes, which are stored as value + 1. Terminators never compare equal.
TERMINATOR = 0


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start offset of each suffix of the terminated strings, in sorted suffix order."""

    symbols: np.ndarray
    starts: np.ndarray


class MergedTransform(NamedTuple):
    """Row indices into the concatenated transforms, in merged order, and the LCP length between each row and
    the previous one."""

    rows: np.ndarray
    common_prefix: np.ndarray


class _Level(NamedTuple):
    """The state of one prefix-doubling pass.

    Rows share a ``block`` if their first ``depth`` symbols match. ``ahead`` maps each row to the row of the suffix
    that starts ``depth`` symbols later.
    """

    depth: int
    block: np.ndarray
    ahead: np.ndarray


def build_bwt(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Build the BWT of a shard of under two million symbols, sorting suffixes by generalized prefix doubling."""
    ends = lengths_to_offsets([len(string) + 1 for string in strings])[1:] - 1
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(
        np.uint16
    ) + np.uint16(1)
    text[ends] = TERMINATOR
    size = len(text)
    ranks = text.astype(np.uint64) + np.uint64(len(ends))
    ranks[ends] = np.arange(len(ends))

    # Each 64-bit sort key packs the position and the ranks of as many consecutive substrings as will fit.
    bits = (size + 256).bit_length()
    ranks_per_key = 64 // bits - 1
    if ranks_per_key < 2:
        raise ValueError(f"A shard of {size} symbols is too large")
    positions = np.arange(size, dtype=np.uint64)
    depth = 1
    while True:
        keys = positions.copy()
        for slot in range(ranks_per_key):
            shifted_ranks = ranks[slot * depth :]
            keys[: len(shifted_ranks)] |= shifted_ranks << np.uint64(
                bits * (ranks_per_key - slot)
            )
        keys.sort()
        starts = (keys & np.uint64((1 << bits) - 1)).view(np.int64)
        is_new_prefix = change_mask(keys >> np.uint64(bits))
        if is_new_prefix.all():
            return BurrowsWheelerTransform(text[starts - 1], starts)
        ranks[starts] = np.cumsum(is_new_prefix).view(np.uint64)
        depth *= ranks_per_key


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedTransform:
    """Interleave several transforms so their suffixes are sorted by the first ``depth`` symbols.

    Reads only the transforms, not the original strings, and preserves row order within each transform. Each pass
    processes only the blocks of rows that are still tied, merging the sorted runs from each transform within them.
    LCP lengths are exact up to ``depth``.
    """
    first_symbols, successors = _first_symbols_and_successors(transforms)
    rows = np.argsort(first_symbols, kind="stable")
    is_block_start = change_mask(first_symbols[rows]) | (
        first_symbols[rows] == TERMINATOR
    )
    lcp = np.where(is_block_start, 0, depth)

    levels: list[_Level] = []
    positions = np.arange(len(rows))
    block_ids = np.empty(len(rows), np.int32)
    while len(positions) and 1 << len(levels) < depth:
        block_ids = block_ids.copy()
        block_ids[rows[positions]] = np.maximum.accumulate(positions * is_block_start)
        levels.append(_Level(1 << len(levels), block_ids, successors))
        positions = positions[~(is_block_start & np.append(is_block_start[1:], True))]

        tied_rows = rows[positions]
        keys = (
            block_ids[tied_rows].astype(np.int64) << 32
            | block_ids[successors[tied_rows]]
        )
        order = np.argsort(keys, kind="stable")
        rows[positions] = tied_rows = tied_rows[order]
        is_block_start = change_mask(keys[order])
        splits = np.flatnonzero(is_block_start & ~change_mask(keys >> 32))
        lcp[positions[splits]] = np.minimum(
            _common_prefix_lengths(tied_rows[splits - 1], tied_rows[splits], levels),
            depth,
        )
        successors = successors[successors]
    return MergedTransform(rows, lcp)


def reduce_lcp_intervals(
    merged: MergedTransform, values: np.ndarray, depth: int, reducer: np.ufunc
) -> np.ndarray:
    """For each row, aggregate ``values`` over the interval of rows that share its first ``depth`` symbols.

    Both the values and the result are in merged order.
    """
    starts = np.flatnonzero(merged.common_prefix < depth)
    return np.repeat(
        reducer.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def _first_symbols_and_successors(
    transforms: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first symbol and the row of its next suffix, using the inverse last-to-first (LF) mapping."""
    offsets = lengths_to_offsets([len(symbols) for symbols in transforms])
    successors = np.concatenate(
        [
            np.argsort(symbols, kind="stable") + offset
            for symbols, offset in zip(transforms, offsets)
        ]
    )
    first_symbols = np.concatenate(transforms)[successors]
    terminator_rows = np.flatnonzero(first_symbols == TERMINATOR)
    successors[terminator_rows] = terminator_rows
    return first_symbols, successors


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, levels: list[_Level]
) -> np.ndarray:
    """Compute LCP lengths for row pairs that match up to the last level's depth, but not up to twice that depth."""
    lengths = np.full(len(left), levels[-1].depth)
    left = levels[-1].ahead[left]
    right = levels[-1].ahead[right]
    for level in reversed(levels[:-1]):
        matches = np.flatnonzero(level.block[left] == level.block[right])
        lengths[matches] += level.depth
        left[matches], right[matches] = (
            level.ahead[left[matches]],
            level.ahead[right[matches]],
        )
    return lengths
