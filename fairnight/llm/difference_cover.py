"""Sample anchors: sparse word positions chosen so that any two occurrences of a long passage share one.

A *difference cover* is a set of residues such that every residue is the difference of two of them. For any two
positions, there is therefore a shift smaller than the period that moves both to residues in the cover. As a result,
a window of ``period + anchor_words - 1`` words shares an anchor, at the same offset, with each of its duplicates,
even though only about ``1 / sqrt(period)`` of all positions are anchors.
"""

from dataclasses import dataclass
from functools import cache, reduce

import numpy as np

from fairnight.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from fairnight.llm.hashing import Hashes, chain

MAX_WINDOW_WORDS = 500


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Build a small cover by greedily adding the residue with the most new differences. Optimal for periods 7 and 13."""
    cover, uncovered = [0], set(range(1, period))

    def get_new_differences(residue: int) -> set[int]:
        return uncovered & {
            sign * (residue - other) % period for other in cover for sign in (1, -1)
        }

    while uncovered:
        best_residue = max(
            range(period), key=lambda residue: len(get_new_differences(residue))
        )
        uncovered -= get_new_differences(best_residue)
        cover.append(best_residue)
    return tuple(sorted(cover))


@dataclass(frozen=True)
class WindowConfig:
    """Window and anchor sizes for detecting repeated passages of at least ``words`` words.

    Anchor length does not affect the results. Shorter anchors are sampled more sparsely but match by chance more often.
    """

    words: int = 20
    anchor_words: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.words <= MAX_WINDOW_WORDS:
            raise ValueError(
                f"An anchor must fit into a window, and that have at most {MAX_WINDOW_WORDS} words"
            )

    @property
    def period(self) -> int:
        """The period of the cover, which is also the number of windows that contain a given anchor."""
        return self.words - self.anchor_words + 1

    def anchor_places(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word position of every anchor. Texts shorter than a window have no anchors."""
        counts = np.where(
            word_counts >= self.words, word_counts - self.anchor_words + 1, 0
        )
        positions = concat_ranges(np.zeros_like(counts), counts)
        is_anchor = np.isin(np.arange(self.period), difference_cover(self.period))[
            positions % self.period
        ]
        return (
            np.repeat(np.arange(len(counts)), counts)[is_anchor],
            positions[is_anchor],
        )


class Anchors:
    """A batch of anchors, identified by text index and word position, and the windows that contain them."""

    def __init__(
        self,
        words: Hashes,
        texts: np.ndarray,
        positions: np.ndarray,
        windows: WindowConfig,
    ) -> None:
        self._windows = windows
        self._word_counts = np.diff(words.offsets)
        # Zero-pad between texts so that extending an anchor never reads from an adjacent text.
        self._bases = words.offsets + windows.period * np.arange(
            1, len(words.offsets) + 1
        )
        self._words = np.zeros(self._bases[-1], np.uint64)
        self._words[concat_ranges(self._bases[:-1], self._word_counts)] = words.values
        self._places = self._bases[texts] + positions

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each anchor and of its context (all words that share a window with it)."""
        anchor_hash = self._hash(self._places, range(self._windows.anchor_words))
        left_hash = self._hash(self._places, range(1 - self._windows.period, 0))
        right_hash = self._hash(
            self._places, range(self._windows.anchor_words, self._windows.words)
        )
        return anchor_hash, chain(chain(left_hash, anchor_hash), right_hash)

    def extended(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Expand each anchor into all windows that contain it.

        Returns the text index, start position and two hashes of each window, deduplicated across anchors.
        """
        has_anchor = np.zeros(len(self._words), bool)
        for shift in range(self._windows.period):
            has_anchor[self._places - shift] = True
        window_counts = np.maximum(self._word_counts - self._windows.words + 1, 0)
        starts = concat_ranges(self._bases[:-1], window_counts)
        text_indices, starts = (
            parent_indices(lengths_to_offsets(window_counts))[has_anchor[starts]],
            starts[has_anchor[starts]],
        )
        even_hash, odd_hash = (
            self._hash(starts, range(parity, self._windows.words, 2))
            for parity in (0, 1)
        )
        return (
            text_indices,
            starts - self._bases[text_indices],
            chain(even_hash, odd_hash),
            chain(odd_hash, ~even_hash),
        )

    def _hash(self, positions: np.ndarray, offsets: range) -> np.ndarray:
        return reduce(
            chain,
            (self._words[positions + offset] for offset in offsets),
            np.ones(len(positions), np.uint64),
        )
