"""Batched top-k retrieval over one index segment, using range-maximum queries on its posting lists.

The *upper bound* of a document interval is the sum of each query term's maximum weighted impact in that interval.
No document in it can score higher. The branch-and-bound search takes the intervals with the highest bounds, scores
the document with the largest of those impacts, and continues with the subintervals on either side of it. An interval
is pruned only when its bound cannot beat the current top-k hits, so the result is exact.
"""

from typing import NamedTuple, Self

import numpy as np

from fairnight.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    segment_sums,
)
from fairnight.llm.hashing import mix64

# A segment has fewer than 2 ** DOCUMENT_BITS documents.
DOCUMENT_BITS = 24
_DOCUMENT_MASK = (1 << DOCUMENT_BITS) - 1


class SparseTables:
    """Sparse tables for multiple lists, storing the maximum of every range whose length is a power of two.

    The lists are concatenated longest first, so each level covers only the lists that are long enough for it.
    """

    def __init__(self, values: np.ndarray, lengths: np.ndarray) -> None:
        levels = [values]
        while size := lengths[lengths >= 1 << len(levels)].sum():
            half_width = 1 << len(levels) - 1
            previous_level = levels[-1][: size - half_width + 1]
            levels.append(
                np.maximum(previous_level[:-half_width], previous_level[half_width:])
            )
        self._maxima = np.concatenate(levels)
        self._bases = lengths_to_offsets([len(level) for level in levels])

    def maximum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each range from two blocks that cover it. Each range must lie within one list."""
        levels = np.frexp(ends - starts)[1] - 1
        level_offsets = self._bases[levels]
        return np.maximum(
            self._maxima[level_offsets + starts],
            self._maxima[level_offsets + ends - (1 << levels)],
        )


class TopHits:
    """The current top ``limit`` hits per query, by descending score and then ascending id. Hits must score above 0."""

    def __init__(self, query_count: int, limit: int) -> None:
        self._limit = limit
        self.queries = self.scores = self.ids = np.empty(0, np.int64)
        # Once a query has ``limit`` hits, its lowest-ranked hit is the threshold that new hits must beat.
        self._last_scores = np.zeros(query_count, np.int64)
        self._last_ids = np.full(query_count, np.iinfo(np.int64).min)

    def admits(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that would enter their query's top k."""
        thresholds = self._last_scores[queries]
        return (scores > thresholds) | (scores == thresholds) & (
            ids < self._last_ids[queries]
        )

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate hits into each query's top k."""
        is_competitive = self.admits(queries, scores, ids)
        if not is_competitive.any():
            return
        hits = np.hstack(
            [
                [self.queries, self.scores, self.ids],
                np.stack([queries, scores, ids])[:, is_competitive],
            ]
        )
        hits = hits[:, np.lexsort([hits[2], -hits[1], hits[0]])]
        ranks = _positions_in_runs(hits[0])
        self.queries, self.scores, self.ids = hits[:, ranks < self._limit]
        full_queries, last_scores, last_ids = hits[:, ranks == self._limit - 1]
        self._last_scores[full_queries], self._last_ids[full_queries] = (
            last_scores,
            last_ids,
        )


class _Intervals(NamedTuple):
    """Document intervals, each with its query and the query terms that occur in it."""

    queries: np.ndarray
    # Each interval's first document, score upper bound, and pivot document to split at.
    firsts: np.ndarray
    bounds: np.ndarray
    peaks: np.ndarray
    term_counts: np.ndarray
    # One column per term in each interval, with three rows: postings start, postings end and term weight.
    terms: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        term_indices = concat_ranges(
            lengths_to_offsets(self.term_counts)[indices], self.term_counts[indices]
        )
        return _Intervals(
            *(column[indices] for column in self[:-1]),
            self.terms.take(term_indices, axis=1),
        )


class PostingLists:
    """Posting lists of ascending ``documents`` and their ``impacts``, concatenated longest first.

    Documents are numbered in the order of their ``ids``. ``scored`` counts the documents scored across all searches.
    """

    def __init__(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self._ids = ids
        self._impacts = impacts
        self._offsets = lengths_to_offsets(lengths)
        self._keys = (
            np.repeat(np.arange(len(lengths)), lengths) << DOCUMENT_BITS | documents
        )
        # Break impact ties pseudorandomly, so that a run of duplicates splits near its middle, not at one end.
        self._holders = np.argsort(mix64(np.arange(len(ids))))
        self._tables = SparseTables(
            impacts << DOCUMENT_BITS | np.argsort(self._holders)[documents], lengths
        )
        self.scored = 0

    def search(
        self,
        queries: np.ndarray,
        list_indices: np.ndarray,
        weights: np.ndarray,
        hits: TopHits,
    ) -> None:
        """Add the top documents to ``hits``. Inputs give each term's query (ascending), posting list and weight."""
        starts = find_run_starts(queries)
        terms = np.stack(
            [self._offsets[list_indices], self._offsets[list_indices + 1], weights]
        )
        frontier = self._bounded(
            queries[starts],
            np.zeros_like(starts),
            np.diff(starts, append=len(queries)),
            terms,
        )
        # Process all queries together. Each expands its best interval first, then more per round as its hits stabilize.
        max_expansions = 1.0
        while len(
            active := np.flatnonzero(
                hits.admits(
                    frontier.queries, frontier.bounds, self._ids[frontier.firsts]
                )
            )
        ):
            active = active[
                np.lexsort([-frontier.bounds[active], frontier.queries[active]])
            ]
            should_expand = (
                _positions_in_runs(frontier.queries[active]) + 1 <= max_expansions
            )
            parts = [
                frontier.take(active[~should_expand]),
                *self._split(frontier.take(active[should_expand]), hits),
            ]
            frontier = _Intervals(
                *(np.concatenate(columns, axis=-1) for columns in zip(*parts))
            )
            max_expansions *= 1.5

    def _split(
        self, intervals: _Intervals, hits: TopHits
    ) -> tuple[_Intervals, _Intervals]:
        """Score each interval's pivot document and return the left and right subintervals."""
        queries, first_docs, _, pivots, term_counts, (starts, ends, weights) = intervals
        pivot_keys = self._keys[starts] & ~_DOCUMENT_MASK | np.repeat(
            pivots, term_counts
        )
        positions = np.searchsorted(self._keys, pivot_keys)
        clamped_positions = np.minimum(positions, ends - 1)
        is_match = self._keys[clamped_positions] == pivot_keys
        hits.offer(
            queries,
            segment_sums(
                weights * self._impacts[clamped_positions] * is_match,
                lengths_to_offsets(term_counts),
            ),
            self._ids[pivots],
        )
        self.scored += len(pivots)
        left = self._bounded(
            queries, first_docs, term_counts, np.stack([starts, positions, weights])
        )
        return left, self._bounded(
            queries,
            pivots + 1,
            term_counts,
            np.stack([positions + is_match, ends, weights]),
        )

    def _bounded(
        self,
        queries: np.ndarray,
        first_docs: np.ndarray,
        term_counts: np.ndarray,
        terms: np.ndarray,
    ) -> _Intervals:
        """Compute interval upper bounds and pivots, dropping terms without postings and intervals without terms."""
        has_postings = terms[0] < terms[1]
        starts, ends, weights = terms = terms.compress(has_postings, axis=1)
        term_counts = segment_sums(has_postings, lengths_to_offsets(term_counts))
        queries = queries[term_counts > 0]
        first_docs = first_docs[term_counts > 0]
        term_counts = term_counts[term_counts > 0]

        maxima = self._tables.maximum(starts, ends)
        offsets = lengths_to_offsets(term_counts)
        term_bounds = weights * (maxima >> DOCUMENT_BITS)
        is_max = term_bounds == np.repeat(
            np.maximum.reduceat(term_bounds, offsets[:-1]), term_counts
        )
        tiebreak_ranks = np.maximum.reduceat(
            (maxima & _DOCUMENT_MASK) * is_max, offsets[:-1]
        )
        return _Intervals(
            queries,
            first_docs,
            segment_sums(term_bounds, offsets),
            self._holders[tiebreak_ranks],
            term_counts,
            terms,
        )


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * change_mask(values))
