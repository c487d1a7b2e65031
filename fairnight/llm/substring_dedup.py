"""Substring deduplication: remove later occurrences of long word sequences using difference-cover anchors.

Words are hashed only around anchors, and any two copies of a window share an anchor (see ``difference_cover``). An
anchor's *context* is the set of windows that contain it.

1. Group identical anchors. Unique anchors, which make up most of a corpus, need no further work. An anchor whose entire
   context occurred earlier is marked *repeated*, along with all its windows.
2. The rest are *forks*: the first occurrence of each context of an anchor with multiple contexts, e.g. at the boundaries
   of a duplicated passage. Only forks are expanded into individual windows, and each window's first occurrence is kept.

Occurrences are never compared pairwise. Each block of text resolves what it can locally and leaves at most two
occurrences per anchor for global resolution, so even a passage shared by a third of all documents causes no skew.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif, octet_length, size

from fairnight.batches import Columns
from fairnight.execution import checkpoint, estimate_task_count
from fairnight.llm import arrays
from fairnight.llm.corpus import NO_ID, select_keyed_texts
from fairnight.llm.difference_cover import Anchors, WindowConfig
from fairnight.llm.hashing import Hashes, is_space, hash_words, find_word_spans
from fairnight.llm.records import BucketedRecords, shuffle_records
from fairnight.llm.tasks import batch_by_size, map_slices, slice_batches

# Approximate number of occurrences compared at once, per text block and per shuffle bucket.
TASK_OCCURRENCES = 500_000
_BYTES_PER_WORD = 6

# Occurrences are grouped by ``key`` and are equal if ``digest`` also matches. The next three fields define their order.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("digest", "u8"),
        ("document", "i8"),
        ("version", "i4"),
        ("position", "i4"),
        ("verdict", "i1"),
    ]
)
_POSITION_KEY = ("document", "version", "position")
_TEXT_KEY = ["document", "version"]
# Bit flags for ``verdict``. Either of the first two resolves an occurrence; the third means a later duplicate exists.
_FORK, _REPEATED, _COPIED = 1, 2, 4

OccurrenceFinder = Callable[[pa.RecordBatch], np.ndarray]


def remove_later_repeats(
    documents: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove from ``documents`` (``doc_id``, ``text``) every word in a window that duplicates an earlier window.

    Windows are ordered by document id, then by position. They may overlap and are matched against the original input.
    Words are split on ASCII whitespace and compared without normalization, using hashes of at least 96 bits per window.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word offsets, end-exclusive), and the ``text``
    without those words and their trailing whitespace. ``passages`` holds the spans of all windows that occur more than
    once, including first occurrences.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by hash.
    Duplicate rows do not count as repeats of each other, so all get the same result. Texts are never truncated, other
    columns are ignored, and empty input produces no rows.
    """
    texts = select_keyed_texts(documents).selectExpr(
        f"coalesce(doc_id, {NO_ID}) AS document", "version", "text"
    )
    n_words = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / _BYTES_PER_WORD
    # An input split's anchors take more space than its compressed text.
    tasks = 2 * estimate_task_count(texts)

    anchors = _compare_occurrences(
        texts,
        partial(_find_anchor_occurrences, windows=windows),
        n_words / math.sqrt(windows.period),
        tasks,
    )
    anchors = checkpoint(
        _positions(
            anchors, forks=_FORK, later_contexts=_REPEATED, first_contexts=_COPIED
        )
    )
    fork_count = anchors.agg(F.sum(size("forks"))).first()[0] or 0
    # The position lists grow with the corpus, so never broadcast them. Both joins reuse the same shuffle of the texts.
    forked = texts.join(
        anchors.select(*_TEXT_KEY, "forks").filter("size(forks) > 0").hint("merge"),
        _TEXT_KEY,
    )
    extended = _compare_occurrences(
        forked,
        partial(_extend_matches, windows=windows),
        fork_count * windows.period,
        tasks,
    )
    extended = _positions(extended, later_windows=_REPEATED, first_windows=_COPIED)

    annotated = texts.join(
        anchors.drop("forks")
        .join(extended.hint("merge"), _TEXT_KEY, "left")
        .hint("merge"),
        _TEXT_KEY,
        "left",
    )
    annotated = annotated.withColumn("doc_id", nullif("document", lit(NO_ID)))
    spans_type = "array<struct<start: int, end: int>>"
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {spans_type}, text string, passages {spans_type}"
    return map_slices(
        annotated, partial(_remove_duplicate_spans, windows=windows), schema
    )


def _compare_occurrences(
    texts: DataFrame,
    find_occurrences: OccurrenceFinder,
    estimated_count: float,
    tasks: int,
) -> DataFrame:
    """Return the position and ``verdict`` of each result of ``find_occurrences`` flagged as fork, repeated or copied."""
    bucket_count = tasks * (int(estimated_count / TASK_OCCURRENCES / tasks) + 1)

    def map_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[BucketedRecords]:
        for block in batch_by_size(
            map(find_occurrences, slice_batches(batches)), len, TASK_OCCURRENCES
        ):
            # Two contexts per anchor are enough to detect the fork across all other blocks.
            occurrences = _classify_occurrences(np.concatenate(block), open_forks=2)
            is_unresolved = occurrences["verdict"] & (_FORK | _REPEATED) == 0
            shuffle_keys = np.where(
                is_unresolved,
                (occurrences["key"] >> 32).view(np.int64),
                np.arange(len(is_unresolved)),
            )
            # The shuffle key replaces the upper 32 bits of ``key``. Resolved occurrences need no hashes.
            occurrences["key"] = (occurrences["key"] & 0xFFFFFFFF) * is_unresolved
            occurrences["digest"] *= is_unresolved
            yield occurrences, (shuffle_keys % bucket_count).astype(np.int32)

    def reduce_bucket(occurrences: np.ndarray) -> Columns:
        is_unresolved = occurrences["verdict"] & (_FORK | _REPEATED) == 0
        resolved = _classify_occurrences(occurrences[is_unresolved], open_forks=0)
        flagged = np.concatenate(
            [occurrences[~is_unresolved], resolved[resolved["verdict"] != 0]]
        )
        return {name: flagged[name].copy() for name in (*_POSITION_KEY, "verdict")}

    schema = "document bigint, version int, position int, verdict tinyint"
    return shuffle_records(
        texts,
        map_to_buckets,
        reduce_bucket,
        dtype=_OCCURRENCE_DTYPE,
        tasks=tasks,
        schema=schema,
    )


def _classify_occurrences(occurrences: np.ndarray, open_forks: int) -> np.ndarray:
    """Set ``verdict`` where it can be determined locally, and drop redundant occurrences from duplicate rows.

    Up to ``open_forks`` forks per key are left unresolved.
    """
    order = np.argsort(occurrences["digest"])
    is_group_start = arrays.change_mask(
        occurrences["digest"][order], occurrences["key"][order]
    )
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_earliest = np.ones(len(order), bool)
    for name in _POSITION_KEY:
        values = np.where(is_earliest, occurrences[name][order], np.int64(NO_ID))
        is_earliest &= values == np.minimum.reduceat(values, group_starts)[group_ids]
    first_indices = order[is_earliest][arrays.change_mask(group_ids[is_earliest])]
    flags = occurrences["verdict"]
    flags[order[~is_earliest]] = _REPEATED
    flags[first_indices[group_ids[~is_earliest]]] |= _COPIED

    first_indices = first_indices[np.argsort(occurrences["key"][first_indices])]
    n_contexts = np.diff(
        arrays.find_run_starts(occurrences["key"][first_indices]),
        append=len(first_indices),
    )
    is_fork = np.repeat(n_contexts > 1, n_contexts) & (
        arrays.concat_ranges(np.zeros_like(n_contexts), n_contexts) >= open_forks
    )
    flags[first_indices[is_fork]] |= _FORK
    keep_mask = flags == _REPEATED
    keep_mask[first_indices] = True
    return occurrences[keep_mask]


def _positions(occurrences: DataFrame, **flags: int) -> DataFrame:
    """Collect each text's positions into one set per flag. Each set is bounded by the length of the text."""
    aggregations = (
        f"collect_set(if(verdict & {flag} > 0, position, NULL)) AS {name}"
        for name, flag in flags.items()
    )
    return occurrences.groupBy(*_TEXT_KEY).agg(*map(expr, aggregations))


def _words(texts: pa.RecordBatch) -> Hashes:
    data, offsets = arrays.flatten_bytes(texts["text"])
    return hash_words(data, offsets, ~is_space(data))


def _build_occurrences(
    texts: pa.RecordBatch,
    rows: np.ndarray,
    positions: np.ndarray,
    keys: np.ndarray,
    digests: np.ndarray,
) -> np.ndarray:
    occurrences = np.zeros(len(rows), _OCCURRENCE_DTYPE)
    occurrences["position"], occurrences["key"], occurrences["digest"] = (
        positions,
        keys,
        digests,
    )
    for name in _TEXT_KEY:
        occurrences[name] = texts[name].to_numpy()[rows]
    return occurrences


def _find_anchor_occurrences(
    texts: pa.RecordBatch, windows: WindowConfig
) -> np.ndarray:
    words = _words(texts)
    anchor_positions = windows.anchor_places(np.diff(words.offsets))
    return _build_occurrences(
        texts, *anchor_positions, *Anchors(words, *anchor_positions, windows).hashes()
    )


def _extend_matches(texts: pa.RecordBatch, windows: WindowConfig) -> np.ndarray:
    return _build_occurrences(
        texts,
        *Anchors(_words(texts), *_flatten_lists(texts["forks"]), windows).extended(),
    )


def _flatten_lists(positions: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of each list element, treating null lists as empty."""
    sizes = pc.list_value_length(positions).fill_null(0).to_numpy()
    return (
        np.repeat(np.arange(len(positions)), sizes),
        pc.list_flatten(positions).to_numpy(),
    )


def _remove_duplicate_spans(texts: pa.RecordBatch, windows: WindowConfig) -> Columns:
    data, offsets = arrays.flatten_bytes(texts["text"])
    word_starts, _ = find_word_spans(offsets, ~is_space(data))
    word_offsets = np.searchsorted(word_starts, offsets)
    # Add an end sentinel to each text so that a run of removed words cannot extend into the next text.
    byte_offsets = np.insert(word_starts, word_offsets[1:], offsets[1:])
    row_offsets = word_offsets + np.arange(len(offsets))
    word_counts = np.diff(word_offsets)

    def build_coverage_mask(prefix: str) -> np.ndarray:
        deltas = np.zeros(len(byte_offsets), np.int64)
        for name, lookback in (
            (f"{prefix}_contexts", windows.period - 1),
            (f"{prefix}_windows", 0),
        ):
            rows, positions = _flatten_lists(texts[name])
            np.add.at(
                deltas, row_offsets[rows] + np.maximum(positions - lookback, 0), 1
            )
            np.add.at(
                deltas,
                row_offsets[rows]
                + np.minimum(positions + windows.words, word_counts[rows]),
                -1,
            )
        return np.cumsum(deltas) > 0

    def to_span_array(starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        span_offsets = np.searchsorted(starts, row_offsets)
        bounds = [
            (bound - row_offsets[arrays.parent_indices(span_offsets)]).astype(np.int32)
            for bound in (starts, ends)
        ]
        return arrays.to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), span_offsets
        )

    is_removed = build_coverage_mask("later")
    starts, ends = arrays.find_true_runs(is_removed)
    removed_span_offsets = np.searchsorted(starts, row_offsets)
    removed_bytes = byte_offsets[ends] - byte_offsets[starts]
    deduplicated = np.delete(
        data, arrays.concat_ranges(byte_offsets[starts], removed_bytes)
    )
    return {
        "doc_id": texts["doc_id"],
        "n_words": word_counts,
        "n_removed": arrays.segment_sums(ends - starts, removed_span_offsets),
        "spans": to_span_array(starts, ends),
        "text": arrays.to_binary_array(
            deduplicated,
            offsets - arrays.lengths_to_offsets(removed_bytes)[removed_span_offsets],
        ),
        "passages": to_span_array(
            *arrays.find_true_runs(is_removed | build_coverage_mask("first"))
        ),
    }
