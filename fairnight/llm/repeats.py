"""Exact substring deduplication by merging the Burrows-Wheeler transforms (BWTs) of corpus shards.

The same BWTs serve two window lengths: a *long window* is removed if it occurs twice anywhere, and a *short window*
is reported if it occurs in two documents. A window's *anchor* is the minimizer (lowest substring hash) of its first
short window, so identical windows have the same anchor. A *fragment* is a run of consecutive windows with the same
anchor. Partitioning fragments by anchor therefore sends all occurrences of a window to one task, which builds a BWT
per shard, merges them and finds repeats from the longest common prefixes (LCP). No corpus-wide BWT is needed.

* An anchor that occurs once cannot be part of a repeat, so its fragment's bytes are not shuffled. This applies to
  most of the corpus.
* Identical fragments are deduplicated before the shuffle and weighted by their copy count. If every fragment of an
  anchor occurs in multiple documents, the result is already known and none of them is shuffled.
* A hot anchor, with too many distinct fragments for one task, has its fragments exploded into individual windows,
  which only need to be counted.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, struct

from fairnight.batches import Columns, map_partitions
from fairnight.execution import checkpoint, materialize_parquet, union_all
from fairnight.llm import bwt
from fairnight.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    find_true_runs,
)
from fairnight.llm.corpus import (
    DOCUMENT_KEY,
    NO_ID,
    select_keyed_texts,
    merge_spans,
    with_collected_list,
)
from fairnight.llm.hashing import chain, sliding_uint64, mix64
from fairnight.llm.tasks import map_slices
from fairnight.operators.joins import salted_join
from fairnight.sources.files import temporary_folder

MAX_WINDOW_BYTES = 100_000
# Bounds on the hot-anchor threshold. An anchor is hot if its distinct fragments exceed the average number of bytes to
# merge per shuffle partition, clamped to this range. Merging uses about 200 bytes of memory per input byte.
ANCHOR_BYTES = (1 << 15, 1 << 20)
# Whole anchors are batched until they reach MERGE_BYTES, then split into shards. Small arrays fit in the CPU cache.
MERGE_BYTES = 1 << 16
SHARD_BYTES = 1 << 15
# Texts are hashed in chunks of this many windows, regardless of text length.
_CHUNK_BYTES = 1 << 15
_POSITION_MASK = np.uint64((1 << (_CHUNK_BYTES + MAX_WINDOW_BYTES).bit_length()) - 1)

_FRAGMENT_KEY = ["anchor", "digest"]
_FRAGMENT_SCHEMA = "doc_id bigint, version int, start int, size int, windows int, anchor bigint, digest bigint, hits int"
_SPAN_SCHEMA = "anchor bigint, digest bigint, shared boolean, start int, end int"


class _WindowLengths(NamedTuple):
    long: int
    short: int

    @property
    def anchor(self) -> int:
        return self.short - self.short * 3 // 4


class _Fragment(NamedTuple):
    anchor: int
    digest: int
    copies: int
    # Minimum and maximum id of the documents that contain this fragment.
    first_owner: int
    last_owner: int
    data: bytes


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = 400, shared_bytes: int | None = None
) -> DataFrame:
    """Find the maximal byte spans covered by substrings of length ``min_bytes`` that occur more than once.

    Texts are compared as UTF-8, and substrings never cross document boundaries. Occurrences may be in the same
    document and may overlap. Returns the document key, ``shared`` set to false, ``start`` and exclusive ``end``.

    Additional rows, with ``shared`` set to true, hold the spans covered by substrings of length ``shared_bytes``
    (default: ``min_bytes``) that also occur under a different document id.
    """
    lengths = _WindowLengths(
        min_bytes, min_bytes if shared_bytes is None else shared_bytes
    )
    if not 1 <= lengths.short <= lengths.long <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"shared_bytes must be from 1 to min_bytes, and that at most {MAX_WINDOW_BYTES}"
        )
    texts = select_keyed_texts(documents).selectExpr(
        *DOCUMENT_KEY, "binary(text) AS data"
    )
    with temporary_folder(documents.sparkSession, "repeats") as scratch:
        fragments = materialize_parquet(
            map_slices(
                texts, partial(_split_into_fragments, lengths=lengths), _FRAGMENT_SCHEMA
            ),
            scratch,
        )
        repeated_anchors = (
            fragments.groupBy("anchor")
            .agg(F.sum("hits").alias("hits"))
            .filter("hits > 1")
            .select("anchor")
        )
        candidates = materialize_parquet(
            salted_join(
                fragments.drop("hits"), repeated_anchors, ["anchor"], "left_semi"
            ),
            scratch,
        )
        fragment_spans = materialize_parquet(
            _find_fragment_spans(candidates, texts, lengths, scratch), scratch
        )
        joined = salted_join(
            candidates.selectExpr(*DOCUMENT_KEY, *_FRAGMENT_KEY, "start AS base"),
            fragment_spans,
            _FRAGMENT_KEY,
        )
        spans = joined.selectExpr(
            *DOCUMENT_KEY, "shared", "base + start AS start", "base + end AS end"
        )
        return checkpoint(merge_spans(spans, [*DOCUMENT_KEY, "shared"]))


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, shared_bytes: int | None = None
) -> DataFrame:
    """Remove every occurrence of each repeated span, including the first, from the documents (``doc_id``, ``text``).

    Spans come from ``find_repeated_spans``. Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept``
    bytes, which may start or end mid-character. ``shared_spans`` are only reported, along with ``passage_words``, the
    maximum number of words that any one of them overlaps.

    Null text is treated as empty. Duplicate rows count as copies of each other, so a long enough text is removed
    entirely, but it is not reported as shared because the rows have the same id. Null is treated as a regular id.
    """
    texts = select_keyed_texts(documents).selectExpr(
        *DOCUMENT_KEY, "binary(text) AS data"
    )
    with_spans = with_collected_list(
        texts,
        find_repeated_spans(documents, min_bytes, shared_bytes),
        DOCUMENT_KEY,
        "found",
    )
    span_exprs = (
        f"transform(filter(found, s -> s.shared = {shared}), s -> struct(s.start AS start, s.end AS end)) AS {name}"
        for name, shared in (("spans", False), ("shared_spans", True))
    )
    spans_type = "array<struct<start: int, end: int>>"
    schema = f"doc_id bigint, n_bytes bigint, spans {spans_type}, kept binary, shared_spans {spans_type}, passage_words bigint"
    return map_slices(
        with_spans.selectExpr("doc_id", "data", *span_exprs), _remove_spans, schema
    )


def _find_fragment_spans(
    pieces: DataFrame, texts: DataFrame, lengths: _WindowLengths, scratch: str
) -> DataFrame:
    """Find the spans in each distinct fragment that are covered by repeated long windows or shared short windows."""
    distinct_fragments = pieces.groupBy(*_FRAGMENT_KEY).agg(
        count("*").alias("copies"),
        expr(f"min(coalesce(doc_id, {NO_ID})) AS first_owner"),
        expr(f"max(coalesce(doc_id, {NO_ID})) AS last_owner"),
        F.max("windows").alias("windows"),
        F.min(struct(*DOCUMENT_KEY, "start", "size")).alias("example"),
    )
    distinct_fragments = materialize_parquet(
        distinct_fragments.select("*", "example.*").drop("example"), scratch
    )
    anchor_loads = distinct_fragments.groupBy("anchor").agg(
        expr("if(any(first_owner = last_owner), sum(size), NULL) AS load")
    )
    anchor_loads = materialize_parquet(anchor_loads.dropna(), scratch)
    total_load, max_load = anchor_loads.selectExpr(
        "coalesce(sum(load), 0)", "coalesce(max(load), 0)"
    ).first()
    skew_threshold = int(
        np.clip(
            total_load
            / int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *ANCHOR_BYTES,
        )
    )

    shared_fragments = distinct_fragments.filter("first_owner < last_owner").withColumn(
        "shared", explode(lit([False, True]))
    )
    span_dfs = [
        shared_fragments.filter(f"shared OR size >= {lengths.long}").selectExpr(
            *_FRAGMENT_KEY, "shared", "0 start", "size end"
        )
    ]
    with_fragments = with_collected_list(
        texts,
        salted_join(distinct_fragments, anchor_loads, ["anchor"]),
        DOCUMENT_KEY,
        "pieces",
        "inner",
    )
    extract_expr = "inline(transform(pieces, p -> struct(p, substring(data, p.start + 1, p.size)))) AS (piece, data)"
    fragment_data = with_fragments.selectExpr(extract_expr).select("piece.*", "data")
    if max_load > skew_threshold:
        fragment_data = materialize_parquet(fragment_data, scratch)
        span_dfs.append(
            _find_hot_anchor_spans(
                fragment_data.filter(col("load") > skew_threshold).distinct(),
                lengths,
                scratch,
            )
        )
    return union_all(
        [
            *span_dfs,
            _merge_by_anchor(
                fragment_data.filter(col("load") <= skew_threshold), lengths
            ),
        ]
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of the given length using prefix doubling."""
    covered = min(length, 8)
    hashes = mix64(
        sliding_uint64(data)[: max(len(data) - covered + 1, 0)]
        & np.uint64((1 << 8 * covered) - 1)
    )
    while step := min(covered, length - covered):
        hashes = chain(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _select_anchors(data: np.ndarray, lengths: _WindowLengths) -> np.ndarray:
    """Return a three-row array: the first short window of each anchor run, the anchor, and its leftmost position."""
    chunks = [np.empty((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - lengths.short + 1, _CHUNK_BYTES):
        hashes = _hash_substrings(
            data[chunk_start : chunk_start + _CHUNK_BYTES + lengths.short - 1],
            lengths.anchor,
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = lengths.anchor
        while step := min(covered - lengths.anchor + 1, lengths.short - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        run_starts = find_run_starts(minimizers)
        positions = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
        chunks.append(
            np.stack(
                [
                    chunk_start + run_starts,
                    hashes[positions].view(np.int64),
                    chunk_start + positions,
                ]
            )
        )
    return np.concatenate(chunks, axis=1)


def _split_into_fragments(texts: pa.RecordBatch, lengths: _WindowLengths) -> Columns:
    """Split a batch of texts into fragments. ``hits`` is 2 if the anchor repeats within the fragment, otherwise 1."""
    data, offsets = flatten_bytes(texts["data"])
    window_starts, anchors, positions = _select_anchors(data, lengths)
    run_starts = np.union1d(
        window_starts[find_run_starts(anchors)], offsets[offsets < len(data)]
    )
    rows = np.searchsorted(offsets, run_starts, side="right") - 1
    run_ends = np.minimum(
        np.append(run_starts, len(data))[1:], offsets[rows + 1] - lengths.short + 1
    )
    # Periodic text keeps the same anchor indefinitely, so cap each fragment at lengths.short windows.
    fragment_counts = np.maximum((run_ends - run_starts - 1) // lengths.short + 1, 0)
    starts = (
        np.repeat(run_starts, fragment_counts)
        + concat_ranges(np.zeros_like(run_starts), fragment_counts) * lengths.short
    )
    rows, window_counts = np.repeat(rows, fragment_counts), np.minimum(
        np.repeat(run_ends, fragment_counts) - starts, lengths.short
    )
    sizes = np.minimum(window_counts + lengths.long - 1, offsets[rows + 1] - starts)
    first_idx, last_idx = (
        np.searchsorted(window_starts, window, side="right") - 1
        for window in (starts, starts + window_counts - 1)
    )

    view = memoryview(data)
    byte_ranges = zip(starts.tolist(), sizes.tolist())
    digests = np.array(
        [
            xxhash.xxh3_64_intdigest(view[start : start + size])
            for start, size in byte_ranges
        ],
        np.uint64,
    )
    return {
        **{name: texts[name].take(rows) for name in DOCUMENT_KEY},
        "start": starts - offsets[rows],
        "size": sizes,
        "windows": window_counts,
        "anchor": anchors[first_idx],
        "digest": digests.view(np.int64),
        "hits": 1 + (positions[first_idx] != positions[last_idx]),
    }


def _merge_by_anchor(fragment_data: DataFrame, lengths: _WindowLengths) -> DataFrame:
    def find_partition_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            spans
            for fragments in _batch_by_anchor(batches)
            for spans in _find_repeats_in_fragments(fragments, lengths)
        )

    sorted_fragments = (
        fragment_data.select(*_Fragment._fields)
        .repartition("anchor")
        .sortWithinPartitions(*_FRAGMENT_KEY)
    )
    return map_partitions(sorted_fragments, find_partition_spans, _SPAN_SCHEMA)


def _batch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[list[_Fragment]]:
    """Batch sorted fragments without splitting an anchor, dropping the extra copies caused by duplicate input rows."""
    buffer: list[_Fragment] = []
    buffered_bytes = 0
    for batch in batches:
        for fragment in map(
            _Fragment,
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ),
        ):
            if buffered_bytes >= MERGE_BYTES and fragment.anchor != buffer[-1].anchor:
                yield buffer
                buffer, buffered_bytes = [], 0
            if not buffer or fragment != buffer[-1]:
                buffer.append(fragment)
                buffered_bytes += len(fragment.data)
    if buffer:
        yield buffer


def _find_repeats_in_fragments(
    pieces: list[_Fragment], lengths: _WindowLengths
) -> Iterator[Columns]:
    """Find repeated and shared spans using the merged BWT. A window is repeated if the copy counts in its LCP interval
    sum to more than one, and shared if that interval contains more than one document id.
    """
    shard_count = min(
        max(sum(len(fragment.data) for fragment in pieces) // SHARD_BYTES, 2),
        len(pieces),
    )
    shards = [pieces[i::shard_count] for i in range(shard_count)]
    transforms = [
        bwt.build_bwt([fragment.data for fragment in shard]) for shard in shards
    ]
    merged = bwt.merge([transform.symbols for transform in transforms], lengths.long)

    *metadata, contents = zip(*(fragment for shard in shards for fragment in shard))
    anchors, digests, copies, min_doc_ids, max_doc_ids = map(np.array, metadata)
    offsets = lengths_to_offsets([len(content) + 1 for content in contents])
    shard_offsets = lengths_to_offsets(
        [len(transform.starts) for transform in transforms]
    )
    positions = np.concatenate(
        [
            transform.starts + offset
            for transform, offset in zip(transforms, shard_offsets)
        ]
    )[merged.rows]
    fragment_by_position = parent_indices(offsets)
    fragment_by_row = fragment_by_position[positions]
    suffix_lengths = offsets[1:][fragment_by_row] - positions - 1

    is_repeated = (
        bwt.reduce_lcp_intervals(merged, copies[fragment_by_row], lengths.long, np.add)
        > 1
    )
    interval_min_ids = bwt.reduce_lcp_intervals(
        merged, min_doc_ids[fragment_by_row], lengths.short, np.minimum
    )
    is_shared = interval_min_ids < bwt.reduce_lcp_intervals(
        merged, max_doc_ids[fragment_by_row], lengths.short, np.maximum
    )
    for shared, window_size, row_mask in (
        (False, lengths.long, is_repeated),
        (True, lengths.short, is_shared),
    ):
        is_match_start = np.zeros(offsets[-1], bool)
        is_match_start[positions[row_mask & (suffix_lengths >= window_size)]] = True
        starts, ends = find_true_runs(is_match_start)
        fragment_idx = fragment_by_position[starts]
        spans = {
            "start": starts - offsets[fragment_idx],
            "end": ends - offsets[fragment_idx] + window_size - 1,
        }
        yield {
            "anchor": anchors[fragment_idx],
            "digest": digests[fragment_idx],
            "shared": np.full(len(fragment_idx), shared),
            **spans,
        }


def _find_hot_anchor_spans(
    fragment_data: DataFrame, lengths: _WindowLengths, scratch: str
) -> DataFrame:
    """Find spans in the fragments of hot anchors. Identical windows are pre-aggregated before the shuffle."""
    schema = f"{_SPAN_SCHEMA}, content bigint, copies bigint, first_owner bigint, last_owner bigint"
    windows = materialize_parquet(
        map_slices(fragment_data, partial(_explode_windows, lengths=lengths), schema),
        scratch,
    )
    window_key = ["anchor", "shared", "content"]
    is_repeated = expr(
        "if(shared, min(first_owner) < max(last_owner), sum(copies) > 1) AS recurs"
    )
    repeated_windows = (
        windows.groupBy(*window_key)
        .agg(is_repeated)
        .filter("recurs")
        .select(*window_key)
    )
    return merge_spans(
        salted_join(windows, repeated_windows, window_key, "left_semi"),
        [*_FRAGMENT_KEY, "shared"],
    )


def _explode_windows(pieces: pa.RecordBatch, lengths: _WindowLengths) -> Columns:
    data, offsets = flatten_bytes(pieces["data"])
    parts = []
    for shared, window_size in ((False, lengths.long), (True, lengths.short)):
        counts = np.clip(
            np.diff(offsets) - window_size + 1, 0, pieces["windows"].to_numpy()
        )
        rows, starts = parent_indices(lengths_to_offsets(counts)), concat_ranges(
            np.zeros_like(counts), counts
        )
        hashes = _hash_substrings(data, window_size)[offsets[rows] + starts].view(
            np.int64
        )
        parts.append(
            (rows, np.full(len(rows), shared), starts, starts + window_size, hashes)
        )
    rows, *columns = map(np.concatenate, zip(*parts))
    passthrough = {
        name: pieces[name].take(rows) for name in _Fragment._fields if name != "data"
    }
    return passthrough | dict(zip(("shared", "start", "end", "content"), columns))


def _remove_spans(texts: pa.RecordBatch) -> Columns:
    contents = texts["data"].to_pylist()
    deduplicated = []
    passage_words = []
    for content, spans, shared_spans in zip(
        contents, texts["spans"].to_pylist(), texts["shared_spans"].to_pylist()
    ):
        gaps = zip(
            [0, *(span["end"] for span in spans)],
            [*(span["start"] for span in spans), len(content)],
        )
        deduplicated.append(b"".join(content[start:end] for start, end in gaps))
        passage_words.append(
            max(
                (
                    len(content[span["start"] : span["end"]].split())
                    for span in shared_spans
                ),
                default=0,
            )
        )
    passthrough = {name: texts[name] for name in ("doc_id", "spans", "shared_spans")}
    return passthrough | {
        "n_bytes": list(map(len, contents)),
        "kept": deduplicated,
        "passage_words": passage_words,
    }
