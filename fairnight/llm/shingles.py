"""Build word shingle sets and order shingles by approximate document frequency, rarest first."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from fairnight.batches import Columns, map_partitions
from fairnight.llm.arrays import change_mask, flatten_bytes
from fairnight.llm.hashing import ascii_lower, is_space, hash_windows, hash_words
from fairnight.llm.tasks import slice_batches

_NUM_STRIPES = 64
_STRIPE_SCHEMA = "stripe int, counts binary"


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with at least one word but fewer than
    ``width`` words produces a single shingle.
    """
    data, offsets = flatten_bytes(texts)
    words = hash_words(ascii_lower(data), offsets, ~is_space(data))
    windows, _ = hash_windows(words, width)
    shingle_sets = [
        np.sort(hashes) for hashes in np.split(windows.values, windows.offsets[1:-1])
    ]
    word_counts = np.diff(words.offsets)
    for row in np.flatnonzero((word_counts > 0) & (word_counts < width)):
        word_hashes = words.values[words.offsets[row] : words.offsets[row + 1]]
        shingle_sets[row] = np.array([xxhash.xxh3_64_intdigest(word_hashes)], np.uint64)
    return [hashes[change_mask(hashes)] for hashes in shingle_sets]


def build_shingle_counters(texts: DataFrame, width: int, bits: int) -> np.ndarray:
    """Estimate each shingle's document frequency using ``2 ** bits`` counters indexed by the low bits of its hash.

    Colliding shingles share a counter, so counts are upper bounds, but the array has a fixed size. Each task counts
    its own partition, and the partial counts are then summed by stripe.
    """
    partial_counts = map_partitions(
        texts.select("text"),
        partial(_count_shingles, width=width, bits=bits),
        _STRIPE_SCHEMA,
    )
    totals = map_partitions(
        partial_counts.repartition("stripe"),
        partial(_add_up, bits=bits),
        _STRIPE_SCHEMA,
    )
    counters = np.zeros((_NUM_STRIPES, (1 << bits) // _NUM_STRIPES), np.uint32)
    for stripe, counts in totals.collect():
        counters[stripe] = _decompress_stripe(counts, bits)
    return counters.ravel()


def select_rarest_shingles(
    shingles: np.ndarray, count: int, counters: np.ndarray
) -> np.ndarray:
    """Return the ``count`` rarest shingles of a sorted set, ordered by estimated frequency and then by hash."""
    frequencies = counters[
        (shingles & np.uint64(len(counters) - 1)).view(np.int64)
    ].astype(np.int64)
    return shingles[
        np.sort(frequencies << 31 | np.arange(len(shingles)))[:count] & (1 << 31) - 1
    ]


def _compress_stripe(stripe: int, counts: np.ndarray) -> Columns:
    counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
    return {
        "stripe": [stripe],
        "counts": [pa.compress(counts.tobytes(), "zstd", asbytes=True)],
    }


def _decompress_stripe(counts: bytes, bits: int) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(counts, (4 << bits) // _NUM_STRIPES, "zstd"), np.uint32
    )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], width: int, bits: int
) -> Iterator[Columns]:
    counters = np.zeros(1 << bits, np.uint32)
    for batch in slice_batches(batches):
        shingles = np.concatenate(build_shingle_sets(batch["text"], width))
        np.add.at(
            counters,
            (shingles & np.uint64(len(counters) - 1)).view(np.int64),
            np.uint32(1),
        )
    return (
        _compress_stripe(stripe, counts)
        for stripe, counts in enumerate(np.split(counters, _NUM_STRIPES))
        if counts.any()
    )


def _add_up(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            totals[stripe] = totals.get(stripe, 0) + _decompress_stripe(
                counts.as_py(), bits
            ).astype(np.int64)
    return (_compress_stripe(stripe, counts) for stripe, counts in totals.items())
