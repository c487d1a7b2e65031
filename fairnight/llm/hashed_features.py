"""Feature hashing of unigrams and bigrams into CRC-32 buckets, with a precomputed vocabulary of frequent features.

CRCs are incremental: a bigram's CRC can be computed from the CRC *state* of its first word and the remaining bytes.
The vocabulary *head* caches the state of each frequent word and the bucket of each frequent bigram. Its size is
bounded, so it can be broadcast, and lookups match on the words themselves rather than their hashes. All other features
form the *tail* and are hashed directly. Both paths give the same bucket, so the head size does not affect results.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from fairnight.batches import Columns, map_partitions
from fairnight.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from fairnight.llm.hashing import ascii_lower, is_alphanumeric, find_word_spans
from fairnight.llm.tasks import broadcasting, batch_by_size, slice_batches

MAX_ENTRIES = 1_000_000
# Longer words are hashed individually and excluded from the head, which bounds its size in bytes.
_SHORT_WORD_BYTES = 32
# A task flushes its partial counts to Spark once it has buffered this many.
_MAX_COUNTS_PER_TASK = 1_000_000
# Per-byte lookup table for updating the CRC-32 register, which holds the bitwise complement of the state.
_CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class FeatureSpace:
    """Feature hashing settings. Features are unigrams and, if ``max_words`` is 2, space-joined bigrams.

    A word is a maximal run of digits, letters and non-ASCII characters, with A-Z lowercased. A feature's bucket is
    the CRC-32 of its UTF-8 bytes modulo ``buckets``.
    """

    max_words: int = 2
    buckets: int = 10_000
    head_words: int = 20_000
    head_pairs: int = 100_000

    def __post_init__(self) -> None:
        sizes = (self.buckets - 1, self.head_words, self.head_pairs)
        if self.max_words not in (1, 2) or min(sizes) < 0 or max(sizes) > MAX_ENTRIES:
            raise ValueError(
                f"Features have one or two words, and buckets and head up to {MAX_ENTRIES} entries"
            )


class Buckets(NamedTuple):
    """Bucket ids for one n-gram order, as a flat array with per-text offsets."""

    values: np.ndarray
    offsets: np.ndarray


class _Words(NamedTuple):
    """Tokenized texts, as a flat array of words with per-text offsets."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, offsets = flatten_bytes(texts)
        lowered = ascii_lower(data)
        word_mask = is_alphanumeric(lowered)
        starts, lengths = find_word_spans(offsets, word_mask)
        return cls(
            to_binary_array(lowered[word_mask], lengths_to_offsets(lengths)),
            np.searchsorted(starts, offsets),
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each bigram's first word, and the per-text bigram offsets."""
        counts = np.maximum(np.diff(self.offsets) - 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


@dataclass(frozen=True)
class Vocabulary:
    """The head: frequent ``words`` with their CRC ``states``, and sorted word id ``pairs`` with their buckets."""

    space: FeatureSpace
    words: pa.Array
    states: np.ndarray
    pairs: np.ndarray
    pair_buckets: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, space: FeatureSpace) -> Self:
        """Build a vocabulary of the most frequent words in ``text`` and the most frequent bigrams of those words."""
        texts = texts.select("text")
        counts = map_partitions(texts, _count_words, "feature binary, count bigint")
        words = _get_top_features(
            counts.filter(f"length(feature) <= {_SHORT_WORD_BYTES}"), space.head_words
        )
        states = update_crc32(np.zeros(len(words), np.uint32), words)
        head = cls(
            space,
            words.cast(pa.large_binary()),
            states,
            np.empty(0, np.int64),
            np.empty(0, np.uint32),
        )
        if space.max_words == 1:
            return head

        with broadcasting(texts.sparkSession, head) as head_bc:
            counts = map_partitions(
                texts,
                partial(_count_pairs, head=head_bc),
                "feature bigint, count bigint",
            )
            pairs = np.sort(_get_top_features(counts, space.head_pairs).to_numpy())
        crcs = _extend_crc_with_word(
            states[pairs >> 32], words.take(pairs & 0xFFFFFFFF)
        )
        return replace(head, pairs=pairs, pair_buckets=crcs % space.buckets)

    def buckets(self, texts: pa.Array) -> list[Buckets]:
        """Return the unigram buckets of ``texts``, followed by the bigram buckets if bigrams are enabled."""
        words = _Words.of(texts)
        word_ids = self.numbers(words.values)
        in_head = word_ids >= 0
        states = np.zeros(len(word_ids), np.uint32)
        states[in_head] = self.states[word_ids[in_head]]
        states[~in_head] = update_crc32(states[~in_head], words.values.filter(~in_head))
        word_buckets = Buckets(states % self.space.buckets, words.offsets)
        if self.space.max_words == 1:
            return [word_buckets]

        pair_starts, offsets = words.pairs()
        head_indices = _places(
            pa.array(_pair_keys(word_ids, pair_starts)), pa.array(self.pairs)
        )
        in_head = head_indices >= 0
        buckets = np.empty(len(pair_starts), np.uint32)
        tail = pair_starts[~in_head]
        buckets[in_head] = self.pair_buckets[head_indices[in_head]]
        buckets[~in_head] = (
            _extend_crc_with_word(states[tail], words.values.take(tail + 1))
            % self.space.buckets
        )
        return [word_buckets, Buckets(buckets, offsets)]

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the head, or -1 if it is out of vocabulary."""
        return _places(words, self.words)


def update_crc32(states: np.ndarray, strings: pa.Array) -> np.ndarray:
    """Compute ``zlib.crc32(string, state)`` for each string, vectorized across strings one byte at a time."""
    data, offsets = flatten_bytes(strings)
    registers, lengths = ~states, np.diff(offsets)
    active = np.flatnonzero(lengths <= _SHORT_WORD_BYTES)
    for byte_pos in range(_SHORT_WORD_BYTES):
        active = active[lengths[active] > byte_pos]
        registers[active] = _crc_step(
            registers[active], data[offsets[active] + byte_pos]
        )
    crcs = ~registers
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        crcs[i] = zlib.crc32(data[offsets[i] : offsets[i + 1]], int(states[i]))
    return crcs


def _crc_step(registers: np.ndarray, data: np.ndarray) -> np.ndarray:
    return _CRC_TABLE[registers.astype(np.uint8) ^ data] ^ registers >> 8


def _extend_crc_with_word(states: np.ndarray, words: pa.Array) -> np.ndarray:
    return update_crc32(~_crc_step(~states, np.uint8(ord(" "))), words)


def _places(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _pair_keys(word_ids: np.ndarray, pair_starts: np.ndarray) -> np.ndarray:
    """Pack each bigram's word ids into one integer key, which is negative if either word is out of vocabulary."""
    return word_ids[pair_starts] << 32 | word_ids[pair_starts + 1]


def _get_top_features(counts: DataFrame, limit: int) -> pa.Array:
    totals = counts.groupBy("feature").agg(F.sum("count").alias("count"))
    return (
        totals.orderBy(desc("count"), "feature")
        .limit(limit)
        .toArrow()["feature"]
        .combine_chunks()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return _tally(_Words.of(batch["text"]).values for batch in slice_batches(batches))


def _count_pairs(
    batches: Iterator[pa.RecordBatch], head: Broadcast[Vocabulary]
) -> Iterator[Columns]:
    def extract_head_pair_keys(batch: pa.RecordBatch) -> pa.Array:
        words = _Words.of(batch["text"])
        keys = _pair_keys(head.value.numbers(words.values), words.pairs()[0])
        return pa.array(keys[keys >= 0])

    return _tally(map(extract_head_pair_keys, slice_batches(batches)))


def _tally(features: Iterator[pa.Array]) -> Iterator[Columns]:
    """Pre-aggregate feature counts within a task in bounded memory. A feature may be emitted more than once."""
    for chunks in batch_by_size(
        map(pc.value_counts, features), len, _MAX_COUNTS_PER_TASK
    ):
        counts = pa.Table.from_struct_array(pa.chunked_array(chunks))
        totals = counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        yield {"feature": totals["values"], "count": totals["counts_sum"]}
