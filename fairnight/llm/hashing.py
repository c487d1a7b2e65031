"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from typing import NamedTuple

import numpy as np
import xxhash

from fairnight.llm.arrays import lengths_to_offsets, concat_ranges

# The multipliers of the SplitMix64 finaliser, and the golden ratio as a 64-bit fraction.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are rare enough to be hashed individually.
_SHORT_WORD_BYTES = 32


class Hashes(NamedTuple):
    """Hashes for a batch of texts, as a flat array with per-text offsets."""

    values: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with SplitMix64. The mapping is bijective, so distinct inputs never collide."""
    mixed = values.view(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    combined = first * _GOLDEN
    combined ^= combined >> np.uint64(29)
    combined += second
    combined ^= combined >> np.uint64(32)
    return combined


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_alphanumeric(lowered: np.ndarray) -> np.ndarray:
    """Return a mask of digits, the letters a-z and all non-ASCII bytes."""
    return (
        (lowered - np.uint8(48) < 10) | (lowered - np.uint8(97) < 26) | (lowered > 127)
    )


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    return data | (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)


def find_word_spans(
    offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and length. A word is a maximal run of ``word_mask`` bytes within one text."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return starts, np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts


def hash_words(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Hashes:
    """Hash the words of each text, as tokenized by ``find_word_spans``."""
    starts, lengths = find_word_spans(offsets, word_mask)
    blocks = sliding_uint64(data)
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _FIRST
    )
    for byte_pos in range(8, _SHORT_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > byte_pos)
        block = (
            blocks[starts[active] + byte_pos]
            & _LOW_BYTE_MASKS[np.minimum(lengths[active] - byte_pos, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ block)
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return Hashes(hashes, np.searchsorted(starts, offsets))


def hash_windows(words: Hashes, width: int) -> tuple[Hashes, np.ndarray]:
    """Hash each text's sliding windows of ``width`` words. Also return the index of each window's first word."""
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], counts)
    hashes = words.values
    for step in range(1, width):
        hashes = chain(hashes[:-1], words.values[step:])
    return Hashes(hashes[window_starts], lengths_to_offsets(counts)), window_starts
