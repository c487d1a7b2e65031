"""Byte-pair encoding and decoding with a vocabulary in the JSON format of the ``tokenizers`` library."""

import itertools
import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from fairnight.batches import Columns, map_partitions
from fairnight.llm.arrays import (
    to_binary_array,
    change_mask,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    find_run_starts,
)
from fairnight.llm.corpus import select_keyed_texts
from fairnight.llm.tasks import slice_batches
from fairnight.sources import files

# Bytes of text encoded per batch. Words are deduplicated within a batch before merges are applied.
BATCH_BYTES = 2 << 20
# Memory limit for each worker's cache of text chunks and their tokens.
MEMO_BYTES = 20 << 20
_NO_MERGE = np.iinfo(np.int32).max
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = np.isin(
    np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]
)
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def get_tokenizer_uri(name: str, folder: str | None = None) -> str:
    """Return the URI of a vocabulary file in a local ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"file://{os.path.abspath(os.path.join(folder or os.environ['TOKENIZER_DIR'], name))}"


def encode(
    documents: DataFrame, vocabulary_path: str, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and return their ``doc_id`` and ``token_ids``.

    Special tokens in the text are recognised, but none are added. There is no truncation or padding. Null or empty
    text produces no tokens. Identical pairs in a word merge from left to right. ``with_decoded`` adds a ``decoded``
    column with the result of ``decode`` in the same pass. Does not shuffle.
    """
    texts = select_keyed_texts(documents).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    encode_partition = partial(
        _encode_batches,
        definition=_read_compressed_definition(documents.sparkSession, vocabulary_path),
        with_decoded=with_decoded,
    )
    return map_partitions(
        texts,
        encode_partition,
        "doc_id bigint, token_ids array<int>" + ", decoded string" * with_decoded,
    )


def decode(tokens: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode rows (``doc_id``, ``token_ids``) into ``doc_id`` and ``text``, including special tokens.

    Tokens are joined with spaces if the vocabulary has no decoder. Null and unknown ids are skipped, and a null list
    decodes to an empty string.
    """
    ids = tokens.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(cast(token_ids AS array<int>), array()) AS ids",
    )
    decode_partition = partial(
        _decode_batches,
        definition=_read_compressed_definition(tokens.sparkSession, vocabulary_path),
    )
    return map_partitions(ids, decode_partition, "doc_id bigint, text string")


class MergeTable:
    """BPE merge rules, stored as a sorted array with each symbol pair packed into one integer key."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]) -> None:
        """Build the table from (left, right, merged) symbol triples, ordered from highest to lowest priority."""
        left, right, self._results = np.array(list(merges), np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(-1, keys[order])
        self._ranks = np.append(_NO_MERGE, order)
        # All occurrences of a pair can merge in one pass, unless the result is an input to a higher-priority merge.
        ranks = np.arange(len(keys))
        first_use_rank = np.full(
            np.max([left, right, self._results], initial=0) + 1, _NO_MERGE
        )
        np.minimum.at(first_use_rank, np.concatenate([left, right]), np.tile(ranks, 2))
        self._all_at_once = first_use_rank[self._results] > ranks

    def apply(
        self, symbols: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until no mergeable pair remains. ``words`` holds each symbol's word index, in ascending order.

        Each pass merges the highest-priority pair in every word and removes finished words from the working set.
        """
        finished_symbols = [symbols[:0]]
        finished_words = [words[:0]]
        ranks = self._pair_ranks(symbols, words, np.arange(len(symbols)))
        while len(symbols):
            starts = find_run_starts(words)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(words))
            )
            is_active = min_ranks != _NO_MERGE
            finished_symbols.append(symbols[~is_active])
            finished_words.append(words[~is_active])

            positions = self._merging(
                np.flatnonzero(is_active & (ranks == min_ranks)), words, ranks
            )
            merged = self._results[ranks[positions]]
            is_active[positions + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            words = words[active_indices]
            ranks = ranks[active_indices]
            positions = np.searchsorted(active_indices, positions)
            symbols[positions] = merged
            affected_positions = np.concatenate(
                [positions, positions[positions > 0] - 1]
            )
            ranks[affected_positions] = self._pair_ranks(
                symbols, words, affected_positions
            )

        symbols = np.concatenate(finished_symbols)
        words = np.concatenate(finished_words)
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def _pair_ranks(
        self, symbols: np.ndarray, words: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions] << 32 | symbols[next_positions]
        key_indices = np.searchsorted(self._keys, keys, side="right") - 1
        is_mergeable = (
            (next_positions > positions)
            & (words[next_positions] == words[positions])
            & (self._keys[key_indices] == keys)
        )
        return np.where(is_mergeable, self._ranks[key_indices], _NO_MERGE)

    def _merging(
        self, positions: np.ndarray, words: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Select the positions to merge in this pass. Where pairs overlap, as in ``aaaa``, take every other one."""
        positions = positions[
            self._all_at_once[ranks[positions]] | change_mask(words[positions])
        ]
        run_start = np.maximum.accumulate(
            np.where(change_mask(positions - np.arange(len(positions))), positions, 0)
        )
        return positions[(positions - run_start) % 2 == 0]


class Vocabulary:
    """A BPE tokenizer that uses the definition's normaliser and pre-tokenizer but applies the merges itself."""

    def __init__(self, definition: str) -> None:
        settings = _validate_settings(definition)
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        self._stages = Tokenizer.from_str(
            json.dumps(settings | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalizer, self._splitter = (
            self._stages.normalizer,
            self._stages.pre_tokenizer,
        )
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        if self._splitter is None or not self._can_cut_before(" "):
            raise ValueError("The vocabulary must begin a new word at a blank")
        self._opens_chunk = np.isin(
            np.arange(256),
            [ord(separator) for separator in " \n" if self._can_cut_before(separator)],
        )
        self._memo = pa.array([], pa.large_binary()), pa.array([], pa.list_(pa.int32()))

        self._ids: dict[str, int] = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._unknown = self._ids.get(model.get("unk_token"), -1)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            (self._ids[left], self._ids[right], self._ids[left + right])
            for left, right in pairs
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = flatten_bytes(texts)
        # Split into roughly word-sized chunks before the last byte of a whitespace run, so no word spans two chunks.
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[: max(len(data) - 1, 0)] = (
            self._opens_chunk[data[:-1]] & ~_WHITESPACE_LEAD_BYTES[data[1:]]
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        tokens = self._recall_or_encode(chunks.dictionary).take(chunks.indices)
        return to_list_array(
            tokens.values,
            tokens.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = to_list_array(tokens.drop_null(), offsets)
        decoder = self._stages.decoder
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [decoder.decode(row.as_py()) for row in token_lists], pa.string()
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {
            token_id: token for token, token_id in (self._ids | self._special).items()
        }
        return pa.array(
            [
                id_to_token.get(token_id)
                for token_id in range(max(id_to_token, default=0) + 1)
            ],
            pa.string(),
        )

    def _words(self, text: str) -> list[str]:
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _can_cut_before(self, separator: str) -> bool:
        samples = itertools.product(
            ("a", "a,", "1", "a ", "a\n"),
            (f"{separator}b", f"{separator},", f"{separator}1"),
        )
        return all(
            self._words(left + right) == self._words(left) + self._words(right)
            for left, right in samples
        )

    def _recall_or_encode(self, chunks: pa.Array) -> pa.ListArray:
        """Return the tokens for distinct chunks, encoding only cache misses.

        A full cache retains its older half, which holds the common chunks.
        """
        cached_chunks, tokens = self._memo
        input_indices = pc.index_in(cached_chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_chunks) + np.arange(
            len(new_chunks)
        )
        cached_chunks = pa.concat_arrays([cached_chunks, new_chunks])
        tokens = pa.concat_arrays(
            [tokens, self._encode_chunks(new_chunks.cast(pa.large_string()))]
        )
        retained_count = (
            len(cached_chunks)
            if cached_chunks.nbytes + tokens.nbytes <= MEMO_BYTES
            else (len(cached_chunks) - len(new_chunks)) // 2
        )
        self._memo = cached_chunks[:retained_count], tokens[:retained_count]
        return tokens.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each chunk. Its segments are indexed with special tokens first, followed by the distinct words."""
        special_indices = {token: index for index, token in enumerate(self._special)}
        word_indices: dict[str, int] = {}
        segment_indices, offsets = [], [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            for position, segment in enumerate(self._special_pattern.split(chunk)):
                if position % 2:
                    segment_indices.append(special_indices[segment])
                else:
                    segment_indices += [
                        word_indices.setdefault(
                            word, len(special_indices) + len(word_indices)
                        )
                        for word in self._words(segment)
                    ]
            offsets.append(len(segment_indices))
        special_tokens = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        tokens = pa.concat_arrays(
            [special_tokens, self._encode_words(list(word_indices))]
        ).take(np.array(segment_indices, np.int64))
        return to_list_array(tokens.values, tokens.offsets.to_numpy()[offsets])

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        offsets = lengths_to_offsets([len(word) for word in words])
        # Double each code point so the low bit can flag the end of a word.
        char_codes = np.frombuffer(
            "".join(words).encode("utf-32-le"), "<u4"
        ) * np.uint32(2)
        char_codes[offsets[1:] - 1] |= 1
        encoded_chars = pa.array(char_codes).dictionary_encode()
        char_tokens = (
            chr(code // 2) + self._word_end * (code % 2)
            for code in encoded_chars.dictionary.to_pylist()
        )
        symbols = np.array(
            [self._ids.get(token, self._unknown) for token in char_tokens], np.int64
        )
        symbols = symbols[encoded_chars.indices.to_numpy()]
        symbols, word_indices = self._merges.apply(
            symbols[symbols >= 0], parent_indices(offsets)[symbols >= 0]
        )
        return to_list_array(
            symbols.astype(np.int32),
            np.searchsorted(word_indices, np.arange(len(words) + 1)),
        )


def _validate_settings(definition: str) -> dict:
    settings = json.loads(definition)
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in added_tokens)
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"Only plain BPE is supported, not {', '.join(unsupported) or model['type']}"
        )
    return settings


@lru_cache(maxsize=1)
def _load_vocabulary(definition: bytes) -> Vocabulary:
    return Vocabulary(zlib.decompress(definition).decode())


def _read_compressed_definition(spark: SparkSession, path: str) -> bytes:
    """Read, validate and compress a tokenizer definition. It is serialized with the job, so it is freed with it."""
    definition = files.read_text(spark, str(path))
    _validate_settings(definition)
    return zlib.compress(definition.encode())


def _encode_batches(
    batches: Iterator[pa.RecordBatch], definition: bytes, with_decoded: bool
) -> Iterator[Columns]:
    vocabulary = _load_vocabulary(definition)
    for batch in slice_batches(batches, BATCH_BYTES):
        ids = vocabulary.encode(batch["text"])
        decoded = {"decoded": vocabulary.decode(ids)} if with_decoded else {}
        yield {"doc_id": batch["doc_id"], "token_ids": ids, **decoded}


def _decode_batches(
    batches: Iterator[pa.RecordBatch], definition: bytes
) -> Iterator[Columns]:
    vocabulary = _load_vocabulary(definition)
    for batch in batches:
        yield {"doc_id": batch["doc_id"], "text": vocabulary.decode(batch["ids"])}
