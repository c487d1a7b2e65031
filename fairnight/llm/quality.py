"""Quality filtering using heuristic rules and the perplexity of an n-gram model trained on the corpus itself."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from fairnight.batches import Columns, map_partitions
from fairnight.execution import checkpoint
from fairnight.llm import kneser_ney
from fairnight.llm.arrays import flatten_bytes, to_list_array, segment_sums
from fairnight.llm.corpus import DOCUMENT_KEY, select_keyed_texts, exclude_documents
from fairnight.llm.hash_table import Lookup
from fairnight.llm.hashing import (
    Hashes,
    chain,
    is_space,
    mix64,
    hash_windows,
    hash_words,
)
from fairnight.llm.tasks import slice_batches
from fairnight.operators.joins import lookup_join
from fairnight.operators.quantiles import Quantile, summarize
from fairnight.sources.files import temporary_folder

SYMBOLS = b"#*$%&|<>"
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WIDTH = 3
# Near-duplicates share a key built from MinHashes of their shingles. A single key is too sensitive to edits to keep
# a large cluster together, so each text has several.
_SHINGLE_WORDS = 5
_COPY_KEYS = 8
_HASHES_PER_KEY = 4
_SCORED_SCHEMA = (
    f"doc_id bigint, version int, lang string, {', '.join(f'{name} bigint' for name in METRICS)}, "
    "base_failed boolean, exemplary boolean, half int, bits double, copy_keys array<bigint>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for rejecting low-quality documents."""

    # The base rules reject texts with too few words, or too high a percentage of them in repeated word trigrams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # Texts with a higher symbol-to-word ratio are assessed as usual, but are not used as training examples.
    max_example_symbols: float = 0.1
    # The length of the byte n-grams.
    order: int = 5
    # The accepted log-perplexity band extends this many interquartile ranges beyond the quartiles.
    fence: float = 3.0
    # The band always spans at least these multiples of the median perplexity. The lower bound is looser because a
    # good text with thousands of near-duplicates has unusually low perplexity.
    least_band: tuple[float, float] = (1 / 3, 2.0)
    # A language's final band is the weighted mean of its own band, weighted by its number of examples, and the
    # global band across all languages, which has this weight.
    common_band_weight: float = 3.0


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each document (``doc_id``, ``text``, ``lang``) and decide whether to keep it.

    Spark counts the byte n-grams of the *training examples*: documents that pass the base rules and the symbol
    ratio limit. Low-quality text is excluded because a model trained on it would give it low perplexity. The examples
    are split into two folds by text hash, and each document is scored by the other fold's model, which was trained on
    neither the document nor its exact duplicates. Each language gets a perplexity band from the exact quartiles of
    its examples' scores, shrunk towards the global band more strongly when it has fewer examples. A cluster of
    near-duplicates, detected by MinHash, counts once towards the quartiles so that it cannot widen the band; each of
    its rows is still scored and assessed. Scores above the band indicate noise, and scores below it boilerplate.

    Returns the document key, ``lang``, the ``METRICS``, ``base_failed``, ``perplexity`` (per byte), ``lower_band``,
    ``upper_band`` and ``kept``. The bounds are inclusive. A null ``lang`` is treated as its own language.
    An empty or null text has no perplexity and is rejected. A fold with no training examples has no bands, so only
    the base rules apply to it. Duplicate rows get the same result.
    """
    texts = select_keyed_texts(documents, col("lang").cast("string")).withColumn(
        "half", expr("pmod(version, 2)")
    )
    counts = map_partitions(
        texts.select("text", "half"),
        partial(_count_training_ngrams, rules=rules),
        kneser_ney.COUNT_SCHEMA,
    )
    with temporary_folder(documents.sparkSession, "language-models") as temp_dir:
        models = kneser_ney.fit_models(counts, rules.order, f"{temp_dir}/table")
        scored = models.apply(
            texts,
            partial(_get_block_lookup_keys, rules=rules),
            partial(_score_block, rules=rules),
            _SCORED_SCHEMA,
        )

    return _with_score_bounds(scored, rules).selectExpr(
        *DOCUMENT_KEY,
        "lang",
        *METRICS,
        "base_failed",
        "pow(2, bits) AS perplexity",
        "pow(2, low) AS lower_band",
        "pow(2, high) AS upper_band",
        "NOT base_failed AND bits IS NOT NULL AND (low IS NULL OR bits BETWEEN low AND high) AS kept",
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, preserving all their columns."""
    return exclude_documents(
        documents, assess_quality(documents, rules).where("NOT kept")
    )


def compute_metrics(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    """Compute each text's ``METRICS`` and its ``base_failed`` and ``exemplary`` (eligible for training) flags."""
    data, offsets = flatten_bytes(texts)
    in_word = ~is_space(data)
    words = hash_words(data, offsets, in_word)
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    n_words = np.diff(words.offsets)
    n_repeat_words = _count_repeated_words(words)
    n_symbols = np.array(
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": segment_sums(in_word & (data & 0xC0 != 0x80), offsets),
        "n_symbols": n_symbols,
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in raw_texts]),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "exemplary": ~base_failed & (n_symbols <= rules.max_example_symbols * n_words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Hashes) -> np.ndarray:
    windows, window_starts = hash_windows(words, _REPEAT_WIDTH)
    text_salts = np.repeat(
        mix64(np.arange(len(words.offsets) - 1)), np.diff(windows.offsets)
    )
    repeat_starts = window_starts[
        pd.Index(chain(windows.values, text_salts)).duplicated(keep=False)
    ]
    covered = np.zeros(len(words.values), bool)
    for offset in range(_REPEAT_WIDTH):
        covered[repeat_starts + offset] = True
    return segment_sums(covered, words.offsets)


def _count_training_ngrams(
    batches: Iterator[pa.RecordBatch], rules: QualityRules
) -> Iterator[Columns]:
    examples = (
        batch.filter(compute_metrics(batch["text"], rules)["exemplary"])
        for batch in slice_batches(batches)
    )
    return kneser_ney.count_ngrams(
        kneser_ney.ngrams(
            *flatten_bytes(batch["text"]), batch["half"].to_numpy(), rules.order
        )
        for batch in examples
    )


def _get_scoring_ngrams(block: pa.RecordBatch, rules: QualityRules) -> np.ndarray:
    return kneser_ney.ngrams(
        *flatten_bytes(block["text"]), 1 - block["half"].to_numpy(), rules.order
    )


def _get_block_lookup_keys(
    block: pa.RecordBatch, rules: QualityRules
) -> Iterator[np.ndarray]:
    return kneser_ney.get_lookup_keys(_get_scoring_ngrams(block, rules), rules.order)


def _score_block(block: pa.RecordBatch, lookup: Lookup, rules: QualityRules) -> Columns:
    data, offsets = flatten_bytes(block["text"])
    n_bytes = np.diff(offsets)
    bits_per_byte = kneser_ney.negative_log_likelihoods(
        _get_scoring_ngrams(block, rules), offsets, rules.order, lookup
    ) / np.maximum(n_bytes, 1)
    passthrough_columns = {
        name: block[name] for name in (*DOCUMENT_KEY, "lang", "half")
    }
    scores = {
        "bits": pa.array(bits_per_byte, mask=n_bytes == 0),
        "copy_keys": _compute_dedup_keys(data, offsets),
    }
    return {**passthrough_columns, **compute_metrics(block["text"], rules), **scores}


def _compute_dedup_keys(data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Compute the MinHash keys of each text. Texts shorter than a shingle use the sum of their word hashes."""
    words = hash_words(data, offsets, ~is_space(data))
    (hashes, shingle_offsets), _ = hash_windows(words, _SHINGLE_WORDS)
    rows_with_shingles = np.flatnonzero(np.diff(shingle_offsets))
    min_hashes = segment_sums(words.values.view(np.int64), words.offsets).view(
        np.uint64
    )
    keys = np.tile(mix64(np.arange(_COPY_KEYS)), (len(min_hashes), 1))
    for key_index in np.repeat(np.arange(_COPY_KEYS), _HASHES_PER_KEY):
        hashes = mix64(hashes)
        min_hashes[rows_with_shingles] = np.minimum.reduceat(
            hashes, shingle_offsets[rows_with_shingles]
        )
        keys[:, key_index] = chain(keys[:, key_index], min_hashes)
    return to_list_array(
        keys.view(np.int64).ravel(), np.arange(len(offsets)) * _COPY_KEYS
    )


def _deduplicate_examples(examples: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``keys`` and ``bits`` for the examples that have the lowest hash under each of their MinHash keys."""
    exploded = examples.selectExpr(
        *keys,
        "xxhash64(version, bits) AS example",
        "bits",
        "explode(copy_keys) AS copy_key",
    )
    representatives = exploded.groupBy(*keys, "copy_key").agg(
        expr("min(example) AS example"), expr("min_by(bits, example) AS bits")
    )
    return (
        representatives.groupBy(*keys, "example", "bits")
        .count()
        .where(f"count >= {_COPY_KEYS}")
        .select(*keys, "bits")
    )


def _with_score_bounds(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Add each row's ``low`` and ``high`` score bounds, in bits per byte."""
    examples = checkpoint(
        _deduplicate_examples(scored.where("exemplary"), ["half", "lang"])
    )
    with_bounds = lookup_join(
        scored,
        _compute_score_bounds(examples, ["half", "lang"], "own", rules),
        ["half", "lang"],
        "left",
    )
    with_bounds = lookup_join(
        with_bounds,
        _compute_score_bounds(examples, ["half"], "common", rules),
        ["half"],
        "left",
        lookup_rows=2,
    )
    shrinkage = (
        f"{rules.common_band_weight}D / (own.examples + {rules.common_band_weight}D)"
    )
    bound_exprs = (
        f"coalesce(own.{bound} + (common.{bound} - own.{bound}) * {shrinkage}, common.{bound}) AS {bound}"
        for bound in ("low", "high")
    )
    return with_bounds.selectExpr("*", *bound_exprs)


def _compute_score_bounds(
    examples: DataFrame, keys: list[str], output_column: str, rules: QualityRules
) -> DataFrame:
    quartiles = {f"q{i}": Quantile("bits", i / 4) for i in (1, 2, 3)}
    margin, (low, high) = f"{rules.fence}D * (q3 - q1)", (
        f"q2 + log2({factor}D)" for factor in rules.least_band
    )
    bounds_sql = f"struct(least(q1 - {margin}, {low}) AS low, greatest(q3 + {margin}, {high}) AS high, examples)"
    return summarize(examples, keys, {"examples": count("*"), **quartiles}).selectExpr(
        *keys, f"{bounds_sql} AS {output_column}"
    )
