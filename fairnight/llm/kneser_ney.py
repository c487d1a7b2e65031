"""Byte n-gram language models with interpolated, modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Byte-level models need no vocabulary or word boundaries, so they work for any writing system. They also avoid hot
keys: a context has at most 256 continuations, and an n-gram at most 256 predecessors. No pruning is applied.

Each n-gram is packed into one integer: its bytes in the low bits (last byte least significant), its length from
bit 56, and its model id from bit 60. Bit 59 flags a context key for n-grams of that length, with the last byte zeroed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, element_at, expr, lit, shiftright, when

from fairnight.batches import Columns
from fairnight.execution import row_count, materialize_parquet, union_all
from fairnight.llm.arrays import find_run_starts, segment_sums
from fairnight.llm.hash_table import HashTable, Lookup
from fairnight.sources.files import temporary_folder

MAX_ORDER = 7
COUNT_SCHEMA = "gram bigint, count bigint"

_LENGTH, _CONTEXT, _MODEL = 56, 59, 60
# Start-of-text padding. This byte never occurs in UTF-8.
_START_SYMBOL = 0xFF
# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# A task flushes its partial counts to Spark once it has buffered this many.
_TASK_GRAMS = 1_000_000


def ngrams(
    data: np.ndarray, offsets: np.ndarray, model_ids: np.ndarray, order: int
) -> np.ndarray:
    """Return the packed n-gram ending at each byte of the texts. ``model_ids`` holds one id below 8 per text."""
    lengths = np.diff(offsets)
    padded = np.concatenate([np.zeros(7, np.uint8), data, np.zeros(1, np.uint8)])
    grams = np.ndarray(len(data), ">i8", padded, strides=(1,)).astype(np.int64)
    grams &= (1 << 8 * order) - 1
    for prefix_len in range(1, order):
        start_padding = (
            int.from_bytes([_START_SYMBOL] * (order - prefix_len)) << 8 * prefix_len
        )
        grams[offsets[:-1][lengths >= prefix_len] + prefix_len - 1] |= start_padding
    grams |= np.repeat(model_ids.astype(np.int64) << _MODEL | order << _LENGTH, lengths)
    return grams


def count_ngrams(gram_arrays: Iterable[np.ndarray]) -> Iterator[Columns]:
    """Pre-aggregate n-gram counts within a task in bounded memory. An n-gram may be emitted more than once."""
    pending: list[tuple[np.ndarray, np.ndarray]] = []
    for grams in gram_arrays:
        pending.append(np.unique(grams, return_counts=True))
        if sum(len(unique_grams) for unique_grams, _ in pending[1:]) > _TASK_GRAMS:
            pending = [_add_up(pending)]
        if len(pending[0][0]) > _TASK_GRAMS:
            yield dict(zip(("gram", "count"), pending.pop(0)))
    if pending:
        yield dict(zip(("gram", "count"), _add_up(pending)))


def fit_models(counts: DataFrame, order: int, folder: str) -> HashTable:
    """Fit the models from partial ``counts`` of their highest-order n-grams and write them to a new folder.

    The returned table maps each n-gram to its discounted probability and each context to its backoff weight.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    with temporary_folder(counts.sparkSession, "ngrams") as scratch:
        highest_order = materialize_parquet(
            counts.groupBy("gram").agg(F.sum("count").alias("count")), scratch
        )
        levels = [highest_order.withColumn("uses", col("count"))]
        for length in range(order - 1, 0, -1):
            # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
            suffix = (
                col("gram").bitwiseAND(~(0xFF << 8 * length)) - (1 << _LENGTH)
            ).alias("gram")
            levels.append(
                levels[-1]
                .groupBy(suffix)
                .agg(F.count("*").alias("count"), F.sum("uses").alias("uses"))
            )
        lower_orders = (
            [materialize_parquet(union_all(levels[1:]), scratch)] if order > 1 else []
        )
        entries = _smooth_counts(union_all([levels[0], *lower_orders]))
        return HashTable.build(
            entries, 2 * sum(map(row_count, [highest_order, *lower_orders])), folder
        )


def negative_log_likelihoods(
    grams: np.ndarray, offsets: np.ndarray, order: int, lookup: Lookup
) -> np.ndarray:
    """Compute each text's negative base-2 log-likelihood from a flat array of n-grams with per-text offsets."""
    encoded = pa.array(grams).dictionary_encode()
    neg_log_probs = -np.log2(
        ngram_probabilities(encoded.dictionary.to_numpy(), order, lookup)
    )
    return segment_sums(neg_log_probs[encoded.indices.to_numpy()], offsets)


def ngram_probabilities(grams: np.ndarray, length: int, lookup: Lookup) -> np.ndarray:
    """Return the probability of each n-gram's last byte given its context. An empty model gives a uniform 1/256."""
    if length == 0:
        return np.full(len(grams), 1 / 256)
    suffixes, inverse = np.unique(_to_lower_order(grams, length), return_inverse=True)
    return (
        lookup(grams, 0.0)
        + lookup(_contexts(grams), 1.0)
        * ngram_probabilities(suffixes, length - 1, lookup)[inverse]
    )


def get_lookup_keys(grams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield all keys that ``ngram_probabilities`` looks up for these n-grams."""
    for length in range(order, 0, -1):
        grams = pa.array(grams).unique().to_numpy()
        yield from (grams, _contexts(grams))
        grams = _to_lower_order(grams, length)


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    counts_of_counts = (n1, n2, n3, n4)
    if not all(counts_of_counts):
        return _DEFAULT_DISCOUNTS
    base = n1 / (n1 + 2 * n2)
    discounts = tuple(
        k - (k + 1) * base * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _to_lower_order(grams: np.ndarray, length: int) -> np.ndarray:
    return (grams & ~(0xFF << 8 * (length - 1))) - (1 << _LENGTH)


def _contexts(grams: np.ndarray) -> np.ndarray:
    return grams & ~0xFF | 1 << _CONTEXT


def _add_up(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    starts = find_run_starts(grams)
    return grams[starts], np.add.reduceat(counts[order], starts)


def _smooth_counts(counts: DataFrame) -> DataFrame:
    # A level is a (model, n-gram length) pair, so fewer than 128 rows are collected.
    counts = counts.withColumn("level", shiftright("gram", _LENGTH).cast("int"))
    level_stats = (
        counts.groupBy("level")
        .agg(*(count_if(col("count") == count) for count in (1, 2, 3, 4)))
        .collect()
    )
    discount = lit(0.0)
    for level, *counts_of_counts in level_stats:
        level_discount = element_at(
            lit(list(estimate_discounts(*counts_of_counts))),
            expr("int(least(count, 3))"),
        )
        discount = when(col("level") == level, level_discount).otherwise(discount)

    context = col("gram").bitwiseAND(~0xFF).bitwiseOR(1 << _CONTEXT)
    smoothed = counts.withColumns(
        {"discount": discount, "context": context}
    ).selectExpr(
        "struct(gram AS key, (count - discount) / sum(count) OVER (PARTITION BY context) AS value, uses) AS own",
        """struct(context AS key, sum(discount) OVER (PARTITION BY context) / sum(count) OVER (PARTITION BY context)
           AS value, sum(uses) OVER (PARTITION BY context) AS uses) AS weight""",
        "gram = min(gram) OVER (PARTITION BY context) AS leads",
    )
    return smoothed.selectExpr("inline(if(leads, array(own, weight), array(own)))")
