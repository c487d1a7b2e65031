"""Toxicity scoring with two Kneser-Ney word-bigram models, one trained on toxic text and one on ordinary text.

Each class models the probability of word ``w`` following word ``v`` as ::

    P(w | v) = (count(v, w) - D) / count(v) + weight(v) * Q(w)
    Q(w)     = (predecessors(w) - D) / all predecessors + weight * S(w)

Class-specific counts are kept only for *discriminative* n-grams, whose frequency differs significantly between the
classes (significance-based selection, Moore and Quirk, 2009). The probability mass of all other n-grams goes to the
backoff weights, and ``S`` pools the predecessor counts removed from both classes. Both models therefore estimate rare
n-grams from the same shared counts, so those n-grams do not bias the likelihood ratio.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    lit,
    make_valid_utf8,
    xxhash64,
)

from fairnight.batches import Columns
from fairnight.execution import (
    new_scratch_path,
    row_count,
    materialize_parquet,
    union_all,
)
from fairnight.llm.arrays import flatten_bytes, parent_indices, segment_sums
from fairnight.llm.corpus import select_keyed_texts
from fairnight.llm.hash_table import HashTable, Lookup
from fairnight.llm.hashing import Hashes, chain, mix64, hash_words
from fairnight.llm.tasks import map_slices
from fairnight.operators.joins import lookup_join
from fairnight.sources.files import temporary_folder

CLASSES = ("toxic", "ordinary")
_CALIBRATION_PENALTY = 1e-3


@dataclass(frozen=True)
class ToxicitySettings:
    """Training parameters for the toxicity models."""

    # Maximum number of labelled training documents per class, sampled by a hash of their id.
    max_class_documents: int = 10_000
    discount: float = 0.75
    # An n-gram is discriminative if its G statistic reaches this threshold (10.83 corresponds to p = 0.001) ...
    min_evidence: float = 10.83
    # ... and it is at least this many times as frequent in one class as in the other.
    min_ratio: float = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """The log-likelihood ratio of the two models, with a logistic calibration that maps it to a probability."""

    # Non-zero adjustments to ``base_ratio`` for words, predecessors and bigrams.
    ratios: HashTable
    base_ratio: float
    slope: float = 0.0
    intercept: float = -math.inf

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each document (``doc_id``, ``text``) using only its text.

        Returns ``doc_id``, ``log_ratio`` (toxic minus ordinary log-likelihood, per word), ``score`` (the
        probability of being toxic) and ``predicted`` (1 if the score is at least 0.5). Text that is null or has no
        words gets a null ratio and a score of 0. Identical texts get identical scores.
        """
        log_odds = lit(self.slope) * col("log_ratio") + lit(self.intercept)
        score = coalesce(1 / (1 + exp(-log_odds)), lit(0.0))
        scored = self.log_ratios(select_keyed_texts(documents), "doc_id").withColumn(
            "score", score
        )
        return scored.withColumn("predicted", expr("int(score >= 0.5)"))

    def log_ratios(self, texts: DataFrame, carried: str) -> DataFrame:
        """Compute the ``log_ratio`` of each text, passing through the integer column named by ``carried``."""
        score_batch = partial(_log_ratios, base_ratio=self.base_ratio, carried=carried)
        return self.ratios.apply(
            _sanitize_utf8(texts, carried),
            _block_keys,
            score_batch,
            f"{carried} bigint, log_ratio double",
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Labels with a null value, a null id or no matching document are ignored. Duplicate texts are counted once, as toxic
    if any copy is labelled toxic. If either class has no examples, the model scores every text 0.
    """
    spark = documents.sparkSession
    with temporary_folder(spark, "toxicity") as scratch:
        valid_labels = (
            labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
            .where("toxic IN (0, 1)")
            .dropna()
        )
        valid_labels = materialize_parquet(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), scratch
        )
        examples = materialize_parquet(
            _training_examples(documents, valid_labels, settings.max_class_documents),
            scratch,
        )
        bigrams = map_slices(
            _sanitize_utf8(examples, "toxic"),
            _distinct_bigrams_per_text,
            "previous bigint, word bigint, label int",
        )
        count_exprs = expr("sum(label) AS toxic"), expr("sum(1 - label) AS ordinary")
        bigram_counts = materialize_parquet(
            bigrams.groupBy("previous", "word").agg(*count_exprs), scratch
        )

        entries, base_ratio = _compare_models(bigram_counts, settings, scratch)
        ratios = HashTable.build(
            entries, row_count(entries), new_scratch_path(spark, "toxicity-model")
        )
        model = ToxicityModel(ratios, base_ratio)
        # Reapply the limit, since documents that share an id could exceed the maximum number of examples.
        scored = (
            model.log_ratios(examples, "toxic")
            .dropna()
            .orderBy(xxhash64("log_ratio"), "toxic")
        )
        scored = scored.limit(2 * settings.max_class_documents).toArrow()
        toxic_prior = valid_labels.agg(avg("toxic")).first()[0]

    is_toxic = scored["toxic"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return model
    slope, intercept = _fit_calibration(
        scored["log_ratio"].to_numpy(), is_toxic, toxic_prior
    )
    return replace(model, slope=slope, intercept=intercept)


def _training_examples(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    samples = (
        labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = lookup_join(
        select_keyed_texts(documents),
        union_all(samples),
        ["doc_id"],
        lookup_rows=2 * max_per_class,
    )
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _sanitize_utf8(texts: DataFrame, carried: str) -> DataFrame:
    return texts.select(carried, make_valid_utf8("text").alias("text"))


def _words(texts: pa.Array) -> tuple[Hashes, np.ndarray]:
    """Return hashes of the lowercased words, without punctuation, and of their predecessors (0 at the start of a text)."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # In UTF-8, Latin-1 symbols start with C2, while dashes, quotation marks and wide spaces start with E2 80.
    for is_start, size in (
        (data == 0xC2, 2),
        ((data[:-1] == 0xE2) & (data[1:] == 0x80), 3),
    ):
        in_word[np.flatnonzero(is_start)[:, None] + np.arange(size)] = False
    words = hash_words(data, offsets, in_word)
    previous = np.concatenate([np.zeros(1, np.uint64), words.values])
    previous[words.offsets] = 0
    return words, previous[:-1]


def _distinct_bigrams_per_text(examples: pa.RecordBatch) -> Columns:
    """Return each text's distinct bigrams, so repetition within one text cannot make an n-gram discriminative."""
    words, previous = _words(examples["text"])
    text_indices = parent_indices(words.offsets)
    is_first = ~pd.Index(
        chain(chain(previous, words.values), mix64(text_indices))
    ).duplicated()
    return {
        "previous": previous[is_first].view(np.int64),
        "word": words.values[is_first].view(np.int64),
        "label": examples["toxic"].take(text_indices[is_first]),
    }


def _is_discriminative(
    toxic_total: int, ordinary_total: int, settings: ToxicitySettings
) -> str:
    """Build a SQL predicate testing whether the ``toxic`` and ``ordinary`` counts deviate from the ratio of their totals."""
    if not toxic_total or not ordinary_total:
        return "false"
    toxic_fraction = toxic_total / (toxic_total + ordinary_total)
    g_terms = (
        f"if({name} = 0, 0D, {name} * ln({name} / ((toxic + ordinary) * {expected}D)))"
        for name, expected in zip(CLASSES, (toxic_fraction, 1 - toxic_fraction))
    )
    rates = f"toxic / {toxic_total}D, ordinary / {ordinary_total}D"
    meets_min_ratio = f"greatest({rates}) >= {settings.min_ratio}D * least({rates})"
    return (
        f"{meets_min_ratio} AND 2 * ({' + '.join(g_terms)}) >= {settings.min_evidence}D"
    )


def _fit_unigram_models(
    bigrams: DataFrame, settings: ToxicitySettings, scratch: str
) -> tuple[DataFrame, float]:
    """Return ``Q(w)`` per class (``toxic_lower``, ``ordinary_lower``) and the log ratio for non-discriminative words."""
    predecessor_counts = (expr(f"count_if({name} > 0) AS {name}") for name in CLASSES)
    words = materialize_parquet(
        bigrams.groupBy("word").agg(*predecessor_counts), scratch
    )
    totals = words.agg(*(F.sum(name).alias(name) for name in CLASSES)).first()
    discounted = {
        name: f"if(telling, greatest({name} - {settings.discount}D, 0), 0)"
        for name in CLASSES
    }
    words = words.withColumn(
        "telling", expr(_is_discriminative(*totals, settings))
    ).selectExpr(
        "word",
        "telling",
        f"toxic + ordinary - {' - '.join(discounted.values())} AS shared",
        *(f"{discounted[name]} / {totals[name] or 1} AS {name}" for name in CLASSES),
    )
    masses = words.agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in (*CLASSES, "shared"))
    ).first()
    unigram_probs = (
        f"{name} + {1 - masses[name]}D * shared / {masses.shared or 1}D AS {name}_lower"
        for name in CLASSES
    )
    return words.selectExpr("word", "telling", *unigram_probs), math.log(
        (1 - masses.toxic) / (1 - masses.ordinary)
    )


def _compare_models(
    bigrams: DataFrame, settings: ToxicitySettings, scratch: str
) -> tuple[DataFrame, float]:
    """Decompose the log ratio of the two models into additive lookup entries and a base ratio.

    A word is keyed by its hash, a predecessor by the bitwise complement of its hash, and a bigram by the word key
    XORed with the left-shifted predecessor key.
    """
    words, base_ratio = _fit_unigram_models(bigrams, settings, scratch)
    discriminative = bigrams.where(
        _is_discriminative(*bigrams.agg(*map(F.sum, CLASSES)).first(), settings)
    )
    contexts = bigrams.groupBy("previous").agg(
        *(expr(f"greatest(sum({c}), 1) AS {c}_total") for c in CLASSES)
    )
    discounted = {
        name: expr(f"greatest({name} - {settings.discount}D, 0) / {name}_total")
        for name in CLASSES
    }
    probs = materialize_parquet(
        discriminative.join(contexts, "previous")
        .join(words, "word")
        .withColumns(discounted),
        scratch,
    )
    backoff_weights = probs.groupBy("previous").agg(
        *(expr(f"1 - sum({name}) AS {name}_weight") for name in CLASSES)
    )

    adjustments = (
        f"log1p({name} / ({name}_weight * {name}_lower))" for name in CLASSES
    )
    entries = [
        words.where("telling").selectExpr(
            "word", f"ln(toxic_lower / ordinary_lower) - ({base_ratio}D)"
        ),
        backoff_weights.selectExpr("~previous", "ln(toxic_weight / ordinary_weight)"),
        probs.join(backoff_weights, "previous").selectExpr(
            "word ^ shiftleft(~previous, 1)", " - ".join(adjustments)
        ),
    ]
    return (
        materialize_parquet(
            union_all(df.toDF("key", "value") for df in entries), scratch
        ),
        base_ratio,
    )


def _keys(words: Hashes, previous: np.ndarray) -> tuple[np.ndarray, ...]:
    return words.values, ~previous, words.values ^ ~previous << np.uint64(1)


def _block_keys(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    return _keys(*_words(block["text"]))


def _log_ratios(
    block: pa.RecordBatch, lookup: Lookup, base_ratio: float, carried: str
) -> Columns:
    words, previous = _words(block["text"])
    word_counts = np.diff(words.offsets)
    adjustments = sum(lookup(keys, 0.0) for keys in _keys(words, previous))
    ratios = base_ratio + segment_sums(adjustments, words.offsets) / np.maximum(
        word_counts, 1
    )
    return {
        carried: block[carried],
        "log_ratio": pa.array(ratios, mask=word_counts == 0),
    }


def _fit_calibration(
    ratios: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> tuple[float, float]:
    """Fit the slope and intercept of the log-odds, reweighting the classes to match the overall label distribution."""
    centre = np.median(ratios[~is_toxic])
    scale = abs(np.median(ratios[is_toxic]) - centre) or ratios.std()
    scale = max(scale, 1e-6)
    design = np.column_stack([(ratios - centre) / scale, np.ones(len(ratios))])
    weights = np.where(
        is_toxic, toxic_prior / is_toxic.sum(), (1 - toxic_prior) / (~is_toxic).sum()
    )
    penalty = np.diag([_CALIBRATION_PENALTY * min(toxic_prior, 1 - toxic_prior), 0.0])

    # Each iteration minimizes a quadratic upper bound on the loss (Jaakkola and Jordan, 2000), so it cannot overshoot.
    coefficients = np.zeros(2)
    for _ in range(500):
        log_odds = np.maximum(np.abs(design @ coefficients), 1e-6)
        curvature = weights * np.tanh(log_odds / 2) / (2 * log_odds)
        coefficients = np.linalg.solve(
            (design.T * curvature) @ design + penalty,
            design.T @ (weights * (is_toxic - 0.5)),
        )
    return float(coefficients[0] / scale), float(
        coefficients[1] - coefficients[0] * centre / scale
    )
