"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The corpus and the target are each modeled as a distribution over hashed features. A document's weight is the
log-likelihood ratio of its features under the target versus the corpus. Adding Gumbel noise and taking the top-k
scores then samples documents without replacement, in proportion to the likelihood ratio. Weights and noise are
fixed-point integers in thousandths, so results do not depend on summation order.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    count_if,
    desc,
    monotonically_increasing_id,
    shiftright,
)

from fairnight.batches import Columns, map_partitions
from fairnight.execution import checkpoint, create_small_dataframe
from fairnight.llm.arrays import segment_sums
from fairnight.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from fairnight.llm.hashed_features import FeatureSpace, Vocabulary
from fairnight.llm.tasks import broadcasting, map_slices, slice_batches
from fairnight.operators.joins import lookup_join

# monotonically_increasing_id stores the row index within a partition in this many low bits, below the partition id.
_ROW_BITS = 33


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` percent (rounded down) of the documents with at least ``min_words`` words."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("The percentage to draw must be from 0 to 100")


def compute_importance_weights(
    documents: DataFrame, target: DataFrame, space: FeatureSpace = FeatureSpace()
) -> DataFrame:
    """Return the key, ``n_words``, ``n_features`` and importance ``weight`` of each document (``doc_id``, ``text``).

    All feature occurrences in both tables are counted per bucket, with add-one smoothing. A bucket's gain is the log
    ratio of its relative frequency in ``target`` to that in ``documents``, in thousandths and rounded down. A
    document's weight is the sum of its features' gains. Null or empty text has no features and a weight of 0. An empty
    target gives a uniform distribution over the buckets, and an empty corpus returns no rows. Texts are not truncated;
    other columns are ignored.
    """
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    with broadcasting(spark, Vocabulary.of(texts, space)) as vocabulary:
        corpus_counts = _count_features_by_bucket(
            texts.select("text"), vocabulary, space
        )
        target_counts = _count_features_by_bucket(
            target.select(text_or_empty("text").alias("text")), vocabulary, space
        )
        with broadcasting(
            spark, compute_bucket_gains(corpus_counts, target_counts)
        ) as gains:
            schema = "doc_id bigint, version int, n_words bigint, n_features bigint, weight bigint"
            return checkpoint(
                map_slices(
                    texts,
                    partial(_compute_batch_weights, vocabulary=vocabulary, gains=gains),
                    schema,
                )
            )


def resample(
    documents: DataFrame,
    target: DataFrame,
    space: FeatureSpace = FeatureSpace(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the output of ``compute_importance_weights`` with a ``score`` and a 1-based ``rank`` (null if not sampled).

    The noise is derived from the SHA-256 digest of ``SEED:ID``, so a sample is reproducible with any tool; a null id
    is hashed as an empty string. Ties are broken by ascending id, nulls last. Duplicate rows get the same score and
    consecutive ranks.
    """
    digest_expr = f"sha2(concat('{config.seed}:', coalesce(string(doc_id), '')), 256)"
    uniform_expr = f"(bigint(conv(left({digest_expr}, 8), 16, 10)) + 0.5D) / {2**32}D"
    scored = compute_importance_weights(documents, target, space).selectExpr(
        "*",
        f"weight + floor(-1000D * ln(-ln({uniform_expr}))) AS score",
        f"n_words >= {config.min_words} AS eligible",
    )
    # Number the rows within each range partition, then offset them by the sizes of the preceding partitions.
    sorted_df = scored.orderBy(
        desc("eligible"), desc("score"), asc_nulls_last("doc_id"), "version"
    )
    numbered = checkpoint(sorted_df.withColumn("place", monotonically_increasing_id()))
    numbered = numbered.withColumn("part", shiftright("place", _ROW_BITS))
    eligible_counts = dict(
        sorted(numbered.groupBy("part").agg(count_if("eligible")).collect())
    )
    first_ranks = zip(
        eligible_counts, itertools.accumulate(eligible_counts.values(), initial=1)
    )
    first_ranks = create_small_dataframe(
        documents.sparkSession, first_ranks, "part bigint, first_rank bigint"
    )
    rank_expr = f"first_rank + place % {1 << _ROW_BITS}"
    sample_size = sum(eligible_counts.values()) * config.percent // 100
    return lookup_join(
        numbered, first_ranks, ["part"], lookup_rows=len(eligible_counts)
    ).selectExpr(
        *DOCUMENT_KEY,
        "n_words",
        "n_features",
        "weight",
        "score",
        f"if({rank_expr} <= {sample_size}, {rank_expr}, NULL) AS rank",
    )


def select_sampled_documents(
    documents: DataFrame,
    target: DataFrame,
    space: FeatureSpace = FeatureSpace(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the documents sampled by ``resample`` with all their columns. All duplicates of a sampled row are kept."""
    sampled_keys = (
        resample(documents, target, space, config)
        .filter("rank IS NOT NULL")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return lookup_join(
        select_keyed_rows(documents), sampled_keys, DOCUMENT_KEY, "left_semi"
    ).select("row.*")


def compute_bucket_gains(
    corpus_counts: list[int], target_counts: list[int]
) -> np.ndarray:
    """Compute each bucket's gain (smoothed target-to-corpus log ratio, in thousandths) from the feature counts."""
    corpus_size, target_size = (
        float(sum(counts) + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (n_target + 1) * corpus_size / ((n_corpus + 1) * target_size)
        for n_corpus, n_target in zip(corpus_counts, target_counts)
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])


def _count_features_by_bucket(
    texts: DataFrame, vocabulary: Broadcast[Vocabulary], space: FeatureSpace
) -> list[int]:
    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        totals = np.zeros(space.buckets, np.int64)
        for batch in slice_batches(batches):
            for buckets in vocabulary.value.buckets(batch["text"]):
                totals += np.bincount(buckets.values, minlength=space.buckets)
        yield {"bucket": np.flatnonzero(totals), "count": totals[totals > 0]}

    totals = dict(
        map_partitions(texts, count_partition_features, "bucket int, count bigint")
        .groupBy("bucket")
        .sum("count")
        .collect()
    )
    return [totals.get(bucket, 0) for bucket in range(space.buckets)]


def _compute_batch_weights(
    texts: pa.RecordBatch,
    vocabulary: Broadcast[Vocabulary],
    gains: Broadcast[np.ndarray],
) -> Columns:
    ngram_buckets = vocabulary.value.buckets(texts["text"])
    return {
        **{name: texts[name] for name in DOCUMENT_KEY},
        "n_words": np.diff(ngram_buckets[0].offsets),
        "n_features": sum(np.diff(buckets.offsets) for buckets in ngram_buckets),
        "weight": sum(
            segment_sums(gains.value[buckets.values], buckets.offsets)
            for buckets in ngram_buckets
        ),
    }
