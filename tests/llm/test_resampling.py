"""Check hash buckets against zlib, and weights, scores and ranks against a pure Python reference."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairnight.llm.hashed_features import FeatureSpace, Vocabulary, update_crc32
from fairnight.llm.resampling import SamplingConfig, select_sampled_documents, resample
from tests.llm.support import documents, make_edge_case_rows, prose, table
from tests.support import assert_same_rows, collect_tuples


def features(text, max_words):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return [
        b" ".join(words[i : i + size])
        for size in range(1, max_words + 1)
        for i in range(len(words) - size + 1)
    ]


def reference_resample(rows, target_texts, space, config):
    """Return the ID, feature count, weight, score and rank of each row."""

    def hash_features(text):
        return [
            zlib.crc32(feature) % space.buckets
            for feature in features(text, space.max_words)
        ]

    corpus_counts = Counter(
        bucket for _, text in rows for bucket in hash_features(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_features(text)
    )
    corpus_total = corpus_counts.total() + space.buckets
    target_total = target_counts.total() + space.buckets
    ratios = {
        b: (target_counts[b] + 1)
        * corpus_total
        / ((corpus_counts[b] + 1) * target_total)
        for b in corpus_counts
    }
    results = []
    for key, text in rows:
        key_hash = int(
            hashlib.sha256(
                f"{config.seed}:{'' if key is None else key}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(
            math.floor(1000 * math.log(ratios[bucket]))
            for bucket in hash_features(text)
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((key_hash + 0.5) / 2**32)))
        results.append(
            [key, len(hash_features(text)), weight, weight + gumbel_noise, None]
        )
    eligible = [
        result
        for result, (_, text) in zip(results, rows)
        if len(features(text, 1)) >= config.min_words
    ]
    eligible.sort(key=lambda result: (-result[3], result[0] is None, result[0]))
    for rank, result in enumerate(eligible[: len(eligible) * config.percent // 100], 1):
        result[4] = rank
    return results


def make_targets_df(spark, texts):
    return table(spark, zip(texts), "text string")


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 2**32 - 1), st.binary(max_size=50)), min_size=1)
)
def test_update_crc32_matches_zlib(cases):
    states, strings = zip(*cases)
    actual = update_crc32(np.array(states, np.uint32), pa.array(strings))
    assert actual.tolist() == [zlib.crc32(string, state) for state, string in cases]


def test_vocabulary_contains_most_frequent_words_and_bigrams(spark):
    texts_df = make_targets_df(spark, ["b a b a c", f"B A d {'x' * 40} " * 2, "a"])
    vocabulary = Vocabulary.of(texts_df, FeatureSpace(head_words=3, head_pairs=1))
    assert vocabulary.words.to_pylist() == [b"a", b"b", b"d"]
    assert vocabulary.states.tolist() == [
        zlib.crc32(word) for word in (b"a", b"b", b"d")
    ]
    assert vocabulary.pair_buckets.tolist() == [zlib.crc32(b"b a") % 10_000]


@pytest.mark.parametrize(
    "space",
    [
        FeatureSpace(1),
        FeatureSpace(2, 97, head_words=30, head_pairs=50),
        FeatureSpace(2, head_words=0, head_pairs=0),
    ],
    ids=["all in the head", "head and tail", "all in the tail"],
)
def test_resample_matches_reference(spark, space):
    rows = [(doc_id, prose(doc_id, doc_id)) for doc_id in range(60)]
    rows += [
        (100, prose("long", 200_000)),
        (101, f"İß_A-Z`{'é' * 90} 9\0z " * 9),
        *make_edge_case_rows(prose("twice", 40)),
    ]
    target_texts = [prose("target", 300), None, "", rows[-1][1].upper()]
    config = SamplingConfig(percent=45, seed=7)
    result_df = resample(
        documents(spark, rows), make_targets_df(spark, target_texts), space, config
    )
    expected = reference_resample(rows, target_texts, space, config)
    assert_same_rows(
        collect_tuples(result_df, "doc_id", "n_features", "weight", "score", "rank"),
        expected,
    )


def test_ranks_are_global_across_partitions_and_ties_prefer_smaller_id(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (doc_id, "the same words" if doc_id % 9 else "few") for doc_id in range(3000)
    ]
    space = FeatureSpace(1)
    config = SamplingConfig(percent=70, min_words=2)
    expected = reference_resample(rows, [], space, config)
    assert len({row[3] for row in expected if row[4]}) < sum(
        row[4] is not None for row in expected
    )
    result_df = resample(
        documents(spark, rows), make_targets_df(spark, []), space, config
    )
    assert_same_rows(
        collect_tuples(result_df, "doc_id", "n_features", "weight", "score", "rank"),
        expected,
    )


def test_selects_documents_similar_to_target(spark):
    rows = [
        (doc_id, prose(doc_id, 40) + " lemma proof" * 9 * (doc_id % 10 == 3))
        for doc_id in range(50)
    ]
    corpus_df = documents(spark, rows)
    sampled_df = select_sampled_documents(
        corpus_df,
        make_targets_df(spark, ["a lemma and its proof " * 5000]),
        FeatureSpace(1),
    )
    assert (
        sampled_df.dtypes == corpus_df.dtypes
        and collect_tuples(sampled_df, "doc_id", "text") == rows[3::10]
    )


@pytest.mark.parametrize(
    "settings", [{"max_words": 3}, {"buckets": 0}, {"head_words": 10**9}]
)
def test_feature_space_rejects_out_of_range_settings(settings):
    with pytest.raises(ValueError):
        FeatureSpace(**settings)
