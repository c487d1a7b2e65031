"""Tests for quality metrics and the Kneser-Ney model against reference implementations. All text is synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fairnight.execution import create_small_dataframe
from fairnight.llm import hash_table, kneser_ney
from fairnight.llm.arrays import flatten_bytes
from fairnight.llm.hash_table import SortedArrays
from fairnight.llm.quality import METRICS, QualityRules, assess_quality, compute_metrics
from tests.llm.support import make_edge_case_rows, prose, table, words
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "doc_id bigint, text string, lang string"
FRAGMENTS = [*"ab#é🙂 \n\t\r\x0b\x1c\xa0\0", "x" * 8, "x" * 31]


def reference_quality_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_metrics_match_reference_counts(texts):
    metrics = compute_metrics(pa.array(["cut off", *texts])[1:], QualityRules())
    assert list(zip(*(metrics[name] for name in METRICS))) == [
        reference_quality_counts(text) for text in texts
    ]


def reference_kneser_ney_bits(train_texts, text, order):
    """Compute the negative log-likelihood in bits directly from the interpolated modified Kneser-Ney formulas."""

    def extract_ngrams(document):
        padded = b"\xff" * (order - 1) + document.encode()
        return [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]

    counts_by_order = {
        order: Counter(
            ngram for document in train_texts for ngram in extract_ngrams(document)
        )
    }
    for length in range(order - 1, 0, -1):
        counts_by_order[length] = Counter(
            ngram[1:] for ngram in counts_by_order[length + 1]
        )

    def compute_probability(ngram):
        if not ngram:
            return 1 / 256
        counts = counts_by_order[len(ngram)]
        counts_of_counts = Counter(counts.values())
        discounts = (
            0,
            *kneser_ney.estimate_discounts(
                *(counts_of_counts[count] for count in (1, 2, 3, 4))
            ),
        )
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return compute_probability(ngram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass * compute_probability(ngram[1:])
        ) / sum(context_counts)

    return -sum(math.log2(compute_probability(ngram)) for ngram in extract_ngrams(text))


def test_estimate_discounts():
    assert kneser_ney.estimate_discounts(100, 50, 20, 10) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        kneser_ney.estimate_discounts(5, 0, 0, 0)
        == kneser_ney.estimate_discounts(1, 1, 90, 1)
        == (0.5, 1.0, 1.5)
    )


def test_model_matches_reference_and_probabilities_sum_to_one(
    spark, tmp_path, monkeypatch
):
    def extract_ngrams(texts):
        return kneser_ney.ngrams(
            *flatten_bytes(pa.array(texts)), np.full(len(texts), 5), 4
        )

    monkeypatch.setattr(kneser_ney, "_TASK_GRAMS", 100)
    train_texts, eval_texts = [prose(seed, 60) for seed in range(9)] + ["", "b"], [
        prose("new", 15),
        "",
        "Q",
        "ba ###",
    ]
    partial_counts = (
        zip(*part.values())
        for part in kneser_ney.count_ngrams(
            extract_ngrams([text]) for text in train_texts
        )
    )
    counts_df = create_small_dataframe(
        spark, (row for part in partial_counts for row in part), kneser_ney.COUNT_SCHEMA
    )
    lookup = SortedArrays.of(
        kneser_ney.fit_models(counts_df, 4, str(tmp_path / "model")).shards.toArrow()
    ).lookup

    bits = kneser_ney.negative_log_likelihoods(
        extract_ngrams(eval_texts), flatten_bytes(pa.array(eval_texts))[1], 4, lookup
    )
    assert list(bits) == pytest.approx(
        [reference_kneser_ney_bits(train_texts, text, 4) for text in eval_texts],
        rel=1e-6,
    )
    for context in extract_ngrams(["ba koQ#"]) & ~0xFF:
        assert kneser_ney.ngram_probabilities(
            context | np.arange(256), 4, lookup
        ).sum() == pytest.approx(1, rel=1e-6)


def lettered(seed, count):
    """Generate words of random letters to simulate a high-perplexity language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ACDEFGHJKLMNPQRSTUVWXYZ", k=6)) for _ in range(count)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(doc_id, prose(doc_id, 120), "aa") for doc_id in range(100)]
    rows += [(doc_id, lettered(doc_id, 120), "bb") for doc_id in range(100, 200)]
    special_cases = [
        (" | ".join(words("menu", 80)), "aa"),
        (lettered("noise", 80), "aa"),
        (prose("bland", 80), "bb"),
        (prose("short", 49), "aa"),
        (prose("enough", 50), "aa"),
        (prose("long", 200_000), "aa"),
        (prose("unknown", 80), None),
        (" | ".join(words("rare", 80)), "cc"),
        (" ".join([*"abc" * 10, *(f"w{i}" for i in range(30))]), "aa"),
    ]
    rows += [(200 + i, *row) for i, row in enumerate(special_cases)]
    return table(
        spark,
        rows + [(*row, "aa") for row in make_edge_case_rows(prose("twice", 90))],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def verdicts(corpus):
    return assess_quality(corpus).collect()


def test_perplexity_bounds_depend_on_language(verdicts):
    by_id = {row.doc_id: row for row in verdicts}
    assert all(by_id[doc_id].kept for doc_id in (*range(200), 204, 205, 206, -4, None))
    assert not any(
        by_id[doc_id].kept or by_id[doc_id].base_failed for doc_id in (200, 201, 202)
    )
    assert (
        by_id[201].perplexity > by_id[201].upper_band
        and by_id[202].perplexity < by_id[202].lower_band
    )
    assert by_id[207].upper_band is not None
    assert (by_id[208].n_words, by_id[208].n_repeat_words, by_id[208].base_failed) == (
        60,
        30,
        False,
    )
    assert all(
        by_id[doc_id].base_failed and not by_id[doc_id].kept
        for doc_id in (203, -1, -2, -3)
    )
    assert by_id[-1].perplexity is None


def test_metrics_cover_full_text_of_every_row(corpus, verdicts):
    expected = [
        (row.doc_id, *reference_quality_counts(row.text)) for row in corpus.collect()
    ]
    assert_same_rows(
        [(row.doc_id, *(row[name] for name in METRICS)) for row in verdicts], expected
    )


@pytest.mark.parametrize("head", [0, 20_000])
def test_sharded_model_matches_broadcast_model(
    corpus, verdicts, as_if_huge, monkeypatch, head
):
    monkeypatch.setattr(hash_table, "BROADCAST_ENTRIES", head)
    monkeypatch.setattr(hash_table, "SHARD_ENTRIES", 100_000)
    monkeypatch.setattr(hash_table, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(hash_table, "TASK_BLOCKS", 4)
    assert_same_rows(assess_quality(corpus).collect(), verdicts)


def test_near_duplicates_are_all_scored_and_kept(spark):
    # A third of the rows are single-word edits of the same clean text. The noise is synthetic.
    base_words = words("copied", 60)
    near_duplicates = [
        " ".join([*base_words[: n % 60], f"edit{n}", *base_words[n % 60 + 1 :]])
        for n in range(160)
    ]
    clean_docs = [
        (text, "aa")
        for text in (*(prose(seed, 120) for seed in range(300)), *near_duplicates)
    ]
    noisy_docs = [
        (prose(seed, 120)[::-1], lang)
        for seed, lang in enumerate(("aa", "aa", "rare", None))
    ]
    noisy_docs = [
        (f"{prose(text, 150)} {text} {'#' * 30}", lang) for text, lang in noisy_docs
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(clean_docs + noisy_docs)]
    results = assess_quality(table(spark, rows, SCHEMA)).collect()
    assert len(results) == len(rows) and all(
        row.perplexity and not row.base_failed for row in results
    )
    assert sorted(row.doc_id for row in results if not row.kept) == list(
        range(len(clean_docs), len(rows))
    )


def test_near_duplicates_do_not_widen_perplexity_bounds(spark):
    # A third of the rows are near-duplicates, with much lower perplexity than the rest. The noise is synthetic.
    base_words = lettered("copied", 60).split()
    near_duplicates = [
        " ".join(
            [*base_words[: n % 60], lettered(f"edit{n}", 1), *base_words[n % 60 + 1 :]]
        )
        for n in range(160)
    ]
    noisy_texts = [
        f"{lettered(f'noise{n}', 80)} {lettered(n, 40).lower()} {'#' * 20}"
        for n in range(6)
    ]
    texts = [*(lettered(n, 120) for n in range(300)), *noisy_texts, *near_duplicates]
    result_df = assess_quality(
        table(spark, [(n, text, "bb") for n, text in enumerate(texts)], SCHEMA)
    )
    actual = collect_tuples(
        result_df.filter("doc_id < 306"), "doc_id", "base_failed", "kept"
    )
    assert actual == [(n, False, n < 300) for n in range(306)]


def reference_outlier_bounds(bits):
    q1, q2, q3 = np.quantile(bits, [0.25, 0.5, 0.75])
    return np.array(
        [min(q1 - 3 * (q3 - q1), q2 - math.log2(3)), max(q3 + 3 * (q3 - q1), q2 + 1)]
    )


@pytest.mark.parametrize(
    "sizes", [(1, 6), (1, 8, 30, 90)], ids=["tiny corpus", "rare and common languages"]
)
def test_perplexity_bounds_match_reference_for_any_sample_size(spark, sizes):
    generators = [(size, lettered if size == 8 else prose) for size in sizes]
    docs = [
        (generate(f"{size} {i}", 60 + i), str(size))
        for size, generate in generators
        for i in range(size)
    ]
    rows = [
        (doc_id, *doc)
        for doc_id, doc in enumerate(
            [*docs, (" | ".join(words("menu", 80)), "no example")]
        )
    ]
    results = assess_quality(table(spark, rows, SCHEMA)).collect()
    for row in results:
        fold_rows = [
            other
            for other in results
            if other.version % 2 == row.version % 2 and other.lang != "no example"
        ]
        lang_bits = np.log2(
            [other.perplexity for other in fold_rows if other.lang == row.lang]
        )
        pooled_bounds = reference_outlier_bounds(
            np.log2([other.perplexity for other in fold_rows])
        )
        lower, upper = 2 ** (
            (len(lang_bits) * reference_outlier_bounds(lang_bits) + 3 * pooled_bounds)
            / (len(lang_bits) + 3)
            if len(lang_bits)
            else pooled_bounds
        )
        assert (row.lower_band, row.upper_band) == pytest.approx((lower, upper))
        assert row.kept == (lower <= row.perplexity <= upper)


def test_perplexity_bounds_are_inclusive(spark):
    corpus_df = table(spark, [(1, prose(1, 60), None), (2, "few words", None)], SCHEMA)
    valid_row, short_row = sorted(
        assess_quality(corpus_df, QualityRules(least_band=(1, 1))).collect()
    )
    assert (
        valid_row.lower_band == valid_row.perplexity == valid_row.upper_band
        and valid_row.kept
        and not short_row.kept
    )


def test_lookup_partitions_scale_with_corpus_size(spark, tmp_path):
    model = hash_table.HashTable.build(
        spark.range(9).selectExpr("id AS key", "id AS value"), 9, str(tmp_path / "t")
    )
    for num_tasks in (1, 5):
        block = hash_table._serialize_block(pa.record_batch({"key": [3, 99]}))[
            "content"
        ][0]
        blocks_df = (
            spark.range(num_tasks * hash_table.TASK_BLOCKS - 1)
            .toDF("block")
            .withColumn("content", lit(block))
        )
        result_df = model.answers(blocks_df, lambda batch: [batch["key"].to_numpy()])
        assert (
            result_df.rdd.getNumPartitions() == num_tasks
            and collect_tuples(result_df, "values") == [([3.0],)] * blocks_df.count()
        )


def test_large_model_head_is_bounded_and_contains_frequent_ngrams(
    spark, tmp_path, monkeypatch
):
    def extract_ngrams(*texts):
        return kneser_ney.ngrams(
            *flatten_bytes(pa.array(texts)), np.zeros(len(texts)), 3
        )

    common_text = "0123456789" * 200
    rare_text = lettered("rare", 100)
    counts_df = create_small_dataframe(
        spark,
        zip(*np.unique(extract_ngrams(common_text, rare_text), return_counts=True)),
        kneser_ney.COUNT_SCHEMA,
    )
    monkeypatch.setattr(hash_table, "SHARD_ENTRIES", 1000)
    monkeypatch.setattr(hash_table, "BROADCAST_ENTRIES", 100)
    model = kneser_ney.fit_models(counts_df, 3, str(tmp_path / "model"))
    head = model.head()
    full_table = SortedArrays.of(model.shards.toArrow())
    assert model.shard_count > 1 and 90 < len(head.hashes) <= 100 < model.size / 10
    keys = np.concatenate(
        list(kneser_ney.get_lookup_keys(extract_ngrams(common_text)[10:], 3))
    )
    assert head.lookup(keys, -1).tolist() == full_table.lookup(keys, -2).tolist()
