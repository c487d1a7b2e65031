"""Check toxicity scores on held-out data and against two reference models. Texts and insults are synthetic."""

import itertools
import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from fairnight.llm import hash_table
from fairnight.llm.toxicity import ToxicitySettings, fit_toxicity
from tests.llm.support import documents, make_edge_case_rows, prose, table, words
from tests.support import assert_same_rows, collect_by_key, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("grobnik", "zarfling", "müffel")


def text(seed, is_toxic):
    """Generate a text. Both classes use ``get`` and ``lost`` equally often, but only toxic texts as a bigram."""
    rng, tokens = random.Random(seed), words(seed, 80)
    if is_toxic:
        phrases = rng.choice(
            [["get lost"], [*rng.choices(INSULTS, k=2), "get", "lost"]]
        )
    else:
        phrases = ["get ba", "ba lost"]
    for phrase in phrases:
        tokens.insert(rng.randrange(80), phrase)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, text(doc_id, doc_id % 5 == 0)) for doc_id in range(600)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    labels += [(0, 1), (1, None), (None, 1), (9999, 1), (-1, 0), (-4, 0), (2, 7)]
    return fit_toxicity(
        documents(spark, rows + make_edge_case_rows(prose(1, 30))),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_texts_by_unigrams_and_bigrams(spark, model):
    held_out_df = documents(
        spark, [(doc_id, text(doc_id, doc_id % 2)) for doc_id in range(1000, 1200)]
    )
    scored = model.score(held_out_df).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in scored) >= 196
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )


def test_scoring_is_invariant_to_case_punctuation_and_length(spark, model):
    original = f"{prose(1, 30)} müffel {prose(2, 30)} grobnik tu"
    perturbed = (
        original.upper()
        .replace(" ", "!! ")
        .replace("GROBNIK", "“GROBNIK”")
        .replace("MÜFFEL", "¡MÜFFEL")
    )
    scored = collect_by_key(
        model.score(
            documents(
                spark, enumerate([original, perturbed, " ".join([original] * 5000)])
            )
        ),
        "doc_id",
    )
    assert scored[0].predicted == 1 and scored[1].score == scored[0].score
    assert scored[2].log_ratio == pytest.approx(scored[0].log_ratio, abs=1e-3)


def test_edge_case_scores_match_with_and_without_broadcast(spark, model, monkeypatch):
    corpus_df = documents(spark, make_edge_case_rows("you zarfling"))
    scored = collect_tuples(model.score(corpus_df), "doc_id", "predicted", "score")
    assert_same_rows(
        [row[:2] for row in scored],
        [(-1, 0), (-2, 0), (-3, 0), (-4, 0), (-4, 1), (-4, 1), (None, 1)],
    )
    assert [score for doc_id, _, score in scored if doc_id in (-1, -2, -3)] == [0.0] * 3
    monkeypatch.setattr(hash_table, "BROADCAST_ENTRIES", -1)
    assert (
        collect_tuples(model.score(corpus_df), "doc_id", "predicted", "score") == scored
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 1)]])
def test_scores_are_zero_when_a_class_has_no_training_text(spark, labels):
    corpus_df = documents(spark, [(1, "grobnik"), (2, None)])
    model = fit_toxicity(
        corpus_df,
        table(spark, labels, LABELS_SCHEMA),
        ToxicitySettings(max_class_documents=1),
    )
    assert collect_tuples(model.score(corpus_df), "doc_id", "score") == [
        (1, 0.0),
        (2, 0.0),
    ]


def fit_reference_models(toxic_texts, non_toxic_texts):
    """Fit a bigram model per class directly from the formulas. Return the probability function and vocabulary."""

    def select_and_discount(counters):
        totals, selected = [counter.total() for counter in counters], set()
        for key, count in sum(counters, Counter()).items():
            rates = [counter[key] / total for counter, total in zip(counters, totals)]
            g_stat = sum(
                2 * c[key] * math.log(rate * sum(totals) / count)
                for c, rate in zip(counters, rates)
                if rate
            )
            selected |= (
                {key} if max(rates) >= 3 * min(rates) and g_stat >= 10.83 else set()
            )
        return [
            Counter({key: max(counter[key] - 0.75, 0) for key in selected})
            for counter in counters
        ]

    corpora = toxic_texts, non_toxic_texts
    bigrams = [
        Counter(
            pair
            for text in corpus
            for pair in set(itertools.pairwise(["", *text.split()]))
        )
        for corpus in corpora
    ]
    continuation_counts = [Counter(word for _, word in counts) for counts in bigrams]
    context_counts = [
        Counter(previous for previous, _ in counts.elements()) for counts in bigrams
    ]
    class_bigrams = select_and_discount(bigrams)
    class_unigrams = select_and_discount(continuation_counts)
    shared = sum(continuation_counts, Counter()) - sum(class_unigrams, Counter())

    def probability(class_idx, previous, word):
        n_bigrams = len(bigrams[class_idx])
        context_count = context_counts[class_idx][previous] or 1
        backoff_mass = 1 - class_unigrams[class_idx].total() / n_bigrams
        p_unigram = (
            class_unigrams[class_idx][word] / n_bigrams
            + backoff_mass * (shared[word] or 1e-9) / shared.total()
        )
        weight = (
            1
            - sum(
                n
                for (first, _), n in class_bigrams[class_idx].items()
                if first == previous
            )
            / context_count
        )
        return (
            class_bigrams[class_idx][previous, word] / context_count
            + weight * p_unigram
        )

    return probability, list(shared)


def test_log_ratio_matches_normalized_reference_models(spark):
    texts = [text(doc_id, doc_id < 60) for doc_id in range(200)]
    labels_df = table(
        spark, [(doc_id, int(doc_id < 60)) for doc_id in range(200)], LABELS_SCHEMA
    )
    probability, vocabulary = fit_reference_models(texts[:60], texts[60:])
    for class_idx, previous in itertools.product(
        (0, 1), ("", "get", "ba", "grobnik", "unheard")
    ):
        assert sum(
            probability(class_idx, previous, word) for word in vocabulary
        ) == pytest.approx(1)

    def log_ratio(text):
        bigrams = list(itertools.pairwise(["", *text.split()]))
        return sum(
            math.log(probability(0, *bigram) / probability(1, *bigram))
            for bigram in bigrams
        ) / len(bigrams)

    eval_texts = [
        *(text(seed, seed % 2) for seed in range(1000, 1010)),
        "get lost",
        "unheard zarfling",
    ]
    scored_df = fit_toxicity(documents(spark, enumerate(texts)), labels_df).score(
        documents(spark, enumerate(eval_texts))
    )
    assert_same_rows(
        collect_tuples(scored_df, "doc_id", "log_ratio"),
        enumerate(map(log_ratio, eval_texts)),
        tolerance=1e-6,
    )


def test_score_at_threshold_is_classified_as_toxic(spark, model):
    scored_df = replace(model, slope=0.0, intercept=0.0).score(
        documents(spark, [(1, "ba")])
    )
    assert collect_tuples(scored_df, "score", "predicted") == [(0.5, 1)]
