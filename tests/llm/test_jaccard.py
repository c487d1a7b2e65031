"""Tests for near-duplicate clustering against an all-pairs Jaccard comparison. All text is synthetic."""

import itertools
import random

import pytest

from fairnight.execution import create_small_dataframe
from fairnight.llm import components, jaccard
from fairnight.llm.jaccard import (
    SimilarityRule,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import documents, make_edge_case_rows, prose, words
from tests.support import assert_same_rows, collect_tuples


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def reference_components(rows, width, threshold_pct):
    shingle_sets = [shingles(text, width) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            merged = clusters[i] | clusters[j]
            for index in merged:
                clusters[index] = merged
    for (doc_id, _), shingle_set, members in zip(rows, shingle_sets, clusters):
        yield doc_id, len(shingle_set), min(
            {rows[index][0] for index in members} - {None}, default=None
        )


def apply_random_edits(tokens, rng, num_edits):
    edited = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randrange(2)
    return edited


def make_near_duplicates(seed):
    """Generate texts by cumulative random edits, so that many pairs are close to the similarity threshold."""
    rng, texts = random.Random(seed), []
    for group_id in range(6):
        variants = [words((seed, group_id), rng.choice([25, 60, 120]))]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randrange(4))
            )
        texts += [" ".join(["a common opening line", *variant]) for variant in variants]
    rng.shuffle(texts)
    return texts


def assert_components_match(spark, rows, width, threshold_pct):
    result_df = cluster_near_duplicates(
        documents(spark, rows),
        SimilarityRule(width, threshold_pct / 100, counter_bits=12),
    )
    assert_same_rows(
        collect_tuples(result_df, "doc_id", "n_shingles", "component_id"),
        reference_components(rows, width, threshold_pct),
    )


def test_clusters_match_all_pairs_reference(spark):
    distinct_words = [f"w{i}" for i in range(12)]
    long_text = prose("long", 50_000)
    edge_cases = [
        " ".join(distinct_words),
        " ".join(distinct_words[:11]),
        "Two WORDS",
        "two\twords",
        "two",
        "É a b",
        "é a b",
        long_text,
    ]
    assert_components_match(
        spark,
        [
            *enumerate([*make_near_duplicates(1), *edge_cases, f"{long_text} more"]),
            *make_edge_case_rows(prose(1, 30)),
        ],
        3,
        90,
    )


def test_clusters_match_reference_without_broadcast_joins(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(jaccard, "TASK_PAIRS", 3)
    monkeypatch.setattr(jaccard, "TILE_SIDE", 3)
    assert_components_match(
        spark,
        [*enumerate(make_near_duplicates(2)), *make_edge_case_rows(prose(1, 30))],
        5,
        80,
    )


def test_shared_candidate_group_does_not_imply_similarity(spark):
    # The first three texts have the same rare words and length, but only the second and third share enough common words.
    common_words = [f"c{i}" for i in range(20)]
    texts = [
        ["r1", "r2", "r3", *common_words[start : start + 7]] for start in (0, 10, 11)
    ]
    texts += [[*common_words, *words(seed, 40)] for seed in range(6)]
    assert_components_match(spark, list(enumerate(map(" ".join, texts))), 1, 80)


@pytest.fixture
def compared(monkeypatch):
    """Record how many distinct candidate pairs survive pruning to be materialized in each ``_links`` call."""
    pair_counts, original_links = [], jaccard._links

    def links_spy(pairs, **kwargs):
        pair_counts.append(pairs.distinct().count())
        return original_links(pairs, **kwargs)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    return pair_counts


def test_tiled_bitmap_filter_prunes_template_variants(spark, compared, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SIDE", 40)
    rng = random.Random(3)
    template = [f"t{pos}" for pos in range(150)]
    variants = [
        [word + rng.choice("ab") * (pos % 10 == 5) for pos, word in enumerate(template)]
        for _ in range(400)
    ]
    assert_components_match(spark, list(enumerate(map(" ".join, variants))), 3, 90)
    center_pair_count, cross_component_pair_count = compared
    assert (
        center_pair_count < 16 * 400
        and cross_component_pair_count < 0.05 * 400 * 399 / 2
    )


def test_large_cluster_avoids_quadratic_candidate_pairs(spark, compared):
    base_words = words("crowd", 150)
    rows = [
        (n, " ".join([*base_words[: n % 150], f"own{n}", *base_words[n % 150 + 1 :]]))
        for n in range(600)
    ]
    assert collect_tuples(
        cluster_near_duplicates(documents(spark, rows))
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(compared) < 5 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = prose(1, 100)
    corpus_df = documents(
        spark,
        [
            (7, text),
            (3, f"{text} more"),
            (9, None),
            (None, "alone"),
            *make_edge_case_rows(prose(2, 30)),
        ],
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id"),
        [(doc_id,) for doc_id in (3, 9, None, -1, -2, -3, -4, -4)],
    )


def test_connected_components_handles_chain_and_star_graphs_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(components, "TASK_EDGES", 20)
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(100, leaf) for leaf in range(101, 160)]
        + [(200, 200)]
    )
    labels_df = components.connected_components(
        create_small_dataframe(spark, edges, "source bigint, target bigint"),
        str(tmp_path),
    )
    groups = itertools.groupby(
        collect_tuples(labels_df, "component", "node"), lambda row: row[0]
    )
    actual = sorted([node for _, node in rows] for _, rows in groups)
    assert actual == [list(range(61)), list(range(100, 160)), [200]]
