"""Tests for range maximum queries and BM25 search against brute-force references."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairnight.llm import lexical_search
from fairnight.llm.lexical_search import BM25, LexicalIndex
from fairnight.llm.range_maximum import PostingLists, SparseTables, TopHits
from tests.llm.support import documents, make_edge_case_rows, prose, table
from tests.support import assert_same_rows

# The first document fills an entire segment, and a third of the rest are duplicates.
ROWS = [
    (5000, prose("long", 1_100_000)),
    *(
        (i * 37 % 301, prose(i if i % 3 else "copy", 20 + i % 3 * i))
        for i in range(301)
    ),
    (400, "Ünïcode_and-CASE İ"),
    *make_edge_case_rows(prose("twice", 30)),
]
QUERIES = [
    *((i, prose(f"query {i}", i)) for i in range(25)),
    (30, prose("copy", 20)),
    (31, "case CASE ünïcode Ünïcode İ unheard"),
    (32, "unheard"),
    (33, prose("long query", 5000)),
    *make_edge_case_rows(prose("twice", 30)),
]


def reference_bm25_ranking(rows, queries, limit, bm25):
    def count_terms(text):
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    corpus = [
        (doc_id, counts, counts.total())
        for doc_id, text in rows
        if (counts := count_terms(text))
    ]
    doc_freqs = Counter(term for _, counts, _ in corpus for term in counts)
    total_length = sum(doc_length for *_, doc_length in corpus)
    idf = {
        term: math.floor(1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    for item_id, text in set(queries):
        query_terms, hits = count_terms(text), []
        for doc_id, counts, doc_length in corpus:
            length_norm = bm25.k1_tenths * (
                100
                - bm25.b_percent
                + bm25.b_percent * doc_length * len(corpus) // total_length
            )
            impacts = {
                term: 10**9 * counts[term] // (1000 * counts[term] + length_norm)
                for term in query_terms.keys() & counts
            }
            hits.append(
                (
                    -sum(
                        query_terms[term] * idf[term] * impacts[term]
                        for term in impacts
                    ),
                    doc_id is None,
                    doc_id,
                )
            )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(sorted(hits)[:limit], 1)
            if neg_score
        )


def search_matrix(impacts, weights, limit):
    """Assert that top-k search matches exhaustive scoring, and return the posting lists.

    ``impacts`` is a term-by-document matrix and ``weights`` is a query-by-term matrix.
    """
    order = np.argsort(-np.count_nonzero(impacts, axis=1))
    impacts = impacts[order]
    weights = weights[:, order]
    doc_ids = np.arange(impacts.shape[1])
    postings = PostingLists(
        doc_ids,
        np.count_nonzero(impacts, axis=1),
        impacts.nonzero()[1],
        impacts[impacts > 0],
    )
    postings.search(
        *weights.nonzero(), weights[weights > 0], hits := TopHits(len(weights), limit)
    )
    scores = weights @ impacts
    expected = [
        (query_id, doc_id, row[doc_id])
        for query_id, row in enumerate(scores)
        for doc_id in np.lexsort([doc_ids, -row])[:limit]
    ]
    assert list(zip(hits.queries, hits.ids, hits.scores)) == [
        hit for hit in expected if hit[2]
    ]
    return postings


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lexical") / "index")
    LexicalIndex.build(documents(spark, ROWS), folder)
    return LexicalIndex.open(spark, folder)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 99), min_size=1, max_size=20), min_size=1, max_size=4
    )
)
def test_sparse_tables_return_maximum_for_every_range(lists):
    lists.sort(key=len, reverse=True)
    values = np.concatenate(lists)
    lengths = np.array(list(map(len, lists)))
    bounds = zip(np.cumsum(lengths) - lengths, np.cumsum(lengths))
    spans = [
        (start, end)
        for lower, upper in bounds
        for end in range(lower, upper + 1)
        for start in range(lower, end)
    ]
    actual = SparseTables(values, lengths).maximum(*np.array(spans).T)
    assert actual.tolist() == [values[start:end].max() for start, end in spans]


@pytest.mark.parametrize("seed", range(30))
def test_interval_splitting_finds_top_k_with_tied_scores(seed):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 4, (8, 1 + seed * 7)) * (
        rng.random((8, 1 + seed * 7)) < rng.random((8, 1))
    )
    search_matrix(impacts, rng.integers(0, 3, (6, 8)), 1 + seed % 12)


def test_score_bounds_prune_most_documents_even_with_duplicates():
    rng = np.random.default_rng(0)
    random_impacts = rng.integers(1, 10**6, (3, 50_000)) * (
        rng.random((3, 50_000)) < [[1], [0.05], [0.002]]
    )
    assert search_matrix(random_impacts, np.array([[1, 30, 60]]), 10).scored < 500
    assert (
        search_matrix(np.ones((3, 50_000), np.int64), np.array([[1, 2, 3]]), 10).scored
        < 100
    )


@pytest.mark.parametrize(
    ("limit", "bm25", "block_terms"), [(10, BM25(), 10**6), (3, BM25(0, 100), 500)]
)
def test_search_matches_exhaustive_scoring(
    spark, index, monkeypatch, limit, bm25, block_terms
):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    hits_df = index.search(
        table(spark, QUERIES, "item_id bigint, text string"), limit, bm25
    )
    assert index.segments.count() == 3
    assert_same_rows(
        hits_df.collect(), reference_bm25_ranking(ROWS, QUERIES, limit, bm25)
    )


def test_separately_indexed_batches_rank_as_one_corpus(spark, tmp_path):
    batches = {
        str(tmp_path / "first"): ROWS[1:90],
        str(tmp_path / "empty"): [],
        str(tmp_path / "last"): ROWS[90:],
    }
    for folder, rows in batches.items():
        LexicalIndex.build(documents(spark, rows), folder)
    hits_df = LexicalIndex.open(spark, *batches).search(
        table(spark, QUERIES, "item_id bigint, text string")
    )
    assert_same_rows(
        hits_df.collect(), reference_bm25_ranking(ROWS[1:], QUERIES, 10, BM25())
    )


def test_search_excludes_documents_without_terms(spark, tmp_path):
    index = LexicalIndex.build(
        documents(spark, [(1, None), (2, " - ")]), str(tmp_path / "index")
    )
    assert (
        index.size == (0, 0)
        and index.search(
            table(spark, QUERIES[:3], "item_id bigint, text string")
        ).isEmpty()
    )
