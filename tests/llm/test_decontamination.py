"""Tests for the positional index and benchmark decontamination against brute-force scans. All text is synthetic."""

import itertools
import random
import re

import pyarrow.parquet as pq
import pytest

from fairnight.llm.decontamination import drop_contaminated, find_contamination
from fairnight.llm.positional_index import PositionalIndex
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    runs_no_python,
    table,
)
from tests.support import assert_same_rows, collect_tuples

BENCHMARK_TEXT = prose("item", 20)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (10, "Élan vital"),
    (3, "solo"),
    (4, None),
    (5, "?!"),
    (None, "no name"),
    (2, BENCHMARK_TEXT),
]


def split(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_contamination(doc_id, text):
    tokens = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, split(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        width = min(len(item_tokens), 13)
        ngrams = {
            tuple(item_tokens[start : start + width])
            for start in range(len(item_tokens) - width + 1)
        } - {()}
        for start in range(len(tokens)):
            if tuple(tokens[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        doc_id,
        len(tokens),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


def test_contamination_matches_brute_force_scan(spark, benchmark, any_size):
    ngram = BENCHMARK_TEXT.split()[3:16]
    texts = [
        prose(1, 50),
        f"{prose(2, 9)}, {BENCHMARK_TEXT.title()}!{BENCHMARK_TEXT}",
        " ".join(ngram[:12]),
        f"{'-'.join(ngram)} {prose(3, 247)}",
        f"{'_'.join(ngram)} {prose(3, 248)}",
        "élan vital",
        "ÉLAN\x00VITAL",
        "solo solo solos No Name",
        f"{prose(4, 60_000)} {BENCHMARK_TEXT}",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(BENCHMARK_TEXT)]
    result_df = find_contamination(documents(spark, rows), benchmark)
    expected = [reference_contamination(*row) for row in rows]
    assert [row[-1] for row in expected[:9]] == [
        False,
        True,
        False,
        True,
        False,
        False,
        True,
        True,
        False,
    ]
    assert_same_rows(
        result_df.select(
            "doc_id", "n_words", "n_hit", "items", "contaminated"
        ).collect(),
        expected,
    )


def test_drop_contaminated_preserves_columns_and_avoids_python_udfs(spark, benchmark):
    corpus_df = documents(
        spark, [(1, BENCHMARK_TEXT), (1, "clean"), (None, BENCHMARK_TEXT), (None, None)]
    )
    clean_rows = []
    assert runs_no_python(
        spark,
        lambda: clean_rows.extend(drop_contaminated(corpus_df, benchmark).collect()),
    )
    assert_same_rows(
        clean_rows, [row for row in corpus_df.collect() if row.text != BENCHMARK_TEXT]
    )


def test_empty_benchmark_produces_no_hits(spark, benchmark):
    result_df = find_contamination(
        documents(spark, [(1, BENCHMARK_TEXT)]), benchmark.limit(0)
    )
    assert collect_tuples(result_df, "doc_id", "n_words", "n_hit") == [(1, 20, 0)]


def test_segments_are_bounded_sorted_and_do_not_split_documents(spark, tmp_path):
    rows = [
        *((doc_id, prose(doc_id, 100)) for doc_id in range(60)),
        *[(None, BENCHMARK_TEXT)] * 30,
        *make_edge_case_rows(BENCHMARK_TEXT),
    ]
    index = PositionalIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=10_000
    )
    segments = [
        pq.read_table(path).to_pydict()
        for path in (tmp_path / "index").glob("*.parquet")
    ]
    sizes = [len(segment["term"]) for segment in segments]
    assert (
        len(segments)
        == sum(len((text or "").encode()) for _, text in rows) // 10_000 + 1
        > 2
    )
    assert sum(sizes) == sum(len(split(text)) + 1 for _, text in rows) and max(
        sizes
    ) < 2 * sum(sizes) / len(sizes)
    assert all(segment["term"] == sorted(segment["term"]) for segment in segments)
    assert all(
        sum(doc_id in segment["doc_id"] for segment in segments) == 1
        for doc_id in range(60)
    )
    assert_same_rows(
        collect_tuples(index.lengths(), "doc_id", "n_words"),
        [(doc_id, len(split(text))) for doc_id, text in rows],
    )


def test_empty_corpus_returns_no_rows(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []


@pytest.mark.parametrize("slop", [0, 1, 2])
def test_proximity_search_matches_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [rng.choices("abcde", k=25) for _ in range(8)]
    phrases = [
        ["a"],
        ["a", "a"],
        ["b", "a", "b"],
        ["c", "d", "e"],
        ["a", "b", "c", "d"],
        ["a", "z"],
    ]
    index = PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), str(tmp_path / "index")
    )
    phrases_df = table(
        spark, enumerate(map(" ".join, phrases)), "phrase_id int, text string"
    )
    actual = set(
        collect_tuples(
            index.search(phrases_df, slop), "phrase_id", "doc_id", "start", "end"
        )
    )

    all_matches, earliest_matches = set(), {}
    for (phrase_id, phrase), (doc_id, text) in itertools.product(
        enumerate(phrases), enumerate(texts)
    ):
        for anchor, *offsets in itertools.product(
            range(-slop, len(text)), *[range(slop + 1)] * len(phrase)
        ):
            positions = [
                anchor + term_index + offset
                for term_index, offset in enumerate(offsets)
            ]
            if (
                len(set(positions)) == len(positions)
                and [dict(enumerate(text)).get(pos) for pos in positions] == phrase
            ):
                all_matches.add((phrase_id, doc_id, min(positions), max(positions) + 1))
                earliest_matches.setdefault(
                    (phrase_id, doc_id, anchor),
                    (phrase_id, doc_id, min(positions), max(positions) + 1),
                )
    assert actual == set(earliest_matches.values()) and actual <= all_matches
