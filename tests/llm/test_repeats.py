"""Check BWT merging against a naive suffix sort, and repeat removal against brute-force window counts."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairnight.llm import bwt, repeats
from fairnight.llm.repeats import remove_repeats
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes),
    min_size=1,
    max_size=4,
)


@settings(deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 35))
def test_bwt_merge_matches_naive_suffix_sort(shards, depth):
    transforms = [bwt.build_bwt(strings) for strings in shards]
    suffixes = []
    for strings, transform in zip(shards, transforms):
        shard_suffixes = [
            string[start:] for string in strings for start in range(len(string) + 1)
        ]
        assert [shard_suffixes[start] for start in transform.starts] == sorted(
            shard_suffixes
        )
        suffixes += sorted(shard_suffixes)

    merged = bwt.merge([transform.symbols for transform in transforms], depth)
    prefixes = [suffixes[row][:depth] for row in merged.rows]
    assert sorted(merged.rows) == list(range(len(suffixes))) and prefixes == sorted(
        prefixes
    )
    assert list(merged.common_prefix) == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


def compute_coverage(text, window, predicate):
    """Return a mask of the bytes covered by windows matching the predicate, and its contiguous spans."""
    mask = bytearray(len(text))
    for start in range(len(text) - window + 1):
        if predicate(text[start : start + window]):
            mask[start : start + window] = b"\1" * window
    return mask, [match.span() for match in re.finditer(b"\1+", mask)]


def reference_remove_repeats(rows, window, shared_window):
    """Yield each row's ID, size, removed spans, remaining bytes, shared spans and maximum words per shared span."""
    texts = [(text or "").encode() for _, text in rows]
    doc_ids_by_window = defaultdict(set)
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        for start in range(len(text) - shared_window + 1):
            doc_ids_by_window[text[start : start + shared_window]].add(doc_id)
    for (doc_id, _), text in zip(rows, texts):
        mask, spans = compute_coverage(
            text, window, lambda substring: window_counts[substring] > 1
        )
        _, shared = compute_coverage(
            text, shared_window, lambda substring: len(doc_ids_by_window[substring]) > 1
        )
        max_words = max(
            (len(text[start:end].split()) for start, end in shared), default=0
        )
        yield doc_id, len(text), spans, bytes(
            byte for byte, removed in zip(text, mask) if not removed
        ), shared, max_words


def assert_repeats_removed(spark, rows, window, shared_window):
    actual = [
        (
            doc_id,
            size,
            list(map(tuple, spans)),
            bytes(kept),
            list(map(tuple, shared)),
            max_words,
        )
        for doc_id, size, spans, kept, shared, max_words in remove_repeats(
            documents(spark, rows), window, shared_window
        ).collect()
    ]
    assert_same_rows(actual, reference_remove_repeats(rows, window, shared_window))


def test_removes_repeats_of_at_least_400_bytes(spark, any_size):
    # Synthetic texts. One of the two shared passages is one byte shorter than the window.
    passage = prose("passage", 200).replace("é", "e")
    long_text = prose("long", 30_000)
    texts = [
        f"{prose(1, 90)}<{passage[:400]}>{prose(2, 90)}",
        f"({passage[:400]})",
        f"[{passage[500:899]}]",
        f"<{passage[500:899]}>",
        "x" * 400,
        "y" * 401,
        "ab" * 900,
        "é" * 150,
        "é" * 150,
        f"{prose(3, 100)} | {prose(3, 100)}",
        f"ä{prose(4, 80)}ä",
        f"Ф{prose(4, 80)}ö",
        f"{long_text} {long_text[31_000:34_000]}",
    ]
    assert_repeats_removed(
        spark, [*enumerate(texts), *make_edge_case_rows(prose(5, 100))], 400, 200
    )


@pytest.mark.parametrize("lengths", [(1, 1), (11, 8)])
def test_short_windows_on_binary_alphabet(spark, lengths):
    rng = random.Random(lengths[0])
    assert_repeats_removed(
        spark,
        [
            (n, "".join(rng.choices("ab", k=n * 3)) + chr(0x100 + 70 * n))
            for n in range(20)
        ],
        *lengths,
    )


def test_splitting_skewed_anchors_misses_no_repeats(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", (300, 300))
    shared_text = prose("common", 25)
    texts = [
        f"{prose(i, 20)}{shared_text[: 60 + 2 * i]}{prose(-i, 20)}"
        for i in range(1, 40)
    ]
    assert_repeats_removed(
        spark,
        [*enumerate(texts), (99, "z" * 500), *make_edge_case_rows(shared_text)],
        100,
        70,
    )
