"""Test difference covers, and check substring deduplication against a reference that indexes every window."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from fairnight.llm import substring_dedup
from fairnight.llm.difference_cover import WindowConfig, difference_cover
from tests.llm.support import documents, make_edge_case_rows, prose, words
from tests.support import assert_same_rows, physical_plan


def compute_coverage(size, starts, width):
    mask = bytearray(size)
    for start in starts:
        mask[start : start + width] = b"\1" * width
    return mask, [match.span() for match in re.finditer(b"\1+", mask)]


def reference_substring_dedup(rows, width):
    """Yield each row's ID, word count, removed word count, removed spans, remaining text and repeated spans."""
    parts = {row: re.split(r"([^ \t-\r]+)", row[1] or "") for row in rows}
    occurrences_by_window = defaultdict(list)
    removal_starts = defaultdict(list)
    repeat_starts = defaultdict(list)
    for row in sorted(parts, key=lambda row: (row[0] is None, row[0])):
        tokens = parts[row][1::2]
        for start in range(len(tokens) - width + 1):
            occurrences_by_window[tuple(tokens[start : start + width])].append(
                (row, start)
            )
    for occurrences in occurrences_by_window.values():
        for i, (row, start) in enumerate(occurrences):
            removal_starts[row] += [start] * (i > 0)
            repeat_starts[row] += [start] * (len(occurrences) > 1)
    for row in rows:
        prefix, tokens, separators = parts[row][0], parts[row][1::2], parts[row][2::2]
        mask, spans = compute_coverage(len(tokens), removal_starts[row], width)
        deduped = prefix + "".join(
            token + sep
            for token, sep, removed in zip(tokens, separators, mask)
            if not removed
        )
        yield row[0], len(tokens), sum(mask), spans, deduped, compute_coverage(
            len(tokens), repeat_starts[row], width
        )[1]


def assert_duplicates_removed(spark, rows, windows):
    result_df = substring_dedup.remove_later_repeats(documents(spark, rows), windows)
    actual = [
        (*row[:3], [*map(tuple, row.spans)], row.text, [*map(tuple, row.passages)])
        for row in result_df.collect()
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, windows.words))
    return result_df


def test_difference_cover_is_small_and_covers_all_residues():
    for period in range(1, 120):
        cover = difference_cover(period)
        assert {
            (first - second) % period for first in cover for second in cover
        } == set(range(period))
        assert len(cover) <= 1.5 * period**0.5 + 1
    assert len(WindowConfig(20).anchor_places(np.array([19, 1307]))[0]) == 400


def test_detects_full_windows_and_ignores_shorter_repeats_at_every_alignment(spark):
    rows = []
    for case in range(2 * 13 * 13):
        passage = [f"p{case}w{position}" for position in range(19 + case % 2)]
        for offset in divmod(case // 2, 13):
            padding = [f"d{len(rows)}"]
            rows.append(
                (
                    len(rows),
                    " ".join(padding * offset + passage + padding * (len(rows) % 3)),
                )
            )
    result_df = assert_duplicates_removed(
        spark, random.Random(1).sample(rows, len(rows)), WindowConfig(20)
    )
    assert "ReusedExchange" in physical_plan(result_df)


def test_deduplicates_edge_case_and_long_texts(spark):
    long_doc_words = words("long", 200_000)
    texts = [
        " ".join([*long_doc_words, *long_doc_words[500:900], "end"]),
        "\t\r\n ".join(long_doc_words[7000:7030]) + "\n",
        f" \n{prose(1, 30)}\x0b{prose(1, 30)}\x0c  ",
        prose(1, 30).upper(),
        "x " * 20,
        "y " * 21,
        "a b " * 900,
        "short",
        "short",
    ]
    assert_duplicates_removed(
        spark,
        [*enumerate(texts), *make_edge_case_rows(prose(5, 100))],
        WindowConfig(20),
    )


@pytest.mark.parametrize(
    "windows", [WindowConfig(1, 1), WindowConfig(9, 3), WindowConfig(12, 12)], ids=str
)
def test_deduplicates_across_blocks_with_two_word_vocabulary(
    spark, monkeypatch, windows
):
    monkeypatch.setattr(substring_dedup, "TASK_OCCURRENCES", 200)
    rng = random.Random(windows.words)
    rows = [
        (key, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for key in rng.sample(range(-50, 50), 70)
    ]
    assert_duplicates_removed(spark, rows, windows)


def test_hot_anchor_leaves_two_unresolved_occurrences_per_block():
    occurrences = np.zeros(3000, substring_dedup._OCCURRENCE_DTYPE)
    occurrences["document"], occurrences["digest"] = (
        np.arange(3000),
        np.arange(3000) % 1000,
    )
    verdicts = substring_dedup._classify_occurrences(occurrences, open_forks=2)[
        "verdict"
    ]
    assert np.bincount(verdicts & ~substring_dedup._COPIED).tolist() == [2, 998, 2000]


def test_rejects_anchor_longer_than_window():
    with pytest.raises(ValueError):
        WindowConfig(5, 8)
