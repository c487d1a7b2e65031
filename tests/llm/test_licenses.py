"""Tests for license detection and inheritance. All repositories and files are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from fairnight.llm import licenses
from fairnight.llm.license_templates import RESERVED, TEMPLATES, UNKNOWN, load_templates
from fairnight.llm.licenses import LicenseRules, scan_licenses
from tests.llm.support import prose, table
from tests.support import assert_same_rows, collect_tuples

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"
LICENSE_TEXTS = {name: text for name, text, _ in reversed(TEMPLATES)}
MIT_FILE = f"MIT License\n\nCopyright (c) 2020 A. Nobody. All rights reserved.\n\n{LICENSE_TEXTS['MIT']}"


def make_source_with_header(text):
    return (
        "\r\n".join(
            f"# {line}" for line in ["Copyright 2021 Nobody", "", *text.splitlines()]
        )
        + "\r\n\r\nimport os"
    )


def test_identifies_every_license_template(spark):
    rows = [
        (doc_id, "r", f"{doc_id}.py", make_source_with_header(text))
        for doc_id, (_, text, _) in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(table(spark, rows, FILES_SCHEMA))
    assert collect_tuples(result_df, "doc_id", "license") == [
        (doc_id, name) for doc_id, (name, *_) in enumerate(TEMPLATES)
    ]


def test_files_inherit_from_nearest_license_file(spark, any_size):
    bsd_text = "All rights reserved.\n\n" + LICENSE_TEXTS["BSD-3-Clause"].replace(
        ". ", ".\n\n"
    )
    trailing_notice = f"{prose(1, 100_000)}\nThis work is licensed under the GNU General Public License, version 3.\nEnd"
    cases = [
        ("a", "LICENSE", MIT_FILE, "MIT", "license_file", "LICENSE"),
        ("a", "src/deep/x.py", "print()", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "src/own.py",
            make_source_with_header(LICENSE_TEXTS["Apache-2.0"]),
            "Apache-2.0",
            "header",
            "src/own.py",
        ),
        (
            "a",
            "src/closed.py",
            "# All rights reserved.",
            RESERVED,
            "header",
            "src/closed.py",
        ),
        (
            "a",
            "src/license.py",
            "check the driving license of a guest",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "a",
            "./vendor//Copying.txt",
            bsd_text,
            "BSD-3-Clause",
            "license_file",
            "./vendor//Copying.txt",
        ),
        (
            "a",
            "vendor/lib/y.c",
            None,
            "BSD-3-Clause",
            "inherited",
            "./vendor//Copying.txt",
        ),
        (
            "a",
            "vendor/lib/LICENSE",
            "",
            "BSD-3-Clause",
            "inherited",
            "./vendor//Copying.txt",
        ),
        ("a", "vendored/z.c", "", "MIT", "inherited", "LICENSE"),
        ("a", "book.txt", trailing_notice, "GPL-3.0", "header", "book.txt"),
        ("a", None, "no path", None, "none", None),
        ("b", "src/x.py", "print()", None, "none", None),
        (
            None,
            "LICENSE-MIT",
            LICENSE_TEXTS["MIT"],
            "MIT",
            "license_file",
            "LICENSE-MIT",
        ),
        (
            None,
            "LICENSE-ISC",
            LICENSE_TEXTS["ISC"],
            "ISC",
            "license_file",
            "LICENSE-ISC",
        ),
        (None, "tie.py", "print()", "ISC", "inherited", "LICENSE-ISC"),
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    rows += [rows[0], rows[1], (None, *cases[2])]
    result_df = scan_licenses(table(spark, [row[:4] for row in rows], FILES_SCHEMA))
    expected = [(row[0], *row[4:]) for row in rows]
    assert_same_rows(
        collect_tuples(result_df, "doc_id", "license", "origin", "license_path"),
        expected,
    )


def test_similarity_matches_tfidf_cosine(spark):
    templates = {"Free": "take it take it freely 1.0", "Paid": "pay for it"}
    passage = "Do take it, take it, take it; version 1.0."

    def compute_tfidf(text):
        counts = Counter(re.findall(r"[a-z]+|1\.0", text.lower()))
        doc_freqs = {
            term: sum(term in template.split() for template in templates.values())
            for term in counts
        }
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(3 / (1 + doc_freqs[term])))
            for term, count in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tfidf(templates["Free"]).get(term, 0)
        for term, weight in compute_tfidf(passage).items()
    )
    templates_df = table(
        spark, [*templates.items(), (None, "nameless")], "license string, text string"
    )
    result = scan_licenses(
        table(spark, [(1, "r", "x", passage)], FILES_SCHEMA),
        templates_df,
        LicenseRules(0.1, legal_words=""),
    ).first()
    assert (result.license, result.similarity) == ("Free", pytest.approx(cosine))


def test_detects_notices_without_license_keywords(spark):
    notices = [
        ("CC BY-NC 4.0", "CC-BY-NC-4.0"),
        (
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
        ),
        ("This work is available under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ]
    rows = [
        (n, "r", f"{n}.txt", f"{prose(n, 200)}\n{notice}")
        for n, (notice, _) in enumerate(notices)
    ]
    result_df = scan_licenses(
        table(spark, [*rows, (3, "r", "LICENSE", MIT_FILE)], FILES_SCHEMA)
    )
    assert collect_tuples(result_df, "doc_id", "license") == list(
        enumerate([*(name for _, name in notices), "MIT"])
    )

    templates_df = table(
        spark, [("Free", "take it freely")], "license string, text string"
    )
    assert (
        scan_licenses(
            table(spark, [(1, "r", "x", "Take it freely!")], FILES_SCHEMA), templates_df
        )
        .first()
        .license
        == "Free"
    )


def test_passage_pruning_does_not_change_results(spark, monkeypatch):
    passages = [text.split() for _, text, _ in TEMPLATES]
    passages += [
        variant
        for tokens in passages
        for variant in (tokens[len(tokens) // 2 :], tokens * 3)
    ]
    texts = [
        f"{' '.join(tokens)} {prose(count, count)}"
        for tokens in passages
        for count in (0, 2, 4, 7, 20, 90)
    ]
    files_df = table(
        spark,
        [(doc_id, "r", f"{doc_id}.txt", text) for doc_id, text in enumerate(texts)],
        FILES_SCHEMA,
    )
    results_with_pruning = scan_licenses(files_df).collect()
    assert {row.origin for row in results_with_pruning} == {"header", "none"}
    for filter_name in ("_promising", "_within_reach"):
        monkeypatch.setattr(licenses, filter_name, lambda texts, *_: texts)
    assert_same_rows(results_with_pruning, scan_licenses(files_df).collect())


def test_ignores_isolated_keywords_and_marks_unrecognized_variants_unknown(spark):
    cases = [
        ("Mit.", None),
        ("Nd.", None),
        ("By the nd of.", None),
        ("MIT License", "MIT"),
        (
            f"{prose(1, 60)}. This work is licensed under the MIT License. {prose(2, 60)}",
            "MIT",
        ),
        ("Licensed under the GNU General Public Licence v3.0", "GPL-3.0"),
        ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
        (LICENSE_TEXTS["GPL-3.0"].replace("version 3", "version 1"), UNKNOWN),
        (LICENSE_TEXTS["GPL-2.0"].replace("GNU", "GNU Library"), UNKNOWN),
        (
            LICENSE_TEXTS["GPL-3.0"].replace("General\nPublic", "Free Documentation"),
            UNKNOWN,
        ),
        (
            "Distributed under the terms of the Mozilla Public License, version 1.1.",
            UNKNOWN,
        ),
    ]
    rows = [
        (doc_id, "r", f"{doc_id}/LICENSE", f"{prose(0, 50)}\n\n{text}")
        for doc_id, (text, _) in enumerate(cases)
    ]
    result_df = scan_licenses(table(spark, rows, FILES_SCHEMA))
    assert collect_tuples(result_df, "doc_id", "license") == [
        (doc_id, name) for doc_id, (_, name) in enumerate(cases)
    ]


def test_scan_matches_reference_similarity_and_inheritance(spark, tmp_path):
    # Generate synthetic licenses. Each file contains a prefix of one, followed by random words.
    rng = random.Random(4)
    templates = {f"Own-{i}": prose(f"terms {i}", 40).split() for i in range(5)}
    for name, template_tokens in templates.items():
        (tmp_path / f"{name}.txt").write_text(" ".join(template_tokens))

    def compute_tfidf(tokens):
        idf = {
            term: 1
            + math.log(
                6 / (1 + sum(term in template for template in templates.values()))
            )
            for term in tokens
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in Counter(tokens).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    tokens_by_path = {}
    detected = {}
    template_vectors = {
        name: compute_tfidf(template_tokens)
        for name, template_tokens in templates.items()
    }
    for i in range(150):
        path = (
            *rng.choices("abc", k=rng.randrange(1, 5)),
            rng.choice(["LICENSE", f"{i}.c", f"{i}.h"]),
        )
        tokens_by_path[path] = (
            rng.choice([*templates.values()])[: rng.randrange(40)]
            + prose(i, 12).split()
        )
    for path, tokens in tokens_by_path.items():
        similarities = (
            (
                sum(
                    weight * template_vectors[name].get(term, 0)
                    for term, weight in compute_tfidf(tokens).items()
                ),
                name,
            )
            for name in template_vectors
        )
        if (best_match := max(similarities))[0] >= 0.6:
            detected[path] = (*best_match, "/".join(path))

    def resolve_license(path):
        candidates = [
            path,
            *((*path[:depth], "LICENSE") for depth in reversed(range(len(path)))),
        ]
        return "/".join(path), *next(
            (detected[candidate] for candidate in candidates if candidate in detected),
            [None] * 3,
        )

    files_df = table(
        spark,
        [
            (0, "r", "/".join(path), " ".join(tokens))
            for path, tokens in tokens_by_path.items()
        ],
        FILES_SCHEMA,
    )
    result_df = scan_licenses(files_df, load_templates(spark, str(tmp_path)))
    assert_same_rows(
        collect_tuples(result_df, "path", "similarity", "license", "license_path"),
        map(resolve_license, tokens_by_path),
    )
