"""Tests for the built-in corpus queries and the pipeline, on sample and empty tables."""

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from fairnight.execution import checkpoint, get_shared_dir
from fairnight.llm import queries, queries_sql
from fairnight.llm.hashed_features import FeatureSpace
from fairnight.llm.licenses import scan_licenses
from fairnight.llm.quality import METRICS
from fairnight.llm.resampling import SamplingConfig
from fairnight.sources import files
from fairnight.sources.inputs import Inputs
from tests.llm.support import make_edge_case_rows, prose, table, words
from tests.llm.test_bpe import both
from tests.llm.test_quality import reference_quality_counts
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_resampling import reference_resample
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    data_folder,
    run_sql,
    collect_tuples,
)

COLUMNS = {
    queries.benchmark_contamination: "doc_id:bigint n_words:bigint n_hit:bigint n_items:bigint items_sha256:string",
    queries.toxicity_scores: "doc_id:bigint held_out:boolean score:double predicted:int",
    queries.web_archive_round_trip: "page_id:bigint payload_bytes:bigint payload_digest:string record_type:string",
    queries.repeated_passages: "doc_id:bigint n_bytes:bigint n_removed:bigint n_spans:bigint kept_sha256:string",
    queries.quality_verdicts: "doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint",
    queries.similar_documents: "doc_id:bigint n_shingles:bigint component_id:bigint",
    queries.page_main_text: "page_id:bigint url:string text:string n_chars:bigint",
    queries.token_round_trip: "doc_id:bigint n_tokens:bigint ids_sha256:string decoded_sha256:string",
    queries.secret_findings: "doc_id:bigint n_assign:bigint n_access:bigint n_hex:bigint base_sha256:string",
    queries.benchmark_like_sample: "doc_id:bigint n_features:bigint weight:bigint score:bigint rank:bigint",
    queries.first_occurrences: "doc_id:bigint n_words:bigint n_removed:bigint kept_sha256:string",
    queries.benchmark_search: "item_id:bigint rank:int doc_id:bigint score:bigint",
}


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def texts(medium_folder):
    return run_sql("SELECT doc_id, text FROM documents", medium_folder)[1]


@pytest.fixture(scope="module")
def result_of(spark, small_folder, medium_folder):
    """Run the queries concurrently, since a single query on so few rows leaves most cores idle."""
    folders = {
        queries.toxicity_scores: data_folder("sf0.1"),
        queries.repeated_passages: small_folder,
    }

    def run_query(query):
        return checkpoint(query(spark, folders.get(query, medium_folder)))

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {query: pool.submit(run_query, query) for query in COLUMNS}
        yield lambda query: futures[query].result()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.web_archive_round_trip, queries_sql.ARCHIVED_PAGES),
        (queries.similar_documents, queries_sql.SIMILARITY_CLASSES),
        (queries.first_occurrences, queries_sql.FIRST_OCCURRENCES),
        (queries.benchmark_search, queries_sql.BENCHMARK_SEARCH),
    ],
    ids=["contamination", "archives", "similarity", "first occurrences", "search"],
)
def test_query_matches_reference_sql(result_of, medium_folder, query, sql):
    assert_matches_sql(result_of(query), sql, medium_folder)


def test_detects_held_out_toxic_documents(result_of):
    folder = data_folder("sf0.1")
    scores = collect_by_key(result_of(queries.toxicity_scores), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(str(key).encode()) % 5 == 0)
        for key, row in scores.items()
    )
    labels = run_sql("SELECT doc_id, toxic FROM labels", folder)[1]
    outcomes = [
        (toxic, scores[key].predicted) for key, toxic in labels if scores[key].held_out
    ]
    assert outcomes.count((1, 1)) >= 9 * max(
        outcomes.count((1, 0)), outcomes.count((0, 1)), 1
    )


def test_quality_verdicts_match_labels(result_of, medium_folder, texts):
    results = collect_by_key(result_of(queries.quality_verdicts), "doc_id")
    assert [tuple(results[key][name] for name in METRICS) for key, _ in texts] == [
        reference_quality_counts(text) for _, text in texts
    ]
    labels = run_sql("SELECT doc_id, quality FROM labels", medium_folder)[1]
    matches = [
        results[key].kept == quality
        for key, quality in labels
        if not results[key].base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_repeated_passages(result_of, small_folder):
    reference_rows = reference_remove_repeats(
        run_sql("SELECT doc_id, text FROM documents", small_folder)[1], 400, 200
    )
    expected = [
        (
            key,
            size,
            size - len(kept),
            len(spans),
            sha256(kept),
            sum(end - start for start, end in shared),
            n_words > 50,
        )
        for key, size, spans, kept, shared, n_words in reference_rows
    ]
    assert_same_rows(result_of(queries.repeated_passages).collect(), expected)


def test_page_main_text(result_of, medium_folder):
    def extract_article(page):
        parts = re.split(r"<[^>]*>", re.search(r"(?s)<article>.*</article>", page)[0])
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = run_sql("SELECT page_id, url, html FROM pages", medium_folder)[1]
    expected = [
        (key, url, extract_article(page), len(extract_article(page)))
        for key, url, page in pages
    ]
    assert_same_rows(result_of(queries.page_main_text).collect(), expected)


def test_token_round_trip(result_of, medium_folder, texts):
    _, tokenizer = both(queries.VOCABULARY_FILE)
    encoded = [
        (key, tokenizer.encode(text, add_special_tokens=False).ids)
        for key, text in texts
    ]
    expected = [
        (
            key,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for key, ids in encoded
    ]
    assert_same_rows(result_of(queries.token_round_trip).collect(), expected)


def test_benchmark_like_sample(result_of, medium_folder, texts):
    target_texts = [
        text for (text,) in run_sql("SELECT text FROM benchmark", medium_folder)[1]
    ]
    expected = reference_resample(
        texts,
        target_texts,
        FeatureSpace(max_words=1, buckets=10_000),
        SamplingConfig(10, 20, 2024),
    )
    assert_same_rows(result_of(queries.benchmark_like_sample).collect(), expected)


def test_empty_inputs_return_empty_results_with_expected_schema(
    spark, small_folder, tmp_path
):
    for name in ("documents", "pages", "benchmark", "labels"):
        Inputs(spark, small_folder)[name].limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    empty_files_df = table(
        spark, [], "doc_id bigint, repository string, path string, text string"
    )
    expected = {
        **COLUMNS,
        corpus_pipeline.run: "doc_id:bigint token_ids:array<int> n_tokens:bigint",
    }
    expected[lambda *_: scan_licenses(empty_files_df)] = (
        "doc_id:bigint repository:string path:string license:string"
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        for result_df, columns in zip(
            pool.map(lambda query: query(spark, str(tmp_path)), expected),
            expected.values(),
        ):
            assert (
                " ".join(map(":".join, result_df.dtypes)).startswith(columns)
                and result_df.collect() == []
            )


def test_pipeline_stages_handle_edge_case_rows(spark, tmp_path):
    # Synthetic documents with no benchmark contamination.
    rows = [(1, prose("long", 100_000)), *make_edge_case_rows(prose("twice", 90))]
    docs_df = table(
        spark,
        [(*row, None, None) for row in rows],
        "doc_id bigint, text string, lang string, n_chars bigint",
    )
    benchmark_df = table(
        spark, make_edge_case_rows("unheard of")[:5], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda stage: stage[1](spark, docs_df, str(tmp_path)).collect(),
            corpus_pipeline.STAGES[1:],
        )
        deduplicated, decontaminated, masked, tokenized = results
    assert_same_rows([row[:2] for row in deduplicated], set(rows[:-1]))
    assert_same_rows(decontaminated, docs_df.collect())
    assert_same_rows(masked, docs_df.collect())
    _, tokenizer = both(queries.VOCABULARY_FILE)
    assert_same_rows(
        [row[:2] for row in tokenized],
        [(key, tokenizer.encode(text or "").ids) for key, text in rows],
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # Synthetic documents, one containing a fake password.
    benchmark_text = prose("item", 30)
    rows = [(doc_id, prose(doc_id, 150)) for doc_id in range(80)]
    rows += [
        (100, " | ".join(words("junk", 90))),
        (101, f"{rows[0][1]} again"),
        (102, f"{prose(102, 100)} {benchmark_text}"),
        (103, f"{prose(103, 300)} password=bakomirebakomi"),
        (104, prose("long", 100_000)),
        *make_edge_case_rows(prose("twice", 90)),
    ]
    table(spark, [(1, benchmark_text)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs_df = input_df = table(
        spark,
        [(key, text, None, None, text and len(text) or None) for key, text in rows],
        schema,
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))

    remaining_ids = [key for key, _ in rows]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([100, -1, -2, -3], [101, -4, None], [102], [])
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        for key in dropped_ids:
            remaining_ids.remove(key)
        assert_same_rows(collect_tuples(docs_df, "doc_id"), zip(remaining_ids))
        assert docs_df.dtypes == input_df.dtypes
    masked_row = docs_df.filter("doc_id = 103").first()
    assert masked_row.text.endswith("password=[SECRET]") and masked_row.n_chars == len(
        masked_row.text
    )

    _, tokenizer = both(queries.VOCABULARY_FILE)
    expected = [
        (row.doc_id, tokenizer.encode(row.text).ids) for row in docs_df.collect()
    ]
    assert_same_rows(
        collect_tuples(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids"
        ),
        expected,
    )
    assert not any(
        name.startswith("corpus-")
        for name in files.list_folder(spark, get_shared_dir(spark))
    )
