"""Predefined ``(spark, folder)`` queries that run one operator over a whole table and return per-row results.

Large values, such as texts and token lists, are returned as SHA-256 digests so that runs are easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace, sha2, trim

from fairnight.execution import new_scratch_path
from fairnight.llm import bpe, web_archives
from fairnight.llm.decontamination import find_contamination
from fairnight.llm.difference_cover import WindowConfig
from fairnight.llm.hashed_features import FeatureSpace
from fairnight.llm.jaccard import SimilarityRule, cluster_near_duplicates
from fairnight.llm.lexical_search import BM25, LexicalIndex
from fairnight.llm.quality import METRICS, assess_quality
from fairnight.llm.repeats import remove_repeats
from fairnight.llm.resampling import SamplingConfig, resample
from fairnight.llm.secret_scan import scan_secrets
from fairnight.llm.style_tree import extract_main_text
from fairnight.llm.substring_dedup import remove_later_repeats
from fairnight.llm.toxicity import fit_toxicity
from fairnight.sources.files import temporary_folder
from fairnight.sources.inputs import Inputs

VOCABULARY_FILE = "word_bpe_49k.json"


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and report the matching benchmark items."""
    inputs = Inputs(spark, folder)
    return find_contamination(inputs["documents"], inputs["benchmark"]).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. Labels for a fifth of the ids are held out to measure accuracy."""
    inputs = Inputs(spark, folder)
    held_out = expr("crc32(binary(string(doc_id))) % 5 <=> 0")
    model = fit_toxicity(inputs["documents"], inputs["labels"].filter(~held_out))
    scores = model.score(inputs["documents"])
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def web_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to web archives and read them back, resolving revisit records."""
    archives = web_archives.write_archives(
        Inputs(spark, folder)["pages"], new_scratch_path(spark, "archives")
    )
    records = web_archives.read_records(web_archives.archive_index(archives))
    original_exprs = [
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    ]
    records = records.select(
        "record_id", "record_type", "refers_to", "page_id", "payload"
    )
    return web_archives.resolve_revisits(
        records, list(map(expr, original_exprs))
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once in the corpus, and report each document's remaining text.

    A passage of over 50 words may fall below that threshold, so ``n_shared`` also counts the bytes in 200-byte
    substrings shared with another document, and ``shares_passage`` flags a shared span of over 50 words.
    """
    return remove_repeats(
        Inputs(spark, folder)["documents"], min_bytes=400, shared_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(shared_spans, 0L, (total, s) -> total + s.end - s.start) AS n_shared",
        "passage_words > 50 AS shares_passage",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, its perplexity, and whether it passes the filter."""
    assessments = assess_quality(Inputs(spark, folder)["documents"])
    return assessments.select(
        "doc_id",
        *METRICS,
        "base_failed",
        "kept",
        "perplexity",
        "lower_band",
        "upper_band",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents, linking those whose three-word shingles have a Jaccard similarity of at least 0.9."""
    clusters = cluster_near_duplicates(
        Inputs(spark, folder)["documents"],
        SimilarityRule(shingle_words=3, threshold=0.9),
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(Inputs(spark, folder)["pages"]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as BPE tokens and decode them back to text."""
    tokens = bpe.encode(
        Inputs(spark, folder)["documents"],
        bpe.get_tokenizer_uri(VOCABULARY_FILE),
        with_decoded=True,
    )
    return tokens.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets, returning match counts per pattern and the spans of all findings."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, string(s.start), string(s.end))), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"

    pattern_spans = "filter(spans, s -> s.kind <> 'random')"
    return scan_secrets(Inputs(spark, folder)["documents"]).selectExpr(
        "doc_id",
        *map(count_spans_sql, ("assign", "access", "hex")),
        f"sha2({format_spans_sql(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        count_spans_sql("random"),
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by its unigram similarity to the benchmark, and rank those drawn in a 10% sample."""
    inputs = Inputs(spark, folder)
    feature_space = FeatureSpace(max_words=1, buckets=10_000)
    sampling_config = SamplingConfig(percent=10, min_words=20, seed=2024)
    sample = resample(
        inputs["documents"], inputs["benchmark"], feature_space, sampling_config
    )
    return sample.select("doc_id", "n_features", "weight", "score", "rank")


def first_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus, and report each document's remaining words.

    ``has_long_repeat`` is true if repeated sequences, including first occurrences, cover over 50 consecutive words.
    """
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    return remove_later_repeats(
        Inputs(spark, folder)["documents"], WindowConfig(words=20)
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        expr("exists(passages, p -> p.end - p.start > 50) AS has_long_repeat"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    inputs = Inputs(spark, folder)
    with temporary_folder(spark, "lexical-index") as temp_dir:
        index = LexicalIndex.build(inputs["documents"], f"{temp_dir}/index")
        return index.search(
            inputs["benchmark"], limit=10, bm25=BM25(k1_tenths=8, b_percent=75)
        )
