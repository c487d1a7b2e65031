"""Detect and remove training documents that contain benchmark passages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fairnight.execution import checkpoint
from fairnight.llm.corpus import (
    DOCUMENT_KEY,
    merge_spans,
    text_or_empty,
    exclude_documents,
)
from fairnight.llm.positional_index import PositionalIndex, tokenize
from fairnight.operators.joins import null_safe_join
from fairnight.sources.files import temporary_folder


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for flagging a document as contaminated."""

    # Size in words of the benchmark n-grams to search for. Shorter items are searched for in full.
    window: int = 13
    # Allowed displacement of the words in an n-gram; see ``PositionalIndex.search``.
    slop: int = 0
    # Minimum percentage of a document's words that must be covered by matches.
    min_hit_percent: int = 5


def compute_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Measure n-gram overlap between an indexed corpus and benchmark items (``item_id``, ``text``).

    Returns each document's key, ``n_words``, ``spans`` (merged ranges of matched words, as ``start`` and exclusive
    ``end``), ``n_hit``, ``items`` (sorted ids of the matched items) and ``contaminated``. The threshold is inclusive.
    Documents with no words are never contaminated, and items with no words match nothing. Items with a null id
    count towards matches but are not listed, and duplicate item ids are listed once.
    """
    matches = checkpoint(index.search(_windows(benchmark, rule.window), rule.slop))
    hits = (
        merge_spans(matches)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            expr("sort_array(collect_list(struct(start, end))) AS spans"),
            expr("sum(end - start) AS hit"),
        )
    )
    matched_items = matches.groupBy(*DOCUMENT_KEY).agg(
        expr("sort_array(collect_set(phrase_id)) AS items")
    )
    return null_safe_join(
        index.lengths(),
        null_safe_join(hits, matched_items, DOCUMENT_KEY),
        DOCUMENT_KEY,
        "left",
    ).selectExpr(
        *DOCUMENT_KEY,
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(hit, 0) AS n_hit",
        "coalesce(items, array()) AS items",
        f"coalesce(100 * hit >= {rule.min_hit_percent} * n_words, false) AS contaminated",
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Run ``compute_contamination`` on documents (``doc_id``, ``text``) using a temporary index."""
    with temporary_folder(documents.sparkSession, "index") as scratch:
        return checkpoint(
            compute_contamination(
                PositionalIndex.build(documents, f"{scratch}/postings"), benchmark, rule
            )
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Filter out contaminated documents, preserving all columns."""
    return exclude_documents(
        documents, find_contamination(documents, benchmark, rule).filter("contaminated")
    )


def _windows(benchmark: DataFrame, width: int) -> DataFrame:
    if width < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(
        col("item_id").alias("phrase_id"),
        tokenize(text_or_empty("text")).alias("words"),
    )
    window_starts = items.selectExpr(
        "*", f"explode(sequence(1, greatest(size(words) - {width} + 1, 1))) AS first"
    )
    return window_starts.selectExpr(
        "phrase_id", f"array_join(slice(words, first, {width}), ' ') AS text"
    )
