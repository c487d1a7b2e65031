"""A positional inverted index with phrase and proximity search, implemented using only DataFrame operations."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from fairnight.execution import checkpoint, row_count
from fairnight.llm.corpus import DOCUMENT_KEY, select_keyed_texts, text_or_empty
from fairnight.operators.joins import lookup_join, null_safe_join

# All non-alphanumeric ASCII characters. Java matches a list of single characters faster than ranges.
_WORD_BREAK = (
    "["
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Sorting postings takes about ten times the memory of their text, so segments are smaller than input splits.
_SEGMENTS_PER_SPLIT = 4


def tokenize(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters."""
    return array_remove(split(text, _WORD_BREAK), "")


def term_of(word: Column) -> Column:
    """Return a 64-bit hash of the word after lowercasing only its ASCII letters."""
    # ``translate`` is slow, so use it only for words that ``lower`` would get wrong.
    lowercased = (
        when(octet_length(word) == length(word), lower(word))
        .when(word.rlike("[A-Z]"), translate(word, ascii_uppercase, ascii_lowercase))
        .otherwise(word)
    )
    return xxhash64(lowercased)


@dataclass(frozen=True)
class PositionalIndex:
    """An index whose ``postings`` hold the ``term``, document key and zero-based ``position`` of every word.

    Each file is a segment that covers a subset of the documents and is sorted by term. Only the texts are shuffled,
    never the far larger postings, and the posting list of a frequent term is spread across all segments. A sentinel
    posting for the empty string marks the end of each document.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, folder: str, segment_bytes: int | None = None
    ) -> Self:
        """Index every word of the documents (``doc_id``, ``text``) in a new folder.

        Whole documents are repartitioned into segments of about ``segment_bytes`` of text, regardless of the input
        partitioning. The default is a quarter of ``spark.sql.files.maxPartitionBytes``.
        """
        texts = _partition_into_segments(select_keyed_texts(documents), segment_bytes)
        words = concat(tokenize(col("text")), array(lit("")))
        tokens = texts.select(
            *DOCUMENT_KEY, posexplode(words).alias("position", "word")
        )
        postings = tokens.select(
            term_of(col("word")).alias("term"), *DOCUMENT_KEY, "position"
        )
        postings.sortWithinPartitions("term").write.parquet(folder, compression="zstd")
        return cls.open(documents.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open an existing index in ``folder``."""
        return cls(spark.read.parquet(folder))

    def lengths(self) -> DataFrame:
        """Return the document key and ``n_words`` of each indexed row."""
        return self.postings.filter(col("term") == xxhash64(lit(""))).selectExpr(
            *DOCUMENT_KEY, "bigint(position) n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of the phrases (``phrase_id``, ``text``).

        Each word may appear up to ``slop`` positions later than in the exact phrase, so a slop of 1 allows one
        inserted word and a slop of 2 also allows swapping adjacent words.

        The posting lists of a phrase's two rarest terms are shifted by the terms' offsets and intersected. Only the
        resulting candidate positions are checked against the posting lists of its other terms.

        Returns ``phrase_id``, the document key, and the word span from ``start`` to ``end`` (exclusive). Phrases may
        share an id. A phrase without words matches nothing, and matches from duplicate phrases or documents are
        deduplicated.
        """
        if slop < 0:
            raise ValueError("The slop must not be negative")
        terms = transform(tokenize(text_or_empty("text")), term_of)
        queries = phrases.select("phrase_id", terms.alias("terms")).filter(
            "size(terms) > 0"
        )
        queries = checkpoint(queries.withColumn("phrase", xxhash64("terms")))
        unique_phrases = queries.select("phrase", "terms").distinct()
        phrase_terms = checkpoint(
            unique_phrases.selectExpr(
                "phrase", "size(terms) AS length", "posexplode(terms) AS (slot, term)"
            )
        )

        vocabulary = phrase_terms.select("term").distinct()
        postings = _lookup_postings(self.postings, vocabulary, row_count(phrase_terms))
        candidates = checkpoint(
            self._candidates(
                checkpoint(_find_rarest_terms(phrase_terms, postings)), slop
            )
        )
        matches = _verify_phrase_candidates(candidates, phrase_terms, postings, slop)
        phrase_ids = queries.select("phrase", "phrase_id").distinct()
        matches_with_ids = lookup_join(
            matches, phrase_ids, ["phrase"], lookup_rows=row_count(queries)
        )
        return matches_with_ids.select("phrase_id", *DOCUMENT_KEY, "start", "end")

    def _candidates(self, rarest_terms: DataFrame, slop: int) -> DataFrame:
        """Find candidate start positions (``origin``) for each phrase from its two rarest terms."""
        # Overlapping phrases usually have the same two rarest terms, so they can share one intersection.
        pairs = rarest_terms.select("pair", "rarest", "second", "gap").distinct()
        max_rows = row_count(rarest_terms)
        # Read both posting lists in one scan. Keep a position only if the terms in both roles map to it.
        roles = pairs.selectExpr(
            "pair",
            f"stack(2, rarest, 0, 0, 1, second, gap, {slop}, 2) (term, gap, slop, role)",
        )
        positions_sql = "explode(sequence(position - gap - slop, position - gap + slop)) AS position"
        shifted = _lookup_postings(self.postings, roles, 2 * max_rows).selectExpr(
            "pair", *DOCUMENT_KEY, "role", positions_sql
        )
        intersection = (
            shifted.groupBy("pair", *DOCUMENT_KEY, "position")
            .agg(bit_or("role").alias("roles"))
            .filter("roles = 3")
        )
        candidates = lookup_join(
            intersection,
            rarest_terms.select("pair", "phrase", "slot"),
            ["pair"],
            lookup_rows=max_rows,
        )
        origins_sql = (
            f"explode(sequence(position - slot - {slop}, position - slot)) AS origin"
        )
        return candidates.selectExpr("phrase", *DOCUMENT_KEY, origins_sql).distinct()


def _partition_into_segments(texts: DataFrame, segment_bytes: int | None) -> DataFrame:
    if segment_bytes is None:
        split_bytes = (
            texts.sparkSession._jsparkSession.sessionState()
            .conf()
            .filesMaxPartitionBytes()
        )
        segment_bytes = split_bytes // _SEGMENTS_PER_SPLIT
    if segment_bytes < 1:
        raise ValueError("A segment needs room for at least one byte")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return texts.repartition(text_bytes // segment_bytes + 1)


def _lookup_postings(
    postings: DataFrame, terms: DataFrame, max_terms: int
) -> DataFrame:
    # A non-nullable join key enables the fast path for joins on a single integer.
    terms = terms.withColumn("term", coalesce("term", lit(0)))
    return lookup_join(postings, terms, ["term"], lookup_rows=max_terms)


def _find_rarest_terms(phrase_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Find the two rarest terms of each phrase whose terms all occur in the index.

    Returns the ``rarest`` term, its offset in the phrase (``slot``), the ``second`` rarest and the ``gap`` to it.
    """
    frequencies = postings.groupBy("term").agg(count("*").alias("frequency"))
    indexed_terms = lookup_join(
        phrase_terms, frequencies, ["term"], lookup_rows=row_count(phrase_terms)
    )
    ranked = indexed_terms.groupBy("phrase", "length").agg(
        expr("sort_array(collect_list(struct(frequency, term, slot))) AS terms")
    )
    rarest_terms = ranked.filter("size(terms) = length").selectExpr(
        "phrase",
        "terms[0].term AS rarest",
        "terms[0].slot AS slot",
        "terms[least(length - 1, 1)].term AS second",
        "terms[least(length - 1, 1)].slot - terms[0].slot AS gap",
    )
    return rarest_terms.withColumn("pair", xxhash64("rarest", "second", "gap"))


def _verify_phrase_candidates(
    candidates: DataFrame, phrase_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return the spans of candidates that have a matching posting for every term of the phrase."""
    expected_postings = lookup_join(candidates, phrase_terms, ["phrase"]).selectExpr(
        "*", f"explode(sequence(origin + slot, origin + slot + {slop})) AS position"
    )
    candidate_postings = lookup_join(
        postings, candidates.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    matched_postings = null_safe_join(
        expected_postings,
        candidate_postings,
        [*DOCUMENT_KEY, "position", "term"],
        "left_semi",
    )
    grouped = matched_postings.groupBy("phrase", "length", *DOCUMENT_KEY, "origin").agg(
        expr("sort_array(collect_list(struct(term, slot, position))) AS options")
    )
    # Greedily assign each slot the first unused position of its term, so that no word is matched twice.
    assignment_sql = """aggregate(
        options,
        named_struct('term', 0L, 'slot', -1, 'position', -1, 'filled', 0, 'start', int(NULL), 'end', 0),
        (done, next) -> if(
            next.slot = done.slot OR (next.term = done.term AND next.position <= done.position),
            done,
            named_struct(
                'term', next.term, 'slot', next.slot, 'position', next.position, 'filled', done.filled + 1,
                'start', least(done.start, next.position), 'end', greatest(done.end, next.position + 1))))"""
    assigned = grouped.filter("size(options) >= length").selectExpr(
        "*", f"inline(array({assignment_sql}))"
    )
    return (
        assigned.filter("filled = length")
        .select("phrase", *DOCUMENT_KEY, "start", "end")
        .distinct()
    )
