"""BM25 ranked search over an inverted index of all terms.

The index is partitioned by document into bounded-size segments, each with its own posting lists. This spreads
high-frequency terms across all tasks and lets the index be built without a shuffle. Each block of queries is broadcast
to every segment, which finds its top documents with ``range_maximum``, and only those hits are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
)

from fairnight.batches import Columns, map_partitions
from fairnight.execution import checkpoint, row_count, materialize_parquet
from fairnight.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from fairnight.llm.corpus import NO_ID, text_or_empty
from fairnight.llm.hashing import Hashes, ascii_lower, is_alphanumeric, hash_words
from fairnight.llm.range_maximum import DOCUMENT_BITS, PostingLists, TopHits
from fairnight.llm.tasks import broadcasting, batch_by_size, map_slices, slice_batches
from fairnight.operators.joins import lookup_join
from fairnight.operators.ranking import top_rows_per_group
from fairnight.sources.files import temporary_folder

SEGMENT_TERMS = 1_000_000
# Queries are broadcast in blocks of about this many terms, at 24 bytes each.
BLOCK_TERMS = 500_000
# Approximate number of postings per batch of queries within a segment. This bounds the number of open intervals.
SEARCH_POSTINGS = 500_000

# A segment holds its documents sorted by id, its terms sorted by hash, and their posting lists.
_SEGMENT_SCHEMA = (
    "ids array<bigint>, lengths array<int>, terms array<bigint>, list_sizes array<int>, "
    "documents array<int>, counts array<int>"
)
# Each segment is one large row. Write one row group per segment so readers do not load many at once.
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class BM25:
    """BM25 parameters. Scoring uses integer arithmetic so that scores and ties are reproducible across machines.

    A term's IDF weight is ``floor(1000 ln((N + 1) / (df + 0.5)))``, where ``N`` is the number of documents with at
    least one term. Its impact on a document is ``tf / (tf + k1 (1 - b + b n / mean n))`` in millionths, with the length
    normalization factor in hundredths and both rounded down. The score is the sum of weight times impact over the
    query terms, including repeated terms.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )


class CorpusSize(NamedTuple):
    """The number of documents with at least one term, and the total number of term occurrences."""

    documents: int
    terms: int


class _QueryBlock(NamedTuple):
    """The weighted terms of a block of queries, sorted by query."""

    queries: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted inverted index. A term is a maximal run of digits, letters and non-ASCII characters, with ASCII
    letters lowercased. Terms are compared by their 64-bit hashes."""

    segments: DataFrame
    size: CorpusSize

    @classmethod
    def build(cls, documents: DataFrame, folder: str) -> Self:
        """Index every term of the documents (``doc_id``, ``text``) and write the index to a new folder.

        Each row is a document, and rows are not deduplicated. Null or empty text has no terms and never matches.
        Texts are never truncated, other columns are ignored, and empty input produces an empty index.
        """
        doc_id = coalesce(col("doc_id").cast("bigint"), lit(NO_ID))
        segments = map_partitions(
            documents.select(doc_id.alias("id"), text_or_empty("text").alias("text")),
            _build_segments,
            _SEGMENT_SCHEMA,
        )
        segments.write.options(**_SINGLE_ROW_GROUP_OPTIONS).parquet(
            folder, compression="zstd"
        )
        return cls.open(documents.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, *further_folders: str) -> Self:
        """Load the indexes in ``folder`` and ``further_folders`` as a single index.

        Segments store no corpus-level statistics, so new batches of documents can be indexed incrementally. The
        combined index ranks exactly like one built from all the documents at once.
        """
        segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(folder, *further_folders)
        doc_lengths = segments.selectExpr("explode(lengths) AS terms")
        return cls(
            segments,
            CorpusSize(
                *doc_lengths.selectExpr(
                    "count_if(terms > 0)", "coalesce(sum(terms), 0)"
                ).first()
            ),
        )

    def search(
        self, queries: DataFrame, limit: int = 10, bm25: BM25 = BM25()
    ) -> DataFrame:
        """Return the top ``limit`` documents with a positive score for each query (``item_id``, ``text``).

        The output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are broken by ascending
        id, nulls last. A query with no indexed terms, such as a null query, returns no rows. Queries are deduplicated,
        and different texts that share an id, or have a null id, are ranked independently.
        """
        if limit < 1:
            raise ValueError("A search must ask for at least one document")
        spark = queries.sparkSession
        with temporary_folder(spark, "search") as scratch:
            texts = queries.select(
                "item_id", text_or_empty("text").alias("text")
            ).distinct()
            texts = materialize_parquet(
                texts.withColumn("query", monotonically_increasing_id()), scratch
            )
            for block in _iter_query_blocks(
                self._weighted_terms(texts, scratch), f"{scratch}/blocks"
            ):
                with broadcasting(spark, block) as broadcast_block:
                    search_fn = partial(
                        _search_segments,
                        block=broadcast_block,
                        limit=limit,
                        bm25=bm25,
                        size=self.size,
                    )
                    hits = map_partitions(
                        self.segments,
                        search_fn,
                        "query bigint, id bigint, score bigint",
                    )
                    top_hits = top_rows_per_group(
                        hits, ["query"], [desc("score"), "id"], limit
                    )
                    top_hits.write.mode("append").parquet(f"{scratch}/hits")
            results = spark.read.parquet(f"{scratch}/hits").join(
                texts.select("query", "item_id"), "query"
            )
            return checkpoint(
                results.selectExpr(
                    "item_id", "rank", f"nullif(id, {NO_ID}) AS doc_id", "score"
                )
            )

    def _weighted_terms(self, texts: DataFrame, scratch: str) -> DataFrame:
        """Return ``query``, ``term`` and ``weight`` (count times IDF) for each query term that can affect a score."""
        query_terms = map_slices(
            texts.select("query", "text"),
            _extract_query_terms,
            "query bigint, term bigint",
        )
        query_terms = materialize_parquet(
            query_terms.groupBy("query", "term").count(), scratch
        )
        list_sizes = self.segments.selectExpr(
            "inline(arrays_zip(terms, list_sizes)) AS (term, size)"
        )
        matched_sizes = lookup_join(
            list_sizes,
            query_terms.select("term").distinct(),
            ["term"],
            "left_semi",
            lookup_rows=row_count(query_terms),
        )
        idf = expr(
            f"floor(1000D * ln({2 * self.size.documents + 2}D / (2 * sum(size) + 1))) AS rarity"
        )
        weighted = lookup_join(
            query_terms, matched_sizes.groupBy("term").agg(idf), ["term"]
        ).where("rarity > 0")
        return materialize_parquet(
            weighted.selectExpr("query", "term", "count * rarity AS weight"), scratch
        )


def _hash_terms(texts: pa.Array) -> Hashes:
    data, offsets = flatten_bytes(texts)
    lowered = ascii_lower(data)
    hashes, offsets = hash_words(lowered, offsets, is_alphanumeric(lowered))
    return Hashes(hashes.view(np.int64), offsets)


def _extract_query_terms(texts: pa.RecordBatch) -> Columns:
    terms = _hash_terms(texts["text"])
    return {
        "query": texts["query"].take(parent_indices(terms.offsets)),
        "term": terms.values,
    }


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def tokenize_batch(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = _hash_terms(batch["text"])
        return batch["id"].to_numpy(), np.diff(terms.offsets), terms.values

    for chunks in batch_by_size(
        map(tokenize_batch, slice_batches(batches)),
        lambda chunk: len(chunk[0]) + len(chunk[2]),
        SEGMENT_TERMS,
    ):
        ids, lengths, hashes = map(np.concatenate, zip(*chunks))
        id_order = np.argsort(ids, kind="stable")
        term_codes, terms = pd.factorize(hashes, sort=True)
        term_doc_keys = term_codes << DOCUMENT_BITS | np.repeat(
            np.argsort(id_order), lengths
        )
        postings, counts = np.unique(term_doc_keys, return_counts=True)
        list_indices, doc_indices = np.divmod(postings, 1 << DOCUMENT_BITS)
        int32_columns = {
            "lengths": lengths[id_order],
            "list_sizes": np.bincount(list_indices),
            "documents": doc_indices,
            "counts": counts,
        }
        yield {"ids": [ids[id_order]], "terms": [terms]} | {
            name: [values.astype(np.int32)] for name, values in int32_columns.items()
        }


def _iter_query_blocks(terms: DataFrame, folder: str) -> Iterator[_QueryBlock]:
    """Hash-partition the terms by query and yield each partition as a block. Always yields at least one block."""
    num_blocks = row_count(terms) // BLOCK_TERMS + 1
    partitioned = terms.withColumn("block", pmod(F.hash("query"), lit(num_blocks)))
    partitioned.repartition("block").write.partitionBy("block").parquet(folder)
    partitioned = terms.sparkSession.read.schema(partitioned.schema).parquet(folder)
    for block_id in range(num_blocks):
        block = partitioned.where(f"block = {block_id}").toArrow().sort_by("query")
        yield _QueryBlock(
            *(block[name].to_numpy() for name in ("query", "term", "weight"))
        )


def _search_segments(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast[_QueryBlock],
    limit: int,
    bm25: BM25,
    size: CorpusSize,
) -> Iterator[Columns]:
    """Yield each query's top hits in a partition. Hits from one segment raise the pruning threshold for the next."""
    query_ids, query_indices = np.unique(block.value.queries, return_inverse=True)
    hits = TopHits(len(query_ids), limit)
    for batch in batches:
        for row in range(batch.num_rows):
            segment = {
                name: batch[name][row].values.to_numpy() for name in batch.schema.names
            }
            term_indices = pd.Index(segment["terms"]).get_indexer(block.value.terms)
            matched = np.flatnonzero(term_indices >= 0)
            selected_lists = np.unique(term_indices[matched])
            selected_lists = selected_lists[
                np.argsort(-segment["list_sizes"][selected_lists], kind="stable")
            ]
            posting_lists = _build_posting_lists(segment, selected_lists, bm25, size)
            list_indices = pd.Index(selected_lists).get_indexer(term_indices)
            for terms in _split_at_query_boundaries(
                matched,
                query_indices[matched],
                segment["list_sizes"][term_indices[matched]],
            ):
                posting_lists.search(
                    query_indices[terms],
                    list_indices[terms],
                    block.value.weights[terms],
                    hits,
                )
    yield {"query": query_ids[hits.queries], "id": hits.ids, "score": hits.scores}


def _split_at_query_boundaries(
    terms: np.ndarray, query_indices: np.ndarray, list_sizes: np.ndarray
) -> list[np.ndarray]:
    """Split the terms at query boundaries into batches of about ``SEARCH_POSTINGS`` postings."""
    starts = find_run_starts(query_indices)
    return np.split(
        terms,
        starts[
            find_run_starts(lengths_to_offsets(list_sizes)[starts] // SEARCH_POSTINGS)
        ],
    )[1:]


def _build_posting_lists(
    segment: dict[str, np.ndarray],
    selected_lists: np.ndarray,
    bm25: BM25,
    size: CorpusSize,
) -> PostingLists:
    """Build the selected posting lists with their BM25 impacts.

    Impacts depend on corpus statistics and search parameters, so they and their tables are computed at query time.
    """
    list_sizes = segment["list_sizes"][selected_lists]
    postings = concat_ranges(
        lengths_to_offsets(segment["list_sizes"])[selected_lists], list_sizes
    )
    doc_indices = segment["documents"][postings]
    counts = segment["counts"][postings].astype(np.int64)
    # Use Python integers because document length times document count can overflow int64.
    relative_lengths = (
        segment["lengths"].astype(object)
        * (bm25.b_percent * size.documents)
        // max(size.terms, 1)
    )
    length_norms = bm25.k1_tenths * (
        100 - bm25.b_percent + relative_lengths.astype(np.int64)
    )
    return PostingLists(
        segment["ids"],
        list_sizes,
        doc_indices,
        10**9 * counts // (1000 * counts + length_norms[doc_indices]),
    )
