"""Document table schema and helpers for joining results back to documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from fairnight.operators.joins import lookup_join, null_safe_join

# ``version`` is a hash of the text. It distinguishes rows that have a duplicate or null id but different text.
DOCUMENT_KEY = ("doc_id", "version")
# Sentinel that replaces null ids when ordering, so they sort last.
NO_ID = 2**63 - 1


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_keyed_texts(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key, ``text`` (never null) and any additional ``columns``."""
    text = text_or_empty("text")
    return documents.select(
        col("doc_id").cast("bigint"),
        F.hash(text).alias("version"),
        text.alias("text"),
        *columns,
    )


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the document key and nest all original columns in a ``row`` struct to avoid name collisions."""
    return select_keyed_texts(documents, struct("*").alias("row")).drop("text")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``rejected``, preserving all columns."""
    return lookup_join(
        select_keyed_rows(documents),
        rejected.select(*DOCUMENT_KEY).distinct(),
        DOCUMENT_KEY,
        "left_anti",
    ).select("row.*")


def with_collected_list(
    rows: DataFrame,
    items: DataFrame,
    on: Sequence[str],
    output_column: str,
    how: str = "left",
) -> DataFrame:
    """Add ``output_column``, a sorted array of each row's matching ``items`` as structs of their non-key columns.

    Each array must be bounded by the size of its row, as the spans of a text are. Their total size grows with the
    corpus, so they are never broadcast.
    """
    item_struct = struct(*(column for column in items.columns if column not in on))
    grouped_items = items.groupBy(*on).agg(
        sort_array(collect_list(item_struct)).alias(output_column)
    )
    joined = null_safe_join(rows, grouped_items.hint("merge"), on, how)
    return joined.withColumn(output_column, coalesce(output_column, array()))


def merge_spans(spans: DataFrame, keys: Sequence[str] = DOCUMENT_KEY) -> DataFrame:
    """Merge overlapping or adjacent spans (``start``, exclusive ``end``) per ``keys``, by default per document."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        spans.selectExpr(
            *keys,
            "start",
            "end",
            f"max(end) OVER ({window_prefix} 1 PRECEDING) AS reached",
        )
        .selectExpr(
            *keys,
            "end",
            f"max(if(start <= reached, NULL, start)) OVER ({window_prefix} CURRENT ROW) AS start",
        )
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )
