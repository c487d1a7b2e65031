"""Test helpers for generating synthetic text and small document DataFrames."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fairnight.execution import create_small_dataframe

_SYLLABLES = ("ba", "ko", "mi", "ré", "tu", "sen", "lor", "vi", "na", "de", "pol", "ga")
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in ("", *_SYLLABLES) for c in ("", *_SYLLABLES)
]
_FREQUENCIES = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "version",
    "row",
    "spans",
    "start",
    "end",
    "kept",
    "score",
    "size",
    "node",
    "term",
    "position",
    "content",
    "kind",
    "license",
    "digest",
    "half",
    "host",
    "steps",
    "_shard",
    "_right_doc_id",
    "a.b",
    "document",
    "forks",
    "weight",
    "rank",
    "place",
    "query",
    "id",
    "shared",
)


def words(seed: object, count: int) -> list[str]:
    """Sample synthetic words from a Zipf-like distribution."""
    return random.Random(str(seed)).choices(_VOCABULARY, _FREQUENCIES, k=count)


def prose(seed: object, count: int) -> str:
    """Generate a text of ``count`` synthetic words."""
    return " ".join(words(seed, count))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones. Operators must tolerate them and never read them."""
    return df.select(
        "*",
        *(
            lit("clash").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with conflicting columns added."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, schema).coalesce(2)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a document DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id bigint, text string")


def make_edge_case_rows(text: str) -> list[tuple[int | None, str | None]]:
    """Return rows covering null and blank text, a duplicate row, an ID with two different texts, and a null ID."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t"),
        (-4, text),
        (-4, text),
        (-4, prose("other", 70)),
        (None, text),
    ]


def runs_no_python(spark: SparkSession, action) -> bool:
    """Return whether ``action`` triggers SQL executions and none of their physical plans has a Python operator."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    prior_executions = status_store.executionsList()
    last_execution_id = (
        prior_executions.last().executionId() if prior_executions.size() else -1
    )
    action()
    listener_bus.waitUntilEmpty()
    executions = status_store.executionsList().reverseIterator()
    plans = []
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > last_execution_id
    ):
        plans.append(execution.physicalPlanDescription())
    return bool(plans) and not any(
        marker in plan for plan in plans for marker in ("Python", "InArrow", "InPandas")
    )
