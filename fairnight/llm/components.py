"""Connected components of a graph with integer node ids, computed entirely on the executors."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from fairnight.batches import Columns, map_partitions
from fairnight.execution import row_count, create_small_dataframe, materialize_parquet
from fairnight.llm.hashing import mix64
from fairnight.operators.joins import lookup_join

TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame, scratch: str) -> DataFrame:
    """Label each ``node`` in the edges (``source``, ``target``) with a ``component``, the id of a member node.

    Edges are partitioned evenly, so high-degree nodes do not cause skew. Each task finds the components of its own
    partition and proposes a leader for each. Every node takes the proposed leader with the lowest hash, and the
    contracted graph of leaders is the input to the next iteration. The hash is reseeded on each iteration, so even
    a path graph shrinks by a constant factor.
    """
    label_history = []
    edges = materialize_parquet(edges.select("source", "target"), scratch)
    while edge_count := row_count(edges):
        propose_leaders = partial(_propose_leaders, seed=len(label_history))
        candidates = map_partitions(
            edges.repartition(edge_count // TASK_EDGES + 1),
            propose_leaders,
            "node long, leader long, draw long",
        )
        label_history.append(
            materialize_parquet(
                candidates.groupBy("node").agg(
                    min_by("leader", "draw").alias("component")
                ),
                scratch,
            )
        )
        for endpoint in ("source", "target"):
            edges = relabel(edges, endpoint, label_history[-1])
        canonical_edges = edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges = materialize_parquet(
            canonical_edges.filter("source <> target").distinct(), scratch
        )

    labels = (
        label_history.pop()
        if label_history
        else create_small_dataframe(
            edges.sparkSession, [], "node bigint, component bigint"
        )
    )
    for leaders in reversed(label_history):
        labels = materialize_parquet(relabel(leaders, "component", labels), scratch)
    return labels


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unlabelled nodes keep their own id."""
    label_count = row_count(labels)
    labels = labels.selectExpr(f"node AS {column}", "component AS _label")
    labelled = lookup_join(rows, labels, [column], "left", lookup_rows=label_count)
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def _propose_leaders(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[Columns]:
    endpoints = [
        np.stack([batch["source"].to_numpy(), batch["target"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    node_hashes, first_indices, node_indices = np.unique(
        mix64(mix64(endpoints) + np.uint64(seed)).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    sources, targets = np.split(node_indices, 2)
    roots = np.arange(len(node_hashes))
    while (roots[sources] != roots[targets]).any():
        source_roots = roots[sources]
        target_roots = roots[targets]
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield {
        "node": endpoints[first_indices],
        "leader": endpoints[first_indices][roots],
        "draw": node_hashes[roots],
    }
