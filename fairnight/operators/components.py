"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairnight.execution import has_at_most_rows, checkpoint
from fairnight.operators.joins import lookup_join

# At or below this edge count, finishing on the driver is faster than running more distributed iterations.
LOCAL_EDGES = 200_000


def connected_components(edges: DataFrame, max_edges: int | None = None) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns ``source`` and ``target``.

    Returns ``node`` and ``component``, the ID of a representative node in its component. Each iteration merges
    every node into the neighbour with the lowest hash. The graph shrinks by a constant factor regardless of
    topology, so even a long chain takes a logarithmic number of iterations.
    ``max_edges`` is an optional, guaranteed upper bound on the edge count.
    """
    if max_edges is not None and max_edges <= LOCAL_EDGES:
        return _finish_in_memory(edges)
    leader_mappings = []
    edges = checkpoint(edges.select("source", "target"))
    while not has_at_most_rows(edges, LOCAL_EDGES):
        leader_mappings.append(
            checkpoint(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = checkpoint(_contract(edges, leader_mappings[-1]))

    labels = _finish_in_memory(edges)
    for leaders in reversed(leader_mappings):
        labelled = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints_sql = ", ".join(
        f"struct(xxhash64({seed}, {col}) AS draw, {col} AS id)"
        for col in ("source", "target")
    )
    candidates = edges.selectExpr(
        "explode(array(source, target)) AS node", f"least({endpoints_sql}) AS offer"
    )
    return candidates.groupBy("node").agg(expr("min(offer).id AS leader"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    canonical_edges = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return canonical_edges.filter("source <> target").distinct()


def _finish_in_memory(edges: DataFrame) -> DataFrame:
    table = edges.toArrow()
    endpoints = pa.concat_arrays(
        [table[col].combine_chunks() for col in ("source", "target")]
    ).dictionary_encode()
    sources, targets = np.split(endpoints.indices.to_numpy(), 2)
    roots = np.arange(len(endpoints.dictionary))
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
    labels = pa.table(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(roots)}
    )
    return edges.sparkSession.createDataFrame(labels)
