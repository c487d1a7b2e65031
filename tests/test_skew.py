"""Quantiles, joins, ranks and connected components match across the small-data and large-data code paths."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from fairnight.execution import create_small_dataframe
from fairnight.operators import joins, quantiles
from fairnight.operators.components import connected_components
from fairnight.operators.joins import lookup_join
from fairnight.operators.quantiles import Quantile, median, quantile_of, summarize
from fairnight.operators.ranking import (
    most_common_values,
    rank_rows,
    top_rows_per_group,
)
from tests.support import assert_same_rows, physical_plan, collect_tuples


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {
        "spread": [
            rng.lognormvariate(0, 30) * rng.choice([-1, 0, 1]) for _ in range(300)
        ],
        "crowded": [40.7 + rng.random() * 1e-9 for _ in range(200)],
        "tied": [5.0] * 150 + [4.9, None],
        "few": [1.0, 2.0, 3.0, 10.0],
        "unknown": [None] * 30,
        None: [float(i) for i in range(41)],
    }


@pytest.mark.parametrize("weighted", [False, True])
def test_grouped_quantiles_are_exact(spark, groups, any_size, weighted):
    probabilities = (0, 0.25, 0.5, 0.99, 1)
    rows = [
        (key, x, 1 + i % 3 if weighted else 1)
        for key, xs in groups.items()
        for i, x in enumerate(xs)
    ]
    df = create_small_dataframe(spark, rows, "key string, x double, weight int")
    quantile_specs = {
        f"q{i}": Quantile("x", p, "weight" if weighted else None)
        for i, p in enumerate(probabilities)
    }

    def compute_expected_row(key):
        values = [
            x
            for group, x, weight in rows
            if group == key and x is not None
            for _ in range(weight)
        ]
        return (
            key,
            len(groups[key]),
            *(
                np.quantile(values, probabilities).tolist()
                if values
                else [None] * len(probabilities)
            ),
        )

    result = summarize(df, ["key"], {"rows": F.count("*"), **quantile_specs})
    assert_same_rows(
        result.collect(), map(compute_expected_row, groups), tolerance=1e-13
    )


def test_global_quantiles(spark, any_size):
    df = spark.range(101).selectExpr(
        "id", "-id * 0.5D AS other", "double(NULL) AS none"
    )
    aggregations = {
        "a": Quantile("id", 0.9),
        "rows": F.count("*"),
        "b": median("other"),
        "c": median("none"),
    }
    assert collect_tuples(summarize(df, [], aggregations)) == [(90, 101, -25, None)]
    assert quantile_of(df.limit(0), "id", 0.5) is None


def test_compress_values_shrinks_large_group_and_preserves_total_weight(spark):
    values_df = spark.range(100_000).selectExpr(
        "0 AS _series", "sqrt(id) AS _value", "1L AS _weight"
    )
    compressed_df = quantiles._compress_values(
        values_df, ["_series"], "array(0.5D)", quantiles.RESOLUTIONS[0]
    )
    row_count, total_weight = compressed_df.selectExpr(
        "count(*)", "sum(_weight)"
    ).first()
    assert total_weight == 100_000
    assert row_count < 500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, any_size, how):
    df = spark.range(120).selectExpr(
        "id", "CASE WHEN id < 50 THEN 0 WHEN id < 90 THEN id % 7 END AS key"
    )
    lookup = create_small_dataframe(
        spark, [(0, 10), (0, 30), (3, 0), (None, 100), (99, 0)], "key bigint, floor int"
    )
    expected = df.join(
        lookup.toDF("other", "floor"), expr("key <=> other AND id >= floor"), how
    ).drop("other")
    assert collect_tuples(
        lookup_join(df, lookup, ["key"], how, where="id >= floor")
    ) == collect_tuples(expected)


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_huge):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = lookup_join(
            spark.range(900).selectExpr("id", "0L AS key"),
            spark.range(5).toDF("key"),
            ["key"],
        )
        partition_sizes = [
            count for _, count in joined.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 900
    assert max(partition_sizes) < 300


@pytest.mark.parametrize("keys", [[], ["part"]])
def test_rank_rows_matches_row_number_across_range_partitions(spark, any_size, keys):
    df = spark.range(200).selectExpr(
        "id", "if(id < 150, NULL, id % 2) AS part", "id % 9 AS score"
    )
    partition_clause = "PARTITION BY part" if keys else ""
    expected = df.selectExpr(
        "*", f"row_number() OVER ({partition_clause} ORDER BY score DESC, id)"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert collect_tuples(
            rank_rows(df, [desc("score"), "id"], keys)
        ) == collect_tuples(expected)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_top_rows_per_group_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(
        top_rows_per_group(
            spark.range(99).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 3
        )
    )
    assert "Partial" in plan.split("Exchange")[1]


def test_most_common_values(spark):
    rows = [(1, name) for name in ("d", "d", "c", "b", "a", None, None, None)] + [
        (2, None)
    ]
    df = create_small_dataframe(spark, rows, "key int, name string")
    assert collect_tuples(most_common_values(df, ["key"], "name", "names")) == [
        (1, "d | a | b"),
        (2, "Unknown"),
    ]


def test_connected_components_on_chain_star_and_pair_graphs(spark, any_size):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(60)]
    star = [("s", f"s{i}") for i in range(40)]
    edges = create_small_dataframe(
        spark, [*chain, *star, *star, ("p", "p1")], "source string, target string"
    )
    labels = collect_tuples(connected_components(edges))
    assert len(labels) == 61 + 41 + 2
    assert all(node[0] == component[0] for node, component in labels)
    assert len({component for _, component in labels}) == 3


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_table_with_strings_is_broadcast_based_on_byte_size(
    spark, monkeypatch, width, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50_000)
    lookup = spark.range(100).selectExpr("id", f"repeat('x', {width}) AS path")
    joined = lookup_join(spark.range(300), lookup, ["id"], lookup_rows=100)
    assert (
        "Broadcast" in physical_plan(joined)
    ) == is_broadcast and joined.count() == 100
