"""Test rankings, sampling and saved searches on synthetic tables large enough to expose errors."""

import itertools
import random
import statistics

import pytest

from fairnight.execution import checkpoint, create_small_dataframe
from fairnight.operators import (
    clusters,
    neighbourhoods,
    quantiles,
    saved_searches,
    views,
)
from tests.support import assert_same_rows, collect_tuples


def test_top_neighbourhoods_applies_limit_and_breaks_ties_by_name_and_borough(spark):
    # Name, borough, listing count and median price. The two Twin neighbourhoods tie for rank 15 by price.
    areas = [(f"N{i:02d}", "North", 40 + i, 300.0 - i) for i in range(14)]
    areas += [
        ("Twin", "West", 30, 200.0),
        ("Twin", "East", 31, 200.0),
        ("Small", "North", 29, 999.0),
    ]
    areas += [("Cheap", "North", 31, 100.0), ("Vast", "North", 99, 90.0)]
    rows = [
        (*key, price + offset - (size - 1) / 2)
        for *key, size, price in areas
        for offset in range(size)
    ]
    schema = "neighbourhood_cleansed string, neighbourhood_group_cleansed string, effective_price double"
    summary = neighbourhoods.neighbourhood_summary(
        create_small_dataframe(spark, rows, schema)
    )
    assert_same_rows(summary.collect(), [area for area in areas if area[0] != "Small"])

    by_price = [*areas[:14], ("Twin", "East", 31, 200.0)]
    by_count = [("Vast", "North", 99, 90.0), *reversed(areas[:14])]
    expected = [
        (ranking, rank, *area)
        for ranking, ranked_areas in (("price", by_price), ("count", by_count))
        for rank, area in enumerate(ranked_areas, start=1)
    ]
    assert_same_rows(neighbourhoods.top_neighbourhoods(summary).collect(), expected)


def test_cluster_size_ranking_breaks_ties_by_id_and_excludes_noise(spark):
    sizes = {label: 5 + label // 2 for label in range(20)} | {-1: 90, None: 95}
    rows = [
        (label, "ABBCCCD"[i % 7], 100.0 * (label or 0) + i)
        for label, size in sizes.items()
        for i in range(size)
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "undervalued_cluster int, neighbourhood_cleansed string, effective_price double",
    )
    summary = clusters.cluster_summary(df)
    expected_order = [
        18,
        19,
        16,
        17,
        14,
        15,
        12,
        13,
        10,
        11,
        8,
        9,
        6,
        7,
        4,
        5,
        2,
        3,
        0,
        1,
    ]
    summary_rows = summary.collect()
    assert [row[:3] for row in summary_rows] == [
        (n, sizes[n], 100 * n + (sizes[n] - 1) / 2) for n in expected_order
    ]
    assert (
        summary_rows[0].most_common_neighbourhoods,
        summary_rows[-1].most_common_neighbourhoods,
    ) == ("C | B | A", "B | C | A")
    assert collect_tuples(clusters.top_clusters(summary), "rank", "cluster_id") == list(
        enumerate(expected_order[:15], start=1)
    )


def test_chart_sample_preserves_group_proportions_of_sorted_input(spark):
    df = spark.range(40_000).selectExpr(
        "id",
        "string(int(log2(1 + id DIV 2500))) AS room_type",
        "1D AS effective_price",
        "2D AS predicted_price",
    )
    sample_counts = dict(views.chart_sample(df).groupBy("room_type").count().collect())
    assert sum(sample_counts.values()) == 3000
    for room_type, count in df.groupBy("room_type").count().collect():
        assert sample_counts[room_type] / 3000 == pytest.approx(
            count / 40_000, abs=0.05
        )


def test_bulk_searches_match_individual_filters_without_checkpointing_pairs(
    spark, monkeypatch
):
    rng = random.Random(1)
    listings = [
        (
            rng.choice("abc"),
            rng.choice("xy"),
            rng.uniform(20, 300),
            rng.uniform(0, 40),
            4.9,
            9,
            150.0,
            i % 2,
            None,
        )
        for i in range(1500)
    ]
    array_filters = [None, [], ["a"], ["b", "a", "b"], ["a", "b", None]], [None, ["y"]]
    filter_combinations = list(
        itertools.product(*array_filters, [120, 400], [None, 0, 25])
    )
    searches = [
        (search_id, *rng.choice(filter_combinations), *[None] * 5)
        for search_id in range(1000)
    ]

    checkpoints = []
    monkeypatch.setattr(
        saved_searches,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    result = saved_searches.overview(
        create_small_dataframe(
            spark,
            listings,
            "neighbourhood_group_cleansed string, room_type string, effective_price double, discount_pct double, "
            "review_scores_rating double, number_of_reviews int, predicted_price double, undervalued_candidate int, "
            "undervalued_cluster int",
        ),
        create_small_dataframe(
            spark,
            searches,
            "search_id bigint, boroughs array<string>, room_types array<string>, max_price int, min_discount int, "
            "clusters array<int>, min_reviews int, top_n int, min_rating double, only_candidates boolean",
        ),
    )

    def compute_expected_metrics(boroughs, room_types, max_price, min_discount):
        discount_threshold = 10 if min_discount is None else min_discount
        matches = [
            row
            for row in listings
            if row[2] <= max_price and row[3] >= discount_threshold
        ]
        matches = [
            row
            for row in matches
            if (boroughs is None or row[0] in boroughs)
            and row[1] in (room_types or "xy")
        ]
        medians = (
            statistics.median(row[index] for row in matches) if matches else None
            for index in (2, 6, 3)
        )
        return len(matches), sum(row[7] for row in matches), *medians

    assert_same_rows(
        result.collect(),
        [(search[0], *compute_expected_metrics(*search[1:5])) for search in searches],
    )
    assert max(df.count() for df in checkpoints) <= len(listings)


def test_searches_exceeding_task_row_limit_join_listings_once(spark, monkeypatch):
    listings = spark.range(3000, numPartitions=3).selectExpr(
        "string(id % 3) AS neighbourhood_group_cleansed",
        "if(id % 7 = 0, NULL, string(id % 2)) AS room_type",
        "double(50 + id % 4 * 25) AS effective_price",
        "if(id % 5 = 0 OR id % 3 = 2, NULL, 30 * abs(sin(id))) AS discount_pct",
        "150D + id / 1e6 AS predicted_price",
        "4.9D AS review_scores_rating",
        "id % 20 AS number_of_reviews",
        "int(id % 9 = 0) AS undervalued_candidate",
        "if(id % 9 = 0, int(id % 4), NULL) AS undervalued_cluster",
    )
    searches = create_small_dataframe(
        spark,
        [
            (1, None, None, 99, 0),
            (2, ["2"], ["1"], 200, 0),
            (3, ["0", "1"], None, 200, 21),
            (4, [], None, 99, 0),
        ],
        "search_id bigint, boroughs array<string>, room_types array<string>, max_price int, min_discount int",
    ).selectExpr(
        "*",
        "array(1, 2) AS clusters",
        "5 min_reviews",
        "5 top_n",
        "4D min_rating",
        "false only_candidates",
    )
    expected = saved_searches.overview(listings, searches).collect()

    join_calls = []
    original_matches = saved_searches._Searches.matches
    monkeypatch.setattr(quantiles, "GROUP_ROWS", 400)
    monkeypatch.setattr(
        saved_searches._Searches,
        "matches",
        lambda *args: join_calls.append(args) or original_matches(*args),
    )
    assert_same_rows(
        saved_searches.overview(listings, searches).collect(), expected, tolerance=1e-14
    )
    assert len(join_calls) == 1
