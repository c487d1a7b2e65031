"""Edge case tests for peer labels, profiles, chart data, recommendations and searches."""

import pytest
from pyspark.sql.functions import desc

from fairnight.execution import create_small_dataframe
from fairnight.operators import clusters, distributions, saved_searches, views
from fairnight.operators.distributions import Histogram
from fairnight.operators.model_table import BOROUGH, MODEL_COLUMNS, model_table
from fairnight.operators.recommendations import with_recommendation_scores
from fairnight.operators.search import Search, search_listings
from fairnight.sources import schemas
from fairnight.sources.inputs import Inputs
from tests.support import assert_same_rows, collect_by_key, raw_table, collect_tuples


def test_value_labels_without_incident_data(spark):
    def make_listing(
        listing_id, price, rating, latitude=40.7, reviews=5, room_type=None
    ):
        scores = dict.fromkeys(
            ["review_scores_rating", "review_scores_value", "review_scores_location"],
            rating,
        )
        attributes = {
            "latitude": str(latitude),
            "longitude": "-73.9",
            "room_type": room_type,
        }
        return {
            "id": listing_id,
            "price": str(price),
            "number_of_reviews": reviews,
            **scores,
            **attributes,
        }

    listings = [
        make_listing("gem", 1, 5.0),
        make_listing("plain", 2, 4.0),
        make_listing("unreviewed", 3, 4.5, reviews=None),
        make_listing("unrated and remote", 10, None, latitude=40.9),
        make_listing("alone", 500, 3.0, room_type="Tent"),
    ]
    inputs = Inputs(
        spark,
        listings=raw_table(spark, schemas.LISTINGS, listings),
        listing_calendar=raw_table(spark, schemas.CALENDAR, []),
        listing_reviews=raw_table(spark, schemas.REVIEWS, []),
        stations=raw_table(
            spark,
            schemas.STATIONS,
            [{"gtfs_latitude": "40.7", "gtfs_longitude": "-73.9"}],
        ),
    )
    rows_by_id = collect_by_key(model_table(inputs))
    assert (len(MODEL_COLUMNS), len(rows_by_id["gem"])) == (104, 95)
    assert {
        listing_id: row.consumer_value_class for listing_id, row in rows_by_id.items()
    } == {
        "gem": 1,
        "plain": 0,
        "unreviewed": 0,
        "unrated and remote": 2,
        "alone": 1,
    }
    gem = rows_by_id["gem"]
    assert (gem.comparison_group, gem.group_price_q25, gem.group_price_q75) == (
        "Unknown | Unknown",
        1.75,
        4.75,
    )
    assert (
        gem.reviews_in_window,
        gem.missing_calendar_data,
        gem.missing_beds,
        gem.calendar_days,
    ) == (0, 1, 1, None)
    assert rows_by_id["alone"].overpriced_trap_label == 0


def test_histogram_edges(spark):
    df = spark.range(5).selectExpr(
        "id AS even", "7 AS constant", "double(NULL) AS unknown"
    )
    specs = [
        Histogram("even"),
        Histogram("constant", trimmed=True),
        Histogram("unknown", trimmed=True),
    ]
    assert collect_tuples(distributions.histograms(df, specs, bins=2)) == [
        ("constant", 0, 6.5, 7.0, 0),
        ("constant", 1, 7.0, 7.5, 5),
        ("even", 0, 0.0, 2.0, 2),
        ("even", 1, 2.0, 4.0, 3),
    ]


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    df = create_small_dataframe(
        spark,
        [("a", price) for price in (1.0, 1.0, 1.0, 101.0)],
        "key string, price double",
    )
    assert collect_tuples(distributions.box_stats(df, ["key"], "price")) == [
        ("a", 4, 1, 1, 26, 1, 26, 1)
    ]


def test_hexbin_handles_zero_range_axis(spark):
    df = create_small_dataframe(
        spark, [(2, 10.0), (2, 50.0), (2, 50.0), (None, 999.0)], "x int, y double"
    )
    assert collect_tuples(distributions.hexbin(df, "x", "y")) == [
        (0, 0, 2, 10, 1),
        (0, 40, 2, 50, 2),
    ]


def test_correlation_is_null_when_feature_is_constant_on_pairwise_complete_rows(spark):
    df = create_small_dataframe(
        spark,
        [(0.1, 1.0, 3.0), (0.1, 2.0, 1.0), (5.0, None, None)],
        "a double, b double, c double",
    )
    matrix = {
        row[:2]: row[2:]
        for row in distributions.correlation_matrix(df, ["a", "b", "c"]).collect()
    }
    assert (matrix["a", "a"], matrix["a", "b"], matrix["c", "b"]) == (
        (3, 1),
        (2, None),
        (2, -1),
    )


def test_cluster_summary_is_empty_with_only_noise_points(spark):
    summary_df = clusters.cluster_summary(
        create_small_dataframe(spark, [(-1,), (None,)], "undervalued_cluster int")
    )
    assert len(summary_df.columns) == 9 and summary_df.isEmpty()


def test_missing_null_and_constant_features_score_half_their_weight(spark):
    rows = [
        ("1", 150.0, "200", 7.0),
        ("2", 150.0, "100", 7.00001),
        ("3", 150.0, "0", None),
    ]
    schema = "id string, effective_price double, predicted_price string, review_scores_rating double"
    scored_df = with_recommendation_scores(create_small_dataframe(spark, rows, schema))
    assert_same_rows(
        scored_df.select(
            "display_name", "discount_pct", "rating_score_raw", "recommendation_score"
        ).collect(),
        [
            ("Listing 1", 25.0, 7.0, 72.5),
            ("Listing 2", 0.0, 7.00001, 27.5),
            ("Listing 3", None, 7.000005, 50.0),
        ],
    )


@pytest.fixture(scope="module")
def ranked(spark):
    return spark.range(400).selectExpr(
        "string(id) AS id",
        "string(id) AS display_name",
        f"if(id % 3 = 0, 'East', 'West') AS {BOROUGH}",
        "if(id % 5 = 0, 'Tent', 'Room') AS room_type",
        "double(id) AS effective_price",
        "double(2 * id) AS predicted_price",
        "if(id % 11 = 0, NULL, 4 + id % 10 / 10) AS review_scores_rating",
        "if(id % 13 = 0, NULL, double(id % 30)) AS discount_pct",
        "id % 20 AS number_of_reviews",
        "double(id % 4) AS recommendation_score",
        "int(id % 2) AS undervalued_candidate",
        "if(id % 2 = 1, int(id % 7) - 1, NULL) AS undervalued_cluster",
    )


def test_default_price_cap_depends_on_selected_facets_and_is_at_least_100(ranked):
    assert search_listings(ranked).first().price_cap == 379
    assert search_listings(ranked, Search(room_types=["Tent"])).first().price_cap == 375
    assert (
        search_listings(ranked.filter("effective_price < 50")).first().price_cap == 100
    )


def test_cluster_filter_keeps_unclustered_listings(ranked):
    result_df = search_listings(ranked, Search(clusters=[1]))
    assert collect_tuples(result_df.select("undervalued_cluster").distinct()) == [
        (None,),
        (1,),
    ]


def test_filters_on_missing_columns_are_skipped(ranked):
    assert (
        search_listings(
            ranked.select("id"), Search(boroughs=[], only_candidates=True)
        ).count()
        == 400
    )


@pytest.mark.parametrize("huge", [False, True])
def test_saved_searches_match_individual_searches(spark, ranked, request, huge):
    search_params = [
        {},
        {"boroughs": []},
        {"boroughs": ["East", "East", None, "east"], "top_n": 1},
        {
            "room_types": ["Tent"],
            "min_rating": 0.0,
            "min_discount": 0,
            "min_reviews": 0,
            "top_n": 99,
        },
        {"max_price": 200, "only_candidates": True, "clusters": [-1, 2, None]},
    ]
    expected = [
        (i, row.rank, row.id)
        for i, search in enumerate(Search(**params) for params in search_params)
        for row in views.top_recommendations(
            search_listings(ranked, search), search.top_n
        ).collect()
    ]
    schema = {
        "search_id": "bigint",
        "boroughs": "array<string>",
        "room_types": "array<string>",
        "max_price": "int",
        "min_rating": "double",
        "min_discount": "int",
        "min_reviews": "int",
        "only_candidates": "boolean",
        "clusters": "array<int>",
        "top_n": "int",
    }
    searches_df = raw_table(
        spark,
        schema,
        ({"search_id": i, **params} for i, params in enumerate(search_params)),
    )
    if huge:
        request.getfixturevalue("as_if_huge")
    assert collect_tuples(
        saved_searches.recommendations(ranked, searches_df), "search_id", "rank", "id"
    ) == sorted(expected)


def test_chart_sample_has_exact_size_and_is_deterministic(ranked):
    sample_df = views.chart_sample(ranked, size=101)
    assert sample_df.count() == 101
    assert collect_tuples(sample_df) == collect_tuples(
        views.chart_sample(ranked.orderBy(desc("id")).repartition(3), size=101)
    )
    prices = sorted(
        price
        for row in sample_df.collect()
        for price in (row.effective_price, row.predicted_price)
    )
    assert sample_df.first().axis_max == pytest.approx(
        prices[196] + 0.98 * (prices[197] - prices[196])
    )


def test_map_is_centred_on_displayed_points(ranked):
    points_df = views.map_points(
        ranked.selectExpr("*", "double(id) AS latitude", "1D AS longitude"), limit=2
    )
    assert collect_tuples(points_df, "id", "candidate_color", "centre_latitude") == [
        ("103", 255, 105),
        ("107", 255, 105),
    ]
