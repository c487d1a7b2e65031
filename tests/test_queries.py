"""Test the predefined queries end to end against their DuckDB reference SQL or documented error bounds."""

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fairnight.queries import (
    dashboard,
    dashboard_sql,
    estimates,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    maintenance,
    pricing,
    pricing_sql,
    profiles,
    profiles_sql,
)
from fairnight.queries.sql import statement
from tests.query_columns import COLUMNS, FIELDS
from tests.support import (
    assert_matches_sql,
    assert_near_quantile,
    collect_by_key,
    data_folder,
    run_sql,
)

STATEMENTS = {
    ingestion.listings_csv_round_trip: ingestion_sql.NULL_NORMALIZED_LISTINGS,
    ingestion.parse_incident_pages: ingestion_sql.FEED_RECORDS,
    ingestion.unreadable_feed_pages: ingestion_sql.UNREADABLE_PAGES,
    ingestion.ingest_incident_feeds: ingestion_sql.MERGED_FEEDS,
    ingestion.snapshot_catalog: ingestion_sql.SNAPSHOT_CATALOG,
    ingestion.resolve_snapshots: ingestion_sql.RESOLVED_SNAPSHOTS,
    ingestion.conform_incident_extract: ingestion_sql.CONFORMED_EXTRACT,
    ingestion.parse_listing_fields: ingestion_sql.LISTING_FIELDS,
    ingestion.clean_listings: ingestion_sql.CLEAN_LISTINGS,
    ingestion.clean_calendar: ingestion_sql.CLEAN_CALENDAR,
    ingestion.clean_stations: ingestion_sql.CLEAN_STATIONS,
    ingestion.clean_incidents: ingestion_sql.CLEAN_INCIDENTS,
    ingestion.validate_inputs: ingestion_sql.CLEANING_OUTCOMES,
    features.calendar_aggregate: features_sql.CALENDAR_AGGREGATE,
    features.review_aggregate: features_sql.REVIEW_AGGREGATE,
    features.transit_features: features_sql.TRANSIT_FEATURES,
    features.incident_features: features_sql.INCIDENT_FEATURES,
    features.nearest_incident_distance: features_sql.NEAREST_INCIDENTS,
    features.station_catchments: features_sql.STATION_CATCHMENTS,
    features.listing_density_clusters: features_sql.LISTING_DENSITY_CLUSTERS,
    features.build_model_table: features_sql.MODEL_TABLE,
    features.model_table_without_incidents: features_sql.MODEL_TABLE_WITHOUT_INCIDENTS,
    features.peer_quantiles: features_sql.PEER_QUANTILES,
    features.value_labels: features_sql.VALUE_LABELS,
    features.cheapest_peer_quartile: features_sql.CHEAPEST_PEER_QUARTILE,
    features.nearest_comparables: features_sql.NEAREST_COMPARABLES,
    features.monthly_market_trends: features_sql.MONTHLY_TRENDS,
    profiles.quality_report_early: profiles_sql.MODEL_TABLE_QUALITY,
    profiles.quality_report_final: profiles_sql.FINAL_TABLE_QUALITY,
    profiles.integration_summary: profiles_sql.INTEGRATION_SUMMARY,
    profiles.missing_summary: profiles_sql.MISSING_SUMMARY,
    profiles.top_missing_columns: profiles_sql.TOP_MISSING_COLUMNS,
    profiles.summary_stats: profiles_sql.SUMMARY_STATS,
    profiles.feature_histograms: profiles_sql.HISTOGRAMS,
    profiles.price_box_stats: profiles_sql.PRICE_BOXES,
    profiles.capacity_price_hexbin: profiles_sql.CAPACITY_PRICE_HEXBIN,
    profiles.correlation_matrix: profiles_sql.CORRELATIONS,
    profiles.price_relationship_points: profiles_sql.PRICE_POINTS,
    profiles.neighbourhood_summary: profiles_sql.NEIGHBOURHOOD_SUMMARY,
    profiles.top_neighbourhoods: profiles_sql.TOP_NEIGHBOURHOODS,
    pricing.cluster_candidates: pricing_sql.CANDIDATE_CLUSTERS,
    pricing.undervalued_candidates: pricing_sql.DEALS,
    pricing.select_predictors: pricing_sql.TRAINING_TABLE,
    pricing.assign_folds: pricing_sql.FOLDS,
    pricing.fit_preprocessing: pricing_sql.PREPROCESSING,
    pricing.feature_matrix: pricing_sql.FEATURE_MATRIX,
    pricing.ridge_coefficients: pricing_sql.RIDGE_COEFFICIENTS,
    pricing.ridge_out_of_fold: pricing_sql.RIDGE_OUT_OF_FOLD,
    pricing.score_listings: pricing_sql.LISTING_SCORES,
    pricing.explain_price_estimates: pricing_sql.PRICE_FACTORS,
    pricing.cheapest_bookable_stays: pricing_sql.CHEAPEST_STAYS,
    pricing.deal_hotspots: pricing_sql.DEAL_HOTSPOTS,
    pricing.prediction_errors_by_segment: pricing_sql.ERRORS_BY_SEGMENT,
    pricing.rule_and_model_agreement: pricing_sql.RULE_AND_MODEL_AGREEMENT,
    pricing.cluster_summary: pricing_sql.CLUSTER_SUMMARY,
    pricing.top_clusters: pricing_sql.TOP_CLUSTERS,
    dashboard.dashboard_overview: dashboard_sql.OVERVIEW,
    dashboard.recommendation_scores: dashboard_sql.RECOMMENDATION_SCORES,
    dashboard.default_search: dashboard_sql.DEFAULT_SEARCH,
    dashboard.top_recommendations: dashboard_sql.TOP_RECOMMENDATIONS,
    dashboard.map_points: dashboard_sql.MAP_POINTS,
    dashboard.borough_discount: dashboard_sql.BOROUGH_DISCOUNT,
    dashboard.room_type_price_boxes: dashboard_sql.ROOM_TYPE_PRICE_BOXES,
    dashboard.saved_search_overview: dashboard_sql.SAVED_SEARCH_OVERVIEW,
    dashboard.saved_search_recommendations: dashboard_sql.SAVED_SEARCH_RECOMMENDATIONS,
    dashboard.facet_values: dashboard_sql.FACET_VALUES,
    dashboard.listing_lookup: dashboard_sql.OPENED_LISTINGS,
    maintenance.upsert_incidents: ingestion_sql.UPSERTED_COMPLAINTS,
    maintenance.refresh_incident_features: features_sql.REFRESHED_INCIDENT_FEATURES,
}


@pytest.fixture(scope="module")
def results(request, spark, small_folder):
    """Run the selected queries concurrently, since each leaves most cores idle on such a small dataset."""
    items = (item for item in request.session.items if "results" in item.fixturenames)
    with ThreadPoolExecutor(max_workers=3) as pool:
        queries = (item.callspec.params["query"] for item in items)
        yield {query: pool.submit(query, spark, small_folder) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, small_folder, query):
    result = results[query].result()
    assert_matches_sql(result, STATEMENTS[query], small_folder)
    if expected_schema := COLUMNS.get(query.__name__):
        assert result.dtypes == [
            tuple(column.split()) for column in expected_schema.split(",")
        ]
    if query.__name__ in FIELDS:
        column, fields = FIELDS[query.__name__]
        assert {row[column] for row in result.collect()} == set(
            map(str.strip, fields.split(","))
        )


def test_queries_match_reference_sql_with_nulls_and_duplicates(spark):
    folder = data_folder("odd")
    if not Path(folder).exists():
        pytest.skip("There are no sample tables with nulls and repeats")
    queries = [
        ingestion.validate_inputs,
        ingestion.resolve_snapshots,
        features.nearest_comparables,
        features.monthly_market_trends,
        pricing.undervalued_candidates,
        pricing.cheapest_bookable_stays,
        pricing.deal_hotspots,
        dashboard.saved_search_overview,
        maintenance.refresh_incident_features,
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        for query, result in zip(
            queries, pool.map(lambda query: query(spark, folder), queries)
        ):
            assert_matches_sql(result, STATEMENTS[query], folder)


def select(sql, folder, **sources):
    return run_sql(statement(sql, **sources), folder)[1]


def test_data_dictionary(spark, small_folder):
    columns, rows = run_sql(
        statement("FROM model ORDER BY id", model=features_sql.MODEL_TABLE),
        small_folder,
    )
    entries = profiles.data_dictionary(spark, small_folder).collect()
    assert [entry.column_name for entry in entries] == columns
    for entry, values in zip(entries, zip(*rows)):
        assert entry.missing_count == values.count(None)
        if entry.dtype == "string":
            assert entry.sample_values == " | ".join(
                [value for value in values if value is not None][:3]
            )


def test_approx_feature_quantiles(spark, medium_folder):
    columns, rows = run_sql(features_sql.MODEL_TABLE, medium_folder)
    values = dict(zip(columns, zip(*rows)))
    result = estimates.approx_feature_quantiles(spark, medium_folder).collect()
    assert len(result) == 8 * 5
    for field, percent, count, estimate in result:
        assert count == len(rows) - values[field].count(None)
        assert_near_quantile(estimate, values[field], percent / 100, 0.001)


def test_approx_calendar_medians(spark, medium_folder):
    sql = "SELECT listing_id, list(calendar_price) FROM nights WHERE listing_id IS NOT NULL GROUP BY ALL"
    prices = dict(select(sql, medium_folder, nights=ingestion_sql.CLEAN_CALENDAR))
    result = collect_by_key(
        estimates.approx_calendar_medians(spark, medium_folder), "listing_id"
    )
    assert result.keys() == prices.keys()
    for key, row in result.items():
        assert row.price_count == len(prices[key]) - prices[key].count(None)
        assert_near_quantile(row.approx_median_price, prices[key], 0.5, 0.01)


def test_approx_unique_reviewers(spark, medium_folder):
    sql = """SELECT level, coalesce(area, 'Unknown'), count(*), count(DISTINCT reviewer_id)
             FROM (SELECT reviewer_id, unnest(['neighbourhood', 'borough', 'market']) AS level,
                          unnest([neighbourhood_cleansed, neighbourhood_group_cleansed, 'all']) AS area
                   FROM homes JOIN stays ON id = listing_id) GROUP BY ALL"""
    exact_rows = sorted(
        select(
            sql,
            medium_folder,
            homes=ingestion_sql.CLEAN_LISTINGS,
            stays=ingestion_sql.CLEAN_REVIEWS,
        )
    )
    approx_rows = sorted(
        estimates.approx_unique_reviewers(spark, medium_folder).collect()
    )
    for row, expected in zip(approx_rows, exact_rows, strict=True):
        assert row[:3] == expected[:3]
        assert abs(row.approx_reviewers - expected[3]) <= max(0.05 * expected[3], 2)


def test_candidates_are_flagged_by_approx_threshold(spark, small_folder):
    rows = estimates.approx_candidates(spark, small_folder).collect()
    assert_near_quantile(
        rows[0].threshold, [row.price_residual_log for row in rows], 0.9, 0.001
    )
    for row in rows:
        meets_review_criteria = (
            row.review_scores_rating or 0
        ) >= 4.8 and row.has_enough_reviews
        assert row.undervalued_candidate == (
            meets_review_criteria and row.price_residual_log >= row.threshold
        )


@pytest.mark.parametrize(
    "query",
    [
        pricing.random_forest_holdout,
        pricing.full_forest_holdout,
        pricing.gradient_boosting_holdout,
    ],
)
def test_tree_models_beat_training_mean_baseline(spark, medium_folder, query):
    targets = select(
        "SELECT id, fold, log_effective_price FROM priced",
        medium_folder,
        priced=pricing_sql.PRICED_LISTINGS,
    )
    train_targets = [target for _, fold, target in targets if fold != 0]
    rows = collect_by_key(query(spark, medium_folder))
    assert rows.keys() == {key for key, fold, _ in targets if fold == 0}
    _, actual, predicted = zip(*rows.values())
    assert math.dist(actual, predicted) <= 0.85 * math.dist(
        actual, [sum(train_targets) / len(train_targets)] * len(rows)
    )


def test_out_of_fold_predictions_beat_mean_baseline(spark, medium_folder):
    pdf = pricing.predict_prices(spark, medium_folder).toPandas()
    assert len(pdf) >= 2000 and pdf.model.nunique() == 1
    assert math.sqrt(
        (pdf.price_residual_log**2).mean(skipna=False)
    ) <= 0.85 * pdf.log_effective_price.std(ddof=0)
