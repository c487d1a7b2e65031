"""Tests that streaming jobs produce the same results as batch jobs, including after a mid-batch failure."""

import pytest
from pyspark.errors import StreamingQueryException

from fairnight.__main__ import main
from fairnight.execution import create_small_dataframe
from fairnight.models.cross_validation import ridge_out_of_fold
from fairnight.models.predictors import PREDICTION, with_folds
from fairnight.operators import cleaning
from fairnight.queries import features_sql, ingestion_sql
from fairnight.sources import files, schemas, stored_table
from fairnight.sources.inputs import Inputs
from fairnight.streaming.activity import calendar_stream, review_stream
from fairnight.streaming.incidents import ComplaintStream, IncidentFeatureStream
from fairnight.streaming.prices import PriceEstimateStream
from fairnight.streaming.runner import read_parquet_stream
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples


@pytest.fixture
def replay(spark, small_folder, tmp_path, monkeypatch):
    """Stream a table in three micro-batches. Fail after processing the second but before Spark commits it, then restart."""
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 1)

    def run(make_job, table_name, schema):
        Inputs(spark, small_folder)[table_name].repartition(3).write.parquet(
            str(tmp_path / "arrivals")
        )
        stream_df = read_parquet_stream(
            spark, tmp_path / "arrivals", schema, files_per_batch=1
        )
        failing_job = make_job()

        def process_batch_then_fail(batch_df, tag):
            make_job().absorb(batch_df, tag)
            if tag == "batch_1":
                raise ConnectionError("stopped")

        failing_job.absorb = process_batch_then_fail
        with pytest.raises(StreamingQueryException, match="ConnectionError: stopped"):
            failing_job.start(stream_df).awaitTermination()
        make_job().start(stream_df).awaitTermination()
        return make_job().read()

    return run


def test_calendar_aggregates_match_batch(replay, workspace, small_folder):
    result = replay(
        lambda: calendar_stream(workspace), "listing_calendar", schemas.CALENDAR
    )
    assert_matches_sql(result, features_sql.CALENDAR_AGGREGATE, small_folder)


def test_review_aggregates_match_batch(replay, workspace, small_folder):
    result = replay(
        lambda: review_stream(workspace), "listing_reviews", schemas.REVIEWS
    )
    assert_matches_sql(result, features_sql.REVIEW_AGGREGATE, small_folder)


def test_small_batch_prunes_history_scan_and_lists_each_table_once(
    spark, workspace, monkeypatch
):
    def make_reviews_df(num_rows):
        key_expr = """concat(id % 50000, "'é") AS listing_id"""
        return spark.range(num_rows, numPartitions=2).selectExpr(
            key_expr, "'2025-05-01' AS date", "id AS reviewer_id"
        )

    job = review_stream(workspace)
    listed_paths = []
    original_list_folder = files.list_folder
    job.absorb(make_reviews_df(400_000), "large")
    monkeypatch.setattr(
        files,
        "list_folder",
        lambda spark, path: listed_paths.append(path)
        or original_list_folder(spark, path),
    )
    job.absorb(make_reviews_df(2), "small")
    assert len(listed_paths) == len(set(listed_paths)) == 2

    history_df = job.history(make_reviews_df(2))
    assert len(history_df.collect()) == 2 * 8 + 2
    scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 40_000
    assert collect_tuples(job.read().groupBy("reviews_in_window").count()) == [
        (8, 49_998),
        (9, 2),
    ]


def test_complaints_match_batch(replay, workspace, small_folder):
    result = replay(
        lambda: ComplaintStream(workspace), "incident_pages", schemas.INCIDENT_PAGES
    )
    assert_matches_sql(result, ingestion_sql.MERGED_FEEDS, small_folder)


def test_incident_features_match_batch(spark, replay, workspace, small_folder):
    listings_df = cleaning.listing_positions(Inputs(spark, small_folder)["listings"])
    result = replay(
        lambda: IncidentFeatureStream(workspace, listings_df),
        "incidents",
        schemas.INCIDENTS,
    )
    assert_matches_sql(result, features_sql.INCIDENT_FEATURES, small_folder)


def test_streaming_from_the_command_line(spark, workspace, small_folder, tmp_path):
    arrivals_dir = str(tmp_path / "arrivals")
    Inputs(spark, small_folder)["incidents"].write.parquet(arrivals_dir)
    path_args = [
        "--arrivals",
        arrivals_dir,
        "--input",
        small_folder,
        "--output",
        workspace.root,
    ]
    assert main(["stream", "incidents", *path_args]) == 0
    stored_df = workspace.table(IncidentFeatureStream.NAME).read()
    assert_matches_sql(stored_df, features_sql.INCIDENT_FEATURES, small_folder)


def test_late_historic_page_does_not_overwrite_current_record(
    spark, workspace, tmp_path
):
    # Synthetic pages; the last one is deliberately truncated.
    body_template = (
        '[{"cmplnt_num": "1", "cmplnt_fr_dt": "2025-05-01", "boro_nm": "%s"}]'
    )
    early_pages = [
        (5, "historic", body_template % "a"),
        (1, "current", body_template % "b"),
    ]
    late_pages = [(9, "historic", body_template % "c"), (2, "current", "[{")]
    job = ComplaintStream(workspace)
    arrivals_dir = str(tmp_path / "arrivals")
    for pages in (early_pages, late_pages):
        create_small_dataframe(
            spark, pages, "page_id bigint, feed string, body string"
        ).write.mode("append").parquet(arrivals_dir)
        job.start(
            read_parquet_stream(spark, arrivals_dir, schemas.INCIDENT_PAGES)
        ).awaitTermination()
    assert collect_tuples(job.read(), "cmplnt_num", "boro_nm") == [("1", "b")]
    assert collect_tuples(job.unreadable_pages(), "page_id") == [(2,)]


def test_price_estimates_use_the_saved_model_across_restarts(
    spark, workspace, tmp_path
):
    listings_df = spark.range(60).selectExpr(
        "string(id) AS id",
        "id % 6 AS accommodates",
        "if(id % 9 = 0, NULL, string(id % 20)) AS room_type",
        "50D + id % 6 * 20 + id % 7 AS effective_price",
        "log1p(effective_price) AS log_effective_price",
    )
    PriceEstimateStream(workspace).train(listings_df)
    for batch_df in (
        listings_df.filter("accommodates < 3"),
        listings_df.filter("accommodates >= 3"),
    ):
        batch_df.coalesce(2).write.mode("append").parquet(str(tmp_path / "arrivals"))
        stream_df = read_parquet_stream(
            spark, tmp_path / "arrivals", dict(listings_df.dtypes), files_per_batch=1
        )
        PriceEstimateStream(workspace).start(stream_df).awaitTermination()

    estimates_df = PriceEstimateStream(workspace).read()
    assert collect_tuples(estimates_df, "id") == collect_tuples(listings_df, "id")
    expected = collect_tuples(
        ridge_out_of_fold(with_folds(listings_df)).filter("is_holdout"),
        "id",
        PREDICTION,
    )
    assert_same_rows(
        collect_tuples(estimates_df.filter("is_holdout"), "id", PREDICTION), expected
    )
