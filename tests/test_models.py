"""Test preprocessing, price models and scoring against closed-form solutions and holdout accuracy."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fairnight.errors import InputError, MissingColumnError
from fairnight.execution import checkpoint, create_small_dataframe
from fairnight.models import cross_validation, ridge, scoring
from fairnight.models.explanations import explain_estimates
from fairnight.models.predictors import (
    PREDICTION,
    TARGET,
    select_predictors,
    with_folds,
)
from fairnight.models.preprocessing import CategoryRule, NumericRule, fit_preprocessors
from fairnight.settings import Training
from tests.support import assert_same_rows, collect_by_key, collect_tuples

SCHEMA = (
    f"id string, {TARGET} double, accommodates bigint, latitude double, bedrooms double, beds double, "
    "bathrooms double, room_type string, property_type string"
)
NUMERIC_COLUMNS = ["accommodates", "latitude", "bedrooms", "beds", "bathrooms"]
CATEGORICAL_COLUMNS = ["room_type", "property_type"]


@pytest.fixture(scope="module")
def listings(spark):
    """Listings with nulls, a constant column, a column with a single non-null value, and rare categories."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        accommodates = int(rng.integers(1, 9))
        room_type = [None, "Entire", "Private", "Entire"][i % 4]
        target = (
            4 + 0.15 * accommodates + 0.6 * (room_type == "Entire") + rng.normal(0, 0.1)
        )
        bedrooms = None if i % 7 == 0 else float(rng.integers(0, 40))
        property_type = f"rare {i}" if i % 50 == 0 else "it's \\ usual"
        latitude = 40.7 + rng.normal(0, 1e-4)
        bathrooms = 2.0 if i == 5 else None
        rows.append(
            (
                str(i),
                target,
                accommodates,
                latitude,
                bedrooms,
                0.1,
                bathrooms,
                room_type,
                property_type,
            )
        )
    return checkpoint(
        with_folds(create_small_dataframe(spark, rows, SCHEMA).coalesce(2))
    )


def predict_closed_form_ridge(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame
) -> np.ndarray:
    """Return predictions for ``test_pdf`` using the closed-form ridge solution on an explicit design matrix."""

    def build_design_matrix(pdf):
        columns = []
        for name in train_pdf[NUMERIC_COLUMNS].dropna(axis=1, how="all"):
            imputed = train_pdf[name].fillna(train_pdf[name].median())
            scale = imputed.std(ddof=0) if imputed.nunique() > 1 else 1
            columns.append(
                (pdf[name].fillna(train_pdf[name].median()) - imputed.mean()) / scale
            )
        for name in CATEGORICAL_COLUMNS:
            categories = pdf[name].fillna(train_pdf[name].mode()[0])
            columns += [
                categories == value for value in train_pdf[name].dropna().unique()
            ]
        return np.array(columns, dtype=float).T

    x = build_design_matrix(train_pdf)
    y = train_pdf[TARGET].to_numpy()
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean())
    )
    return (build_design_matrix(test_pdf) - x.mean(axis=0)) @ weights + y.mean()


def test_out_of_fold_ridge_matches_closed_form(listings, any_size):
    pdf = listings.toPandas()
    expected = []
    for fold, test_pdf in pdf.groupby("fold"):
        expected += zip(
            test_pdf.id, predict_closed_form_ridge(pdf[pdf.fold != fold], test_pdf)
        )
    assert_same_rows(
        cross_validation.ridge_out_of_fold(listings).select("id", PREDICTION).collect(),
        expected,
    )


def make_high_cardinality_df(spark, row_count, category_count):
    return with_folds(
        spark.range(row_count, numPartitions=4)
        .selectExpr(
            "string(id) AS key",
            "id % 7 AS accommodates",
            "40.7D + id % 13 / 1e4 AS latitude",
            "if(id % 5 = 0, NULL, double(id % 4)) AS bedrooms",
            "1D AS beds",
            "double(id % 3) AS bathrooms",
            "if(id % 11 = 0, NULL, string(id % 30)) AS room_type",
            f"string(id % {category_count}) AS property_type",
            f"5 + id % 7 / 9 + sin(id % {category_count}) + sin(id) / 9 AS {TARGET}",
        )
        .withColumnRenamed("key", "id")
    )


def test_high_cardinality_ridge_matches_closed_form(spark):
    df = make_high_cardinality_df(spark, 6000, 3000)
    pdf = df.toPandas()
    predictions = (
        cross_validation.fit_holdout_ridge(df).predict(df).select("id", PREDICTION)
    )
    assert_same_rows(
        predictions.collect(),
        zip(pdf.id, predict_closed_form_ridge(pdf[~pdf.is_holdout], pdf)),
    )


def test_ridge_fit_scales_to_very_high_cardinality(spark):
    df = make_high_cardinality_df(spark, 300_000, 270_000)
    model = cross_validation.fit_holdout_ridge(df)
    weights = model.coefficients(spark).where("feature LIKE 'property_type=%'")
    count, total = weights.agg(F.count("*"), F.sum("coefficient")).first()
    assert count > 200_000 and abs(total) < 1e-6
    mean_error_df = model.predict(df.where("NOT is_holdout")).selectExpr(
        f"avg({PREDICTION} - {TARGET})"
    )
    assert abs(mean_error_df.first()[0]) < 1e-10


def test_ridge_with_distributed_category_pairs_matches_closed_form(
    listings, monkeypatch
):
    fetch_results, original_fetch = [], ridge._fetch
    monkeypatch.setattr(ridge, "LOCAL_PAIRS", 3)
    monkeypatch.setattr(
        ridge,
        "_fetch",
        lambda pairs: fetch_results.append(original_fetch(pairs)) or fetch_results[-1],
    )
    pdf = listings.toPandas()
    predictions = cross_validation.fit_holdout_ridge(listings).predict(listings)
    assert_same_rows(
        collect_tuples(predictions, "id", PREDICTION),
        zip(pdf.id, predict_closed_form_ridge(pdf[~pdf.is_holdout], pdf)),
    )
    ((local_pairs, distributed_pairs),) = fetch_results
    assert distributed_pairs.count() > 3 and all(
        row["category"] == row["other_category"]
        for row in local_pairs.drop_null().to_pylist()
    )


def test_price_factors_are_relative_to_training_mean(listings):
    pdf, expected = listings.toPandas(), []
    for fold, test_pdf in pdf.groupby("fold"):
        train_pdf = pdf[pdf.fold != fold]
        predictions = predict_closed_form_ridge(train_pdf, test_pdf)
        baseline = train_pdf[TARGET].mean()
        location_effect = predictions - predict_closed_form_ridge(
            train_pdf, test_pdf.assign(latitude=train_pdf.latitude.mean())
        )
        factors = np.exp([predictions - baseline - location_effect, location_effect])
        expected += zip(
            test_pdf.id,
            np.expm1(predictions),
            [np.expm1(baseline)] * len(test_pdf),
            *factors,
            [1.0] * len(test_pdf),
        )
    scoring_inputs = (
        "9D AS effective_price",
        "5D AS review_scores_rating",
        "true AS has_enough_reviews",
    )
    explanations = checkpoint(
        explain_estimates(listings.selectExpr("*", *scoring_inputs))
    )
    columns = (
        "id",
        "predicted_price",
        "base_price",
        "listing_factor",
        "location_factor",
        "crime_factor",
    )
    assert_same_rows(collect_tuples(explanations, *columns), expected)
    eight_guest_df = explanations.join(
        listings.where("accommodates = 8"), "id", "left_semi"
    )
    assert collect_tuples(eight_guest_df.select("top_predictor").distinct()) == [
        ("accommodates",)
    ]


def test_model_save_load_round_trip(listings, workspace):
    model = cross_validation.fit_holdout_ridge(listings)
    model.save(workspace, "model")
    assert ridge.RidgeModel.load(workspace, "model") == model


def test_preprocessing_ignores_the_held_out_fold(spark):
    rows = [
        (1, 1.0, "b"),
        (1, 2.0, "a"),
        (2, 3.0, None),
        (2, 10.0, None),
        (3, None, None),
        (0, 99.0, "b"),
    ]
    df = create_small_dataframe(spark, rows, "fold int, beds double, room_type string")
    df = df.selectExpr("*", "if(fold = 0, 1D, NULL) AS bedrooms")
    preprocessor = fit_preprocessors(df, [0])[0]
    assert preprocessor.numeric == {
        "beds": pytest.approx(NumericRule(2.5, 3.7, np.std([1, 2, 3, 10, 2.5])))
    }
    assert preprocessor.categorical == {"room_type": CategoryRule("a", 2)}
    assert collect_tuples(preprocessor.categories) == [
        ("room_type", "room_type=a"),
        ("room_type", "room_type=b"),
    ]

    unseen_df = create_small_dataframe(
        spark, [(1, 3.7, "c"), (2, 3.7, None)], "id int, beds double, room_type string"
    )
    features = preprocessor.long_features(unseen_df, ["id"])
    assert_same_rows(
        features.collect(),
        [(1, "beds", 0.0), (2, "beds", 0.0), (2, "room_type=a", 1.0)],
    )


def test_folds_can_be_recomputed_from_the_id(listings):
    for key, fold in collect_tuples(
        with_folds(listings, Training(folds=3, seed=7)), "id", "fold"
    ):
        assert fold == int(hashlib.md5(f"7:{key}".encode()).hexdigest()[:8], 16) % 3


def test_selects_only_allowed_predictors_and_priced_listings(spark):
    schema = (
        f"id string, effective_price double, {TARGET} double, price double, beds double"
    )
    df = create_small_dataframe(
        spark, [("1", 9.0, 2.3, 9.0, None), ("2", 0.0, 0.0, 9.0, 1.0)], schema
    )
    assert collect_tuples(select_predictors(df)) == [("1", 2.3, None)]
    for column in (TARGET, "beds"):
        with pytest.raises(MissingColumnError):
            select_predictors(df.drop(column))


def test_out_of_fold_prediction_rejects_single_fold(listings):
    with pytest.raises(InputError, match="Too few"):
        cross_validation.ridge_out_of_fold(listings.where("fold = 2"))


def test_models_beat_mean_baseline_on_edge_cases_and_lowest_rmse_is_best(listings):
    validation = cross_validation.CrossValidation(listings)
    comparison = validation.compare().collect()
    assert sorted(row.model for row in comparison) == sorted(
        cross_validation.MODEL_NAMES
    )
    assert [row.is_best for row in sorted(comparison, key=lambda row: row.rmse)] == [
        True,
        False,
        False,
    ]
    assert all(
        row.r2 > 0.3 and row.training_rows + row.holdout_rows == 300
        for row in comparison
    )
    expected = cross_validation.ridge_out_of_fold(listings).select(
        "id", TARGET, PREDICTION
    )
    assert_same_rows(
        validation.out_of_fold(cross_validation.RIDGE).collect(), expected.collect()
    )


def test_undervalued_candidate_must_meet_residual_rating_and_review_thresholds(spark):
    underpriced = [
        ("deal", 4.8, True),
        ("poor", 4.79, True),
        ("unrated", None, True),
        ("new", 5.0, False),
    ]
    rows = [
        (key, 99.0, np.log(100), np.log(200), rating, has_enough_reviews)
        for key, rating, has_enough_reviews in underpriced
    ]
    rows += [
        (f"fair {i}", 99.0, np.log(100), np.log(100), 5.0, True) for i in range(20)
    ]
    schema = (
        f"id string, effective_price double, {TARGET} double, {PREDICTION} double, "
        "review_scores_rating double, has_enough_reviews boolean"
    )
    predictions = create_small_dataframe(spark, rows, schema)
    scored = collect_by_key(
        scoring.score_listings(predictions, scoring.residual_threshold(predictions))
    )
    assert [key for key, row in scored.items() if row.undervalued_candidate] == ["deal"]
    assert scored["deal"][-5:] == pytest.approx((199, np.log(2), 100, 199 / 99, 1))
