"""Approximate aggregates stay within their error bounds on groups large enough to make the sketches lossy."""

from pyspark.sql.functions import lit

from fairnight.execution import create_small_dataframe
from fairnight.operators import estimates
from tests.support import assert_near_quantile, collect_by_key, collect_tuples


def skewed_prices(spark):
    return spark.range(150_000).selectExpr(
        "CASE WHEN id < 3 THEN 'unpriced' WHEN id < 6 THEN 'flat' WHEN id > 9 THEN 'hotel' END AS listing_id",
        "CASE WHEN id BETWEEN 3 AND 5 THEN 80D WHEN id > 5 THEN exp(abs(hash(id) % 99991) / 9999) END AS price",
    )


def test_feature_quantiles(spark):
    df = skewed_prices(spark).withColumn("effective_price", lit(None).cast("double"))
    values = {
        name: [value for value, in df.select(name).collect()]
        for name in ("price", "effective_price")
    }
    rows = estimates.feature_quantiles(df).collect()
    assert len(rows) == 10
    for field, percent, count, estimate in rows:
        assert count == {"price": 149_997, "effective_price": 0}[field]
        assert_near_quantile(estimate, values[field], percent / 100, 0.001)
    assert_near_quantile(
        estimates.estimated_quantile(df, "price", 0.9), values["price"], 0.9, 0.001
    )


def test_calendar_medians(spark):
    calendar = skewed_prices(spark).withColumnRenamed("price", "calendar_price")
    medians = collect_by_key(estimates.calendar_medians(calendar), "listing_id")
    assert (medians["unpriced"][1:], medians["flat"][1:]) == ((0, None), (3, 80))
    prices = [price for _, price in calendar.filter("listing_id = 'hotel'").collect()]
    assert medians.keys() == {"unpriced", "flat", "hotel"}
    assert_near_quantile(medians["hotel"].approx_median_price, prices, 0.5, 0.01)


def test_unique_reviewers_counts_each_reviewer_once_per_area(spark):
    listing_rows = [
        ("0", "Quay", "East"),
        ("1", "Quay", None),
        ("2", None, "East"),
        ("unreviewed", "Hill", "West"),
    ]
    schema = (
        "id string, neighbourhood_cleansed string, neighbourhood_group_cleansed string"
    )
    listings = create_small_dataframe(spark, listing_rows, schema)
    reviews = spark.range(400_000).selectExpr(
        "string(id % 4) AS listing_id", "if(id % 4 = 2, NULL, id DIV 8) AS reviewer"
    )
    exact_rows = [
        ("borough", "East", 200_000, 50_000),
        ("borough", "Unknown", 100_000, 50_000),
        ("market", "all", 300_000, 50_000),
        ("neighbourhood", "Quay", 200_000, 50_000),
        ("neighbourhood", "Unknown", 100_000, 0),
    ]
    for row, expected in zip(
        collect_tuples(estimates.unique_reviewers(listings, reviews)),
        exact_rows,
        strict=True,
    ):
        assert row[:3] == expected[:3]
        assert abs(row[3] - expected[3]) <= 0.05 * expected[3]
