"""Data for exploratory charts: histograms, box plots, hexbin plots, correlations and scatter plots.

Input DataFrames are scanned more than once, so they should be stored or checkpointed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from fairnight.execution import create_small_dataframe, union_all
from fairnight.operators.joins import lookup_join
from fairnight.operators.profiling import long_form
from fairnight.operators.quantiles import Quantile, median, quantile_of, summarize

# Charts of long-tailed distributions exclude values above this quantile.
TRIM_QUANTILE = 0.99
# Maximum box plot whisker length, as a multiple of the interquartile range.
WHISKER_IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Histogram:
    """Histogram spec for a column, with an optional ``ln(1 + value)`` transform and upper-tail trimming."""

    column: str
    logarithmic: bool = False
    trimmed: bool = False

    @property
    def value(self) -> str:
        """SQL expression for the value to bin."""
        return (
            f"log1p(if({self.column} < 0, 0, {self.column}))"
            if self.logarithmic
            else self.column
        )


HISTOGRAMS = (
    Histogram("effective_price", trimmed=True),
    Histogram("log_effective_price"),
    Histogram("calendar_available_rate"),
    Histogram("calendar_price_volatility", trimmed=True),
    Histogram("reviews_in_window", logarithmic=True),
    Histogram("distance_to_nearest_subway_km"),
    Histogram("crime_intensity_log_1000m"),
)
PRICE_BOX_DIMENSIONS = ("room_type", "neighbourhood_group_cleansed")
PRICE_FACTORS = (
    "distance_to_nearest_subway_km",
    "review_scores_rating",
    "crime_intensity_log_1000m",
)

# Numeric features included in the correlation heat map.
CORRELATED_FEATURES = (
    "effective_price",
    "log_effective_price",
    "accommodates",
    "bedrooms",
    "beds",
    "bathrooms",
    "amenity_count",
    "review_scores_rating",
    "review_scores_value",
    "review_scores_cleanliness",
    "calendar_available_rate",
    "calendar_price_volatility",
    "weekend_price_premium",
    "reviews_in_window",
    "distance_to_nearest_subway_km",
    "subway_stations_within_500m",
    "crime_intensity_log_1000m",
    "host_response_rate",
    "host_acceptance_rate",
)


def trim_tail(
    table: DataFrame, column: str, quantile: float = TRIM_QUANTILE
) -> DataFrame:
    """Drop, rather than clip, rows where ``column`` exceeds the given quantile."""
    return table.filter(col(column) <= lit(quantile_of(table, column, quantile)))


def histograms(
    table: DataFrame, specs: Sequence[Histogram] = HISTOGRAMS, bins: int = 60
) -> DataFrame:
    """Count rows in equal-width bins between each feature's minimum and maximum, including empty bins."""
    values = long_form(table, {spec.column: spec.value for spec in specs}).filter(
        "value IS NOT NULL"
    )
    trimmed_fields = {spec.column: spec.value for spec in specs if spec.trimmed}
    cutoffs = summarize(
        long_form(table, trimmed_fields),
        ["field"],
        {"cap": Quantile("value", TRIM_QUANTILE)},
    )
    for field, cutoff in cutoffs.collect():
        values = values.filter((col("field") != field) | (col("value") <= lit(cutoff)))

    padding = "if(min(value) = max(value), 0.5D, 0D)"
    bounds = expr(f"min(value) - {padding} AS lo"), expr(
        f"max(value) + {padding} AS hi"
    )
    ranges = values.groupBy("field").agg(*bounds)
    # The epsilon assigns values within floating-point error of a bin edge to the upper bin.
    binned = lookup_join(values, ranges, ["field"], lookup_rows=len(specs)).withColumn(
        "bin",
        expr(
            f"int(least(floor({bins} * (value - lo) / (hi - lo) + 1e-9), {bins - 1}))"
        ),
    )
    all_bins = ranges.withColumn("bin", expr(f"explode(sequence(0, {bins - 1}))"))
    counts = (
        union_all([binned, all_bins])
        .groupBy("field", "lo", "hi", "bin")
        .agg(expr("count(value) AS listings"))
    )
    return counts.selectExpr(
        "field AS feature",
        "bin",
        f"lo + bin * (hi - lo) / {bins} AS bin_low",
        f"lo + (bin + 1) * (hi - lo) / {bins} AS bin_high",
        "listings AS listing_count",
    )


def box_stats(table: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of ``column`` for each group."""
    quartiles = {
        "q25": Quantile(column, 0.25),
        "median": median(column),
        "q75": Quantile(column, 0.75),
    }
    values = table.select(*keys, column).dropna(subset=column)
    lower_fence = f"q25 - {WHISKER_IQR_MULTIPLIER}D * (q75 - q25)"
    upper_fence = f"q75 + {WHISKER_IQR_MULTIPLIER}D * (q75 - q25)"
    stats = (
        lookup_join(values, summarize(values, keys, quartiles), keys)
        .groupBy(*keys, *quartiles)
        .agg(
            expr("count(*) AS listing_count"),
            expr(
                f"least(min(if({column} >= {lower_fence}, {column}, NULL)), q25) AS whisker_low"
            ),
            expr(
                f"greatest(max(if({column} <= {upper_fence}, {column}, NULL)), q75) AS whisker_high"
            ),
            expr(
                f"count_if({column} < {lower_fence} OR {column} > {upper_fence}) AS outlier_count"
            ),
        )
    )
    return stats.select(
        *keys,
        "listing_count",
        *quartiles,
        "whisker_low",
        "whisker_high",
        "outlier_count",
    )


def price_boxes(
    table: DataFrame, dimensions: Sequence[str] = PRICE_BOX_DIMENSIONS
) -> DataFrame:
    """Compute price box plot statistics grouped by each dimension, after trimming the upper price tail."""
    stack_args = ", ".join(f"'{name}', {name}" for name in dimensions)
    prices = trim_tail(table, "effective_price").selectExpr(
        "effective_price",
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, group_value)",
    )
    return box_stats(prices, ["dimension", "group_value"], "effective_price")


def price_points(table: DataFrame, factors: Sequence[str] = PRICE_FACTORS) -> DataFrame:
    """Return scatter plot points of price against each factor, after trimming the upper price tail."""
    points = long_form(
        trim_tail(table, "effective_price"), factors, keep=["id", "effective_price"]
    ).dropna()
    return points.selectExpr(
        "id", "field AS feature", "value AS feature_value", "effective_price"
    )


def hexbin(
    table: DataFrame, x: str, y: str, x_bins: int = 35, y_bins: int = 20
) -> DataFrame:
    """Count rows in hexagonal bins centred on two rectangular grids offset by half a step.

    ``hex_x`` and ``hex_y`` are in half steps; ``centre_x`` and ``centre_y`` are in the units of the input columns.
    """
    points = table.selectExpr(f"double({x}) AS x", f"double({y}) AS y").dropna()
    x_min, x_max, y_min, y_max = (
        points.selectExpr("min(x)", "max(x)", "min(y)", "max(y)").fillna(0.0).first()
    )

    def scale(axis: str, bins: int, low: float, high: float) -> Column:
        return bins * (col(axis) - low) / (high - low) if high > low else lit(0.0)

    def squared_distance(centre: str) -> str:
        return f"pow(u - {centre}.u, 2) + 3 * pow(v - {centre}.v, 2)"

    centres = (
        points.select(
            scale("x", x_bins, x_min, x_max).alias("u"),
            scale("y", y_bins, y_min, y_max).alias("v"),
        )
        .selectExpr(
            "*",
            "struct(rint(u) AS u, rint(v) AS v) AS whole",
            f"struct(least(floor(u), {x_bins - 1}) + 0.5D AS u, least(floor(v), {y_bins - 1}) + 0.5D AS v) AS half",
        )
        .selectExpr(
            f"if({squared_distance('whole')} < {squared_distance('half')}, whole, half) AS centre"
        )
        .selectExpr("int(2 * centre.u) AS hex_x", "int(2 * centre.v) AS hex_y")
    )
    return (
        centres.groupBy("hex_x", "hex_y")
        .count()
        .select(
            "hex_x",
            "hex_y",
            (x_min + col("hex_x") / 2 * (x_max - x_min) / x_bins).alias("centre_x"),
            (y_min + col("hex_y") / 2 * (y_max - y_min) / y_bins).alias("centre_y"),
            col("count").alias("listing_count"),
        )
    )


def capacity_price_hexbin(table: DataFrame) -> DataFrame:
    """Compute hexbin counts of guest capacity against untrimmed price."""
    cells = hexbin(table, "accommodates", "effective_price")
    return cells.withColumnsRenamed(
        {"centre_x": "centre_accommodates", "centre_y": "centre_price"}
    )


def correlation_matrix(
    table: DataFrame, features: Sequence[str] = CORRELATED_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each ordered feature pair, using rows where both are non-null.

    The correlation is null if either feature is constant on those rows. All pairs are computed in a single scan.
    """
    n = len(features)
    pairs = (
        table.selectExpr(
            f"array({', '.join(f'double({name})' for name in features)}) AS features"
        )
        .selectExpr("features", "posexplode(features) AS (a, x)")
        .filter("x IS NOT NULL")
        .selectExpr("a", "x", "posexplode(features) AS (b, y)")
        .filter("b >= a AND y IS NOT NULL")
    )
    pearson = "greatest(-1D, least(1D, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))))"
    pair_stats = pairs.groupBy("a", "b").agg(
        expr("count(*) AS pair_count"),
        expr(
            f"if(min(x) < max(x) AND min(y) < max(y), if(a = b, 1D, {pearson}), NULL) AS correlation"
        ),
    )
    cells = [
        (features[i], features[j], min(i, j), max(i, j))
        for i in range(n)
        for j in range(n)
    ]
    matrix = create_small_dataframe(
        table.sparkSession, cells, "feature_a string, feature_b string, a int, b int"
    )
    return lookup_join(
        matrix, pair_stats, ["a", "b"], "left", lookup_rows=n * n
    ).selectExpr(
        "feature_a", "feature_b", "coalesce(pair_count, 0) AS pair_count", "correlation"
    )
