"""Geographic clusters of underpriced listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from fairnight.operators.joins import lookup_join
from fairnight.operators.quantiles import median, summarize
from fairnight.operators.ranking import most_common_values, top_rows
from fairnight.operators.spatial.dbscan import NOISE, dbscan
from fairnight.settings import Density
from fairnight.sources.columns import conform_to_schema, require_columns

CLUSTER = "undervalued_cluster"
CLUSTER_MEDIANS = {
    "median_effective_price": "effective_price",
    "median_predicted_price": "predicted_price",
    "median_undervaluation_ratio": "undervaluation_ratio",
    "median_rating": "review_scores_rating",
    "median_subway_distance": "distance_to_nearest_subway_km",
    "median_crime_intensity": "crime_intensity_log_1000m",
}


def with_clusters(scored_df: DataFrame, density: Density = Density()) -> DataFrame:
    """Add DBSCAN cluster labels, replacing any existing ones. Noise points get -1 and non-candidates get null."""
    require_columns(
        scored_df,
        "scored_table",
        ["id", "latitude", "longitude", "undervalued_candidate"],
    )
    labels_df = dbscan(
        scored_df.filter("undervalued_candidate = 1"), density
    ).selectExpr("id", f"cluster_id AS {CLUSTER}")
    return lookup_join(scored_df.drop(CLUSTER), labels_df, ["id"], "left").selectExpr(
        "id", "* EXCEPT (id)"
    )


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size, medians and most common neighbourhoods from a materialised table, largest first."""
    schema = {
        CLUSTER: "int",
        "neighbourhood_cleansed": "string",
        **dict.fromkeys(CLUSTER_MEDIANS.values(), "double"),
    }
    members_df = (
        conform_to_schema(clustered, schema)
        .filter(f"{CLUSTER} <> {NOISE}")
        .withColumnRenamed(CLUSTER, "cluster_id")
    )
    medians = {name: median(column) for name, column in CLUSTER_MEDIANS.items()}
    stats_df = summarize(
        members_df, ["cluster_id"], {"number_of_listings": count("*"), **medians}
    )
    neighbourhoods_df = most_common_values(
        members_df,
        ["cluster_id"],
        "neighbourhood_cleansed",
        "most_common_neighbourhoods",
    )
    summary = stats_df.join(neighbourhoods_df, "cluster_id").select(
        "cluster_id",
        "number_of_listings",
        "median_effective_price",
        "median_predicted_price",
        "median_undervaluation_ratio",
        "median_rating",
        "most_common_neighbourhoods",
        "median_subway_distance",
        "median_crime_intensity",
    )
    return summary.orderBy(desc("number_of_listings"), "cluster_id")


def top_clusters(summary: DataFrame, limit: int = 15) -> DataFrame:
    """Return the largest clusters in a cluster summary, ranked by size."""
    selected_df = summary.select(
        "cluster_id",
        "number_of_listings",
        "most_common_neighbourhoods",
        "median_effective_price",
        "median_predicted_price",
        "median_undervaluation_ratio",
    )
    return top_rows(selected_df, [desc("number_of_listings"), "cluster_id"], limit)
