"""Data quality and distribution profiling queries for the model table."""

from pyspark.sql import DataFrame, SparkSession

from fairnight.operators import audit, distributions, neighbourhoods, profiling
from fairnight.operators.model_table import MODEL_COLUMNS, model_table
from fairnight.plans import figures, quality
from fairnight.queries import tables
from fairnight.sources.inputs import Inputs


def quality_report_early(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the data quality report for the model table, before training."""
    return quality.write_quality_report(
        tables.workspace_with_model_table(spark, folder)
    )


def quality_report_final(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the data quality report for the scored and clustered table."""
    return quality.write_quality_report(
        tables.workspace_with_scored_table(spark, folder, clustered=True)
    )


def export_figure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export the data for all exploratory figures and return a manifest of the outputs."""
    return figures.export_figure_tables(
        tables.workspace_with_model_table(spark, folder)
    )


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type, missing-value statistics and sample values for each model table column."""
    return profiling.data_dictionary(model_table(Inputs(spark, folder)))


def integration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts per input, along with the model table's coverage and class counts."""
    inputs = Inputs(spark, folder)
    return audit.integration_summary(inputs, model_table(inputs))


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values in the model table's key fields; counts are null for fields added by later stages."""
    columns = [name for name in profiling.KEY_FIELDS if name in MODEL_COLUMNS]
    return profiling.missing_summary(
        model_table(Inputs(spark, folder), columns=columns)
    )


def top_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 model table columns with the most missing values."""
    return profiling.top_missing_columns(model_table(Inputs(spark, folder)))


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles for the main fields of the scored listings."""
    return profiling.summary_stats(
        tables.scored_table(spark, folder, profiling.DESCRIBED_FIELDS)
    )


def feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Build histograms of price, availability, volatility, review activity, transit distance and incident intensity."""
    columns = [spec.column for spec in distributions.HISTOGRAMS]
    return distributions.histograms(tables.select_model_columns(spark, folder, columns))


def price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price box plot statistics by room type and by borough, excluding prices above the 99th percentile."""
    columns = ["effective_price", *distributions.PRICE_BOX_DIMENSIONS]
    return distributions.price_boxes(
        tables.select_model_columns(spark, folder, columns)
    )


def capacity_price_hexbin(spark: SparkSession, folder: str) -> DataFrame:
    """Count listings in hexagonal bins of guest capacity versus price."""
    return distributions.capacity_price_hexbin(
        tables.select_model_columns(spark, folder, ["accommodates", "effective_price"])
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between the numeric listing features."""
    return distributions.correlation_matrix(
        tables.select_model_columns(spark, folder, distributions.CORRELATED_FEATURES)
    )


def price_relationship_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return price versus transit distance, rating and incident intensity, for prices up to the 99th percentile."""
    columns = ["id", "effective_price", *distributions.PRICE_FACTORS]
    return distributions.price_points(
        tables.select_model_columns(spark, folder, columns)
    )


def neighbourhood_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feature medians for each neighbourhood with at least 30 listings."""
    columns = [*neighbourhoods.AREA_KEYS, *neighbourhoods.AREA_MEDIANS.values()]
    return neighbourhoods.neighbourhood_summary(
        tables.select_model_columns(spark, folder, columns)
    )


def top_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 neighbourhoods by median price and the top 15 by listing count."""
    prices_df = tables.select_model_columns(
        spark, folder, [*neighbourhoods.AREA_KEYS, "effective_price"]
    )
    return neighbourhoods.top_neighbourhoods(
        neighbourhoods.neighbourhood_summary(prices_df)
    )
