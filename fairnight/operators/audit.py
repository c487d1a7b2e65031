"""Row count reconciliation across ingestion, cleaning and the model table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from fairnight.execution import union_all
from fairnight.operators import cleaning
from fairnight.settings import Study
from fairnight.sources.inputs import Inputs
from fairnight.sources.schemas import quoted

VALUE_CLASSES = (0, 1, 2)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row count, null count and total string length per column, to reconcile a load with its source."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        def build_column_stats(name: str, dtype: str) -> Column:
            length_expr = (
                f"coalesce(sum(length({quoted(name)})), 0)"
                if dtype == "string"
                else "bigint(NULL)"
            )
            return struct(
                lit(name).alias("column_name"),
                expr("count(*) AS row_count"),
                expr(f"count(*) - count({quoted(name)}) AS null_count"),
                expr(f"{length_expr} AS text_length"),
            )

        stats_df = df.agg(
            array(*(build_column_stats(*column) for column in df.dtypes)).alias(
                "columns"
            )
        )
        return stats_df.select(lit(table_name).alias("table_name"), inline("columns"))

    return union_all(profile_table(*table) for table in tables.items())


def cleaning_outcomes(inputs: Inputs, study: Study = Study()) -> DataFrame:
    """Count kept and rejected rows per raw table, attributing each rejection to the first failed check."""

    def check_date(time_col: str) -> Column:
        return when(isnull(time_col), "no_date").when(
            ~cleaning.in_window(time_col, study.window), "outside_window"
        )

    def with_outcome(df: DataFrame, reason: Column) -> DataFrame:
        return df.select(
            coalesce(reason, lit("kept")).alias("outcome"), expr("1L AS row_count")
        )

    station_reason = expr(
        "if(subway_latitude IS NULL OR subway_longitude IS NULL, 'no_coordinates', NULL)"
    )
    outcomes = {
        "listings": _listing_outcomes(inputs["listings"]),
        "listing_calendar": with_outcome(
            cleaning.parse_calendar(inputs["listing_calendar"]), check_date("time")
        ),
        "listing_reviews": with_outcome(
            cleaning.parse_reviews(inputs["listing_reviews"]), check_date("time")
        ),
        "stations": with_outcome(
            cleaning.parse_stations(inputs["stations"]), station_reason
        ),
    }
    if "incidents" in inputs:
        incident_reason = (
            check_date("crime_date")
            .when(
                expr("crime_latitude IS NULL OR crime_longitude IS NULL"),
                "no_coordinates",
            )
            .when(
                ~cleaning.in_city("crime_latitude", "crime_longitude", study.city),
                "outside_box",
            )
        )
        outcomes["incidents"] = with_outcome(
            cleaning.conform_incidents(inputs["incidents"]), incident_reason
        )
    return union_all(
        df.groupBy(lit(table_name).alias("table_name"), "outcome").agg(
            expr("sum(row_count) AS row_count")
        )
        for table_name, df in outcomes.items()
    )


def _listing_outcomes(raw: DataFrame) -> DataFrame:
    parsed_df = cleaning.parse_listings(raw).withColumns(
        {
            "defect": cleaning.listing_rejection_reason(),
            "print": cleaning.listing_fingerprint(),
        }
    )
    counts_df = parsed_df.groupBy("defect", expr("if(defect IS NULL, id, NULL)")).agg(
        expr("count(*) AS copies"), expr("min(print) = max(print) AS agree")
    )
    return counts_df.selectExpr(
        """explode(CASE WHEN defect IS NOT NULL THEN map(defect, copies)
                        WHEN agree THEN map('kept', 1L, 'repeat', copies - 1)
                        ELSE map('conflict', copies) END) AS (outcome, row_count)"""
    ).filter("row_count > 0")


def integration_summary(
    inputs: Inputs, model_table: DataFrame, study: Study = Study()
) -> DataFrame:
    """Return a single-row summary of input row counts and the shape, coverage and class sizes of ``model_table``."""
    sources = {
        "listings_loaded": inputs["listings"],
        "calendar_rows_window": cleaning.calendar_in_window(
            inputs["listing_calendar"], study.window
        ),
        "reviews_rows_window": cleaning.clean_reviews(
            inputs["listing_reviews"], study.window
        ),
        "crime_rows_window": (
            cleaning.clean_incidents(inputs["incidents"], study.window, study.city)
            if "incidents" in inputs
            else model_table.limit(0)
        ),
    }
    class_cols = [f"class_{label}_count" for label in VALUE_CLASSES]
    model_counts_df = model_table.selectExpr(
        "count(*) AS final_rows",
        "count(calendar_median_price) AS listings_with_calendar",
        "count_if(reviews_in_window > 0) AS listings_with_reviews",
        *(
            f"count_if(consumer_value_class = {label}) AS {name}"
            for label, name in zip(VALUE_CLASSES, class_cols)
        ),
    )
    counts_df = union_all(
        [
            model_counts_df,
            *(df.selectExpr(f"count(*) AS {name}") for name, df in sources.items()),
        ]
    )

    def with_percentage(count_col: str) -> list[str]:
        return [
            count_col,
            f"coalesce(try_divide(100 * {count_col}, final_rows), 0) AS {count_col}_pct",
        ]

    return counts_df.selectExpr(
        *(f"sum({name}) AS {name}" for name in counts_df.columns)
    ).selectExpr(
        "listings_loaded",
        "final_rows AS listings_cleaned",
        "calendar_rows_window",
        "reviews_rows_window",
        "crime_rows_window",
        "final_rows",
        f"{len(model_table.columns)} AS final_columns",
        *with_percentage("listings_with_calendar"),
        *with_percentage("listings_with_reviews"),
        *class_cols,
    )
