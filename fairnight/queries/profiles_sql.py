"""DuckDB reference SQL for the profiling queries."""

from collections.abc import Sequence

from fairnight.models.scoring import SCORE_COLUMNS
from fairnight.operators.distributions import CORRELATED_FEATURES, PRICE_FACTORS
from fairnight.operators.model_table import MODEL_COLUMNS
from fairnight.operators.profiling import (
    DESCRIBED_FIELDS,
    KEY_FIELDS,
    LABEL_FIELDS,
    STATISTICS,
)
from fairnight.queries.features_sql import MODEL_TABLE
from fairnight.queries.pricing_sql import CLUSTERED_TABLE, SCORED_TABLE
from fairnight.queries.sql import median, quantile, statement, union_all

_FINAL_COLUMNS = (*MODEL_COLUMNS, *SCORE_COLUMNS, "undervalued_cluster")


def _build_missing_summary_sql(table: str, columns: Sequence[str]) -> str:
    null_counts = {
        name: f"count(*) - count({name})" if name in columns else "NULL::BIGINT"
        for name in KEY_FIELDS
    }
    return union_all(
        f"""SELECT '{name}' AS field, {count_expr} AS missing_count,
                   100 * missing_count / greatest(count(*), 1) AS missing_pct FROM {table}"""
        for name, count_expr in null_counts.items()
    )


def _build_summary_stats_sql(table: str, columns: Sequence[str]) -> str:
    return union_all(
        f"""SELECT '{name}' AS field, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
                   {quantile("x", 0.25)} AS q25, {median("x")} AS median, {quantile("x", 0.75)} AS q75, max(x) AS max
            FROM (SELECT {name}::DOUBLE AS x FROM {table})"""
        for name in DESCRIBED_FIELDS
        if name in columns
    )


def _build_quality_report_sql(table: str, columns: Sequence[str]) -> str:
    def unpivot_metrics(section: str, metrics: list[str], source_sql: str) -> str:
        values = ", ".join(f"{name}::DOUBLE" for name in metrics)
        return f"SELECT '{section}', field, unnest({metrics}), unnest([{values}]) FROM ({source_sql})"

    return union_all(
        [
            f"SELECT 'shape' AS section, 'table' AS field, 'rows' AS item, count(*)::DOUBLE AS value FROM {table}",
            f"SELECT 'shape', 'table', 'columns', {len(columns)}",
            f"SELECT 'coverage', 'calendar_days', 'listings', count(calendar_days) FROM {table}",
            *(
                f"SELECT 'coverage', '{name}', 'listings', count(*) FROM {table} WHERE {name} > 0"
                for name in ("reviews_in_window", "crime_count_1000m")
            ),
            unpivot_metrics(
                "missing",
                ["missing_count", "missing_pct"],
                _build_missing_summary_sql(table, columns),
            ),
            *(
                f"SELECT 'values', '{name}', coalesce({name}::TEXT, 'null'), count(*) FROM {table} GROUP BY {name}"
                for name in LABEL_FIELDS
                if name in columns
            ),
            unpivot_metrics(
                "stats", list(STATISTICS), _build_summary_stats_sql(table, columns)
            ),
        ]
    )


MODEL_TABLE_QUALITY = statement(
    _build_quality_report_sql("model_table", MODEL_COLUMNS), model_table=MODEL_TABLE
)
FINAL_TABLE_QUALITY = statement(
    _build_quality_report_sql("clustered", _FINAL_COLUMNS), clustered=CLUSTERED_TABLE
)
MISSING_SUMMARY = statement(
    _build_missing_summary_sql("model_table", MODEL_COLUMNS), model_table=MODEL_TABLE
)
SUMMARY_STATS = statement(
    _build_summary_stats_sql("scored", _FINAL_COLUMNS), scored=SCORED_TABLE
)

TOP_MISSING_COLUMNS = statement(
    f"""SELECT row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS rank, column_name, missing_count,
               100 * missing_count / nullif(total, 0) AS missing_pct
        FROM (SELECT count(*) AS total, unnest({list(MODEL_COLUMNS)}) AS column_name,
                     unnest([{", ".join(f"count(*) - count({name})" for name in MODEL_COLUMNS)}]) AS missing_count
              FROM model_table)
        QUALIFY rank <= 20""",
    model_table=MODEL_TABLE,
)

INTEGRATION_SUMMARY = statement(
    """SELECT (SELECT count(*) FROM listings) AS listings_loaded,
              (SELECT count(*) FROM clean_listings) AS listings_cleaned,
              (SELECT count(*) FROM clean_calendar) AS calendar_rows_window,
              (SELECT count(*) FROM clean_reviews) AS reviews_rows_window,
              (SELECT count(*) FROM clean_incidents) AS crime_rows_window,
              count(*) AS final_rows, 104 AS final_columns, count(calendar_median_price) AS listings_with_calendar,
              100 * listings_with_calendar / greatest(final_rows, 1) AS listings_with_calendar_pct,
              count(*) FILTER (reviews_in_window > 0) AS listings_with_reviews,
              100 * listings_with_reviews / greatest(final_rows, 1) AS listings_with_reviews_pct,
              count(*) FILTER (consumer_value_class = 0) AS class_0_count,
              count(*) FILTER (consumer_value_class = 1) AS class_1_count,
              count(*) FILTER (consumer_value_class = 2) AS class_2_count
       FROM model_table""",
    model_table=MODEL_TABLE,
)


def _trim_outliers(column: str) -> str:
    return f"FROM model_table WHERE {column} <= (SELECT {quantile(column, 0.99)} FROM model_table)"


HISTOGRAMS = statement(
    """SELECT feature, bin::INT AS bin, lo + bin * (hi - lo) / 60 AS bin_low,
              lo + (bin + 1) * (hi - lo) / 60 AS bin_high, count(*) FILTER (bin = own_bin) AS listing_count
       FROM (SELECT *, least(floor(60 * (x - lo) / (hi - lo) + 1e-9), 59) AS own_bin, unnest(range(60)) AS bin
             FROM feature_values JOIN feature_ranges USING (feature) WHERE x IS NOT NULL)
       GROUP BY feature, bin, lo, hi""",
    model_table=MODEL_TABLE,
    feature_values=f"""
        SELECT 'effective_price' AS feature, effective_price AS x {_trim_outliers("effective_price")}
        UNION ALL SELECT 'calendar_price_volatility', calendar_price_volatility {_trim_outliers("calendar_price_volatility")}
        UNION ALL SELECT 'log_effective_price', log_effective_price FROM model_table
        UNION ALL SELECT 'calendar_available_rate', calendar_available_rate FROM model_table
        UNION ALL SELECT 'reviews_in_window', ln(1 + reviews_in_window) FROM model_table
        UNION ALL SELECT 'distance_to_nearest_subway_km', distance_to_nearest_subway_km FROM model_table
        UNION ALL SELECT 'crime_intensity_log_1000m', crime_intensity_log_1000m FROM model_table""",
    feature_ranges="""
        SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM feature_values WHERE x IS NOT NULL GROUP BY feature""",
)


def build_box_plot_sql(table: str, keys: str) -> str:
    """Build SQL for box plot statistics of ``effective_price`` in ``table``, grouped by ``keys``."""
    return f"""
        SELECT {keys}, count(*) AS listing_count, q25, median, q75,
               least(q25, min(effective_price) FILTER (effective_price >= q25 - reach)) AS whisker_low,
               greatest(q75, max(effective_price) FILTER (effective_price <= q75 + reach)) AS whisker_high,
               count(*) FILTER (effective_price NOT BETWEEN q25 - reach AND q75 + reach) AS outlier_count
        FROM {table} JOIN (
            SELECT {keys}, {quantile("effective_price", 0.25)} AS q25, {median("effective_price")} AS median,
                   {quantile("effective_price", 0.75)} AS q75, 1.5 * (q75 - q25) AS reach
            FROM {table} GROUP BY {keys}) USING ({keys})
        GROUP BY {keys}, q25, median, q75"""


PRICE_BOXES = statement(
    build_box_plot_sql("grouped_prices", "dimension, group_value"),
    model_table=MODEL_TABLE,
    grouped_prices=f"""
        SELECT effective_price, unnest(['room_type', 'neighbourhood_group_cleansed']) AS dimension,
               unnest([room_type, neighbourhood_group_cleansed]) AS group_value {_trim_outliers("effective_price")}""",
)

PRICE_POINTS = statement(
    f"""FROM (SELECT id, unnest({list(PRICE_FACTORS)}) AS feature,
                     unnest([{", ".join(PRICE_FACTORS)}]) AS feature_value,
                     effective_price {_trim_outliers("effective_price")})
        WHERE feature_value IS NOT NULL""",
    model_table=MODEL_TABLE,
)

CAPACITY_PRICE_HEXBIN = statement(
    """SELECT (2 * cu)::INT AS hex_x, (2 * cv)::INT AS hex_y, x0 + cu * (x1 - x0) / 35 AS centre_accommodates,
              y0 + cv * (y1 - y0) / 20 AS centre_price, count(*) AS listing_count
       FROM hexagons GROUP BY ALL""",
    model_table=MODEL_TABLE,
    hexagons="""
        SELECT *, if(x1 = x0, 0, 35 * (x - x0) / (x1 - x0)) AS u, if(y1 = y0, 0, 20 * (y - y0) / (y1 - y0)) AS v,
               round_even(u, 0) AS au, round_even(v, 0) AS av,
               least(floor(u) + 0.5, 34.5) AS bu, least(floor(v) + 0.5, 19.5) AS bv,
               (u - au) ** 2 + 3 * (v - av) ** 2 < (u - bu) ** 2 + 3 * (v - bv) ** 2 AS is_whole,
               if(is_whole, au, bu) AS cu, if(is_whole, av, bv) AS cv
        FROM (SELECT accommodates::DOUBLE AS x, effective_price AS y,
                     min(x) OVER () AS x0, max(x) OVER () AS x1, min(y) OVER () AS y0, max(y) OVER () AS y1
              FROM model_table WHERE accommodates IS NOT NULL)""",
)

CORRELATIONS = statement(
    """SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS pair_count,
              nullif(corr(a.x, b.x), 'NaN') AS correlation
       FROM correlated a JOIN correlated b USING (id) GROUP BY ALL""",
    model_table=MODEL_TABLE,
    correlated=union_all(
        f"SELECT id, '{name}' AS feature, {name}::DOUBLE AS x FROM model_table"
        for name in CORRELATED_FEATURES
    ),
)

NEIGHBOURHOOD_SUMMARY = statement(
    f"""SELECT neighbourhood_cleansed, neighbourhood_group_cleansed, count(*) AS listing_count,
               {median("effective_price")} AS median_effective_price, {median("review_scores_rating")} AS median_rating,
               {median("distance_to_nearest_subway_km")} AS median_subway_distance,
               {median("calendar_available_rate")} AS median_calendar_available_rate,
               {median("reviews_in_window")} AS median_reviews_in_window,
               {median("crime_intensity_log_1000m")} AS median_crime_intensity
        FROM model_table GROUP BY ALL HAVING listing_count >= 30""",
    model_table=MODEL_TABLE,
)

TOP_NEIGHBOURHOODS = statement(
    union_all(
        f"""SELECT '{ranking}' AS ranking,
                   row_number() OVER (ORDER BY {column} DESC, neighbourhood_cleansed, neighbourhood_group_cleansed)::INT
                       AS rank,
                   neighbourhood_cleansed, neighbourhood_group_cleansed, listing_count, median_effective_price
            FROM areas QUALIFY rank <= 15"""
        for ranking, column in (
            ("price", "median_effective_price"),
            ("count", "listing_count"),
        )
    ),
    areas=NEIGHBOURHOOD_SUMMARY,
)
