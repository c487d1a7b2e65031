"""DuckDB SQL equivalents of the dashboard queries."""

from fairnight.operators.saved_searches import DETAIL_COLUMNS
from fairnight.operators.views import RECOMMENDATION_COLUMNS
from fairnight.queries.pricing_sql import CLUSTERED_TABLE
from fairnight.queries.profiles_sql import build_box_plot_sql
from fairnight.queries.sql import median, quantile, statement

_RECOMMENDATION_ORDER = (
    "ORDER BY recommendation_score DESC, discount_pct DESC NULLS LAST, id"
)
_PRICE_CAP = f"greatest(floor({quantile('effective_price', 0.95)}), 100)::BIGINT"
_OVERVIEW_METRICS = f"""count(id) AS listings_shown, count(*) FILTER (undervalued_candidate = 1) AS flagged_deals,
    {median("effective_price")} AS median_observed_price, {median("predicted_price")} AS median_predicted_price,
    {median("discount_pct")} AS median_discount"""


def _min_max_scale(value: str) -> str:
    low = f"min({value}) OVER ()"
    high = f"max({value}) OVER ()"
    return f"coalesce(if({high} - {low} > 1e-8 + 1e-5 * abs({high}), ({value} - {low}) / ({high} - {low}), NULL), 0.5)"


RANKED_TABLE = statement(
    f"""SELECT *, 45 * {_min_max_scale("discount_pct")} + 25 * {_min_max_scale("rating_score_raw")}
                  + 15 * {_min_max_scale("review_evidence_score_raw")} + 10 * (1 - {_min_max_scale("transit_score_raw")})
                  + 5 * (1 - {_min_max_scale("crime_intensity_log_1000m")}) AS recommendation_score,
               coalesce(substring(name, 1, 80), 'Unnamed listing') AS display_name
        FROM score_inputs""",
    clustered=CLUSTERED_TABLE,
    score_inputs=f"""
        SELECT *, if(predicted_price > 0, greatest(100 * price_gap / predicted_price, 0), NULL) AS discount_pct,
               try(ln(1 + coalesce(number_of_reviews, 0) + 2 * reviews_in_window)) AS review_evidence_score_raw,
               coalesce(review_scores_rating, (SELECT {median("review_scores_rating")} FROM clustered))
                   AS rating_score_raw,
               distance_to_nearest_subway_km AS transit_score_raw
        FROM clustered""",
)

RECOMMENDATION_SCORES = statement(
    """SELECT id, discount_pct, review_evidence_score_raw, rating_score_raw, transit_score_raw, recommendation_score,
              display_name
       FROM ranked""",
    ranked=RANKED_TABLE,
)

DEFAULT_RESULTS = statement(
    f"""FROM ranked, (SELECT {_PRICE_CAP} AS price_cap FROM ranked)
        WHERE effective_price <= price_cap AND review_scores_rating >= 4.5 AND discount_pct >= 10
            AND number_of_reviews >= 5""",
    ranked=RANKED_TABLE,
)

DEFAULT_SEARCH = statement(
    """SELECT id, neighbourhood_group_cleansed, room_type, effective_price, predicted_price, review_scores_rating,
              number_of_reviews, discount_pct, recommendation_score, price_cap
       FROM results""",
    results=DEFAULT_RESULTS,
)

OVERVIEW = statement(
    f"SELECT {_OVERVIEW_METRICS} FROM results", results=DEFAULT_RESULTS
)

TOP_RECOMMENDATIONS = statement(
    f"""SELECT row_number() OVER ({_RECOMMENDATION_ORDER})::INT AS rank, {", ".join(RECOMMENDATION_COLUMNS)}
        FROM results QUALIFY rank <= 15""",
    results=DEFAULT_RESULTS,
)

MAP_POINTS = statement(
    """SELECT id, latitude, longitude, display_name, effective_price, discount_pct, recommendation_score,
              if(undervalued_candidate = 1, 255, 90) AS candidate_color,
              avg(latitude) OVER () AS centre_latitude, avg(longitude) OVER () AS centre_longitude
       FROM (FROM results ORDER BY recommendation_score DESC, id LIMIT 3000)""",
    results=DEFAULT_RESULTS,
)

BOROUGH_DISCOUNT = statement(
    f"""SELECT *, row_number() OVER (ORDER BY median_discount DESC, neighbourhood_group_cleansed)::INT AS rank
        FROM (SELECT neighbourhood_group_cleansed, {median("discount_pct")} AS median_discount,
                     {median("effective_price")} AS median_price, count(*) AS listings
              FROM results GROUP BY ALL)""",
    results=DEFAULT_RESULTS,
)

ROOM_TYPE_PRICE_BOXES = statement(
    f"""SELECT *, (SELECT {quantile("effective_price", 0.95)} FROM results) AS axis_max
        FROM ({build_box_plot_sql("results", "room_type")})""",
    results=DEFAULT_RESULTS,
)

SAVED_SEARCH_MATCHES = statement(
    "FROM above_thresholds WHERE clusters IS NULL OR undervalued_cluster IS NULL OR undervalued_cluster IN clusters",
    ranked=RANKED_TABLE,
    in_boroughs="FROM saved_searches, ranked WHERE boroughs IS NULL OR neighbourhood_group_cleansed IN boroughs",
    in_room_types="FROM in_boroughs WHERE room_types IS NULL OR room_type IN room_types",
    above_thresholds=f"""
        FROM in_room_types
        JOIN (SELECT search_id, {_PRICE_CAP} AS price_cap FROM in_room_types GROUP BY search_id) USING (search_id)
        WHERE effective_price <= coalesce(max_price, price_cap)
            AND coalesce(review_scores_rating, 0) >= coalesce(min_rating, 4.5)
            AND coalesce(discount_pct, 0) >= coalesce(min_discount, 10)
            AND coalesce(number_of_reviews, 0) >= coalesce(min_reviews, 5)
            AND (only_candidates IS NOT TRUE OR undervalued_candidate = 1)""",
)

SAVED_SEARCH_OVERVIEW = statement(
    f"SELECT search_id, {_OVERVIEW_METRICS} FROM saved_searches LEFT JOIN matches USING (search_id) GROUP BY search_id",
    matches=SAVED_SEARCH_MATCHES,
)

SAVED_SEARCH_RECOMMENDATIONS = statement(
    f"""SELECT search_id, row_number() OVER (PARTITION BY search_id {_RECOMMENDATION_ORDER})::INT AS rank, id, display_name,
               effective_price, discount_pct, recommendation_score
        FROM matches QUALIFY rank <= least(greatest(coalesce(top_n, 15), 5), 50)""",
    matches=SAVED_SEARCH_MATCHES,
)

FACET_VALUES = statement(
    """SELECT search_id, facet, facet_value,
              row_number() OVER (PARTITION BY search_id, facet ORDER BY number, facet_value)::INT AS position
       FROM facet_options""",
    matches=SAVED_SEARCH_MATCHES,
    facet_options="""
        SELECT DISTINCT * FROM (
            SELECT search_id, 'borough' AS facet, neighbourhood_group_cleansed AS facet_value, 0 AS number
            FROM saved_searches, ranked
            UNION ALL SELECT search_id, 'room_type', room_type, 0 FROM in_boroughs
            UNION ALL SELECT search_id, 'cluster', undervalued_cluster::TEXT, undervalued_cluster FROM above_thresholds)
        WHERE facet_value IS NOT NULL""",
)

OPENED_LISTINGS = statement(
    f"SELECT search_id, {', '.join(DETAIL_COLUMNS)} FROM saved_searches JOIN ranked ON selected_id = id",
    ranked=RANKED_TABLE,
)
