"""DuckDB SQL reference implementations of the feature queries."""

from fairnight.operators.activity import REVIEW_COUNTS
from fairnight.operators.model_table import CATEGORIES, MISSING_INDICATOR_SOURCES
from fairnight.operators.surroundings import INCIDENT_COLUMNS
from fairnight.queries import ingestion_sql
from fairnight.queries.ingestion_sql import (
    CLEAN_INCIDENTS,
    CLEAN_LISTINGS,
    CLEAN_STATIONS,
)
from fairnight.queries.sql import haversine, median, quantile, statement

CALENDAR_AGGREGATE = statement(
    f"""SELECT listing_id, count(*) AS calendar_days, avg(calendar_price) AS calendar_avg_price,
            {median("calendar_price")} AS calendar_median_price,
            min(calendar_price) AS calendar_min_price, max(calendar_price) AS calendar_max_price,
            stddev_samp(calendar_price) AS calendar_price_std,
            count(*) FILTER (is_available = 1) AS calendar_available_days,
            {median("minimum_nights")} AS calendar_minimum_nights_median,
            if(calendar_avg_price > 0, calendar_price_std / calendar_avg_price, NULL) AS calendar_price_volatility,
            calendar_days - calendar_available_days AS calendar_unavailable_days,
            calendar_available_days / calendar_days AS calendar_available_rate,
            avg(calendar_price) FILTER (is_weekend = 1) AS calendar_weekend_avg_price,
            avg(calendar_price) FILTER (is_weekend = 0) AS calendar_weekday_avg_price,
            if(calendar_weekday_avg_price > 0, calendar_weekend_avg_price / calendar_weekday_avg_price - 1, NULL)
                AS weekend_price_premium
        FROM clean_calendar WHERE listing_id IS NOT NULL GROUP BY listing_id""",
    clean_calendar=ingestion_sql.CLEAN_CALENDAR,
)

REVIEW_AGGREGATE = statement(
    """SELECT listing_id, count(*) AS reviews_in_window,
           min(moment)::DATE AS first_review_in_window, max(moment)::DATE AS last_review_in_window,
           count(DISTINCT reviewer_id) AS unique_reviewers_in_window,
           count(*) FILTER (moment >= DATE '2026-03-31' - 90) AS reviews_last_90d,
           count(*) FILTER (moment >= DATE '2026-03-31' - 180) AS reviews_last_180d,
           count(*) FILTER (moment >= DATE '2026-03-31' - 365) AS reviews_last_365d,
           floor(epoch(TIMESTAMP '2026-03-31' - max(moment)) / 86400)::BIGINT AS days_since_last_review_in_window
       FROM clean_reviews WHERE listing_id IS NOT NULL GROUP BY listing_id""",
    clean_reviews=ingestion_sql.CLEAN_REVIEWS,
)

_STATION_DISTANCE_KM = haversine(
    "latitude", "longitude", "subway_latitude", "subway_longitude"
)
_INCIDENT_DISTANCE_KM = haversine(
    "latitude", "longitude", "crime_latitude", "crime_longitude"
)
_STATION_INCIDENT_DISTANCE_KM = haversine(
    "subway_latitude", "subway_longitude", "crime_latitude", "crime_longitude"
)
_LISTING_INCIDENT_PAIRS = f"""(
    SELECT id, if(crime_latitude IS NULL, NULL, {_INCIDENT_DISTANCE_KM}) AS km, i.*
    FROM clean_listings LEFT JOIN clean_incidents i ON true)"""

TRANSIT_FEATURES = statement(
    f"""SELECT id, min(km) AS distance_to_nearest_subway_km,
               count(*) FILTER (km <= 0.5) AS subway_stations_within_500m,
               count(*) FILTER (km <= 1) AS subway_stations_within_1000m
        FROM (SELECT id, if(subway_latitude IS NULL, NULL, {_STATION_DISTANCE_KM}) AS km
              FROM clean_listings LEFT JOIN clean_stations ON true)
        GROUP BY id""",
    clean_listings=CLEAN_LISTINGS,
    clean_stations=CLEAN_STATIONS,
)

_INCIDENT_FEATURES = f"""
    SELECT id, count(*) FILTER (km <= 0.5) AS crime_count_500m, count(*) FILTER (km <= 1) AS crime_count_1000m,
           count(*) FILTER (km <= 1 AND violent_crime_flag = 1) AS violent_crime_count_1000m,
           count(*) FILTER (km <= 1 AND property_crime_flag = 1) AS property_crime_count_1000m,
           count(*) FILTER (km <= 1 AND felony_flag = 1) AS felony_count_1000m,
           count(*) FILTER (km <= 1 AND misdemeanor_flag = 1) AS misdemeanor_count_1000m,
           count(*) FILTER (km <= 1 AND violation_flag = 1) AS violation_count_1000m,
           ln(1 + crime_count_1000m) AS crime_intensity_log_1000m
    FROM {_LISTING_INCIDENT_PAIRS} GROUP BY id"""
INCIDENT_FEATURES = statement(
    _INCIDENT_FEATURES, clean_listings=CLEAN_LISTINGS, clean_incidents=CLEAN_INCIDENTS
)

_FEATURES_AFTER_MERGE = statement(
    _INCIDENT_FEATURES,
    clean_listings=CLEAN_LISTINGS,
    clean_incidents=ingestion_sql.build_clean_incidents_sql(
        ingestion_sql.UPSERTED_COMPLAINTS
    ),
)
REFRESHED_INCIDENT_FEATURES = f"""
    SELECT fresh.*, stale.crime_count_1000m AS previous_count_1000m, fresh <> stale AS changed
    FROM ({_FEATURES_AFTER_MERGE}) fresh JOIN ({INCIDENT_FEATURES}) stale ON fresh.id = stale.id"""

NEAREST_INCIDENTS = statement(
    f"""SELECT id, min(km) AS nearest_incident_km,
               min(km) FILTER (violent_crime_flag = 1) AS nearest_violent_incident_km
        FROM {_LISTING_INCIDENT_PAIRS} GROUP BY id""",
    clean_listings=CLEAN_LISTINGS,
    clean_incidents=CLEAN_INCIDENTS,
)

STATION_CATCHMENTS = statement(
    f"""SELECT *,
            (SELECT count(*) FROM clean_listings WHERE {_STATION_DISTANCE_KM} <= 0.5) AS listings_within_500m,
            (SELECT count(*) FROM clean_listings WHERE {_STATION_DISTANCE_KM} <= 1) AS listings_within_1000m,
            (SELECT count(*) FROM clean_incidents WHERE {_STATION_INCIDENT_DISTANCE_KM} <= 0.5) AS incidents_within_500m,
            (SELECT count(*) FROM clean_incidents WHERE {_STATION_INCIDENT_DISTANCE_KM} <= 1) AS incidents_within_1000m
        FROM (SELECT DISTINCT station_id, subway_latitude, subway_longitude FROM clean_stations)""",
    clean_listings=CLEAN_LISTINGS,
    clean_stations=CLEAN_STATIONS,
    clean_incidents=CLEAN_INCIDENTS,
)


def build_dbscan_sql(points_sql: str, min_points: int = 5) -> str:
    """Build brute-force DBSCAN SQL over a query that returns ``id``, ``latitude`` and ``longitude``."""
    return statement(
        f"""SELECT p.id, coalesce(min(cluster_id), -1)::INT AS cluster_id,
                   if(count(*) >= {min_points}, 'core', if(count(cluster_id) > 0, 'border', 'noise')) AS role
            FROM neighbours p LEFT JOIN core_clusters c ON p.other = c.id GROUP BY p.id""",
        points=points_sql,
        neighbours=f"""
            SELECT a.id, b.id AS other FROM points a, points b
            WHERE {haversine("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 0.8""",
        cores=f"SELECT id FROM neighbours GROUP BY id HAVING count(*) >= {min_points}",
        core_links="FROM neighbours WHERE id IN (FROM cores) AND other IN (FROM cores)",
        reached="""
            SELECT id AS origin, id FROM core_links GROUP BY id HAVING min(other) = id
            UNION
            SELECT origin, other FROM reached JOIN core_links USING (id)""",
        core_clusters="SELECT id, dense_rank() OVER (ORDER BY min(origin)) - 1 AS cluster_id FROM reached GROUP BY id",
    )


LISTING_DENSITY_CLUSTERS = build_dbscan_sql(CLEAN_LISTINGS)

_FILLED_COUNTS = ", ".join(f"coalesce({name}, 0) AS {name}" for name in REVIEW_COUNTS)
_FILLED_CATEGORIES = ", ".join(
    f"coalesce({name}, 'Unknown') AS {name}" for name in CATEGORIES
)

MODEL_TABLE = statement(
    """SELECT * EXCLUDE (is_gem, is_trap), is_gem::INT AS hidden_gem_label,
              (is_trap AND NOT is_gem)::INT AS overpriced_trap_label,
              CASE WHEN is_gem THEN 1 WHEN is_trap THEN 2 ELSE 0 END AS consumer_value_class
       FROM compared""",
    calendar_aggregate=CALENDAR_AGGREGATE,
    review_aggregate=REVIEW_AGGREGATE,
    transit_features=TRANSIT_FEATURES,
    incident_features=INCIDENT_FEATURES,
    joined=f"""
        SELECT l.* REPLACE ({_FILLED_CATEGORIES}), c.* EXCLUDE (listing_id),
               r.* EXCLUDE (listing_id) REPLACE ({_FILLED_COUNTS}),
               t.* EXCLUDE (id), i.* EXCLUDE (id),
               coalesce(calendar_median_price, price) AS effective_price,
               CASE WHEN effective_price > -1 THEN ln(1 + effective_price) END AS log_effective_price,
               (calendar_median_price IS NULL)::INT AS missing_calendar_data,
               {", ".join(f"({name} IS NULL)::INT AS missing_{name}" for name in MISSING_INDICATOR_SOURCES)}
        FROM clean_listings l
        LEFT JOIN calendar_aggregate c ON l.id = c.listing_id
        LEFT JOIN review_aggregate r ON l.id = r.listing_id
        JOIN transit_features t ON l.id = t.id
        JOIN incident_features i ON l.id = i.id""",
    peer_groups=f"""
        SELECT neighbourhood_cleansed, room_type, neighbourhood_cleansed || ' | ' || room_type AS comparison_group,
               {quantile("effective_price", 0.25)} AS group_price_q25,
               {quantile("effective_price", 0.75)} AS group_price_q75,
               {quantile("review_scores_rating", 0.75)} AS group_rating_q75,
               {median("review_scores_rating")} AS group_rating_median,
               {median("review_scores_value")} AS group_value_median,
               {median("review_scores_location")} AS group_location_median,
               {median("distance_to_nearest_subway_km")} AS group_subway_distance_median,
               {median("crime_intensity_log_1000m")} AS group_crime_intensity_median
        FROM joined GROUP BY neighbourhood_cleansed, room_type""",
    compared="""
        SELECT *, coalesce(number_of_reviews, 0) >= 5 OR reviews_in_window >= 2 AS has_enough_reviews,
            (has_enough_reviews AND effective_price <= group_price_q25 AND review_scores_rating >= group_rating_q75
             AND review_scores_value >= group_value_median AND review_scores_location >= group_location_median
             AND distance_to_nearest_subway_km <= group_subway_distance_median
             AND crime_intensity_log_1000m <= group_crime_intensity_median) IS TRUE AS is_gem,
            (has_enough_reviews AND effective_price >= group_price_q75
             AND (review_scores_rating < group_rating_median OR review_scores_value < group_value_median
                  OR distance_to_nearest_subway_km > group_subway_distance_median
                  OR crime_intensity_log_1000m > group_crime_intensity_median)) IS TRUE AS is_trap
        FROM joined JOIN peer_groups USING (neighbourhood_cleansed, room_type)""",
)

MODEL_TABLE_WITHOUT_INCIDENTS = statement(
    f"""SELECT * EXCLUDE ({", ".join(INCIDENT_COLUMNS)}, group_crime_intensity_median, is_gem, is_trap, class),
               (class = 1)::INT AS hidden_gem_label, (class = 2)::INT AS overpriced_trap_label,
               class AS consumer_value_class
        FROM classed""",
    model_table=MODEL_TABLE,
    classed="""
        SELECT *, CASE
            WHEN has_enough_reviews AND effective_price <= group_price_q25 AND review_scores_rating >= group_rating_q75
                AND review_scores_value >= group_value_median AND review_scores_location >= group_location_median
                AND distance_to_nearest_subway_km <= group_subway_distance_median THEN 1
            WHEN has_enough_reviews AND effective_price >= group_price_q75
                AND (review_scores_rating < group_rating_median OR review_scores_value < group_value_median
                     OR distance_to_nearest_subway_km > group_subway_distance_median) THEN 2
            ELSE 0 END AS class
        FROM compared""",
)

PEER_QUANTILES = statement(
    "SELECT id, comparison_group, COLUMNS('^group_') FROM model_table",
    model_table=MODEL_TABLE,
)

VALUE_LABELS = statement(
    "SELECT id, has_enough_reviews, hidden_gem_label, overpriced_trap_label, consumer_value_class FROM model_table",
    model_table=MODEL_TABLE,
)

CHEAPEST_PEER_QUARTILE = statement(
    """SELECT id, comparison_group, effective_price, group_price_q25
       FROM model_table WHERE effective_price <= group_price_q25""",
    model_table=MODEL_TABLE,
)

NEAREST_COMPARABLES = statement(
    f"""SELECT id, effective_price, count(other) AS comparable_count,
               string_agg(other, ' | ' ORDER BY place) AS comparable_ids, max(km) AS farthest_km,
               {median("other_price")} AS comparable_price, comparable_price / effective_price AS price_ratio
        FROM offered LEFT JOIN nearest USING (id) GROUP BY id, effective_price""",
    model_table=MODEL_TABLE,
    offered="SELECT id, room_type, latitude, longitude, effective_price FROM model_table WHERE effective_price > 0",
    nearest=f"""
        SELECT a.id, b.id AS other, b.effective_price AS other_price,
               {haversine("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS km,
               row_number() OVER (PARTITION BY a.id ORDER BY round(km * 1e6), b.id) AS place
        FROM offered a JOIN offered b ON a.room_type = b.room_type AND a.id <> b.id QUALIFY place <= 10""",
)

MONTHLY_TRENDS = statement(
    f"""SELECT neighbourhood_cleansed, neighbourhood_group_cleansed, months.month,
               count(this.month) AS listing_count, avg(this.available) AS available_rate,
               {median("this.price")} AS median_price, count(this.price / before.price) AS matched_listings,
               {median("(this.price / before.price)")} AS price_ratio, coalesce(sum(reviews), 0)::BIGINT AS review_count
        FROM homes CROSS JOIN months
        LEFT JOIN listing_months this ON id = this.listing_id AND this.month = months.month
        LEFT JOIN listing_months before ON id = before.listing_id AND before.month = months.month - INTERVAL 1 MONTH
        LEFT JOIN review_months r ON id = r.listing_id AND r.month = months.month
        GROUP BY 1, 2, 3""",
    clean_listings=CLEAN_LISTINGS,
    clean_calendar=ingestion_sql.CLEAN_CALENDAR,
    clean_reviews=ingestion_sql.CLEAN_REVIEWS,
    homes=f"SELECT id, {_FILLED_CATEGORIES} FROM clean_listings",
    months="SELECT range::DATE AS month FROM range(DATE '2025-04-01', DATE '2026-04-01', INTERVAL 1 MONTH)",
    listing_months=f"""
        SELECT listing_id, date_trunc('month', date)::DATE AS month, count(*) FILTER (is_available = 1) / count(*)
               AS available, nullif(greatest({median("calendar_price")}, 0), 0) AS price
        FROM clean_calendar GROUP BY 1, 2""",
    review_months="""
        SELECT listing_id, date_trunc('month', moment)::DATE AS month, count(*) AS reviews
        FROM clean_reviews GROUP BY 1, 2""",
)
