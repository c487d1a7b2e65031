"""DuckDB reference SQL for the pricing queries. The tree models have no SQL equivalent."""

from fairnight.models.predictors import PREDICTOR_GROUPS, PREDICTORS
from fairnight.operators.model_table import CATEGORIES
from fairnight.queries.features_sql import MODEL_TABLE, build_dbscan_sql
from fairnight.queries.ingestion_sql import CLEAN_CALENDAR
from fairnight.queries.sql import haversine, median, quantile, statement, union_all

PRICED_LISTINGS = statement(
    "SELECT *, (('0x' || md5('42:' || id)[:8])::BIGINT % 5)::INT AS fold FROM model_table WHERE effective_price > 0",
    model_table=MODEL_TABLE,
)
TRAINING_TABLE = statement(
    f"SELECT id, log_effective_price, {', '.join(PREDICTORS)} FROM priced",
    priced=PRICED_LISTINGS,
)
FOLDS = statement(
    "SELECT id, fold, fold = 0 AS is_holdout FROM priced", priced=PRICED_LISTINGS
)

# Encoded features for every row in each of the five cross-validation fits; ``held_out`` is the validation fold.
ENCODED_BY_FIT = statement(
    """SELECT held_out, id, fold, predictor AS feature, (coalesce(x, fill_number) - mean) / scale AS value
       FROM numbers JOIN number_rules USING (predictor)
       UNION ALL
       SELECT held_out, id, fold, predictor || '=' || coalesce(x, fill_text), 1
       FROM texts JOIN text_rules USING (predictor) WHERE coalesce(x, fill_text) IN categories""",
    priced=PRICED_LISTINGS,
    fits="SELECT range AS held_out FROM range(5)",
    numbers=union_all(
        f"SELECT id, fold, '{name}' AS predictor, {name}::DOUBLE AS x FROM priced"
        for name in PREDICTORS
        if name not in CATEGORIES
    ),
    texts=union_all(
        f"SELECT id, fold, '{name}' AS predictor, {name} AS x FROM priced"
        for name in CATEGORIES
    ),
    fills=f"""
        SELECT held_out, predictor, {median("x")} AS fill_number FROM numbers JOIN fits ON fold <> held_out
        GROUP BY held_out, predictor HAVING count(x) > 0""",
    number_rules="""
        SELECT held_out, predictor, fill_number, avg(coalesce(x, fill_number)) AS mean,
               if(min(x) = max(x), 1, stddev_pop(coalesce(x, fill_number))) AS scale
        FROM numbers JOIN fills USING (predictor) WHERE fold <> held_out GROUP BY held_out, predictor, fill_number""",
    text_rules="""
        SELECT held_out, predictor, first(x ORDER BY uses DESC, x) AS fill_text, list(x) AS categories
        FROM (SELECT held_out, predictor, x, count(*) AS uses FROM texts JOIN fits ON fold <> held_out
              WHERE x IS NOT NULL GROUP BY ALL)
        GROUP BY held_out, predictor""",
)

PREPROCESSING = statement(
    """SELECT predictor, 'numeric' AS kind, fill_number, mean, scale,
              NULL::TEXT AS fill_text, NULL::BIGINT AS category_count
       FROM number_rules WHERE held_out = 0
       UNION ALL
       SELECT predictor, 'categorical', NULL, NULL, NULL, fill_text, len(categories)
       FROM text_rules WHERE held_out = 0""",
    encoded=ENCODED_BY_FIT,
)

FEATURE_MATRIX = statement(
    "SELECT id, feature, fold = 0 AS is_holdout, value FROM encoded WHERE held_out = 0",
    encoded=ENCODED_BY_FIT,
)

# Solve each fit's normal equations by Gauss-Jordan elimination on the augmented matrix (one row per feature,
# right-hand side last). The coefficient matrix is positive definite, so no row swaps are needed.
RIDGE_WEIGHTS_BY_FIT = statement(
    "SELECT held_out, feature, entries[1] AS coefficient FROM elimination WHERE len(entries) = 1",
    encoded=ENCODED_BY_FIT,
    design="FROM encoded UNION ALL SELECT held_out, id, fold, '(intercept)', 1 FROM priced, fits",
    training_design="FROM design WHERE fold <> held_out",
    unknowns="""
        SELECT held_out, feature, row_number() OVER (PARTITION BY held_out ORDER BY feature) AS place,
               sum(value * log_effective_price) AS right_side
        FROM training_design JOIN priced USING (id) GROUP BY held_out, feature""",
    products="""
        SELECT held_out, a.feature, b.feature AS other, sum(a.value * b.value) AS product
        FROM training_design a JOIN training_design b USING (held_out, id) GROUP BY ALL""",
    elimination="""
        SELECT a.held_out, a.feature, a.place, 1 AS step,
               list_append(list(coalesce(product, 0) + (a.place = b.place AND a.feature <> '(intercept)')::INT
                                ORDER BY b.place), a.right_side) AS entries
        FROM unknowns a JOIN unknowns b USING (held_out)
        LEFT JOIN products p ON (p.held_out, p.feature, p.other) = (a.held_out, a.feature, b.feature)
        GROUP BY a.held_out, a.feature, a.place, a.right_side
        UNION ALL
        SELECT held_out, feature, place, step + 1,
               [if(place = step, pair[2] / divisor, pair[1] - factor * pair[2] / divisor) FOR pair IN pairs]
        FROM (SELECT e.* EXCLUDE (entries), e.entries[1] AS factor, p.entries[1] AS divisor,
                     list_zip(e.entries[2:], p.entries[2:]) AS pairs
              FROM elimination e JOIN elimination p ON e.held_out = p.held_out AND p.place = p.step)""",
)

RIDGE_COEFFICIENTS = statement(
    "SELECT feature, coefficient FROM weights WHERE held_out = 0",
    weights=RIDGE_WEIGHTS_BY_FIT,
)

SCORED_TABLE = statement(
    f"""SELECT *, ((price_residual_log >= (SELECT {quantile("price_residual_log", 0.9)} FROM gaps)
                    AND review_scores_rating >= 4.8 AND has_enough_reviews) IS TRUE)::INT AS undervalued_candidate
        FROM gaps""",
    weights=RIDGE_WEIGHTS_BY_FIT,
    predictions="""
        SELECT id, sum(value * coefficient) AS predicted_log_price
        FROM design JOIN weights USING (held_out, feature) WHERE fold = held_out GROUP BY id""",
    gaps="""
        SELECT *, exp(predicted_log_price) - 1 AS predicted_price,
               predicted_log_price - log_effective_price AS price_residual_log,
               predicted_price - effective_price AS price_gap, predicted_price / effective_price AS undervaluation_ratio
        FROM priced JOIN predictions USING (id)""",
)

RIDGE_OUT_OF_FOLD = statement(
    "SELECT id, fold, log_effective_price, predicted_log_price FROM scored",
    scored=SCORED_TABLE,
)

LISTING_SCORES = statement(
    """SELECT id, effective_price, log_effective_price, review_scores_rating, has_enough_reviews, predicted_log_price,
              predicted_price, price_residual_log, price_gap, undervaluation_ratio, undervalued_candidate
       FROM scored""",
    scored=SCORED_TABLE,
)

_GROUP_FACTORS = ", ".join(
    f"exp(sum(if(predictor IN {names}, effect, 0))) AS {group}_factor"
    for group, names in PREDICTOR_GROUPS.items()
)
PRICE_FACTORS = statement(
    f"""SELECT id, undervalued_candidate, predicted_price, exp(mean_target) - 1 AS base_price, {_GROUP_FACTORS},
               arg_max(predictor, effect) AS top_predictor, exp(max(effect)) AS top_factor
        FROM scored JOIN effects USING (id) JOIN training_sets ON fold = held_out GROUP BY ALL""",
    scored=SCORED_TABLE,
    training_sets="""
        SELECT held_out, count(*) AS size, avg(log_effective_price) AS mean_target
        FROM priced JOIN fits ON fold <> held_out GROUP BY held_out""",
    feature_means="""
        SELECT held_out, feature, sum(value / size) AS mean
        FROM encoded JOIN training_sets USING (held_out) WHERE fold <> held_out GROUP BY ALL""",
    effects="""
        SELECT id, split_part(feature, '=', 1) AS predictor, sum(coefficient * (coalesce(value, 0) - mean)) AS effect
        FROM (SELECT id, fold AS held_out FROM priced) JOIN feature_means USING (held_out)
        JOIN weights USING (held_out, feature) LEFT JOIN encoded USING (held_out, id, feature) GROUP BY ALL""",
)

CHEAPEST_STAYS = statement(
    """SELECT id, nights, undervalued_candidate, count(total) AS stay_count,
              first(date ORDER BY round(total, 2), date) AS check_in,
              first(total ORDER BY round(total, 2), date) AS total_price,
              nights * predicted_price / total_price AS stay_ratio
       FROM wishes LEFT JOIN runs USING (id, nights) GROUP BY id, nights, undervalued_candidate, predicted_price""",
    scored=SCORED_TABLE,
    clean_calendar=CLEAN_CALENDAR,
    wishes="SELECT id, maximum_nights, undervalued_candidate, predicted_price, unnest([2, 7, 30]) nights FROM scored",
    offers="""
        SELECT id, nights, date, min(calendar_price) AS price FROM wishes JOIN clean_calendar ON id = listing_id
        WHERE is_available = 1 AND calendar_price > 0
          AND nights BETWEEN coalesce(minimum_nights, nights) AND coalesce(maximum_nights, nights)
        GROUP BY ALL""",
    runs="""
        SELECT id, nights, a.date, sum(b.price) AS total FROM offers a JOIN offers b USING (id, nights)
        WHERE b.date - a.date BETWEEN 0 AND nights - 1 GROUP BY id, nights, a.date HAVING count(*) = nights""",
)

_DEALS_NEARBY = statement(
    """SELECT id, k AS nearby_listings, c AS nearby_candidates, c / nullif(k * p, 0) AS deal_lift,
              (c - k * p) / sqrt(nullif(p * (1 - p) * k * (n - k), 0) / (n - 1)) AS z_score
       FROM surroundings, (SELECT count(*) AS n, avg(undervalued_candidate) AS p FROM scored)""",
    scored=SCORED_TABLE,
    surroundings=f"""
        SELECT a.id, count(*) AS k, sum(b.undervalued_candidate)::BIGINT AS c FROM scored a, scored b
        WHERE {haversine("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 0.8 GROUP BY a.id""",
)
_HOTSPOT_LISTINGS = statement(
    "FROM scored JOIN rated USING (id) WHERE z_score >= 1.96", rated=_DEALS_NEARBY
)
DEAL_HOTSPOTS = statement(
    "SELECT rated.*, cluster_id AS zone_id FROM rated LEFT JOIN zones USING (id)",
    zones=build_dbscan_sql(_HOTSPOT_LISTINGS, min_points=1),
)

ERRORS_BY_SEGMENT = statement(
    """SELECT dimension, segment, count(*) AS listing_count, avg(abs(price_residual_log)) AS mae,
              sqrt(avg(price_residual_log ** 2)) AS rmse,
              if(count(DISTINCT log_effective_price) > 1, 1 - rmse ** 2 / var_pop(log_effective_price), NULL) AS r2
       FROM (SELECT *, unnest(['all', 'fold', 'neighbourhood_group_cleansed', 'room_type']) AS dimension,
                       unnest(['all', fold::TEXT, neighbourhood_group_cleansed, room_type]) AS segment FROM scored)
       GROUP BY dimension, segment""",
    scored=SCORED_TABLE,
)

RULE_AND_MODEL_AGREEMENT = statement(
    f"""SELECT neighbourhood_group_cleansed, consumer_value_class, undervalued_candidate, count(*) AS listing_count,
               {median("undervaluation_ratio")} AS median_undervaluation_ratio
        FROM scored GROUP BY ALL""",
    scored=SCORED_TABLE,
)

CLUSTERED_TABLE = statement(
    "SELECT s.* EXCLUDE (fold), cluster_id AS undervalued_cluster FROM scored s LEFT JOIN deal_clusters USING (id)",
    deal_clusters=build_dbscan_sql(
        statement("FROM scored WHERE undervalued_candidate = 1", scored=SCORED_TABLE)
    ),
)

CANDIDATE_CLUSTERS = statement(
    "SELECT id, latitude, longitude, undervalued_candidate, undervalued_cluster FROM clustered",
    clustered=CLUSTERED_TABLE,
)

DEALS = statement(
    "FROM clustered WHERE undervalued_candidate = 1", clustered=CLUSTERED_TABLE
)

CLUSTER_SUMMARY = statement(
    f"""SELECT undervalued_cluster AS cluster_id, count(*) AS number_of_listings,
               {median("effective_price")} AS median_effective_price,
               {median("predicted_price")} AS median_predicted_price,
               {median("undervaluation_ratio")} AS median_undervaluation_ratio,
               {median("review_scores_rating")} AS median_rating, any_value(names) AS most_common_neighbourhoods,
               {median("distance_to_nearest_subway_km")} AS median_subway_distance,
               {median("crime_intensity_log_1000m")} AS median_crime_intensity
        FROM clustered JOIN cluster_places USING (undervalued_cluster) GROUP BY undervalued_cluster""",
    clustered=CLUSTERED_TABLE,
    cluster_places="""
        SELECT undervalued_cluster, array_to_string(list(place ORDER BY uses DESC, place)[:3], ' | ') AS names
        FROM (SELECT undervalued_cluster, neighbourhood_cleansed AS place, count(*) AS uses FROM clustered GROUP BY ALL)
        WHERE undervalued_cluster >= 0 GROUP BY undervalued_cluster""",
)

TOP_CLUSTERS = statement(
    """SELECT row_number() OVER (ORDER BY number_of_listings DESC, cluster_id)::INT AS rank, cluster_id,
              number_of_listings, most_common_neighbourhoods, median_effective_price, median_predicted_price,
              median_undervaluation_ratio
       FROM cluster_summary QUALIFY rank <= 15""",
    cluster_summary=CLUSTER_SUMMARY,
)
