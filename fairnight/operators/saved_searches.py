"""Batch evaluation of a table of saved searches. Null settings fall back to the search form's defaults.

Searches are deduplicated by their settings, and listings are prefiltered with the least restrictive thresholds.
The two are equi-joined on borough and room type, and the join output is aggregated without being materialized.
The recommended listings are read several times, so they should be persisted or checkpointed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    expr,
    lit,
    struct,
    to_json,
)

from fairnight.execution import checkpoint, row_count, union_all
from fairnight.operators import quantiles, views
from fairnight.operators.clusters import CLUSTER
from fairnight.operators.joins import lookup_join
from fairnight.operators.model_table import BOROUGH
from fairnight.operators.quantiles import Quantile, median, summarize
from fairnight.operators.ranking import rank_rows, top_rows_per_group
from fairnight.operators.recommendations import recommendation_order
from fairnight.operators.search import (
    LOWEST_PRICE_CAP,
    MAX_TOP_N,
    MIN_TOP_N,
    PRICE_CAP_QUANTILE,
    Search,
)

DETAIL_COLUMNS = (
    "id",
    "display_name",
    "neighbourhood_cleansed",
    BOROUGH,
    "room_type",
    "effective_price",
    "predicted_price",
    "price_gap",
    "recommendation_score",
    "review_scores_rating",
    "distance_to_nearest_subway_km",
)

_MEETS_THRESHOLDS = """effective_price <= max_price
    AND coalesce(review_scores_rating, 0) >= min_rating
    AND coalesce(discount_pct, 0) >= min_discount
    AND coalesce(number_of_reviews, 0) >= min_reviews
    AND (undervalued_candidate = 1 OR NOT only_candidates)"""
_MATCHES = f"{_MEETS_THRESHOLDS} AND (clusters IS NULL OR {CLUSTER} IS NULL OR array_contains(clusters, {CLUSTER}))"
_FIELDS_WITH_DEFAULTS = ("min_rating", "min_discount", "min_reviews", "only_candidates")
_LIST_FIELDS = ("boroughs", "room_types", "clusters")
_SEGMENT_KEYS = [BOROUGH, "room_type"]
_FILTER_COLUMNS = (
    "effective_price",
    "review_scores_rating",
    "discount_pct",
    "number_of_reviews",
    "undervalued_candidate",
)


class _Searches:
    """Saved searches with defaults applied. Duplicates share a ``setting`` key, their minimum ``search_id``."""

    def __init__(self, ranked: DataFrame, searches: DataFrame) -> None:
        self._ranked = ranked
        prices = checkpoint(ranked.groupBy(*_SEGMENT_KEYS, "effective_price").count())
        self.segments = checkpoint(prices.select(*_SEGMENT_KEYS).distinct())
        resolved = checkpoint(self._with_defaults(searches, prices))
        setting_columns = [
            name for name in resolved.columns if name not in ("search_id", "top_n")
        ]
        self._settings = checkpoint(
            resolved.groupBy(*setting_columns).agg(F.min("search_id").alias("setting"))
        )
        self._members = lookup_join(resolved, self._settings, setting_columns).select(
            "search_id", "top_n", "setting"
        )

    def hopeful_listings(self, *columns: str) -> DataFrame:
        """Prefilter listings with the least restrictive thresholds, selecting the filter columns and ``columns``."""
        minimums = (F.min(name).alias(name) for name in _FIELDS_WITH_DEFAULTS)
        thresholds = (
            self._settings.agg(F.max("max_price").alias("max_price"), *minimums)
            .first()
            .asDict()
        )
        listings = self._ranked.select(
            *dict.fromkeys([*_SEGMENT_KEYS, *_FILTER_COLUMNS, CLUSTER, *columns])
        )
        with_thresholds = listings.withColumns(
            {name: lit(threshold) for name, threshold in thresholds.items()}
        )
        return checkpoint(with_thresholds.filter(_MEETS_THRESHOLDS).drop(*thresholds))

    def matches(self, listings: DataFrame, condition: str = _MATCHES) -> DataFrame:
        """Join each ``setting`` to the listings in its segments that satisfy ``condition``."""
        return lookup_join(
            listings, self.in_scope(self._settings), _SEGMENT_KEYS, where=condition
        )

    def matches_at(self, listings: DataFrame, target_keys: DataFrame) -> DataFrame:
        """Like ``matches``, but restrict each ``setting`` to listings that match one of its ``target_keys`` rows."""
        join_keys = [
            *_SEGMENT_KEYS,
            *(name for name in target_keys.columns if name != "setting"),
        ]
        return lookup_join(
            listings,
            self.in_scope(self._settings).join(target_keys, "setting"),
            join_keys,
            where=_MATCHES,
        )

    def for_each_search(self, by_setting: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows of each ``setting`` back to every ``search_id`` that shares it."""
        return lookup_join(self._members, by_setting, ["setting"], how).drop("setting")

    def in_scope(self, searches: DataFrame) -> DataFrame:
        """Expand each search to one row per existing (borough, room type) segment that it selects.

        A search gets one join key per selected pair, with null as a wildcard. A segment gets the four keys that match it.
        """

        def explode_selected(options: str) -> str:
            return f"explode(if({options} IS NULL, array(NULL), array_distinct(array_compact({options}))))"

        def explode_with_wildcard(column: str) -> str:
            return f"explode(if({column} IS NULL, array(NULL), array({column}, NULL)))"

        scopes = searches.selectExpr(
            "* EXCEPT (boroughs)", f"{explode_selected('boroughs')} AS borough_key"
        )
        scopes = scopes.selectExpr(
            "* EXCEPT (room_types)", f"{explode_selected('room_types')} AS room_key"
        )
        segment_lookup = self.segments.selectExpr(
            "*", f"{explode_with_wildcard(BOROUGH)} AS borough_key"
        )
        segment_lookup = segment_lookup.selectExpr(
            "*", f"{explode_with_wildcard('room_type')} AS room_key"
        )
        join_keys = ["borough_key", "room_key"]
        return lookup_join(
            scopes, segment_lookup, join_keys, lookup_rows=4 * row_count(self.segments)
        ).drop(*join_keys)

    def _with_defaults(self, searches: DataFrame, prices: DataFrame) -> DataFrame:
        """Apply defaults, deriving the price cap from price counts once per distinct borough and room type selection."""
        scope_columns = ["boroughs", "room_types"]
        normalized_lists = {
            name: array_sort(array_distinct(array_compact(name)))
            for name in _LIST_FIELDS
        }
        searches = searches.withColumns(normalized_lists).withColumn(
            "scope", to_json(struct(*scope_columns))
        )
        uncapped = (
            searches.filter("max_price IS NULL")
            .select("scope", *scope_columns)
            .distinct()
        )
        measures = {
            "high_price": Quantile("effective_price", PRICE_CAP_QUANTILE, "count")
        }
        caps = summarize(
            lookup_join(prices, self.in_scope(uncapped), _SEGMENT_KEYS),
            ["scope"],
            measures,
            row_count(prices),
        )
        return lookup_join(searches, caps, ["scope"], "left").select(
            "search_id",
            *_LIST_FIELDS,
            expr(
                f"coalesce(max_price, greatest(floor(high_price), {LOWEST_PRICE_CAP})) AS max_price"
            ),
            *(
                coalesce(name, lit(getattr(Search, name))).alias(name)
                for name in (*_FIELDS_WITH_DEFAULTS, "top_n")
            ),
        )


def overview(ranked: DataFrame, searches: DataFrame) -> DataFrame:
    """Return summary metrics for every search, including searches with no matches."""
    saved = _Searches(ranked, searches)
    listings = saved.hopeful_listings(*views.HEADLINE_MEDIANS.values())
    if row_count(listings) <= quantiles.GROUP_ROWS:
        metrics = views.overview(
            saved.matches(listings), ["setting"], row_count(listings)
        )
    else:
        metrics = _metrics_from_buckets(saved, listings)
    return (
        saved.for_each_search(metrics, "left")
        .drop("top_n")
        .fillna(0, ["listings_shown", "flagged_deals"])
    )


def _metrics_from_buckets(saved: _Searches, listings: DataFrame) -> DataFrame:
    """Compute the summary metrics when a search may have too many matches for a single task.

    The full join of searches and listings still runs only once, to build a fine-grained histogram per metric. Each
    search then fetches values only from the buckets that contain its medians.
    """
    group_keys = ["setting", "figure"]
    columns = ", ".join(map("double({})".format, views.HEADLINE_MEDIANS.values()))

    def unpivot_and_bucket(df: DataFrame) -> DataFrame:
        values = df.selectExpr(
            "*", f"posexplode(array({columns})) AS (figure, _value)", "1L AS _weight"
        )
        return quantiles.with_buckets(values)

    bucket_aggs = ["min(_value) AS _value", "count(_value) AS _weight"]
    bucket_aggs += ["count(*) AS shown", "count_if(undervalued_candidate = 1) AS deals"]
    buckets = checkpoint(
        unpivot_and_bucket(saved.matches(listings))
        .groupBy(*group_keys, "_bucket")
        .agg(*map(expr, bucket_aggs))
    )
    fetch_values = partial(
        saved.matches_at, unpivot_and_bucket(listings).filter("_value IS NOT NULL")
    )
    values = quantiles.compress_buckets(
        buckets.filter("_weight > 0"), group_keys, "array(0.5D)", fetch_values
    )
    medians = summarize(
        checkpoint(values), group_keys, {"median": median("_value", "_weight")}
    )
    pivot_aggs = (
        f"max(if(figure = {index}, median, NULL)) AS {name}"
        for index, name in enumerate(views.HEADLINE_MEDIANS)
    )
    metric_aggs = (
        "sum(shown) AS listings_shown",
        "sum(deals) AS flagged_deals",
        *pivot_aggs,
    )
    return (
        union_all([buckets.filter("figure = 0"), medians])
        .groupBy("setting")
        .agg(*map(expr, metric_aggs))
    )


def recommendations(ranked: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the best ``top_n`` matches for each search, with their ranks."""
    saved = _Searches(ranked, searches)
    output_columns = [
        "id",
        "display_name",
        "effective_price",
        "discount_pct",
        "recommendation_score",
    ]
    matches = saved.matches(saved.hopeful_listings(*output_columns)).select(
        "setting", *output_columns
    )
    top_matches = saved.for_each_search(
        top_rows_per_group(matches, ["setting"], recommendation_order(), MAX_TOP_N)
    )
    return top_matches.filter(f"rank <= greatest(top_n, {MIN_TOP_N})").select(
        "search_id", "rank", *output_columns
    )


def facet_values(ranked: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the ordered facet values for each search. Each facet is restricted by the filters above it in the form."""
    saved = _Searches(ranked, searches)
    borough_only = searches.selectExpr(
        "search_id", "boroughs", "CAST(NULL AS array<string>) AS room_types"
    )
    unfiltered = borough_only.withColumn("boroughs", col("room_types"))
    matches = saved.matches(
        saved.hopeful_listings().dropna(subset=CLUSTER), _MEETS_THRESHOLDS
    )
    clusters = saved.for_each_search(matches.select("setting", CLUSTER).distinct())
    options = union_all(
        [
            saved.in_scope(unfiltered).selectExpr(
                "search_id", "'borough' AS facet", f"{BOROUGH} AS facet_value"
            ),
            saved.in_scope(borough_only).selectExpr(
                "search_id", "'room_type' AS facet", "room_type AS facet_value"
            ),
            clusters.selectExpr(
                "search_id",
                "'cluster' AS facet",
                f"string({CLUSTER}) AS facet_value",
                CLUSTER,
            ),
        ]
    )
    distinct_options = options.dropna(subset="facet_value").distinct()
    ordered = rank_rows(
        distinct_options, [CLUSTER, "facet_value"], ["search_id", "facet"]
    )
    return ordered.selectExpr("search_id", "facet", "facet_value", "rank AS position")


def opened_listings(ranked: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the details of each search's selected listing, regardless of the search filters."""
    selected = searches.selectExpr("search_id", "selected_id AS id")
    return selected.join(ranked, "id").select("search_id", *DETAIL_COLUMNS)
