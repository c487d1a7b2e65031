"""The search form: eight filters over the recommended listings."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from fairnight.execution import inherit_row_bound
from fairnight.operators.clusters import CLUSTER
from fairnight.operators.model_table import BOROUGH
from fairnight.operators.quantiles import quantile_of
from fairnight.sources.columns import conform_to_schema

# The default price cap excludes the most expensive listings in the selected boroughs and room types.
PRICE_CAP_QUANTILE = 0.95
LOWEST_PRICE_CAP = 100
PRICE_CAP_WITHOUT_PRICES = 1000
# Lower and upper bounds on the requested number of recommendations.
MIN_TOP_N = 5
MAX_TOP_N = 50


@dataclass(frozen=True)
class Search:
    """Search form settings. For list filters, ``None`` selects all options and an empty list selects none."""

    boroughs: Sequence[str] | None = None
    room_types: Sequence[str] | None = None
    max_price: int | None = None
    min_rating: float = 4.5
    min_discount: float = 10
    min_reviews: int = 5
    only_candidates: bool = False
    clusters: Sequence[int] | None = None
    top_n: int = 15


def search_listings(ranked: DataFrame, search: Search = Search()) -> DataFrame:
    """Return the listings that match the search, with the applied ``price_cap``.

    Filters on missing columns are skipped. A null rating, discount or review count is treated as 0,
    and listings with a null cluster always pass the cluster filter.
    """

    def apply_filters(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
        for column, predicate in predicates.items():
            if column in ranked.columns:
                df = df.filter(predicate)
        return df

    def is_selected(column: str, options: Sequence | None) -> Column:
        return lit(True) if options is None else col(column).isin(list(options))

    def is_at_least(column: str, threshold: float) -> Column:
        return coalesce(column, lit(0)) >= threshold

    selections = {BOROUGH: search.boroughs, "room_type": search.room_types}
    in_scope = apply_filters(
        ranked,
        {
            column: is_selected(column, options)
            for column, options in selections.items()
        },
    )
    cap = (
        _default_price_cap(inherit_row_bound(ranked, in_scope))
        if search.max_price is None
        else search.max_price
    )
    predicates = {
        "effective_price": col("effective_price") <= cap,
        "review_scores_rating": is_at_least("review_scores_rating", search.min_rating),
        "discount_pct": is_at_least("discount_pct", search.min_discount),
        "number_of_reviews": is_at_least("number_of_reviews", search.min_reviews),
        "undervalued_candidate": is_at_least(
            "undervalued_candidate", int(search.only_candidates)
        ),
        CLUSTER: isnull(CLUSTER) | is_selected(CLUSTER, search.clusters),
    }
    return inherit_row_bound(
        ranked,
        apply_filters(in_scope, predicates).withColumn(
            "price_cap", lit(cap).cast("bigint")
        ),
    )


def _default_price_cap(listings: DataFrame) -> int:
    prices = inherit_row_bound(
        listings, conform_to_schema(listings, {"effective_price": "double"})
    )
    price_quantile = quantile_of(prices, "effective_price", PRICE_CAP_QUANTILE)
    return (
        PRICE_CAP_WITHOUT_PRICES
        if price_quantile is None
        else max(math.floor(price_quantile), LOWEST_PRICE_CAP)
    )
