"""Model-free price comparison of each listing with its nearest neighbours of the same room type."""

from pyspark.sql import DataFrame

from fairnight.operators.spatial.neighbours import nearest_neighbours

COMPARED_COLUMNS = ("id", "room_type", "latitude", "longitude", "effective_price")


def nearest_comparables(listings: DataFrame, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest comparables and their median price for each priced listing in a materialised table.

    ``price_ratio`` is that median divided by the listing's price, so a value above 1 means the listing is cheaper.
    A listing with no others of its room type gets a count of 0 and null metrics.
    """
    priced_df = listings.filter("effective_price > 0").select(*COMPARED_COLUMNS)
    neighbours_df = nearest_neighbours(
        priced_df, "room_type", k, ["effective_price"]
    ).selectExpr(
        "*",
        "size(neighbours) AS size",
        "array_sort(neighbours.effective_price) AS prices",
    )
    median_expr = "(get(prices, int((size - 1) / 2)) + get(prices, int(size / 2))) / 2"
    return neighbours_df.selectExpr(
        "id",
        "effective_price",
        "bigint(size) AS comparable_count",
        "if(size > 0, array_join(neighbours.id, ' | '), NULL) AS comparable_ids",
        "array_max(neighbours.km) AS farthest_km",
        f"{median_expr} AS comparable_price",
        f"{median_expr} / effective_price AS price_ratio",
    )
