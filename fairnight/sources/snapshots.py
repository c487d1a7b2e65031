"""Catalog the published rental data snapshots and resolve target dates to the nearest one."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, explode, expr, lit, regexp_extract_all

from fairnight.execution import union_all
from fairnight.operators.joins import lookup_join

BASE_URL = "https://data.stays.example"
FILE_NAMES = ("listings.csv.gz", "calendar.csv.gz", "reviews.csv.gz")


def snapshot_catalog(pages_df: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Extract the distinct ``market``, ``file_name`` and ``snapshot_date`` rows from links in the pages' ``html``."""
    market_pattern = "/".join(["[a-z0-9-]++"] * 3)
    file_name_pattern = "|".join(map(re.escape, FILE_NAMES))
    url_pattern = rf"{re.escape(base_url)}/({market_pattern}/\d{{4}}-\d{{2}}-\d{{2}}/data/(?:{file_name_pattern}))"
    paths_df = pages_df.select(
        explode(regexp_extract_all("html", lit(url_pattern), 1)).alias("path")
    ).distinct()
    return paths_df.selectExpr(
        "substring_index(path, '/', 3) AS market",
        "substring_index(path, '/', -1) AS file_name",
        "split_part(path, '/', 4) AS snapshot_date",
    )


def resolve_snapshots(
    requests_df: DataFrame,
    catalog_df: DataFrame,
    base_url: str = BASE_URL,
    *,
    by_days: bool = False,
) -> DataFrame:
    """Add the nearest available ``snapshot_date`` to each request, with its ``url`` and a ``status``.

    Distance is measured between dates as ``yyyyMMdd`` integers, which favours the same month; ``by_days`` uses
    calendar days instead. Ties resolve to the earlier date.

    The distinct requested and available dates of each market and file form one sorted window partition, in which each
    requested date is compared with the previous and next snapshot. Partition size is bounded by the number of calendar
    dates, regardless of how many requests and pages a market has.
    """

    def build_day_expr(date_expr: str) -> str:
        day_number = (
            f"unix_date(try_cast({date_expr} AS date))"
            if by_days
            else f"try_cast(replace({date_expr}, '-') AS bigint)"
        )
        return f"{day_number} AS day"

    dated_requests_df = requests_df.selectExpr(
        "*", build_day_expr("string(target_date)")
    )
    join_keys = ["market", "file_name", "day"]
    days_df = union_all(
        [
            dated_requests_df.select(*join_keys),
            catalog_df.selectExpr("*", build_day_expr("snapshot_date")),
        ]
    ).dropna(subset=join_keys)
    timeline_df = days_df.groupBy(*join_keys).agg(
        expr("max(snapshot_date) AS snapshot_date")
    )

    def build_asof_expr(direction: str) -> str:
        snapshot_expr = "if(snapshot_date IS NULL, NULL, struct(day, snapshot_date))"
        window_spec = f"PARTITION BY market, file_name ORDER BY day {direction} ROWS UNBOUNDED PRECEDING"
        return f"last({snapshot_expr}, true) OVER ({window_spec})"

    nearest_df = timeline_df.selectExpr(
        *join_keys,
        f"{build_asof_expr('ASC')} AS earlier",
        f"{build_asof_expr('DESC')} AS later",
    ).selectExpr(
        *join_keys,
        "if(earlier IS NULL OR later.day - day < day - earlier.day, later, earlier).snapshot_date AS snapshot_date",
    )
    return lookup_join(dated_requests_df, nearest_df, join_keys, "left").select(
        *requests_df.columns,
        "snapshot_date",
        concat(
            lit(base_url),
            expr("concat('/', market, '/', snapshot_date, '/data/', file_name)"),
        ).alias("url"),
        expr("""CASE WHEN snapshot_date IS NULL THEN 'unavailable'
                    WHEN snapshot_date = string(target_date) THEN 'exact'
                    ELSE 'fallback' END AS status"""),
    )
