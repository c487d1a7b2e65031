"""Helpers for building the DuckDB reference SQL that defines each query's expected result.

The SQL favours clarity and correctness over performance, using all-pairs comparisons and full sorts within groups.
Input tables are read from views of the same name.
"""

from collections.abc import Iterable

from fairnight.functions.parsing import WHITE_SPACE


class Statement(str):
    """A complete SQL statement that tracks its CTEs so other statements can reuse them."""

    body: str
    steps: dict[str, str]


def statement(body: str, **sources: str) -> Statement:
    """Build a statement from ``body``, prepending ``sources`` and their dependencies as named CTEs."""
    ctes: dict[str, str] = {}
    for name, source in sources.items():
        ctes.update(getattr(source, "steps", {}))
        ctes[name] = getattr(source, "body", source)
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({cte_sql})" for name, cte_sql in ctes.items()
    )
    query = Statement(f"WITH RECURSIVE {cte_definitions}\n{body}" if ctes else body)
    query.body, query.steps = body, ctes
    return query


def strip_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace."""
    return f"trim({expr}, '{WHITE_SPACE}')"


def number(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or null if invalid."""
    value = f"try_cast({strip_whitespace(expr)} AS DOUBLE)"
    is_decimal = rf"regexp_full_match({strip_whitespace(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"(CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END)"


def parse_money(expr: str) -> str:
    """Build SQL that parses a currency string as a number."""
    return number(f"regexp_replace({expr}, '[^0-9.-]', '', 'g')")


def parse_flag(expr: str) -> str:
    """Build SQL that parses a boolean string as 1, 0 or null."""
    token = f"lower({strip_whitespace(expr)})"
    return f"(CASE WHEN {token} IN ('t', 'true', '1') THEN 1 WHEN {token} IN ('f', 'false', '0') THEN 0 END)::DOUBLE"


def normalize_key(expr: str) -> str:
    """Build SQL that trims a listing key and drops an all-zero decimal suffix. Empty keys become null."""
    return rf"nullif(regexp_replace({strip_whitespace(expr)}, '\.0+$', ''), '')"


def parse_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO date or datetime string as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?"
    is_iso = f"regexp_full_match({strip_whitespace(expr)}, '{pattern}')"
    return (
        f"(CASE WHEN {is_iso} THEN try_cast({strip_whitespace(expr)} AS TIMESTAMP) END)"
    )


def in_window(timestamp: str) -> str:
    """Build a predicate that checks whether a timestamp is within the default study window."""
    return f"({timestamp} BETWEEN TIMESTAMP '2025-04-01' AND TIMESTAMP '2026-03-31')"


def haversine(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Build SQL for the great-circle distance in kilometres."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    return f"(2 * 6371.0088 * asin(sqrt(least(1, {lat_term} + {lon_term}))))"


def quantile(expr: str, probability: float) -> str:
    """Build an exact quantile aggregate. Linear interpolation adds no rounding error between equal values."""
    sorted_values = (
        f"(list({expr}::DOUBLE ORDER BY {expr}) FILTER ({expr} IS NOT NULL))"
    )
    position = f"((count({expr}) - 1) * {probability}::DOUBLE)"
    lower, upper = (
        f"{sorted_values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({position} - floor({position})))"


def median(expr: str) -> str:
    """Build a median aggregate that averages the two middle values when the count is even."""
    sorted_values = (
        f"(list({expr}::DOUBLE ORDER BY {expr}) FILTER ({expr} IS NOT NULL))"
    )
    return f"(({sorted_values}[(count({expr}) + 1) // 2] + {sorted_values}[count({expr}) // 2 + 1]) / 2)"


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
