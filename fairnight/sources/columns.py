"""Helpers for conforming DataFrames with varying columns to a known schema."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, try_to_date

from fairnight.errors import MissingColumnError
from fairnight.functions.parsing import parse_number, parse_point
from fairnight.sources.schemas import Schema, quoted

# Strings that spreadsheets, databases and DataFrame libraries use for null in CSV exports.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A column whose name contains one of these substrings may hold well-known text (WKT) points.
POINT_COLUMN_HINTS = ("geo", "point", "location")


def get_existing_columns(df: DataFrame, column_names: Iterable[str]) -> list[str]:
    """Return the ``column_names`` that exist in ``df``, in the order given."""
    existing_cols = set(df.columns)
    return [name for name in column_names if name in existing_cols]


def require_columns(
    df: DataFrame, table_name: str, column_names: Iterable[str]
) -> None:
    """Raise ``MissingColumnError``, naming the table and columns, if any of ``column_names`` are missing."""
    missing_cols = [name for name in column_names if name not in df.columns]
    if missing_cols:
        raise MissingColumnError(
            f"Table {table_name} lacks the required column {', '.join(missing_cols)}"
        )


def resolve_column_alias(df: DataFrame, aliases: Sequence[str]) -> str | None:
    """Return the column name for the first matching alias (case-insensitive), or ``None``."""
    return next(
        (
            name
            for alias in aliases
            for name in df.columns
            if name.lower() == alias.lower()
        ),
        None,
    )


def resolve_text_column(df: DataFrame, aliases: Sequence[str]) -> Column:
    """Return the column for the first matching alias, cast to string, or null if no alias matches."""
    name = resolve_column_alias(df, aliases)
    return expr(f"CAST({quoted(name) if name else 'NULL'} AS string)")


def resolve_coordinates(
    df: DataFrame, lat_aliases: Sequence[str], lon_aliases: Sequence[str]
) -> tuple[Column, Column]:
    """Resolve latitude and longitude from a pair of aliased columns, falling back to a point column, then to null.

    The source is chosen once for the whole table, so rows never mix two sources.
    """
    if resolve_column_alias(df, lat_aliases) and resolve_column_alias(df, lon_aliases):
        return parse_number(resolve_text_column(df, lat_aliases)), parse_number(
            resolve_text_column(df, lon_aliases)
        )
    point_cols = [
        name
        for name in df.columns
        if any(hint in name.lower() for hint in POINT_COLUMN_HINTS)
    ]
    return parse_point(resolve_text_column(df, point_cols))


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the columns in ``schema``. Missing columns and failed casts become null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({quoted(name) if name in existing_cols else 'NULL'} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def with_iso_dates(df: DataFrame, column_name: str, pattern: str) -> DataFrame:
    """Convert date strings matching ``pattern`` (e.g. ``MM/dd/yyyy``) to ISO format, leaving other values unchanged."""
    parsed_date = try_to_date(col(quoted(column_name)), pattern)
    return df.withColumn(
        column_name, coalesce(parsed_date.cast("string"), col(quoted(column_name)))
    )


def normalize_nulls(
    df: DataFrame, column_names: Collection[str] | None = None
) -> DataFrame:
    """Replace null marker strings, NaN and infinity with null in ``column_names`` (default: all columns)."""
    markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)

    def normalize_column(name: str, dtype: str) -> str:
        column = quoted(name)
        if column_names is not None and name not in column_names:
            return column
        if dtype == "string":
            return f"if({column} IN ({markers_sql}), NULL, {column}) AS {column}"
        if dtype in ("double", "float"):
            return f"if(abs({column}) < double('Infinity'), {column}, NULL) AS {column}"
        return column

    return df.selectExpr(*(normalize_column(name, dtype) for name, dtype in df.dtypes))
