"""Parsers for raw string columns in scraped and exported files.

Each parser is a native expression that returns null for invalid input, regardless of the session's ANSI mode and
time zone. Spark's casts are too lenient on their own: they parse ``5f`` as 5 and ``2025`` as a date.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    col,
    concat_ws,
    get,
    instr,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    weekday,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

_SPACE = r"\p{IsWhite_Space}"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_ZERO_FRACTION = r"\.0++\z"
_ISO_TIME = r"\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d++)?)?"
_WKT_POINT = rf"POINT{_SPACE}*+\({_SPACE}*+([-0-9.]++){_SPACE}++([-0-9.]++){_SPACE}*+\)"
# Matches a comma followed by a non-empty item, i.e. not just whitespace or empty quotes.
_LIST_ITEM = rf""",(?!{_SPACE}*+"*+'*+"*+{_SPACE}*+(?:,|\z))"""


def _full_match_pattern(pattern: str) -> str:
    """Build an anchored regex that captures ``pattern`` as group 1 and allows surrounding whitespace."""
    return rf"\A{_SPACE}*+({pattern}){_SPACE}*+\z"


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def _null_if_in(value: Column, *null_values: object) -> Column:
    """Like ``nullif``, but reference ``value`` only once so Spark never evaluates it twice."""
    return get(reduce(array_remove, null_values, array(value)), 0)


def _to_finite_double(decimal_text: Column) -> Column:
    # Null out empty strings first: failed casts are slow because Spark throws and catches an exception.
    return _null_if_in(
        _null_if_in(decimal_text, "").try_cast("double"), float("inf"), float("-inf")
    )


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    text = _to_column(text)
    # Trimming by a character set is slow, so skip it when the first and last characters are visible ASCII.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    return _to_finite_double(regexp_extract(text, _full_match_pattern(_DECIMAL), 1))


def parse_integer(text: Column | str) -> Column:
    """Parse an integer without losing precision, also accepting forms like ``3.0``."""
    text = _to_column(text)
    return (
        when(text.contains("."), regexp_replace(text, _ZERO_FRACTION, ""))
        .otherwise(text)
        .try_cast("bigint")
    )


def parse_money(text: Column | str) -> Column:
    """Parse an amount like ``$1,250.00``, ignoring everything except digits, decimal points and minus signs."""
    return _to_finite_double(regexp_replace(text, r"[^-0-9.]+", ""))


def parse_percent(text: Column | str) -> Column:
    """Parse a percentage like ``95%`` as a fraction."""
    return parse_number(replace(text, lit("%"))) / 100


def parse_flag(text: Column | str) -> Column:
    """Parse ``t``, ``true`` or ``1`` as 1.0 and ``f``, ``false`` or ``0`` as 0.0, case-insensitively."""
    text = _to_column(text)
    # Fast path: the first two branches avoid regex matching for nearly all rows.
    return (
        when(text == "t", 1.0)
        .when(text == "f", 0.0)
        .when(text.rlike(_full_match_pattern("(?i:t|true|1)")), 1.0)
        .when(text.rlike(_full_match_pattern("(?i:f|false|0)")), 0.0)
    )


def parse_key(text: Column | str) -> Column:
    """Normalize a string identifier, removing the ``.0`` suffix added by spreadsheets. Empty strings become null."""
    key = strip(text)
    return nullif(
        when(key.contains("."), regexp_replace(key, _ZERO_FRACTION, "")).otherwise(key),
        lit(""),
    )


def parse_time(text: Column | str) -> Column:
    """Parse an ISO date or datetime as a ``timestamp_ntz``."""
    # Fast path: nearly all values are date-only. A 10-byte string with eight digits and a hyphen after the year is
    # either a date or rejected by the cast, and this check costs a third as much as the regex.
    digits = replace(text, lit("-")).try_cast("int")
    is_date_only = (
        (octet_length(text) == 10) & (instr(text, "-") == 5) & (digits >= 10_000_000)
    )
    iso_text = when(is_date_only, _to_column(text)).otherwise(
        _null_if_in(regexp_extract(text, _full_match_pattern(_ISO_TIME), 1), "")
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_point(text: Column | str) -> tuple[Column, Column]:
    """Parse the first WKT ``POINT (lon lat)`` into (latitude, longitude). Both are null if either is invalid."""
    longitude = parse_number(regexp_extract(text, _WKT_POINT, 1))
    latitude = parse_number(regexp_extract(text, _WKT_POINT, 2))
    return when(longitude.isNotNull(), latitude), when(latitude.isNotNull(), longitude)


def count_list_items(text: Column | str) -> Column:
    """Count the non-empty items in a bracketed list like ``["Hob", "Towels"]``. Return 0 for null.

    The lists are often not valid JSON, so every comma is treated as a delimiter, even inside quotes.
    """
    items = concat_ws("", lit(","), btrim(strip(text), lit("{}[]")))
    return regexp_count(items, lit(_LIST_ITEM))


def is_weekend_night(timestamp: Column | str) -> Column:
    """Return whether the night starts on a Friday or a Saturday."""
    return weekday(timestamp).isin(4, 5)
