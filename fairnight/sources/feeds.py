"""Parse and deduplicate police complaints from the raw JSON pages of the historic and current feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    when,
    zip_with,
)

from fairnight.functions.parsing import parse_time
from fairnight.settings import StudyWindow
from fairnight.sources.schemas import INCIDENTS

CURRENT_FEED = "current"
PRECEDENCE_TYPE = "struct<is_current: boolean, page_id: bigint, position: int>"
# SQL expression for the record key when the complaint number is present.
COMPLAINT_NUMBER_KEY_EXPR = "concat('number ', cmplnt_num)"

_RECORD_SCHEMA = f"struct<{', '.join(f'{name}: string' for name in INCIDENTS)}>"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page, returning ``page_id``, ``feed`` and either its ``records`` or an error in ``problem``.

    Spark's JSON parser accepts a single object as an array and ignores anything after the first value. To detect
    this, the body is parsed between two sentinel values. Each sentinel holds a hash of the body, which the body itself
    cannot contain, so the three values parse as expected only if the body is exactly one complete JSON value.
    """
    sentinel = expr("""concat('[{"cmplnt_num":"', md5(body), '"}]')""")
    envelope = concat(
        lit('{"values":['), concat_ws(",", sentinel, "body", sentinel), lit("]}")
    )

    def parse_elements(element_type: str, expected_sentinel: Column) -> Column:
        def is_well_formed(page: Column) -> Column:
            first, last = (get(get(page["values"], index), 0) for index in (0, 2))
            return (
                page["malformed"].isNull()
                & (size(page["values"]) == 3)
                & (first == last)
                & (first == expected_sentinel)
            )

        schema = f"values array<array<{element_type}>>, malformed string"
        parsed = from_json(
            envelope,
            schema,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"},
        )
        # Validate the page as an array element so that Spark does not re-parse it for each field access.
        return get(F.filter(array(parsed), is_well_formed), 0)["values"][1]

    def parse_if_object(element: Column, masked_element: Column) -> Column:
        return when(
            masked_element.startswith("{"),
            from_json(element, _RECORD_SCHEMA, _STRICT_JSON_OPTIONS),
        )

    # The slower fallback recovers records from arrays that also contain non-objects. It returns both objects and
    # strings as text, so they are distinguished using a copy of the body with all string contents removed.
    as_records, as_strings = (
        parse_elements(dtype, from_json(sentinel, f"array<{dtype}>")[0])
        for dtype in (_RECORD_SCHEMA, "string")
    )
    masked_elements = from_json(
        regexp_replace("body", _JSON_STRING_PATTERN, '""'), "array<string>"
    )
    fallback_records = zip_with(as_strings, masked_elements, parse_if_object)
    is_array = col("body").rlike(r"\A\s*+\[") & expr(
        r"endswith(rtrim(' \t\r\n', body), ']')"
    )
    decoded_df = pages_df.select(
        "page_id",
        "feed",
        when(is_array, coalesce(as_records, fallback_records)).alias("records"),
        expr("if(body IS NULL, 'no body', 'not one complete JSON array') AS problem"),
    )
    return decoded_df.withColumn("problem", expr("if(records IS NULL, problem, NULL)"))


def unreadable_pages(decoded_df: DataFrame) -> DataFrame:
    """Return the pages that failed to parse as a JSON array, with the reason."""
    return decoded_df.filter("problem IS NOT NULL").select("page_id", "feed", "problem")


def extract_page_records(
    decoded_df: DataFrame, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Explode pages into one row per record in the study window, with its ``position`` in the page and string fields.

    Feeds are queried by whole days, so the window extends to the last second of its end date.
    """
    last_second = (
        f"TIMESTAMP_NTZ '{window.end + timedelta(days=1)}' - INTERVAL 1 SECOND"
    )
    event_time = parse_time("cmplnt_fr_dt")
    records_df = decoded_df.selectExpr(
        "page_id", "feed", "posexplode(records) AS (position, record)"
    )
    return records_df.select("page_id", "position", "feed", "record.*").filter(
        event_time.between(expr(f"TIMESTAMP_NTZ '{window.start}'"), expr(last_second))
    )


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest record per complaint, with its ``record_key`` and ``precedence``. Empty strings become null.

    The current feed takes precedence over the historic feed, with ties broken by page and position, never arrival time.
    Records without a complaint number are keyed by page and position, which retains them all and avoids a hot key.
    """
    fields = ", ".join(f"nullif({name}, '') AS {name}" for name in INCIDENTS)
    keyed_df = records_df.selectExpr(
        f"if(cmplnt_num <> '', {COMPLAINT_NUMBER_KEY_EXPR}, concat('page ', page_id, ':', position)) AS record_key",
        f"struct(struct(feed = '{CURRENT_FEED}' AS is_current, page_id, position) AS precedence, {fields}) AS record",
    )
    return (
        keyed_df.groupBy("record_key")
        .agg(expr("max(record) AS record"))
        .select("record_key", "record.*")
    )


def merge_feeds(records_df: DataFrame) -> DataFrame:
    """Merge the records of both feeds into one deduplicated complaint table with the ``INCIDENTS`` schema."""
    return get_latest_records(records_df).select(*INCIDENTS)
