"""Read multiline CSV in parallel by detecting record boundaries.

Whether a line break ends a record depends on the quote state, which depends on all preceding quotes. Each line affects
that state in one of three ways: most lines with quotes *reset* it to a value independent of the incoming state, a few
*toggle* it, and the rest leave it unchanged. The same holds for any range of lines. The file is therefore read as
splittable text, each *chunk* of lines is reduced to its state transition, and these few transitions determine every
chunk's initial state. Continuation lines are then reassigned to the chunk where their record starts, so that each
chunk can assemble its records independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)

from fairnight.errors import DamagedInputError
from fairnight.execution import checkpoint, with_expensive_columns
from fairnight.operators.joins import lookup_join

CHUNK_LINES = 50_000
MALFORMED_ROW_MESSAGE = (
    "The CSV file %s has a row that does not fit the header, or a stray quote"
)
BYTE_ORDER_MARK = "\ufeff"

_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
# Matches a line that ends inside a quoted field, assuming it starts outside one.
_UNCLOSED_QUOTE_PATTERN = (
    rf"""\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z"""
)
# Matches the next comma and the field after it. A quote is special only at the start of a field.
_FIELD_PATTERN = rf"""\G,({_QUOTED_PREFIX_PATTERN}"|(?!")[^,]*+)"""
_CHUNK_KEYS = ["file", "chunk"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's ``value`` with its ``file``, its ``chunk`` and a ``line`` ID that orders it within the chunk.

    Two flags indicate whether the line ends inside a quoted field: ``opens`` assumes that it starts outside one, and
    ``stays_open`` assumes that it starts inside one.
    """
    value, line = col("value"), col("line")
    lines_df = spark.read.text(path, lineSep="\n").select(
        "*", "_metadata", monotonically_increasing_id().alias("line")
    )
    return lines_df.select(
        "value",
        "line",
        "_metadata.file_size",
        col("_metadata.file_path").alias("file"),
        struct(
            "_metadata.file_block_start",
            (line - line % CHUNK_LINES).alias("first_line"),
        ).alias("chunk"),
        (value.contains('"') & value.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("opens"),
        (
            ~value.contains('"')
            | concat(lit('"'), value).rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("stays_open"),
    )


def compute_chunk_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute each chunk's quote state (``begins_inside``, ``ends_inside``) and its first line that closes a quote.

    The result also includes ``file_size`` and ``is_first``. Raises ``DamagedInputError`` if a file ends inside quotes,
    since all its remaining rows would be parsed as a single value.
    """
    # Lines that toggle the state are rare, so the collected list stays small. It is also bounded by the chunk size.
    chunks_df = lines_df.groupBy(*_CHUNK_KEYS, "file_size").agg(
        expr("max(if(opens = stays_open, 2 * line + int(opens), NULL)) AS settling"),
        expr("collect_list(if(opens AND NOT stays_open, line, NULL)) AS flips"),
        expr("min(if(stays_open, NULL, line)) AS first_close"),
    )
    toggle_count = "size(filter(flips, line -> settling IS NULL OR 2 * line > settling)) + coalesce(settling % 2, 0)"
    chunks_df = chunks_df.selectExpr(
        "* EXCEPT (flips)",
        "settling IS NOT NULL AS settles",
        f"{toggle_count} AS turns",
    )
    boundary_exprs = (
        f"{func}(file) OVER (PARTITION BY file ORDER BY chunk) IS NULL"
        for func in ("lag", "lead")
    )
    boundary_flags = dict(zip(("is_first", "is_last"), map(expr, boundary_exprs)))
    states_df = checkpoint(
        _with_quote_states(chunks_df, "file", "chunk").withColumns(boundary_flags)
    )
    if unclosed_chunk := states_df.filter("is_last AND ends_inside").first():
        raise DamagedInputError(
            f"The CSV file {unclosed_chunk.file} has a quote that is never closed"
        )
    return states_df


def read_fields(
    spark: SparkSession, path: str, names: Sequence[str], *, allow_short: bool
) -> DataFrame:
    """Read the unquoted ``fields`` of each data record. Every file's header must match ``names``.

    Blank lines between records are skipped. A record with a stray quote or too many fields raises an error when the
    DataFrame is evaluated, as does one with too few fields unless ``allow_short`` is set.
    """
    records_df = _assemble_records(checkpoint(read_lines(spark, path)))
    records_df = records_df.withColumn("record", regexp_replace("record", r"\r\z", ""))
    raw_fields = regexp_extract_all(concat(lit(","), "record"), lit(_FIELD_PATTERN))
    parsed_df = with_expensive_columns(
        records_df.filter("record <> ''"), {"raw": raw_fields}
    )
    unquote_expr = """if(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    parsed_df = with_expensive_columns(
        parsed_df, {"fields": expr(f"transform(raw, field -> {unquote_expr})")}
    )
    parsed_df = parsed_df.withColumn("names", lit(list(names)))

    min_fields = 1 if allow_short else len(names)
    is_well_formed = expr(
        f"array_join(raw, ',') = record AND size(raw) BETWEEN {min_fields} AND {len(names)}"
    )
    # Spark appends the column index to empty or duplicate header names.
    name_matches = "lower(names[place]) IN (lower(field), concat(if(field = '', '_c', lower(field)), place))"
    has_name_mismatch = expr(
        f"array_contains(transform(fields, (field, place) -> {name_matches}), false)"
    )
    is_valid = when(
        is_well_formed,
        ~col("is_header") | (size("fields") == len(names)) & ~has_name_mismatch,
    )
    error_expr = raise_error(format_string(MALFORMED_ROW_MESSAGE, "file"))
    return parsed_df.filter(
        when(is_valid, ~col("is_header")).otherwise(error_expr)
    ).select("fields")


def _with_quote_states(rows: DataFrame, partition_by: str, order: str) -> DataFrame:
    """Add the running quote state. Each row toggles it ``turns`` times, after a reset to unquoted if ``settles``."""
    window_spec = f"PARTITION BY {partition_by} ORDER BY {order}"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    toggles_since_reset = (
        f"turned - coalesce(max(if(settles, turned - turns, NULL)) {running_window}, 0)"
    )
    return (
        rows.selectExpr("*", f"sum(turns) {running_window} AS turned")
        .selectExpr("*", f"({toggles_since_reset}) % 2 = 1 AS ends_inside")
        .selectExpr(
            "*", f"lag(ends_inside, 1, false) OVER ({window_spec}) AS begins_inside"
        )
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble checkpointed lines into records, returning ``file``, the ``record`` text and ``is_header``."""
    states_df = compute_chunk_quote_states(lines_df)
    # Skip chunks that lie entirely inside one value: their lines and any continuation belong to an earlier chunk.
    preceding_window = "OVER (PARTITION BY file ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    chunk_mapping_df = states_df.selectExpr(
        "*", "struct(chunk, is_first) AS own"
    ).selectExpr(
        *_CHUNK_KEYS,
        "own",
        f"max(if(begins_inside AND first_close IS NULL, NULL, own)) {preceding_window} AS earlier",
        "if(begins_inside, first_close, -1) AS last_to_move",
    )
    assigned_df = lookup_join(lines_df, chunk_mapping_df, _CHUNK_KEYS).selectExpr(
        "file",
        "line",
        "value",
        "if(line > last_to_move, own, earlier) home",
        "opens = stays_open settles",
        "opens",
    )
    line_states_df = _with_quote_states(
        assigned_df.withColumn("turns", col("opens").cast("int")), "file, home", "line"
    )
    record_number = "count_if(NOT begins_inside) OVER (PARTITION BY file, home ORDER BY line ROWS UNBOUNDED PRECEDING)"
    record_text = expr(
        "array_join(sort_array(collect_list(struct(line, value))).value, '\\n') AS record"
    )
    records_df = (
        line_states_df.withColumn("number", expr(record_number))
        .groupBy("file", "home", "number")
        .agg(record_text)
    )
    return records_df.selectExpr(
        "file", "record", "home.is_first AND number = 1 AS is_header"
    )
