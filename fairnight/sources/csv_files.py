"""Read and write standard CSV: UTF-8, with a header row and quotes escaped by doubling.

Large uncompressed files are read in parallel, even with multiline values (see ``csv_records``). Gzip is not
splittable, so each gzipped file is read by a single task. Convert such files to Parquet once, at ingestion.
"""

import itertools
import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    isnull,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    when,
)

from fairnight.errors import DamagedInputError, MissingInputError
from fairnight.execution import with_expensive_columns
from fairnight.functions.parsing import parse_integer, parse_number
from fairnight.sources import csv_records, files
from fairnight.sources.columns import normalize_nulls
from fairnight.sources.commits import CommitLog
from fairnight.sources.csv_records import BYTE_ORDER_MARK, MALFORMED_ROW_MESSAGE
from fairnight.sources.schemas import Schema, quoted

# Column holding the number of missing fields per record when ``keep_short`` is set.
ABSENT_FIELDS = "absent_fields"
# By default, Spark escapes with a backslash and trims values on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_COLUMN = "_malformed_record"
_PARSER_ERROR_PATTERN = r"(?s)while reading file (\S+?)\.\s.*TextParsingException"
_TRUNCATED_FILE_PATTERN = (
    r"(?s)while reading file (\S+?)\.\s.*(?:EOFException|ZipException)"
)
_PARSERS = {"bigint": parse_integer, "double": parse_number}
# Parsing more columns in one step would generate a method that is too long for the JVM to compile.
_COLUMNS_PER_STEP = 4


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    *,
    missing_marks: bool = True,
    keep_short: bool = False,
) -> DataFrame:
    """Read a plain or gzipped CSV file, or a directory of them.

    Columns are matched to ``schema`` by name; any others remain strings. Empty fields become null, as do other
    missing-value markers unless ``missing_marks`` is false. With ``keep_short``, records with too few fields are
    padded with trailing nulls, and an extra ``ABSENT_FIELDS`` column counts each record's missing fields.

    Corrupt input raises an error naming the file. Truncated gzip files and unclosed quotes fail immediately; rows
    that do not match the header fail when the DataFrame is evaluated. See ``reporting_damage``.
    """
    with reporting_damage():
        raw_df = _read_text_columns(spark, str(path), keep_short)
    typed_columns = {}
    for name, dtype in schema.items():
        if name in raw_df.columns and dtype != "string":
            column = col(quoted(name))
            typed_columns[name] = (
                _PARSERS[dtype](column) if dtype in _PARSERS else column.try_cast(dtype)
            )
    if missing_marks:
        raw_df = normalize_nulls(
            raw_df, [name for name in raw_df.columns if name not in typed_columns]
        )
    typed_df = raw_df
    for batch in itertools.batched(typed_columns.items(), _COLUMNS_PER_STEP):
        typed_df = with_expensive_columns(typed_df, dict(batch))
    return typed_df.selectExpr(*map(quoted, raw_df.columns))


def write_csv(df: DataFrame, folder: str, *, gzip: bool = False) -> None:
    """Write CSV files to a new directory. The header is written even if the DataFrame is empty."""
    df.write.options(**_CSV_OPTIONS, compression="gzip" if gzip else "none").csv(folder)


@contextmanager
def reporting_damage() -> Iterator[None]:
    """Re-raise Spark job failures caused by corrupt CSV input as ``DamagedInputError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        message = str(error)
        if match := re.search(MALFORMED_ROW_MESSAGE % "(.*?)", message) or re.search(
            _PARSER_ERROR_PATTERN, message
        ):
            raise DamagedInputError(MALFORMED_ROW_MESSAGE % match[1]) from error
        if match := re.search(_TRUNCATED_FILE_PATTERN, message):
            raise DamagedInputError(
                f"The compressed file {match[1]} is cut off or corrupt"
            ) from error
        raise


def _read_text_columns(spark: SparkSession, path: str, keep_short: bool) -> DataFrame:
    if not files.exists(spark, path):
        raise MissingInputError(f"The CSV input at {path} is missing")
    header = spark.read.text(path, lineSep="\n").first()
    if header is None or not header.value.strip():
        raise MissingInputError(f"The CSV input at {path} is empty")
    # With line ending auto-detection, the parser would also rewrite CRLF inside quoted values. Always split
    # on LF instead, and strip the trailing CR from the last column.
    multi_line, use_record_reader = (
        (True, True) if keep_short else _detect_multiline_values(spark, path)
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, lineSep="\n", enforceSchema=False
    )
    schema = reader.csv(path).schema
    names = [
        name.removeprefix(BYTE_ORDER_MARK).removesuffix("\r") for name in schema.names
    ]
    if use_record_reader:
        fields_df = csv_records.read_fields(spark, path, names, allow_short=keep_short)
        columns = [
            f"nullif(get(fields, {index}), '') AS {quoted(name)}"
            for index, name in enumerate(names)
        ]
        return fields_df.selectExpr(
            *columns, *[f"{len(names)} - size(fields) AS {ABSENT_FIELDS}"] * keep_short
        )

    schema = schema.add(_CORRUPT_RECORD_COLUMN, "string")
    raw_df = reader.csv(
        path,
        schema,
        unescapedQuoteHandling="RAISE_ERROR",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    error_expr = raise_error(
        format_string(MALFORMED_ROW_MESSAGE, "_metadata.file_path")
    )
    is_blank = (raw_df[0] == "\r") & ~col(_CORRUPT_RECORD_COLUMN).contains(",")
    raw_df = raw_df.filter(
        when(isnull(_CORRUPT_RECORD_COLUMN), True)
        .when(is_blank, False)
        .otherwise(error_expr)
    ).drop(_CORRUPT_RECORD_COLUMN)
    if header.value.endswith("\r"):
        last_column = raw_df.columns[-1]
        raw_df = raw_df.withColumn(
            last_column,
            nullif(regexp_replace(quoted(last_column), r"\r\z", ""), lit("")),
        )
    return raw_df.toDF(*names)


def _detect_multiline_values(spark: SparkSession, path: str) -> tuple[bool, bool]:
    """Return whether any value is multiline and, if so, whether a non-gzip file exceeds ``maxPartitionBytes``."""
    lines_df = csv_records.read_lines(spark, path)
    if lines_df.filter("opens").isEmpty():
        return False, False
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        True,
        not csv_records.compute_chunk_quote_states(lines_df)
        .filter(f"file_size > {max_partition_bytes} AND file NOT LIKE '%.gz'")
        .isEmpty(),
    )


class CsvExport(CommitLog):
    """A table published as CSV files. Each export supersedes the previous one."""

    def write(self, df: DataFrame, *, gzip: bool = False) -> str:
        """Export ``df`` and return the output directory."""
        with self.commit("csv") as folder:
            write_csv(df, folder, gzip=gzip)
        return folder

    def read(self, schema: Schema, *, missing_marks: bool = True) -> DataFrame:
        """Read the latest export."""
        return read_csv(
            self.spark, self.latest().path, schema, missing_marks=missing_marks
        )
