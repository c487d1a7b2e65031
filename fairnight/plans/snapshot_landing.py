"""Ingest a study's listings, calendar and reviews from an archive of dated snapshots.

The archive has one folder per snapshot, named ``yyyy-MM-dd``, containing the publisher's files.
"""

import logging
import re
from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, substr, substring, when

from fairnight.errors import MissingInputError
from fairnight.execution import (
    run_concurrently,
    create_small_dataframe,
    union_all,
    with_expensive_columns,
)
from fairnight.functions.parsing import parse_time, strip
from fairnight.operators.cleaning import in_window
from fairnight.plans.ingestion import replace_together
from fairnight.settings import StudyWindow
from fairnight.sources import files
from fairnight.sources.columns import require_columns
from fairnight.sources.csv_files import read_csv, reporting_damage
from fairnight.sources.schemas import RAW_TABLES, quoted
from fairnight.sources.snapshots import FILE_NAMES, resolve_snapshots
from fairnight.sources.workspace import Workspace

log = logging.getLogger(__name__)

SNAPSHOT_FILES = dict(
    zip(("listings", "listing_calendar", "listing_reviews"), FILE_NAMES)
)
# Supported source date formats, in order of preference.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")


class LandedTable(NamedTuple):
    """A stored table with its snapshot date, match status (``exact`` or ``fallback``) and source date format."""

    rows: DataFrame
    snapshot_date: str
    status: str
    date_format: str | None


def land_snapshots(
    archive: str, requested: Mapping[str, date], workspace: Workspace
) -> dict[str, LandedTable]:
    """Load each table from the snapshot nearest to its requested date that contains the file.

    Dates are parsed with the format that matches the most rows in the file and stored in ISO format; dates that do
    not match become null. No table changes if any file is empty, corrupt or missing from every snapshot.
    """
    spark, archive = workspace.spark, str(archive).rstrip("/")

    def read_snapshot(name: str, snapshot_date: str, status: str) -> LandedTable:
        df = read_csv(
            spark, f"{archive}/{snapshot_date}/{SNAPSHOT_FILES[name]}", RAW_TABLES[name]
        )
        if "date" not in RAW_TABLES[name]:
            return LandedTable(df, snapshot_date, status, None)
        require_columns(df, name, ["date"])
        date_format = _detect_date_format(df)
        # Convert once: the parser references its input several times, and each reference would repeat the conversion.
        normalized_df = with_expensive_columns(
            df, {"date": _to_iso_date(date_format)}
        ).select(*map(quoted, df.columns))
        valid_date = when(parse_time("date").isNotNull(), col("date"))
        return LandedTable(
            normalized_df.withColumn("date", valid_date),
            snapshot_date,
            status,
            date_format,
        )

    snapshots = _choose_snapshots(spark, archive, requested)
    tables = dict(
        zip(
            snapshots,
            run_concurrently(
                spark,
                (partial(read_snapshot, name, *snapshots[name]) for name in snapshots),
            ),
        )
    )
    stored = replace_together(
        {name: table.rows for name, table in tables.items()}, workspace
    )
    return {name: table._replace(rows=stored[name]) for name, table in tables.items()}


def count_rows_by_day(
    tables: Mapping[str, LandedTable], window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Count total and in-window rows per landed table and day. Rows without a date are grouped under ``none``."""

    def count_table_rows(name: str, table: LandedTable) -> DataFrame:
        date_counts = table.rows.groupBy(
            expr(f"{'date' if table.date_format else 'string(NULL)'} AS date")
        ).count()
        metadata_cols = (
            lit(getattr(table, field)).cast("string").alias(field)
            for field in LandedTable._fields[1:]
        )
        day = expr("coalesce(string(date(time)), 'none') AS day")
        return (
            date_counts.withColumn("time", parse_time("date"))
            .groupBy(lit(name).alias("table_name"), day, *metadata_cols)
            .agg(
                F.sum("count").alias("row_count"),
                F.sum(when(in_window("time", window), col("count")).otherwise(0)).alias(
                    "window_rows"
                ),
            )
        )

    return union_all(count_table_rows(name, table) for name, table in tables.items())


def _choose_snapshots(
    spark: SparkSession, archive: str, requested: Mapping[str, date]
) -> dict[str, tuple[str, str]]:
    days = [
        name
        for name in files.list_folder(spark, archive)
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    ]
    entries = [
        (archive, file_name, day)
        for day in days
        for file_name in files.list_folder(spark, f"{archive}/{day}")
    ]
    catalog_df = create_small_dataframe(
        spark, entries, "market string, file_name string, snapshot_date string"
    )
    requests = [
        (name, archive, SNAPSHOT_FILES[name], day) for name, day in requested.items()
    ]
    requests_df = create_small_dataframe(
        spark,
        requests,
        "name string, market string, file_name string, target_date date",
    )
    resolved = sorted(resolve_snapshots(requests_df, catalog_df).collect())
    for row in resolved:
        if row.status == "unavailable":
            raise MissingInputError(
                f"No snapshot in {archive} has the file {row.file_name}"
            )
        if row.status == "fallback":
            log.warning(
                "There is no %s of %s; taking that of %s",
                row.file_name,
                row.target_date,
                row.snapshot_date,
            )
    return {row.name: (row.snapshot_date, row.status) for row in resolved}


def _to_iso_date(date_format: str) -> Column:
    text = strip("date")
    pattern = r"\A" + re.sub("[yMd]", r"\\d", date_format)
    year, month, day = (
        substring(text, date_format.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
    )
    time_of_day = substr(text, lit(len(date_format) + 1))
    return when(
        text.rlike(pattern), concat(year, lit("-"), month, lit("-"), day, time_of_day)
    )


def _detect_date_format(rows: DataFrame) -> str:
    count_exprs = (
        F.sum(when(parse_time(_to_iso_date(fmt)).isNotNull(), col("count")))
        for fmt in DATE_FORMATS
    )
    with reporting_damage():
        match_counts = dict(
            zip(DATE_FORMATS, rows.groupBy("date").count().agg(*count_exprs).first())
        )
    return max(match_counts, key=lambda fmt: match_counts[fmt] or 0)
