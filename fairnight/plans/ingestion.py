"""Ingest downloaded files and feed pages into a workspace."""

import logging
from collections.abc import Collection, Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from fairnight.errors import MissingInputError
from fairnight.execution import checkpoint, run_concurrently
from fairnight.operators.cleaning import INCIDENT_DATE_ALIASES
from fairnight.settings import StudyWindow
from fairnight.sources import feeds
from fairnight.sources.columns import resolve_column_alias, with_iso_dates
from fairnight.sources.csv_files import read_csv, reporting_damage
from fairnight.sources.inputs import Inputs
from fairnight.sources.schemas import INCIDENTS, OPTIONAL_TABLES, RAW_TABLES
from fairnight.sources.workspace import Workspace

log = logging.getLogger(__name__)

COMPLAINTS_EXPORT = "complaints"
UNREADABLE_PAGES = "unreadable_pages"
# Accepted date column names for each raw table whose dates are used downstream.
DATE_COLUMNS_BY_TABLE = {
    "listing_calendar": ("date",),
    "listing_reviews": ("date",),
    "incidents": INCIDENT_DATE_ALIASES,
}


def land_csv_files(
    paths: Mapping[str, str],
    workspace: Workspace,
    date_formats: Mapping[str, str] | None = None,
    keep_short: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Load each raw CSV file, keyed by table name, into a typed table, overwriting any previous version.

    A missing, empty or corrupt file fails the job before any table changes. Downstream jobs read only ISO dates, so
    pass a pattern like ``MM/dd/yyyy`` in ``date_formats`` for each non-ISO table in ``DATE_COLUMNS_BY_TABLE``.

    A record with too few fields is treated as corrupt, since it often indicates a truncated download. Tables listed
    in ``keep_short`` pad such records with nulls instead, and get a column with the number of missing fields.
    """
    missing_tables = RAW_TABLES.keys() - OPTIONAL_TABLES - paths.keys()
    if missing_tables:
        raise MissingInputError(
            f"No file was given for {', '.join(sorted(missing_tables))}"
        )
    return land_tables(paths, workspace, date_formats, keep_short)


def land_tables(
    paths: Mapping[str, str],
    workspace: Workspace,
    date_formats: Mapping[str, str] | None = None,
    keep_short: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Load any subset of the raw tables as ``land_csv_files`` does, leaving the others unchanged."""
    unknown_tables = {*paths, *keep_short} - RAW_TABLES.keys()
    if unknown_tables:
        raise ValueError(
            f"There is no raw table called {', '.join(sorted(unknown_tables))}"
        )
    spark = workspace.spark

    def read_raw_table(name: str) -> DataFrame:
        df = read_csv(
            spark, paths[name], RAW_TABLES[name], keep_short=name in keep_short
        )
        date_format = (date_formats or {}).get(name)
        date_column = (
            resolve_column_alias(df, DATE_COLUMNS_BY_TABLE[name])
            if date_format
            else None
        )
        return with_iso_dates(df, date_column, date_format) if date_column else df

    raw_dfs = run_concurrently(spark, (partial(read_raw_table, name) for name in paths))
    return replace_together(dict(zip(paths, raw_dfs)), workspace)


def replace_together(
    tables: Mapping[str, DataFrame], workspace: Workspace
) -> dict[str, DataFrame]:
    """Overwrite several tables, committing only after all writes succeed, and return the stored tables."""
    with ExitStack() as commits, reporting_damage():
        paths = {
            name: commits.enter_context(workspace.table(name).replacement())
            for name in tables
        }
        run_concurrently(
            workspace.spark,
            (partial(df.write.parquet, paths[name]) for name, df in tables.items()),
        )
    return {
        name: workspace.spark.read.schema(df.schema).parquet(paths[name])
        for name, df in tables.items()
    }


def read_feed_pages(
    pages: DataFrame, workspace: Workspace, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Return the feed records within the study window. Unreadable pages are logged and stored for follow-up."""
    decoded_df = checkpoint(feeds.decode_pages(pages))
    error_table = workspace.table(UNREADABLE_PAGES)
    unreadable_count = error_table.replace(feeds.unreadable_pages(decoded_df)).count()
    if unreadable_count:
        log.warning(
            "%d feed pages could not be read; they are listed in %s",
            unreadable_count,
            error_table.path,
        )
    return feeds.extract_page_records(decoded_df, window)


def ingest_feeds(
    pages: DataFrame, workspace: Workspace, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Overwrite the complaints export with the merged records of both feeds, and return the written data.

    Empty feeds suggest a failed download, so they raise ``MissingInputError`` and leave the existing export intact.
    """
    records = read_feed_pages(pages, workspace, window)
    if records.isEmpty():
        raise MissingInputError(
            f"The complaint feeds have no record from {window.start} to {window.end}"
        )
    complaints_export = workspace.export(COMPLAINTS_EXPORT)
    complaints_export.write(feeds.merge_feeds(records))
    return complaints_export.read(INCIDENTS, missing_marks=False)


def resolve_study_inputs(
    workspace: Workspace, input_folder: str | None = None
) -> Inputs:
    """Resolve a study's raw tables in order of precedence: ingested complaints, landed tables, the input folder."""
    inputs = Inputs(workspace.spark, input_folder)
    for name in RAW_TABLES:
        landed_table = workspace.table(name)
        if landed_table.exists():
            inputs.add(name, landed_table.read(), landed_table.latest().path)
    complaints_export = workspace.export(COMPLAINTS_EXPORT)
    if complaints_export.exists():
        inputs.add(
            "incidents",
            complaints_export.read(INCIDENTS),
            complaints_export.latest().path,
        )
    return inputs
