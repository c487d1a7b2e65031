"""Command-line interface: ``python -m fairnight COMMAND --output FOLDER ...``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta

from fairnight.errors import InputError
from fairnight.execution import session_builder
from fairnight.operators import audit, comparables, hotspots, stays, trends
from fairnight.operators.cleaning import listing_positions
from fairnight.operators.search import Search
from fairnight.plans import (
    dashboard,
    figures,
    ingestion,
    maintenance,
    preparation,
    pricing,
)
from fairnight.plans.live_model_table import IncrementalModelTable, diff_model_tables
from fairnight.plans.snapshot_landing import SNAPSHOT_FILES, land_snapshots
from fairnight.plans.study import STAGES, StudyRun
from fairnight.settings import (
    BoundingBox,
    CandidateRule,
    Density,
    Study,
    StudyWindow,
    Training,
)
from fairnight.sources import schemas
from fairnight.sources.inputs import Inputs
from fairnight.sources.schemas import OPTIONAL_TABLES, RAW_TABLES
from fairnight.sources.workspace import MODEL_TABLE, SCORED_TABLE
from fairnight.streaming.activity import calendar_stream, review_stream
from fairnight.streaming.incidents import ComplaintStream, IncidentFeatureStream
from fairnight.streaming.runner import read_parquet_stream

# Maps each streaming source table to its schema and a factory for the job that ingests it.
_STREAMS = {
    "incident_pages": (
        schemas.INCIDENT_PAGES,
        lambda run: ComplaintStream(run.workspace, run.study.window),
    ),
    "listing_calendar": (
        schemas.CALENDAR,
        lambda run: calendar_stream(run.workspace, run.study.window),
    ),
    "listing_reviews": (
        schemas.REVIEWS,
        lambda run: review_stream(run.workspace, run.study.window),
    ),
    "incidents": (
        schemas.INCIDENTS,
        lambda run: IncidentFeatureStream(
            run.workspace, listing_positions(run.inputs()["listings"]), run.study
        ),
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        study = _study(options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fairnight").setLevel(logging.INFO)
    run = StudyRun(
        session_builder().getOrCreate(), options.input, options.output, study
    )
    try:
        options.action(run, options)
    except InputError as error:
        print(f"fairnight: {error}", file=sys.stderr)
        return 1
    return 0


def _study(options: argparse.Namespace) -> Study:
    return Study(
        StudyWindow(options.start, options.end),
        BoundingBox(*options.city),
        Training(full_forest=options.full_forest),
        CandidateRule(options.residual_quantile, options.candidate_rating),
        Density(options.cluster_radius_km, options.cluster_points),
    )


def _run_pipeline(run: StudyRun, options: argparse.Namespace) -> None:
    run.resume(
        [
            stage
            for stage in STAGES
            if not (options.no_feeds and stage == "ingest_feeds")
        ]
    )


def _run_stage(run: StudyRun, options: argparse.Namespace) -> None:
    run.run_stage(options.name)


def _run_land(run: StudyRun, options: argparse.Namespace) -> None:
    paths = {
        name: getattr(options, name) for name in RAW_TABLES if getattr(options, name)
    }
    formats = (
        options.calendar_date_format,
        options.review_date_format,
        options.incident_date_format,
    )
    ingestion.land_csv_files(
        paths,
        run.workspace,
        dict(zip(ingestion.DATE_COLUMNS_BY_TABLE, formats)),
        options.keep_short,
    )


def _run_land_snapshots(run: StudyRun, options: argparse.Namespace) -> None:
    window = run.study.window
    cli_dates = options.listings_date, options.calendar_date, options.reviews_date
    default_dates = window.start, window.start, window.end + timedelta(days=1)
    requested_dates = {
        name: day or default
        for name, day, default in zip(SNAPSHOT_FILES, cli_dates, default_dates)
    }
    for name, snapshot in land_snapshots(
        options.archive, requested_dates, run.workspace
    ).items():
        print(name, snapshot.snapshot_date, snapshot.status, snapshot.date_format or "")


def _run_update(run: StudyRun, options: argparse.Namespace) -> None:
    table = run.workspace.table(MODEL_TABLE)
    previous_df = table.read() if table.exists() else None
    updated_df = IncrementalModelTable(run.workspace, run.study).apply(
        Inputs(run.workspace.spark, options.input), options.delivery
    )
    if previous_df is not None:
        run.workspace.table("model_table_movements").replace(
            diff_model_tables(previous_df, updated_df)
        )


def _run_importance(run: StudyRun, options: argparse.Namespace) -> None:
    pricing.store_importance(run.workspace, run.study).orderBy(
        "importance", ascending=False
    ).show(truncate=False)


def _run_explain(run: StudyRun, options: argparse.Namespace) -> None:
    pricing.store_explanations(run.workspace, run.study)


def _run_stays(run: StudyRun, options: argparse.Namespace) -> None:
    scored_df = run.workspace.table(SCORED_TABLE).read()
    calendar_df = run.inputs()["listing_calendar"]
    run.workspace.table("stays").replace(
        stays.cheapest_stays(scored_df, calendar_df, options.nights, run.study.window)
    )


def _run_hotspots(run: StudyRun, options: argparse.Namespace) -> None:
    hotspots_df = hotspots.deal_hotspots(
        run.workspace.table(SCORED_TABLE).read(),
        options.cluster_radius_km,
        options.score,
    )
    run.workspace.table("hotspots").replace(hotspots_df)


def _run_comparables(run: StudyRun, options: argparse.Namespace) -> None:
    comparables_df = comparables.nearest_comparables(
        run.workspace.table(MODEL_TABLE).read(), options.count
    )
    run.workspace.table("comparables").replace(comparables_df)


def _run_trends(run: StudyRun, options: argparse.Namespace) -> None:
    inputs = run.inputs()
    raw_dfs = inputs["listings"], inputs["listing_calendar"], inputs["listing_reviews"]
    run.workspace.table("monthly_trends").replace(
        trends.monthly_trends(*raw_dfs, run.study.window)
    )


def _run_validate(run: StudyRun, options: argparse.Namespace) -> None:
    outcomes_df = audit.cleaning_outcomes(run.inputs(), run.study)
    outcomes_df.orderBy("table_name", "outcome").show(100, truncate=False)


def _run_figures(run: StudyRun, options: argparse.Namespace) -> None:
    figures.export_figure_tables(run.workspace).show(truncate=False)


def _run_search(run: StudyRun, options: argparse.Namespace) -> None:
    search = Search(
        **{field.name: getattr(options, field.name) for field in fields(Search)}
    )
    dashboard.write_dashboard(run.workspace, search).show(truncate=False)


def _run_refresh(run: StudyRun, options: argparse.Namespace) -> None:
    maintenance.refresh_from_feeds(
        run.inputs(), run.workspace, run.study, options.delivery
    )


def _run_stream(run: StudyRun, options: argparse.Namespace) -> None:
    schema, job_factory = _STREAMS[options.table]
    stream_df = read_parquet_stream(
        run.workspace.spark, options.arrivals, schema, options.files_per_batch
    )
    job_factory(run).start(stream_df, options.interval).awaitTermination()


def _run_export(run: StudyRun, options: argparse.Namespace) -> None:
    print(
        run.workspace.export(options.table).write(
            run.workspace.table(options.table).read(), gzip=options.gzip
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--output", required=True, help="the workspace folder")
    common_parser.add_argument(
        "--input", help="a folder with one NAME.parquet per raw table"
    )
    common_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        default=StudyWindow.start,
        help="first day of the study",
    )
    common_parser.add_argument(
        "--end",
        type=date.fromisoformat,
        default=StudyWindow.end,
        help="last day of the study",
    )
    common_parser.add_argument(
        "--city",
        type=float,
        nargs=4,
        default=(),
        metavar=("SOUTH", "NORTH", "WEST", "EAST"),
    )
    common_parser.add_argument(
        "--full-forest",
        action="store_true",
        help="train 300 trees of any depth on all features",
    )
    common_parser.add_argument(
        "--residual-quantile", type=float, default=CandidateRule.residual_quantile
    )
    common_parser.add_argument(
        "--candidate-rating", type=float, default=CandidateRule.min_rating
    )
    common_parser.add_argument(
        "--cluster-radius-km", type=float, default=Density.radius_km
    )
    common_parser.add_argument("--cluster-points", type=int, default=Density.min_points)

    parser = argparse.ArgumentParser(
        prog="fairnight", description="Find underpriced short-term rentals."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[..., None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=help_text, description=help_text
        )
        subparser.set_defaults(action=action)
        return subparser

    land_parser = add_command("land", _run_land, "store raw CSV files as typed tables")
    for name in RAW_TABLES:
        land_parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=name not in OPTIONAL_TABLES,
            metavar="PATH",
        )
    for dataset in ("calendar", "review", "incident"):
        land_parser.add_argument(
            f"--{dataset}-date-format",
            metavar="PATTERN",
            help="like MM/dd/yyyy, if the dates are not ISO",
        )
    keep_short_help = "tables whose records with too few fields are kept, with nulls"
    land_parser.add_argument(
        "--keep-short",
        nargs="+",
        default=(),
        choices=RAW_TABLES,
        metavar="TABLE",
        help=keep_short_help,
    )
    snapshots_parser = add_command(
        "land-snapshots",
        _run_land_snapshots,
        "store the nearest snapshots of an archive as typed tables",
    )
    snapshots_parser.add_argument(
        "--archive",
        required=True,
        metavar="FOLDER",
        help="with one folder yyyy-MM-dd per snapshot",
    )
    for dataset, default in (
        ("listings", "--start"),
        ("calendar", "--start"),
        ("reviews", "the day after --end"),
    ):
        snapshots_parser.add_argument(
            f"--{dataset}-date", type=date.fromisoformat, help=f"by default {default}"
        )
    add_command(
        "validate", _run_validate, "show which raw rows cleaning drops, and why"
    )
    run_parser = add_command(
        "run", _run_pipeline, "run the stages that are not finished yet"
    )
    run_parser.add_argument(
        "--no-feeds",
        action="store_true",
        help="skip the feeds and use the complaints on hand, if any",
    )
    add_command("stage", _run_stage, "run one stage").add_argument(
        "name", choices=STAGES
    )
    add_command(
        "figures", _run_figures, "store the data behind the exploratory figures"
    )
    add_command(
        "importance", _run_importance, "store which predictors the price models rely on"
    )
    add_command(
        "explain",
        _run_explain,
        "store what raises and lowers each listing's ridge estimate",
    )
    stays_parser = add_command(
        "stays", _run_stays, "store each listing's cheapest bookable stays"
    )
    stays_parser.add_argument(
        "--nights", type=int, nargs="+", default=stays.STAY_LENGTHS
    )
    hotspots_parser = add_command(
        "hotspots", _run_hotspots, "store the zones where deals are unusually common"
    )
    hotspots_parser.add_argument(
        "--score",
        type=float,
        default=hotspots.HOTSPOT_Z_THRESHOLD,
        help="the least z-score of a hot listing",
    )
    add_command(
        "trends",
        _run_trends,
        "store each neighbourhood's prices, availability and reviews by month",
    )
    comparables_parser = add_command(
        "comparables",
        _run_comparables,
        "price each listing against its nearest ones of the same room type",
    )
    comparables_parser.add_argument("--count", type=int, default=10)

    search_parser = add_command(
        "search", _run_search, "store the dashboard views of a search"
    )
    search_parser.add_argument("--boroughs", nargs="*")
    search_parser.add_argument("--room-types", nargs="*")
    search_parser.add_argument("--max-price", type=int)
    search_parser.add_argument("--min-rating", type=float, default=Search.min_rating)
    search_parser.add_argument(
        "--min-discount", type=float, default=Search.min_discount, help="in percent"
    )
    search_parser.add_argument("--min-reviews", type=int, default=Search.min_reviews)
    search_parser.add_argument("--only-candidates", action="store_true")
    search_parser.add_argument("--clusters", type=int, nargs="*")
    search_parser.add_argument("--top-n", type=int, default=Search.top_n)

    refresh_parser = add_command(
        "refresh",
        _run_refresh,
        "merge feed pages into the stored complaints and incident counts",
    )
    refresh_parser.add_argument(
        "--delivery", help="a name by which a repeat of this delivery is recognised"
    )
    update_parser = add_command(
        "update",
        _run_update,
        "absorb the raw rows in --input into the stored model table",
    )
    update_parser.add_argument(
        "--delivery",
        required=True,
        help="a name by which a repeat of this delivery is recognised",
    )
    stream_parser = add_command(
        "stream", _run_stream, "keep a live table current from arriving Parquet files"
    )
    stream_parser.add_argument(
        "table", choices=_STREAMS, help="the raw table that the files belong to"
    )
    stream_parser.add_argument("--arrivals", required=True, metavar="FOLDER")
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--interval",
        help='like "1 minute"; without it the job stops once it has caught up',
    )
    export_parser = add_command("export", _run_export, "write a result table as CSV")
    export_parser.add_argument(
        "table",
        choices=[
            MODEL_TABLE,
            SCORED_TABLE,
            pricing.CANDIDATES,
            *preparation.KEPT_PARTS,
        ],
    )
    export_parser.add_argument("--gzip", action="store_true")
    return parser


if __name__ == "__main__":
    sys.exit(main())
