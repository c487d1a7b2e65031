"""Export the data for the 19 exploratory figures as tables that any plotting tool can read."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from fairnight.execution import checkpoint, run_concurrently, create_small_dataframe
from fairnight.operators import distributions, neighbourhoods, profiling
from fairnight.operators.model_table import BOROUGH
from fairnight.operators.surroundings import CRIME_INTENSITY, SUBWAY_DISTANCE
from fairnight.sources.columns import get_existing_columns
from fairnight.sources.workspace import MODEL_TABLE, Workspace

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


class Figure(NamedTuple):
    """A figure definition. ``part`` selects its rows from a possibly shared ``analysis`` of the model table."""

    name: str
    needs: Sequence[str]
    analysis: Transform
    part: Transform = lambda df: df


def _histograms(table: DataFrame) -> DataFrame:
    specs = [spec for spec in distributions.HISTOGRAMS if spec.column in table.columns]
    return checkpoint(distributions.histograms(table, specs))


def _price_boxes(table: DataFrame) -> DataFrame:
    return checkpoint(
        distributions.price_boxes(
            table, get_existing_columns(table, distributions.PRICE_BOX_DIMENSIONS)
        )
    )


def _price_points(table: DataFrame) -> DataFrame:
    return distributions.price_points(
        table, get_existing_columns(table, distributions.PRICE_FACTORS)
    )


def _correlations(table: DataFrame) -> DataFrame:
    return distributions.correlation_matrix(
        table, get_existing_columns(table, distributions.CORRELATED_FEATURES)
    )


def _neighbourhood_summary(table: DataFrame) -> DataFrame:
    return checkpoint(neighbourhoods.neighbourhood_summary(table))


def _histogram_figure(column: str) -> Figure:
    return Figure(
        f"{column}_histogram",
        [column],
        _histograms,
        lambda df: df.filter(df.feature == column),
    )


def _box_plot_figure(name: str, column: str) -> Figure:
    return Figure(
        name,
        ["effective_price", column],
        _price_boxes,
        lambda df: df.filter(df.dimension == column),
    )


def _scatter_figure(name: str, column: str) -> Figure:
    return Figure(
        name,
        ["effective_price", column],
        _price_points,
        lambda df: df.filter(df.feature == column),
    )


def _neighbourhood_figure(
    name: str, selector: Transform, *extra_columns: str
) -> Figure:
    return Figure(
        name,
        ["neighbourhood_cleansed", "effective_price", *extra_columns],
        _neighbourhood_summary,
        selector,
    )


def _get_neighbourhood_ranking(ranking: str, areas: DataFrame) -> DataFrame:
    return neighbourhoods.top_neighbourhoods(areas).filter(f"ranking = '{ranking}'")


FIGURES = {
    1: Figure("missing_values", [], profiling.top_missing_columns),
    2: _histogram_figure("effective_price"),
    3: _histogram_figure("log_effective_price"),
    4: _box_plot_figure("price_by_room_type", "room_type"),
    5: _box_plot_figure("price_by_borough", BOROUGH),
    6: Figure(
        "price_against_capacity",
        ["accommodates", "effective_price"],
        distributions.capacity_price_hexbin,
    ),
    7: _scatter_figure("price_against_subway_distance", SUBWAY_DISTANCE),
    8: _scatter_figure("price_against_rating", "review_scores_rating"),
    9: _scatter_figure("price_against_crime_intensity", CRIME_INTENSITY),
    10: Figure("correlations", [], _correlations),
    11: _histogram_figure("calendar_available_rate"),
    12: _histogram_figure("calendar_price_volatility"),
    13: _histogram_figure("reviews_in_window"),
    14: _histogram_figure(SUBWAY_DISTANCE),
    15: _histogram_figure(CRIME_INTENSITY),
    16: _neighbourhood_figure(
        "dearest_neighbourhoods", partial(_get_neighbourhood_ranking, "price")
    ),
    17: _neighbourhood_figure(
        "largest_neighbourhoods", partial(_get_neighbourhood_ranking, "count")
    ),
    18: _neighbourhood_figure(
        "neighbourhood_price_against_subway_distance",
        lambda areas: areas,
        SUBWAY_DISTANCE,
    ),
    19: _neighbourhood_figure(
        "neighbourhood_price_against_crime_intensity",
        lambda areas: areas,
        CRIME_INTENSITY,
    ),
}


def export_figure_tables(workspace: Workspace) -> DataFrame:
    """Write one table per figure from the stored model table, and return each one's ``row_count`` and ``location``.

    A figure with missing columns is skipped with a warning. Its previous table is dropped, and it is reported
    with zero rows and a null location.
    """
    spark = workspace.spark
    table = workspace.table(MODEL_TABLE).read()
    if (
        "effective_price" in table.columns
        and "log_effective_price" not in table.columns
    ):
        table = table.selectExpr("*", "log1p(effective_price) AS log_effective_price")
    exportable = {
        number: figure
        for number, figure in FIGURES.items()
        if _has_required_columns(number, figure, table)
    }
    analyses = list(dict.fromkeys(figure.analysis for figure in exportable.values()))
    results = dict(
        zip(
            analyses,
            run_concurrently(
                spark, (partial(analysis, table) for analysis in analyses)
            ),
        )
    )

    def export_figure(number: int, figure: Figure) -> tuple[int, int, str | None]:
        target = workspace.table(f"figures/{number:02d}_{figure.name}")
        if number not in exportable:
            target.withdraw()
            return number, 0, None
        return (
            number,
            target.replace(figure.part(results[figure.analysis])).count(),
            target.latest().path,
        )

    manifest = run_concurrently(
        spark,
        (partial(export_figure, number, figure) for number, figure in FIGURES.items()),
    )
    return create_small_dataframe(
        spark, manifest, "figure int, row_count bigint, location string"
    )


def _has_required_columns(number: int, figure: Figure, table: DataFrame) -> bool:
    missing = [name for name in figure.needs if name not in table.columns]
    if (
        figure.analysis is _correlations
        and len(get_existing_columns(table, distributions.CORRELATED_FEATURES)) < 2
    ):
        missing.append("two numeric features")
    if missing:
        log.warning(
            "Skipping figure %d (%s): the model table lacks %s",
            number,
            figure.name,
            ", ".join(missing),
        )
    return not missing
