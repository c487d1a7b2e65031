"""Job that runs a search and writes all dashboard views for its results."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from fairnight.errors import MissingInputError
from fairnight.execution import checkpoint, run_concurrently
from fairnight.operators import clusters, views
from fairnight.operators.recommendations import with_recommendation_scores
from fairnight.operators.search import Search, search_listings
from fairnight.plans.pricing import MODEL_COMPARISON
from fairnight.sources.columns import get_existing_columns
from fairnight.sources.workspace import SCORED_TABLE, Workspace

log = logging.getLogger(__name__)


def write_dashboard(workspace: Workspace, search: Search = Search()) -> DataFrame:
    """Search the stored scored table, write the views under ``dashboard/`` and return the overview.

    The cluster views and model errors cover the whole market, regardless of the search filters. Views that cannot
    be built are dropped to avoid serving stale data.
    """
    scored = workspace.table(SCORED_TABLE).read()
    matches = search_listings(with_recommendation_scores(scored), search)
    view_cols = dict.fromkeys(
        [*views.RECOMMENDATION_COLUMNS, *views.MAP_COLUMNS, *views.SCATTER_COLUMNS]
    )
    results = checkpoint(matches.select(get_existing_columns(matches, view_cols)))

    def store(
        name: str,
        build_view: Callable[[DataFrame], DataFrame],
        source: DataFrame = results,
    ) -> DataFrame:
        return workspace.table(f"dashboard/{name}").replace(build_view(source))

    def store_cluster_views() -> None:
        if clusters.CLUSTER in scored.columns:
            store(
                "top_clusters",
                clusters.top_clusters,
                store("cluster_summary", clusters.cluster_summary, scored),
            )
        else:
            log.warning(
                "The scored table is not clustered, so the dashboard has no cluster views"
            )
            for name in ("cluster_summary", "top_clusters"):
                workspace.table(f"dashboard/{name}").withdraw()

    overview, *_ = run_concurrently(
        workspace.spark,
        [
            partial(store, "overview", views.overview),
            partial(store, "map_points", views.map_points),
            partial(
                store,
                "top_recommendations",
                partial(views.top_recommendations, top_n=search.top_n),
            ),
            partial(store, "borough_discount", views.borough_discount),
            partial(store, "chart_sample", views.chart_sample),
            partial(store, "room_type_price_boxes", views.room_type_price_boxes),
            store_cluster_views,
            partial(write_model_errors, workspace),
        ],
    )
    return overview


def write_model_errors(workspace: Workspace) -> DataFrame | None:
    """Write and return the model errors view, or drop it and return None if the comparison is missing or empty."""
    view = workspace.table("dashboard/model_errors")
    try:
        comparison = workspace.export(MODEL_COMPARISON).read(views.MODEL_ERROR_COLUMNS)
    except MissingInputError:
        comparison = None
    if comparison is None or comparison.isEmpty():
        log.warning(
            "No model comparison is stored, so the dashboard does not show the models' errors"
        )
        view.withdraw()
        return None
    return view.replace(views.model_errors(comparison))
