"""Incrementally update the stored model table as scrapes, calendar rows, reviews and feed pages arrive.

Each input has a stored per-listing aggregate, which a batch updates without rereading earlier raw rows. The model
table is then rebuilt by joining the aggregates, since one listing can shift the quantiles of its whole peer group.
"""

from functools import partial

from pyspark.sql import DataFrame

from fairnight.errors import InputError
from fairnight.execution import checkpoint, run_concurrently, row_count, union_all
from fairnight.operators import cleaning, surroundings
from fairnight.operators.model_table import assemble
from fairnight.plans.maintenance import ComplaintStore, Delivery
from fairnight.settings import Study
from fairnight.sources.commits import CommitLog
from fairnight.sources.inputs import Inputs
from fairnight.sources.schemas import RAW_TABLES
from fairnight.sources.workspace import MODEL_TABLE, Workspace
from fairnight.streaming.activity import calendar_stream, review_stream

# Columns that explain a change in a listing's price or value class.
TRACKED_COLUMNS = (
    "effective_price",
    "calendar_days",
    "calendar_available_rate",
    "reviews_in_window",
    "unique_reviewers_in_window",
    "distance_to_nearest_subway_km",
    "crime_count_1000m",
    "group_price_q25",
    "group_crime_intensity_median",
    "consumer_value_class",
)


class IncrementalModelTable:
    """A workspace's model table, updated from batches that may be split and ordered arbitrarily."""

    def __init__(self, workspace: Workspace, study: Study = Study()) -> None:
        self._spark, self._study = workspace.spark, study
        self._table = workspace.table(MODEL_TABLE)
        self._state = state = Workspace(
            workspace.spark, f"{workspace.root}/model_table_state"
        )
        self._journal = CommitLog(workspace.spark, f"{state.root}/journal")
        self._complaints = ComplaintStore(state)
        self._stations = state.table("stations")
        self._surroundings = state.table("surroundings", key="id")
        self._listings = state.table(
            "listing_tally", combine=cleaning.combine_listing_tallies
        )
        self._summaries = {
            "listing_calendar": calendar_stream(state, study.window),
            "listing_reviews": review_stream(state, study.window),
        }

    def apply(self, delivery: Inputs, tag: str) -> DataFrame:
        """Apply a batch and return the stored model table. Reapplying a committed ``tag`` is a no-op.

        The first batch must contain all five raw tables. Later ones may contain any of ``listings``,
        ``listing_calendar``, ``listing_reviews`` and ``incident_pages``. The model table is replaced atomically at
        the end, and a batch interrupted before then must be retried before any other is applied.
        """
        attempts = self._journal.attempts()
        if any(attempt.finished and attempt.tag == tag for attempt in attempts):
            return self._table.read()
        if attempts and not attempts[-1].finished and attempts[-1].tag != tag:
            raise InputError(
                f"Delivery {attempts[-1].tag} was stopped halfway; apply it again first"
            )
        is_initial_load = not any(attempt.finished for attempt in attempts)
        raw = {
            name: delivery[name]
            for name in RAW_TABLES
            if is_initial_load or name in delivery
        }

        def update_spatial_features() -> None:
            if is_initial_load:
                self._stations.replace(cleaning.clean_stations(raw["stations"]))
                self._complaints.load(raw["incidents"])
            pages = delivery["incident_pages"] if "incident_pages" in delivery else None
            self._update_surroundings(raw.get("listings"), pages, tag)

        with self._journal.commit("delivery", tag, announce=True):
            tasks = [
                partial(job.absorb, raw[name], tag)
                for name, job in self._summaries.items()
                if name in raw
            ]
            if "listings" in raw:
                tasks.append(
                    partial(
                        self._listings.merge,
                        cleaning.tally_listings(raw["listings"]),
                        tag,
                    )
                )
            run_concurrently(self._spark, [update_spatial_features, *tasks])
            feature_tables = {
                "listings": cleaning.consistent_listings(
                    merge_listing_aggregates(self._listings.read())
                ),
                "surroundings": self._surroundings.read().drop("latitude", "longitude"),
                **{name: job.read() for name, job in self._summaries.items()},
            }
            return self._table.replace(assemble(feature_tables))

    def _update_surroundings(
        self, listings: DataFrame | None, pages: DataFrame | None, tag: str
    ) -> None:
        """Apply count deltas from the feed pages to existing listings, and compute full features for new ones.

        A listing's coordinates never change: conflicting positions exclude it from the model table. Even a few
        complaints affect most listings, so this narrow table is rewritten in full, which avoids a join on read.
        """
        if self._surroundings.merged(tag):
            return
        existing = self._surroundings.read() if self._surroundings.exists() else None
        tasks = []
        if pages is not None:
            complaints = Delivery.from_pages(
                pages, self._state, self._study.window, tag
            )
            self._complaints.merge(complaints)
            if existing is not None:
                tasks.append(partial(self._moved, existing, complaints))
        if listings is not None:
            positions = cleaning.candidate_positions(listings)
            positions = (
                positions
                if existing is None
                else checkpoint(positions.join(existing, "id", "left_anti"))
            )
            if existing is None or row_count(positions):
                tasks.append(partial(self._described, positions))
        if tasks:
            unchanged = [existing] if existing is not None and pages is None else []
            self._surroundings.merge(
                union_all([*unchanged, *run_concurrently(self._spark, tasks)]),
                tag,
                whole=True,
            )

    def _moved(self, known: DataFrame, complaints: Delivery) -> DataFrame:
        added, removed = map(self._clean, self._complaints.effect_of(complaints))
        deltas = surroundings.incident_count_changes(
            known.select("id", "latitude", "longitude"), added, removed
        )
        return surroundings.apply_count_changes(known.join(deltas, "id", "left"))

    def _described(self, positions: DataFrame) -> DataFrame:
        transit_features = surroundings.TransitMap(self._stations.read()).features(
            positions
        )
        incident_features = surroundings.IncidentMap(
            self._clean(self._complaints.read())
        ).features(positions)
        return positions.join(transit_features, "id").join(incident_features, "id")

    def _clean(self, complaints: DataFrame) -> DataFrame:
        return cleaning.clean_incidents(
            complaints, self._study.window, self._study.city
        )


def merge_listing_aggregates(aggregates: DataFrame) -> DataFrame:
    """Deduplicate the stored listing aggregates by id, keeping each id's minimum and maximum fingerprint.

    An id has at most one row per commit, and its values are used only if all its rows agree. Picking any one row is
    therefore enough, and far cheaper than aggregating every column.
    """
    window = "PARTITION BY id ORDER BY _least_print"
    ranked_df = aggregates.selectExpr(
        "* EXCEPT (_greatest_print)",
        f"max(_greatest_print) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _greatest",
        f"row_number() OVER ({window}) AS _place",
    )
    return (
        ranked_df.filter("_place = 1")
        .drop("_place")
        .withColumnRenamed("_greatest", "_greatest_print")
    )


def diff_model_tables(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Label each listing in either table ``added``, ``removed`` or ``kept``, with its previous price and class."""
    old_df = previous_df.selectExpr(
        "id",
        "effective_price AS previous_effective_price",
        "consumer_value_class AS previous_value_class",
    )
    change = """CASE WHEN previous_value_class IS NULL THEN 'added'
                     WHEN consumer_value_class IS NULL THEN 'removed' ELSE 'kept' END AS change"""
    return old_df.join(
        current_df.select("id", *TRACKED_COLUMNS), "id", "full"
    ).selectExpr("id", change, "* EXCEPT (id)")
