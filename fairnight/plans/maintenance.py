"""Incrementally update the stored complaints and per-listing incident counts as complaint batches arrive."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from fairnight.errors import InputError
from fairnight.execution import checkpoint, run_in_background, inherit_row_bound
from fairnight.operators import cleaning, surroundings
from fairnight.operators.joins import lookup_join
from fairnight.plans.ingestion import read_feed_pages
from fairnight.settings import Study, StudyWindow
from fairnight.sources.columns import conform_to_schema, normalize_nulls
from fairnight.sources.feeds import (
    COMPLAINT_NUMBER_KEY_EXPR,
    PRECEDENCE_TYPE,
    get_latest_records,
)
from fairnight.sources.inputs import Inputs
from fairnight.sources.schemas import INCIDENTS
from fairnight.sources.workspace import Workspace

RECORD_KEY = "record_key"
_STORED_ROW_HAS_PRECEDENCE = "coalesce(precedence >= offered, false)"


def _with_key_and_precedence(complaints: DataFrame) -> DataFrame:
    """Add the record key and precedence columns. Non-feed records are identified by complaint number alone."""
    records = conform_to_schema(
        complaints, {**INCIDENTS, RECORD_KEY: "string", "precedence": PRECEDENCE_TYPE}
    )
    return records.withColumn(
        RECORD_KEY, coalesce(RECORD_KEY, expr(COMPLAINT_NUMBER_KEY_EXPR))
    )


class Delivery:
    """A batch of new and updated complaints, unique by complaint number, with ``tag`` as its idempotency key.

    The tag defaults to a content hash that is independent of row order. Feed records also keep their position in
    the feed, which is used to detect duplicate or stale records in later batches.
    """

    def __init__(self, complaints: DataFrame, tag: str | None = None) -> None:
        self.rows = checkpoint(_with_key_and_precedence(complaints))
        self.tag = tag or self._content_tag()

    @classmethod
    def from_pages(
        cls,
        pages: DataFrame,
        workspace: Workspace,
        window: StudyWindow = StudyWindow(),
        tag: str | None = None,
    ) -> "Delivery":
        """Build a batch from a table of feed pages. Unreadable pages are recorded in the workspace."""
        return cls(get_latest_records(read_feed_pages(pages, workspace, window)), tag)

    def _content_tag(self) -> str:
        row_hash = "CAST(xxhash64(to_json(struct(*))) AS decimal(20, 0))"
        return self.rows.selectExpr(
            f"md5(concat_ws(' ', count(*), sum({row_hash})))"
        ).first()[0]


class ComplaintStore:
    """The stored complaints table. Each merge is atomic and writes only rows from the incoming batch."""

    def __init__(self, workspace: Workspace) -> None:
        self._table = workspace.table("complaints", key=RECORD_KEY)
        self._effects: WeakKeyDictionary[Delivery, tuple[DataFrame, DataFrame]] = (
            WeakKeyDictionary()
        )

    def exists(self) -> bool:
        """Return whether the table has been loaded."""
        return self._table.exists()

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite the table with a full load of raw complaints."""
        df = _with_key_and_precedence(
            normalize_nulls(conform_to_schema(raw_df, INCIDENTS))
        )
        self._table.replace(
            df.selectExpr("*", "string(NULL) AS action", "string(NULL) AS delivery")
        )
        self._effects.clear()

    def read(self) -> DataFrame:
        """Return the current complaints."""
        return self._table.read().select(*INCIDENTS)

    def effect_of(self, delivery: Delivery) -> tuple[DataFrame, DataFrame]:
        """Return the rows that the batch upserts, with their ``action``, and the stored rows that they replace.

        Records that are already stored, or superseded by a stored record, are ignored. The result is the same
        before and after the merge.
        """
        if delivery not in self._effects:
            incoming = inherit_row_bound(
                delivery.rows,
                delivery.rows.selectExpr(RECORD_KEY, "precedence AS offered"),
            )
            stored = self._table.read(delivery.tag).dropna(subset=RECORD_KEY)
            matched = checkpoint(
                lookup_join(stored, incoming, [RECORD_KEY]).withColumn(
                    "stays", expr(_STORED_ROW_HAS_PRECEDENCE)
                )
            )
            matched_keys = inherit_row_bound(
                matched, matched.select(RECORD_KEY, "stays").distinct()
            )
            upserts = lookup_join(
                delivery.rows, matched_keys, [RECORD_KEY], "left"
            ).filter("stays IS NOT TRUE")
            upserts = upserts.selectExpr(
                "* EXCEPT (stays)", "if(stays IS NULL, 'inserted', 'updated') AS action"
            )
            self._effects[delivery] = upserts, matched.filter("NOT stays").select(
                *INCIDENTS
            )
        return self._effects[delivery]

    def has_merged(self, delivery: Delivery) -> bool:
        """Return whether the batch has already been merged."""
        return self._table.merged(delivery.tag) is not None

    def merge(self, delivery: Delivery) -> None:
        """Upsert a batch by complaint number, replacing all matching rows. Replaying a batch is a no-op."""
        if not self.has_merged(delivery):
            upserts, replaced = self.effect_of(delivery)
            self._table.merge(
                upserts.withColumn("delivery", lit(delivery.tag)), delivery.tag
            )
            self._effects = WeakKeyDictionary({delivery: (upserts, replaced)})

    def with_actions(self, delivery: Delivery) -> DataFrame:
        """Return all complaints with the batch's merge action for each: ``updated``, ``inserted`` or ``kept``."""
        action = when(col("delivery") == delivery.tag, col("action")).otherwise("kept")
        return self._table.read().select(*INCIDENTS, action.alias("action"))


class IncidentFeatureStore:
    """Stored incident features for a fixed set of listings. ``listings`` should be stored or checkpointed."""

    def __init__(
        self, workspace: Workspace, listings: DataFrame, study: Study = Study()
    ) -> None:
        self._table = workspace.table("incident_features", key="id")
        self._complaints = ComplaintStore(workspace)
        self._listings = listings
        self._study = study

    def exists(self) -> bool:
        """Return whether the features have been built."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return the features, with the count before the last refresh and a ``changed`` flag for that refresh."""
        return self._table.read()

    def rebuild(self) -> None:
        """Recompute the features from all stored complaints."""
        features = surroundings.IncidentMap(
            self._clean(self._complaints.read())
        ).features(self._listings)
        self._table.replace(
            features.selectExpr(
                "*", "crime_count_1000m AS previous_count_1000m", "false AS changed"
            )
        )

    def refresh(self, delivery: Delivery) -> None:
        """Merge a batch into the complaints table, and apply the resulting deltas to the incident counts.

        Only the batch and the rows it replaces are joined to the listings, and only affected listings are
        written. The counts are committed first, so a rerun recovers from a failure between the two commits.
        """
        if not self._table.merged(delivery.tag):
            if self._complaints.has_merged(delivery):
                raise InputError(
                    f"Delivery {delivery.tag} was merged without the features; rebuild them instead"
                )
            self._table.merge(self._updated_rows(delivery), delivery.tag)
        self._complaints.merge(delivery)

    def _updated_rows(self, delivery: Delivery) -> DataFrame:
        added, removed = map(self._clean, self._complaints.effect_of(delivery))
        deltas = surroundings.incident_count_changes(
            self._listings, added, removed
        ).withColumn("moves", lit(True))
        # Also rewrite the rows changed by the previous refresh, to reset their flag.
        affected = lookup_join(self.read(), deltas, ["id"], "left").filter(
            "moves OR changed"
        )
        audit_columns = {
            "previous_count_1000m": col("crime_count_1000m"),
            "changed": isnotnull("moves"),
        }
        return surroundings.apply_count_changes(
            affected.withColumns(audit_columns)
        ).drop("moves")

    def _clean(self, complaints: DataFrame) -> DataFrame:
        return cleaning.clean_incidents(
            complaints, self._study.window, self._study.city
        )


def refresh_from_feeds(
    inputs: Inputs, workspace: Workspace, study: Study = Study(), tag: str | None = None
) -> DataFrame:
    """Merge the feed pages in ``inputs``, and return the listings' updated incident features.

    The first run loads the existing complaints and computes the counts in full; later runs are incremental.
    """
    spark = workspace.spark
    delivery_future = run_in_background(
        spark,
        lambda: Delivery.from_pages(
            inputs["incident_pages"], workspace, study.window, tag
        ),
    )
    listings_future = run_in_background(
        spark, lambda: cleaning.listing_positions(inputs["listings"])
    )
    complaint_store = ComplaintStore(workspace)
    if not complaint_store.exists():
        complaint_store.load(inputs["incidents"])
    feature_store = IncidentFeatureStore(workspace, listings_future.result(), study)
    if not feature_store.exists():
        feature_store.rebuild()
    feature_store.refresh(delivery_future.result())
    return feature_store.read()
