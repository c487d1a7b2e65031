"""Streaming jobs that maintain the complaint table and the incident counts near each listing."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from fairnight.execution import checkpoint, union_all
from fairnight.operators import cleaning, surroundings
from fairnight.operators.joins import lookup_join
from fairnight.settings import Study, StudyWindow
from fairnight.sources import feeds
from fairnight.sources.schemas import INCIDENTS
from fairnight.sources.workspace import Workspace
from fairnight.streaming.runner import start_foreach_batch, state_partitioned

log = logging.getLogger(__name__)


class ComplaintStream:
    """Maintains the latest record per complaint from feed pages that may arrive late or out of order."""

    NAME = "live_complaints"

    def __init__(
        self,
        workspace: Workspace,
        window: StudyWindow = StudyWindow(),
        state_partitions: int | None = None,
    ) -> None:
        self._workspace = workspace
        self._state_partitions = state_partitions
        self._window = window
        self._complaints = workspace.table(self.NAME, key="record_key")
        self._unreadable = workspace.table("live_unreadable_pages")

    def start(self, pages_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that ingests feed pages.

        The state store holds each complaint's highest-precedence record, so a batch's cost depends only on its size.
        """
        decoded_df = feeds.decode_pages(pages_df)
        latest_df = feeds.get_latest_records(
            feeds.extract_page_records(decoded_df, self._window)
        )
        updates_df = union_all([latest_df, feeds.unreadable_pages(decoded_df)])
        with state_partitioned(pages_df.sparkSession, self._state_partitions):
            return start_foreach_batch(
                updates_df, self._workspace, self.NAME, self.absorb, interval
            )

    def absorb(self, updates_df: DataFrame, tag: str) -> None:
        """Upsert a micro-batch's latest complaint records and record any pages that failed to parse."""
        updates_df = checkpoint(updates_df)
        unreadable_count = self._unreadable.merge(
            feeds.unreadable_pages(updates_df), tag
        ).count()
        if unreadable_count:
            log.warning(
                "%d feed pages of %s could not be read; see %s",
                unreadable_count,
                tag,
                self._unreadable.path,
            )
        self._complaints.merge(
            updates_df.filter("problem IS NULL").select("record_key", *INCIDENTS), tag
        )

    def read(self) -> DataFrame:
        """Read the current complaints."""
        return self._complaints.read().select(*INCIDENTS)

    def unreadable_pages(self) -> DataFrame:
        """Return all pages that have failed to parse, with the reason."""
        return self._unreadable.read()


class IncidentFeatureStream:
    """Maintains incident features for a fixed set of listings. ``listings`` should be stored or checkpointed."""

    NAME = "live_incident_features"

    def __init__(
        self, workspace: Workspace, listings: DataFrame, study: Study = Study()
    ) -> None:
        self._workspace = workspace
        self._listings = listings
        self._study = study
        self._features = workspace.table(self.NAME, key="id")

    def start(
        self, incidents_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query that counts raw complaints. Every listing's counts start at zero."""
        if not self._features.exists():
            zero_counts_df = self._listings.select(
                "id", *(expr(f"0L AS {name}") for name in surroundings.INCIDENT_COUNTS)
            )
            self._features.replace(surroundings.with_intensity(zero_counts_df))
        return start_foreach_batch(
            incidents_df, self._workspace, self.NAME, self.absorb, interval
        )

    def absorb(self, incidents_df: DataFrame, tag: str) -> None:
        """Add a micro-batch of raw complaints to the incident counts of nearby listings."""
        cleaned_df = cleaning.clean_incidents(
            incidents_df, self._study.window, self._study.city
        )
        changes_df = surroundings.incident_count_changes(self._listings, cleaned_df)
        self._features.merge(
            surroundings.apply_count_changes(
                lookup_join(self.read(), changes_df, ["id"])
            ),
            tag,
        )

    def read(self) -> DataFrame:
        """Read the current features."""
        return self._features.read()
