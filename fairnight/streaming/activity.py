"""Incrementally maintain exact calendar and review summaries from streaming input.

Exact medians and distinct counts cannot be updated from a summary alone. Each batch is therefore appended to a table of
partial aggregates, from which the summaries of the affected listings are recomputed. Unlike per-listing state in a
state store, this table tolerates heavily skewed listings. Its files are sorted by listing, so a small batch reads only
the Parquet pages of its own listings. A large batch that affects most listings triggers a full refresh, which is
cheaper than filtering to those listings and then discarding their stale summaries on every read.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fairnight.execution import checkpoint
from fairnight.operators import activity
from fairnight.operators.joins import lookup_join
from fairnight.settings import StudyWindow
from fairnight.sources.workspace import Workspace
from fairnight.streaming.runner import start_foreach_batch

Transform = Callable[[DataFrame], DataFrame]
# Maximum number of listing IDs per batch to push down to the file scan. More would touch most pages anyway.
SCAN_KEYS = 10_000


class ListingSummaryStream:
    """Maintains a stored table with one row per listing from a stream.

    ``tally`` pre-aggregates raw rows, ``combine`` merges partial aggregates, and ``summarize`` reduces them to one row
    per listing.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        tally: Transform,
        combine: Transform,
        summarize: Transform,
    ) -> None:
        self._workspace = workspace
        self._name = name
        self._tally = tally
        self._summarize = summarize
        self._tallies = workspace.table(
            f"{name}_tally", combine=combine, order="listing_id"
        )
        self._summaries = workspace.table(name, key="listing_id")

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query that ingests raw rows."""
        return start_foreach_batch(
            stream_df, self._workspace, self._name, self.absorb, interval
        )

    def absorb(self, batch_df: DataFrame, tag: str) -> None:
        """Ingest a micro-batch of raw rows and update the summaries of the affected listings."""
        with self._tallies.listed():
            batch_agg_df = self._tallies.merge(self._tally(batch_df), tag)
            is_full_refresh = len(self._tallies.commits()) == 1 or self._mentions_most(
                batch_agg_df
            )
            history_df = (
                self._tallies.read()
                if is_full_refresh
                else checkpoint(self.history(batch_agg_df))
            )
        self._summaries.merge(self._summarize(history_df), tag, whole=is_full_refresh)

    def _mentions_most(self, batch_df: DataFrame) -> bool:
        """Check whether the batch warrants a full refresh. Approximate counts affect only performance, not results."""

        def estimate_listing_count(df: DataFrame) -> int:
            return df.selectExpr("approx_count_distinct(listing_id, 0.1D)").first()[0]

        affected_count = estimate_listing_count(batch_df)
        return (
            affected_count > SCAN_KEYS
            and 2 * affected_count > estimate_listing_count(self._tallies.read())
        )

    def history(self, df: DataFrame) -> DataFrame:
        """Read the stored partial aggregates for the listings in ``df``."""
        listing_ids_df = df.select("listing_id").distinct()
        listing_ids = (
            listing_ids_df.limit(SCAN_KEYS + 1).toArrow()["listing_id"].to_pylist()
        )
        if len(listing_ids) > SCAN_KEYS:
            return lookup_join(
                self._tallies.read(), listing_ids_df, ["listing_id"], "left_semi"
            )
        literals = ", ".join(
            f"string(X'{listing_id.encode().hex()}')" for listing_id in listing_ids
        )
        return self._tallies.read().filter(f"listing_id IN ({literals or 'NULL'})")

    def read(self) -> DataFrame:
        """Read the current summaries."""
        return self._summaries.read()


def calendar_stream(
    workspace: Workspace, window: StudyWindow = StudyWindow()
) -> ListingSummaryStream:
    """Create a stream that summarises prices and availability per listing."""
    tally = partial(activity.tally_calendar, window=window)
    summarize = activity.summarize_calendar
    return ListingSummaryStream(
        workspace, "live_calendar", tally, activity.combine_calendar_tallies, summarize
    )


def review_stream(
    workspace: Workspace, window: StudyWindow = StudyWindow()
) -> ListingSummaryStream:
    """Create a stream that summarises review activity per listing."""
    tally = partial(activity.tally_reviews, window=window)
    summarize = partial(activity.summarize_reviews, window=window)
    return ListingSummaryStream(
        workspace, "live_reviews", tally, activity.combine_review_tallies, summarize
    )
