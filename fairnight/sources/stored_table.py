"""Parquet tables with atomic overwrite and merge operations."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fairnight.execution import union_all
from fairnight.operators.joins import lookup_join
from fairnight.sources import files
from fairnight.sources.commits import Commit, CommitLog

# Commit kinds. An upsert encodes its merge key, so readers need not know it. A rollup encodes a starting commit number
# and supersedes all changes from that commit onwards.
_FULL = "full"
_COMPACTED = "compacted"
_APPEND = "append"
_UPSERT = "upsert_by_"
_ROLLUP_SEPARATOR = "_rolled_up_from_"
# Compact the most recent commits when a read would need more than this many.
COMPACT_AFTER = 8
# Compaction includes an older commit only if its size is at most this multiple of all later commits combined.
COMPACTION_RATIO = 2
# A Parquet page is the smallest unit that a scan can skip.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


class StoredTable(CommitLog):
    """A merge-on-read table, stored as its latest full snapshot plus subsequent changes.

    A merge writes only the changed rows, which replace all older rows with the same ``key``. Rows are appended if their
    key is null or the table has no key. ``combine`` aggregates rows during compaction.
    Files are sorted by ``order`` to enable data skipping for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        order: str | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._key = key
        self._combine = combine
        self._order = order

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them, read back from storage."""
        return self._write(rows, _FULL)

    def replacement(self) -> AbstractContextManager[str]:
        """Return a context manager that yields a directory for a full overwrite and commits it on success."""
        return self.commit(_FULL)

    def merge(self, rows: DataFrame, tag: str, *, whole: bool = False) -> DataFrame:
        """Idempotently merge the batch identified by ``tag`` and return its rows, read back from storage.

        Set ``whole`` if ``rows`` is a full snapshot of the table after the batch, so readers can skip earlier commits.
        """
        with self.listed():
            if existing_commit := self.merged(tag):
                return self.spark.read.parquet(existing_commit.path)
            change_kind = _UPSERT + self._key if self._key else _APPEND
            kind = _COMPACTED if whole else change_kind
            stored_df = self._write(rows, kind if self.exists() else _FULL, tag)
            if len(self._current()) > COMPACT_AFTER:
                self._compact(change_kind)
            return stored_df

    def merged(self, tag: str) -> Commit | None:
        """Return the commit of batch ``tag``, or ``None`` if it has not been merged since the last overwrite."""
        for commit in reversed(self.commits()):
            if commit.tag == tag:
                return commit
            if commit.kind == _FULL:
                break
        return None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest version, or the version preceding the batch tagged ``before`` if that has been merged."""
        with self.listed():
            return self._resolve(self._current(self.merged(before) if before else None))

    def _resolve(self, commits: Sequence[Commit]) -> DataFrame:
        base_commit, *change_commits = commits
        base_df = self.spark.read.parquet(base_commit.path)
        if not change_commits:
            return base_df
        reader = self.spark.read.schema(base_df.schema)
        kind = change_commits[-1].kind.partition(_ROLLUP_SEPARATOR)[0]
        if kind == _APPEND:
            return reader.parquet(*(commit.path for commit in commits))

        def read_with_commit_number(commit: Commit) -> DataFrame:
            return reader.parquet(commit.path).withColumn("_commit", lit(commit.number))

        key = kind.removeprefix(_UPSERT)
        changes_df = union_all(map(read_with_commit_number, change_commits))
        latest_commits_df = (
            changes_df.dropna(subset=key)
            .groupBy(key)
            .agg(expr("max(_commit) AS _newest"))
        )
        all_versions_df = read_with_commit_number(base_commit).unionByName(changes_df)
        return lookup_join(
            all_versions_df,
            latest_commits_df,
            [key],
            "left_anti",
            where="_commit < _newest",
        ).drop("_commit")

    def _current(self, before: Commit | None = None) -> list[Commit]:
        """Return the latest full snapshot commit and all later commits not superseded by a rollup."""
        active_commits = []
        max_number = self.latest().number if before is None else before.number - 1
        for commit in reversed(self.commits()):
            if commit.number <= max_number:
                active_commits.append(commit)
                max_number = (
                    0
                    if commit.kind in (_FULL, _COMPACTED)
                    else _get_first_commit_number(commit) - 1
                )
        return active_commits[::-1]

    def _compact(self, change_kind: str) -> None:
        """Run size-tiered compaction, so that each row is rewritten a logarithmic number of times."""
        commits = self._current()
        sizes = [
            files.get_file_signature(self.spark, commit.path).size for commit in commits
        ]
        start = len(commits) - 2
        while start > 0 and sizes[start - 1] <= COMPACTION_RATIO * sum(sizes[start:]):
            start -= 1
        compacted_df = self._resolve(commits[start:])
        compacted_df = self._combine(compacted_df) if self._combine else compacted_df
        kind = (
            f"{change_kind}{_ROLLUP_SEPARATOR}{_get_first_commit_number(commits[start])}"
            if start
            else _COMPACTED
        )
        self._write(
            (
                compacted_df.repartitionByRange(self._order)
                if self._order
                else compacted_df
            ),
            kind,
        )

    def _write(self, rows: DataFrame, kind: str, tag: str | None = None) -> DataFrame:
        with self.commit(kind, tag) as folder:
            writer = (
                rows.sortWithinPartitions(self._order).write.options(
                    **_SMALL_PAGE_OPTIONS
                )
                if self._order
                else rows.write
            )
            writer.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)


def _get_first_commit_number(commit: Commit) -> int:
    return int(commit.kind.partition(_ROLLUP_SEPARATOR)[2] or commit.number)
