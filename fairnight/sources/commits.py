"""Atomic writes on plain file storage.

Each write goes to a new numbered directory and is committed by creating an empty marker file next to it. Nothing
is overwritten or renamed, so readers and restarted jobs see either the old state or the new one.
Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fairnight.errors import MissingInputError
from fairnight.sources import files

_COMMIT_MARKER = ".done"
_WITHDRAWN = "withdrawn"
_COMMIT_NAME_PATTERN = re.compile(r"(?P<number>\d+)-(?P<kind>\w+)(?:-(?P<tag>[\w-]+))?")


class Commit(NamedTuple):
    """Metadata for one write. ``kind`` determines how to read it; ``tag`` identifies its source delivery or batch."""

    number: int
    kind: str
    tag: str | None
    path: str
    finished: bool


class CommitLog:
    """An append-only log of the commits in a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._listing: list[Commit] | None = None

    @contextmanager
    def listed(self) -> Iterator[None]:
        """Cache the directory listing within the block. Commits made through this instance are still visible."""
        previous_listing, self._listing = self._listing, self.attempts()
        try:
            yield
        finally:
            self._listing = previous_listing

    def attempts(self) -> list[Commit]:
        """Return all commit attempts, including incomplete ones, oldest first."""
        if self._listing is not None:
            return self._listing
        names = set(files.list_folder(self.spark, self.path))
        attempts = []
        for name in {name.removesuffix(_COMMIT_MARKER) for name in names}:
            if match := _COMMIT_NAME_PATTERN.fullmatch(name):
                version, kind, tag = match.groups()
                attempts.append(
                    Commit(
                        int(version),
                        kind,
                        tag,
                        f"{self.path}/{name}",
                        name + _COMMIT_MARKER in names,
                    )
                )
        return sorted(attempts)

    def commits(self) -> list[Commit]:
        """Return the completed commits after the latest tombstone (see ``withdraw``), oldest first."""
        completed = [commit for commit in self.attempts() if commit.finished]
        tombstone_version = max(
            (commit.number for commit in completed if commit.kind == _WITHDRAWN),
            default=0,
        )
        return [commit for commit in completed if commit.number > tombstone_version]

    def withdraw(self) -> None:
        """Soft-delete all existing versions by committing a tombstone. No files are removed."""
        if self.exists():
            with self.commit(_WITHDRAWN):
                pass

    def exists(self) -> bool:
        """Return whether there is a completed commit that has not been soft-deleted."""
        return bool(self.commits())

    def latest(self) -> Commit:
        """Return the latest completed commit, or raise ``MissingInputError`` if there is no current version."""
        commits = self.commits()
        if not commits:
            raise MissingInputError(
                f"Nothing is stored at {self.path}; run the job that writes it first"
            )
        return commits[-1]

    @contextmanager
    def commit(
        self, kind: str, tag: str | None = None, *, announce: bool = False
    ) -> Iterator[str]:
        """Yield an unused output directory path and complete the commit if the block exits without an error.

        With ``announce``, the attempt is recorded even if the caller writes nothing to the directory.
        """
        attempts = self.attempts()
        version = max((attempt.number for attempt in attempts), default=0) + 1
        name = f"{version:08d}-{kind}" + ("" if tag is None else f"-{tag}")
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A tag may hold only letters, digits, underscores and hyphens, unlike {tag!r}"
            )
        attempt = Commit(version, kind, tag, f"{self.path}/{name}", finished=False)
        attempts.append(attempt)
        if announce:
            files.write_text(self.spark, f"{attempt.path}/begun", "")
        yield attempt.path
        files.write_text(self.spark, attempt.path + _COMMIT_MARKER, "")
        attempts[attempts.index(attempt)] = attempt._replace(finished=True)


class VersionedTextFile(CommitLog):
    """A versioned text file, such as a report or a fitted model. Reads return the latest version."""

    def write(self, text: str) -> None:
        """Commit ``text`` as a new version."""
        with self.commit("text") as folder:
            files.write_text(self.spark, self._file(folder), text)

    def write_lines(self, lines_df: DataFrame) -> None:
        """Commit a sorted single-column DataFrame of any size as a new version, stored as ordered part files."""
        with self.commit("lines") as folder:
            lines_df.write.text(self._file(folder))

    def read(self) -> str:
        """Return the text of the latest version."""
        latest_commit = self.latest()
        path = self._file(latest_commit.path)
        if latest_commit.kind == "text":
            return files.read_text(self.spark, path)
        part_files = (
            name
            for name in files.list_folder(self.spark, path)
            if name.startswith("part-")
        )
        return "".join(
            files.read_text(self.spark, f"{path}/{name}") for name in part_files
        )

    def _file(self, folder: str) -> str:
        return f"{folder}/{self.path.rsplit('/', 1)[-1]}"
