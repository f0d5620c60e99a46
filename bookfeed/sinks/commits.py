"""Commit log that records a table's committed loads in order, using optimistic concurrency control.

Version ``n`` belongs to the first load to create the file ``_commits/<n>``. The file is created atomically, so two
writers cannot commit the same version, and a failed writer holds no lock that would block later ones. Only operations
with side effects outside the table take a lock, because a conflict at commit time would be detected too late for them.
"""

import json
import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from threading import Lock
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import SparkSession

from bookfeed.storage import create_if_absent, read_if_exists, remove_temp_path

MAX_ATTEMPTS = 10

_POLL_SECONDS = 0.5
_Result = TypeVar("_Result")

logger = logging.getLogger(__name__)


class ConcurrentLoadError(RuntimeError):
    """Another load committed after this one read its snapshot, or still holds the lock."""


def retry_on_conflict(
    operation: Callable[[], _Result], max_attempts: int = MAX_ATTEMPTS
) -> _Result:
    """Run an operation that computes and commits a load, retrying on conflict for up to ``max_attempts`` attempts."""
    for _ in range(max_attempts - 1):
        try:
            return operation()
        except ConcurrentLoadError as error:
            logger.info("Trying again, because %s", error)
    return operation()


class Commit(NamedTuple):
    """A commit log entry: the load name, its folder within the table, its JSON schema, and table-specific metadata."""

    load: str
    folder: str
    schema: str
    notes: dict[str, Any]


@lru_cache(maxsize=1024)
def _get_commit_cache(path: str) -> tuple[list[Commit], Lock]:
    return [], Lock()


@dataclass(frozen=True)
class CommitLog:
    """The commit log of the table at ``path``."""

    spark: SparkSession
    path: str

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Commits are immutable, so they are cached; the folder is never listed."""
        cached_commits, lock = _get_commit_cache(self.path)
        with lock:
            if (
                cached_commits
                and self._read(len(cached_commits) - 1) != cached_commits[-1]
            ):
                # The whole table was replaced, so invalidate the cache.
                cached_commits.clear()
            while commit := self._read(len(cached_commits)):
                cached_commits.append(commit)
            return cached_commits.copy()

    def add(self, commit: Commit, version: int, or_later: bool) -> Commit:
        """Commit a load as ``version`` and return the commit recorded for its load name.

        If another load has that version, use the next free one when ``or_later`` is set, and raise otherwise.
        """
        while not create_if_absent(
            self.spark, self._file(version), json.dumps(commit._asdict()).encode()
        ):
            existing = self._read(version)
            if existing.load == commit.load:
                return existing
            if not or_later:
                raise ConcurrentLoadError(
                    f"{self.path} got load {existing.load} while {commit.load} was being prepared"
                )
            version += 1
        return commit

    @contextmanager
    def turn(self, load: str, timeout_seconds: float) -> Iterator[None]:
        """Lock the next version for ``load`` while the block runs, waiting up to ``timeout_seconds`` to acquire it.

        A killed process leaves its lock file behind, which prevents other loads from building on its partial output. A
        retry of the same load can always proceed.
        """
        deadline = time.monotonic() + timeout_seconds
        while True:
            version = len(self.commits())
            lock_path = f"{self._file(version)}-claim"
            created_lock = create_if_absent(self.spark, lock_path, load.encode())
            try:
                holder = (read_if_exists(self.spark, lock_path) or b"").decode()
                if holder == load and version == len(self.commits()):
                    yield
                    return
            finally:
                if created_lock:
                    remove_temp_path(self.spark, lock_path)
            if holder not in ("", load) and time.monotonic() >= deadline:
                raise ConcurrentLoadError(
                    f"load {holder} has the turn at {self.path}; repeat it if it has stopped"
                )
            time.sleep(_POLL_SECONDS)

    def _file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}"

    def _read(self, version: int) -> Commit | None:
        content = read_if_exists(self.spark, self._file(version))
        return Commit(**json.loads(content)) if content else None
