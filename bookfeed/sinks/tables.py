"""Append-only Parquet tables with named, atomic loads.

Each load is a plain Spark write to its own partition, ``load=<number>.<name>.<attempt>``, and becomes visible once it
is recorded in the table's :class:`~bookfeed.sinks.commits.CommitLog`. Output from an interrupted write is never read,
and appends are idempotent by load name. Committed data is never overwritten or deleted.

State that every run reads is stored *by book*: loads are partitioned by book bucket and sorted by book, and small
loads are periodically compacted into larger copies. A run therefore reads only a few files for its own books,
regardless of how many loads the table has.
"""

import json
import logging
import re
import uuid
from collections.abc import Container, Sequence
from dataclasses import dataclass, field, replace
from itertools import takewhile
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from bookfeed.operators.buckets import BUCKET, book_bucket, bucket_bits, bucket_filter
from bookfeed.sinks.commits import Commit, CommitLog, ConcurrentLoadError
from bookfeed.storage import remove_temp_path, write_parquet

# Compaction fan-in for by-book tables: this many loads are merged into one copy, this many copies into the next, etc.
MERGE_EVERY = 16

LOAD = "load"

logger = logging.getLogger(__name__)


def validate_load_name(load: str) -> None:
    """Raise ``ValueError`` if the load name is not safe to use in a file name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", load):
        raise ValueError(
            f"a load name takes letters, digits, '-' and '_' only: {load!r}"
        )


@dataclass(frozen=True, eq=False)
class StoredTable:
    """An append-only table at ``path`` that supports concurrent writers.

    Attributes:
        by_book: Whether the table is bucketed and sorted by book. Requires a ``book_id`` column.
        as_of: The number of loads visible to a :meth:`pinned` snapshot.
    """

    spark: SparkSession
    path: str
    by_book: bool = field(default=False, kw_only=True)
    as_of: int | None = field(default=None, kw_only=True)

    def commits(self, before: str | None = None) -> list[Commit]:
        """Return all commits, or only those preceding the load named ``before``, oldest first."""
        visible_commits = CommitLog(self.spark, self.path).commits()[: self.as_of]
        return list(takewhile(lambda commit: commit.load != before, visible_commits))

    def loads(self) -> dict[str, str]:
        """Return a mapping of committed load names to their folders, oldest first."""
        return {
            commit.load: f"{self.path}/{commit.folder}" for commit in self.commits()
        }

    def pinned(self) -> Self:
        """Return a snapshot to compute a new load from. Appending to it fails if the table has changed since."""
        return replace(self, as_of=len(self.commits()))

    def append(
        self, df: DataFrame, load: str, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Write ``df`` as ``load`` unless that load is already committed, and return the load's stored rows.

        A pinned table raises :class:`~bookfeed.sinks.commits.ConcurrentLoadError` if another load committed first.
        """
        validate_load_name(load)
        commits = self.commits()
        commit = next((commit for commit in commits if commit.load == load), None)
        if commit is None:
            notes |= self._merge_newest(commits, df.schema)
            folder = self._write(df, f"{len(commits):08d}.{load}", partition_by)
            pending_commit = Commit(
                load,
                folder,
                df.schema.json(),
                notes | self._describe(folder, df.schema),
            )
            commit = self._commit(pending_commit, len(commits))
        else:
            logger.info(
                "Load %s of %s was committed before and is kept", load, self.path
            )
        return self._read([commit.folder], df.schema).select(*df.columns)

    def read(
        self,
        schema: StructType | None = None,
        before: str | None = None,
        books: DataFrame | None = None,
    ) -> DataFrame:
        """Read all committed rows, or only those preceding the load named ``before``, as needed to replay it.

        ``schema`` is required if the table may have no loads yet. Given ``books``, a by-book table prunes the
        buckets that contain none of its ``book_id`` values.
        """
        folders = self._cover(self.commits(before))
        partition_filter = (
            bucket_filter(books)
            if self.by_book and books is not None and folders
            else None
        )
        return self._read(folders, schema, partition_filter).drop(LOAD)

    def read_load(self, load: str) -> DataFrame:
        """Read a single committed load."""
        return self.read_loads([load])

    def read_loads(
        self, loads: Container[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given committed loads without listing the folders of any others."""
        return self._read(
            [commit.folder for commit in self.commits() if commit.load in loads], schema
        ).drop(LOAD)

    def latest(self, schema: StructType | None = None) -> DataFrame:
        """Read only the latest load, for tables that each run writes in full, such as a model or repaired journal."""
        return self._read(
            [commit.folder for commit in self.commits()[-1:]], schema
        ).drop(LOAD)

    def _partitions(self) -> list[str]:
        """Return the internal partition columns of every load, which are hidden from readers."""
        return [BUCKET] if self.by_book else []

    def _partitioned(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance to write few files per partition while splitting large ones."""
        if not self.by_book:
            return df
        bucketed_df = df.withColumn(BUCKET, book_bucket(bucket_bits(df.count())))
        return bucketed_df.hint("rebalance", BUCKET).sortWithinPartitions(
            BUCKET, "book_id"
        )

    def _page_rows(self) -> int | None:
        """Return the maximum number of rows per Parquet page, or ``None`` to use Spark's default."""
        return None

    def _describe(self, folder: str, schema: StructType) -> dict[str, Any]:
        """Return additional commit metadata for a load that has been written."""
        return {}

    def _write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
        folder = f"{LOAD}={name}.{uuid.uuid4().hex[:12]}"
        partition_columns = self._partitions() or partition_by
        write_parquet(
            self._partitioned(df),
            f"{self.path}/{folder}",
            partition_columns,
            self._page_rows(),
        )
        return folder

    def _commit(self, pending_commit: Commit, commit_number: int) -> Commit:
        try:
            commit = CommitLog(self.spark, self.path).add(
                pending_commit, commit_number, or_later=self.as_of is None
            )
        except ConcurrentLoadError:
            self._discard(pending_commit.folder)
            raise
        if commit.folder != pending_commit.folder:
            self._discard(pending_commit.folder)
        logger.info("Committed load %s of %s", commit.load, self.path)
        return commit

    def _discard(self, folder: str) -> None:
        remove_temp_path(self.spark, f"{self.path}/{folder}")

    def _merge_newest(
        self, commits: list[Commit], schema: StructType
    ) -> dict[str, Any]:
        """Compact the latest loads if compaction is due, and return the metadata to record in the next commit."""
        num_loads = 1
        while commits and len(commits) % (num_loads * MERGE_EVERY) == 0:
            num_loads *= MERGE_EVERY
        if not self.by_book or num_loads == 1:
            return {}
        first = len(commits) - num_loads
        end = len(commits)
        df = self._read(self._cover(commits, first), schema).drop(LOAD)
        return {
            "merged": [first, end, self._write(df, f"merged.{first:08d}.{end:08d}")]
        }

    @staticmethod
    def _cover(
        commits: list[Commit],
        first: int = 0,
        compaction_kinds: Sequence[str] = ("merged",),
    ) -> list[str]:
        """Return folders that cover each load from index ``first`` exactly once, preferring the largest compactions."""
        compactions = sorted(
            commit.notes[kind]
            for commit in commits
            for kind in compaction_kinds
            if kind in commit.notes
        )
        largest_by_start = {start: (folder, end) for start, end, folder in compactions}
        folders = []
        while first < len(commits):
            folder, first = largest_by_start.get(
                first, (commits[first].folder, first + 1)
            )
            folders.append(folder)
        return folders

    def _read(
        self,
        folders: Sequence[str],
        schema: StructType | None,
        partition_filter: Column | None = None,
    ) -> DataFrame:
        """Read the given folders, including the ``load`` column, and apply ``partition_filter`` if given."""
        if schema is None:
            if not (commits := self.commits()):
                raise FileNotFoundError(f"no committed load in {self.path}")
            schema = StructType.fromJson(json.loads(commits[-1].schema))
        partition_columns = self._partitions()
        schema = StructType(
            [
                *schema,
                *(
                    StructField(name, StringType())
                    for name in [LOAD, *partition_columns]
                ),
            ]
        )
        reader = self.spark.read.option("basePath", self.path).schema(schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = (
            reader.parquet(*paths)
            if paths
            else self.spark.createDataFrame([], schema).limit(0)
        )
        return (df if partition_filter is None else df.filter(partition_filter)).drop(
            *partition_columns
        )
