"""Streaming state tables partitioned by event time, so a micro-batch reads only the state near its own rows.

A table's ``clock`` defines an integer *clock value* derived from each row: its event time in seconds, or a counter such
as the entry ID. Each load is partitioned into periods of that value, and its commit records min/max statistics for each
period. A batch reads only the loads whose ranges overlap its own, and Spark prunes their other partitions. A row that
arrives years late therefore only costs a read of its own period, so no watermark is needed to drop late data.

Time-based pruning is ineffective when batches contain statements for the same weeks from different books. Loads with
overlapping ranges are therefore compacted into larger copies, and a table can be sorted by a key, such as the book, so
that a batch reads only the relevant pages of the compacted files.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookfeed.functions.dates import to_epoch_seconds
from bookfeed.functions.text import ColumnOrName, as_column
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.key_filter import build_bloom_predicate
from bookfeed.operators.running import ROWS_PER_BLOCK
from bookfeed.sinks.commits import Commit
from bookfeed.sinks.tables import LOAD, MERGE_EVERY, StoredTable
from bookfeed.storage import materialize, scratch_scope

PERIOD = "period"
# Period numbers wrap around, which caps the partitions per load even when clock values are widely scattered.
MAX_PERIODS = 1024
BOOKS_PER_PERIOD = 64
# Maximum number of loads that the current rows of one period in a keyed table can span.
MAX_VERSIONS = 16
ROWS_PER_PAGE = 1000


class PeriodSpec(NamedTuple):
    """Partition spec: the clock value expression (``reading``) and the number of values per period (``span``)."""

    reading: Column
    span: int

    @classmethod
    def of_time(
        cls, time: ColumnOrName, period: timedelta = timedelta(days=30)
    ) -> PeriodSpec:
        """Partition by the epoch seconds of a date or a timestamp without time zone."""
        return cls(
            to_epoch_seconds(as_column(time).cast("timestamp_ntz")),
            int(period.total_seconds()),
        )

    @classmethod
    def of_counter(cls, counter_col: str, span: int = ROWS_PER_BLOCK) -> PeriodSpec:
        """Partition by a monotonically increasing ID."""
        return cls(F.col(counter_col), span)

    @classmethod
    def of_books(cls) -> PeriodSpec:
        """Partition by book ID range, for state with no event time. The partition count grows with the book count."""
        return cls.of_counter("book_id", BOOKS_PER_PERIOD)

    @classmethod
    def stopped(cls) -> PeriodSpec:
        """Use a single partition, for rows that are only looked up by a key with no locality."""
        return cls(F.lit(0), 1)


class _Segment(NamedTuple):
    """Statistics for a set of rows in one period: min and max clock value, row count, and folder.

    ``level`` is the number of times the rows have been compacted.
    """

    first: int
    last: int
    rows: int
    folder: str = ""
    level: int = 0


@dataclass(frozen=True, eq=False)
class PeriodTable(StoredTable):
    """An append-only table partitioned into the periods defined by ``clock``.

    Attributes:
        sorted_by: An integer column to sort each partition by. Sorted tables are written with small pages.
    """

    clock: PeriodSpec
    sorted_by: str | None = field(default=None, kw_only=True)

    def near(
        self,
        df: DataFrame,
        schema: StructType | None = None,
        before: str | None = None,
        look_back: int = 0,
    ) -> DataFrame:
        """Return the stored rows whose clock value equals one in ``df`` or is up to ``look_back`` lower.

        Other nearby rows may be included. For a sorted table, a Bloom filter drops most rows whose key is not in ``df``.
        """
        return self._near(df, schema, before, look_back).drop(LOAD)

    def _reading(self) -> Column:
        return F.zeroifnull(self.clock.reading).cast("bigint")

    def _period(self) -> Column:
        return F.pmod(
            F.call_function("div", self._reading(), F.lit(self.clock.span)),
            F.lit(MAX_PERIODS),
        )

    def _partitions(self) -> list[str]:
        return [PERIOD]

    def _partitioned(self, df: DataFrame) -> DataFrame:
        rebalanced_df = df.withColumn(PERIOD, self._period()).hint("rebalance", PERIOD)
        return (
            rebalanced_df.sortWithinPartitions(PERIOD, self.sorted_by)
            if self.sorted_by
            else rebalanced_df
        )

    def _page_rows(self) -> int | None:
        return ROWS_PER_PAGE if self.sorted_by else None

    def _stretches(self, df: DataFrame) -> dict[int, _Segment]:
        agg_exprs = F.min(self._reading()), F.max(self._reading()), F.count("*")
        period_stats = df.groupBy(self._period()).agg(*agg_exprs).collect()
        return {period: _Segment(*stats) for period, *stats in period_stats}

    def _describe(self, folder: str, schema: StructType) -> dict[str, Any]:
        segments = self._stretches(self._read([folder], schema))
        return {
            "periods": [
                [period, seg.first, seg.last, seg.rows]
                for period, seg in sorted(segments.items())
            ]
        }

    def _stored(self, before: str | None) -> dict[int, list[_Segment]]:
        """Return each period's active segments, oldest first, starting from the period's last full rewrite.

        A compacted segment replaces its sources, unless a concurrent run has already compacted any of them.
        """
        active_segments = defaultdict(list)
        for commit in self.commits(before):
            for period, source_folders, compacted in commit.notes.get(
                "merged_periods", ()
            ):
                remaining = [
                    seg
                    for seg in active_segments[period]
                    if seg.folder not in source_folders
                ]
                if len(remaining) + len(source_folders) == len(active_segments[period]):
                    active_segments[period] = [*remaining, _Segment(*compacted)]
            for period in commit.notes.get("whole_periods", ()):
                active_segments[period].clear()
            for period, *stats in commit.notes["periods"]:
                active_segments[period].append(_Segment(*stats, commit.folder))
        return active_segments

    def _merge_newest(
        self, commits: list[Commit], schema: StructType
    ) -> dict[str, Any]:
        to_compact = {
            period: group
            for period, segments in self._stored(None).items()
            if (group := _select_segments_to_compact(segments))
        }
        if not to_compact:
            return {}
        folder = self._write(
            self._read_stretches(to_compact, schema).drop(LOAD),
            f"merged.{len(commits):08d}",
        )
        merged_periods = [
            [period, [seg.folder for seg in group], _merge_segments(group, folder)]
            for period, group in to_compact.items()
        ]
        return {"merged_periods": merged_periods}

    def _near(
        self,
        df: DataFrame,
        schema: StructType | None,
        before: str | None,
        look_back: int = 0,
    ) -> DataFrame:
        active_segments = self._stored(before)
        matched_segments = defaultdict(set)
        for period, query_range in (
            self._stretches(df).items() if active_segments else ()
        ):
            for scan_period in range(
                period - math.ceil(look_back / self.clock.span), period + 1
            ):
                candidates = (
                    seg
                    for seg in active_segments[scan_period % MAX_PERIODS]
                    if seg.first <= query_range.last
                )
                matched_segments[scan_period % MAX_PERIODS].update(
                    seg
                    for seg in candidates
                    if seg.last >= query_range.first - look_back
                )
        pruned_df = self._read_stretches(matched_segments, schema)
        if self.sorted_by and any(matched_segments.values()):
            return pruned_df.filter(build_bloom_predicate(df, [self.sorted_by]))
        return pruned_df

    def _read_stretches(
        self,
        segments_by_period: Mapping[int, Iterable[_Segment]],
        schema: StructType | None,
    ) -> DataFrame:
        partitions = sorted(
            {
                (seg.folder, period)
                for period, segments in segments_by_period.items()
                for seg in segments
            }
        )
        in_list = ", ".join(f"'{folder}/{period}'" for folder, period in partitions)
        partition_filter = F.expr(
            f"concat('{LOAD}=', {LOAD}, '/', {PERIOD}) IN ({in_list or 'NULL'})"
        )
        return self._read(list(dict(partitions)), schema, partition_filter)


@dataclass(frozen=True, eq=False)
class KeyedTable(PeriodTable):
    """A merge-on-read table with one current row per key. Each load holds changed rows, and the latest version wins.

    The clock value must be derived from ``keys``. A period is rewritten once it has as many delta rows as base rows, or
    its deltas span :data:`MAX_VERSIONS` loads. This bounds read amplification and never rewrites an idle period.
    """

    keys: Sequence[str]

    def upsert(self, df: DataFrame, load: str) -> None:
        """Upsert one row per key, unless ``load`` is already committed. If two upserts run concurrently, one fails."""
        snapshot = self.pinned()
        if load in snapshot.loads():
            return
        with scratch_scope(self.spark):
            df, active_segments = materialize(df), snapshot._stored(None)
            deltas = self._stretches(df).items() if active_segments else ()
            to_compact = {
                period: active_segments[period]
                for period, delta in deltas
                if _needs_compaction(*active_segments[period], delta)
            }
            if to_compact:
                existing_df = self._newest(self._read_stretches(to_compact, df.schema))
                df = df.unionByName(
                    skew_safe_join(
                        existing_df, df.select(*self.keys), self.keys, "left_anti"
                    )
                )
            snapshot.append(df, load, whole_periods=sorted(to_compact))

    def current(
        self,
        schema: StructType | None = None,
        before: str | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, with ``schema`` and ``before`` as in :meth:`read`.

        ``matching`` holds a subset of the key columns, including those that ``clock`` uses. Only its periods are read,
        and rows are semi-joined to it before deduplication.
        """
        if matching is None:
            return self._newest(self._read_stretches(self._stored(before), schema))
        versions = self._near(matching, schema, before)
        return self._newest(
            skew_safe_join(versions, matching.distinct(), matching.columns, "left_semi")
        )

    def _merge_newest(
        self, commits: list[Commit], schema: StructType
    ) -> dict[str, Any]:
        # Merging loads would lose the version order, so upsert compacts periods by rewriting them instead.
        return {}

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(LOAD))
        )
        return (
            versions.withColumn(LOAD, version_rank).filter(F.col(LOAD) == 1).drop(LOAD)
        )


def _select_segments_to_compact(segments: Iterable[_Segment]) -> list[_Segment]:
    """Return the segments of one level that overlap its newest segment, if there are enough to compact.

    Non-overlapping segments are never compacted, since a batch only reads those near its own range.
    """
    segments_by_level = defaultdict(list)
    for seg in segments:
        segments_by_level[seg.level].append(seg)
    for level_segments in segments_by_level.values():
        overlapping = [
            seg
            for seg in level_segments
            if seg.first <= level_segments[-1].last
            and seg.last >= level_segments[-1].first
        ]
        if len(overlapping) >= MERGE_EVERY:
            return overlapping
    return []


def _merge_segments(segments: Iterable[_Segment], folder: str) -> _Segment:
    min_values, max_values, row_counts, _, levels = zip(*segments)
    return _Segment(
        min(min_values), max(max_values), sum(row_counts), folder, levels[0] + 1
    )


def _needs_compaction(whole: _Segment, *deltas: _Segment) -> bool:
    return (
        len(deltas) >= MAX_VERSIONS or sum(delta.rows for delta in deltas) >= whole.rows
    )
