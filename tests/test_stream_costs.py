"""Check that micro-batch cost scales with batch size, not stream history, as measured by Spark's scan metrics."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bookfeed.sinks import periods
from bookfeed.sinks.commits import CommitLog
from bookfeed.sinks.periods import PeriodSpec, KeyedTable
from bookfeed.streaming import feed, journal
from tests.builders import revolut_line, export_file, exports, feed_row, purchase, table
from tests.helpers import (
    assert_same_rows,
    failing_write,
    collect_rows,
    get_scan_metrics,
)


def ticks(spark, *values):
    return spark.sql(
        f"SELECT explode(array({', '.join(map(str, values))})) AS tick"
    ).selectExpr("bigint(tick) tick")


def test_scan_cost_does_not_grow_with_batch_count(spark, run):
    tick_table = run.period_table("ticks", PeriodSpec.of_counter("tick", span=100))
    scan_metrics = {}
    for batch_id in range(51):
        batch_df = spark.range(batch_id * 10, batch_id * 10 + 12, numPartitions=1).toDF(
            "tick"
        )
        if batch_id in (1, 50):
            scan_metrics[batch_id] = get_scan_metrics(tick_table.near(batch_df))
        tick_table.append(batch_df, f"batch{batch_id}")
    assert scan_metrics == {1: (1, 12), 50: (1, 2)}


def test_late_rows_and_look_back_scan_only_matching_periods(spark, run, monkeypatch):
    monkeypatch.setattr(periods, "MAX_PERIODS", 8)
    tick_table = run.period_table("ticks", PeriodSpec.of_counter("tick", span=10))
    for batch_id, values in enumerate([(-15, 5, 25, 45), (71, 79), (85, 95), (105,)]):
        tick_table.append(ticks(spark, *values), f"batch{batch_id}")

    def read_near(*values, **options):
        return sorted(
            tick
            for (tick,) in collect_rows(
                tick_table.near(ticks(spark, *values), **options)
            )
        )

    assert read_near(45, 95, -15) == [-15, 45, 95] and get_scan_metrics(
        tick_table.near(ticks(spark, 45, 95))
    ) == (2, 2)
    assert (
        read_near(85) == [85] and read_near(95, before="batch2") == read_near(60) == []
    )
    assert read_near(91, look_back=12) == [71, 79, 85] and read_near(
        91, look_back=11
    ) == [85]


def test_tiered_compaction_of_hot_period_preserves_read_results(
    spark, run, monkeypatch
):
    monkeypatch.setattr(periods, "MERGE_EVERY", 3)
    tick_table = run.period_table("ticks", PeriodSpec.of_counter("tick", span=100))
    file_counts = []
    batches = [(batch_id, 99 - batch_id, 100 + batch_id) for batch_id in range(11)]
    for batch_id, values in enumerate(batches):
        tick_table.append(ticks(spark, *values), f"batch{batch_id}")
        file_counts.append(get_scan_metrics(tick_table.near(ticks(spark, 50)))[0])

    assert file_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 4, 3]
    assert get_scan_metrics(tick_table.near(ticks(spark, 105))) == (1, 1)
    for n_batches in (3, 4, 10, 11):
        actual_df = tick_table.near(
            ticks(spark, 50, 100, 199), before=f"batch{n_batches}"
        )
        assert_same_rows(
            collect_rows(actual_df),
            [(tick,) for values in batches[:n_batches] for tick in values],
        )
    assert tick_table.read().count() == 33


def test_failed_or_concurrent_compaction_does_not_duplicate_rows(
    spark, run, monkeypatch
):
    monkeypatch.setattr(periods, "MERGE_EVERY", 2)
    tick_table = run.period_table("ticks", PeriodSpec.of_counter("tick", span=100))
    original_add = CommitLog.add

    def append_batch(batch_id):
        tick_table.append(ticks(spark, batch_id, 99), f"batch{batch_id}")

    def add_after_concurrent_append(log, *args, **kwargs):
        monkeypatch.setattr(CommitLog, "add", original_add)
        append_batch(3)
        return original_add(log, *args, **kwargs)

    append_batch(0)
    append_batch(1)
    with failing_write("ticks"), pytest.raises(OSError):
        append_batch(2)
    monkeypatch.setattr(CommitLog, "add", add_after_concurrent_append)
    append_batch(2)
    assert ["merged_periods" in commit.notes for commit in tick_table.commits()] == [
        False,
        False,
        True,
        True,
    ]
    assert (
        sorted(tick for (tick,) in collect_rows(tick_table.near(ticks(spark, 99))))
        == [0, 1, 2, 3] + [99] * 4
    )


def test_batch_skips_parquet_pages_of_other_books_in_hot_period(
    spark, run, monkeypatch
):
    monkeypatch.setattr(periods, "MERGE_EVERY", 2)
    tick_table = run.period_table(
        "ticks", PeriodSpec.of_counter("tick", span=100), sorted_by="book_id"
    )
    for batch_id in range(3):
        batch_df = spark.range(50_000).selectExpr(
            f"id % 1000 * 3 + {batch_id} AS book_id", "id div 1000 AS tick"
        )
        tick_table.append(batch_df, f"batch{batch_id}")

    actual_df = tick_table.near(
        ticks(spark, 7).withColumn("book_id", F.explode(F.lit([4, 2900])))
    )
    n_files, n_rows = get_scan_metrics(actual_df)
    assert n_files == 2 and n_rows <= 2 * n_files * 2 * periods.ROWS_PER_PAGE
    assert_same_rows(
        collect_rows(actual_df),
        [(book_id, tick) for book_id in (4, 2900) for tick in range(50)],
    )


def test_upserts_keep_latest_row_and_rewrite_only_hot_periods(spark, run, monkeypatch):
    monkeypatch.setattr(periods, "MAX_VERSIONS", 3)
    state_table = KeyedTable(
        spark,
        f"{run.out}/state",
        PeriodSpec.of_counter("tick", span=10),
        ["tick", "key"],
    )
    idle_row = (50, "idle", 0)
    initial_rows = [idle_row, *((1, key, 0) for key in (None, *"acdefg"))]
    loads = [initial_rows, [(1, "a", 1)], [(1, None, 2)], [(1, "b", 3)], [(1, "b", 4)]]
    for load_id, rows in enumerate(loads):
        state_table.upsert(
            spark.createDataFrame(rows, "tick int, key string, value int").coalesce(1),
            f"load{load_id}",
        )

    assert_same_rows(
        collect_rows(state_table.current()),
        [idle_row, (1, "a", 1), (1, None, 2), (1, "b", 4), *initial_rows[3:]],
    )
    assert_same_rows(
        collect_rows(state_table.current(before="load2")),
        [idle_row, (1, "a", 1), (1, None, 0), *initial_rows[3:]],
    )
    assert get_scan_metrics(state_table.current(matching=ticks(spark, 1))) == (2, 9)
    assert [commit.notes["whole_periods"] for commit in state_table.commits()] == [
        [],
        [],
        [],
        [0],
        [],
    ]


def day(batch_id):
    return datetime(2020, 1, 10) + timedelta(days=61 * batch_id)


def feed_batch(batch_id):
    """Return a duplicate of the previous batch's new row, followed by one new row."""
    rows = enumerate([day(batch_id - 1), day(batch_id)], start=2 * batch_id)
    return [
        feed_row(
            n,
            batch_id,
            "Shop",
            "-5",
            time=str(time),
            received_at=day(batch_id),
            balance="0",
        )
        for n, time in rows
    ]


def postings_batch(batch_id):
    """Return the last posting of the entry started in the previous batch and the first posting of the next entry."""
    return [
        purchase(batch_id, "Shop", "Expenses:Food")[1],
        purchase(batch_id + 1, "Shop", "Expenses:Food")[0],
    ]


def export_batch(batch_id):
    lines = [
        revolut_line(day(n).date(), "Shop", "-1") for n in (batch_id - 1, batch_id)
    ]
    return [export_file(batch_id, lines, received_day=batch_id + 1)]


def to_revolut_exports(batch_df):
    return exports(batch_df.sparkSession, []).only("revolut").limited_to(batch_df)
