"""Check the physical plan properties that let the queries scale to large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from bookfeed.operators.entries import deduplicate_by_arrival
from bookfeed.operators.history import book_filter
from bookfeed.operators.joins import skew_safe_join
from bookfeed.plans import feed, journal, payees, reconcile, reports
from bookfeed.sources.exports import Exports, scan_exports
from bookfeed.sources.tables import read_journal
from tests.helpers import (
    NO_BROADCASTS,
    get_executed_plan,
    planned,
    settings,
    watched_writes,
)


@pytest.mark.parametrize(
    "query",
    [
        feed.pending_postings,
        feed.distinct_movements,
        journal.balance_assertion_check,
        journal.double_booked_transfers,
        payees.payee_lookup,
        payees.unknown_payee_backlog,
        reconcile.manual_entry_matches,
        reconcile.own_transfer_matches,
        reports.monthly_account_balances,
        reports.recurring_payments,
    ],
)
def test_plan_has_no_python_udf_cartesian_join_broadcast_or_single_partition(
    spark, sample_folder, query
):
    with settings(spark, NO_BROADCASTS):
        assert not re.findall(
            "Python|Arrow|Cartesian|Broadcast|SinglePartition",
            planned(query(spark, sample_folder)),
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_with_aggregate_splits_skewed_partition(spark, how):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), 1) AS key", "md5(string(id)) AS text"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCASTS | low_skew_thresholds):
        joined_df = skew_safe_join(
            skewed_df,
            skewed_df.groupBy("key").count().filter("count > 1"),
            ["key"],
            how,
        )
        checksums_df = joined_df.groupBy("key").agg(
            F.sum(F.hash("text")).alias("checksum")
        )
        assert "skew=true" in get_executed_plan(checksums_df.agg(F.max("checksum")))


def test_duplicate_bookings_are_dropped_before_shuffle(spark):
    duplicates_df = spark.range(9).selectExpr(
        "id % 2 AS book_id",
        "id % 3 AS csvid",
        "id AS received_at",
        "id AS file_id",
        "id AS row_no",
    )
    assert re.search(
        r"WindowGroupLimit .*Partial", planned(deduplicate_by_arrival(duplicates_df))
    )


def test_journal_scans_prune_unused_columns(spark, sample_folder):
    plan = planned(feed.pending_postings(spark, sample_folder))
    journal_scans = [
        scan
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        if re.search("account#|meta#", scan)
    ]
    scanned_columns = {
        column.split("#")[0] for scan in journal_scans for column in scan.split(",")
    }
    assert scanned_columns == {
        "posting_id",
        "book_id",
        "xact_id",
        "payee",
        "account",
        "meta",
    }


def test_account_filters_are_pushed_down_to_parquet(spark, sample_folder):
    assert "StringStartsWith(account,Expenses:Finance:)" in planned(
        reports.bank_fee_summary(spark, sample_folder)
    )


@pytest.mark.parametrize(
    ("query", "journal_scans", "exchanges"),
    [
        (payees.payee_lookup, 2, 6),
        (payees.related_postings, 3, 6),
        (feed.pending_postings, 2, 10),
        (payees.lookup_drift, 2, 9),
    ],
)
def test_lookup_stays_within_scan_and_shuffle_limits(
    spark, sample_folder, query, journal_scans, exchanges
):
    with settings(
        spark, NO_BROADCASTS | {"spark.sql.maxMetadataStringLength": "1000"}
    ), watched_writes() as written_dfs:
        result_df = query(spark, sample_folder)
        plan = "".join(map(planned, [*written_dfs, result_df]))
    assert (
        plan.count("journal_postings.parquet") <= journal_scans
        and plan.count("Exchange ") <= exchanges
    )


def test_postings_are_shuffled_by_entry_or_pre_aggregated(spark, sample_folder):
    with settings(spark, NO_BROADCASTS):
        stages = planned(payees.payee_lookup(spark, sample_folder)).split("Exchange ")[
            1:
        ]
    scan_stages = [
        stage.partition("FileScan")[0] for stage in stages if "FileScan" in stage
    ]
    assert scan_stages and all(
        "xact_id" in stage.splitlines()[0] or "Aggregate" in stage
        for stage in scan_stages
    )


def test_filter_for_few_books_is_pushed_down_without_join_or_shuffle(
    spark, sample_folder
):
    with settings(spark, NO_BROADCASTS):
        filtered_df = read_journal(spark, sample_folder).filter(
            book_filter(spark.range(1, 3).toDF("book_id"))
        )
        assert not re.search(
            "Join|Exchange", planned(filtered_df)
        ) and "LessThanOrEqual(book_id,2)" in planned(filtered_df)
    assert sorted(filtered_df.select("book_id").distinct().collect()) == [(1,), (2,)]


def test_raw_bytes_of_all_layouts_are_scanned_once_without_python_udfs(
    spark, sample_folder
):
    plan = planned(scan_exports(Exports.read(spark, sample_folder)).rows)
    assert len(re.findall(r"FileScan parquet \[[^\]]*body#", plan)) == 1
    assert not re.findall("EvalPython|MapInArrow", plan)
