"""Tests for sync lookups under data skew: one book holds a third of the postings and broadcast joins are disabled."""

import re

import pytest
from pyspark.sql import functions as F

from bookfeed.operators import buckets
from bookfeed.operators.consulting import ACCOUNT_PLACEHOLDER, Books
from bookfeed.operators.history import (
    ACCOUNT_PAYEE_KEYS,
    book_filter,
    get_lookup_votes,
    build_payee_lookup,
)
from bookfeed.operators.key_filter import MAX_RANGES, build_bloom_predicate
from bookfeed.storage import materialize
from tests.builders import CHECKING
from tests.helpers import (
    NO_BROADCASTS,
    assert_same_rows,
    planned,
    collect_rows,
    get_scan_metrics,
    settings,
)


@pytest.fixture(scope="module", autouse=True)
def no_broadcasts(spark):
    with settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture(scope="module")
def journal(spark):
    postings_df = spark.range(60_000).selectExpr(
        "id AS posting_id", "id div 2 AS xact_id"
    )
    return materialize(
        postings_df.selectExpr(
            "*",
            "if(xact_id % 3 = 0, 0, 1 + xact_id % 200) AS book_id",
            "concat('Shop ', xact_id % 11) AS payee",
            f"if(posting_id % 2 = 0, '{CHECKING}', concat('Expenses:', xact_id % 7)) AS account",
            "array(named_struct('tag', 'csvid', 'val', string(xact_id))) AS meta",
        )
    )


@pytest.fixture(scope="module")
def rows(spark):
    columns = (
        "id % 50 * 4 AS book_id",
        f"'{CHECKING}' AS acct",
        "concat('Shop ', id % 13) AS payee",
        "string(id) csvid",
    )
    return materialize(spark.range(300).selectExpr(*columns))


@pytest.mark.parametrize("n_keys", [0, 1, 40, 20_000])
def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, n_keys):
    df = spark.range(-50_000, 50_000).selectExpr(
        "id AS book_id", "nullif(string(id % 3), '0') AS payee"
    )
    is_target = F.pmod(F.col("book_id") * 7919, F.lit(100_000)) < n_keys
    keys_df = df.filter(is_target).withColumn("book_id", F.col("book_id").cast("int"))
    match_counts = dict(
        df.filter(build_bloom_predicate(keys_df, ["book_id", "payee"]))
        .groupBy(is_target)
        .count()
        .collect()
    )
    assert match_counts.get(True, 0) == n_keys and match_counts.get(False, 0) < 1000


def test_saturated_key_filter_has_bounded_size_and_no_false_negatives(spark):
    keys_df = spark.range(0, 100_000, 2).toDF("book_id")
    predicate = build_bloom_predicate(keys_df, ["book_id"], max_words=4)
    assert keys_df.filter(predicate).count() == 50_000 and len(str(predicate)) < 2000


def test_key_filter_ranges_cover_sparse_and_extreme_keys(spark):
    ids = [-(2**63), 2**63 - 1, *(n**3 for n in range(-MAX_RANGES, MAX_RANGES))]
    keys_df = spark.createDataFrame([(n,) for n in ids], "book_id bigint").coalesce(1)
    assert keys_df.filter(book_filter(keys_df)).count() == len(ids)


@pytest.mark.parametrize(
    "wanted", ["book_id IS NULL", "book_id IS NULL OR book_id = 7", "book_id = 7"]
)
def test_key_filter_matches_null_key_only_when_requested(spark, wanted):
    df = spark.range(20, numPartitions=1).selectExpr("nullif(id, 3) AS book_id")
    assert collect_rows(df.filter(book_filter(df.filter(wanted)))) == collect_rows(
        df.filter(wanted)
    )


def test_bucket_count_scales_with_load_size(spark, run, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100)
    bucketed_table = run.table("numbers", by_book=True)
    book_df = spark.range(7, 8).toDF("book_id")
    loads = [
        bucketed_table.append(spark.range(size).toDF("book_id"), f"of{size}")
        for size in (200, 3000)
    ]
    assert [len(load.inputFiles()) for load in loads] == [8, 32]
    n_files, n_rows = get_scan_metrics(bucketed_table.read(books=book_df))
    assert (
        n_files == 2
        and n_rows < 200
        and bucketed_table.read(books=book_df).filter("book_id = 7").count() == 2
    )


@pytest.mark.parametrize("pattern", [None, ACCOUNT_PLACEHOLDER, "checking"])
def test_no_shuffle_on_book_id_alone_and_votes_are_aggregated_before_joins(
    journal, rows, pattern
):
    books = Books(journal)
    lookup_plan = planned(books.lookup(rows, pattern))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)", lookup_plan + planned(books.missing(rows))
    )
    assert shuffles and all(
        set(re.findall(r"([a-z]+_?[a-z]+)#", keys)) - {"book_id"} for keys in shuffles
    )
    after_entry_shuffle = lookup_plan.partition("Window ")[0].rpartition("Exchange ")[2]
    assert "partial_count" in after_entry_shuffle and "Join" not in after_entry_shuffle


def test_skewed_book_is_distributed_evenly_across_partitions(spark, journal, rows):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        votes_df = get_lookup_votes(journal.filter(book_filter(rows)))
        partition_sizes = [
            count
            for _, count in votes_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        len(partition_sizes) == 50
        and max(partition_sizes) < 1.3 * sum(partition_sizes) / 50
    )


def test_key_filters_do_not_change_results(journal, rows):
    books = Books(journal)
    keys_df = rows.select(*ACCOUNT_PAYEE_KEYS).distinct()
    assert_same_rows(
        collect_rows(books.lookup(rows)),
        collect_rows(
            build_payee_lookup(journal).join(keys_df, list(ACCOUNT_PAYEE_KEYS))
        ),
    )
    synced_ids = set(collect_rows(journal, "book_id", F.col("meta")[0]["val"]))
    expected = [
        row for row in collect_rows(rows, "book_id", "csvid") if row not in synced_ids
    ]
    assert_same_rows(collect_rows(books.missing(rows), "book_id", "csvid"), expected)
    assert len(expected) < rows.count()
