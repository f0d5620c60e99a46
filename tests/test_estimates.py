"""Tests that compare approximate query results with exact values computed in plain Python."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bookfeed.operators.id_filter import IdBloomFilter
from bookfeed.operators.sketches import (
    estimate_distinct_payees,
    find_frequent_payees,
    build_monthly_payee_sketches,
)
from bookfeed.plans import estimates
from bookfeed.plans.feed_sql import FEED_ROWS
from tests.helpers import assert_same_rows, read_tables, collect_rows, run_sql
from tests.models.journal import Journal
from tests.models.results import group_by


@pytest.fixture(scope="module")
def tables(odd_folder):
    return read_tables(odd_folder)


@pytest.fixture(scope="module")
def expenses(tables):
    return [
        posting
        for posting in tables["journal_postings"]
        if posting["account"].startswith("Expenses:")
    ]


def test_low_cardinality_payee_counts_are_exact(spark, odd_folder, expenses):
    with_payee = [posting for posting in expenses if posting["payee"] is not None]
    groups = group_by(
        with_payee,
        lambda posting: (posting["account"], f"{posting['entry_date']:%Y%m}"),
    )
    groups |= group_by(with_payee, lambda posting: (posting["account"], "all"))
    expected = [
        (*key, len(group), len({posting["payee"] for posting in group}))
        for key, group in groups.items()
    ]
    assert_same_rows(
        collect_rows(estimates.approx_distinct_payees(spark, odd_folder)), expected
    )


def test_high_cardinality_payee_sketches_are_accurate_mergeable_and_ignore_duplicates(
    spark,
):
    journal_df = spark.range(300_000).selectExpr(
        "'Expenses:Food' AS account",
        "string(id % 150000) AS payee",
        "make_date(2024, id div 100000 + 1, 1) AS entry_date",
    )
    sketches_df = build_monthly_payee_sketches(journal_df)
    assert estimate_distinct_payees(
        sketches_df, "202402", "202402"
    ).first().payees == pytest.approx(100_000, rel=0.04)
    overall = estimate_distinct_payees(sketches_df).first().payees
    assert overall == pytest.approx(150_000, rel=0.04)
    assert (
        estimate_distinct_payees(
            build_monthly_payee_sketches(journal_df.union(journal_df).repartition(3))
        )
        .first()
        .payees
        == overall
    )


def test_quantiles_are_observed_amounts_within_one_percent_rank_error(
    spark, odd_folder, expenses
):
    spending = [
        posting
        for posting in expenses
        if posting["amount"] > 0 and posting["commodity"] is not None
    ]
    groups = group_by(
        spending, lambda posting: (posting["account"], posting["commodity"])
    )
    result = collect_rows(estimates.approx_amount_quantiles(spark, odd_folder))
    assert len(result) == len(groups)
    for account, commodity, n_postings, *quantiles in result:
        amounts = sorted(posting["amount"] for posting in groups[account, commodity])
        assert n_postings == len(amounts)
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((prob - 0.01) * n_postings), 1)
            max_rank = math.ceil((prob + 0.01) * n_postings)
            assert estimate in amounts[min_rank - 1 : max_rank]


def assert_heavy_hitters(result, exact_counts):
    total = exact_counts.total()
    estimated_counts = {payee: estimate for payee, estimate, _ in result}
    assert {row[2] for row in result} == {total}
    assert {
        payee for payee, count in exact_counts.items() if count >= 0.002 * total
    } <= estimated_counts.keys()
    for payee, estimate in estimated_counts.items():
        assert exact_counts[payee] >= 0.001 * total
        assert abs(estimate - exact_counts[payee]) <= 0.001 * total


def test_frequent_feed_payees_are_within_error_bounds(spark, odd_folder):
    _, payees = run_sql(
        odd_folder, f"SELECT payee FROM ({FEED_ROWS}) WHERE payee <> ''"
    )
    assert_heavy_hitters(
        collect_rows(estimates.approx_frequent_payees(spark, odd_folder)),
        Counter(row[0] for row in payees),
    )


def test_frequent_payees_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    feed_df = spark.range(200_000).selectExpr(
        "id AS row_id", "string(if(id % 2 = 0, -id, 200000 div id)) AS description"
    )
    exact_counts = Counter(str(200_000 // n if n % 2 else -n) for n in range(200_000))
    assert_heavy_hitters(collect_rows(find_frequent_payees(feed_df)), exact_counts)


def test_synced_id_prefilter_has_no_false_negatives(spark, odd_folder, tables):
    journal = Journal(tables["journal_postings"])
    book_id_by_row = {row["row_id"]: row["book_id"] for row in tables["statement_rows"]}
    result = collect_rows(estimates.synced_id_prefilter(spark, odd_folder))
    assert sorted(row[0] for row in result) == sorted(book_id_by_row)
    confusion_matrix = Counter(
        (journal.has(book_id_by_row[row_id], csvid), maybe_synced)
        for row_id, csvid, maybe_synced in result
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False]


def test_persisted_bloom_filter_is_compact_with_low_false_positive_rate(spark, run):
    ids_df = spark.range(400_000).selectExpr(
        "id % 3 AS book_id", "md5(string(id div 3)) AS csvid", "id % 2 = 0 AS synced"
    )
    journal_df = ids_df.filter("synced").selectExpr(
        "book_id", "array(named_struct('tag', 'csvid', 'val', csvid)) AS meta"
    )
    run.store("filter", IdBloomFilter.build(journal_df).as_table())
    assert (
        sum(path.stat().st_size for path in Path(run.out).rglob("*.parquet"))
        < 4 * 200_000
    )

    flagged_df = IdBloomFilter.from_table(run.table("filter").latest()).screen(ids_df)
    hit_rates = dict(
        collect_rows(
            flagged_df.groupBy("synced").agg(F.avg(F.col("maybe_synced").cast("int")))
        )
    )
    assert hit_rates[True] == 1
    assert hit_rates[False] < 0.015
