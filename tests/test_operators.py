"""Compare the generic operators with brute-force results on hot keys, long paths, cycles and ties."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bookfeed.operators import spellings
from bookfeed.operators.graphs import (
    compute_hop_distances,
    rank_linked_lists,
    with_connected_component,
)
from bookfeed.operators.journal_audit import group_linked_accounts
from bookfeed.operators.matching import match_manual_entries, match_own_transfers
from bookfeed.operators.running import (
    RunningAggregate,
    previous,
    row_number,
    with_running_aggregates,
    with_running_in_any_order,
)
from bookfeed.operators.spellings import find_one_edit_links, find_similar_known_payees
from tests.builders import CHECKING, entry, table
from tests.helpers import assert_same_rows, collect_rows, settings
from tests.models.results import components, is_one_edit_apart


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows share one key and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 31 END AS key"
    return (
        spark.range(-500, 1500)
        .selectExpr("id", key_expr, "nullif(hash(id) % 10, 3) AS value")
        .repartition(5)
    )


def test_blockwise_running_aggregates_match_window_functions(skewed):
    aggregates = {
        "place": row_number(),
        "total": RunningAggregate(F.sum, "value"),
        "low": RunningAggregate(F.min, "value", include_current=False),
        "before": previous(["id"], "value"),
    }
    actual_df = with_running_aggregates(
        skewed, ["key"], ["id"], F.floor(F.col("id") / 64), **aggregates
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.min("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag(F.struct("id", "value")).over(window),
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_number_with_arbitrary_ordering_matches_window_function(
    spark, skewed, keys
):
    order_by = [F.asc_nulls_last("value"), F.desc("id")]
    expected_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_df = with_running_in_any_order(
            skewed, keys, order_by, place=row_number()
        )
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_connected_components_handle_long_path_hub_and_random_edges(spark):
    rng = Random(5)
    path = rng.sample(range(300), 300)
    random_edges = [
        (rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(200)
    ]
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(300, 700)),
        *random_edges,
        *random_edges[:9],
    ]
    labelled_df = with_connected_component(
        spark.range(1010), "id", spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(
        collect_rows(labelled_df),
        [
            (node, min(group))
            for group in components(range(1010), edges)
            for node in group
        ],
    )


def test_hop_distances_count_large_clique_as_one_hop(spark):
    cliques = [
        [0, 1],
        [1, 2],
        range(2, 200),
        [199, 200],
        [0, 201],
        [201, 200],
        [300, 301],
    ]
    members = [
        (node, clique_id) for clique_id, clique in enumerate(cliques) for node in clique
    ]
    hops_df = compute_hop_distances(
        spark.createDataFrame([(0,)], "node int"),
        spark.createDataFrame(members, "node int, clique int"),
    )
    (expected,) = components(
        [0], (pair for clique in cliques for pair in combinations(clique, 2))
    )
    assert_same_rows(collect_rows(hops_df), expected.items())


def test_account_grouping_traverses_entire_long_chain(spark):
    accounts = [f"Assets:{n:02}" for n in range(8)]
    transfers = [
        *pairwise(accounts),
        *((account, "Assets:00") for account in ("Assets:00", "Income:Gift")),
    ] * 3
    postings = [
        p
        for n, pair in enumerate(transfers)
        for p in entry(n, "Move", *zip(pair, (1, -1)), csvid=str(n))
    ]
    groups_df = group_linked_accounts(table(spark, "journal_postings", postings))
    assert_same_rows(
        collect_rows(groups_df),
        [(1, account, "Assets:00", 8, hops) for hops, account in enumerate(accounts)],
    )


def test_list_ranking_ranks_chains_and_leaves_cycles_null(spark):
    chain = Random(2).sample(range(70), 70)
    cycle_edges = [(101, 102), (102, 101), (103, 104), (104, 105), (105, 103)]
    nodes = [*zip(chain, [None, *chain]), (100, None), *cycle_edges]
    ranked_df = rank_linked_lists(
        spark.createDataFrame(nodes, "node int, predecessor int")
    )
    chain_rows = [(node, chain[0], rank) for rank, node in enumerate(chain, start=1)]
    assert_same_rows(
        collect_rows(ranked_df),
        [*chain_rows, (100, 100, 1), *((node, None, None) for node, _ in cycle_edges)],
    )


def test_one_edit_links_yield_same_components_as_brute_force(spark):
    rng = Random(9)
    long_form = "".join(rng.choices("xyz", k=3000))
    forms = {"".join(rng.choices("ab🌿", k=rng.randint(6, 9))) for _ in range(900)}
    forms |= {
        long_form,
        long_form[:1500] + long_form[1501:],
        long_form[:-1] + "!",
        "!" + long_form[1:-1] + "?",
    }
    links_df = find_one_edit_links(
        spark.createDataFrame(
            [(1, form) for form in forms], "book_id bigint, form string"
        )
    )
    actual = [(left.form, right.form) for left, right in collect_rows(links_df)]
    expected = [pair for pair in combinations(forms, 2) if is_one_edit_apart(*pair)]
    assert all(is_one_edit_apart(*pair) for pair in actual)
    assert list(map(set, components(forms, actual))) == list(
        map(set, components(forms, expected))
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_similarity_search_miss_rate_is_bounded_for_salted_book(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(spellings, "FORMS_PER_SALT", 2)
    rng = Random(4)
    payees = sorted(
        {"".join(rng.choices("abcd", k=rng.randint(2, 9))) for _ in range(700)}
    )
    long_text = "".join(rng.choices("efghijklmnop", k=260))
    payees += [
        long_text[start : start + size]
        for size in (45, 52, 60, 97, 100, 150, 200)
        for start in (0, 1, 9)
    ]
    new, known = payees[::2], payees[1::2]
    trigrams = {
        payee: {payee[i : i + 3] for i in range(len(payee) - 2)} for payee in payees
    }
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / max(len(trigrams[a] | trigrams[b]), 1))
        for a in new
        for b in known
    )
    new_df, known_df = (
        spark.createDataFrame([(1, p) for p in side], "book_id bigint, payee string")
        for side in (new, known)
    )
    actual = collect_rows(
        find_similar_known_payees(new_df, known_df, threshold).drop("book_id")
    )
    expected = {pair for pair in pairs if pair[2] >= threshold}
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    missed = expected - set(actual)
    assert len(missed) <= 2 * spellings.MISS_RATE * len(expected) and all(
        similarity < 1 for *_, similarity in missed
    )


def mutual_best_matches(candidates):
    """Return the ``(left, right, cost)`` triples that are the lowest-cost match for both sides."""
    best_by_left, best_by_right = {}, {}
    for left, right, cost in sorted(candidates, key=lambda x: (x[2], x[0], x[1])):
        best_by_left.setdefault(left, (left, right, cost))
        best_by_right.setdefault(right, (left, right, cost))
    return set(best_by_left.values()) & set(best_by_right.values())


def test_transfer_matching_on_hot_amount_equals_brute_force(spark):
    rng = Random(6)
    start = datetime(2024, 1, 1)
    rows = [
        (
            n,
            1,
            rng.choice("AAAABC"),
            "EUR",
            rng.choice([-5, 5]),
            start + timedelta(rng.randrange(400), n % 2),
        )
        for n in range(900)
    ]
    schema = "row_id bigint, book_id bigint, acct string, currency string, amount int, completed_at timestamp_ntz"
    lags = (
        (a, b, (b[5] - a[5]).total_seconds())
        for a in rows
        for b in rows
        if a[4] < 0 < b[4] and a[2] != b[2]
    )
    expected = mutual_best_matches(
        (a[0], b[0], lag) for a, b, lag in lags if 0 <= lag <= 172_800
    )
    assert Counter(lag for *_, lag in expected)[172_800] > 0
    assert_same_rows(
        collect_rows(
            match_own_transfers(spark.createDataFrame(rows, schema)).drop(
                "book_id", "amount"
            )
        ),
        expected,
    )


def test_manual_entry_matching_on_hot_amount_equals_brute_force(spark):
    rng = Random(8)
    feed_dates, manual_dates = (
        [date(2024, 1, 1) + timedelta(rng.randrange(300)) for _ in range(150)]
        for _ in range(2)
    )
    movements_df = spark.createDataFrame(
        [(n, 1, CHECKING, "EUR", -4, 1, day) for n, day in enumerate(feed_dates)],
        "row_id bigint, book_id bigint, acct string, currency string, amount int, fee int, started_at date",
    )
    postings = [
        entry(n, "Shop", (CHECKING, "-5"), day=day)[0]
        for n, day in enumerate(manual_dates)
    ]
    gaps = (
        (n, p["posting_id"], abs((day - p["entry_date"]).days))
        for n, day in enumerate(feed_dates)
        for p in postings
    )
    matches_df = match_manual_entries(
        movements_df, table(spark, "journal_postings", postings)
    )
    assert_same_rows(
        collect_rows(matches_df),
        mutual_best_matches(gap for gap in gaps if gap[2] <= 3),
    )
