"""Tests that closing the books preserves balances and sync results."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from bookfeed.jobs.closing import run_closing
from bookfeed.operators.consulting import ACCOUNT_PLACEHOLDER, Books
from bookfeed.sinks.run import Run
from bookfeed.storage import materialize
from tests.builders import CHECKING, SAVINGS, entry, table
from tests.helpers import assert_same_rows, failing_write, collect_rows

ACCOUNTS = [CHECKING, SAVINGS, "Assets:Bank", "Expenses:Food", "Expenses:Fun"]
PAYEES = ["Tea", "Cake", None]


@pytest.fixture(scope="module")
def journal(spark):
    """Build three years of entries in random date order, some with postings in two different years."""
    rng, postings = Random(0), []
    for xact_id in range(1, 200):
        legs = [
            (rng.choice(ACCOUNTS), rng.randint(-2, 2))
            for _ in range(rng.choice([2, 2, 3]))
        ]
        entry_kwargs = {
            "day": date(rng.randint(2022, 2024), 1, 1),
            "csvid": str(xact_id),
            "book_id": xact_id % 3,
        }
        postings += entry(xact_id, rng.choice(PAYEES), *legs, **entry_kwargs)
        if xact_id % 10 == 0:
            postings[-1] |= {"entry_date": date(2024, 6, 1), "commodity": None}
        if xact_id % 7 == 0:
            postings[-1]["payee"] = "Tea"
    return materialize(table(spark, "journal_postings", postings))


@pytest.fixture(scope="module")
def closed_twice(spark, journal, tmp_path_factory):
    run = Run.start(spark, str(tmp_path_factory.mktemp("closed")))
    live_df = run_closing(journal, date(2023, 1, 1), run).live()
    with failing_write("live"), pytest.raises(OSError):
        run_closing(live_df, date(2024, 1, 1), run)
    return run_closing(live_df, date(2024, 1, 1), run)


@pytest.mark.parametrize("pattern", [None, ACCOUNT_PLACEHOLDER, "ings?$"])
def test_sync_lookups_match_full_journal_without_reading_archive(
    spark, journal, closed_twice, pattern
):
    lookup_keys = [
        (n % 3, ACCOUNTS[n % 5], PAYEES[n % 2], str(n * 2)) for n in range(120)
    ]
    keys_df = materialize(
        spark.createDataFrame(
            lookup_keys, "book_id bigint, acct string, payee string, csvid string"
        )
    )
    closed_books = closed_twice.books()
    full_books = Books(journal)
    assert_same_rows(
        collect_rows(closed_books.lookup(keys_df, pattern)),
        collect_rows(full_books.lookup(keys_df, pattern)),
    )
    assert_same_rows(
        collect_rows(closed_books.missing(keys_df)),
        collect_rows(full_books.missing(keys_df)),
    )
    assert not any(
        "/archive/" in path
        for path in closed_books.postings.inputFiles()
        + closed_books.archived_ids.inputFiles()
    )


def test_each_posting_is_kept_once_and_each_book_starts_with_opening_balance(
    journal, closed_twice, run
):
    live_df = closed_twice.live()
    retained_df = live_df.filter("NOT is_opening").drop("is_opening")
    assert sorted(
        collect_rows(retained_df) + collect_rows(closed_twice.archive())
    ) == sorted(collect_rows(journal))
    first_postings_df = live_df.groupBy("book_id").agg(
        F.min_by(F.struct("is_opening", "entry_date"), "posting_id").alias("first")
    )
    assert collect_rows(first_postings_df, "first.*") == [(True, date(2024, 1, 1))] * 3
    assert live_df.select("posting_id").distinct().count() == live_df.count()
    assert_same_rows(
        collect_rows(closed_twice.summary()),
        collect_rows(run_closing(journal, date(2024, 1, 1), run).summary()),
    )


def test_closing_is_idempotent_and_rejects_earlier_cutoff(spark, journal, closed_twice):
    run = Run.start(spark, closed_twice.out)
    paths_before = sorted(Path(closed_twice.out).rglob("*"))
    run_closing(journal, date(2024, 1, 1), run)
    with pytest.raises(ValueError, match="closed before 2024-01-01 already"):
        run_closing(journal, date(2023, 7, 1), run)
    assert sorted(Path(closed_twice.out).rglob("*")) == paths_before
