"""Backfill a backlog as if each file had been synced and appended in sequence, without looping over files.

Selecting the rows to book needs no replay: a missing csvid is booked by the first run that contains it. Most
counter-accounts need no replay either, because an entry votes for the account that is already top-ranked. Only
a transfer can change the top account, by voting in the lookup of the account on its other side. The few affected
payees are replayed together and corrected iteratively until the result converges.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.accounts import PLACEHOLDER_ACCOUNT
from bookfeed.operators.entries import explode_postings, with_counter_account
from bookfeed.operators.feed import find_unsynced_bookings
from bookfeed.operators.history import (
    ACCOUNT_PAYEE_KEYS,
    ROW_ID_KEYS,
    count_lookup_votes,
)
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.running import id_block, row_number, with_running_aggregates
from bookfeed.operators.votes import select_top_account, get_top_accounts_as_of
from bookfeed.storage import materialize

APPEND_ORDER_COLUMNS = ("run_no", "row_id")

_PAYEE_KEYS = ("book_id", "payee")


def _assign_run_numbers(feed: DataFrame) -> DataFrame:
    """Assign a ``run_no`` to each file of a book, ordered by the file's lowest ``row_id``."""
    runs = feed.groupBy("book_id", "file_id").agg(F.min("row_id").alias("first_row"))
    return with_running_aggregates(
        runs, ["book_id"], ["first_row"], id_block("first_row"), run_no=row_number()
    ).drop("first_row")


def _find_first_mismatches(entries: DataFrame, history_votes: DataFrame) -> DataFrame:
    """Find, per account and payee, the first run whose counter-account differs from the top account by prior votes."""
    postings = explode_postings(entries).select(
        *_PAYEE_KEYS,
        "account",
        F.col("row_id").alias("xact_id"),
        F.col("run_no").alias("turn"),
        F.array(*APPEND_ORDER_COLUMNS, F.col("pos").cast("bigint")).alias("place"),
    )
    new_votes = count_lookup_votes(postings, entries, "turn", order="place")
    run_zero = F.lit(0).cast("bigint")
    existing_votes = skew_safe_join(
        history_votes,
        entries.select(*ACCOUNT_PAYEE_KEYS).distinct(),
        ACCOUNT_PAYEE_KEYS,
        "left_semi",
    )
    existing_votes = existing_votes.withColumns(
        {"turn": run_zero, "first_id": F.array(run_zero, "first_id")}
    )

    queries = entries.select(
        *ACCOUNT_PAYEE_KEYS, F.col("run_no").alias("turn"), "counter_account"
    ).distinct()
    top_accounts = get_top_accounts_as_of(
        materialize(new_votes.unionByName(existing_votes)), queries, ACCOUNT_PAYEE_KEYS
    )
    mismatches = top_accounts.fillna(PLACEHOLDER_ACCOUNT, ["leader"]).filter(
        "leader <> counter_account"
    )
    return mismatches.groupBy(*ACCOUNT_PAYEE_KEYS).agg(
        F.min(F.struct("turn", "leader")).alias("mistake")
    )


def _resolve_counter_accounts(
    entries: DataFrame, history_votes: DataFrame
) -> DataFrame:
    """Correct the counter-accounts that entries from earlier runs would have changed.

    A correction applies from its run onward, since a new top account keeps its rank through its own entries' votes.
    Each iteration permanently fixes a payee's earliest mismatch, so the number of iterations is one more than the
    maximum number of top-account changes for any payee.
    """
    account_counts = entries.groupBy(*_PAYEE_KEYS).agg(
        F.count_distinct("acct").alias("accounts")
    )
    unresolved_payees = account_counts.filter("accounts > 1")
    resolved_dfs = []
    while True:
        resolved_dfs.append(
            skew_safe_join(entries, unresolved_payees, _PAYEE_KEYS, "left_anti")
        )
        entries = materialize(
            skew_safe_join(entries, unresolved_payees, _PAYEE_KEYS, "left_semi")
        )
        if (
            entries.isEmpty()
            or (
                mismatches := materialize(
                    _find_first_mismatches(entries, history_votes)
                )
            ).isEmpty()
        ):
            return reduce(DataFrame.unionByName, resolved_dfs, entries)
        correction = F.when(
            F.col("run_no") >= F.col("mistake.turn"), F.col("mistake.leader")
        )
        joined = skew_safe_join(entries, mismatches, ACCOUNT_PAYEE_KEYS, "left")
        entries = joined.withColumn(
            "counter_account", F.coalesce(correction, "counter_account")
        ).drop("mistake")
        unresolved_payees = mismatches.select(*_PAYEE_KEYS).distinct()


def replay_entries(feed: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the entries that syncing each book's files sequentially would append, each with its ``run_no``."""
    unsynced = materialize(
        skew_safe_join(
            find_unsynced_bookings(feed, journal),
            _assign_run_numbers(feed),
            ["book_id", "file_id"],
        )
    )
    first_runs = unsynced.groupBy(*ROW_ID_KEYS).agg(F.min("run_no").alias("run_no"))
    booked = skew_safe_join(unsynced, first_runs, [*ROW_ID_KEYS, "run_no"], "left_semi")
    history_votes = materialize(count_lookup_votes(journal, unsynced))
    return _resolve_counter_accounts(
        materialize(
            with_counter_account(
                booked, select_top_account(history_votes, ACCOUNT_PAYEE_KEYS)
            )
        ),
        history_votes,
    )
