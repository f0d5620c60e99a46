"""Streaming jobs on postings as they are appended to the journals, in ``posting_id`` order.

State is stored in keyed tables and updated with joins. Per-key streaming state would route all postings of a
hot account through a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookfeed.functions.accounts import is_own_account, account_hierarchy
from bookfeed.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from bookfeed.operators.history import (
    ACCOUNT_KEYS,
    ACCOUNT_PAYEE_KEYS,
    ENTRY_KEYS,
    in_entry,
    get_own_accounts,
)
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.journal_audit import BALANCE_KEYS, compute_assertion_drift
from bookfeed.operators.votes import select_top_account, merge_vote_counts, count_votes
from bookfeed.sinks.periods import PeriodSpec, KeyedTable
from bookfeed.sinks.run import Run
from bookfeed.sinks.tables import StoredTable
from bookfeed.storage import materialize
from bookfeed.streaming.batches import start_runs


def alerts_table(spark: SparkSession, out: str) -> StoredTable:
    """Return the table of all balance assertion alerts raised so far."""
    return StoredTable(spark, f"{out}/alerts")


def lookup_table(spark: SparkSession, out: str) -> KeyedTable:
    """Return the payee lookup table built from all postings so far."""
    return KeyedTable(spark, f"{out}/lookup", PeriodSpec.of_books(), ACCOUNT_PAYEE_KEYS)


def _raise_alerts(postings: DataFrame, run: Run) -> None:
    zero_drift = F.lit(0).cast(MONEY_TOTAL_TYPE).alias("opening_drift")
    balance_deltas = postings.groupBy(*BALANCE_KEYS).agg(
        sum_money("amount").alias("opening_balance"), zero_drift
    )
    holdings_table = run.keyed_table("holdings", BALANCE_KEYS)
    opening = materialize(
        holdings_table.current(
            balance_deltas.schema,
            before=run.load,
            matching=postings.select(*BALANCE_KEYS),
        )
    )

    alert_type = (
        F.when(F.col("previous_drift") == 0, "broken")
        .when(F.col("drift") == 0, "repaired")
        .otherwise("shifted")
    )
    drift_changes = (
        compute_assertion_drift(postings, opening)
        .filter("drift <> previous_drift")
        .withColumn("alert", alert_type)
    )
    alerts = alerts_table(run.spark, run.out).append(drift_changes, run.load)

    # A holding's drift deltas sum to its latest drift, just as its amounts sum to its balance.
    drift_deltas = alerts.select(
        *BALANCE_KEYS, (F.col("drift") - F.col("previous_drift")).alias("opening_drift")
    )
    combined = opening.unionByName(balance_deltas).unionByName(
        drift_deltas, allowMissingColumns=True
    )
    closing = combined.groupBy(*BALANCE_KEYS).agg(
        *(sum_money(name).alias(name) for name in ("opening_balance", "opening_drift"))
    )
    holdings_table.upsert(closing, run.load)


def start_assertion_alerts(
    postings: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Append to :func:`alerts_table` whenever a balance assertion is ``broken``, ``shifted`` or ``repaired``."""
    return start_runs(
        postings.select(*BALANCE_KEYS, "posting_id", "amount", "asserted"),
        out,
        _raise_alerts,
        interval,
    )


def _count_new_votes(new_postings: DataFrame, prior_postings: DataFrame) -> DataFrame:
    """Count the votes that a batch adds to the lookup, including for entries started in earlier batches.

    A posting votes for an ``acct`` once both have appeared in its entry, so a vote is new if either one is new.
    Votes are counted for all parents of own accounts, since a parent may get its first posting much later.
    """
    prior_entry_postings = prior_postings.join(
        new_postings.select(*ENTRY_KEYS), list(ENTRY_KEYS), "left_semi"
    )
    postings = new_postings.withColumn("is_new", F.lit(True)).unionByName(
        prior_entry_postings.withColumn("is_new", F.lit(False))
    )
    postings = postings.withColumn(
        "is_on",
        F.filter(account_hierarchy("account"), lambda acct: is_own_account(acct)),
    )
    with_entry_accounts = postings.withColumns(
        {
            "touched": F.flatten(in_entry("is_on")),
            "before": F.flatten(in_entry(F.expr("if(is_new, NULL, is_on)"))),
        }
    )
    votes = with_entry_accounts.filter(F.isnotnull("payee")).withColumn(
        "acct", F.explode(F.array_except("touched", "is_on"))
    )
    return count_votes(
        votes.filter("is_new OR NOT array_contains(before, acct)"), ACCOUNT_PAYEE_KEYS
    )


def _update_lookup(batch: DataFrame, run: Run) -> None:
    """Update the lookup. Vote counts are pre-aggregated, so a batch reads only those of its payees and new accounts."""
    postings_table = run.period_table("postings", PeriodSpec.of_counter("xact_id"))
    new_postings = postings_table.append(batch, run.load)
    new_counts = materialize(
        _count_new_votes(
            new_postings, postings_table.near(new_postings, before=run.load)
        )
    )

    counts_table = run.keyed_table("tallies", [*ACCOUNT_PAYEE_KEYS, "account"])
    existing_counts = counts_table.current(
        new_counts.schema,
        before=run.load,
        matching=new_counts.select(*ACCOUNT_PAYEE_KEYS),
    )
    merged_counts = materialize(
        merge_vote_counts(new_counts.unionByName(existing_counts), ACCOUNT_PAYEE_KEYS)
    )
    counts_table.upsert(merged_counts, run.load)

    batch_accounts = get_own_accounts(new_postings)
    accounts_table = run.keyed_table("accounts", ACCOUNT_KEYS)
    known_accounts = accounts_table.near(
        new_postings, batch_accounts.schema, before=run.load
    )
    new_accounts = materialize(
        skew_safe_join(batch_accounts, known_accounts, ACCOUNT_KEYS, "left_anti")
    )
    accounts_table.upsert(new_accounts, run.load)

    # Update payees that received votes on a known account, and insert all payees of a new account.
    affected_counts = skew_safe_join(
        merged_counts, known_accounts, ACCOUNT_KEYS, "left_semi"
    )
    affected_counts = affected_counts.unionByName(
        counts_table.current(new_counts.schema, matching=new_accounts)
    )
    lookup_table(run.spark, run.out).upsert(
        select_top_account(affected_counts, ACCOUNT_PAYEE_KEYS), run.load
    )


def start_payee_lookup(
    postings: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally maintain :func:`lookup_table` to match a full recomputation, writing only changed rows."""
    return start_runs(
        postings.select(*ENTRY_KEYS, "posting_id", "payee", "account"),
        out,
        _update_lookup,
        interval,
    )
