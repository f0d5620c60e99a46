"""Journal consistency checks: unbalanced entries, balance assertions and duplicates from overlapping syncs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.accounts import is_own_account
from bookfeed.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from bookfeed.operators.graphs import compute_hop_distances, with_connected_component
from bookfeed.operators.history import (
    ENTRY_KEYS,
    ROW_ID_KEYS,
    filter_synced_postings,
    with_csvid,
)
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.running import (
    RunningAggregate,
    id_block,
    previous,
    with_running_aggregates,
)
from bookfeed.storage import materialize

# Running balances are computed per combination of these keys.
BALANCE_KEYS = ("book_id", "account", "commodity")


def find_unbalanced_entries(journal: DataFrame) -> DataFrame:
    """Find each entry and commodity whose postings don't sum to zero."""
    totals = journal.groupBy(*ENTRY_KEYS, "commodity").agg(
        sum_money("amount").alias("imbalance"),
        F.count("*").alias("postings"),
        F.min("posting_id").alias("first_posting_id"),
    )
    return totals.filter(F.col("imbalance") != 0)


def compute_assertion_drift(
    postings: DataFrame, opening_balances: DataFrame | None = None
) -> DataFrame:
    """Compute the ``running`` balance, ``drift`` and ``previous_drift`` for each posting with a balance assertion.

    Drift is the asserted balance minus the running balance in journal order; an assertion never resets the balance.
    To resume from earlier postings, pass ``opening_balance`` and ``opening_drift`` per :data:`BALANCE_KEYS`.
    """
    order_cols = ["posting_id"]
    block = id_block("posting_id")
    projected = postings.select(*BALANCE_KEYS, "posting_id", "amount", "asserted")
    running_totals = with_running_aggregates(
        projected,
        BALANCE_KEYS,
        order_cols,
        block,
        running=RunningAggregate(F.sum, "amount"),
    )
    assertions = running_totals.filter(F.isnotnull("asserted"))
    if opening_balances is None:
        assertions = assertions.withColumns(
            {"opening_balance": F.lit(0), "opening_drift": F.lit(0)}
        )
    else:
        assertions = skew_safe_join(assertions, opening_balances, BALANCE_KEYS, "left")

    running_balance = (F.col("running") + F.zeroifnull("opening_balance")).cast(
        MONEY_TOTAL_TYPE
    )
    drifts = assertions.withColumns(
        {
            "running": running_balance,
            "drift": (F.col("asserted") - running_balance).cast(MONEY_TOTAL_TYPE),
        }
    )
    lagged = with_running_aggregates(
        drifts, BALANCE_KEYS, order_cols, block, before=previous(order_cols, "drift")
    )
    previous_drift = F.coalesce("before.drift", "opening_drift", F.lit(0)).cast(
        MONEY_TOTAL_TYPE
    )
    return lagged.select(
        *BALANCE_KEYS,
        "posting_id",
        "running",
        "drift",
        previous_drift.alias("previous_drift"),
    )


def find_duplicate_entries(journal: DataFrame) -> DataFrame:
    """Find entries whose csvids all occur in earlier entries, with the earliest of those as ``kept_xact_id``."""
    entries = journal.groupBy(*ENTRY_KEYS).agg(
        F.min("posting_id").alias("start"), F.count("*").alias("postings")
    )
    entry_csvids = (
        filter_synced_postings(journal)
        .select(*ENTRY_KEYS, "csvid")
        .join(entries, list(ENTRY_KEYS))
    )
    first_occurrences = entry_csvids.groupBy(*ROW_ID_KEYS).agg(
        F.min(F.struct("start", "xact_id")).alias("first_holder")
    )
    return (
        skew_safe_join(entry_csvids, first_occurrences, ROW_ID_KEYS)
        .groupBy(*ENTRY_KEYS, "postings")
        .agg(
            F.min_by("first_holder.xact_id", "first_holder.start").alias(
                "kept_xact_id"
            ),
            F.bool_and(F.col("first_holder.start") < F.col("start")).alias(
                "adds_nothing"
            ),
        )
        .filter("adds_nothing")
        .select(*ENTRY_KEYS, "kept_xact_id", "postings")
    )


def _find_one_sided_transfers(journal: DataFrame) -> DataFrame:
    """Find two-posting entries that transfer money between own accounts and were synced from exactly one of them."""
    leg = F.struct(
        "account",
        "commodity",
        "amount",
        "entry_date",
        F.isnotnull("csvid").alias("synced"),
    )
    on_own_account = is_own_account("account")
    # Filter on cheap counts first, which rules out nearly all entries before posting details are aggregated.
    counts = journal.groupBy(*ENTRY_KEYS).agg(
        F.count("*").alias("postings"), F.count_if(on_own_account).alias("own")
    )
    internal_postings = journal.filter(on_own_account).join(
        counts.filter("postings = 2 AND own = 2"), list(ENTRY_KEYS), "left_semi"
    )
    legs = with_csvid(internal_postings).groupBy(*ENTRY_KEYS)
    legs = legs.agg(
        F.min_by(leg, "amount").alias("source"), F.max_by(leg, "amount").alias("target")
    )
    return legs.filter(
        "target.amount > 0 AND source.amount = -target.amount AND source.commodity = target.commodity"
        " AND source.account <> target.account AND source.synced <> target.synced"
    ).select(
        *ENTRY_KEYS,
        F.col("source.account").alias("from_account"),
        F.col("target.account").alias("to_account"),
        "target.commodity",
        "target.amount",
        F.col("source.entry_date").alias("day"),
        F.col("source.synced").alias("from_sender"),
    )


def find_double_booked_transfers(journal: DataFrame, max_days: int = 2) -> DataFrame:
    """Find pairs of entries for the same transfer, one synced from the sending and one from the receiving account.

    The day is part of the join key, so the join produces no rows that have to be filtered out afterwards.
    """
    transfers = _find_one_sided_transfers(journal)
    nearby_days = F.explode(
        F.sequence(F.date_sub("day", max_days), F.date_add("day", max_days))
    )
    sent = (
        transfers.filter("from_sender")
        .withColumnRenamed("xact_id", "out_xact_id")
        .withColumn("day", nearby_days)
    )
    received = transfers.filter("NOT from_sender").withColumnRenamed(
        "xact_id", "in_xact_id"
    )
    pairs = sent.join(
        received,
        ["book_id", "from_account", "to_account", "commodity", "amount", "day"],
    )
    return pairs.select(
        "book_id", "out_xact_id", "in_xact_id", "from_account", "to_account", "amount"
    )


def group_linked_accounts(journal: DataFrame) -> DataFrame:
    """Group synced accounts into connected components by shared entries, adding ``root``, ``members`` and ``hops``."""
    account_keys = ["book_id", "account"]
    synced_accounts = materialize(
        filter_synced_postings(journal).select(*account_keys).distinct()
    )
    # Entries with the same accounts produce the same edges, so deduplicate the journal by account set first.
    account_sets = journal.groupBy(*ENTRY_KEYS).agg(
        F.sort_array(F.collect_set("account")).alias("accounts")
    )
    clique_id = F.unhex(F.sha2(F.to_json(F.struct("book_id", "accounts")), 256)).alias(
        "clique"
    )
    members = (
        account_sets.drop("xact_id")
        .distinct()
        .select(clique_id, "book_id", F.explode("accounts").alias("account"))
    )
    synced_members = skew_safe_join(
        members, synced_accounts, account_keys, "left_semi"
    ).select("clique", F.struct(*account_keys).alias("node"))
    clique_window = Window.partitionBy("clique")
    with_clique_stats = synced_members.withColumns(
        {
            "first": F.min("node").over(clique_window),
            "size": F.count("*").over(clique_window),
        }
    )
    memberships = materialize(with_clique_stats.filter("size > 1").drop("size"))

    nodes = with_connected_component(
        synced_accounts.select(F.struct(*account_keys).alias("node")),
        "node",
        memberships.select("node", "first"),
    )
    component_sizes = nodes.groupBy("component").agg(F.count("*").alias("members"))
    hop_distances = compute_hop_distances(
        component_sizes.select(F.col("component").alias("node")), memberships
    )
    joined = skew_safe_join(nodes, component_sizes, ["component"]).join(
        hop_distances, "node"
    )
    return joined.select(
        "node.*", F.col("component.account").alias("root"), "members", "hops"
    )
