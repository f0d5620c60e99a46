"""Reconstruct the order of statement rows that have a date but no time, using their running balances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.numbers import MONEY_TYPE
from bookfeed.operators.bookings import net_amount
from bookfeed.operators.graphs import rank_linked_lists
from bookfeed.operators.history import ACCOUNT_KEYS
from bookfeed.operators.joins import skew_safe_join
from bookfeed.storage import materialize

_BALANCE_LEVEL_KEYS = (*ACCOUNT_KEYS, "level")
# Enough to cover a row's match, a second match that would make the link ambiguous, and the row itself.
_MAX_ROWS_PER_LEVEL = 3


def _top_rows_per_level(
    df: DataFrame, level: Column, order: Column, role: str
) -> DataFrame:
    row_num = F.row_number().over(
        Window.partitionBy(*_BALANCE_LEVEL_KEYS).orderBy(order, "csvid")
    )
    ranked = (
        df.withColumn("level", level)
        .withColumn("place", row_num)
        .filter(F.col("place") <= _MAX_ROWS_PER_LEVEL)
    )
    return ranked.select(
        *_BALANCE_LEVEL_KEYS,
        F.col("csvid").alias(role),
        F.col("entry_date").alias(f"{role}_date"),
    )


def _find_unambiguous_links(df: DataFrame) -> DataFrame:
    """Find pairs where ``later`` is the only possible successor of ``earlier`` and has no other possible predecessor.

    Rows are joined on a balance *level*: the closing balance of one and the opening balance of the other. A row's
    candidate successors are the latest rows that open at that level, and its candidate predecessors are the earliest
    that close at it. The three latest and three earliest rows therefore determine every link exactly, no matter how
    often an account returns to the same balance.
    """
    predecessors = _top_rows_per_level(
        df, F.col("balance"), F.asc("entry_date"), "earlier"
    )
    successors = _top_rows_per_level(
        df, F.col("opening"), F.desc("entry_date"), "later"
    )
    pairs = predecessors.join(successors, list(_BALANCE_LEVEL_KEYS)).filter(
        "earlier <> later AND earlier_date <= later_date"
    )
    candidate_counts = [
        F.count("*").over(Window.partitionBy(*_BALANCE_LEVEL_KEYS, role))
        for role in ("earlier", "later")
    ]
    return (
        pairs.withColumn("choices", F.greatest(*candidate_counts))
        .filter("choices = 1")
        .select(*ACCOUNT_KEYS, "earlier", "later")
    )


def build_balance_chains(bookings: DataFrame) -> DataFrame:
    """Return each distinct booking with its chain's ``head_csvid``, its position (``place``) and the ``chain_length``.

    A row can follow another row of the same account if it opens at that row's balance and isn't dated earlier.
    Only links that are unambiguous in both directions are used. Rows in a cycle get nulls.
    """
    opening_balance = (
        (F.col("balance") - net_amount()).cast(MONEY_TYPE).alias("opening")
    )
    distinct_bookings = materialize(
        bookings.select(
            *ACCOUNT_KEYS, "csvid", "entry_date", "balance", opening_balance
        ).distinct()
    )
    links = _find_unambiguous_links(distinct_bookings).withColumnRenamed(
        "later", "csvid"
    )
    nodes = distinct_bookings.join(links, [*ACCOUNT_KEYS, "csvid"], "left").select(
        F.struct(*ACCOUNT_KEYS, "csvid").alias("node"),
        F.when(
            F.isnotnull("earlier"),
            F.struct(*ACCOUNT_KEYS, F.col("earlier").alias("csvid")),
        ).alias("predecessor"),
    )
    ranked = rank_linked_lists(nodes)
    chain_lengths = ranked.groupBy("head").agg(F.max("place").alias("chain_length"))
    return skew_safe_join(ranked, chain_lengths, ["head"]).select(
        "node.*", F.col("head.csvid").alias("head_csvid"), "place", "chain_length"
    )
