"""Find the most frequent account per group, breaking ties by first occurrence.

Counting and selection are plain aggregations with map-side partials, so a payee's history is never collected into a list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.operators.running import (
    RunningAggregate,
    id_block,
    with_running_aggregates,
)

# Optional weight column: the number of identical votes that an input row represents.
VOTE_WEIGHT_COLUMN = "stands_for"


def standing() -> Column:
    """Return a sort key that ranks each ``account`` by descending votes, then by first occurrence."""
    return F.struct(F.negative("votes").alias("deficit"), "first_id", "account")


def count_votes(
    df: DataFrame, keys: Sequence[str], order: str = "posting_id"
) -> DataFrame:
    """Count ``votes`` per group and ``account``, keeping the minimum ``order`` value as ``first_id``."""
    votes = (
        F.sum(F.coalesce(VOTE_WEIGHT_COLUMN, F.lit(1)))
        if VOTE_WEIGHT_COLUMN in df.columns
        else F.count("*")
    )
    return df.groupBy(*keys, "account").agg(
        votes.alias("votes"), F.min(order).alias("first_id")
    )


def merge_vote_counts(vote_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial vote counts into one row per group and account."""
    return vote_counts.groupBy(*keys, "account").agg(
        F.sum("votes").alias("votes"), F.min("first_id").alias("first_id")
    )


def select_top_account(vote_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's top-ranked ``counter_account``, its ``votes`` and the ``total`` of all votes."""
    return vote_counts.groupBy(*keys).agg(
        F.min(standing())["account"].alias("counter_account"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total"),
    )


def most_frequent_account(
    df: DataFrame, keys: Sequence[str], order: str = "posting_id"
) -> DataFrame:
    """Return each group's most frequent ``account``, using :func:`count_votes` and :func:`select_top_account`."""
    return select_top_account(count_votes(df, keys, order), keys)


def get_top_accounts_as_of(
    vote_counts: DataFrame,
    lookups: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the point-in-time top account for each lookup row, counting only votes with a strictly lower ``turn``.

    Both inputs have a sequence column ``turn``; ``vote_counts`` may have any number of rows per turn and account.
    The result is ``lookups`` plus ``leader`` (null without earlier votes) and ``history``, the number of earlier votes.

    An account's sort key never increases, so the top account is the running minimum of the sort keys across all
    accounts. This takes two passes of running aggregates instead of a join against the full history.
    ``num_partitions`` is passed to :func:`~bookfeed.operators.running.with_running_aggregates`.
    """
    block = id_block("turn")
    sort_keys = with_running_aggregates(
        vote_counts.withColumn("cast", F.col("votes")),
        [*keys, "account"],
        ["turn"],
        block,
        num_partitions,
        votes=RunningAggregate(F.sum, "votes"),
        first_id=RunningAggregate(F.min, "first_id"),
    ).select(*keys, "turn", "cast", standing().alias("standing"))
    with_top_account = with_running_aggregates(
        lookups.unionByName(sort_keys, allowMissingColumns=True),
        keys,
        ["turn", F.asc_nulls_first("cast")],
        block,
        num_partitions,
        leader=RunningAggregate(F.min, "standing"),
        history=RunningAggregate(F.sum, "cast"),
    )
    return with_top_account.filter(F.isnull("cast")).select(
        *lookups.columns,
        F.col("leader.account").alias("leader"),
        F.coalesce("history", F.lit(0)).alias("history")
    )
