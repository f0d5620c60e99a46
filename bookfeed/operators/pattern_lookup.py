"""Payee lookups over all accounts that match a regex or substring, ignoring ASCII case."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.text import ascii_lower
from bookfeed.operators.history import (
    ACCOUNT_KEYS,
    ACCOUNT_PAYEE_KEYS,
    ENTRY_KEYS,
    in_entry,
)
from bookfeed.operators.joins import skew_safe_join, salted_join
from bookfeed.operators.key_filter import build_bloom_predicate
from bookfeed.operators.votes import (
    select_top_account,
    merge_vote_counts,
    most_frequent_account,
    count_votes,
)

BOOK_PAYEE_KEYS = ("book_id", "payee")


def lookup_by_pattern(journal: DataFrame, pattern: str) -> DataFrame:
    """Return the most frequent counter-account per book and payee, over all accounts containing a regex match."""
    flagged = journal.withColumn("in_family", F.col("account").rlike(f"(?i){pattern}"))
    flagged = flagged.withColumn(
        "is_related", F.bool_or("in_family").over(Window.partitionBy(*ENTRY_KEYS))
    )
    return most_frequent_account(
        flagged.filter("is_related AND NOT in_family AND payee IS NOT NULL"),
        BOOK_PAYEE_KEYS,
    )


def lookup_by_account_substring(journal: DataFrame, df: DataFrame) -> DataFrame:
    """Return the most frequent counter-account for the accounts and payees in ``df``, matching ``acct`` as a substring.

    Postings are pre-aggregated by the set of accounts in their entry, so that name matching runs on few rows.
    """
    votes = journal.withColumn("posted", F.sort_array(in_entry(ascii_lower("account"))))
    vote_counts = count_votes(
        votes.filter(F.isnotnull("payee") & build_bloom_predicate(df, BOOK_PAYEE_KEYS)),
        [*BOOK_PAYEE_KEYS, "posted"],
    )
    requested_counts = skew_safe_join(
        vote_counts,
        df.select(*BOOK_PAYEE_KEYS).distinct(),
        BOOK_PAYEE_KEYS,
        "left_semi",
    )
    exploded = requested_counts.withColumn("name", F.explode("posted"))
    matched = (
        skew_safe_join(
            exploded, _match_account_substrings(journal, df), ["book_id", "name"]
        )
        .drop("name")
        .distinct()
    )
    counter_account_counts = matched.filter(
        ~F.contains(ascii_lower("account"), ascii_lower("acct"))
    )
    return select_top_account(
        merge_vote_counts(counter_account_counts, ACCOUNT_PAYEE_KEYS),
        ACCOUNT_PAYEE_KEYS,
    )


def _match_account_substrings(journal: DataFrame, df: DataFrame) -> DataFrame:
    """Pair each lower-cased account ``name`` with every ``acct`` of the same book in ``df`` that it contains.

    Names are exploded into substrings of the required lengths and equi-joined, avoiding a cross join within each book.
    """
    search_terms = (
        df.select(*ACCOUNT_KEYS).distinct().withColumn("piece", ascii_lower("acct"))
    )
    lengths = search_terms.select(
        "book_id", F.length("piece").alias("length")
    ).distinct()
    accounts = journal.select(
        "book_id", ascii_lower("account").alias("name")
    ).distinct()
    names_with_lengths = salted_join(accounts, lengths, ["book_id"], spread_by="name")
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.length("name") - F.col("length") + 1, F.lit(1))
    )
    substrings = names_with_lengths.withColumn(
        "start", F.explode(start_positions)
    ).withColumn("piece", F.substr("name", "start", "length"))
    return (
        skew_safe_join(substrings, search_terms, ["book_id", "piece"])
        .select("name", *ACCOUNT_KEYS)
        .distinct()
    )
