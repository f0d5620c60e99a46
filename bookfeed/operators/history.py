"""Journal lookups used by a sync: the ids already synced and each payee's most frequent counter-account."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.accounts import (
    ID_TAG,
    is_on,
    is_own_account,
    account_hierarchy,
    get_meta_value,
)
from bookfeed.operators.joins import skew_safe_join, salted_join
from bookfeed.operators.key_filter import build_bloom_predicate
from bookfeed.operators.votes import most_frequent_account, count_votes

ENTRY_KEYS = ("book_id", "xact_id")
ACCOUNT_KEYS = ("book_id", "acct")
ACCOUNT_PAYEE_KEYS = ("book_id", "acct", "payee")
ROW_ID_KEYS = ("book_id", "csvid")

# A predicate on the account name alone that selects the accounts a lookup could be queried for.
AccountPredicate = Callable[[Column], Column]


def book_filter(df: DataFrame) -> Column:
    """Build a Bloom filter predicate that matches the books in ``df``, with a few false positives.

    It drops other books' postings at scan time, regardless of the size of the run. A join would shuffle the postings
    by book once the run is too large to broadcast, putting an entire book in a single task.
    """
    return build_bloom_predicate(df, ["book_id"])


def with_csvid(journal: DataFrame) -> DataFrame:
    """Add each posting's ``csvid``: the id of the statement row it came from, or null."""
    return journal.withColumn("csvid", get_meta_value("meta"))


def filter_synced_postings(journal: DataFrame) -> DataFrame:
    """Return the postings that came from a statement row, with their ``csvid``."""
    return with_csvid(journal).filter(F.isnotnull("csvid"))


def get_tag_values(
    journal: DataFrame, tag: str = ID_TAG, output_col: str = "csvid"
) -> DataFrame:
    """Return each book's distinct ``tag`` values as ``output_col``, with their posting count and first posting id."""
    return (
        journal.select(
            "book_id", "posting_id", get_meta_value("meta", tag).alias(output_col)
        )
        .filter(F.isnotnull(output_col))
        .groupBy("book_id", output_col)
        .agg(
            F.count("*").alias("postings"),
            F.min("posting_id").alias("first_posting_id"),
        )
    )


def filter_not_in_journal(df: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the rows whose ``csvid`` doesn't match any posting in their book."""
    return skew_safe_join(
        df, get_tag_values(journal).select(*ROW_ID_KEYS), ROW_ID_KEYS, "left_anti"
    )


def with_journal_count(df: DataFrame, journal: DataFrame) -> DataFrame:
    """Add ``in_journal``: the number of postings in the row's book with the same ``csvid``."""
    counts = get_tag_values(journal).select(
        *ROW_ID_KEYS, F.col("postings").alias("in_journal")
    )
    return skew_safe_join(df, counts, ROW_ID_KEYS, "left").fillna(0, ["in_journal"])


def get_own_accounts(journal: DataFrame) -> DataFrame:
    """Return each book's distinct asset and liability accounts as ``acct``."""
    return (
        journal.filter(is_own_account("account"))
        .select("book_id", F.col("account").alias("acct"))
        .distinct()
    )


def in_entry(col: Column | str) -> Column:
    """Collect the distinct non-null values of ``col`` over all postings in the row's entry."""
    return F.collect_set(col).over(Window.partitionBy(*ENTRY_KEYS))


def get_counter_postings(
    journal: DataFrame, account_filter: AccountPredicate | None = None
) -> DataFrame:
    """Return each posting once per ``acct`` that it doesn't belong to but another posting in its entry does.

    A posting belongs to its account and all parent accounts, which are derived from the account name. The journal is
    therefore read once and shuffled only by entry, regardless of how many postings a book or an account has.
    """

    def expand_hierarchy(account: Column) -> Column:
        return (
            F.filter(account_hierarchy(account), lambda acct: account_filter(acct))
            if account_filter
            else account_hierarchy(account)
        )

    with_entry_accounts = journal.withColumn("in_entry", in_entry("account"))
    other_accounts = F.flatten(
        F.transform(F.array_remove("in_entry", F.col("account")), expand_hierarchy)
    )
    exploded = with_entry_accounts.select(
        *journal.columns, F.explode(F.array_distinct(other_accounts)).alias("acct")
    )
    return exploded.filter(~is_on("account", "acct"))


def get_related_postings(journal: DataFrame) -> DataFrame:
    """Return the counter-postings of each asset and liability account that has postings, identified by ``acct``.

    Sub-accounts roll up to their parent. Only rows whose ``acct`` appears in the entry solely as a parent need to be
    joined with the book's accounts, and only with the few that have both postings and sub-accounts.
    """
    counter_postings = get_counter_postings(
        journal.withColumn("posted", in_entry("account")), is_own_account
    )
    is_posted = F.array_contains("posted", F.col("acct"))
    levels = get_own_accounts(journal).select(
        "book_id",
        F.posexplode(F.reverse(account_hierarchy("acct"))).alias("height", "acct"),
    )
    is_posted_parent = (F.min("height") == 0) & (F.max("height") > 0)
    posted_parents = (
        levels.groupBy(*ACCOUNT_KEYS)
        .agg(is_posted_parent.alias("both"))
        .filter("both")
        .drop("both")
    )
    parent_matches = salted_join(
        counter_postings.filter(~is_posted), posted_parents, ACCOUNT_KEYS, "xact_id"
    )
    return counter_postings.filter(is_posted).unionByName(parent_matches).drop("posted")


def get_lookup_votes(
    journal: DataFrame, account_filter: AccountPredicate | None = None
) -> DataFrame:
    """Return the votes for the payee lookup: the rows of :func:`get_counter_postings` that have a payee."""
    return get_counter_postings(journal, account_filter).filter(F.isnotnull("payee"))


def count_lookup_votes(
    journal: DataFrame, df: DataFrame, *extra_keys: str, order: str = "posting_id"
) -> DataFrame:
    """Count the votes from :func:`get_lookup_votes` for only the books, accounts and payees in ``df``.

    Postings are shuffled once, by entry. A Bloom filter drops most irrelevant votes before the next shuffle, and the
    rest are aggregated before the exact join, so a payee with a long history contributes only a few rows to it.
    """
    votes = get_lookup_votes(journal.filter(book_filter(df))).filter(
        build_bloom_predicate(df, ACCOUNT_PAYEE_KEYS)
    )
    vote_counts = count_votes(votes, [*ACCOUNT_PAYEE_KEYS, *extra_keys], order)
    return skew_safe_join(
        vote_counts,
        df.select(*ACCOUNT_PAYEE_KEYS).distinct(),
        ACCOUNT_PAYEE_KEYS,
        "left_semi",
    )


def build_payee_lookup(
    journal: DataFrame, account_filter: AccountPredicate | None = None
) -> DataFrame:
    """Return the most frequent ``counter_account`` per book, ``acct`` and payee, with its ``votes`` and the ``total``."""
    return most_frequent_account(
        get_lookup_votes(journal, account_filter), ACCOUNT_PAYEE_KEYS
    )


def build_own_payee_lookup(journal: DataFrame) -> DataFrame:
    """Return :func:`build_payee_lookup` restricted to the asset and liability accounts that have postings."""
    return skew_safe_join(
        build_payee_lookup(journal, is_own_account),
        get_own_accounts(journal),
        ACCOUNT_KEYS,
    )
