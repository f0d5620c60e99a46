"""Queries that derive payee and counter-account lookups from journal history."""

from pyspark.sql import DataFrame, SparkSession

from bookfeed.functions.accounts import ID_TAG
from bookfeed.operators import history, lookup_quality, spellings
from bookfeed.operators.feed import filter_booked_rows, build_pending_entries
from bookfeed.operators.pattern_lookup import lookup_by_pattern
from bookfeed.operators.votes import most_frequent_account
from bookfeed.sinks.run import Run
from bookfeed.sources.related_report import parse_report_postings, get_malformed_lines
from bookfeed.sources.tables import read_feed, read_journal, read_table


def synced_ids(spark: SparkSession, folder: str, tag: str = ID_TAG) -> DataFrame:
    """Return each book's values for a metadata tag, by default the ids of its synced statement rows."""
    return history.get_tag_values(read_journal(spark, folder), tag)


def related_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the other postings in the entries of each asset and liability account."""
    related = history.get_related_postings(read_journal(spark, folder))
    return related.select("acct", "posting_id", "book_id", "payee", "account", "amount")


def payee_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payee's most frequent counter-account, per asset and liability account."""
    return history.build_own_payee_lookup(read_journal(spark, folder))


def payee_lookup_by_pattern(
    spark: SparkSession, folder: str, pattern: str = "checking|savings"
) -> DataFrame:
    """Return each payee's most frequent counter-account across accounts matching a case-insensitive pattern."""
    return lookup_by_pattern(read_journal(spark, folder), pattern)


def related_report_lookup(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Build the payee lookup for books available only as saved reports. Malformed lines are quarantined."""
    lines = read_table(spark, folder, "related_lines")
    Run.start(spark, out).quarantine("lines", get_malformed_lines(lines))
    return most_frequent_account(
        parse_report_postings(lines), history.ACCOUNT_PAYEE_KEYS, order="line_id"
    )


def lookup_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lookup's point-in-time prediction for each synced posting, and whether it was correct."""
    return lookup_quality.backtest(read_journal(spark, folder))


def lookup_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find payees whose most frequent account is stale because their recent entries use a different one."""
    return lookup_quality.find_drifted_payees(read_journal(spark, folder))


def shared_payee_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Build a fallback lookup for new books from each payee's most common account across other books."""
    return lookup_quality.suggest_accounts_across_books(read_journal(spark, folder))


def unknown_payee_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's top ten payees by number of new entries that would use the placeholder account."""
    return lookup_quality.top_uncategorized_payees(
        build_pending_entries(read_feed(spark, folder), read_journal(spark, folder))
    )


def payee_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the spelling variants of each payee within a book so that they can share history."""
    return spellings.group_payee_aliases(read_journal(spark, folder))


def similar_payee_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match statement payees that are new to a book against the payees in its journal."""
    return spellings.find_similar_known_payees(
        filter_booked_rows(read_feed(spark, folder)), read_journal(spark, folder)
    )
