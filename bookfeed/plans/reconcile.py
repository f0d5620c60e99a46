"""Queries that reconcile statements with each other and with the journals."""

from pyspark.sql import DataFrame, SparkSession

from bookfeed.operators import export_audit, feed_audit, matching
from bookfeed.operators.balance_chains import build_balance_chains
from bookfeed.operators.bookings import filter_bookings, classify
from bookfeed.operators.feed import movements, movements_with_sync_state
from bookfeed.sources.exports import Exports, scan_exports
from bookfeed.sources.tables import read_feed, read_journal


def statement_journal_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile exports with the journal, labelling records as matched, mismatched or missing from either side."""
    exports = Exports.read(spark, folder)
    return export_audit.reconcile_with_journal(
        classify(scan_exports(exports)), exports.files, read_journal(spark, folder)
    )


def hidden_twin_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeat purchases that share an id, so that syncing one suppresses the others as duplicates."""
    classified = classify(scan_exports(Exports.read(spark, folder)))
    return export_audit.find_suppressed_duplicates(
        classified, read_journal(spark, folder)
    )


def csvid_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct bookings with the same id across all of a book's exports and accounts."""
    classified = classify(scan_exports(Exports.read(spark, folder)))
    return export_audit.find_id_collisions(classified, read_journal(spark, folder))


def chunk_overwrite_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Find bookings lost from the monthly folder when a later, partial export overwrites their month."""
    classified = classify(scan_exports(Exports.read(spark, folder)))
    return export_audit.find_overwritten_bookings(
        classified, read_journal(spark, folder)
    )


def balance_chain_order(
    spark: SparkSession, folder: str, layout: str = "enpara"
) -> DataFrame:
    """Derive the booking order that keeps running balances consistent for a date-only layout."""
    return build_balance_chains(
        filter_bookings(
            classify(scan_exports(Exports.read(spark, folder).only(layout)))
        )
    )


def closing_balance_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the journal total plus unsynced movements with the bank's latest balance."""
    journal = read_journal(spark, folder)
    return feed_audit.reconcile_closing_balances(
        movements_with_sync_state(read_feed(spark, folder), journal), journal
    )


def manual_entry_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match unsynced movements to existing manual entries that a sync would duplicate."""
    journal = read_journal(spark, folder)
    unsynced = movements_with_sync_state(read_feed(spark, folder), journal).filter(
        "NOT synced"
    )
    return matching.match_manual_entries(unsynced, journal)


def own_transfer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match the outgoing and incoming legs of transfers between a book's own accounts."""
    return matching.match_own_transfers(movements(read_feed(spark, folder)))


def statement_balance_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find breaks in a statement's running balance, which indicate missing rows or exports."""
    return feed_audit.find_balance_breaks(movements(read_feed(spark, folder)))


def statement_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the months for which an account has no statement rows and needs a backfill."""
    return feed_audit.find_month_gaps(read_feed(spark, folder))


def export_overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group overlapping exports into contiguous date ranges, and flag redundant files."""
    return feed_audit.group_overlapping_files(read_feed(spark, folder))
