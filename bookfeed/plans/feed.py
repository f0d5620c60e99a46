"""Queries that parse, hash, deduplicate and sync feed rows."""

from pyspark.sql import DataFrame, SparkSession

from bookfeed.jobs.journal import run_backfill
from bookfeed.jobs.statements import run_payment_loads
from bookfeed.operators.entries import POSTING_COLUMNS, explode_postings
from bookfeed.operators.feed import (
    MOVEMENT_KEYS,
    NUMERIC_COLUMNS,
    movements_with_duplicate_counts,
    build_pending_entries,
    parse_feed_rows,
    with_identity_columns,
)
from bookfeed.sinks.run import Run
from bookfeed.sources.tables import read_feed, read_journal


def pending_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return postings for feed rows not yet in the journals, with counter-accounts inferred from journal history."""
    entries = build_pending_entries(
        read_feed(spark, folder), read_journal(spark, folder)
    )
    return explode_postings(entries).select("row_id", *POSTING_COLUMNS)


def row_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed row's content hashes, using raw (``raw_id``) and normalized (``typed_id``) numbers."""
    return (
        with_identity_columns(read_feed(spark, folder))
        .select("row_id", "payee", "raw_id", "typed_id")
        .distinct()
    )


def clean_statement_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each feed row into typed columns, with a status indicating whether it is booked, skipped or invalid."""
    rows = parse_feed_rows(read_feed(spark, folder))
    return rows.select(
        "row_id",
        "status",
        "started_at",
        "completed_at",
        "payee",
        *NUMERIC_COLUMNS,
        "currency"
    ).distinct()


def distinct_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate overlapping exports to one row per bank movement."""
    return movements_with_duplicate_counts(read_feed(spark, folder)).select(
        "row_id", *MOVEMENT_KEYS, "copies", "files"
    )


def statement_state_upsert(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Upsert the feed in quarterly batches into a stored table of each payment's latest state."""
    payments = run_payment_loads(read_feed(spark, folder), Run.start(spark, out))
    return payments.select(
        "row_id", "book_id", "acct", "txn_state", "amount", "versions", "was_pending"
    )


def replay_sync_runs(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Backfill the journal as if each feed file had been synced separately, and return the added entries."""
    entries = run_backfill(
        read_feed(spark, folder), read_journal(spark, folder), Run.start(spark, out)
    )
    return entries.select("row_id", "book_id", "run_no", "csvid", "counter_account")
