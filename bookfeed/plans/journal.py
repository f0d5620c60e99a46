"""Queries that load, render, validate and repair journals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfeed.jobs.closing import run_closing
from bookfeed.jobs.journal import (
    run_duplicate_removal,
    run_export_id_migration,
    run_id_migration,
    run_recategorization,
    run_render,
    run_reprint,
    run_text_load,
)
from bookfeed.operators import journal_audit
from bookfeed.operators.history import with_csvid
from bookfeed.operators.rendering import round_trip_losses
from bookfeed.sinks.run import Run
from bookfeed.sources.exports import Exports
from bookfeed.sources.journal_text import read_tags
from bookfeed.sources.tables import read_feed, read_journal, read_table


def journal_text_load(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the plain-text journals into a postings table for use by sync jobs."""
    postings = with_csvid(
        run_text_load(read_table(spark, folder, "journal_files"), Run.start(spark, out))
    )
    header_cols = ["entry_date", "aux_date", "cleared", "payee"]
    return postings.select(
        "file_id",
        "line_no",
        "pos",
        *header_cols,
        "account",
        "commodity",
        "amount",
        "asserted",
        "csvid"
    )


def journal_text_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plain-text journal tag with its entry and posting, even if dates or amounts fail to parse."""
    return read_tags(read_table(spark, folder, "journal_files"))


def reprint_text_journals(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Reformat manually maintained journals as one text per book, inferring omitted amounts and preserving tags."""
    return run_reprint(
        read_table(spark, folder, "journal_files"), Run.start(spark, out)
    )


def render_journal(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the postings table as one plain-text journal per book, and return each entry's text."""
    return run_render(read_journal(spark, folder), Run.start(spark, out)).select(
        "book_id", "xact_id", "entry_text"
    )


def render_round_trip_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Find entries that lose data in a plain-text round trip. Fix these before storing a journal as text only."""
    return round_trip_losses(read_journal(spark, folder))


def unbalanced_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Find entries that don't sum to zero in some commodity, for example because of a negative fee."""
    return journal_audit.find_unbalanced_entries(read_journal(spark, folder))


def balance_assertion_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each balance assertion. ``drift_changed`` flags where a discrepancy starts, changes or ends."""
    return journal_audit.compute_assertion_drift(read_journal(spark, folder)).select(
        "posting_id",
        "running",
        "drift",
        (F.col("drift") == 0).alias("holds"),
        (F.col("drift") != F.col("previous_drift")).alias("drift_changed"),
    )


def double_booked_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find transfers between a book's own accounts that were booked twice, once by each account's sync."""
    return journal_audit.find_double_booked_transfers(read_journal(spark, folder))


def linked_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group bank-fed accounts that are connected by transfers and must therefore be reconciled together."""
    return journal_audit.group_linked_accounts(read_journal(spark, folder))


def journal_remove_duplicates(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the journal without duplicates caused by overlapping exports, and return the removed entries."""
    return run_duplicate_removal(read_journal(spark, folder), Run.start(spark, out))


def recategorize_misc(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the journal with placeholder postings moved to their payee's most frequent account, and return them."""
    return run_recategorization(read_journal(spark, folder), Run.start(spark, out))


def csvid_migration(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the journal with csvids migrated to the format that a sync expects, and return the changed postings."""
    return run_id_migration(
        read_feed(spark, folder), read_journal(spark, folder), Run.start(spark, out)
    )


def export_csvid_migration(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Migrate legacy ids hashed from raw numbers or "nan" cells, write the journal, and return the id mapping."""
    return run_export_id_migration(
        Exports.read(spark, folder), read_journal(spark, folder), Run.start(spark, out)
    )


def close_journal_year(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Archive entries before ``cutoff``, replace them with opening balances, and return a per-account summary."""
    return run_closing(
        read_journal(spark, folder), cutoff, Run.start(spark, out)
    ).summary()
