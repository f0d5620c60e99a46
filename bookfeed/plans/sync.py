"""Queries that sync bank exports to the journals.

The per-bank queries run the sync job for one layout and return the postings of the entries it wrote.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfeed.functions.numbers import sum_money
from bookfeed.jobs.convert import run_convert
from bookfeed.jobs.journal import run_render
from bookfeed.jobs.recovery import run_recovery
from bookfeed.jobs.statements import run_normalize
from bookfeed.jobs.sync import run_append, run_sync
from bookfeed.jobs.text_sync import run_text_sync
from bookfeed.operators.bookings import classify, get_quarantined_input
from bookfeed.operators.consulting import ACCOUNT_PLACEHOLDER
from bookfeed.operators.entries import POSTING_COLUMNS, explode_postings
from bookfeed.operators.export_audit import build_run_report
from bookfeed.sinks.journal_table import JournalTable
from bookfeed.sinks.run import Run
from bookfeed.sources.exports import Exports, scan_exports
from bookfeed.sources.tables import read_journal, read_table
from bookfeed.storage import scratch_scope


def _sync(spark: SparkSession, folder: str, out: str | None, layout: str) -> DataFrame:
    entries = run_sync(
        Exports.read(spark, folder),
        read_journal(spark, folder),
        Run.start(spark, out),
        layout,
    )
    return explode_postings(entries).select("file_id", "row_no", *POSTING_COLUMNS)


def sync_revolut(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sync completed Revolut payments for the account's own product, with fees and balance assertions."""
    return _sync(spark, folder, out, "revolut")


def sync_paypal(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sync PayPal exports, keyed by transaction id, with fees and balance assertions."""
    return _sync(spark, folder, out, "paypal")


def sync_vwbank(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sync VW Bank exports with value dates, merging the debit and credit columns into one amount."""
    return _sync(spark, folder, out, "vwbank")


def sync_comdirect(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Sync Comdirect exports with value dates, keyed by the reference in each booking's free text."""
    return _sync(spark, folder, out, "comdirect")


def sync_amazonvisa(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Sync Amazon Visa credit card spreadsheets, whose amounts include a currency symbol."""
    return _sync(spark, folder, out, "amazonvisa")


def sync_enpara(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sync Enpara lira account spreadsheets, with cleaned payees and balance assertions."""
    return _sync(spark, folder, out, "enpara")


def sync_cepteteb(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Sync CEPTETEB HTML statements, keyed by receipt number and currency, with balance assertions."""
    return _sync(spark, folder, out, "cepteteb")


def sync_enparacc(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Sync Enpara credit card PDF statements, which list charges as positive amounts."""
    return _sync(spark, folder, out, "enparacc")


def sync_all_exports(
    spark: SparkSession, folder: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Sync all banks and accounts in one run, and return each new entry's text and position in its journal."""
    entries = run_sync(
        Exports.read(spark, folder),
        read_journal(spark, folder),
        Run.start(spark, out, strict=strict),
    )
    return entries.select(
        "file_id", "row_no", "book_id", "acct", "seq", "csvid", "entry_text"
    )


def sync_append_journal(
    spark: SparkSession, folder: str, out: str | None = None, num_runs: int = 2
) -> DataFrame:
    """Append the missing entries to a stored copy of the journal, and return per-account totals.

    The sync runs ``num_runs`` times. It is idempotent, and therefore safe to schedule: every run after the
    first finds its bookings in the updated journal and appends nothing.
    """
    out = Run.start(spark, out).out
    journal = JournalTable.open(out, read_journal(spark, folder))
    for _ in range(num_runs):
        run_append(Exports.read(spark, folder), journal, Run.start(spark, out))
    return (
        journal.postings()
        .groupBy("book_id", "account", "commodity")
        .agg(
            F.count("*").alias("postings"),
            F.count("file_id").alias("added"),
            sum_money("amount").alias("total"),
        )
    )


def sync_text_journal(
    spark: SparkSession, folder: str, out: str | None = None, num_runs: int = 2
) -> DataFrame:
    """Render the journals as text, append new entries from exports and CSV files, and return those entries.

    The sync runs ``num_runs`` times. Every run after the first reads the updated text and appends nothing.
    """
    render_run = Run.start(spark, out, load="opening")
    run_render(read_journal(spark, folder), render_run)
    exports = Exports.read(spark, folder)
    csv_files = read_table(spark, folder, "csv_files")
    for _ in range(num_runs):
        run_text_sync(
            exports,
            csv_files,
            f"{render_run.out}/journal_text",
            Run.start(spark, render_run.out),
        )
    return (
        render_run.table("appended")
        .read()
        .select("source", "file_id", "row_no", "book_id", "csvid", "entry_text")
    )


def sync_with_account_pattern(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    pattern: str = ACCOUNT_PLACEHOLDER,
) -> DataFrame:
    """Sync and convert using payee history from accounts matching ``pattern``, by default the file's own account."""
    run = Run.start(spark, out)
    journal = read_journal(spark, folder)
    sync_run, convert_run = (
        replace(run, load=f"{run.load}-{source}") for source in ("export", "csv")
    )
    synced = run_sync(Exports.read(spark, folder), journal, sync_run, pattern=pattern)
    converted = run_convert(
        read_table(spark, folder, "csv_files"), journal, convert_run, pattern=pattern
    )
    columns = [
        "file_id",
        "row_no",
        "csvid",
        "counter_account",
        "votes",
        "total",
        "entry_text",
    ]
    return synced.select(F.lit("export").alias("source"), *columns).union(
        converted.select(F.lit("csv"), *columns)
    )


def recover_quarantined_exports(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Identify quarantined exports by content, sync the bookings found in no other export, and report per file."""
    return run_recovery(
        Exports.read(spark, folder), read_journal(spark, folder), Run.start(spark, out)
    )


def normalize_statements(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Normalize the bookings of all banks into one typed table, regardless of sync state."""
    return run_normalize(Exports.read(spark, folder), Run.start(spark, out)).drop(
        "month"
    )


def sync_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine export records that can't be converted, including their cells, and return the rejection reasons."""
    with scratch_scope(spark):
        classified = classify(scan_exports(Exports.read(spark, folder)))
        rejects = Run.start(spark, out).quarantine(
            "records", get_quarantined_input(classified)["records"]
        )
    return rejects.select("file_id", "row_no", "layout", "reason")


def sync_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the sync outcomes of the records in each input file."""
    return build_run_report(
        classify(scan_exports(Exports.read(spark, folder))), read_journal(spark, folder)
    )
