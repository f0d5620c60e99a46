"""Queries that replay a full table through a streaming job in batches, restarting the job between batches.

Each query returns its job's stored output after the last batch is processed. The result is independent of
``num_batches``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookfeed.functions.accounts import get_meta_value
from bookfeed.functions.dates import to_epoch_seconds
from bookfeed.operators.history import ENTRY_KEYS
from bookfeed.sinks.contents import ContentStore
from bookfeed.sinks.journal_table import JournalTable
from bookfeed.sinks.monthly import MONTH_KEYS, MonthlyFolder
from bookfeed.sinks.run import Run
from bookfeed.sources.exports import Exports
from bookfeed.sources.tables import read_journal, read_table
from bookfeed.streaming import feed, files, journal
from bookfeed.streaming.replay import DROPS, Starter, replay_table


def _replay_by_received_at(
    spark: SparkSession,
    folder: str,
    table: str,
    start_query: Starter,
    out: str | None,
    num_batches: int,
) -> str:
    return replay_table(
        read_table(spark, folder, table),
        table,
        to_epoch_seconds("received_at"),
        start_query,
        out,
        num_batches,
    )


def _replay_postings(
    spark: SparkSession,
    folder: str,
    start_query: Starter,
    out: str | None,
    num_batches: int,
) -> str:
    postings = read_journal(spark, folder).drop("note", "meta")
    return replay_table(
        postings, "journal_postings", F.col("posting_id"), start_query, out, num_batches
    )


def _build_content_store(spark: SparkSession, folder: str, out: str) -> ContentStore:
    exports = Exports.read(spark, folder)
    store = ContentStore(f"{out}/contents")
    store.add(exports.sheet_cells, exports.pdf_lines, "opening")
    return store


def stream_monthly_chunks(
    spark: SparkSession, folder: str, out: str | None = None, num_batches: int = DROPS
) -> DataFrame:
    """Return the monthly folder's manifest after replaying exports in ``file_id`` order rather than receipt order."""
    out = Run.start(spark, out).out
    start_query = partial(
        files.start_parse, contents=_build_content_store(spark, folder, out)
    )
    replay_table(
        read_table(spark, folder, "export_files"),
        "export_files",
        F.col("file_id"),
        start_query,
        out,
        num_batches,
    )
    return (
        MonthlyFolder(spark, out).manifest().select(*MONTH_KEYS, "file_id", "records")
    )


def stream_sync_exports(
    spark: SparkSession, folder: str, out: str | None = None, num_batches: int = DROPS
) -> DataFrame:
    """Return the postings that the streaming sync appended to the journal, each with its entry's csvid."""
    out = Run.start(spark, out).out
    initial_journal = read_journal(spark, folder)
    start_query = partial(
        files.start_sync,
        contents=_build_content_store(spark, folder, out),
        journal=initial_journal,
    )
    _replay_by_received_at(spark, folder, "export_files", start_query, out, num_batches)
    appended = JournalTable.open(out, initial_journal).appended()
    # A synced entry has at most three postings, so the window partitions stay small.
    entry_window = Window.partitionBy(*ENTRY_KEYS)
    return appended.select(
        "book_id",
        F.max(get_meta_value("meta")).over(entry_window).alias("csvid"),
        (F.col("posting_id") - F.min("posting_id").over(entry_window))
        .cast("int")
        .alias("pos"),
        "file_id",
        "entry_date",
        "payee",
        "account",
        "amount",
        F.col("commodity").alias("currency"),
    )


def stream_convert_csv(
    spark: SparkSession, folder: str, out: str | None = None, num_batches: int = DROPS
) -> DataFrame:
    """Return the entries written by the streaming CSV conversion, one per booking."""
    start_query = partial(files.start_convert, journal=read_journal(spark, folder))
    out = _replay_by_received_at(
        spark, folder, "csv_files", start_query, out, num_batches
    )
    return (
        files.entries_table(spark, out)
        .read()
        .select("book_id", "csvid", "file_id", "layout", "entry_text")
    )


def stream_dedupe_rows(
    spark: SparkSession, folder: str, out: str | None = None, num_batches: int = DROPS
) -> DataFrame:
    """Deduplicate the feed to one row per bank movement."""
    out = _replay_by_received_at(
        spark, folder, "statement_rows", feed.start_dedupe, out, num_batches
    )
    return feed.movements_table(spark, out).read()


def stream_latest_balances(
    spark: SparkSession, folder: str, out: str | None = None, num_batches: int = DROPS
) -> DataFrame:
    """Return the latest bank balance for each account."""
    out = _replay_by_received_at(
        spark, folder, "statement_rows", feed.start_latest_balances, out, num_batches
    )
    return feed.balances_table(spark, out).current()


def stream_monthly_totals(
    spark: SparkSession, folder: str, out: str | None = None, num_batches: int = DROPS
) -> DataFrame:
    """Aggregate movements by account and month, excluding late-arriving rows."""
    out = _replay_by_received_at(
        spark, folder, "statement_rows", feed.start_monthly_totals, out, num_batches
    )
    return feed.totals_table(spark, out).current()


def stream_pending_settlement(
    spark: SparkSession, folder: str, out: str | None = None, num_batches: int = DROPS
) -> DataFrame:
    """Return the settlement status of each pending card payment, including those still open."""
    out = _replay_by_received_at(
        spark, folder, "statement_rows", feed.start_pending_settlement, out, num_batches
    )
    return feed.settlements_table(spark, out).current()


def stream_payee_lookup(
    spark: SparkSession, folder: str, out: str | None = None, num_batches: int = DROPS
) -> DataFrame:
    """Return the payee lookup, updated incrementally as postings are appended."""
    out = _replay_postings(spark, folder, journal.start_payee_lookup, out, num_batches)
    return journal.lookup_table(spark, out).current()


def stream_assertion_alerts(
    spark: SparkSession, folder: str, out: str | None = None, num_batches: int = DROPS
) -> DataFrame:
    """Return the alerts emitted as postings are appended, one for each change in an account's balance drift."""
    out = _replay_postings(
        spark, folder, journal.start_assertion_alerts, out, num_batches
    )
    return (
        journal.alerts_table(spark, out)
        .read()
        .select("posting_id", "alert", "drift", "previous_drift")
    )
