"""The sync job: convert raw bank exports directly into the journal entries missing from the books."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.layouts import Catalog
from bookfeed.operators.bookings import filter_bookings, classify, get_quarantined_input
from bookfeed.operators.consulting import Books
from bookfeed.operators.entries import (
    ARRIVAL_ORDER,
    FILE_ORDER,
    entry_text,
    deduplicate_by_arrival,
    with_counter_account,
)
from bookfeed.sinks.commits import MAX_ATTEMPTS, retry_on_conflict
from bookfeed.sinks.fixed_books import StoredLookup
from bookfeed.sinks.journal_table import JournalTable
from bookfeed.sinks.journal_text import (
    NumberingStrategy,
    make_per_file_numbering,
    write_journal_text,
)
from bookfeed.sinks.run import Run
from bookfeed.sinks.vote_register import VoteRegister
from bookfeed.sources.csv_files import scan_csv_files
from bookfeed.sources.exports import Exports, chronological_sort_key, scan_exports
from bookfeed.sources.scan import Scan
from bookfeed.storage import materialize, scratch_scope

EXPORT, PLAIN_CSV = "export", "csv"

# Source of counter-accounts for an append run: a static lookup table, the entries of the accounts matching a pattern
# (see :meth:`Books.lookup`), or by default the entries of each row's own account.
History = StoredLookup | str | None


def event_time_numbering(catalog: Catalog) -> NumberingStrategy:
    """Return a strategy that numbers synced entries by file arrival order, then by event time within each file."""
    return make_per_file_numbering(
        FILE_ORDER, F.asc_nulls_last("event_time"), chronological_sort_key(catalog)
    )


def write_new_entries(
    new_bookings: DataFrame,
    books: Books,
    run: Run,
    numbering: NumberingStrategy,
    pattern: str | None = None,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Write materialized bookings as journal text and return their entries as stored by ``persist``.

    Numbering, account lookup and routing operate on typed rows; entries are only rendered as text at write time.
    """
    entries = persist(
        with_counter_account(
            numbering(new_bookings), books.lookup(new_bookings, pattern)
        )
    )
    write_journal_text(entries, run, entry_text())
    return entries.withColumn("entry_text", entry_text())


def write_missing_entries(
    scan: Scan,
    books: Books,
    run: Run,
    numbering: NumberingStrategy,
    pattern: str | None = None,
) -> DataFrame:
    """Write the scanned bookings missing from the books as journal text and return them, without deduplicating."""
    with scratch_scope(run.spark) as persist_result:
        classified = classify(scan)
        with run.quarantining(**get_quarantined_input(classified)):
            missing_df = materialize(books.missing(filter_bookings(classified)))
            return write_new_entries(
                missing_df, books, run, numbering, pattern, persist_result
            )


def classify_mixed_sources(
    exports: Exports, csv_files: DataFrame, extra_scans: Iterable[tuple[str, Scan]] = ()
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the union of bookings from exports and plain CSV files, and the input to quarantine from each source.

    A booking's ``source`` is ``export`` or ``csv``, and ``place_in_file`` sorts a file's bookings oldest first. Pass
    files read by other means in ``extra_scans``, as ``(source, scan)`` pairs.
    """
    scans = [
        (EXPORT, scan_exports(exports)),
        (PLAIN_CSV, scan_csv_files(csv_files, exports.catalog)),
        *extra_scans,
    ]
    booking_dfs = []
    quarantine_dfs = defaultdict(list)
    for source, scan in scans:
        classified = classify(scan)
        sort_key = (
            chronological_sort_key(classified.catalog)
            if source == EXPORT
            else F.col("row_no")
        )
        booking_dfs.append(
            filter_bookings(classified).withColumns(
                {"source": F.lit(source), "place_in_file": sort_key}
            )
        )
        for name, df in get_quarantined_input(classified).items():
            quarantine_dfs[f"{source}_{name}"].append(df)
    union_all = partial(
        reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
    )
    return union_all(booking_dfs), {
        name: union_all(dfs) for name, dfs in quarantine_dfs.items()
    }


def run_sync(
    exports: Exports,
    journal: DataFrame | Books,
    run: Run,
    layout: str | None = None,
    account: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Write the missing entries as journal text, optionally for one layout or account, and return them.

    Each account's output is sorted by file arrival order, then by event time within each file. The journal
    is not modified, so a booking that appears in two exports of this run is written twice; use :func:`run_append`
    to deduplicate. ``pattern`` selects the payee history, as in :meth:`Books.lookup`.
    """
    scan = scan_exports(exports.only(layout, account))
    return write_missing_entries(
        scan, Books.of(journal), run, event_time_numbering(scan.catalog), pattern
    )


def run_append(
    exports: Exports, journal: JournalTable, run: Run, history: History = None
) -> None:
    """Append the bookings missing from the journal table, deduplicated by keeping the first to arrive.

    The job is idempotent, even under a different run name, and safe to run concurrently; see :func:`append_bookings`.
    """
    append_scanned(scan_exports(exports), journal, run, history)


def append_scanned(
    scan: Scan, journal: JournalTable, run: Run, history: History = None
) -> None:
    """Append like :func:`run_append`, from any scan: exports, plain CSV files or a single very large file."""
    with scratch_scope(run.spark):
        classified = classify(scan)
        with run.quarantining(**get_quarantined_input(classified)):
            append_bookings(filter_bookings(classified), journal, run.load, history)


def append_bookings(
    candidates: DataFrame,
    journal: JournalTable,
    load_id: str,
    history: History = None,
    order: Sequence[str] = ARRIVAL_ORDER,
    max_attempts: int = MAX_ATTEMPTS,
) -> None:
    """Append the first booking by ``order`` for each id that isn't in the journal's id register.

    The default ``history`` uses the journal's vote register, which is updated incrementally from the postings added
    since the last run that used it. A pattern reads all postings in the books that have missing rows.

    If another run commits concurrently, this load is rejected and recomputed against the updated journal, without
    re-parsing the input. The result is the same as running them serially. After ``max_attempts`` conflicts, the run
    raises :class:`~bookfeed.sinks.commits.ConcurrentLoadError` without appending anything.
    """
    deduplicated_df = materialize(deduplicate_by_arrival(candidates, order=order))

    def try_append() -> None:
        snapshot = journal.pinned()
        if (
            load_id in snapshot.loads()
            or (
                missing_df := materialize(snapshot.register().missing(deduplicated_df))
            ).isEmpty()
        ):
            return
        snapshot.book(
            materialize(
                with_counter_account(
                    missing_df, _lookup_history(missing_df, snapshot, history)
                )
            ),
            order,
            load_id,
        )

    retry_on_conflict(try_append, max_attempts)


def _lookup_history(
    df: DataFrame, journal: JournalTable, history: History
) -> DataFrame:
    if isinstance(history, StoredLookup):
        return history.lookup(df)
    if history is not None:
        return Books(journal.postings(books=df)).lookup(df, pattern=history)
    vote_register = VoteRegister(journal)
    vote_register.catch_up()
    return vote_register.lookup(df)
