"""Writers for plain-text journals.

A long journal is split into numbered files written by separate tasks. Concatenating them in file name order gives the
full journal, with a blank line after each entry.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.text import ColumnOrName
from bookfeed.operators.history import ACCOUNT_KEYS
from bookfeed.operators.running import (
    id_block,
    row_number,
    with_running_aggregates,
    with_running_in_any_order,
)
from bookfeed.sinks.run import Run
from bookfeed.sinks.text_files import account_folder, book_folder, write_text_files

ENTRIES_PER_FILE = 50_000

# Adds ``seq``, each entry's 1-based position in its account's journal.
NumberingStrategy = Callable[[DataFrame], DataFrame]


def in_file_order(
    entries: DataFrame,
    files: Sequence[str],
    within: Sequence[ColumnOrName],
    keys: Sequence[str] = ACCOUNT_KEYS,
) -> DataFrame:
    """Add ``seq``, each entry's 1-based position in the journal identified by ``keys``.

    The ``files`` columns identify and order the source files, and ``within`` orders the entries in each file. Each
    source file is numbered separately, which avoids sorting a whole journal in a single task.
    """
    return with_running_aggregates(
        entries, keys, within, F.struct(*files), seq=row_number()
    )


def make_per_file_numbering(
    files: Sequence[str], *within: ColumnOrName
) -> NumberingStrategy:
    """Return a numbering strategy that uses :func:`in_file_order`."""
    return partial(in_file_order, files=files, within=within)


def make_distributed_numbering(*order: ColumnOrName) -> NumberingStrategy:
    """Return a numbering strategy for source files too large for one task, at the cost of an extra pass."""
    return partial(
        with_running_in_any_order, keys=ACCOUNT_KEYS, order=order, seq=row_number()
    )


def output_file_index(entries_per_file: int = ENTRIES_PER_FILE) -> Column:
    """Return the 0-based index of an entry's output file among its journal's new files, based on ``seq``."""
    return F.floor((F.col("seq") - 1) / entries_per_file)


def write_entries(
    entries: DataFrame, folder: str, path: Column, order_by: str, text: ColumnOrName
) -> None:
    """Write each entry's ``text`` to its ``path``, sorted by ``order_by``. The text is evaluated after the shuffle."""
    write_text_files(
        entries.withColumn("path", path),
        folder,
        [order_by],
        F.concat(text, F.lit("\n")),
    )


def write_journal_text(
    numbered_entries: DataFrame,
    run: Run,
    text: ColumnOrName = "entry_text",
    per_account: bool = True,
    entries_per_file: int = ENTRIES_PER_FILE,
) -> None:
    """Write entries with a ``seq`` column under ``journal_text``, with one folder per account or book."""
    folder = account_folder() if per_account else book_folder()
    path = F.format_string(
        f"%s/{run.load}-%07d.journal", folder, output_file_index(entries_per_file)
    )
    write_entries(numbered_entries, f"{run.out}/journal_text", path, "seq", text)


def write_books(entries: DataFrame, run: Run) -> None:
    """Write rendered entries under ``journal_text``, with one folder per book and one file per block of posting IDs."""
    block = id_block("first_posting_id")
    # Encode negative blocks as their complement so that file names sort in ID order.
    block_suffix = F.when(
        block < 0, F.format_string("-%015d", block + 10**15)
    ).otherwise(F.format_string("%015d", block))
    path = F.format_string(f"%s/{run.load}-%s.journal", book_folder(), block_suffix)
    write_entries(
        entries, f"{run.out}/journal_text", path, "first_posting_id", "entry_text"
    )
