"""Convert plain CSV files into the journal entries that are missing from the books."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.jobs.sync import write_missing_entries
from bookfeed.layouts import BUILT_IN, Catalog
from bookfeed.operators.consulting import Books
from bookfeed.operators.entries import FILE_ORDER
from bookfeed.sinks.journal_text import make_per_file_numbering
from bookfeed.sinks.monthly import MonthlyFolder
from bookfeed.sinks.run import Run
from bookfeed.sources.csv_files import scan_csv_files


def run_convert(
    files: DataFrame,
    journal: DataFrame | Books,
    run: Run,
    catalog: Catalog = BUILT_IN,
    layout: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Write the missing entries as journal text in file and record order, and return them.

    Each file's layout is detected from its header; ``layout`` restricts the run to files with that layout.
    Numbers are hashed without normalization. The journal isn't modified. ``pattern`` selects the payee history,
    as in :meth:`~bookfeed.operators.consulting.Books.lookup`.
    """
    scan = scan_csv_files(files, catalog, layout)
    return write_missing_entries(
        scan,
        Books.of(journal),
        run,
        make_per_file_numbering(FILE_ORDER, "row_no"),
        pattern,
    )


def run_convert_months(
    folder: MonthlyFolder,
    journal: DataFrame | Books,
    run: Run,
    catalog: Catalog = BUILT_IN,
) -> DataFrame:
    """Convert the monthly files written by the parse job, in month order.

    Input comes only from the monthly folder, so the job can be restarted without re-parsing. Entries get the
    same IDs as in a direct sync, and ``file_name`` is the name of their monthly file.
    """
    scan = scan_csv_files(
        folder.read_files().withColumn("file_name", F.col("chunk")), catalog
    )
    return write_missing_entries(
        scan, Books.of(journal), run, make_per_file_numbering(["file_name"], "row_no")
    )
