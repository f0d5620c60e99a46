"""Parse, sync and convert jobs for a single CSV file of any size. Their output matches that of the standard jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.jobs.parse import file_by_month
from bookfeed.jobs.sync import write_missing_entries
from bookfeed.layouts import BUILT_IN, Catalog, Layout
from bookfeed.operators.consulting import Books
from bookfeed.sinks.journal_text import make_distributed_numbering
from bookfeed.sinks.run import Run
from bookfeed.sources.bulk_csv import BulkFile, scan_bulk_csv, scan_bulk_export
from bookfeed.sources.exports import chronological_sort_key
from bookfeed.sources.scan import Scan

MAX_RECORDS_PER_PART = 2**18


def run_bulk_parse(
    file: BulkFile,
    layout: Layout,
    run: Run,
    max_records_per_part: int = MAX_RECORDS_PER_PART,
) -> Scan:
    """Run the equivalent of :func:`~bookfeed.jobs.parse.run_parse` on a single large file.

    Each month is sorted and written in parallel, in parts of at most ``max_records_per_part`` records that are
    then concatenated.
    """
    return file_by_month(
        scan_bulk_export(file, layout, with_lines=True), run, max_records_per_part
    )


def run_bulk_sync(
    file: BulkFile,
    layout: Layout,
    journal: DataFrame | Books,
    run: Run,
    pattern: str | None = None,
) -> DataFrame:
    """Run the equivalent of :func:`~bookfeed.jobs.sync.run_sync` on a single large file."""
    scan = scan_bulk_export(file, layout)
    numbering = make_distributed_numbering(
        F.asc_nulls_last("event_time"), chronological_sort_key(scan.catalog)
    )
    return write_missing_entries(scan, Books.of(journal), run, numbering, pattern)


def run_bulk_convert(
    file: BulkFile,
    journal: DataFrame | Books,
    run: Run,
    catalog: Catalog = BUILT_IN,
    pattern: str | None = None,
) -> DataFrame:
    """Run the equivalent of :func:`~bookfeed.jobs.convert.run_convert` on a single large file."""
    return write_missing_entries(
        scan_bulk_csv(file, catalog),
        Books.of(journal),
        run,
        make_distributed_numbering("row_no"),
        pattern,
    )
