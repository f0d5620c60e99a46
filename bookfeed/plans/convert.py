"""Queries that detect the layout of plain CSV files and convert them to journal entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfeed.jobs.convert import run_convert, run_convert_months
from bookfeed.jobs.parse import run_parse
from bookfeed.layouts import BUILT_IN, Catalog
from bookfeed.layouts.coop import COOP
from bookfeed.operators.bookings import classify
from bookfeed.operators.entries import POSTING_COLUMNS, explode_postings
from bookfeed.operators.export_audit import build_run_report
from bookfeed.sinks.monthly import MonthlyFolder
from bookfeed.sinks.run import Run
from bookfeed.sources.csv_files import detect_layouts, profile_columns, scan_csv_files
from bookfeed.sources.exports import Exports
from bookfeed.sources.tables import read_journal, read_table
from bookfeed.storage import scratch_scope


def detect_csv_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each CSV file's layout from its set of column names."""
    return detect_layouts(read_table(spark, folder, "csv_files")).select(
        "file_id", "status", "layout", "fitting"
    )


def csv_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Infer whether each column of each CSV file is empty, integer, decimal or text."""
    return profile_columns(read_table(spark, folder, "csv_files"))


def _convert(
    spark: SparkSession,
    folder: str,
    out: str | None,
    catalog: Catalog = BUILT_IN,
    layout: str | None = None,
) -> DataFrame:
    files = read_table(spark, folder, "csv_files")
    return run_convert(
        files, read_journal(spark, folder), Run.start(spark, out), catalog, layout
    )


def convert_csv_files(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Convert CSV files of any known layout and return the text of each entry not yet in the journals."""
    return _convert(spark, folder, out).select(
        "file_id", "row_no", "layout", "csvid", "entry_text"
    )


def convert_wallet(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Convert manually maintained cash wallet files and return the postings not yet in the journals."""
    return explode_postings(_convert(spark, folder, out, layout="wallet")).select(
        "file_id", "row_no", *POSTING_COLUMNS
    )


def convert_custom_layout(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Convert files with a declaratively defined custom layout, using the same job as the built-in layouts."""
    postings = explode_postings(
        _convert(spark, folder, out, BUILT_IN.register(COOP), COOP.name)
    )
    return postings.select(
        "file_id",
        "row_no",
        "pos",
        "entry_date",
        "payee",
        "account",
        "amount",
        "currency",
        "csvid",
    )


def convert_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per CSV file, how a conversion handles its records."""
    return build_run_report(
        classify(scan_csv_files(read_table(spark, folder, "csv_files"))),
        read_journal(spark, folder),
    )


def parse_then_convert(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run the two-step workflow: parse the exports into the monthly folder, then convert the files in it."""
    parse_run = Run.start(spark, out)
    with scratch_scope(spark):
        run_parse(Exports.read(spark, folder), parse_run)
    monthly_folder = MonthlyFolder(spark, parse_run.out)
    entries = run_convert_months(
        monthly_folder, read_journal(spark, folder), Run.start(spark, parse_run.out)
    )
    return entries.select(
        "book_id", "acct", F.col("file_name").alias("chunk"), "csvid", "entry_text"
    )
