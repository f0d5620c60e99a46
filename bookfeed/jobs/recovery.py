"""Retry exports that failed validation, using a different layout, file extension or encoding."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.text import decode_utf16
from bookfeed.jobs.sync import event_time_numbering, write_new_entries
from bookfeed.operators.bookings import filter_bookings, classify, get_quarantined_input
from bookfeed.operators.consulting import Books
from bookfeed.operators.entries import deduplicate_by_arrival
from bookfeed.operators.history import ROW_ID_KEYS
from bookfeed.operators.joins import skew_safe_join
from bookfeed.sinks.run import Run
from bookfeed.sources.exports import Exports, scan_exports
from bookfeed.sources.scan import OK, get_failed_files
from bookfeed.sources.text_exports import DECODED
from bookfeed.storage import materialize, scratch_scope


def detect_export_layouts(exports: Exports) -> DataFrame:
    """Return the files that pass validation for exactly one layout, with that layout and its file extension applied.

    UTF-16 content with a byte-order mark is decoded first. Headers, labels and cells are never repaired.
    """
    layouts = exports.catalog.exported_as()
    extension = layouts.setting(lambda layout: f".{layout.export.extension}", "string")
    file_name = F.when(
        F.endswith("file_name", extension), F.col("file_name")
    ).otherwise(F.concat("file_name", extension))
    decoded_df = exports.files.withColumn(DECODED, decode_utf16("body"))
    candidates_df = decoded_df.withColumn(
        "layout", F.explode(F.lit(layouts.names))
    ).withColumn("file_name", file_name)
    valid_df = scan_exports(exports.limited_to(candidates_df)).files.filter(
        F.col("status") == OK
    )
    match_counts_df = valid_df.groupBy("file_id").agg(
        F.min("layout").alias("layout"), F.count("*").alias("fitting")
    )
    detected_df = match_counts_df.filter("fitting = 1").drop("fitting")
    return (
        decoded_df.drop("layout")
        .join(detected_df, "file_id")
        .withColumn("file_name", file_name)
    )


def run_recovery(exports: Exports, journal: DataFrame | Books, run: Run) -> DataFrame:
    """Write the bookings found only in failed exports as journal text. The exports and journal aren't modified.

    A booking is skipped if its ID appears in the journal, a valid export or a failed export received earlier. Files
    that match zero or multiple layouts stay in quarantine, along with the rejected records of the other files.

    Stores and returns the ``recovery`` table, with one row per failed file: its ``status``, its detected ``layout``,
    the number of ``bookings`` parsed with that layout, and how many were ``recovered``.
    """
    with scratch_scope(run.spark):
        initial_scan = classify(scan_exports(exports))
        failed_files = get_failed_files(initial_scan.files)
        retry_files = materialize(
            exports.files.join(failed_files, "file_id", "left_semi")
        )
        retry_scan = classify(
            scan_exports(
                exports.limited_to(
                    materialize(
                        detect_export_layouts(replace(exports, files=retry_files))
                    )
                )
            )
        )
        quarantine_dfs = get_quarantined_input(retry_scan) | {
            "files": failed_files.join(retry_scan.files, "file_id", "left_anti")
        }
        with run.quarantining(**quarantine_dfs):
            books = Books.of(journal)
            valid_ids = filter_bookings(initial_scan).select(*ROW_ID_KEYS).distinct()
            unmatched_df = skew_safe_join(
                books.missing(filter_bookings(retry_scan)),
                valid_ids,
                ROW_ID_KEYS,
                "left_anti",
            )
            recovered_df = materialize(deduplicate_by_arrival(unmatched_df))
            write_new_entries(
                recovered_df, books, run, event_time_numbering(retry_scan.catalog)
            )
            return run.store(
                "recovery",
                _report(
                    failed_files,
                    retry_scan.files,
                    bookings=filter_bookings(retry_scan),
                    recovered=recovered_df,
                ),
            )


def _report(
    failed_files: DataFrame, detected_files: DataFrame, **dfs_to_count: DataFrame
) -> DataFrame:
    report_df = failed_files.select("file_id", "status").join(
        detected_files.select("file_id", "layout"), "file_id", "left"
    )
    for name, df in dfs_to_count.items():
        report_df = report_df.join(
            df.groupBy("file_id").agg(F.count("*").alias(name)), "file_id", "left"
        )
    return report_df.fillna(0, list(dfs_to_count))
