"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "journal_postings": (
        "posting_id bigint, book_id bigint, xact_id bigint, entry_date date, aux_date date, cleared boolean, "
        "entry_code string, payee string, account string, commodity string, amount decimal(18,4), "
        "asserted decimal(18,4), note string, meta array<struct<tag: string, val: string>>"
    ),
    "export_files": (
        "file_id bigint, book_id bigint, acct string, layout string, file_name string, "
        "received_at timestamp_ntz, body binary"
    ),
    "sheet_cells": "file_id bigint, row_no int, col_no int, cell string",
    "pdf_lines": "file_id bigint, line_no int, page_no int, line_text string",
    "csv_files": (
        "file_id bigint, book_id bigint, acct string, file_name string, received_at timestamp_ntz, body string"
    ),
    "statement_rows": (
        "row_id bigint, file_id bigint, book_id bigint, acct string, received_at timestamp_ntz, txn_type string, "
        "product string, started string, completed string, description string, amount string, fee string, "
        "currency string, txn_state string, balance string"
    ),
    "journal_files": "file_id bigint, book_id bigint, file_name string, body string",
    "related_lines": "line_id bigint, book_id bigint, acct string, line_text string",
}


def table_schema(name: str) -> StructType:
    """Return the parsed schema of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Read the journal postings of all books."""
    return read_table(spark, folder, "journal_postings")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed of statement rows that are already split into columns."""
    return read_table(spark, folder, "statement_rows")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, as a placeholder for a missing input."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)
