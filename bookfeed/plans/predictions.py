"""Queries that train and apply a model. Each one saves its model and a report under ``out``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfeed.learning.accounts import run_account_model, run_payee_model
from bookfeed.learning.column_roles import run_layout_inference
from bookfeed.learning.forecast import run_forecast
from bookfeed.learning.manual_links import run_link_model
from bookfeed.operators.feed import (
    movements,
    movements_with_sync_state,
    build_pending_entries,
)
from bookfeed.sinks.run import Run
from bookfeed.sources.tables import read_feed, read_journal, read_table


def learn_counter_account(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Predict expense accounts from payee, amount and book for entries dated on or after ``cutoff``."""
    predictions = run_account_model(
        read_journal(spark, folder), cutoff, Run.start(spark, out)
    )
    return predictions.select(
        "posting_id", F.col("label").alias("actual"), "predicted", "confidence"
    )


def learn_unseen_payee_account(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Predict expense accounts for new outflows whose payee has no history on the source account."""
    journal = read_journal(spark, folder)
    unseen_payee_entries = build_pending_entries(
        read_feed(spark, folder), journal
    ).filter("amount < 0 AND total = 0")
    return run_payee_model(
        journal, unseen_payee_entries.select("row_id", "payee"), Run.start(spark, out)
    )


def forecast_monthly_outflow(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    first_month: date = date(2024, 10, 1),
) -> DataFrame:
    """Forecast each active account's spending for the three months starting at ``first_month``."""
    return run_forecast(
        movements(read_feed(spark, folder)), first_month, Run.start(spark, out)
    )


def learn_manual_entry_links(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Link unsynced movements to likely manual entries that don't exactly match the bank's record."""
    journal = read_journal(spark, folder)
    unsynced = movements_with_sync_state(read_feed(spark, folder), journal).filter(
        "NOT synced"
    )
    return run_link_model(unsynced, journal, Run.start(spark, out))


def infer_unknown_layout(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Infer the role of each column in unrecognised CSV files, as a starting point for a layout definition."""
    return run_layout_inference(
        read_table(spark, folder, "csv_files"), Run.start(spark, out)
    )
