"""Reporting queries for balances, fees and spending patterns."""

from pyspark.sql import DataFrame, SparkSession

from bookfeed.operators import balances, feed_audit
from bookfeed.operators.feed import movements
from bookfeed.sources.tables import read_feed, read_journal


def account_tree_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's trial balance, rolled up through its account hierarchy."""
    return balances.roll_up_account_tree(read_journal(spark, folder))


def monthly_account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's monthly inflow, outflow and closing balance, including months with no activity."""
    return balances.compute_monthly_balances(read_journal(spark, folder))


def bank_fee_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the fee postings created by syncs by bank and month, with subtotals."""
    return balances.summarize_fees(read_journal(spark, folder))


def unusual_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find expenses that are outliers for their payee, for example because of a misparsed decimal separator."""
    return balances.find_amount_outliers(read_journal(spark, folder))


def recurring_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find monthly subscriptions and other recurring charges, with their latest price and next due date."""
    return feed_audit.find_recurring_payments(movements(read_feed(spark, folder)))
