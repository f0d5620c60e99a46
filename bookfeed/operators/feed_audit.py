"""Audits of the statement feed: gaps, overlapping files, balance reconciliation and recurring payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.dates import month_start, parse_date
from bookfeed.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, sum_money
from bookfeed.layouts import revolut
from bookfeed.operators.bookings import net_amount
from bookfeed.operators.feed import (
    MOVEMENT_KEYS,
    NUMERIC_COLUMNS,
    ACCOUNT_CURRENCY_KEYS,
    filter_booked_rows,
)
from bookfeed.operators.graphs import with_connected_component
from bookfeed.operators.history import ACCOUNT_KEYS
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.running import previous, with_running_in_any_order
from bookfeed.storage import materialize

BANK_ORDER = ("completed_at", "row_id")


def _with_previous(
    movements: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the previous movement in the group as ``before``, and the days since it completed as ``gap_days``."""
    projected = movements.select(*keys, *BANK_ORDER, *NUMERIC_COLUMNS)
    lagged = with_running_in_any_order(
        projected, keys, BANK_ORDER, before=previous(BANK_ORDER, value_col)
    )
    return lagged.withColumn(
        "gap_days", F.datediff("completed_at", "before.completed_at")
    )


def find_balance_breaks(movements: DataFrame) -> DataFrame:
    """Find movements whose balance isn't the previous balance plus their net amount, which indicates missing rows."""
    expected_balance = F.col("before.balance") + net_amount()
    return (
        _with_previous(movements, ACCOUNT_CURRENCY_KEYS, "balance")
        .filter(F.col("balance") != expected_balance)
        .select(
            "row_id",
            *ACCOUNT_KEYS,
            F.col("before.row_id").alias("previous_row_id"),
            expected_balance.cast(MONEY_TYPE).alias("expected"),
            (F.col("balance") - expected_balance).cast(MONEY_TYPE).alias("missing"),
            "gap_days",
        )
    )


def find_month_gaps(feed: DataFrame) -> DataFrame:
    """Find each account's ranges of calendar months with no completed rows, between two months that have data."""
    month = month_start(parse_date(F.col("completed"), revolut.TIME_PATTERN))
    active_months = feed.select(*ACCOUNT_KEYS, month.alias("month")).distinct()
    # One row per month keeps the window partitions small. A null month sorts first and never starts a gap.
    month_pairs = active_months.withColumn(
        "next", F.lead("month").over(Window.partitionBy(*ACCOUNT_KEYS).orderBy("month"))
    )
    return month_pairs.select(
        *ACCOUNT_KEYS,
        F.add_months("month", 1).alias("first_month"),
        F.add_months("next", -1).alias("last_month"),
        (F.months_between("next", "month").cast("int") - 1).alias("months"),
    ).filter(F.col("months") > 0)


def reconcile_closing_balances(movements: DataFrame, journal: DataFrame) -> DataFrame:
    """Compare the bank's closing balance with the journal total plus unsynced movements, per account and currency.

    ``movements`` must have a boolean ``synced`` column.
    """
    bank_balances = movements.groupBy(*ACCOUNT_CURRENCY_KEYS).agg(
        F.max("completed_at").alias("as_of"),
        F.max_by("balance", F.struct(*BANK_ORDER)).alias("bank_balance"),
        sum_money(F.when(~F.col("synced"), net_amount())).alias("unsynced_total"),
    )
    journal_balances = journal.withColumnsRenamed(
        {"account": "acct", "commodity": "currency"}
    )
    journal_balances = journal_balances.groupBy(*ACCOUNT_CURRENCY_KEYS).agg(
        sum_money("amount").alias("journal_total")
    )
    journal_total = F.zeroifnull("journal_total").cast(MONEY_TOTAL_TYPE)
    difference = F.col("bank_balance") - journal_total - F.col("unsynced_total")
    return bank_balances.join(
        journal_balances, list(ACCOUNT_CURRENCY_KEYS), "left"
    ).select(
        *ACCOUNT_CURRENCY_KEYS,
        "as_of",
        "bank_balance",
        journal_total.alias("journal_total"),
        "unsynced_total",
        difference.cast(MONEY_TOTAL_TYPE).alias("difference"),
    )


def find_recurring_payments(
    movements: DataFrame,
    min_payments: int = 4,
    gap_days: tuple[int, int] = (26, 35),
    min_share: float = 0.75,
) -> DataFrame:
    """Find payees paid monthly: at least ``min_share`` of the gaps between payments are in the ``gap_days`` range."""
    keys = [*ACCOUNT_KEYS, "payee", "currency"]
    payments = _with_previous(
        movements.filter((F.col("amount") < 0) & (F.col("payee") != "")), keys, "amount"
    )
    return (
        payments.groupBy(*keys)
        .agg(
            F.count("*").alias("payments"),
            F.abs(F.max_by("amount", F.struct(*BANK_ORDER))).alias("last_amount"),
            F.count_if(F.col("amount") != F.col("before.amount")).alias(
                "price_changes"
            ),
            F.add_months(F.max("completed_at"), 1).alias("next_due"),
            F.count_if(F.col("gap_days").between(*gap_days)).alias("monthly_gaps"),
        )
        .filter(
            (F.col("payments") >= min_payments)
            & (F.col("monthly_gaps") >= (F.col("payments") - 1) * min_share)
        )
        .drop("monthly_gaps")
    )


def group_overlapping_files(feed: DataFrame) -> DataFrame:
    """Group files into connected components by shared movements, and count each file's total and new movements.

    Each file is linked only to the first file that contains each of its movements. This yields the same components
    as linking all files pairwise, without being quadratic in the number of duplicates of a movement.
    """
    file_movements = materialize(
        filter_booked_rows(feed).select(*MOVEMENT_KEYS, "file_id").distinct()
    )
    first_files = file_movements.groupBy(*MOVEMENT_KEYS).agg(
        F.min("file_id").alias("first_holder")
    )
    overlaps = materialize(
        skew_safe_join(file_movements, first_files, MOVEMENT_KEYS)
        .groupBy("file_id", "first_holder")
        .count()
    )

    file_stats = overlaps.groupBy("file_id").agg(
        F.sum("count").alias("movements"),
        F.sum(
            F.when(F.col("file_id") == F.col("first_holder"), F.col("count")).otherwise(
                0
            )
        ).alias("new_movements"),
    )
    components = with_connected_component(
        file_stats, "file_id", overlaps.select("file_id", "first_holder")
    )
    component_sizes = components.groupBy("component").agg(F.count("*").alias("files"))
    return skew_safe_join(components, component_sizes, ["component"]).select(
        "file_id",
        F.col("component").alias("first_file_id"),
        "files",
        "movements",
        "new_movements",
    )
