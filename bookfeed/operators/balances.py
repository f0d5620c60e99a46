"""Reports on journal amounts. Commodities are never converted, and null is treated as a separate commodity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.accounts import (
    FEE_ACCOUNT_PREFIX,
    ancestor_at_depth,
    account_depths,
    is_expense,
    is_fee,
)
from bookfeed.functions.dates import month_start
from bookfeed.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, sum_money
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.journal_audit import BALANCE_KEYS
from bookfeed.operators.running import RunningAggregate, with_running_aggregates
from bookfeed.storage import materialize

# Amounts are binned into blocks on a logarithmic scale, each about 3% wide.
_BLOCKS_PER_LOG_UNIT = 32


def roll_up_account_tree(journal: DataFrame) -> DataFrame:
    """Compute the trial balance for every ``node`` of each book's account tree.

    Postings are pre-aggregated by account, so only accounts, not postings, are exploded to their ancestors.
    """
    account_totals = journal.groupBy(*BALANCE_KEYS).agg(
        sum_money("amount").alias("amount"), F.count("*").alias("postings")
    )
    nodes = account_totals.withColumn(
        "depth", F.explode(account_depths("account"))
    ).withColumn("node", ancestor_at_depth("account", "depth"))
    return nodes.groupBy("book_id", "node", "commodity", "depth").agg(
        sum_money("amount").alias("total"),
        sum_money(F.when(F.col("node") == F.col("account"), F.col("amount"))).alias(
            "own_total"
        ),
        F.sum("postings").alias("postings"),
    )


def compute_monthly_balances(journal: DataFrame) -> DataFrame:
    """Compute inflow, outflow and closing balance per account and month, through the book's last month."""
    amount = F.col("amount")
    active_months = journal.groupBy(
        *BALANCE_KEYS, month_start(F.col("entry_date")).alias("month")
    ).agg(
        sum_money(F.when(amount > 0, amount)).alias("inflow"),
        sum_money(F.when(amount < 0, -amount)).alias("outflow"),
        F.count("*").alias("postings"),
    )
    book_end_months = journal.groupBy("book_id").agg(
        month_start(F.max("entry_date")).alias("book_end")
    )

    # There is one row per month, so the size of each window partition is bounded by the number of months.
    month_window = Window.partitionBy(*BALANCE_KEYS).orderBy("month")
    month_ranges = active_months.withColumns(
        {
            "closing": F.sum(F.col("inflow") - F.col("outflow"))
            .over(month_window)
            .cast(MONEY_TOTAL_TYPE),
            "last_idle": F.add_months(F.lead("month").over(month_window), -1),
        }
    )
    gap_months = F.months_between(F.coalesce("last_idle", "book_end"), "month").cast(
        "int"
    )
    all_months = skew_safe_join(month_ranges, book_end_months, ["book_id"]).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), gap_months))
    )
    is_active = F.col("offset") == 0
    activity_cols = (
        F.when(is_active, F.col(name)).otherwise(0).alias(name)
        for name in ("inflow", "outflow", "postings")
    )
    return all_months.select(
        *BALANCE_KEYS,
        F.add_months("month", "offset").alias("month_start"),
        *activity_cols,
        "closing"
    )


def summarize_fees(journal: DataFrame) -> DataFrame:
    """Aggregate bank fees per commodity at three grains: ``bank_month``, ``bank`` and ``all``."""
    bank = F.substr("account", F.lit(len(FEE_ACCOUNT_PREFIX) + 1)).alias("bank")
    fees_per_book = (
        journal.filter(is_fee("account"))
        .groupBy(
            "commodity",
            bank,
            month_start(F.col("entry_date")).alias("month_start"),
            "book_id",
        )
        .agg(sum_money("amount").alias("fees"), F.count("*").alias("postings"))
    )
    group_cols = ["commodity", "bank", "month_start"]
    totals = fees_per_book.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        sum_money("fees").alias("fees"),
        F.sum("postings").alias("postings"),
        F.count_distinct("book_id").alias("books"),
    )
    grain = (
        F.when(F.isnull("bank"), "all")
        .when(F.isnull("month_start"), "bank")
        .otherwise("bank_month")
    )
    return totals.select(
        "commodity",
        grain.alias("grain"),
        "bank",
        "month_start",
        "fees",
        "postings",
        "books",
    )


def lower_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact lower median of the non-negative ``value_col`` per group, as ``output_col``.

    Each row must have its frequency in ``copies`` and its group's total count in ``size``. Spark's exact percentile
    holds a whole group in memory, so this finds the midpoint of a cumulative count instead.
    """
    block = F.floor(F.log1p(value_col) * _BLOCKS_PER_LOG_UNIT)
    cumulative_counts = with_running_aggregates(
        histogram, keys, [value_col], block, reached=RunningAggregate(F.sum, "copies")
    )
    median_rows = cumulative_counts.filter(
        "2 * reached >= size AND 2 * (reached - copies) < size"
    )
    return median_rows.select(*keys, F.col(value_col).alias(output_col))


def find_amount_outliers(
    journal: DataFrame, min_postings: int = 8, mad_multiplier: int = 10
) -> DataFrame:
    """Find expenses that deviate from their payee's median by more than both ``mad_multiplier`` MADs and half the median.

    The median (``typical``) and the median absolute deviation (MAD, ``spread``) are used because they are robust
    to outliers.
    """
    keys = ["book_id", "payee", "commodity"]
    expenses = journal.filter(
        is_expense("account")
        & ~is_fee("account")
        & (F.col("amount") > 0)
        & F.isnotnull("payee")
    )
    amount_counts = expenses.groupBy(*keys, "amount").agg(F.count("*").alias("copies"))
    group_sizes = (
        amount_counts.groupBy(*keys)
        .agg(F.sum("copies").alias("size"))
        .filter(F.col("size") >= min_postings)
    )
    histogram = materialize(skew_safe_join(amount_counts, group_sizes, keys))

    deviation = F.abs(F.col("amount") - F.col("typical")).cast(MONEY_TYPE)
    deviations = skew_safe_join(
        histogram, lower_median(histogram, keys, "amount", "typical"), keys
    )
    deviations = materialize(deviations.withColumn("deviation", deviation))
    deviations_with_mad = skew_safe_join(
        deviations, lower_median(deviations, keys, "deviation", "spread"), keys
    )
    outliers = deviations_with_mad.filter(
        (F.col("deviation") > F.col("spread") * mad_multiplier)
        & (F.col("deviation") * 2 > F.col("typical"))
    )
    return skew_safe_join(expenses, outliers, [*keys, "amount"]).select(
        "posting_id", "amount", "typical", "spread"
    )
