"""Approximate aggregations using mergeable, bounded-size sketches that are built map-side before the shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.accounts import is_expense
from bookfeed.functions.dates import month_key
from bookfeed.operators.feed import feed_payee

# A sketch retains 2^13 hashes: it is exact up to that many payees and has about 1% error beyond that.
PAYEE_SKETCH_BITS = 13
# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_payee_sketches(journal: DataFrame) -> DataFrame:
    """Count ``postings`` and build a payee ``sketch`` per expense account and ``period`` (``yyyyMM``), across books.

    A theta sketch depends only on the set of input values, so duplicates and partitioning do not affect it.
    """
    expenses = journal.filter(is_expense("account") & F.isnotnull("payee"))
    # Hash first, because sketches ignore empty strings and '' is a valid payee.
    sketch = F.theta_sketch_agg(F.xxhash64("payee"), PAYEE_SKETCH_BITS)
    by_month = expenses.groupBy("account", month_key("entry_date").alias("period"))
    return by_month.agg(F.count("*").alias("postings"), sketch.alias("sketch"))


def estimate_distinct_payees(
    sketches: DataFrame, first_period: str = "000000", last_period: str = "999999"
) -> DataFrame:
    """Return total ``postings`` and estimated distinct ``payees`` per account over an inclusive range of months."""
    in_range = sketches.filter(F.col("period").between(first_period, last_period))
    distinct_payees = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", PAYEE_SKETCH_BITS)
    )
    return in_range.groupBy("account").agg(
        F.sum("postings").alias("postings"), distinct_payees.alias("payees")
    )


def estimate_amount_quantiles(journal: DataFrame) -> DataFrame:
    """Estimate the :data:`QUANTILES` of positive amounts per expense account and commodity, across books."""
    expenses = journal.filter(
        is_expense("account") & (F.col("amount") > 0) & F.isnotnull("commodity")
    )
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return expenses.groupBy("account", "commodity").agg(
        F.count("*").alias("postings"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def find_frequent_payees(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every payee that appears on at least ``min_share`` of the feed's rows, and none below half of that.

    The frequent-items sketch is sized to keep its error well under a quarter of ``min_share``, and the
    cutoff is three quarters of ``min_share``. ``total`` is the exact number of rows that have a payee.
    """
    rows = (
        feed.select("row_id", feed_payee().alias("payee"))
        .filter(F.col("payee") != "")
        .distinct()
    )
    top_k = F.call_function(
        "approx_top_k",
        F.col("payee"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(20 / min_share)),
    )
    counts = rows.agg(top_k.alias("top"), F.count("*").alias("total")).select(
        F.inline("top"), "total"
    )
    estimates = counts.toDF("payee", "estimate", "total")
    return estimates.filter(F.col("estimate") >= F.col("total") * (0.75 * min_share))
