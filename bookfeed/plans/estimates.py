"""Approximate queries across all books, backed by compact sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfeed.operators import sketches
from bookfeed.operators.buckets import BUCKET
from bookfeed.operators.feed import with_identity_columns
from bookfeed.operators.id_filter import IdBloomFilter
from bookfeed.sinks.run import Run
from bookfeed.sources.tables import read_feed, read_journal
from bookfeed.storage import materialize


def approx_distinct_payees(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Estimate the distinct payee count of each expense account, per month and overall (period ``all``).

    The monthly sketches are stored as ``payee_sketches`` and can be merged to query any other range of months.
    """
    monthly_sketches = Run.start(spark, out).store(
        "payee_sketches",
        sketches.build_monthly_payee_sketches(read_journal(spark, folder)),
    )
    per_month = monthly_sketches.select(
        "account",
        "period",
        "postings",
        F.theta_sketch_estimate("sketch").alias("payees"),
    )
    return per_month.unionByName(
        sketches.estimate_distinct_payees(monthly_sketches).withColumn(
            "period", F.lit("all")
        )
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of expenses per account and currency, for use as review thresholds."""
    return sketches.estimate_amount_quantiles(read_journal(spark, folder))


def approx_frequent_payees(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent statement payees, which benefit most from a shared cleanup rule."""
    return sketches.find_frequent_payees(read_feed(spark, folder))


def synced_id_prefilter(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Check feed rows against a Bloom filter of the journal's ids, which is stored as ``id_filter``."""
    filter_table = Run.start(spark, out).store(
        "id_filter",
        IdBloomFilter.build(read_journal(spark, folder)).as_table(),
        [BUCKET],
    )
    feed_ids = with_identity_columns(read_feed(spark, folder)).select(
        "row_id", "book_id", F.col("typed_id").alias("csvid")
    )
    return (
        IdBloomFilter.from_table(filter_table)
        .screen(materialize(feed_ids.distinct()))
        .drop("book_id")
    )
