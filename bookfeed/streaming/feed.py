"""Streaming jobs on the at-least-once row feed."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookfeed.functions.dates import month_start
from bookfeed.functions.numbers import sum_money
from bookfeed.operators.feed import (
    MOVEMENT_KEYS,
    ACCOUNT_CURRENCY_KEYS,
    filter_booked_rows,
)
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.payments import (
    PAYMENT_KEYS,
    is_pending,
    payment_versions,
    match_settlements,
)
from bookfeed.sinks.periods import PeriodSpec, KeyedTable, PeriodTable
from bookfeed.sinks.run import Run
from bookfeed.storage import materialize
from bookfeed.streaming.batches import start_runs

_MONTHLY_TOTAL_KEYS = (*ACCOUNT_CURRENCY_KEYS, "month_start")


def movements_table(spark: SparkSession, out: str) -> PeriodTable:
    """Return the table of deduplicated movements."""
    return PeriodTable(
        spark,
        f"{out}/movements",
        PeriodSpec.of_time("completed_at"),
        sorted_by="book_id",
    )


def balances_table(spark: SparkSession, out: str) -> KeyedTable:
    """Return the table of the latest bank balance per account and currency."""
    return KeyedTable(
        spark, f"{out}/balances", PeriodSpec.of_books(), ACCOUNT_CURRENCY_KEYS
    )


def totals_table(spark: SparkSession, out: str) -> KeyedTable:
    """Return the table of totals per account, currency and month."""
    return KeyedTable(
        spark, f"{out}/totals", PeriodSpec.of_time("month_start"), _MONTHLY_TOTAL_KEYS
    )


def settlements_table(spark: SparkSession, out: str) -> KeyedTable:
    """Return the table holding the settlement status of each pending row."""
    return KeyedTable(
        spark, f"{out}/settlements", PeriodSpec.of_counter("row_id"), ["row_id"]
    )


def _append_new_movements(df: DataFrame, run: Run) -> DataFrame:
    """Append and return the distinct movements that no earlier batch has stored."""
    incoming = df.select(*MOVEMENT_KEYS)
    table = movements_table(run.spark, run.out)
    existing = table.near(incoming, incoming.schema, before=run.load)
    return table.append(
        skew_safe_join(incoming.distinct(), existing, MOVEMENT_KEYS, "left_anti"),
        run.load,
    )


def start_dedupe(
    feed: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Append each movement to :func:`movements_table` once, no matter how late its duplicates arrive.

    Batches are deduplicated against the table itself. ``dropDuplicates`` would store the same rows again as
    streaming state and, lacking map-side aggregation, would shuffle all duplicates of a movement to one task.
    """

    def append_batch(batch: DataFrame, run: Run) -> None:
        _append_new_movements(materialize(batch), run)

    return start_runs(
        filter_booked_rows(feed).select(*MOVEMENT_KEYS), out, append_batch, interval
    )


def start_latest_balances(
    feed: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :func:`balances_table`. Rows are ordered by completion time, so a late file cannot revert a balance."""
    latest = F.max(F.struct(F.col("completed_at").alias("as_of"), "row_id", "balance"))
    balances = (
        filter_booked_rows(feed)
        .groupBy(*ACCOUNT_CURRENCY_KEYS)
        .agg(latest.alias("latest"), F.min("completed_at").alias("first_seen"))
    )
    balances = balances.select(
        *ACCOUNT_CURRENCY_KEYS,
        "latest.row_id",
        "latest.as_of",
        "latest.balance",
        "first_seen",
    )

    def upsert_balances(batch: DataFrame, run: Run) -> None:
        # Spark commits state as the batch is consumed, so materialize it even if its load is already committed.
        balances_table(run.spark, out).upsert(materialize(batch), run.load)

    return start_runs(balances, out, upsert_balances, interval, output_mode="update")


def _merge_monthly_totals(totals: DataFrame) -> DataFrame:
    sums = (sum_money(name).alias(name) for name in ("inflow", "outflow", "fees"))
    return totals.groupBy(*_MONTHLY_TOTAL_KEYS).agg(
        F.sum("movements").alias("movements"), *sums
    )


def start_monthly_totals(
    feed: DataFrame,
    out: str,
    max_delay: timedelta = timedelta(days=90),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain :func:`totals_table`, counting each movement once in the month it completed.

    Rows received more than ``max_delay`` after completion go to the ``late_rows`` table instead. Lateness is
    evaluated per row; with a watermark, a single future-dated row could cause other rows to be treated as late.
    """

    def update_totals(batch: DataFrame, run: Run) -> None:
        is_late = F.col("received_at") > F.col("completed_at") + max_delay
        materialized_batch = materialize(batch)
        run.store("late_rows", materialized_batch.filter(is_late))
        new_movements = _append_new_movements(materialized_batch.filter(~is_late), run)
        batch_totals = _merge_monthly_totals(
            new_movements.select(
                *ACCOUNT_CURRENCY_KEYS,
                month_start(F.col("completed_at")).alias("month_start"),
                F.lit(1).alias("movements"),
                F.greatest("amount", F.lit(0)).alias("inflow"),
                F.greatest(F.negative("amount"), F.lit(0)).alias("outflow"),
                F.col("fee").alias("fees"),
            )
        )
        table = totals_table(run.spark, out)
        existing = table.current(
            batch_totals.schema,
            before=run.load,
            matching=batch_totals.select(*_MONTHLY_TOTAL_KEYS),
        )
        table.upsert(
            _merge_monthly_totals(existing.unionByName(batch_totals)), run.load
        )

    return start_runs(
        filter_booked_rows(feed).select(
            "row_id", "file_id", "received_at", *MOVEMENT_KEYS
        ),
        out,
        update_totals,
        interval,
    )


def start_pending_settlement(
    feed: DataFrame, out: str, days: int = 90, interval: str | None = None
) -> StreamingQuery:
    """Maintain :func:`settlements_table`. A pending row is ``open`` until another row settles it within ``days``.

    The feed must arrive in ``received_at`` order. Each batch then reads only the versions stored for the
    last ``days`` days, and re-evaluates only the payments that appear in the batch and have a pending row.
    """

    def update_settlements(batch: DataFrame, run: Run) -> None:
        versions_table = run.period_table(
            "versions", PeriodSpec.of_time("received_at"), sorted_by="book_id"
        )
        incoming = versions_table.append(payment_versions(batch), run.load)
        recent = versions_table.near(
            incoming,
            before=run.load,
            look_back=math.ceil(timedelta(days=days).total_seconds()),
        )
        versions = incoming.withColumn("is_new", F.lit(True)).unionByName(
            recent, allowMissingColumns=True
        )
        may_change = F.bool_or("is_new") & F.bool_or(is_pending())
        affected_keys = (
            versions.groupBy(*PAYMENT_KEYS)
            .agg(may_change.alias("may_change"))
            .filter("may_change")
        )
        settlements = match_settlements(
            skew_safe_join(versions, affected_keys, PAYMENT_KEYS, "left_semi"), days
        )
        settlements_table(run.spark, out).upsert(settlements, run.load)

    return start_runs(feed, out, update_settlements, interval)
