"""Card payment state tracking: a payment is first reported as pending, then completed or reverted by a later export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.dates import to_epoch_seconds
from bookfeed.functions.numbers import parse_number
from bookfeed.layouts.revolut import PENDING
from bookfeed.operators.feed import FEED_COLUMNS
from bookfeed.operators.running import RunningAggregate, with_running_in_any_order

# Columns that identify a payment across versions. The amount is excluded because it may change on settlement.
PAYMENT_KEYS = ("book_id", "acct", "product", "started", "description", "currency")


def is_pending() -> Column:
    """Return a predicate that is true for pending rows of :func:`payment_versions`."""
    return F.col("txn_state") == PENDING


def payment_versions(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the feed's payment columns, replace null cells with '' and deduplicate the rows."""
    columns = [
        *PAYMENT_KEYS,
        "row_id",
        "received_at",
        "txn_state",
        "amount",
        *extra_columns,
    ]
    return feed.fillna("", list(FEED_COLUMNS)).select(*columns).distinct()


def resolve_payment_states(versions: DataFrame) -> DataFrame:
    """Return each payment's current version, its number of ``versions``, and whether it ever ``was_pending``.

    A settled version takes precedence over a pending one, even a later one. Ties go to the highest ``row_id``.
    """
    current_version = F.max(
        F.struct((~is_pending()).alias("settled"), "row_id", "txn_state", "amount")
    )
    return (
        versions.groupBy(*PAYMENT_KEYS)
        .agg(
            current_version.alias("winner"),
            F.count("*").alias("versions"),
            F.bool_or(is_pending()).alias("was_pending"),
        )
        .select(
            *PAYMENT_KEYS,
            "winner.row_id",
            "winner.txn_state",
            "winner.amount",
            "versions",
            "was_pending"
        )
    )


def match_settlements(versions: DataFrame, days: int) -> DataFrame:
    """Match each pending row to the settled version with the lowest ``row_id`` received up to ``days`` later.

    Joining pending with settled rows would be quadratic in a payment's versions. Instead, time is bucketed into
    periods of ``days``, so a pending row's window is a suffix of its own period plus a prefix of the next.
    Both are running minima: one scans backward from the period's end, the other forward from its start.
    """
    window_seconds = days * 24 * 3600
    received_seconds = to_epoch_seconds("received_at", "decimal(18,6)")
    window_end = received_seconds + F.when(is_pending(), window_seconds).otherwise(0)

    def build_scan_key(direction: int, time: Column) -> Column:
        period = time - F.pmod(time, F.lit(window_seconds))
        return F.struct(
            F.lit(direction).alias("direction"),
            period.alias("period"),
            (time * direction).alias("place"),
        )

    running_minima = with_running_in_any_order(
        versions.select(
            "*",
            F.inline(
                F.array(
                    build_scan_key(-1, received_seconds), build_scan_key(1, window_end)
                )
            ),
        ),
        [*PAYMENT_KEYS, "direction", "period"],
        ["place", is_pending()],
        settler=RunningAggregate(
            F.min, F.when(~is_pending(), F.struct("row_id", "txn_state", "amount"))
        ),
    )
    settlements = (
        running_minima.filter(is_pending())
        .groupBy("row_id", "amount")
        .agg(F.min("settler").alias("settler"))
    )
    return settlements.select(
        "row_id",
        F.col("settler.row_id").alias("settled_row_id"),
        F.coalesce("settler.txn_state", F.lit("open")).alias("outcome"),
        (parse_number(F.col("amount")) != parse_number(F.col("settler.amount"))).alias(
            "amount_changed"
        ),
    )
