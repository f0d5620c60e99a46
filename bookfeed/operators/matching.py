"""Match bank movements with their counterparts. Two rows are paired only if each is the other's best match.

Equal amounts are common, so the full set of candidate pairs is never generated. Each matcher first prunes the rows
that cannot be a best match, which doesn't affect the result and leaves a bounded number of rows per day or second.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.dates import to_epoch_seconds
from bookfeed.operators.bookings import net_amount
from bookfeed.operators.history import with_csvid

TWO_DAYS_IN_SECONDS = 2 * 24 * 3600


def get_manual_postings(journal: DataFrame) -> DataFrame:
    """Return the postings that didn't come from a statement row, with columns renamed to match the movements schema."""
    manual_postings = with_csvid(journal).filter(F.isnull("csvid"))
    return manual_postings.withColumnsRenamed(
        {"account": "acct", "commodity": "currency", "entry_date": "day"}
    )


def filter_mutual_best_matches(
    candidates: DataFrame, left_id_col: str, right_id_col: str, cost: Column
) -> DataFrame:
    """Keep the pairs that have the lowest ``cost`` for both of their ids, breaking ties by the other side's lowest id."""

    def rank_by_cost(partition_col: str, tiebreak_col: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(partition_col).orderBy(cost, tiebreak_col)
        )

    ranked = candidates.withColumn(
        "worst_place",
        F.greatest(
            rank_by_cost(left_id_col, right_id_col),
            rank_by_cost(right_id_col, left_id_col),
        ),
    )
    return ranked.filter(F.col("worst_place") == 1).drop("worst_place")


def match_manual_entries(
    unsynced: DataFrame, journal: DataFrame, max_days: int = 3
) -> DataFrame:
    """Match unsynced movements to the manual postings with the same account and amount that are closest in date.

    Among rows with the same join key only the lowest id can be a best match, so each side is deduplicated to one row
    per key and day, and each row has at most ``2 * max_days + 1`` candidates.
    """
    join_keys = ["book_id", "acct", "currency", "amount", "day"]
    movements = unsynced.withColumns(
        {"amount": net_amount(), "day": F.col("started_at").cast("date")}
    )
    movements = movements.groupBy(*join_keys).agg(F.min("row_id").alias("row_id"))
    manual_postings = (
        get_manual_postings(journal)
        .groupBy(*join_keys)
        .agg(F.min("posting_id").alias("posting_id"))
    )

    with_offsets = movements.withColumn(
        "offset", F.explode(F.sequence(F.lit(-max_days), F.lit(max_days)))
    )
    candidates = with_offsets.withColumn("day", F.date_add("day", "offset")).join(
        manual_postings, join_keys
    )
    candidates = candidates.select(
        "row_id", "posting_id", F.abs("offset").alias("days_apart")
    )
    return filter_mutual_best_matches(
        candidates, "row_id", "posting_id", F.col("days_apart")
    )


def _get_transfer_candidates(movements: DataFrame) -> DataFrame:
    """Keep the possible best matches: per second and amount, the first movement of each of the first two accounts."""
    group_keys = ["book_id", "currency", "amount", "second"]
    timestamped = movements.filter(F.col("amount") != 0).withColumn(
        "second", to_epoch_seconds("completed_at")
    )
    first_per_account = timestamped.groupBy(*group_keys, "acct").agg(
        F.min("row_id").alias("row_id")
    )
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy("row_id"))
    return (
        first_per_account.withColumn("place", rank)
        .filter(F.col("place") <= 2)
        .drop("place")
    )


def _find_best_counterparts(candidates: DataFrame, max_lag: int) -> DataFrame:
    """Find each row's best counterpart as ``choice``, with the time between them as ``lag_seconds``.

    This is an as-of match in two directions: every row is a probe in one and a match target in the other. Incoming
    rows search backwards in time; outgoing rows search forwards, implemented as backwards over negated timestamps.
    Each direction is partitioned into time buckets of ``max_lag``, and targets are replicated into the next bucket.
    """
    sign = F.when(F.col("amount") > 0, 1).otherwise(-1)

    def build_event(direction: Column, is_probe: bool, bucket_offset: int) -> Column:
        signed_time = F.col("second") * direction
        time_bucket = F.floor(signed_time / max(max_lag, 1)) + bucket_offset
        return F.struct(
            direction.alias("sweep"),
            F.lit(is_probe).alias("seeking"),
            signed_time.alias("clock"),
            time_bucket.alias("period"),
        )

    events = candidates.select(
        "*",
        F.inline(
            F.array(
                build_event(sign, True, 0),
                build_event(-sign, False, 0),
                build_event(-sign, False, 1),
            )
        ),
    )
    preceding_window = (
        Window.partitionBy("book_id", "currency", "amount", "sweep", "period")
        .orderBy("clock", "seeking", F.desc("row_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_target = ~F.col("seeking")
    nearest_is_other_account = F.col("nearest.acct") != F.col("acct")
    nearest = F.last(
        F.when(is_target, F.struct("clock", "row_id", "acct")), ignorenulls=True
    ).over(preceding_window)
    # If the nearest target is on the same account, the one just before the last account change is the nearest valid one.
    fallback = F.last(
        F.when(is_target & nearest_is_other_account, F.col("nearest")), ignorenulls=True
    ).over(preceding_window)
    return (
        events.withColumn("amount", F.abs("amount"))
        .withColumn("nearest", nearest)
        .withColumn(
            "choice",
            F.when(nearest_is_other_account, F.col("nearest")).otherwise(fallback),
        )
        .withColumn("lag_seconds", F.col("clock") - F.col("choice.clock"))
        .filter(F.col("seeking") & (F.col("lag_seconds") <= max_lag))
    )


def match_own_transfers(
    movements: DataFrame, max_lag_seconds: int = TWO_DAYS_IN_SECONDS
) -> DataFrame:
    """Match outgoing movements to the next incoming movement of the opposite amount on another account in the book."""
    is_incoming = F.col("sweep") > 0
    row_id = F.col("row_id")
    counterpart_id = F.col("choice.row_id")
    best_matches = _find_best_counterparts(
        _get_transfer_candidates(movements), max_lag_seconds
    ).select(
        F.when(is_incoming, counterpart_id).otherwise(row_id).alias("out_row_id"),
        F.when(is_incoming, row_id).otherwise(counterpart_id).alias("in_row_id"),
        "book_id",
        "amount",
        "lag_seconds",
    )
    return (
        best_matches.groupBy(*best_matches.columns)
        .count()
        .filter(F.col("count") == 2)
        .drop("count")
    )
