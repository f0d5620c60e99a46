"""Link unsynced movements to manually entered postings by fuzzy matching on amount, date and payee.

There are no labelled pairs, so the model uses *decoys* as negative samples: repeating the candidate search with
posting dates shifted by several weeks yields only chance matches. As in Fellegi-Sunter record linkage, each
comparison level is weighted by the ratio of its frequency among real candidates to its frequency among decoys.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.text import normalize_payee, null_to_empty, trigrams, words
from bookfeed.operators.bookings import net_amount
from bookfeed.operators.feed import ACCOUNT_CURRENCY_KEYS
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.matching import get_manual_postings, filter_mutual_best_matches
from bookfeed.operators.running import RunningAggregate, with_running_in_any_order
from bookfeed.sinks.run import Run
from bookfeed.storage import materialize, scratch_scope

MAX_DAYS_APART = 7
# Maximum relative difference between two amounts for the same payment, e.g. when a tip was left out.
MAX_AMOUNT_GAP = 0.15
# Large enough to exclude the true match, and halfway between occurrences of a monthly recurring payment.
DECOY_SHIFT_DAYS = (-45, 45)
# Thresholds for each comparison column. Every threshold exceeded raises the comparison level by one (a worse match).
COMPARISON_THRESHOLDS = {
    "days_apart": (1, 3, 5),
    "amount_gap": (0, 0.01, 0.05),
    "payee_gap": (0, 0.3, 0.7),
}

_BLOCK_DAY_KEYS = ("block", "day")
_DAY_PAIR_KEYS = ("block", "stated_day", "typed_day", "shift")


def _explode_blocking_keys(df: DataFrame, id_column: str) -> DataFrame:
    """Emit each record once per blocking key (``block``), with its fields in a struct named ``row``.

    Within an account and currency, records are blocked on exact amount, on payee or a word's Soundex code, and on both.
    """
    payee_keys = F.array_distinct(
        F.concat(F.array("form"), F.transform(words("form"), F.soundex))
    )
    blocking_keys = F.concat(
        F.array(F.xxhash64(*ACCOUNT_CURRENCY_KEYS, "amount")),
        F.transform(
            payee_keys,
            lambda payee_key: F.xxhash64(*ACCOUNT_CURRENCY_KEYS, payee_key, "amount"),
        ),
        F.transform(
            payee_keys,
            lambda payee_key: F.xxhash64(
                *ACCOUNT_CURRENCY_KEYS, payee_key, F.signum("amount")
            ),
        ),
    )
    normalized = df.withColumn("form", normalize_payee(null_to_empty("payee"))).filter(
        F.col("amount") != 0
    )
    row = F.struct(F.col(id_column).alias("id"), "book_id", "amount", "form")
    return normalized.select(
        F.explode(blocking_keys).alias("block"), "day", row.alias("row")
    )


def _period(offset_days: int) -> Column:
    return F.floor((F.unix_date("day") + offset_days) / (2 * MAX_DAYS_APART))


def _build_day_pairs(movements: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each block's movement dates with its nearby posting dates, both unshifted and shifted."""
    posting_days = (
        postings.select("block", F.col("day").alias("typed_day"))
        .distinct()
        .withColumn("shift", F.explode(F.lit([0, *DECOY_SHIFT_DAYS])))
        .withColumn("day", F.date_add("typed_day", "shift"))
        .withColumn(
            "period",
            F.explode(F.sequence(_period(-MAX_DAYS_APART), _period(MAX_DAYS_APART))),
        )
    )
    movement_days = movements.select(
        "block", F.col("day").alias("stated_day"), _period(0).alias("period")
    ).distinct()
    day_pairs = movement_days.join(posting_days, ["block", "period"]).withColumn(
        "days_apart", F.abs(F.datediff("day", "stated_day"))
    )
    return day_pairs.filter(F.col("days_apart") <= MAX_DAYS_APART).select(
        *_DAY_PAIR_KEYS, "days_apart"
    )


def _pair_by_amount(movements: DataFrame, postings: DataFrame) -> DataFrame:
    """Sort both sides of each day pair by amount, then pair rows by rank and by nearest amount.

    Rank distinguishes similar purchases on the same day, and the nearest amount handles the case where only one of
    them was entered manually. Every row is considered, yet each day pair yields fewer than two candidates per row.
    """
    day_pairs = materialize(_build_day_pairs(movements, postings))
    is_posting = F.col("is_typed")
    sides = (
        skew_safe_join(
            df, day_pairs.withColumn("day", F.col(day_col)), _BLOCK_DAY_KEYS
        ).withColumn("is_typed", F.lit(is_posting_side))
        for df, day_col, is_posting_side in (
            (movements, "stated_day", False),
            (postings, "typed_day", True),
        )
    )
    by_amount = F.struct("row.amount", "row")
    ranked = with_running_in_any_order(
        DataFrame.union(*sides),
        _DAY_PAIR_KEYS,
        ["row.amount", "is_typed", "row.id"],
        typed_rank=RunningAggregate(F.sum, is_posting.cast("bigint")),
        stated_rank=RunningAggregate(F.sum, (~is_posting).cast("bigint")),
        last_typed=RunningAggregate(F.max, F.when(is_posting, by_amount)),
        last_stated=RunningAggregate(F.max, F.when(~is_posting, by_amount)),
    )
    ranked = materialize(
        ranked.withColumn("rank", F.expr("if(is_typed, typed_rank, stated_rank)"))
    )
    rank_pairs = ranked.groupBy(*_DAY_PAIR_KEYS, "days_apart", "rank").agg(
        F.max(F.when(~is_posting, F.col("row"))).alias("row"),
        F.max(F.when(is_posting, F.col("row"))).alias("typed"),
    )
    nearest_pairs = ranked.withColumns(
        {"row": F.col("last_stated.row"), "typed": F.col("last_typed.row")}
    )
    pair_cols = ["row", "typed", "shift", "days_apart"]
    pairs = rank_pairs.select(*pair_cols, F.lit(False).alias("out_of_rank")).union(
        nearest_pairs.select(*pair_cols, F.lit(True))
    )
    return (
        pairs.dropna()
        .groupBy(*pair_cols)
        .agg(F.bool_and("out_of_rank").alias("out_of_rank"))
    )


def _build_candidate_pairs(unsynced: DataFrame, journal: DataFrame) -> DataFrame:
    """Return candidate pairs with their comparison columns. Real candidates have ``shift`` 0; the rest are decoys."""
    movements = unsynced.withColumns(
        {"amount": net_amount(), "day": F.col("started_at").cast("date")}
    )
    movements = materialize(
        movements.select(*ACCOUNT_CURRENCY_KEYS, "row_id", "day", "amount", "payee")
    )
    postings = skew_safe_join(
        get_manual_postings(journal),
        movements.select(*ACCOUNT_CURRENCY_KEYS).distinct(),
        ACCOUNT_CURRENCY_KEYS,
        "left_semi",
    )
    pairs = _pair_by_amount(
        _explode_blocking_keys(movements, "row_id"),
        materialize(_explode_blocking_keys(postings, "posting_id")),
    )

    amount_gap = F.abs(F.col("row.amount") - F.col("typed.amount")) / F.greatest(
        F.abs("row.amount"), F.abs("typed.amount")
    )
    payee_trigrams = [trigrams("row.form"), trigrams("typed.form")]
    # Users abbreviate payees, so use the overlap coefficient: how much of the shorter payee the longer one contains.
    overlap = F.try_divide(
        F.size(F.array_intersect(*payee_trigrams)),
        F.least(*map(F.size, payee_trigrams)),
    )
    return pairs.filter(amount_gap <= MAX_AMOUNT_GAP).select(
        F.col("row.id").alias("row_id"),
        F.col("typed.id").alias("posting_id"),
        "row.book_id",
        "shift",
        "out_of_rank",
        "days_apart",
        F.round(amount_gap.cast("double"), 6).alias("amount_gap"),
        F.round(1 - F.zeroifnull(overlap), 6).alias("payee_gap"),
    )


def _comparison_level(comparison: str) -> Column:
    return sum(
        (F.col(comparison) > threshold).cast("int")
        for threshold in COMPARISON_THRESHOLDS[comparison]
    )


def _fit_match_weights(candidates: DataFrame) -> DataFrame:
    """Return one row with the ``prior`` log ratio of real to chance pairs and each comparison's weights by level."""
    is_real = F.col("shift") == 0

    def log_ratio(condition: Column, pseudo_count: int) -> Column:
        real_count = F.count_if(condition & is_real)
        decoy_count = F.count_if(condition & ~is_real)
        return F.log((real_count + pseudo_count) / (decoy_count + pseudo_count))

    def level_weights(comparison: str) -> Column:
        level = _comparison_level(comparison)
        n_levels = len(COMPARISON_THRESHOLDS[comparison]) + 1
        overall_log_ratio = log_ratio(F.lit(True), n_levels)
        raw_weights = (
            log_ratio(level == i, 1) - overall_log_ratio for i in range(n_levels)
        )
        # Counts are noisy with few decoys, so enforce monotonicity: a larger difference must never get a higher weight.
        return F.array(*accumulate(raw_weights, F.least)).alias(comparison)

    prior = log_ratio(F.lit(True), 1) + math.log(len(DECOY_SHIFT_DAYS))
    return candidates.agg(
        prior.alias("prior"), *map(level_weights, COMPARISON_THRESHOLDS)
    )


def run_link_model(
    unsynced: DataFrame, journal: DataFrame, run: Run, min_probability: float = 0.5
) -> DataFrame:
    """Return the likely one-to-one links between movements and postings, with their ``probability``.

    Stores the ``model`` and a ``report`` with the number of real candidates that reach ``min_probability`` and
    the number expected to reach it by chance.
    """
    with scratch_scope(run.spark) as materialize_result:
        candidates = materialize_result(_build_candidate_pairs(unsynced, journal))
    model = run.store("model", _fit_match_weights(candidates)).first()
    match_weight = sum(
        (
            F.get(F.lit(model[name]), _comparison_level(name))
            for name in COMPARISON_THRESHOLDS
        ),
        F.lit(model.prior),
    )
    # The probability is the fraction of real candidates with these comparison levels that chance does not explain.
    scored = candidates.withColumn("probability", F.round(1 - F.exp(-match_weight), 6))
    likely_pairs = scored.filter(F.col("probability") >= min_probability)

    is_real = F.col("shift") == 0
    expected_by_chance = F.count_if(~is_real) / len(DECOY_SHIFT_DAYS)
    run.report(
        likely_pairs.agg(
            F.count_if(is_real).alias("likely_pairs"),
            expected_by_chance.alias("expected_by_chance"),
        )
    )
    cost = F.struct(F.negative("probability"), *COMPARISON_THRESHOLDS, "out_of_rank")
    return filter_mutual_best_matches(
        likely_pairs.filter(is_real), "row_id", "posting_id", cost
    ).drop("shift", "out_of_rank")
