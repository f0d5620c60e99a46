"""Quality reports for the payee lookup: backtesting, drift detection, account suggestions and uncategorized payees."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.accounts import (
    PLACEHOLDER_ACCOUNT,
    is_categorized_expense,
    is_on,
    is_own_account,
)
from bookfeed.functions.text import normalize_payee
from bookfeed.operators.history import (
    ACCOUNT_KEYS,
    ACCOUNT_PAYEE_KEYS,
    ENTRY_KEYS,
    in_entry,
    get_lookup_votes,
    get_own_accounts,
    with_csvid,
)
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.running import estimate_num_partitions
from bookfeed.operators.votes import (
    select_top_account,
    get_top_accounts_as_of,
    merge_vote_counts,
    standing,
    count_votes,
)
from bookfeed.storage import materialize


def backtest(journal: DataFrame) -> DataFrame:
    """For each synced posting, compare the counter-account ``predicted`` from earlier entries with the ``actual`` one.

    Entries are processed by sorting, never by hash aggregation, and each sort's parallelism scales with the postings.
    """
    num_partitions = estimate_num_partitions(journal)
    entry_window = Window.partitionBy(*ENTRY_KEYS)
    flagged = with_csvid(journal).withColumn(
        "is_asking", F.isnotnull("csvid") & F.isnotnull("payee")
    )
    postings = flagged.repartition(num_partitions, *ENTRY_KEYS)
    entry_order = F.min("posting_id").over(entry_window).alias("turn")

    with_first_id = postings.withColumn(
        "first_id", F.min("posting_id").over(Window.partitionBy(*ENTRY_KEYS, "account"))
    )
    query_postings = with_first_id.select(
        "*", entry_order, in_entry(F.struct("first_id", "account")).alias("legs")
    ).filter("is_asking")
    actual = F.array_min(
        F.filter("legs", lambda leg: ~is_on(leg["account"], "account"))
    )["account"].alias("actual")
    queries = query_postings.dropna(subset=ENTRY_KEYS).select(
        "posting_id", "book_id", F.col("account").alias("acct"), "payee", "turn", actual
    )
    queries = materialize(queries).filter(F.isnotnull("actual"))

    votes = skew_safe_join(
        get_lookup_votes(postings.select("*", entry_order)),
        queries.select(*ACCOUNT_KEYS).distinct(),
        ACCOUNT_KEYS,
    )
    single_vote_cols = F.lit(1).cast("bigint").alias("votes"), F.col(
        "posting_id"
    ).alias("first_id")
    vote_counts = materialize(
        votes.select(*ACCOUNT_PAYEE_KEYS, "turn", "account", *single_vote_cols)
    )
    predictions = get_top_accounts_as_of(
        vote_counts, queries, ACCOUNT_PAYEE_KEYS, num_partitions
    )
    predicted = F.coalesce("leader", F.lit(PLACEHOLDER_ACCOUNT))
    is_correct = predicted == F.col("actual")
    return predictions.select(
        "posting_id",
        predicted.alias("predicted"),
        "actual",
        "history",
        is_correct.alias("correct"),
    )


def find_drifted_payees(journal: DataFrame, min_streak: int = 3) -> DataFrame:
    """Find payees whose last ``min_streak`` or more postings all went to one account that the lookup doesn't predict."""
    votes = materialize(
        get_lookup_votes(journal, is_own_account).select(
            *ACCOUNT_PAYEE_KEYS, "account", "posting_id"
        )
    )
    vote_counts = votes.groupBy(*ACCOUNT_PAYEE_KEYS, "account").agg(
        F.count("*").alias("votes"),
        F.min("posting_id").alias("first_id"),
        F.max("posting_id").alias("last_id"),
    )
    # A payee has one row per account. The streak starts after the last posting to the second most recent account.
    recency_window = Window.partitionBy(*ACCOUNT_PAYEE_KEYS).orderBy(F.desc("last_id"))
    ranked = vote_counts.select(
        *ACCOUNT_PAYEE_KEYS,
        F.min(standing())
        .over(Window.partitionBy(*ACCOUNT_PAYEE_KEYS))["account"]
        .alias("counter_account"),
        F.col("account").alias("recent_account"),
        F.lead("last_id").over(recency_window).alias("last_other_id"),
        F.row_number().over(recency_window).alias("age"),
    )
    streaks = (
        skew_safe_join(
            votes,
            ranked.filter("age = 1 AND counter_account <> recent_account"),
            ACCOUNT_PAYEE_KEYS,
        )
        .filter("posting_id > last_other_id")
        .groupBy(*ACCOUNT_PAYEE_KEYS, "counter_account", "recent_account")
        .agg(
            F.count("*").alias("streak"), F.min("posting_id").alias("since_posting_id")
        )
    )
    return skew_safe_join(
        streaks.filter(F.col("streak") >= min_streak),
        get_own_accounts(journal),
        ACCOUNT_KEYS,
    )


def suggest_accounts_across_books(journal: DataFrame, min_books: int = 3) -> DataFrame:
    """Suggest the expense account that the most books use for each normalized payee. Each book has one vote."""
    raw_counts = count_votes(
        journal.filter(is_categorized_expense("account")), ["book_id", "payee"]
    )
    keys = ["book_id", "folded_payee"]
    normalized_counts = merge_vote_counts(
        raw_counts.withColumn("folded_payee", normalize_payee("payee")), keys
    )
    book_counts = (
        select_top_account(normalized_counts, keys)
        .groupBy("folded_payee", "counter_account")
        .count()
    )
    return (
        book_counts.groupBy("folded_payee")
        .agg(
            F.min_by(
                "counter_account", F.struct(F.negative("count"), "counter_account")
            ).alias("suggested_account"),
            F.max("count").alias("agreeing"),
            # Exclude empty payees here rather than in a filter, so that normalization runs only after deduplication.
            F.sum(F.when(F.col("folded_payee") != "", F.col("count"))).alias("books"),
        )
        .filter(F.col("books") >= min_books)
    )


def top_uncategorized_payees(entries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each book's ``top_n`` payees by the number of distinct new entries booked to the placeholder account."""
    payee_stats = (
        entries.filter(F.col("counter_account") == PLACEHOLDER_ACCOUNT)
        .groupBy("book_id", "payee")
        .agg(
            F.count_distinct("csvid").alias("entries"),
            F.min("entry_date").alias("first_date"),
            F.max("entry_date").alias("last_date"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("book_id").orderBy(
            F.desc("entries"), F.desc("last_date"), "payee"
        )
    )
    ranked = payee_stats.select(
        "book_id", rank.alias("place"), "payee", "entries", "first_date", "last_date"
    )
    return ranked.filter(F.col("place") <= top_n)
