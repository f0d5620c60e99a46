"""Build the replacements for a journal's closed entries: opening balances and compacted payee lookup votes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from bookfeed.operators.history import ENTRY_KEYS, in_entry
from bookfeed.operators.journal_audit import BALANCE_KEYS
from bookfeed.operators.running import row_number, with_running_in_any_order
from bookfeed.operators.votes import VOTE_WEIGHT_COLUMN

IS_OPENING = "is_opening"


def with_is_closed(journal: DataFrame, cutoff: date) -> DataFrame:
    """Add ``is_closed``, which is true if all postings of the entry are dated before ``cutoff``."""
    return journal.withColumn(
        "is_closed", F.max("entry_date").over(Window.partitionBy(*ENTRY_KEYS)) < cutoff
    )


def build_opening_postings(
    closed_postings: DataFrame, cutoff: date, first_ids: tuple[int, int]
) -> DataFrame:
    """Build one opening entry per book, without a payee, with a posting for each non-zero closed balance.

    Its ids are lower than the journal's first posting and entry ids (``first_ids``), so it sorts first.
    The entry is left unbalanced.
    """
    first_posting_id, first_entry_id = first_ids
    balances = (
        closed_postings.groupBy(*BALANCE_KEYS)
        .agg(sum_money("amount").alias("amount"))
        .filter("amount <> 0")
    )
    numbered = with_running_in_any_order(
        balances, [], [F.desc(name) for name in BALANCE_KEYS], from_last=row_number()
    )
    return numbered.select(
        (F.lit(first_posting_id) - F.col("from_last")).alias("posting_id"),
        F.lit(first_entry_id - 1).cast("bigint").alias("xact_id"),
        F.lit(cutoff).alias("entry_date"),
        F.lit(True).alias("cleared"),
        *BALANCE_KEYS,
        F.col("amount").cast(MONEY_TOTAL_TYPE),
        F.lit(True).alias(IS_OPENING),
    )


def compact_history(postings: DataFrame) -> DataFrame:
    """Collapse entries with the same accounts and payees into one entry whose postings are weighted by count.

    Any lookup, by account or by pattern, returns the same result for the compacted and the original postings.
    """
    entry_signature = F.sha2(
        F.to_json(F.sort_array(in_entry(F.struct("account", "payee")))), 256
    )
    grouped = postings.withColumn("shape", entry_signature).groupBy(
        "book_id", "shape", "account", "payee"
    )
    min_ids = (F.min(name).alias(name) for name in ("xact_id", "posting_id"))
    return grouped.agg(*min_ids, F.count("*").alias(VOTE_WEIGHT_COLUMN)).drop("shape")
