"""Convert bookings to double-entry journal entries.

Each entry remains a single row, with its two or three postings in an array, until the final step. Choosing its
counter-account, rendering it and exploding it therefore need no regrouping.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.accounts import FEE_ACCOUNT_PREFIX, ID_TAG, PLACEHOLDER_ACCOUNT
from bookfeed.functions.render import (
    format_amount,
    format_entry_header,
    format_meta_line,
    format_posting_line,
)
from bookfeed.functions.text import ColumnOrName, null_to_empty
from bookfeed.operators.bookings import net_amount
from bookfeed.operators.history import ACCOUNT_PAYEE_KEYS, ROW_ID_KEYS
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.running import row_number, with_running_in_any_order

FILE_ORDER = ("received_at", "file_id")
ARRIVAL_ORDER = (*FILE_ORDER, "row_no")
# Exports and plain CSV files are numbered independently, so source is the first tiebreaker when they are combined.
MIXED_FILE_ORDER = ("received_at", "source", "file_id")
POSTING_COLUMNS = (
    "pos",
    "entry_date",
    "aux_date",
    "cleared",
    "payee",
    "account",
    "amount",
    "currency",
    "asserted",
    "csvid",
)
MAX_POSTINGS = 3


def deduplicate_by_arrival(
    bookings: DataFrame,
    keys: Sequence[str] = ROW_ID_KEYS,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Deduplicate bookings on ``keys``, keeping the first to arrive.

    Spark also applies the rank limit before the shuffle, so a heavily duplicated row is shuffled once per task.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        bookings.withColumn("place", row_num).filter(F.col("place") == 1).drop("place")
    )


def with_counter_account(bookings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the payee's top ``counter_account``, its ``votes`` and the vote ``total``, defaulting to the placeholder and 0."""
    joined = skew_safe_join(bookings, lookup, ACCOUNT_PAYEE_KEYS, "left")
    return joined.fillna(
        {"counter_account": PLACEHOLDER_ACCOUNT, "votes": 0, "total": 0}
    )


@cache
def _postings_array() -> Column:
    """Build an entry's postings: one each for the counter-account, the statement account and any positive fee.

    A negative fee gets no posting, so its entry doesn't balance. ``minus`` is the sign to print if the
    amount is zero: negation flips it, and subtraction only yields a negative zero for ``-0 - 0``.
    """

    def build_posting(
        account: Column,
        amount: Column,
        minus: Column,
        is_statement_account: bool = False,
    ) -> Column:
        return F.struct(
            account.alias("account"),
            amount.alias("amount"),
            minus.alias("minus"),
            F.lit(F.col("balance") if is_statement_account else None).alias("asserted"),
            F.lit(F.col("csvid") if is_statement_account else None).alias("csvid"),
        )

    counter_posting = build_posting(
        F.col("counter_account"), F.negative("amount"), ~F.col("minus.amount")
    )
    statement_posting = build_posting(
        F.col("acct"),
        net_amount(),
        F.col("minus.amount") & ~F.col("minus.fee"),
        is_statement_account=True,
    )
    fee_posting = build_posting(
        F.concat(F.lit(FEE_ACCOUNT_PREFIX), F.initcap("layout")),
        F.col("fee"),
        F.lit(False),
    )
    return F.when(
        F.col("fee") > 0, F.array(counter_posting, statement_posting, fee_posting)
    ).otherwise(F.array(counter_posting, statement_posting))


def explode_postings(entries: DataFrame) -> DataFrame:
    """Return one row per posting, with :data:`POSTING_COLUMNS`. ``asserted`` and ``csvid`` are set on ``pos`` 1 only."""
    exploded = entries.select(
        "*", F.posexplode(_postings_array()).alias("pos", "posting")
    )
    fields = {
        name: F.col(f"posting.{name}")
        for name in ("account", "amount", "asserted", "csvid")
    }
    return exploded.withColumns(fields).drop("posting")


@cache
def entry_text() -> Column:
    """Render an entry as journal text."""

    def format_posting(posting: Column) -> Column:
        amount = format_amount(posting["amount"], "currency", posting["minus"])
        asserted = format_amount(
            posting["asserted"], "currency", F.col("minus.balance")
        )
        id_line = null_to_empty(format_meta_line(F.lit(ID_TAG), posting["csvid"]))
        return F.concat(
            format_posting_line(posting["account"], amount, asserted), id_line
        )

    header = format_entry_header("entry_date", "aux_date", "cleared", "payee")
    return F.concat(
        header, F.array_join(F.transform(_postings_array(), format_posting), "")
    )


def to_journal_postings(
    entries: DataFrame,
    last_ids: Sequence[int],
    order: Sequence[ColumnOrName],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Convert entries to postings, assigning ids by book and ``order`` after the journal's last posting and entry ids.

    The entries' ``extra_cols`` are appended to the columns of the postings table.
    """
    last_posting_id, last_entry_id = last_ids
    numbered = with_running_in_any_order(
        entries, [], ["book_id", *order], entry_no=row_number()
    )
    posting_no = (F.col("entry_no") - 1) * MAX_POSTINGS + F.col("pos") + 1
    id_meta = F.struct(F.lit(ID_TAG).alias("tag"), F.col("csvid").alias("val"))
    null_string = F.lit(None).cast("string")
    return explode_postings(numbered).select(
        (posting_no + last_posting_id).alias("posting_id"),
        "book_id",
        (F.col("entry_no") + last_entry_id).alias("xact_id"),
        "entry_date",
        "aux_date",
        "cleared",
        null_string.alias("entry_code"),
        "payee",
        "account",
        F.col("currency").alias("commodity"),
        "amount",
        "asserted",
        null_string.alias("note"),
        F.when(F.isnotnull("csvid"), F.array(id_meta)).alias("meta"),
        *extra_cols,
    )
