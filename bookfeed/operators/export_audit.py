"""Audit statement files against each other and against the journal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.numbers import sum_money
from bookfeed.operators.bookings import (
    BOOKED,
    REJECTED,
    SKIPPED,
    filter_bookings,
    net_amount,
)
from bookfeed.operators.entries import ARRIVAL_ORDER
from bookfeed.operators.history import (
    ACCOUNT_KEYS,
    ROW_ID_KEYS,
    filter_synced_postings,
    with_journal_count,
)
from bookfeed.operators.joins import skew_safe_join
from bookfeed.sources.scan import Scan


def build_run_report(classified: Scan, journal: DataFrame) -> DataFrame:
    """Report each file's status and its counts of skipped, rejected, already synced and emitted records."""
    outcome = F.when(F.isnotnull("row_no"), F.col("outcome"))
    outcomes = classified.rows.select(
        "file_id", "status", *ROW_ID_KEYS, outcome.alias("outcome")
    )
    is_booked = F.col("outcome") == BOOKED
    is_synced = F.col("in_journal") > 0
    return (
        with_journal_count(outcomes, journal)
        .groupBy("file_id", "status")
        .agg(
            F.count("outcome").alias("records"),
            F.count_if(F.col("outcome") == SKIPPED).alias("skipped"),
            F.count_if(F.col("outcome") == REJECTED).alias("rejected"),
            F.count_if(is_booked & is_synced).alias("already_synced"),
            F.count_if(is_booked & ~is_synced).alias("emitted"),
        )
    )


def find_suppressed_duplicates(classified: Scan, journal: DataFrame) -> DataFrame:
    """Find ids that are duplicated within a file, and count how many of those purchases no sync will ever book.

    Identical purchases have the same hash, so once one is in the journal the others count as synced too. Duplicates
    are counted per file, because overlapping files repeat a purchase that only happened once.
    """
    duplicates = (
        filter_bookings(classified)
        .groupBy(*ROW_ID_KEYS, "file_id")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") >= 2)
        .groupBy(*ROW_ID_KEYS)
        .agg(
            F.min_by("file_id", F.struct(F.negative("copies"), "file_id")).alias(
                "file_id"
            ),
            F.max("copies").alias("copies"),
        )
    )
    unbooked_count = F.greatest(F.col("copies") - F.col("in_journal"), F.lit(0))
    return with_journal_count(duplicates, journal).withColumn(
        "hidden", F.when(F.col("in_journal") > 0, unbooked_count).otherwise(0)
    )


def find_id_collisions(classified: Scan, journal: DataFrame) -> DataFrame:
    """Find ids shared by different bookings in a book's statements, where syncing one suppresses the others.

    This happens when a bank reuses or omits its references, or when a file is submitted for two accounts.
    ``variants`` counts the distinct combinations of account, date, amount and currency.
    """
    variants = filter_bookings(classified).groupBy(
        *ROW_ID_KEYS, "acct", "entry_date", "amount", "currency"
    )
    ids = variants.agg(F.min("file_id").alias("file_id")).groupBy(*ROW_ID_KEYS)
    ids = ids.agg(
        F.count("*").alias("variants"),
        (F.min("acct") != F.max("acct")).alias("across_accounts"),
        F.min("file_id").alias("first_file_id"),
    )
    return with_journal_count(ids.filter(F.col("variants") > 1), journal)


def find_overwritten_bookings(classified: Scan, journal: DataFrame) -> DataFrame:
    """Find bookings that are missing from their monthly file because a later export without them overwrote it.

    ``files`` counts the overwritten exports that contained the booking. Unless it is already ``in_journal``, the
    booking is lost in the two-step workflow.
    """
    month_keys = [*ACCOUNT_KEYS, "chunk"]
    booked_id = F.when(F.col("outcome") == BOOKED, F.col("csvid"))
    # Keep rejected and skipped records, with a null id: they are enough for their file to overwrite the month.
    monthly_records = classified.records.filter(F.isnotnull("chunk"))
    file_contents = monthly_records.select(
        *month_keys, "received_at", "file_id", booked_id.alias("csvid")
    )

    latest_file = F.max(F.struct("received_at", "file_id"))
    latest_per_month = file_contents.groupBy(*month_keys).agg(
        latest_file.alias("winner")
    )
    latest_per_booking = (
        file_contents.filter(F.isnotnull("csvid"))
        .distinct()
        .groupBy(*month_keys, "csvid")
    )
    latest_per_booking = latest_per_booking.agg(
        latest_file.alias("last_holder"), F.count("*").alias("files")
    )
    overwritten = skew_safe_join(
        latest_per_booking, latest_per_month, month_keys
    ).filter(F.col("last_holder") != F.col("winner"))
    in_journal = (F.col("in_journal") > 0).alias("in_journal")
    return with_journal_count(overwritten, journal).select(
        *month_keys, "csvid", "files", in_journal
    )


def reconcile_with_journal(
    classified: Scan, accounts: DataFrame, journal: DataFrame
) -> DataFrame:
    """Reconcile bookings with postings by id, for the ``(book_id, acct)`` pairs in ``accounts``.

    The ``status`` is ``statement_only``, ``journal_only``, ``matched`` or ``differs``. Amounts are compared
    as they are rendered in journal text, rounded half-even to cents.
    """
    join_keys = [*ACCOUNT_KEYS, "csvid"]
    first_amount = F.min_by(net_amount(), F.struct(*ARRIVAL_ORDER))
    statement_amounts = (
        filter_bookings(classified)
        .groupBy(*join_keys)
        .agg(first_amount.alias("statement_amount"))
    )
    postings = filter_synced_postings(journal).withColumnRenamed("account", "acct")
    journal_amounts = (
        skew_safe_join(
            postings,
            accounts.select(*ACCOUNT_KEYS).distinct(),
            ACCOUNT_KEYS,
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(
            sum_money("amount").alias("journal_amount"), F.count("*").alias("postings")
        )
    )
    status = (
        F.when(F.isnull("journal_amount"), "statement_only")
        .when(F.isnull("statement_amount"), "journal_only")
        .when(
            F.bround("statement_amount", 2) == F.bround("journal_amount", 2), "matched"
        )
        .otherwise("differs")
    )
    return statement_amounts.join(journal_amounts, join_keys, "full").select(
        *join_keys,
        status.alias("status"),
        "statement_amount",
        "journal_amount",
        F.zeroifnull("postings").alias("postings")
    )
