"""Operators for the row feed: the app bank's statements, already split into cells, with at-least-once delivery.

A redelivered row is an exact duplicate with the same ``row_id``. Overlapping files repeat a payment under new
row ids; a *movement* is that payment after deduplication.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.dates import parse_timestamp
from bookfeed.functions.identity import digest
from bookfeed.functions.numbers import is_whole_number, parse_number, normalize_number
from bookfeed.functions.text import null_to_empty
from bookfeed.layouts import revolut
from bookfeed.operators.bookings import BOOKED
from bookfeed.operators.columns import with_struct_fields
from bookfeed.operators.entries import with_counter_account
from bookfeed.operators.history import (
    filter_not_in_journal,
    build_payee_lookup,
    with_journal_count,
)

FEED_COLUMNS = (
    "product",
    "started",
    "completed",
    "description",
    "amount",
    "fee",
    "currency",
    "txn_state",
    "balance",
)
NUMERIC_COLUMNS = ("amount", "fee", "balance")
MOVEMENT_KEYS = (
    "book_id",
    "acct",
    "started_at",
    "completed_at",
    "payee",
    "amount",
    "fee",
    "currency",
    "balance",
)
# Each combination of these keys has its own running balance.
ACCOUNT_CURRENCY_KEYS = ("book_id", "acct", "currency")


def feed_payee() -> Column:
    """Return the cleaned payee of a feed row."""
    return revolut.clean_payee(null_to_empty("description"))


@cache
def _identity_columns() -> dict[str, Column]:
    raw_cols = {
        **{name: null_to_empty(name) for name in FEED_COLUMNS},
        "description": F.col("payee"),
    }
    normalized_cols = {
        **raw_cols,
        **{
            name: normalize_number(raw_cols[name], F.col(f"whole_{name}"))
            for name in NUMERIC_COLUMNS
        },
    }
    return {
        "raw_cells": F.array(*raw_cols.values()),
        "typed_cells": F.array(*normalized_cols.values()),
        "raw_id": digest(F.col("raw_cells")),
        "typed_id": digest(F.col("typed_cells")),
    }


def with_identity_columns(feed: DataFrame) -> DataFrame:
    """Add ``payee`` and the two ids under which the row may appear in a journal.

    ``raw_id`` hashes the raw number strings, as CSV conversion does. ``typed_id`` hashes their normalized
    form, as a sync does; that form depends on whether the column contains only whole numbers within its file.
    """
    file_window = Window.partitionBy("file_id")
    whole_number_flags = {
        f"whole_{name}": F.bool_and(is_whole_number(null_to_empty(name))).over(
            file_window
        )
        for name in NUMERIC_COLUMNS
    }
    identity_cols = _identity_columns()
    return (
        feed.withColumns(whole_number_flags)
        .withColumn("payee", feed_payee())
        .withColumns(
            {name: identity_cols[name] for name in ("raw_cells", "typed_cells")}
        )
        .select(
            *feed.columns,
            "payee",
            *(identity_cols[name].alias(name) for name in ("raw_id", "typed_id")),
        )
    )


@cache
def _parse_cells() -> Column:
    timestamps = [
        parse_timestamp(F.col(name), revolut.TIME_PATTERN).alias(f"{name}_at")
        for name in ("started", "completed")
    ]
    return F.struct(
        *timestamps,
        *(parse_number(F.col(f"{name}_text")).alias(name) for name in NUMERIC_COLUMNS),
    )


@cache
def _row_status() -> Column:
    account = F.col("acct")
    return F.coalesce(
        revolut.account_reject_reason(account),
        revolut.skip_reason(
            account, null_to_empty("product"), null_to_empty("txn_state")
        ),
        F.when(F.isnull("started_at") | F.isnull("completed_at"), "bad_date")
        .when(F.isnull("amount") | F.isnull("fee") | F.isnull("balance"), "bad_amount")
        .otherwise(BOOKED),
    )


def parse_feed_rows(feed: DataFrame) -> DataFrame:
    """Parse the cells of a batch or streaming DataFrame and add a ``status``. Unparseable values become null.

    The status is the first match among ``bad_account``, ``other_product``, ``not_final``, ``bad_date`` and
    ``bad_amount``, or ``booked`` otherwise. The raw number strings are kept in ``amount_text`` and so on.
    """
    parsed = with_struct_fields(
        feed.withColumnsRenamed({name: f"{name}_text" for name in NUMERIC_COLUMNS}),
        _parse_cells(),
    )
    payee = F.col("payee") if "payee" in feed.columns else feed_payee()
    return parsed.withColumns(
        {"payee": payee, "currency": null_to_empty("currency"), "status": _row_status()}
    )


def filter_booked_rows(feed: DataFrame) -> DataFrame:
    """Return the parsed rows that belong in a journal. Redelivered rows are not deduplicated."""
    return parse_feed_rows(feed).filter(F.col("status") == BOOKED)


def movements(feed: DataFrame) -> DataFrame:
    """Return one row per movement, identified by its lowest ``row_id``. Numbers and timestamps compare by value."""
    return (
        filter_booked_rows(feed)
        .groupBy(*MOVEMENT_KEYS)
        .agg(F.min("row_id").alias("row_id"))
    )


def movements_with_duplicate_counts(feed: DataFrame) -> DataFrame:
    """Return :func:`movements` with the number of distinct rows (``copies``) and ``files`` that contain each."""
    per_file = filter_booked_rows(feed).groupBy(*MOVEMENT_KEYS, "file_id")
    per_file = per_file.agg(
        F.min("row_id").alias("row_id"), F.count_distinct("row_id").alias("copies")
    )
    return per_file.groupBy(*MOVEMENT_KEYS).agg(
        F.min("row_id").alias("row_id"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("files"),
    )


def movements_with_sync_state(feed: DataFrame, journal: DataFrame) -> DataFrame:
    """Return :func:`movements` with ``synced``: whether any of a movement's rows is in the journal under either id."""
    candidate_ids = F.explode(F.array_distinct(F.array("raw_id", "typed_id")))
    journal_counts = with_journal_count(
        filter_booked_rows(with_identity_columns(feed)).withColumn(
            "csvid", candidate_ids
        ),
        journal,
    )
    return journal_counts.groupBy(*MOVEMENT_KEYS).agg(
        F.min("row_id").alias("row_id"), (F.max("in_journal") > 0).alias("synced")
    )


def find_unsynced_bookings(feed: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the booked rows whose ``typed_id`` is not in the journal, one per ``row_id``, in the bookings schema."""
    entry_date = F.col("started_at").cast("date")
    bookings = filter_booked_rows(with_identity_columns(feed)).select(
        "row_id",
        "file_id",
        "book_id",
        "acct",
        entry_date.alias("entry_date"),
        F.nullif(F.col("completed_at").cast("date"), entry_date).alias("aux_date"),
        F.col("txn_state").eqNullSafe(revolut.COMPLETED).alias("cleared"),
        "payee",
        *NUMERIC_COLUMNS,
        "currency",
        F.col("typed_id").alias("csvid"),
        F.struct(
            *(
                F.col(f"{name}_text").startswith("-").alias(name)
                for name in NUMERIC_COLUMNS
            )
        ).alias("minus"),
    )
    # Most rows are already synced, so filter first and deduplicate redeliveries among the few that remain.
    return (
        filter_not_in_journal(bookings, journal)
        .distinct()
        .withColumn("layout", F.lit(revolut.REVOLUT.name))
    )


def build_pending_entries(feed: DataFrame, journal: DataFrame) -> DataFrame:
    """Build the entries that syncing the feed would add, with counter-accounts looked up from journal history."""
    lookup = build_payee_lookup(
        journal, lambda acct: revolut.account_reject_reason(acct).isNull()
    )
    return with_counter_account(find_unsynced_bookings(feed, journal), lookup)
