"""Parse records of any layout into typed bookings, each with an id and an outcome."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.identity import digest
from bookfeed.functions.numbers import MONEY_TYPE, parse_number
from bookfeed.layouts import Catalog, Layout, Record
from bookfeed.operators.columns import with_struct_fields
from bookfeed.sources.scan import Scan, get_failed_files

BOOKED = "booked"
SKIPPED = "skipped"
REJECTED = "rejected"

# The Booking fields that are columns or constants, with the data types that all layouts must share.
_RULE_TYPES = {
    "reject": "string",
    "skip": "string",
    "entry_date": "date",
    "value_date": "date",
    "cleared": "boolean",
    "payee": "string",
    "amount": "string",
    "fee": "string",
    "balance": "string",
    "inverted": "boolean",
    "currency": "string",
    "csvid": "string",
}
# Intermediate scan and rule columns, dropped once a record is classified.
_TEMP_SCAN_COLUMNS = ("suffix", "positions", "fields", "lacks_id", "unused")
_TEMP_RULE_COLUMNS = (
    "reject",
    "skip",
    "value_date",
    "inverted",
    "hashed",
    "has_value_date",
    "has_balance",
)


def _rule_struct(layout: Layout) -> Column:
    booking = layout.rule(Record(layout.headers))
    values = [getattr(booking, name) for name in _RULE_TYPES]
    values += [
        F.array(*booking.hashed) if booking.hashed else None,
        booking.value_date is not None,
    ]
    field_types = {
        **_RULE_TYPES,
        "hashed": "array<string>",
        "has_value_date": "boolean",
    }
    return F.struct(
        *(
            F.lit(value).cast(dtype).alias(name)
            for value, (name, dtype) in zip(values, field_types.items())
        )
    )


@cache
def _layout_rules_expr(catalog: Catalog) -> Column:
    return catalog.case(_rule_struct)


@cache
def _typed_columns() -> dict[str, Column]:
    amount, fee, balance, inverted = (
        F.col(name) for name in ("amount", "fee", "balance", "inverted")
    )
    return {
        "amount": (parse_number(amount) * F.when(inverted, -1).otherwise(1)).cast(
            MONEY_TYPE
        ),
        "fee": parse_number(fee),
        "balance": parse_number(balance),
        "has_balance": F.isnotnull(balance),
        "minus": F.struct(
            (amount.startswith("-") != inverted).alias("amount"),
            fee.startswith("-").alias("fee"),
            balance.startswith("-").alias("balance"),
        ),
    }


@cache
def _outcome_columns() -> dict[str, Column]:
    bad_date = F.isnull("entry_date") | (
        F.col("has_value_date") & F.isnull("value_date")
    )
    bad_amount = (
        F.isnull("amount")
        | F.isnull("fee")
        | (F.col("has_balance") & F.isnull("balance"))
    )
    no_id = F.col("lacks_id") | (F.isnull("csvid") & F.isnull("hashed"))
    validation_error = (
        F.when(bad_date, "bad_date").when(bad_amount, "bad_amount").when(no_id, "no_id")
    )
    reason = F.coalesce("reject", "skip", validation_error)
    is_skipped = F.isnull("reject") & F.isnotnull("skip")
    return {
        "reason": reason,
        "outcome": F.when(F.isnull(reason), BOOKED)
        .when(is_skipped, SKIPPED)
        .otherwise(REJECTED),
        "aux_date": F.nullif("value_date", "entry_date"),
        "csvid": F.coalesce("csvid", digest(F.col("hashed"))),
    }


def _classify_rows(rows: DataFrame, catalog: Catalog) -> DataFrame:
    classified = (
        with_struct_fields(rows, _layout_rules_expr(catalog))
        .withColumns(_typed_columns())
        .withColumns(_outcome_columns())
    )
    needs_review = F.isnull("row_no") | (F.col("outcome") == REJECTED)
    pruned = classified.withColumn("cells", F.when(needs_review, F.col("cells")))
    return pruned.drop(*_TEMP_SCAN_COLUMNS, *_TEMP_RULE_COLUMNS)


def classify(scan: Scan) -> Scan:
    """Apply each record's layout rule once and materialize the result. Malformed cells never raise an error.

    A record's ``outcome`` is ``booked``, ``skipped`` or ``rejected``, the latter two with a ``reason``. Booked
    records have ``entry_date``, ``aux_date``, ``cleared``, ``payee``, ``amount`` (before the fee), ``fee``,
    ``balance``, ``currency`` and ``csvid``; ``minus`` flags which of the three numbers had a minus sign.
    Only rejected records keep their original cells.
    """
    return scan.transform(_classify_rows).materialized()


def filter_bookings(classified: Scan) -> DataFrame:
    """Return the classified records that can become journal entries."""
    booked = classified.records.filter(F.col("outcome") == BOOKED)
    return booked.drop("outcome", "reason", "status", "cells")


def get_quarantined_input(classified: Scan) -> dict[str, DataFrame]:
    """Return the input to quarantine: the failed ``files``, and the rejected ``records`` with their reason."""
    rejected = classified.records.filter(F.col("outcome") == REJECTED)
    return {
        "files": get_failed_files(classified.files),
        "records": classified.for_review(rejected, "reason"),
    }


def net_amount() -> Column:
    """Return the net change to the statement's own account: the amount minus the fee."""
    return (F.col("amount") - F.col("fee")).cast(MONEY_TYPE)
