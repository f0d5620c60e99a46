"""Revolut layout. A single export covers both the current and deposit products and includes uncompleted payments.

The row feed has the same columns, so :mod:`bookfeed.operators.feed` reuses these rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookfeed.functions.accounts import leaf_name
from bookfeed.functions.dates import parse_date
from bookfeed.functions.text import lookup_constant
from bookfeed.layouts.spec import Booking, DelimitedText, Export, Layout, Record

TIME_PATTERN = "yyyy-M-d H:m:s"

# Revolut's product for each journal account leaf name, and its payment state values.
PRODUCT_BY_ACCOUNT = {"Checking": "Current", "Savings": "Deposit"}
COMPLETED = "COMPLETED"
PENDING = "PENDING"
REVERTED = "REVERTED"

# Text stripped from descriptions to get the payee: the transfer direction and the interest accrual date.
TRANSFER_PREFIX_REGEX = r"^(From |To |Payment from )"
INTEREST_DETAILS_REGEX = r"(?d)^(Net interest paid) to .*"


def clean_payee(description: Column) -> Column:
    """Extract the payee from a description by removing the parts that vary between payments."""
    return F.regexp_replace(
        F.regexp_replace(description, TRANSFER_PREFIX_REGEX, ""),
        INTEREST_DETAILS_REGEX,
        "$1",
    )


def account_reject_reason(account: Column) -> Column:
    """Return ``bad_account`` if the journal account doesn't map to a Revolut product, else null."""
    return F.when(~leaf_name(account).isin(*PRODUCT_BY_ACCOUNT), "bad_account")


def skip_reason(account: Column, product: Column, state: Column) -> Column:
    """Return ``other_product`` or ``not_final`` for rows to exclude from this account's journal, else null."""
    expected_product = lookup_constant(PRODUCT_BY_ACCOUNT, leaf_name(account))
    return F.when(product != expected_product, "other_product").when(
        state.isin(PENDING, REVERTED), "not_final"
    )


def _parse_booking(record: Record) -> Booking:
    payee = clean_payee(record["Description"])
    return Booking(
        reject=account_reject_reason(record.account),
        skip=skip_reason(record.account, record["Product"], record["State"]),
        entry_date=parse_date(record["Started Date"], TIME_PATTERN),
        value_date=parse_date(record["Completed Date"], TIME_PATTERN),
        cleared=record["State"] == COMPLETED,
        payee=payee,
        amount=record["Amount"],
        fee=record["Fee"],
        balance=record["Balance"],
        currency=record["Currency"],
        hashed=record.cells(replacing={"Description": payee}),
    )


REVOLUT = Layout(
    name="revolut",
    headers=(
        "Product",
        "Started Date",
        "Completed Date",
        "Description",
        "Amount",
        "Fee",
        "Currency",
        "State",
        "Balance",
    ),
    rule=_parse_booking,
    export=Export(
        extension="csv",
        container=DelimitedText(),
        time_headers=("Completed Date",),
        time_pattern=TIME_PATTERN,
        respelled=("Amount", "Fee", "Balance"),
    ),
)
