"""Parse and normalize monetary amounts from bank statements.

A *US number* is an optional sign, 1 to 11 digits, and an optional decimal point followed by 1 to 4 digits. An
*EU number* becomes a US number once its dots are removed and its comma is replaced with a decimal point. Text
is cast directly to decimal and never passes through floating point.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookfeed.functions.text import ColumnOrName, lookup_constant

MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(28,4)"

US_NUMBER_REGEX = r"[+-]?[0-9]{1,11}(?:\.[0-9]{1,4})?"

# Maps the currency symbols found in statements to the ISO codes used in journals.
CURRENCY_SIGNS = {"$": "USD", "£": "GBP", "€": "EUR", "₺": "TRY", "TL": "TRY"}


def is_us_number(text: Column) -> Column:
    """Check whether the entire text is a US number."""
    return text.rlike(rf"\A{US_NUMBER_REGEX}\z")


def is_whole_number(text: Column) -> Column:
    """Check whether the entire text is a US number with no decimal point."""
    return text.rlike(r"\A[+-]?[0-9]{1,11}\z")


def parse_number(text: Column) -> Column:
    """Parse a US number as a decimal, or return null for any other text."""
    return F.when(is_us_number(text), text.try_cast(MONEY_TYPE))


def eu_to_us(text: ColumnOrName) -> Column:
    """Convert an EU number to US format, e.g. ``-1.234,56`` to ``-1234.56``."""
    return F.translate(text, ",.", ".")


def to_signed_amount(debit: Column, credit: Column) -> Column:
    """Merge unsigned debit and credit columns into a signed amount string. A non-empty credit takes precedence."""
    return F.when(credit != "", credit).otherwise(F.concat(F.lit("-"), debit))


def normalize_number(text: Column, is_integer_column: Column) -> Column:
    """Convert a US number to canonical form, so that row IDs don't depend on the bank's formatting.

    If the column contains only integers (``is_integer_column``), values become plain integers: ``+007`` becomes
    ``7``. Otherwise they become the shortest decimal with a fractional digit: ``-100.00`` becomes ``-100.0``.
    Non-numeric text is left unchanged.
    """
    decimal_text = F.when(text.contains("."), text).otherwise(
        F.concat(text, F.lit(".0"))
    )
    canonical_decimal = F.regexp_replace(
        decimal_text, r"\A(?:\+|(-))?0*([0-9]+\.[0-9]+?)0*\z", "$1$2"
    )
    return (
        F.when(is_integer_column, text.try_cast("bigint").cast("string"))
        .when(is_us_number(text), canonical_decimal)
        .otherwise(text)
    )


def to_currency_code(symbol: Column) -> Column:
    """Map a currency symbol to its ISO code, leaving unrecognized values unchanged."""
    return F.coalesce(lookup_constant(CURRENCY_SIGNS, symbol), symbol)


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
