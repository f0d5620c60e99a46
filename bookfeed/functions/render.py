"""Formatters for plain-text journal syntax. Every line ends with a newline, and null text is treated as ''."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookfeed.functions.text import ColumnOrName, as_column, null_to_empty, strip

# Journal text layout: posting indent, combined width of account and amount, and date format.
INDENT = "    "
POSTING_WIDTH = 57
DATE_FORMAT = "yyyy/MM/dd"


def format_amount(
    value: Column, commodity: ColumnOrName, negative_zero: Column | None = None
) -> Column:
    """Format an amount as ``-5.00 EUR``, or ``$ + -5.00`` for a one-character commodity. A null value returns null.

    Rounding is half-even, and a negative value that rounds to zero keeps its sign. Decimals have no
    negative zero, so ``negative_zero`` controls whether an exact zero is printed with a minus sign.
    """
    commodity = null_to_empty(commodity)
    is_negative = (
        value < 0
        if negative_zero is None
        else (value < 0) | ((value == 0) & negative_zero)
    )
    number = F.concat(
        F.when(is_negative, "-").otherwise(""), F.bround(F.abs(value), 2).cast("string")
    )
    symbol_prefixed = F.concat(commodity, F.lit(" + "), number)
    return F.when(F.length(commodity) == 1, symbol_prefixed).otherwise(
        F.concat(number, F.lit(" "), commodity)
    )


def format_entry_header(
    entry_date: ColumnOrName,
    aux_date: ColumnOrName,
    cleared: ColumnOrName,
    payee: ColumnOrName,
) -> Column:
    """Format an entry's header line, e.g. ``2024/01/05=2024/01/07 * Payee``."""
    return F.concat(
        F.date_format(entry_date, DATE_FORMAT),
        null_to_empty(F.date_format(aux_date, f"={DATE_FORMAT}")),
        F.when(as_column(cleared), " * ").otherwise(" "),
        null_to_empty(payee),
        F.lit("\n"),
    )


def format_posting_line(
    account: Column, amount: Column, asserted_balance: Column, min_gap: int = 0
) -> Column:
    """Format a posting: account, at least ``min_gap`` spaces, right-aligned amount and optional balance assertion."""
    padding = F.repeat(
        F.lit(" "),
        F.greatest(
            POSTING_WIDTH - F.length(account) - F.length(amount), F.lit(min_gap)
        ),
    )
    assertion = null_to_empty(F.concat(F.lit(" = "), asserted_balance))
    return F.concat(F.lit(INDENT), account, padding, amount, assertion, F.lit("\n"))


def format_meta_line(tag: Column, value: Column) -> Column:
    """Format a posting's ``; tag: value`` metadata line. A null value returns null."""
    return F.concat(F.lit(f"{INDENT}; "), tag, F.lit(": "), value, F.lit("\n"))


def format_meta_lines(meta: ColumnOrName) -> Column:
    """Format one line per metadata item, including items with no value, sorted by tag and value."""
    items = F.transform(
        F.array_compact(meta),
        lambda item: F.array(null_to_empty(item["tag"]), null_to_empty(item["val"])),
    )
    return null_to_empty(
        F.array_join(
            F.transform(
                F.sort_array(items), lambda item: format_meta_line(item[0], item[1])
            ),
            "",
        )
    )


def normalize_meta_value(value: ColumnOrName) -> Column:
    """Return the value's stripped first line, which is what survives a :func:`format_meta_line` round trip."""
    return strip(F.substring_index(value, "\n", 1))
