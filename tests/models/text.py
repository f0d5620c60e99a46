"""Standard-library helpers for parsing and formatting numbers, dates, IDs and journal text."""

import csv
import hashlib
import io
import re
import string
from datetime import datetime
from decimal import Decimal

CURRENCY_CODES = {"$": "USD", "£": "GBP", "€": "EUR", "₺": "TRY", "TL": "TRY"}


def us(text):
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?[0-9]{1,11}(\.[0-9]{1,4})?", text)
        else None
    )


def eu(text):
    return us(text.translate({ord("."): None, ord(","): "."}))


def when(text, date_format):
    """Parse a datetime or return None. Unlike ``strptime``, reject leading spaces and any non-space whitespace."""
    if not re.fullmatch(r"[!-~][ -~]*", text):
        return None
    try:
        return datetime.strptime(text, date_format)
    except ValueError:
        return None


def digest(*cells):
    return hashlib.md5(repr(cells).encode()).hexdigest()


def respelled(column):
    if all(us(cell) is not None and "." not in cell for cell in column):
        return [str(int(cell)) for cell in column]
    return [cell if us(cell) is None else repr(float(cell)) for cell in column]


def split_lines(text):
    lines = re.split(r"\r?\n", text)
    return lines[:-1] if lines[-1] == "" else lines


def parse_csv(text, separator=","):
    text = (text or "").removeprefix("\N{BYTE ORDER MARK}")
    return [
        cells
        for cells in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        if cells
    ]


def cells_by_header(header, cells):
    """Map column names to cell values. Duplicate names use the first occurrence; missing cells default to ''."""
    return {name: (cells + [""] * len(header))[header.index(name)] for name in header}


def normalize_payee(payee):
    translation_table = str.maketrans(
        string.ascii_uppercase, string.ascii_lowercase, string.digits
    )
    return " ".join(payee.translate(translation_table).split())


def entry_text(
    entry_date, aux_date, cleared, payee, postings, entry_meta=(), min_gap=0
):
    """Render a journal entry. Each posting is a tuple (account, amount, commodity, asserted amount, metadata pairs)."""

    def format_amount(value, commodity):
        return ("{1} + {0:.2f}" if len(commodity) == 1 else "{0:.2f} {1}").format(
            value, commodity
        )

    dates = "=".join(
        day.isoformat().replace("-", "/") for day in (entry_date, aux_date) if day
    )
    lines = [dates + (" * " if cleared else " ") + (payee or "")]
    lines += [f"    ; {tag}: {value}" for tag, value in sorted(entry_meta)]
    for account, amount, commodity, asserted, meta in postings:
        amounts = [
            format_amount(value, commodity or "")
            for value in (amount, asserted)
            if value is not None
        ]
        lines.append(
            "    "
            + account
            + " " * max(57 - len(account + amounts[0]), min_gap)
            + " = ".join(amounts)
        )
        lines += [f"    ; {tag}: {value}" for tag, value in sorted(meta)]
    return "".join(line + "\n" for line in lines)
