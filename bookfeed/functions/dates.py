"""Strict parsing of statement dates.

Statement timestamps have no time zone. They are parsed as ``timestamp_ntz``, so results don't depend on the
session time zone or the legacy time parser policy.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookfeed.functions.text import ColumnOrName, as_column

_TOKEN = re.compile(
    r"(?P<field>yyyy|MM?|dd?|HH?|mm?|ss?)|'(?P<word>[^']*)'|(?P<other>.)"
)
# Text in these patterns can be cast directly, which is much cheaper than reformatting it first.
_CASTABLE_PATTERNS = ("yyyy-M-d", "yyyy-M-d H:m:s")


def build_date_regex(pattern: str) -> str:
    """Build an anchored regex for a date pattern, with a named group per field.

    ``yyyy`` matches four digits, a doubled letter two, and a single ``M d H m s`` one or two. A space
    matches one or more spaces, and literal text goes in single quotes.
    """

    def token_to_regex(token: re.Match) -> str:
        if token["field"]:
            digits = {1: "[0-9]{1,2}", 2: "[0-9]{2}", 4: "(?!0000)[0-9]{4}"}[
                len(token["field"])
            ]
            return f"(?<{token['field'][0]}>{digits})"
        return (
            " +"
            if token["other"] == " "
            else re.escape(token["other"] or token["word"])
        )

    return rf"\A{_TOKEN.sub(token_to_regex, pattern)}\z"


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse text as a timestamp. Return null unless it fully matches the pattern and is a valid date and time."""
    regex = build_date_regex(pattern)
    time_template = ":".join(
        f"${{{field}}}" if f"(?<{field}>" in regex else "0" for field in "Hms"
    )
    iso_text = F.regexp_replace(text, regex, "${y}-${M}-${d} " + time_template)
    if pattern in _CASTABLE_PATTERNS:
        iso_text = F.when(text.contains("  "), iso_text).otherwise(text)
    return F.when(text.rlike(regex), iso_text.try_cast("timestamp_ntz"))


def parse_date(text: Column, pattern: str) -> Column:
    """Parse text with :func:`parse_timestamp` and cast the result to a date."""
    return parse_timestamp(text, pattern).cast("date")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_key(timestamp: ColumnOrName) -> Column:
    """Format the month as ``yyyyMM``."""
    return F.lpad((F.year(timestamp) * 100 + F.month(timestamp)).cast("string"), 6, "0")


def to_epoch_seconds(timestamp: ColumnOrName, seconds_type: str = "bigint") -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock seconds since the epoch. A decimal type keeps fractional seconds."""
    return (as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        seconds_type
    )
