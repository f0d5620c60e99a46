"""Parse saved reports of an account's related postings, stored as backslash-escaped CSV."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("date", "code", "payee", "account", "commodity", "amount", "mark", "note")

_LINE_PATTERN = r"(?s)\A" + ",".join([r'"((?:[^"\\]++|\\.)*+)"'] * len(FIELDS)) + r"\z"


def _is_valid_line() -> Column:
    return F.col("line_text").rlike(_LINE_PATTERN).eqNullSafe(True)


def parse_report_postings(lines: DataFrame) -> DataFrame:
    """Return the lines with exactly eight quoted fields, adding :data:`FIELDS` as unescaped string columns."""
    fields = {
        name: F.regexp_replace(
            F.regexp_extract("line_text", _LINE_PATTERN, group), r"(?s)\\(.)", "$1"
        )
        for group, name in enumerate(FIELDS, start=1)
    }
    return lines.filter(_is_valid_line()).withColumns(fields)


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that don't match the report format, including null and empty lines."""
    return lines.filter(~_is_valid_line())
