"""Parse and format CSV text stored in a column.

Each statement file has its own header, so cells are stored as arrays rather than in a fixed schema. A cell
may be double-quoted, with inner quotes doubled, and can then contain separators and line breaks. All regex
quantifiers are possessive, so matching takes linear time and constant stack space even on large or malformed files.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookfeed.functions.text import LINE_END, ColumnOrName, null_to_empty


def _cell_regex(separator: str) -> str:
    return rf'(?:"(?:[^"]++|"")*+"?+)?+(?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+'


def _record_regex(separator: str) -> str:
    cell = _cell_regex(separator)
    return rf"(?!{LINE_END}|\z){cell}(?:{re.escape(separator)}{cell})*+"


def _unquote(cell: Column) -> Column:
    """Remove the enclosing quotes and unescape doubled quotes. Text after the closing quote is left unchanged."""
    unquoted = F.regexp_replace(cell, r'(?s)\A"|\G([^"]*+)"("|.*)', "$1$2")
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def _split_record(record: Column, separator: str) -> Column:
    prefixed_cell_regex = F.lit(f"{re.escape(separator)}({_cell_regex(separator)})")
    unquoted_cells = F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(separator), record), prefixed_cell_regex, 1
        ),
        _unquote,
    )
    return F.when(record.contains('"'), unquoted_cells).otherwise(
        F.split(record, re.escape(separator))
    )


def parse_csv_rows(text: ColumnOrName, separator: str = ",") -> Column:
    """Parse CSV text into records, each an array of unquoted cells. Empty lines are skipped."""
    records = F.regexp_extract_all(text, F.lit(_record_regex(separator)), 0)
    return F.transform(records, lambda record: _split_record(record, separator))


def parse_csv_header(text: ColumnOrName, separator: str = ",") -> Column:
    """Parse only the first record into cells, or return null if there are no records."""
    record = F.regexp_extract(text, _record_regex(separator), 0)
    return F.when(record != "", _split_record(record, separator))


def has_unclosed_quote(line: Column, separator: str = ",") -> Column:
    """Check whether a record's first line ends inside a quoted cell. Only a cell's leading quote opens one."""
    open_quote_regex = r'"(?:[^"]++|"")*+'
    escaped_separator = re.escape(separator)
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{open_quote_regex}"|(?!"))[^{escaped_separator}]*+{escaped_separator})*+{open_quote_regex}\z'
    )


def csv_line(cells: Column) -> Column:
    """Format an array of cells as a newline-terminated, comma-separated record, quoting only where needed."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.format_string('"%s"', F.replace(cell, F.lit('"'), F.lit('""')))
        return F.when(cell.rlike(r'[",\r\n\x{FEFF}]'), quoted).otherwise(cell)

    return F.concat(F.array_join(F.transform(cells, quote_if_needed), ","), F.lit("\n"))


def find_header_index(name: Column | str | int, header: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of a name in the header, or -1 if it is absent."""
    return (F.array_position(header, name) - 1).cast("int")


def get_cell(cells: ColumnOrName, index: Column | int) -> Column:
    """Return the cell at a zero-based index, or '' if the index is out of range."""
    return null_to_empty(F.get(cells, index))
