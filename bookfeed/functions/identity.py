"""Content hashes of statement rows.

Existing journals identify a row by the MD5 of the Python ``repr`` of its tuple of cells. This module
reproduces that string byte for byte with built-in expressions, so hashing stays inside the JVM.
"""

import sys
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

_INVISIBLE = r"[\p{C}\p{Z}&&[^ ]]"
_VISIBLE = r"[ [^\p{C}\p{Z}]]"


@cache
def _unprintable_regex() -> str:
    """Build a regex that matches a non-printable character, which Python's ``repr`` escapes.

    The JVM may use an older Unicode version and treat recent emoji as unassigned code points, so the character
    class is built from Python's own tables. A cheap lookahead skips that class for ordinary text.
    """
    ranges = []
    for is_printable, group in groupby(
        map(chr, range(sys.maxunicode + 1)), str.isprintable
    ):
        if not is_printable:
            characters = list(group)
            ranges.append(
                rf"\x{{{ord(characters[0]):x}}}-\x{{{ord(characters[-1]):x}}}"
            )
    return rf"\A(?={_INVISIBLE})[{''.join(ranges)}]"


def _escape(piece: Column) -> Column:
    code_point = F.ascii(piece)
    template = (
        F.when(code_point == ord("\t"), r"\t")
        .when(code_point == ord("\n"), r"\n")
        .when(code_point == ord("\r"), r"\r")
        .when(code_point <= 0xFF, r"\x%02x")
        .when(code_point <= 0xFFFF, r"\u%04x")
        .otherwise(r"\U%08x")
    )
    return F.when(
        piece.rlike(_unprintable_regex()), F.printf(template, code_point)
    ).otherwise(piece)


def python_repr(text: Column) -> Column:
    """Format text like Python's ``repr``, with the same quoting and escaping."""
    backslashes_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    pieces = F.regexp_extract_all(
        backslashes_escaped, F.lit(f"{_INVISIBLE}|{_VISIBLE}+"), 0
    )
    escaped = F.array_join(F.transform(pieces, _escape), "")
    double_quoted = F.format_string('"%s"', escaped)
    single_quoted = F.format_string(
        "'%s'", F.replace(escaped, F.lit("'"), F.lit(r"\'"))
    )
    return F.when(text.contains("'") & ~text.contains('"'), double_quoted).otherwise(
        single_quoted
    )


def digest(cells: Column) -> Column:
    """Hash an array of non-null strings into a row ID of 32 lowercase hex digits."""
    # Fast path: most rows are printable ASCII, letters and symbols with no single quote or backslash to escape.
    text = F.concat_ws("", cells)
    is_plain = (
        text.rlike(r"\A(?:[ -~]++|[\p{L}\p{S}])*+\z")
        & ~text.contains("'")
        & ~text.contains("\\")
    )
    plain_items = F.concat(F.lit("'"), F.concat_ws("', '", cells), F.lit("'"))
    items = F.when(is_plain, plain_items).otherwise(
        F.concat_ws(", ", F.transform(cells, python_repr))
    )
    return F.md5(
        F.concat(F.lit("("), items, F.when(F.size(cells) == 1, ",)").otherwise(")"))
    )
