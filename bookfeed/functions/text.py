"""Whitespace, line and lookup helpers.

Whitespace always means Unicode whitespace, including the no-break space.
"""

import json
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

LINE_END = r"\r?\n"

_WHITE_SPACE = " \t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def words(text: ColumnOrName) -> Column:
    """Split the text into whitespace-delimited tokens."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def strip_bom(text: ColumnOrName) -> Column:
    """Remove a leading byte-order mark (BOM)."""
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def decode_utf16(content: ColumnOrName) -> Column:
    """Decode UTF-16 bytes and strip all leading BOMs. Return null if the bytes are invalid or have no BOM."""
    little_endian = r"\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
    big_endian = r"\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+"
    is_valid = F.decode(content, "ISO-8859-1").rlike(
        rf"(?s)\A(?:{little_endian}|{big_endian})\z"
    )
    return F.regexp_replace(
        F.decode(F.when(is_valid, as_column(content)), "UTF-16"), r"\A\x{FEFF}++", ""
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_payee(payee: ColumnOrName) -> Column:
    """Lowercase ASCII letters, drop digits and normalize whitespace, since these vary across a payee's receipts."""
    return normalize_whitespace(
        F.translate(
            payee, string.ascii_uppercase + string.digits, string.ascii_lowercase
        )
    )


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct code point trigrams, or an empty array for text shorter than three code points."""
    # The overlapping search advances by UTF-16 code units, so a match must not start inside a surrogate pair.
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(\P{Cs}..))"), 1))


def lookup_constant(
    mapping: Mapping[str, object], key: ColumnOrName, value_type: str = "string"
) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing.

    Values may be nested, as described by the DDL string ``value_type``. Catalyst constant-folds the mapping
    into a single map literal.
    """
    map_literal = F.from_json(
        F.lit(json.dumps(dict(mapping))), f"map<string, {value_type}>"
    )
    return F.try_element_at(map_literal, key)
