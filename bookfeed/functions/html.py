"""Extract tables from machine-generated HTML statements. Nested tables aren't supported."""

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookfeed.functions.text import lookup_constant, normalize_whitespace

# Sort by length: map literal lookups are linear scans, and statements use the short entities.
_NAMED_ENTITIES = {f"&{name}": html5[name] for name in sorted(html5, key=len)}

_ENTITY_OR_TEXT = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[a-zA-Z0-9]*);?|[^&]+"


def _extract_elements(markup: Column, tag: str) -> Column:
    """Return the inner HTML of every element with the given tag. Closing tags are optional."""
    content_regex = rf"(?:[^<]++|<(?!/?{tag}[\s>]))*+"
    return F.regexp_extract_all(
        markup, F.lit(rf"(?i)<{tag}(?:\s[^>]*+)?>({content_regex})"), 1
    )


def _decode_entity(piece: Column) -> Column:
    digits = F.btrim(piece, F.lit("&#xX;"))
    code_point = (
        F.when(piece.rlike(r"\A&#[xX]0*[0-9a-fA-F]{1,6};?\z"), F.conv(digits, 16, 10))
        .when(piece.rlike(r"\A&#0*[0-9]{1,7};?\z"), digits)
        .cast("int")
    )
    is_valid_code_point = code_point.between(1, 0x10FFFF) & ~code_point.between(
        0xD800, 0xDFFF
    )
    return (
        F.when(~piece.startswith("&"), piece)
        .when(
            is_valid_code_point,
            F.decode(F.unhex(F.format_string("0000FEFF%08X", code_point)), "UTF-32"),
        )
        .when(piece.startswith("&#"), "\N{REPLACEMENT CHARACTER}")
        .otherwise(F.coalesce(lookup_constant(_NAMED_ENTITIES, piece), piece))
    )


def visible_text(markup: Column) -> Column:
    """Extract a table cell's visible text by stripping tags, decoding entities and normalizing whitespace."""
    without_tags = F.regexp_replace(markup, r"</?[a-zA-Z!?][^>]*+>", "")
    decoded = F.array_join(
        F.transform(
            F.regexp_extract_all(without_tags, F.lit(_ENTITY_OR_TEXT), 0),
            _decode_entity,
        ),
        "",
    )
    return normalize_whitespace(
        F.when(markup.contains("<") | markup.contains("&"), decoded).otherwise(markup)
    )


def extract_table_html(page: Column, table_no: int) -> Column:
    """Return the inner HTML of table ``table_no`` (one-based) without its ``thead``, or null if it doesn't exist."""
    body = F.regexp_replace(
        page, r"(?is)<!--.*?(?:-->|\z)|<thead[\s>].*?(?:</thead\s*>|\z)", ""
    )
    return F.get(_extract_elements(body, "table"), table_no - 1)


def extract_table_rows(table: Column) -> Column:
    """Return the inner HTML of each row in a table."""
    return _extract_elements(table, "tr")


def cell_texts(row: Column) -> Column:
    """Return the visible text of each cell in a row."""
    return F.transform(_extract_elements(row, "t[dh]"), visible_text)
