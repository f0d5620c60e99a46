"""Parse CSV and HTML exports from their raw bytes.

Each file is a single row, so the preamble, footer and other file-level logic are handled with array
functions before the records are exploded. The parsing itself requires no shuffle.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.delimited import get_cell, parse_csv_header, parse_csv_rows
from bookfeed.functions.html import cell_texts, extract_table_rows, extract_table_html
from bookfeed.functions.numbers import is_whole_number
from bookfeed.functions.text import LINE_END, strip_bom
from bookfeed.layouts import Catalog, DelimitedText, HtmlTable, Layout
from bookfeed.sources.scan import Scan, repartition_by_file_id, explode_table
from bookfeed.sources.validation import validate_files

# Optional input column with the text of files whose body was already decoded upstream.
DECODED = "decoded_text"


def _decode_body(layout: Layout) -> Column:
    """Decode the body to text; null if the layout expects UTF-8 and the bytes are invalid."""
    encoding = layout.export.container.encoding
    if encoding == "UTF-8":
        return strip_bom(F.try_validate_utf8(F.col("body").cast("string")))
    return F.decode("body", encoding)


def _extract_label(layout: Layout) -> Column:
    container = layout.export.container
    if container.label_at is None:
        return F.lit(None)
    if isinstance(container, HtmlTable):
        table_no, row_no, cell_no = container.label_at
        row = F.get(
            extract_table_rows(extract_table_html(F.col("text"), table_no)), row_no - 1
        )
        return F.get(cell_texts(row), cell_no - 1)
    line_no, pattern = container.label_at
    return F.regexp_extract(
        F.get(F.split("text", LINE_END, line_no + 1), line_no - 1), pattern, 1
    )


def _extract_content(layout: Layout) -> Column:
    """Extract the part of the text that contains the header and records."""
    container = layout.export.container
    text = F.col("text")
    if isinstance(container, HtmlTable):
        return extract_table_html(text, container.table_no)
    if container.preamble_lines or container.footer_lines:
        lines = F.regexp_extract_all(text, F.lit(r"[^\n]*+\n|[^\n]++"), 0)
        num_content_lines = F.greatest(
            F.size(lines) - (container.preamble_lines + container.footer_lines),
            F.lit(0),
        )
        text = F.array_join(
            F.slice(lines, container.preamble_lines + 1, num_content_lines), ""
        )
    if container.filled_preamble_lines:
        preamble_pattern = (
            rf"(?:(?:{LINE_END})*+[^\n]++\n){{{container.filled_preamble_lines}}}"
        )
        text = F.regexp_extract(text, rf"(?s)\A{preamble_pattern}(.*)", 1)
    return text


def _parse_header(layout: Layout) -> Column:
    container = layout.export.container
    if isinstance(container, HtmlTable):
        return cell_texts(F.get(extract_table_rows(F.col("content")), 0))
    return parse_csv_header("content", container.separator)


def _parse_records(layout: Layout) -> Column:
    def skip_header(rows: Column) -> Column:
        return F.filter(rows, lambda _, index: index > 0)

    container = layout.export.container
    if isinstance(container, HtmlTable):
        rows = F.transform(
            skip_header(extract_table_rows(F.col("content"))), cell_texts
        )
        return F.filter(rows, lambda cells: F.array_join(cells, "") != "")
    return skip_header(parse_csv_rows("content", container.separator))


def _drops_empty_columns(layout: Layout) -> bool:
    return (
        isinstance(layout.export.container, DelimitedText)
        and layout.export.container.drop_empty_columns
    )


@cache
def _build_text_columns(catalog: Catalog) -> dict[str, Column]:
    def is_integer_column(position: Column) -> Column:
        return F.forall(
            "records", lambda cells: is_whole_number(get_cell(cells, position))
        )

    def is_empty_column(_: Column, position: Column) -> Column:
        return F.forall("records", lambda cells: get_cell(cells, position) == "")

    return {
        "text": catalog.case(_decode_body),
        "fault": F.when(F.zeroifnull(F.length("body")) == 0, "empty").when(
            F.isnull("text"), "bad_encoding"
        ),
        "label": catalog.case(_extract_label).cast("string"),
        "content": catalog.case(_extract_content),
        "header": catalog.case(_parse_header),
        "records": catalog.case(_parse_records),
        "whole": F.transform("number_positions", is_integer_column),
        "unused": F.when(
            catalog.setting(_drops_empty_columns, "boolean"),
            F.transform("header", is_empty_column),
        ),
    }


def scan_text_exports(files: DataFrame, catalog: Catalog) -> Scan:
    """Validate and parse files using a catalog of :class:`DelimitedText` and :class:`HtmlTable` layouts."""

    def add_columns(df: DataFrame, *names: str) -> DataFrame:
        return df.withColumns(
            {name: _build_text_columns(catalog)[name] for name in names}
        )

    decoded_df = add_columns(repartition_by_file_id(files), "text")
    if DECODED in files.columns:
        decoded_df = decoded_df.withColumn("text", F.coalesce(DECODED, "text"))
    validated_df = validate_files(
        add_columns(
            add_columns(decoded_df, "fault", "label", "content"), "header", "records"
        ),
        catalog,
    )
    scan_rows_df = explode_table(
        add_columns(validated_df, "whole", "unused"),
        F.concat(F.array("header"), "records"),
    )
    return Scan(validated_df, {catalog: scan_rows_df})
