"""Validate bank exports of all layouts and normalize them into a single table of records."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfeed.functions.dates import month_key, parse_timestamp
from bookfeed.functions.delimited import get_cell, csv_line
from bookfeed.functions.numbers import normalize_number
from bookfeed.layouts import (
    BUILT_IN,
    Catalog,
    DelimitedText,
    HtmlTable,
    Layout,
    PdfLines,
    Sheet,
)
from bookfeed.operators.buckets import FILE_BUCKET, candidate_file_buckets
from bookfeed.sources.pdf_exports import scan_pdf_exports
from bookfeed.sources.scan import FILE_COLUMNS, Scan
from bookfeed.sources.sheet_exports import scan_sheet_exports
from bookfeed.sources.tables import read_table
from bookfeed.sources.text_exports import scan_text_exports
from bookfeed.storage import materialize

_VALIDATED_COLUMNS = (*FILE_COLUMNS, "status", "suffix")
_RECORD_COLUMNS = (
    "row_no",
    "cells",
    "positions",
    "fields",
    "event_time",
    "lacks_id",
    "chunk",
)


@dataclass(frozen=True)
class Exports:
    """Received export files, their extracted spreadsheet and PDF content, and the layout catalog."""

    files: DataFrame
    sheet_cells: DataFrame
    pdf_lines: DataFrame
    catalog: Catalog = BUILT_IN

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Exports:
        """Read the export tables from a data folder."""
        return cls(
            *(
                read_table(spark, folder, name)
                for name in ("export_files", "sheet_cells", "pdf_lines")
            )
        )

    def only(self, layout: str | None = None, account: str | None = None) -> Exports:
        """Filter the exports by declared layout, account, or both."""
        files, catalog = self.files, self.catalog
        if layout is not None:
            files = files.filter(F.col("layout") == layout)
            catalog = Catalog((catalog.exported_as()[layout],))
        if account is not None:
            files = files.filter(F.col("acct") == account)
        return replace(self, files=files, catalog=catalog)

    def limited_to(self, files: DataFrame) -> Exports:
        """Restrict the exports to a subset of stored files, filtering the content tables before any aggregation.

        For tables partitioned by ``file_bucket``, as in a :class:`~bookfeed.sinks.contents.ContentStore`, dynamic
        partition pruning reads only those files' buckets. Other tables require a full scan.
        """
        # Spark prunes using the broadcast side of a join, and only knows the IDs are small once they are materialized.
        file_layouts_df = materialize(files.select("file_id", "layout"))
        file_ids_df = file_layouts_df.filter(
            F.col("layout").isin(*self.catalog.exported_as(Sheet, PdfLines).names)
        ).select("file_id")
        # Safe to broadcast: the number of buckets is bounded regardless of the number of files.
        buckets_df = F.broadcast(
            file_ids_df.select(
                F.explode(candidate_file_buckets()).alias(FILE_BUCKET)
            ).distinct()
        )

        def filter_content(content_df: DataFrame) -> DataFrame:
            if FILE_BUCKET in content_df.columns:
                content_df = content_df.join(buckets_df, FILE_BUCKET, "left_semi").drop(
                    FILE_BUCKET
                )
            return content_df.join(file_ids_df, "file_id", "left_semi")

        return Exports(
            files,
            filter_content(self.sheet_cells),
            filter_content(self.pdf_lines),
            self.catalog,
        )


def raw_cell(layout: Layout, header: str) -> Column:
    """Return the raw value of a required column in an export record."""
    return get_cell("cells", F.get("positions", layout.export_headers.index(header)))


def chronological_sort_key(catalog: Catalog) -> Column:
    """Return a sort key that orders a file's records oldest first, based on the bank's row order."""
    return F.col("row_no") * catalog.setting(
        lambda layout: -1 if layout.export.newest_first else 1, "int"
    )


def _normalize_cell(layout: Layout, header: str) -> Column:
    export = layout.export
    if header in export.from_label:
        return export.from_label[header](F.col("label"))
    cell = raw_cell(layout, header)
    if header in export.respelled:
        return normalize_number(cell, F.get("whole", export.respelled.index(header)))
    return export.rewritten[header](cell) if header in export.rewritten else cell


@cache
def _build_normalized_columns(catalog: Catalog) -> dict[str, Column]:
    def normalize_fields(layout: Layout) -> Column:
        return F.array(*(_normalize_cell(layout, header) for header in layout.headers))

    def parse_event_time(layout: Layout) -> Column:
        time_cells = (raw_cell(layout, header) for header in layout.export.time_headers)
        return parse_timestamp(
            F.concat_ws(" ", *time_cells), layout.export.time_pattern
        )

    def is_missing_id(layout: Layout) -> Column:
        return (
            _normalize_cell(layout, layout.export.id_header) == ""
            if layout.export.id_header
            else F.lit(False)
        )

    return {
        "fields": catalog.case(normalize_fields),
        "event_time": catalog.case(parse_event_time),
        "lacks_id": catalog.case(is_missing_id),
    }


@cache
def _chunk_file_name() -> Column:
    return F.when(
        ~F.col("lacks_id"),
        F.concat(
            month_key("event_time"), F.lit("-"), "layout", "suffix", F.lit(".csv")
        ),
    )


def _monthly_cells(layout: Layout) -> Column:
    """Return a row's normalized cells for its monthly file, with dropped columns removed and derived ones appended."""
    export = layout.export
    is_record = F.isnotnull("row_no")

    def get_field(header: str) -> Column:
        return F.get("fields", layout.headers.index(header))

    def build_output_cell(name: Column, position: Column) -> Column:
        value = get_cell("cells", position)
        for header in (*export.respelled, *export.rewritten):
            matches_position = position == F.get(
                "positions", layout.export_headers.index(header)
            )
            value = F.when(matches_position & is_record, get_field(header)).otherwise(
                value
            )
        is_included = ~name.isin(*export.dropped, *export.from_label)
        if (
            isinstance(export.container, DelimitedText)
            and export.container.drop_empty_columns
        ):
            is_included &= F.array_contains("positions", position) | ~F.get(
                "unused", position
            )
        return F.when(is_included, value)

    derived_cells = (
        F.array(F.when(is_record, get_field(header)).otherwise(header))
        for header in export.from_label
    )
    return F.concat(
        F.array_compact(F.transform("header", build_output_cell)), *derived_cells
    )


@cache
def _monthly_csv_line(catalog: Catalog) -> Column:
    return csv_line(catalog.case(_monthly_cells)).alias("csv_line")


def plain_rows(rows: DataFrame, catalog: Catalog, with_lines: bool) -> DataFrame:
    """Normalize the rows from any reader to the common schema."""
    rows = rows.withColumns(_build_normalized_columns(catalog)).withColumn(
        "chunk", _chunk_file_name()
    )
    return rows.select(
        *_VALIDATED_COLUMNS,
        *_RECORD_COLUMNS,
        *([_monthly_csv_line(catalog)] if with_lines else []),
    )


def _scan_by_container(exports: Exports) -> Iterator[Scan]:
    text_catalog = exports.catalog.exported_as(DelimitedText, HtmlTable)
    sheet_catalog = exports.catalog.exported_as(Sheet)
    readers = [
        (text_catalog, scan_text_exports),
        (sheet_catalog, partial(scan_sheet_exports, cells=exports.sheet_cells)),
    ]
    for layout in exports.catalog.exported_as(PdfLines):
        readers.append(
            (Catalog((layout,)), partial(scan_pdf_exports, lines=exports.pdf_lines))
        )

    # Any reader can report an unknown layout, so route those files to the first one.
    is_unknown_layout = ~F.col("layout").isin(*exports.catalog.exported_as().names)
    for catalog, reader in readers:
        if catalog:
            yield reader(
                exports.files.filter(
                    F.col("layout").isin(*catalog.names) | is_unknown_layout
                ),
                catalog=catalog,
            )
            is_unknown_layout = F.lit(False)


def scan_exports(exports: Exports, with_lines: bool = False) -> Scan:
    """Validate every export and parse the valid ones into records.

    A file's ``status`` is the first match among ``unknown_layout``, ``bad_extension``, ``empty``,
    ``bad_encoding``, ``unknown_subtype`` and ``missing_column``, or ``ok`` otherwise. Each record also gets an
    ``event_time`` and a ``chunk`` (the name of its monthly file); both are nullable.
    ``with_lines`` adds ``csv_line``: the record's line in that file, or the header line for file-level rows.
    """
    scans = [
        scan.transform(partial(plain_rows, with_lines=with_lines))
        for scan in _scan_by_container(exports)
    ]
    files = reduce(
        DataFrame.union,
        (scan.files.select(*_VALIDATED_COLUMNS, "header") for scan in scans),
    )
    return Scan(
        files, {catalog: rows for scan in scans for catalog, rows in scan.parts.items()}
    )
