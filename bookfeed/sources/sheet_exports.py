"""Reconstruct spreadsheet exports from a table of individual cells.

Cells are grouped by sheet row, never by file. File-level values (header, label, last row) are
aggregated into one small row per file and joined back.
"""

from dataclasses import asdict
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.delimited import get_cell, find_header_index
from bookfeed.functions.numbers import is_whole_number
from bookfeed.layouts import Catalog, Sheet
from bookfeed.operators.joins import skew_safe_join
from bookfeed.sources.scan import Scan, join_content
from bookfeed.sources.validation import validate_files

_SHEET_TYPE = "struct<header_row: int, columns: array<int>, footer_rows: int, label_at: array<int>>"


def _get_cell(row: Column, col_no: Column | int) -> Column:
    return get_cell(row["cell"], find_header_index(col_no, row["col_no"]))


@cache
def _build_sheet_columns(catalog: Catalog) -> dict[str, Column]:
    def is_in_table(cell: Column) -> Column:
        return F.isnull("sheet.columns") | F.array_contains(
            "sheet.columns", cell["col_no"]
        )

    def is_integer_column(position: Column) -> Column:
        first_non_integer_row = F.try_element_at(
            F.try_element_at("first_not_whole", "layout"),
            F.get("header_columns", position),
        )
        return F.coalesce(first_non_integer_row > last_body_row, F.lit(True))

    header = F.filter(F.try_element_at("top_rows", "sheet.header_row"), is_in_table)
    label_row = F.try_element_at("top_rows", F.get("sheet.label_at", 0))
    last_body_row = F.col("last_row") - F.col("sheet.footer_rows")
    is_body_row = F.col("row_no").between(F.col("sheet.header_row") + 1, last_body_row)
    return {
        "sheet": catalog.setting(
            lambda layout: asdict(layout.export.container), _SHEET_TYPE
        ),
        "fault": F.when(F.isnull("last_row"), "empty"),
        "label": _get_cell(label_row, F.get("sheet.label_at", 1)),
        "header": header["cell"],
        "header_columns": header["col_no"],
        "whole": F.transform("number_positions", is_integer_column),
        "is_record": is_body_row & F.exists("filled", is_in_table),
        "cells": F.transform(
            "header_columns", lambda col_no: _get_cell(F.col("filled"), col_no)
        ),
    }


def _group_cells_by_row(cells: DataFrame) -> DataFrame:
    """Group cells by sheet row, collecting the distinct non-empty cells into ``filled`` in column order."""
    non_empty_cell = F.when(F.col("cell") != "", F.struct("col_no", "cell"))
    return cells.groupBy("file_id", "row_no").agg(
        F.sort_array(F.collect_set(non_empty_cell)).alias("filled")
    )


def _first_non_integer_rows(sheet: Sheet) -> Column:
    """Build an aggregate that maps each table column to its first non-blank, non-integer row below the header.

    A column still counts as all integers if that row is part of the footer.
    """
    if not sheet.columns:
        return F.lit(None).cast("map<int, int>")
    is_table_row = (F.col("row_no") > sheet.header_row) & F.arrays_overlap(
        "filled.col_no", F.lit(list(sheet.columns))
    )
    non_integer_conditions = (
        is_table_row & ~is_whole_number(_get_cell(F.col("filled"), col_no))
        for col_no in sheet.columns
    )
    first_rows = (
        F.min(F.when(condition, F.col("row_no")))
        for condition in non_integer_conditions
    )
    return F.map_from_arrays(F.lit(list(sheet.columns)), F.array(*first_rows))


@cache
def _build_file_aggregates(catalog: Catalog) -> list[Column]:
    """Build the per-file aggregates. ``top_rows`` collects only the rows that may contain a header or label."""
    sheets = [layout.export.container for layout in catalog]
    top_row_numbers = {sheet.header_row for sheet in sheets} | {
        sheet.label_at[0] for sheet in sheets if sheet.label_at
    }
    top_row = F.when(
        F.col("row_no").isin(*sorted(top_row_numbers)), F.struct("row_no", "filled")
    )
    return [
        F.max("row_no").alias("last_row"),
        F.map_from_entries(F.collect_list(top_row)).alias("top_rows"),
        F.map_from_arrays(
            F.lit(catalog.names), F.array(*map(_first_non_integer_rows, sheets))
        ).alias("first_not_whole"),
    ]


def scan_sheet_exports(files: DataFrame, cells: DataFrame, catalog: Catalog) -> Scan:
    """Validate files with :class:`~bookfeed.layouts.Sheet` layouts and reconstruct their records."""
    columns = _build_sheet_columns(catalog)
    sheet_rows_df = _group_cells_by_row(cells)
    parsed_files_df = (
        skew_safe_join(
            files,
            sheet_rows_df.groupBy("file_id").agg(*_build_file_aggregates(catalog)),
            ["file_id"],
            "left",
        )
        .withColumn("sheet", columns["sheet"])
        .withColumns(
            {
                name: columns[name]
                for name in ("fault", "label", "header", "header_columns")
            }
        )
    )
    validated_df = validate_files(parsed_files_df, catalog).withColumn(
        "whole", columns["whole"]
    )
    scan_rows_df = join_content(
        validated_df,
        files.select("file_id"),
        sheet_rows_df,
        columns["is_record"],
        columns["cells"],
    )
    return Scan(validated_df, {catalog: scan_rows_df})
