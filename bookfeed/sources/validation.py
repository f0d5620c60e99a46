"""Validation checks that apply to every export, regardless of file format."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.delimited import find_header_index
from bookfeed.layouts import Catalog, Layout
from bookfeed.sources.scan import OK

_REQUIREMENTS_TYPE = "struct<ending: string, suffixes: map<string, string>, headers: array<string>, respelled: array<string>>"


def _get_layout_requirements(layout: Layout) -> dict[str, object]:
    export = layout.export
    return {
        "ending": f".{export.extension}",
        "suffixes": dict(export.sub_accounts) or None,
        "headers": layout.export_headers,
        "respelled": export.respelled,
    }


@cache
def _build_validation_columns() -> dict[str, Column]:
    suffix = F.when(F.isnull("demands.suffixes"), "").otherwise(
        F.try_element_at("demands.suffixes", "label")
    )
    status = (
        F.when(F.isnull("demands"), "unknown_layout")
        .when(~F.endswith("file_name", "demands.ending"), "bad_extension")
        .when(F.isnotnull("fault"), F.col("fault"))
        .when(F.isnull(suffix), "unknown_subtype")
        .when(F.size(F.array_except("demands.headers", "header")) == 0, OK)
        .otherwise("missing_column")
    )
    return {
        "status": status,
        "suffix": F.when(status == OK, suffix),
        "positions": F.transform(
            "demands.headers", lambda name: find_header_index(name, "header")
        ),
        "number_positions": F.transform(
            "demands.respelled", lambda name: find_header_index(name, "header")
        ),
    }


def validate_files(parsed_files_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``status`` and ``suffix`` to parsed files and locate their required columns.

    The input must have the nullable columns ``header``, ``label`` (the sub-account) and ``fault`` (``empty`` or
    ``bad_encoding``). In the output, ``positions`` holds the indexes of the layout's export headers, and
    ``number_positions`` the indexes of the numeric columns to normalize (``respelled``).
    """
    return parsed_files_df.withColumn(
        "demands", catalog.setting(_get_layout_requirements, _REQUIREMENTS_TYPE)
    ).withColumns(_build_validation_columns())
