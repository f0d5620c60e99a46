"""The result type and helpers shared by all statement file readers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.layouts import Catalog
from bookfeed.operators.joins import skew_safe_join
from bookfeed.storage import materialize

OK = "ok"
FILE_COLUMNS = ("file_id", "book_id", "acct", "layout", "file_name", "received_at")


@dataclass(frozen=True)
class Scan:
    """Validated files and their parsed records.

    Attributes:
        files: One row per file, with :data:`FILE_COLUMNS`, ``status`` and ``header``.
        parts: The :attr:`rows`, keyed by the catalog of layouts that were read together.
    """

    files: DataFrame
    parts: Mapping[Catalog, DataFrame]

    @property
    def catalog(self) -> Catalog:
        """The combined layout catalog of all parts."""
        return Catalog(tuple(layout for catalog in self.parts for layout in catalog))

    @property
    def rows(self) -> DataFrame:
        """The records of all valid files, plus one file-level row for every file.

        The file-level row has a null ``row_no`` and the header as its cells, so one pass over the raw data yields both.
        """
        return reduce(DataFrame.unionByName, self.parts.values())

    @property
    def records(self) -> DataFrame:
        """One row per record: :data:`FILE_COLUMNS`, ``row_no``, the original ``cells``, and ``fields``.

        ``fields`` holds the layout's required columns as normalized CSV values, in declared order.
        """
        return self.rows.filter("row_no IS NOT NULL")

    def transform(self, func: Callable[[DataFrame, Catalog], DataFrame]) -> Scan:
        """Apply a row-wise transformation per part, so that each plan only needs expressions for its own layouts."""
        return replace(
            self,
            parts={catalog: func(df, catalog) for catalog, df in self.parts.items()},
        )

    def materialized(self) -> Scan:
        """Materialize the scan to avoid recomputation in jobs that reuse it."""
        df = materialize(*self.parts.values())
        return Scan(
            df.filter("row_no IS NULL").withColumnRenamed("cells", "header"),
            {self.catalog: df},
        )

    def for_review(self, records_df: DataFrame, *finding_columns: str) -> DataFrame:
        """Return records for manual review, with their source, ``finding_columns``, ``cells`` and ``header``."""
        # Monthly files share the ID of the export they were split from, so the join key includes the file name.
        join_keys = ["file_id", "file_name"]
        headers_df = self.files.select(*join_keys, "header")
        return skew_safe_join(
            records_df.select(*FILE_COLUMNS, "row_no", *finding_columns, "cells"),
            headers_df,
            join_keys,
        )


def get_failed_files(files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the reason in ``status``."""
    return files.filter(F.col("status") != OK).select(*FILE_COLUMNS, "status")


def repartition_by_file_id(files: DataFrame) -> DataFrame:
    """Repartition files by ID before parsing, regardless of input size.

    Parsing a byte costs on the order of a hundred times as much as shuffling it, so tasks should be sized by the amount
    of text rather than by the input's compression ratio or number of splits.
    """
    return files.repartition("file_id")


def explode_table(files: DataFrame, table: Column) -> DataFrame:
    """Explode each validated file's ``table`` (an array of cell arrays, header first) into scan rows."""
    table_or_header = F.when(F.col("status") == OK, table).otherwise(F.array("header"))
    exploded_df = files.select(
        "*", F.posexplode(table_or_header).alias("row_no", "cells")
    )
    return exploded_df.withColumn("row_no", F.nullif("row_no", F.lit(0)))


def join_content(
    files: DataFrame,
    file_ids_df: DataFrame,
    content_df: DataFrame,
    is_record: Column,
    cells: Column,
) -> DataFrame:
    """Build scan rows by joining validated files to a separate content table keyed by ``file_id`` and ``row_no``."""
    is_file_row = F.isnull("row_no")
    # An outer join could also produce the file-level rows, but Spark couldn't split a large file's skewed partition.
    joined_df = skew_safe_join(
        content_df.unionByName(file_ids_df, allowMissingColumns=True),
        files,
        ["file_id"],
    )
    joined_df = joined_df.filter(is_file_row | ((F.col("status") == OK) & is_record))
    return joined_df.withColumn(
        "cells", F.when(is_file_row, F.col("header")).otherwise(cells)
    )
