"""Read PDF exports from a table of extracted text lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.text import strip
from bookfeed.layouts import Catalog
from bookfeed.operators.columns import with_column_evaluated_once
from bookfeed.operators.joins import skew_safe_join
from bookfeed.sources.scan import Scan, join_content
from bookfeed.sources.validation import validate_files


def scan_pdf_exports(files: DataFrame, lines: DataFrame, catalog: Catalog) -> Scan:
    """Validate the files of a single :class:`~bookfeed.layouts.PdfLines` layout and extract their transaction lines.

    PDFs have no header row, so a file is assigned the layout's header if it has at least one transaction line.
    """
    (layout,) = catalog
    headers = layout.export_headers
    pattern = layout.export.container.pattern
    stripped_df = with_column_evaluated_once(lines, "line", strip("line_text"))
    transaction = F.when(
        F.col("line").rlike(pattern), F.struct(F.col("line_no").alias("row_no"), "line")
    )
    # Non-matching lines are deduplicated to one null transaction per file, which marks the file as non-empty.
    deduplicated_df = stripped_df.select(
        "file_id", transaction.alias("transaction")
    ).distinct()

    counts_df = deduplicated_df.groupBy("file_id").agg(
        F.count("transaction").alias("transactions")
    )
    parsed_files_df = skew_safe_join(files, counts_df, ["file_id"], "left").withColumns(
        {
            "fault": F.when(F.isnull("transactions"), "empty"),
            "label": F.lit(None).cast("string"),
            "header": F.when(F.col("transactions") > 0, F.lit(list(headers))),
        }
    )
    validated_df = validate_files(parsed_files_df, catalog)

    capture_groups = F.array(
        *(
            F.regexp_extract("line", pattern, group)
            for group in range(1, len(headers) + 1)
        )
    )
    transactions_df = deduplicated_df.select(
        "file_id", F.inline(F.when(F.isnotnull("transaction"), F.array("transaction")))
    )
    scan_rows_df = join_content(
        validated_df,
        files.select("file_id"),
        transactions_df,
        is_record=F.lit(True),
        cells=capture_groups,
    )
    return Scan(validated_df, {catalog: scan_rows_df})
