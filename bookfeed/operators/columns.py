"""Helpers that prevent repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct expression as columns, evaluating it once per row.

    Catalyst pushes a downstream filter through a projection by inlining the projected expressions, which would
    re-parse the same cells for every reference. It does not inline the output of a generator.
    """
    return df.select("*", F.inline(F.array(struct)))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a single new column that is evaluated once per row. See :func:`with_struct_fields`."""
    return with_struct_fields(df, F.struct(value.alias(name)))
