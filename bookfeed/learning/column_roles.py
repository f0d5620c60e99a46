"""Infer a layout for unrecognised CSV files using a classifier trained on the columns of recognised files."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.dates import parse_timestamp
from bookfeed.functions.numbers import CURRENCY_SIGNS, US_NUMBER_REGEX
from bookfeed.functions.text import normalize_whitespace
from bookfeed.layouts import BUILT_IN
from bookfeed.learning.backoff import cue, cues, predict, train
from bookfeed.operators.columns import with_column_evaluated_once
from bookfeed.operators.joins import skew_safe_join
from bookfeed.sinks.run import Run
from bookfeed.sources.csv_files import csv_columns, detect_layouts
from bookfeed.sources.scan import OK
from bookfeed.storage import materialize

OTHER_ROLE = "other"
# Headers of the built-in layouts, grouped by role. The roles are the training labels.
ROLE_HEADERS = {
    "date": (
        "Started Date",
        "Completed Date",
        "Date",
        "Datum",
        "Buchungsdatum",
        "Wertstellung",
        "Buchungstag",
        "Wertstellung (Valuta)",
        "Tarih",
        "Valör",
        "İşlem Tarihi",
    ),
    "time": ("Time", "Zeit", "Saat"),
    "payee": ("Description", "Name", "Payee", "Beschreibung", "Açıklama"),
    "amount": (
        "Amount",
        "Net",
        "Betrag",
        "Umsatz in EUR",
        "Tutar",
        "İşlem Tutarı (TL)",
    ),
    "debit": ("Soll (EUR)",),
    "credit": ("Haben (EUR)",),
    "fee": ("Fee",),
    "balance": ("Balance", "Bakiye", "Bakiye (TL)"),
    "currency": ("Currency", "Kur"),
    "reference": ("Transaction ID", "Dekont"),
}
# Order matters: if several patterns or styles match a column equally well, the first is chosen.
DATE_PATTERNS = (
    "yyyy-M-d H:m:s",
    "yyyy-M-d",
    "d.M.yyyy",
    "d/M/yyyy",
    "M/d/yyyy",
    "d-M-yyyy",
    "yyyy/M/d",
    "yyyyMMdd",
)
NUMBER_STYLES = {
    "us": US_NUMBER_REGEX,
    "eu": r"[+-]? ?(?:[0-9]{1,3}(?:\.[0-9]{3})++|[0-9]{1,11})(?:,[0-9]{1,4})?",
}
# Minimum fraction of a column's non-empty cells that a format must match. Tolerates a few malformed cells.
MIN_MATCH_RATIO = 0.8

_CURRENCY_REGEX = "|".join(["[A-Z]{3}", *(rf"\Q{sign}\E" for sign in CURRENCY_SIGNS)])
_DATE_COUNTS = {
    f"dates_{index}": pattern for index, pattern in enumerate(DATE_PATTERNS)
}
_NUMBER_COUNTS = {f"{style}_numbers": style for style in NUMBER_STYLES}
_COLUMN_GROUP_KEYS = ("signature", "header")
_NUMERIC_ROLES = ("amount", "debit", "credit", "fee", "balance")


def _count_cells(condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter("filled", condition))


def _count_regex_matches(regex: str) -> Column:
    return _count_cells(lambda cell: cell.rlike(regex))


def _count_parsable_dates(pattern: str) -> Column:
    return _count_cells(lambda cell: parse_timestamp(cell, pattern).isNotNull())


@cache
def _cell_counts() -> dict[str, Column]:
    return {
        "cells": F.size("values"),
        "used": F.size("filled"),
        "different": F.size(F.array_distinct("filled")),
        "currencies": _count_regex_matches(rf"\A(?:{_CURRENCY_REGEX})\z"),
        "clock_times": _count_regex_matches(r"\A[0-9]{1,2}:[0-9]{2}"),
        "negative": _count_regex_matches(r"\A-"),
        "fractional": _count_regex_matches("[.,]"),
        "with_digits": _count_regex_matches("[0-9]"),
        "with_spaces": _count_regex_matches(" "),
        **{
            name: _count_parsable_dates(pattern)
            for name, pattern in _DATE_COUNTS.items()
        },
        **{
            name: _count_regex_matches(
                rf"\A{NUMBER_STYLES[style]}(?: (?:{_CURRENCY_REGEX}))?\z"
            )
            for name, style in _NUMBER_COUNTS.items()
        },
    }


def _profile_columns(files: DataFrame) -> DataFrame:
    """Compute cell counts for every CSV column. Files with the same column names share a ``signature``."""
    files_with_layout = detect_layouts(files, BUILT_IN).withColumn(
        "signature", F.md5(F.to_json(F.sort_array("header")))
    )
    non_empty_cells = F.array_remove(
        F.transform("values", lambda cell: F.trim(cell)), ""
    )
    columns = with_column_evaluated_once(
        csv_columns(files_with_layout), "filled", non_empty_cells
    )
    profiles = columns.withColumns(_cell_counts()).drop("values", "filled")

    # Debit and credit columns are complementary: their non-empty counts sum to the number of records.
    numeric_column = F.when(F.greatest(*_NUMBER_COUNTS) > 0, F.struct("col_no", "used"))
    has_complement = F.exists(
        F.collect_list(numeric_column).over(Window.partitionBy("file_id")),
        lambda other: (other["col_no"] != F.col("col_no"))
        & (other["used"] + F.col("used") == F.col("cells")),
    )
    return profiles.withColumn(
        "paired", F.when(has_complement, F.col("used")).otherwise(0)
    )


@cache
def _column_features() -> Column:
    def meets_match_ratio(count: Column | str) -> Column:
        return F.try_divide(count, "used") >= MIN_MATCH_RATIO

    def bucketize_ratio(numerator: str, denominator: str, max_bucket: int) -> Column:
        return F.round(F.try_divide(numerator, denominator) * max_bucket)

    inferred_type = (
        F.when(F.col("used") == 0, "empty")
        .when(meets_match_ratio(F.greatest(*_DATE_COUNTS)), "date")
        .when(meets_match_ratio("clock_times"), "time")
        .when(
            meets_match_ratio(F.greatest(*_NUMBER_COUNTS)),
            F.when(F.col("fractional") > 0, "decimal").otherwise("integer"),
        )
        .when(meets_match_ratio("currencies"), "currency")
        .when(meets_match_ratio("with_digits") & (F.col("with_spaces") == 0), "code")
        .otherwise("text")
    )
    coarse = [
        inferred_type,
        bucketize_ratio("negative", "used", 1),
        bucketize_ratio("used", "cells", 1),
        bucketize_ratio("paired", "used", 1),
    ]
    fine = [
        *coarse,
        bucketize_ratio("used", "cells", 4),
        bucketize_ratio("different", "used", 3),
        bucketize_ratio("with_spaces", "used", 2),
    ]
    return cues(
        [
            cue(F.lower(normalize_whitespace("header"))),
            cue(*fine),
            cue(*coarse),
            cue(inferred_type),
        ]
    )


def _best_format(formats: Mapping[str, str]) -> Column:
    """Return the first format with the highest match count, or null if it falls below ``MIN_MATCH_RATIO``."""
    max_count = F.greatest(*formats)
    best_format = F.coalesce(
        *(
            F.when(F.col(count_col) == max_count, name)
            for count_col, name in formats.items()
        )
    )
    return F.when(F.try_divide(max_count, "used") >= MIN_MATCH_RATIO, best_format)


def _assign_roles(predictions: DataFrame) -> DataFrame:
    """Assign each role to one column per signature. The second date column from the left becomes the value date."""
    predicted = F.col("predicted")
    priority = F.when(predicted != "date", F.col("confidence"))
    rank = F.row_number().over(
        Window.partitionBy("signature", predicted).orderBy(
            priority.desc(), "position", "header"
        )
    )
    role = (
        F.when(rank == 1, predicted)
        .when((rank == 2) & (predicted == "date"), "value_date")
        .otherwise(OTHER_ROLE)
    )
    return predictions.select(
        *_COLUMN_GROUP_KEYS,
        role.alias("role"),
        "confidence",
        F.when(predicted == "date", _best_format(_DATE_COUNTS)).alias("date_pattern"),
        F.when(predicted.isin(*_NUMERIC_ROLES), _best_format(_NUMBER_COUNTS)).alias(
            "number_style"
        ),
        "files",
    )


def run_layout_inference(files: DataFrame, run: Run) -> DataFrame:
    """Propose a ``role``, ``date_pattern`` and ``number_style`` for each column of the unrecognised files.

    Roles are predicted from the header name, which catches misspelt known layouts, and from the column profile.
    Files with the same column names are profiled together and counted in the ``files`` column. Stores the ``model``.
    """
    profiles = materialize(_profile_columns(files))
    known_roles = (
        F.when(F.col("header").isin(*headers), role)
        for role, headers in ROLE_HEADERS.items()
    )
    labelled = profiles.filter(
        (F.col("status") == OK) & (F.col("used") > 0)
    ).withColumns(
        {
            "label": F.coalesce(*known_roles, F.lit(OTHER_ROLE)),
            "copies": F.lit(1),
            "weight": F.col("used"),
        }
    )
    model = run.store("model", train(labelled, _column_features()))

    unrecognised = profiles.filter(F.col("status") != OK)
    sums = (F.sum(name).alias(name) for name in (*_cell_counts(), "paired"))
    aggregated = unrecognised.groupBy(*_COLUMN_GROUP_KEYS).agg(
        F.count("*").alias("files"), F.avg("col_no").alias("position"), *sums
    )
    proposals = _assign_roles(
        predict(model, aggregated, _column_features(), OTHER_ROLE)
    )
    return skew_safe_join(
        unrecognised.select("file_id", "col_no", *_COLUMN_GROUP_KEYS),
        proposals,
        _COLUMN_GROUP_KEYS,
    ).drop("signature")
