"""Tests for declaring and registering custom layouts."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from bookfeed.functions.dates import parse_date
from bookfeed.jobs.sync import run_sync
from bookfeed.layouts import BUILT_IN, Booking, DelimitedText, Export, Layout, Record
from bookfeed.layouts.coop import COOP
from tests.builders import export_file, exports, table
from tests.helpers import collect_rows


def test_register_does_not_mutate_built_in_catalog():
    extended_catalog = BUILT_IN.register(COOP)
    assert extended_catalog.names == [*BUILT_IN.names, "coop"]
    with pytest.raises(KeyError, match="unknown layout 'coop'"):
        BUILT_IN["coop"]


def test_register_rejects_duplicate_name():
    with pytest.raises(ValueError, match="already registered: wallet"):
        BUILT_IN.register(replace(COOP, name="wallet"))


def test_invalid_layout_declaration_raises(spark):
    with pytest.raises(KeyError, match="Postd"):
        Record(COOP.headers)["Postd"]
    with pytest.raises(ValueError, match="either a csvid or cells to hash"):
        Booking(
            entry_date=F.current_date(),
            payee=F.lit(""),
            amount=F.lit("1"),
            currency="EUR",
        )


def test_sync_supports_custom_export_layout(spark, run):
    def to_booking(record):
        entry_date = parse_date(record["Day"], "M/d/yyyy")
        return Booking(
            entry_date=entry_date,
            payee=record["Who"],
            amount=record["Sum"],
            currency="USD",
            csvid=record["Id"],
        )

    export = Export(
        "txt", DelimitedText(separator="|", preamble_lines=1), ("Day",), "M/d/yyyy"
    )
    catalog = BUILT_IN.register(
        Layout("pipes", ("Id", "Day", "Who", "Sum"), to_booking, export)
    )
    file = export_file(
        1,
        b'Statement\nId|Who|Day|Sum\nA7|"Tea|Cake"|12/31/2024|-4.5\n',
        "pipes",
        "december.txt",
    )

    entries_df = run_sync(
        replace(exports(spark, [file]), catalog=catalog),
        table(spark, "journal_postings", []),
        run,
        "pipes",
    )
    assert collect_rows(
        entries_df, "csvid", "payee", F.col("entry_date").cast("string")
    ) == [("A7", "Tea|Cake", "2024-12-31")]
