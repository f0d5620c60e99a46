"""Tests for batch job outputs and rerun behavior."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from bookfeed.jobs.convert import run_convert
from bookfeed.jobs.statements import run_normalize, run_payment_loads
from bookfeed.jobs.sync import run_sync
from bookfeed.operators.consulting import ACCOUNT_PLACEHOLDER
from bookfeed.operators.history import get_tag_values
from bookfeed.sinks.run import BadInputError
from tests.builders import (
    CHECKING,
    revolut_line,
    entry,
    export_file,
    exports,
    feed_row,
    purchase,
    table,
    wallet,
)
from tests.helpers import assert_same_rows, read_visible_files, collect_rows


def revolut_exports(spark, *files):
    return exports(spark, files).only("revolut")


def read_monthly_files(run):
    return {
        path.rsplit("/", 1)[1]: text
        for path, text in read_visible_files(Path(run.out) / "months").items()
    }


def test_sync_quarantines_bad_files_and_records_and_continues(spark, run):
    mixed_file = export_file(
        1,
        [
            revolut_line("2024-01-05", "Good", "-1"),
            revolut_line("2024-01-06", "Bad", "n/a"),
        ],
    )
    entries_df = run_sync(
        revolut_exports(spark, mixed_file, export_file(2, b"\xff")),
        table(spark, "journal_postings", []),
        run,
    )

    assert collect_rows(entries_df, "payee") == [("Good",)]
    assert collect_rows(run.table("quarantine/files").read(), "file_id", "status") == [
        (2, "bad_encoding")
    ]
    (reject,) = run.table("quarantine/records").read().collect()
    assert (
        reject.row_no,
        reject.reason,
        dict(zip(reject.header, reject.cells))["Amount"],
    ) == (2, "bad_amount", "n/a")


def test_strict_sync_fails_before_writing_entries(spark, run):
    mixed_file = export_file(
        1,
        [
            revolut_line("2024-01-05", "Good", "-1"),
            revolut_line("2024-02-30", "Bad", "-1"),
        ],
    )
    with pytest.raises(BadInputError, match="bad_date"):
        run_sync(
            revolut_exports(spark, mixed_file),
            table(spark, "journal_postings", []),
            replace(run, strict=True),
        )
    assert not (Path(run.out) / "journal_text").exists()


def test_sync_filters_by_account(spark, run):
    files = [
        export_file(
            n, [revolut_line("2024-01-05", "Shop", "-1")], acct=f"Assets:{n}:Checking"
        )
        for n in (1, 2)
    ]
    entries_df = run_sync(
        revolut_exports(spark, *files),
        table(spark, "journal_postings", []),
        run,
        account="Assets:2:Checking",
    )
    assert collect_rows(entries_df, "file_id") == [(2,)]


def test_statements_are_partitioned_by_layout_and_month(spark, run):
    lines = [
        revolut_line("2024-01-05", "Jan", "-1"),
        revolut_line("2024-02-05", "Feb", "-1"),
    ]
    run_normalize(revolut_exports(spark, export_file(1, lines)), run)
    partitions = {
        path.parts[-3:-1] for path in (Path(run.out) / "statements").rglob("*.parquet")
    }
    assert partitions == {
        ("layout=revolut", "month=202401"),
        ("layout=revolut", "month=202402"),
    }


def test_payment_loads_handle_out_of_order_and_overlapping_batches_in_same_quarter(
    spark, run
):
    settled = feed_row(1, 1, "Hotel", "-90.00")
    unrelated = feed_row(3, 1, "Taxi", "-9.00")
    pending = feed_row(
        2, 2, "Hotel", "-80.00", txn_state="PENDING", received_at=datetime(2024, 3, 9)
    )
    for load_id, rows in [
        ("monday", [pending] * 2),
        ("tuesday", [settled, unrelated, pending]),
        ("monday", [pending]),
    ]:
        payments_df = run_payment_loads(
            table(spark, "statement_rows", rows), replace(run, load=load_id)
        )
    actual = collect_rows(payments_df, "row_id", "amount", "versions", "was_pending")
    assert_same_rows(actual, [(1, "-90.00", 2, True), (3, "-9.00", 1, False)])


@pytest.mark.parametrize(
    ("amount", "printed"), [("-0", ["-0.00", "0.00"]), ("-0.0", ["0.00", "-0.00"])]
)
def test_zero_amount_takes_sign_from_canonical_form(spark, run, amount, printed):
    input_exports = revolut_exports(
        spark, export_file(1, [revolut_line("2024-01-05", "Shop", amount)])
    )
    ((text,),) = collect_rows(
        run_sync(input_exports, table(spark, "journal_postings", []), run), "entry_text"
    )
    assert [line.split()[1] for line in text.splitlines()[1:3]] == printed


@pytest.mark.parametrize(
    ("pattern", "account"),
    [(None, "Misc"), (ACCOUNT_PLACEHOLDER, "Old"), ("savings|CHECKING", "Food")],
)
def test_pattern_selects_accounts_used_for_payee_lookup(spark, run, pattern, account):
    postings = purchase(1, "Tea", "Expenses:Food") + entry(
        2, "Tea", ("Expenses:Old", "1"), ("my:assets:CashOld", "-1")
    )
    entries_df = run_convert(
        wallet(spark, "Tea"),
        table(spark, "journal_postings", postings),
        run,
        pattern=pattern,
    )
    assert collect_rows(entries_df, "counter_account") == [(f"Expenses:{account}",)]
