"""End-to-end CLI tests that read and write files on disk. The statement and journal are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from bookfeed.cli import main
from tests.builders import (
    REVOLUT_HEADER,
    CHECKING,
    SAVINGS,
    revolut_line,
    exports,
    purchase,
    table,
)
from tests.helpers import read_visible_files
from tests.models.text import digest

STATEMENT = f"""{REVOLUT_HEADER}
Transfer,Current,2024-03-30 18:00:00,2024-04-02 09:00:00,To Lena Varga,-40.00,0.00,EUR,COMPLETED,147.50
Card,Current,2024-03-04 12:00:00,2024-03-04 12:00:05,Harbour Bakery,-12.50,0.00,EUR,COMPLETED,187.50
Card,Current,2024-04-03 08:00:00,,Night Bus,-3.00,0.00,EUR,PENDING,
Interest,Deposit,2024-03-09 01:00:00,2024-03-09 01:00:00,"Net interest paid to ""Pot"", Mar 9",2.00,0.50,EUR,COMPLETED,9
"""
JOURNAL = f"""2024/01/02 * Harbour Bakery
    Expenses:Food    3.00 EUR
    {CHECKING}
"""


@pytest.fixture
def folder(spark, tmp_path):
    (tmp_path / "export (1).csv").write_text(STATEMENT)
    (tmp_path / "book.journal").write_text(JOURNAL)
    return tmp_path


def run_command(folder, *args, out="out"):
    """Run a CLI command, resolving arguments that contain a dot as paths relative to `folder`."""
    return main(
        [
            *(str(folder / arg) if "." in arg else arg for arg in args),
            "--out",
            str(folder / out),
        ]
    )


@pytest.mark.parametrize("options", [(), ("--split",)])
def test_parse_writes_and_lists_one_file_per_month_with_source_columns(
    folder, capsys, options
):
    assert (
        run_command(folder, "parse", "revolut", CHECKING, "export (1).csv", *options)
        == 0
    )
    listed_paths = [
        line.rpartition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert listed_paths == [
        f"{folder}/out/months/{path}"
        for path in read_visible_files(folder / "out/months")
    ]
    months = {
        path.rsplit("/", 1)[1]: text.splitlines()
        for path, text in read_visible_files(folder / "out/months").items()
    }
    assert {name: len(lines) - 1 for name, lines in months.items()} == {
        "202403-revolut.csv": 2,
        "202404-revolut.csv": 1,
    }
    assert months["202404-revolut.csv"] == [
        REVOLUT_HEADER,
        "Transfer,Current,2024-03-30 18:00:00,2024-04-02 09:00:00,To Lena Varga,-40.0,0.0,EUR,COMPLETED,147.5",
    ]


def test_last_file_argument_takes_precedence_for_overlapping_month(folder):
    (folder / "a.csv").write_text(
        f"{REVOLUT_HEADER}\n{revolut_line('2024-04-20', 'Kiosk', '-1.00')}\n"
    )
    run_command(folder, "parse", "revolut", CHECKING, "export (1).csv", "a.csv")
    march, april = read_visible_files(folder / "out/months").values()
    assert "Bakery" in march and "Kiosk" in april and "Varga" not in april


def test_sync_writes_fee_posting_and_balance_assertion(folder):
    run_command(
        folder,
        "sync",
        "revolut",
        SAVINGS,
        "export (1).csv",
        "--journal",
        "book.journal",
    )
    timestamp = "2024-03-09 01:00:00"
    csvid = digest(
        "Deposit",
        timestamp,
        timestamp,
        "Net interest paid",
        "2.0",
        "0.5",
        "EUR",
        "COMPLETED",
        "9.0",
    )
    assert list(read_visible_files(folder / "out/journal_text").values()) == [
        "2024/03/09 * Net interest paid\n"
        "    Expenses:Misc                                   -2.00 EUR\n"
        "    Assets:Bank:Savings                              1.50 EUR = 9.00 EUR\n"
        f"    ; csvid: {csvid}\n"
        "    Expenses:Finance:Revolut                         0.50 EUR\n\n"
    ]


def test_sync_finds_no_new_entries_after_output_is_appended_to_journal(folder, capsys):
    sync_args = (
        "sync",
        "revolut",
        CHECKING,
        "export (1).csv",
        "--journal",
        "book.journal",
    )
    run_command(folder, *sync_args)
    (text,) = read_visible_files(folder / "out/journal_text").values()
    assert [line for line in text.splitlines() if line[:1].isdigit()] == [
        "2024/03/04 * Harbour Bakery",
        "2024/03/30=2024/04/02 * Lena Varga",
    ]
    assert text.splitlines()[1].split()[0] == "Expenses:Food"

    (folder / "book.journal").write_text(JOURNAL + text)
    run_command(folder, *sync_args, out="again")
    assert capsys.readouterr().out.splitlines()[-1].startswith("0 new entries")


def test_unparseable_journal_entries_still_count_as_synced(folder, capsys):
    rows = [
        "Date,Payee,Amount,Currency,Balance",
        "20240105,Tea,-5,$,",
        "20240106,Soup,-7,,",
        "20240107,Bus,-2,,",
    ]
    (folder / "wallet.csv").write_text("\n".join(rows))
    convert_args = ("convert", "Assets:Cash", "wallet.csv", "--journal", "book.journal")
    run_command(folder, *convert_args)
    (text,) = read_visible_files(folder / "out/journal_text").values()
    assert "$ + -5.00" in text
    (folder / "book.journal").write_text(
        JOURNAL + text.replace("-7.00 EUR", "-7.00 EUR ; lunch")
    )
    run_command(folder, *convert_args, out="again")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "3",
        "0",
    ]


def test_convert_detects_layout_and_hashes_raw_number_strings(folder):
    run_command(
        folder, "convert", SAVINGS, "export (1).csv", "--journal", "book.journal"
    )
    timestamp = "2024-03-09 01:00:00"
    (text,) = read_visible_files(folder / "out/journal_text").values()
    assert (
        digest(
            "Deposit",
            timestamp,
            timestamp,
            "Net interest paid",
            "2.00",
            "0.50",
            "EUR",
            "COMPLETED",
            "9",
        )
        in text
    )


@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        ("export.txt", STATEMENT, "bad_extension"),
        ("blank.csv", "", "'empty'"),
        ("narrow.csv", "Type,Amount\nCard,1.00\n", "missing_column"),
        ("absent.csv", None, "no such file"),
    ],
)
def test_strict_mode_rejects_invalid_file(folder, capsys, name, content, complaint):
    if content is not None:
        (folder / name).write_text(content)
    assert (
        run_command(
            folder, "parse", "revolut", CHECKING, "export (1).csv", name, "--strict"
        )
        == 1
    )
    assert complaint in capsys.readouterr().err
    assert not (folder / "out/months").exists()


def test_unresolved_include_is_reported(folder, capsys):
    (folder / "main.journal").write_text(
        "include book.journal\ninclude old/2023.journal\n"
    )
    convert_args = (
        "convert",
        SAVINGS,
        "export (1).csv",
        "--split",
        "--journal",
        "*.journal",
    )
    assert run_command(folder, *convert_args, "--strict", out="strict") == 1
    assert (
        "old/2023.journal" in capsys.readouterr().err
        and not (folder / "strict/journal_text").exists()
    )
    assert run_command(folder, *convert_args) == 0
    captured = capsys.readouterr()
    assert captured.out.startswith("1 new entries")
    assert (
        captured.err
        == f"bookfeed: 1 set aside in {folder}/out/quarantine/journal_includes\n"
    )


def test_split_requires_single_csv_file(folder, capsys):
    assert (
        run_command(folder, "parse", "cepteteb", CHECKING, "export (1).csv", "--split")
        == 1
    )
    assert "--split takes one file" in capsys.readouterr().err


def test_append_adds_missing_entries_to_text_journals_and_audit_finds_their_ids(
    folder, capsys
):
    book_dir = folder / "my.books/book-1"
    book_dir.mkdir(parents=True)
    (book_dir / "main.ledger").write_text(JOURNAL)
    # Only the transfer uses the canonical number format that sync hashes, so the bakery row counts as new.
    (folder / "plain.csv").write_text(
        STATEMENT.replace("-40.00,0.00", "-40.0,0.0").replace("147.50", "147.5")
    )
    run_command(
        folder, "append", "my.books", CHECKING, "export (1).csv", "--layout", "revolut"
    )
    run_command(folder, "append", "my.books", CHECKING, "plain.csv")
    run_command(folder, "audit", "my.books")
    assert capsys.readouterr().out.splitlines() == [
        f"{book_dir}/zz-appended-000000001.journal: 2 new entries",
        f"{book_dir}/zz-appended-000000002.journal: 1 new entries",
        f"3 csvid lines in {folder}/out/audit",
    ]


@pytest.fixture
def postings(spark, folder):
    old_postings = purchase(1, "Harbour Bakery", "Expenses:Food", day=date(2023, 5, 1))
    table(spark, "journal_postings", old_postings).write.parquet(
        str(folder / "postings.parquet")
    )
    return "postings.parquet"


def test_closed_journal_retains_payee_history(folder, postings, capsys):
    run_command(folder, "close", postings, "2024-01-01", out="year.closed")
    run_command(
        folder,
        "sync",
        "revolut",
        CHECKING,
        "export (1).csv",
        "--split",
        "--closed",
        "year.closed",
    )
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "2",
        "2",
        "2",
    ]
    (text,) = read_visible_files(folder / "out/journal_text").values()
    assert text.splitlines()[1].split()[0] == "Expenses:Food"


def test_watch_ingests_files_from_input_folder(folder, postings, capsys):
    partition_dir = (
        folder / "my.downloads/book_id=1/acct=Assets%3ABank%3AChecking/layout=revolut"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "march.csv").write_text(STATEMENT)
    assert run_command(folder, "watch", postings, "my.downloads") == 0
    assert capsys.readouterr().out.startswith("4 postings appended")


def test_query_writes_result_as_parquet(spark, sample_folder, tmp_path):
    assert (
        main(["query", "detect_csv_layouts", sample_folder, "--out", str(tmp_path)])
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "detect_csv_layouts"))
    assert (
        result_df.count()
        == spark.read.parquet(f"{sample_folder}/csv_files.parquet").count()
    )
