"""Test reprocessing of rejected exports. The statements are synthetic, and some are deliberately corrupted."""

from dataclasses import replace
from pathlib import Path

from bookfeed.functions.text import decode_utf16
from bookfeed.jobs.recovery import run_recovery
from bookfeed.layouts import BUILT_IN, Catalog
from tests.builders import REVOLUT_HEADER, revolut_line, export_file, exports, table
from tests.helpers import assert_same_rows, read_visible_files, collect_rows


def test_decodes_only_valid_utf16_with_bom(spark):
    text = "Üb€r \U0001f33f Ø\n"
    bom = "\N{BYTE ORDER MARK}"
    cases = {
        (bom + text).encode("utf-16-le"): text,
        (bom * 3 + text + bom).encode("utf-16-be"): text + bom,
        text.encode("utf-16-le"): None,
        text.encode("utf-16")[:-1]: None,
        (bom + "\ud83c.").encode("utf-16-be", "surrogatepass"): None,
        b"": None,
    }
    bodies_df = spark.createDataFrame([(body,) for body in cases], "body binary")
    assert dict(collect_rows(bodies_df, "body", decode_utf16("body"))) == cases


def test_recovery_adds_only_records_missing_from_other_exports(spark, run):
    def build_lines(*payees):
        return [revolut_line("2024-01-05", payee, "-1") for payee in payees]

    utf16_body = "\n".join(
        [
            REVOLUT_HEADER,
            *build_lines("Cake", "Soup €"),
            revolut_line("never", "Bad", "-1"),
        ]
    ).encode("utf-16")
    files = [
        export_file(1, build_lines("Tea"), received_day=9),
        export_file(
            2, build_lines("Tea", "Cake", "Cake"), layout="paypal", name="export.txt"
        ),
        export_file(3, utf16_body, received_day=2),
        export_file(
            4,
            ",".join([REVOLUT_HEADER, *BUILT_IN["paypal"].headers]).encode(),
            layout="other",
        ),
        export_file(5, b"\xff\xfe\x00"),
    ]
    input_exports = replace(
        exports(spark, files),
        catalog=Catalog((BUILT_IN["paypal"], BUILT_IN["revolut"])),
    )
    assert sorted(
        collect_rows(
            run_recovery(input_exports, table(spark, "journal_postings", []), run)
        )
    ) == [
        (2, "bad_extension", "revolut", 3, 1),
        (3, "bad_encoding", "revolut", 2, 1),
        (4, "unknown_layout", None, 0, 0),
        (5, "bad_encoding", None, 0, 0),
    ]
    (journal_text,) = read_visible_files(Path(run.out) / "journal_text").values()
    assert [line[13:] for line in journal_text.splitlines() if line[:1].isdigit()] == [
        "Cake",
        "Soup €",
    ]
    assert_same_rows(
        collect_rows(run.table("quarantine/files").read(), "file_id"), [(4,), (5,)]
    )
    assert collect_rows(
        run.table("quarantine/records").read(), "file_id", "row_no", "reason"
    ) == [(3, 3, "bad_date")]
