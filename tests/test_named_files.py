"""Tests that publishing files is all-or-nothing, regardless of where the job fails."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from bookfeed.sinks.drafts import StagingArea
from bookfeed.sinks.text_files import publishing, write_text_files
from tests.builders import exports
from tests.helpers import settings


def read_all_files(folder):
    """Return the bytes of all files, including hidden ones, after asserting that no staging directory remains."""
    assert not list(Path(folder).glob("_*"))
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def pieces(spark):
    return spark.range(200).selectExpr(
        "id", "format_string('%02d/file', id div 10) AS path", "'new' AS text"
    )


@pytest.fixture
def folder(tmp_path):
    for name in ("00", "07", "other"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "file").write_text("old")
    return tmp_path


def test_binary_and_empty_files_are_written_verbatim(spark, folder):
    df = spark.createDataFrame(
        [("00/file", b"\xff\x00"), ("a b/%20", b"")], "path string, text binary"
    )
    write_text_files(df, str(folder), [])
    assert read_all_files(folder) == {
        "00/file": b"\xff\x00",
        "07/file": b"old",
        "other/file": b"old",
        "a b/%20": b"",
    }


def test_task_failure_after_partial_write_leaves_output_unchanged(
    spark, pieces, folder
):
    before = read_all_files(folder)
    text_col = F.when(F.col("id") == 199, F.raise_error("torn")).otherwise(
        F.col("text")
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ), pytest.raises(Exception, match="torn"):
        write_text_files(pieces, str(folder), ["id"], text_col)
    assert read_all_files(folder) == before


def test_publish_failure_rolls_back_other_files(pieces, folder):
    (folder / "19").write_text("a file where a folder is needed")
    before = read_all_files(folder)
    with pytest.raises(Exception, match="Cannot create directory"):
        write_text_files(pieces, str(folder), ["id"])
    assert read_all_files(folder) == before


def test_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of the folder"):
        write_text_files(
            spark.sql("SELECT '../escaped' AS path, 'x' AS text"),
            str(tmp_path / "inner"),
            [],
        )
    assert read_all_files(tmp_path) == {}


def test_large_file_is_written_in_parallel_parts_and_concatenated_in_order(
    spark, folder
):
    positions_df = spark.range(-5000, 20_001).selectExpr("nullif(id, 20000) AS place")
    lines_df = positions_df.selectExpr(
        "'00/file' AS path",
        "place",
        "rpad(coalesce(string(place), 'head'), 600, '.') AS text",
    )
    lines_df = lines_df.union(spark.sql("SELECT 'empty', 0, ''"))
    expected = "".join(
        str(position).ljust(600, ".") for position in ["head", *range(-5000, 20_000)]
    ).encode()
    before = read_all_files(folder)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), publishing(
        lines_df, str(folder), ["place"], part=F.expr("place div 1000")
    ):
        bytes_per_task = [
            sum(part.stat().st_size for part in task_dir.iterdir())
            for task_dir in folder.glob("_drafts-*/*/")
        ]
    assert max(bytes_per_task) < len(expected) / 3 and sum(bytes_per_task) >= len(
        expected
    )
    assert read_all_files(folder) == before | {"00/file": expected, "empty": b""}


def test_failed_part_leaves_output_unchanged(pieces, folder):
    before = read_all_files(folder)
    text_col = F.when(F.col("id") == 199, F.raise_error("torn")).otherwise(
        F.col("text")
    )
    with pytest.raises(Exception, match="torn"), publishing(
        pieces, str(folder), ["id"], text_col, F.expr("id div 3")
    ):
        pytest.fail("a file without one of its parts was published")
    assert read_all_files(folder) == before


def test_only_sealed_attempts_are_published_and_steps_are_idempotent(folder):
    before = read_all_files(folder)
    staging = StagingArea(folder.as_uri(), "job")
    staging.create()
    staging.write(iter([("lost/file", pa.py_buffer(b"of a task that was run again"))]))
    staging.seal(
        [
            staging.write(
                iter(
                    [
                        ("00/file", pa.py_buffer(b"new")),
                        ("01/file", pa.py_buffer(b"new")),
                    ]
                )
            )
        ]
    )
    for attempt in staging.sealed_attempts() * 2:
        staging.publish(attempt)
    assert sorted(
        path.parent.name for path in folder.glob("*/file") if path.read_text() != "old"
    ) == ["00", "01"]

    for _ in range(2):
        staging.withdraw()
    with pytest.raises(OSError):
        staging.write(
            iter([("late/file", pa.py_buffer(b"of a task that outlived its job"))])
        )
    assert read_all_files(folder) == before
