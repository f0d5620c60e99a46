"""Test ExceptionIndex against UTF-8 encoding, and fill-in-the-middle (FIM) against Python string slicing."""

import hashlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookfeed.llm.exception_index import ExceptionIndex
from bookfeed.llm.fill_in_middle import FimConfig, apply_fim, invert_fim
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents

CHARACTERS = "ab <>PSM\n\x00\x7f\x80é߿ࠀ€﻿￿\U00010000\U0001f33f"


def reference_fill_in_middle(doc_id, text, config):
    text = text or ""
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    first_draw, second_draw, fim_draw, form_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(marker in text for marker in config.markers)
        or fim_draw % 100 >= config.percent
    ):
        return doc_id, len(text), "plain", None, None, text, text
    low, high = sorted(draw % (len(text) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = map(
        str.__add__, config.markers, (text[:low], text[low:high], text[high:])
    )
    form, context = (
        ("spm", suffix + prefix)
        if form_draw % 100 < config.suffix_first_percent
        else ("psm", prefix + suffix)
    )
    return doc_id, len(text), form, low, high - low, context + middle, text


@pytest.mark.parametrize(
    "text", ["", "ascii", "\U0001f33f", "".join(Random(0).choices(CHARACTERS, k=500))]
)
def test_converts_between_code_point_and_byte_offsets(text):
    index = ExceptionIndex.of(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert (index.to_bytes(char_offsets) == byte_offsets).all() and (
        index.to_code_points(byte_offsets) == char_offsets
    ).all()
    assert len(index.code_points) == sum(not character.isascii() for character in text)


@pytest.mark.parametrize(
    "infilling",
    [FimConfig(), FimConfig(50, 50, ("<|pre|>", "<|mid|>", "[é.]"), seed=7)],
)
def test_fim_matches_reference_and_round_trips(spark, infilling):
    random = Random(1)
    rows = [
        (n, "".join(random.choices(CHARACTERS, k=random.randrange(12))))
        for n in range(-200, 600)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *enumerate(["a<P>b", "<S>", "x<M>", "<|mid|>", "<<P<S<M>"], start=600),
    ]
    result = apply_fim(documents(spark, rows), infilling)
    actual = collect_rows(
        result, "*", invert_fim(F.col("text"), F.col("form"), infilling)
    )
    assert_same_rows(
        actual, [reference_fill_in_middle(*row, infilling) for row in rows]
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_replaces_invalid_utf8_without_shuffle(spark):
    # The text is deliberately invalid UTF-8.
    result = apply_fim(spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text"))
    assert "Exchange" not in get_executed_plan(result)
    assert collect_rows(
        result, "n_chars", invert_fim(F.col("text"), F.col("form"))
    ) == [(3, "a�b")]


def test_passthrough_columns_handle_name_collisions_without_shuffle(spark):
    extra_columns = (
        "'x' AS Form",
        "nullif(id, 3) AS first_cut",
        "map('n', array(id)) AS kept_4",
        "string(id) AS source",
    )
    docs = spark.range(40, numPartitions=2).selectExpr(
        "id AS doc_id", "repeat('é a', int(id)) AS text", *extra_columns
    )
    result = apply_fim(docs, keep=docs.columns)
    assert result.columns == [*apply_fim(docs).columns, "first_cut", "kept_4", "source"]
    assert "Exchange" not in get_executed_plan(result)
    assert collect_rows(result) == [
        (*reference_fill_in_middle(*row[:2], FimConfig())[:6], *row[3:])
        for row in collect_rows(docs)
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_fim(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "markers",
    [("<a>", "<a>", "<b>"), ("ab", "ba", "c"), ("aa", "b", "c"), ("", "b", "c")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        FimConfig(markers=markers)
