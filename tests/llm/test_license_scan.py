"""Test SPDX license expression parsing, and notice detection against a naive phrase search."""

import re

import pytest

from bookfeed.llm.license_expressions import evaluate_postfix, family, to_postfix
from bookfeed.llm.license_scan import NOTICE_PHRASES, LicenseScanner, scan_licenses
from bookfeed.llm.queries import CORE_NOTICES, license_findings
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    read_sample_rows,
)


def reference_phrase_search(text, phrases):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    patterns = [phrase.split() for phrase in phrases]
    first_words = {pattern[0] for pattern in patterns}
    starts = (i for i, word in enumerate(words) if word in first_words)
    matches = [
        (i, " ".join(pattern))
        for i in starts
        for pattern in patterns
        if words[i : i + len(pattern)] == pattern
    ]
    return len(words), sorted(matches)


@pytest.mark.parametrize(
    ("expression", "postfix", "restriction"),
    [
        ("MIT OR GPL-3.0 AND MPL-2.0", "MIT GPL-3.0 MPL-2.0 and or", 0.1),
        ("( MIT OR GPL-3.0 ) AND MPL-2.0", "MIT GPL-3.0 or MPL-2.0 and", 0.4),
        (
            "MIT and GPL-2.0+ WITH Classpath-exception",
            "MIT GPL-2.0+ Classpath-exception with and",
            0.4,
        ),
        ("Apache-2.0 WITH LLVM-exception", "Apache-2.0 LLVM-exception with", 0.2),
        ("( ( AGPL-3.0 OR ( ", "AGPL-3.0", 0.8),
        ("MIT ) AND GPL-3.0", "MIT", 0.1),
        ("LicenseRef-Own applies here", "LicenseRef-Own", 0.9),
    ],
)
def test_parser_respects_precedence_and_tolerates_malformed_input(
    expression, postfix, restriction
):
    assert to_postfix(expression.split()) == postfix.split()
    assert evaluate_postfix(postfix.split()).restriction == restriction


def test_parser_handles_deep_nesting_and_invalid_expression():
    assert to_postfix(["("] * 50_000 + ["MIT"] + [")"] * 50_000) == ["MIT"]
    assert evaluate_postfix(to_postfix(["AND", "MIT"])) is None


def test_identifiers_map_to_longest_matching_family():
    expected = {
        "CC-BY-NC-SA-4.0": "cc-by-nc",
        "CC-BY-4.0": "cc-by",
        "CC0-1.0": "public-domain",
        "GPLv3": "gpl",
    }
    assert {name: family(name) for name in [*expected, "Mitre"]} == expected | {
        "Mitre": "other"
    }


@pytest.mark.parametrize(
    ("text", "labels", "restriction"),
    [
        (
            "é /* SPDX-License-Identifier: (GPL-2.0 OR BSD-3-Clause) */",
            ["bsd", "gpl"],
            0.1,
        ),
        ("# spdx-license-identifier: MPL-2.0\nAND MIT License", ["mit", "mpl"], 0.4),
        ("SPDX-License-Identifier:", [], None),
        (
            "the General Public License or, at your option, the Apache License",
            ["apache", "gpl"],
            0.2,
        ),
        (
            "MIT License. Parts: GNU Lesser General Public License.",
            ["gpl", "lgpl", "mit"],
            0.5,
        ),
        ("All rights reserved. BSD license.", ["bsd", "proprietary"], 0.1),
        ("All rights reserved.", ["proprietary"], 1.0),
        ("permit license, mit licenses, émit license", [], None),
    ],
)
def test_scanner_derives_labels_and_restriction_from_tags_and_notices(
    text, labels, restriction
):
    result = LicenseScanner(NOTICE_PHRASES).scan(text.encode())
    assert (result["labels"], result["restriction"], result["score"] > 0) == (
        labels,
        restriction,
        bool(labels),
    )


def test_notices_match_reference_on_edge_cases(spark):
    texts = [
        "MIT_license;mit\n\n--LICENSE mit license",
        "mit\u00a0license ß apache\x00license",
    ]
    rows = [*enumerate(texts), (9, f"{LONG_TEXT} cc by-nc"), *EDGE_CASE_ROWS]
    actual = collect_rows(
        scan_licenses(documents(spark, rows)), "doc_id", "n_words", "notices"
    )
    assert_same_rows(
        [
            (doc_id, repr((n_words, sorted((n.word, n.phrase) for n in notices))))
            for doc_id, n_words, notices in actual
        ],
        [
            (doc_id, repr(reference_phrase_search(text, NOTICE_PHRASES)))
            for doc_id, text in rows
        ],
    )


def test_sample_findings_match_reference(spark, sample_folder):
    expected = []
    for doc_id, text in read_sample_rows(sample_folder, "documents", "doc_id", "text"):
        n_words, matches = reference_phrase_search(text, CORE_NOTICES)
        starts = [start for start, _ in matches] or [None]
        labels = sorted({NOTICE_PHRASES[phrase] for _, phrase in matches})
        expected.append(
            (doc_id, n_words, len(matches), starts[0], starts[-1], ",".join(labels))
        )
    actual = license_findings(spark, sample_folder).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in actual
    )


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
