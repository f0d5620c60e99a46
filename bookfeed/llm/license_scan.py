"""Detect license statements in text.

An Aho-Corasick automaton matches notice phrases and SPDX tags in a single pass over each text, regardless of the number
of phrases. :mod:`bookfeed.llm.license_expressions` evaluates the expression after each tag, as well as the expression
built from a text's notices and any "or" between them. No shuffle is needed.
"""

import re
from collections.abc import Iterator, Mapping
from string import ascii_lowercase, digits

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.llm.license_expressions import evaluate_postfix, to_postfix
from bookfeed.llm.records import Record, map_to_records
from bookfeed.llm.runtime import Batches

# Maps each notice phrase (lowercase words) to its license family.
NOTICE_PHRASES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "apache software license": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "isc license": "isc",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
SPDX_TAG = "spdx license identifier"

# Confidence that a text declares a license, given a single match.
TAG_CONFIDENCE = 0.99
NOTICE_CONFIDENCE = 0.9
# Two notices are treated as alternatives if they are separated by at most this many words, one of which is "or".
MAX_CHOICE_GAP_WORDS = 8

_FINDINGS_SCHEMA = (
    "doc_id long, n_words long, notices array<struct<phrase: string, label: string, word: long>>, "
    "tags array<struct<word: long, postfix: array<string>>>, labels array<string>, restriction double, score double"
)
_SPACE = ord(" ")
_WORD_BYTES = {*(digits + ascii_lowercase).encode(), *range(128, 256)}
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in bytes(range(256)).lower()
)
_EXPRESSION_TOKEN = re.compile(rb"[A-Za-z0-9][A-Za-z0-9.+:-]*|[^ \t]")
_TAG_SEPARATOR = re.compile(rb"""["' \t]*[:=]?["' \t]*""")


class LicenseScanner:
    """Scans UTF-8 text for license statements. A word is a run of ASCII letters, digits and non-ASCII characters."""

    def __init__(self, phrases: Mapping[str, str]):
        self._labels = phrases
        self._automaton = ahocorasick.Automaton()
        for phrase in (*phrases, SPDX_TAG):
            key = f" {phrase} ".encode().decode("latin-1")
            self._automaton.add_word(key, (len(key), phrase))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> Record:
        """Return the findings for one text. See :func:`scan_licenses` for the fields."""
        normalized = text.translate(_BYTE_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = list(self._places(b" ".join([b"", *words, b""]).decode("latin-1")))
        notices = [
            {"phrase": phrase, "label": self._labels[phrase], "word": word_idx}
            for word_idx, phrase in matches
            if phrase != SPDX_TAG
        ]
        tags = list(
            _parse_spdx_tags(
                text,
                normalized,
                [word_idx for word_idx, phrase in matches if phrase == SPDX_TAG],
            )
        )
        tag_terms = [evaluate_postfix(tag["postfix"]) for tag in tags]
        # An SPDX tag is the author's explicit declaration, so it takes precedence over notices.
        effective_terms = tag_terms or [
            evaluate_postfix(to_postfix(_notices_to_expression(notices, words)))
        ]
        return {
            "n_words": len(words),
            "notices": notices,
            "tags": tags,
            "labels": sorted(
                {notice["label"] for notice in notices}.union(
                    *(terms.families for terms in tag_terms)
                )
            ),
            "restriction": max(
                (terms.restriction for terms in effective_terms if terms), default=None
            ),
            "score": 1
            - (1 - TAG_CONFIDENCE) ** len(tags)
            * (1 - NOTICE_CONFIDENCE) ** len(notices),
        }

    def _places(self, normalized: str) -> Iterator[tuple[int, str]]:
        """Yield the starting word index and phrase of each match, ordered by position and then longest first."""
        matches = sorted(
            (end - length + 1, -length, phrase)
            for end, (length, phrase) in self._automaton.iter(normalized)
        )
        word_idx = prev_start = 0
        for start, _, phrase in matches:
            word_idx = word_idx + normalized.count(" ", prev_start, start)
            prev_start = start
            yield word_idx, phrase


def _parse_spdx_tags(
    text: bytes, normalized: bytes, tag_word_indices: list[int]
) -> Iterator[Record]:
    if not tag_word_indices:
        return
    in_word = np.frombuffer(normalized + b" ", np.uint8) != _SPACE
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    for word_idx in tag_word_indices:
        start = _TAG_SEPARATOR.match(
            text, word_ends[word_idx + SPDX_TAG.count(" ")]
        ).end()
        tokens = (
            token[0].decode("ascii", "replace")
            for token in _EXPRESSION_TOKEN.finditer(text, start)
        )
        if postfix := to_postfix(tokens):
            yield {"word": word_idx, "postfix": postfix}


def _notices_to_expression(notices: list[Record], words: list[bytes]) -> Iterator[str]:
    """Yield the notices as infix expression tokens.

    Notices that overlap an earlier or longer match are skipped. Proprietary notices ("all rights reserved") are ignored
    if the text also grants a license.
    """
    license_grants = [notice for notice in notices if notice["label"] != "proprietary"]
    prev_end = None
    for notice in license_grants or notices:
        if prev_end is not None:
            if notice["word"] < prev_end:
                continue
            yield (
                "or"
                if notice["word"] - prev_end <= MAX_CHOICE_GAP_WORDS
                and b"or" in words[prev_end : notice["word"]]
                else "and"
            )
        yield notice["label"]
        prev_end = notice["word"] + notice["phrase"].count(" ") + 1


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Find the license statements in each document. Returns one row per input row:

    - ``doc_id`` and ``n_words``;
    - ``notices``: every case-insensitive phrase match, with the zero-based index of its first ``word``;
    - ``tags``: every SPDX tag, with its expression in ``postfix`` order;
    - ``labels``: the sorted license families named by notices or tags;
    - ``restriction``: the score, from 0 to 1, of the most permissive option offered, or null if nothing is found;
    - ``score``: the confidence, from 0 to 1, that the text declares a license.

    A null or empty text has no words or findings, and long texts are not truncated. Duplicate rows and null ids are
    scanned normally, and empty input gives empty output. All other columns are dropped regardless of name.
    """

    def scan_batches(batches: Batches) -> Iterator[Record]:
        scanner = LicenseScanner(phrases)
        for batch in batches:
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary())
            ):
                yield {"doc_id": doc_id} | scanner.scan(text.as_py() or b"")

    return map_to_records(
        docs.select(F.col("doc_id").cast("long"), "text"),
        scan_batches,
        _FINDINGS_SCHEMA,
    )
