"""Detect keys and passwords in text using only built-in DataFrame functions.

Three regexes match credential assignments, cloud access keys and long hexadecimal strings. In addition, every long
token is tested with :mod:`bookfeed.llm.randomness` and reported as a secret unless the randomness hypothesis is
rejected. Rejection thresholds are calibrated over the whole corpus with the Benjamini-Hochberg procedure (1995),
stratified by encoding and log2 length bucket because the tests' power grows with length. Among rejected tokens, the
expected fraction that are actually random is at most the false discovery rate.

A prefix or path can mask a key, as in ``live_<key>`` or ``hooks/incoming/<key>``, so the long parts between a token's
separators are also tested. Parts that pass are reported if the full token is rejected.

Document text is never shuffled; only a hash and a p-value per distinct token are.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.llm.expressions import let, running
from bookfeed.llm.randomness import combined_p_value, infer_encoding

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}"
LONG_TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
# Applied to a single token: matches a long alphanumeric run that is not the entire token.
LONG_PART = "(?<![A-Za-z0-9])(?!^[A-Za-z0-9]++$)[A-Za-z0-9]{20,}+"

FALSE_DISCOVERY_RATE = 0.01

# Span kinds, in tie-break order for spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# P-values are clamped to the floor and binned on a log scale, with this many levels per factor of ten.
_LEVELS_PER_DECADE = 20
_P_VALUE_FLOOR = 1e-20
_MATCHES_SCHEMA = "array<struct<start: int, rank: int, end: int, found: string>>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def _find_matches(
    text: Column, kind: str, pattern: str, offset: Column | int = 0
) -> Column:
    """Return the leftmost non-overlapping matches with their code point positions, shifted by ``offset``."""

    def to_span(match: Column, end: Column) -> Column:
        return F.struct(
            offset + end - F.length(match),
            F.lit(KINDS.index(kind)),
            offset + end,
            match,
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        spans = F.zip_with(matches, ends, to_span)
        return F.when(F.size(matches) > 0, spans.cast(_MATCHES_SCHEMA)).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _score_token(token: Column, callback: Callable[[Column, Column], Column]) -> Column:
    """Return ``callback(stratum, level)`` for the token. A higher level means a lower p-value."""

    def with_encoding(encoding: Column) -> Column:
        stratum = F.concat_ws("/", encoding, F.floor(F.log2(F.length(token) + 0.5)))
        p_value = F.greatest(combined_p_value(token, encoding), F.lit(_P_VALUE_FLOOR))
        return callback(stratum, F.floor(-F.log10(p_value) * _LEVELS_PER_DECADE))

    return let(infer_encoding(token), with_encoding)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets in text.

    ``dismissed_from`` maps each stratum (encoding and log2 length bucket) to the lowest level at which a token is
    rejected as non-random.
    """

    dismissed_from: Mapping[str, int]

    @classmethod
    def calibrate(
        cls, docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
    ) -> "SecretScanner":
        """Compute each stratum's Benjamini-Hochberg threshold over the deduplicated tokens and token parts.

        Only a histogram is sorted: a few hundred levels per stratum, for at most a few hundred strata.
        """

        def to_row(stratum: Column, level: Column) -> Column:
            return F.array(F.struct(stratum.alias("stratum"), level.alias("level")))

        full_tokens = docs.select(
            F.explode(F.regexp_extract_all("text", F.lit(LONG_TOKEN), 0)).alias("whole")
        )
        token_and_parts = F.concat(
            F.array("whole"), F.regexp_extract_all("whole", F.lit(LONG_PART), 0)
        )
        tokens = full_tokens.select(F.explode(token_and_parts).alias("token"))
        scored = tokens.select(
            F.xxhash64("token"), F.inline(_score_token(F.col("token"), to_row))
        ).distinct()
        window = Window.partitionBy("stratum")
        rank_fraction = F.sum("count").over(window.orderBy(F.desc("level"))) / F.sum(
            "count"
        ).over(window)
        histogram = (
            scored.groupBy("stratum", "level")
            .count()
            .withColumn("allowed", false_discovery_rate * rank_fraction)
        )
        rejected = histogram.filter(
            F.pow(10.0, -F.col("level") / _LEVELS_PER_DECADE) <= F.col("allowed")
        )
        return cls(dict(rejected.groupBy("stratum").agg(F.min("level")).collect()))

    def spans(self, text: Column) -> Column:
        """Return the detected secrets as an array of (``kind``, ``start``, ``end``), sorted by start and then kind.

        Positions are zero-based code point offsets with exclusive ends. Spans of different kinds may overlap. Null or
        empty text yields an empty array, and long text is scanned in full.
        """
        text = F.coalesce(text, F.lit(""))
        matches = F.concat(
            F.filter(
                _find_matches(text, "assign", ASSIGNMENT),
                lambda span: _has_min_assigned_length(span["found"]),
            ),
            _find_matches(text, "access", ACCESS_KEY),
            _find_matches(text, "hex", HEX_STRING),
            F.flatten(
                F.transform(
                    _find_matches(text, "random", LONG_TOKEN), self._random_spans
                )
            ),
        )
        return F.transform(F.sort_array(matches), _to_labelled_span)

    def _random_spans(self, token: Column) -> Column:
        """Return the full token's span if it passes the randomness tests, otherwise the spans of its parts that do."""
        candidates = F.concat(
            F.array(token),
            _find_matches(token["found"], "random", LONG_PART, token["start"]),
        )
        passing = F.filter(
            candidates, lambda span: _score_token(span["found"], self._passes)
        )
        return let(
            passing,
            lambda spans: F.when(F.get(spans, 0) == token, F.array(token)).otherwise(
                spans
            ),
        )

    def _passes(self, stratum: Column, level: Column) -> Column:
        entries = (
            F.lit(value) for entry in self.dismissed_from.items() for value in entry
        )
        thresholds = F.create_map(*entries).cast("map<string, long>")
        return F.coalesce(level < F.try_element_at(thresholds, stratum), F.lit(True))


def _has_min_assigned_length(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, ASSIGNMENT, 2)) >= MIN_ASSIGNED_LENGTH


def _to_labelled_span(span: Column) -> Column:
    kind = F.get(F.lit(list(KINDS)), span["rank"])
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and :meth:`SecretScanner.spans` for every row, including duplicates and rows with a null ID.

    Other columns are dropped regardless of their names. Empty input produces empty output.
    """
    scanner = SecretScanner.calibrate(docs, false_discovery_rate)
    return docs.select("doc_id", scanner.spans(F.col("text")).alias("spans"))


def redact(text: Column, spans: Column, marker: str) -> Column:
    """Replace each contiguous range covered by the sorted spans with ``marker``. Text without spans is unchanged."""

    def replace_spans(sorted_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_BOM), utf32.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def text_before(span: Column, index: Column) -> Column:
            start = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                (index == 0) | (span["start"] > start), substring(start, span["start"])
            )

        suffix = substring(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws(marker, F.transform(sorted_spans, text_before), suffix)

    def redact_if_nonempty(sorted_spans: Column) -> Column:
        max_ends = running(
            F.transform(sorted_spans, lambda span: span["end"]), F.greatest
        )
        # UTF-32 uses four bytes per code point, so a substring can be sliced without scanning the preceding text.
        redacted = let(
            max_ends,
            lambda ends: let(
                F.encode(text, "UTF-32"),
                lambda utf32: replace_spans(sorted_spans, ends, utf32),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_nonempty)


def redact_secrets(
    docs: DataFrame,
    marker: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace every secret in ``text`` with ``marker``, preserving all rows and columns. Null text stays null."""
    spans = SecretScanner.calibrate(docs, false_discovery_rate).spans(F.col("text"))
    return docs.withColumn("text", redact(F.col("text"), spans, marker))
