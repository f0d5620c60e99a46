"""Toxicity scoring based on the clauses matched by :mod:`bookfeed.llm.abuse_grammar`.

The grammar alone determines which side of the threshold a text falls on, using the weight of its most severe passage.
Labels are used to learn additional insult words and stems, and how steeply the score rises with that weight. Each
score depends only on the text being scored.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.llm.abuse_grammar import ClauseMatcher, Lexicon, severity, tokenize_words
from bookfeed.llm.arrays import slice_text_batches
from bookfeed.llm.insult_cues import learn_lexicon
from bookfeed.llm.labelled import sample_labelled_docs
from bookfeed.llm.runtime import Batches, map_batches, ship_package, workspace
from bookfeed.storage import materialize

MAX_EXAMPLES = 30_000
THRESHOLD = 0.7
# The severity that scores exactly THRESHOLD: above any single untargeted insult and below a targeted one.
SEVERITY_MIDPOINT = 1.75

# The steepness has a log-normal prior with this median and unit variance in log space.
PRIOR_STEEPNESS = 6.0

_CLAUSE_TYPE = pa.struct(
    {"sentence_start": pa.int64(), "words": pa.string(), "weight": pa.float64()}
)
_FINDINGS_TYPE = pa.struct(
    {"severity": pa.float64(), "clauses": pa.list_(_CLAUSE_TYPE)}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar lexicon and a logistic curve that maps severity to a score. The defaults work without labels."""

    lexicon: Lexicon = Lexicon()
    steepness: float = PRIOR_STEEPNESS

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "ToxicityModel":
        """Fit on at most ``max_examples`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Exact duplicates and most near-duplicates count once. Returns the default model if there are no labels.
        """
        sample = sample_labelled_docs(
            docs,
            labels.select("doc_id", (F.col("toxic") > 0).alias("label")),
            max_examples,
        )
        sample = sample.select(F.make_valid_utf8("text").alias("text"), "label")
        with workspace(docs.sparkSession):
            features = map_batches(
                sample,
                _describe,
                "text string, label boolean, family long, words string",
            )
            examples = features.groupBy("family", "label").agg(
                F.min(F.struct("text", "words")).alias("one")
            )
            examples = materialize(examples.select("family", "label", "one.*"))
            lexicon = learn_lexicon(examples)
            margins = examples.select(
                "label", _margin(cls(lexicon).findings(F.col("text"))).alias("margin")
            )
            margin_counts = sorted(margins.groupBy("label", "margin").count().collect())
        return cls(
            lexicon, _fit_steepness(*np.array(margin_counts, float).reshape(-1, 3).T)
        )

    def findings(self, text: Column) -> Column:
        """Return a struct of ``severity`` and matched ``clauses`` (``sentence_start``, ``words`` and ``weight``)."""
        lexicon = self.lexicon

        @F.arrow_udf(
            "severity double, clauses array<struct<sentence_start: long, words: string, weight: double>>"
        )
        def match(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = ClauseMatcher(lexicon)
            for texts in text_batches:
                yield pa.array(
                    [_analyze_text(matcher, text.as_py() or "") for text in texts],
                    _FINDINGS_TYPE,
                )

        return match(F.make_valid_utf8(text))

    def probability(self, findings: Column) -> Column:
        """Return the probability that a text with these findings is toxic."""
        return 1 / (
            1 + (1 / THRESHOLD - 1) * F.exp(-self.steepness * _margin(findings))
        )


def _analyze_text(
    matcher: ClauseMatcher, text: str
) -> tuple[float, list[tuple[int, str, float]]]:
    clauses = list(matcher.clauses(text))
    clause_rows = [
        (clause.sentence_start, clause.words, clause.weight) for clause in clauses
    ]
    return (
        severity(attack for clause in clauses for attack in clause.attacks),
        clause_rows,
    )


def _margin(findings: Column) -> Column:
    return F.log1p(findings["severity"]) - math.log1p(SEVERITY_MIDPOINT)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and the matched ``clauses`` for each input row, without a shuffle.

    Null and empty texts score the same as any text with no matched clauses. Long texts are not truncated. Duplicate
    rows and null ids are scored normally. Other columns are dropped regardless of name, and empty input returns no
    rows.
    """
    ship_package(docs.sparkSession)
    matched = docs.select("doc_id", model.findings(F.col("text")).alias("found"))
    return matched.select(
        "doc_id", model.probability(F.col("found")).alias("score"), "found.clauses"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns regardless of name."""
    ship_package(docs.sparkSession)
    return docs.filter(model.probability(model.findings(F.col("text"))) < threshold)


def _describe(batches: Batches) -> Batches:
    """Append each text's word-trigram MinHash, which near-duplicates usually share, and its distinct words."""
    for batch in slice_text_batches(batches):
        word_lists = [tokenize_words(text or "") for text in batch["text"].to_pylist()]
        trigrams = (
            zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
            for words in word_lists
        )
        minhashes = pa.array(
            (
                min(map(zlib.crc32, map(str.encode, map(" ".join, shingles))))
                for shingles in trigrams
            ),
            "int64",
        )
        distinct_words = pa.array(
            (" ".join(dict.fromkeys(words)) for words in word_lists), pa.string()
        )
        yield batch.append_column("family", minhashes).append_column(
            "words", distinct_words
        )


def _fit_steepness(
    labels: np.ndarray, margins: np.ndarray, counts: np.ndarray
) -> float:
    log_factors = np.arange(-100, 101) / 50
    steepness_grid = PRIOR_STEEPNESS * np.exp(log_factors)
    log_odds = math.log(THRESHOLD / (1 - THRESHOLD)) + steepness_grid[:, None] * margins
    losses = (
        np.logaddexp(0, np.where(labels, -log_odds, log_odds)) @ counts
        + log_factors**2 / 2
    )
    return float(steepness_grid[losses.argmin()])
