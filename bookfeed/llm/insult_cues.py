"""Learn a lexicon of insult cues (words and stems) from labelled texts in any language.

Each word and stem is tested for being strongly overrepresented in toxic texts, controlling the false discovery rate
across all tests. Each toxic text then votes for its top few significant cues, which filters out harmless words that
only co-occur with insults. Only cues with enough support are collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.llm.abuse_grammar import Lexicon
from bookfeed.storage import materialize

STEM_LENGTHS = range(3, 11)
# Rarer words cannot reach significance and would only make the multiple-testing correction stricter.
MIN_OCCURRENCES = 3
MIN_RATE_RATIO = 10
FALSE_DISCOVERY_RATE = 0.1
# A stem generalizes beyond its words if it stays predictive after excluding this many of its most common next letters.
NUM_TOP_SUFFIXES = 2
# Each toxic text votes for the cues of its top MIN_EXPLAINING_INSULTS words, and a cue needs MIN_SUPPORT votes.
MIN_EXPLAINING_INSULTS = 3
MIN_SUPPORT = 2

# To compute the threshold, evidence is binned in steps of 0.1 and capped at a value that is significant for any
# number of cues.
_MAX_EVIDENCE = 40.0


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn insult cues from labelled examples. The lexicon has at most 1.5 cues per toxic example.

    Each example has a boolean ``label``, a ``family`` that uniquely identifies it, and its distinct ``words`` as a
    space-separated string.
    """
    words = examples.select(
        "family", "label", F.explode(F.split("words", " ")).alias("word")
    ).filter("word <> ''")
    label_counts = F.count_if("label").alias("toxic"), F.count_if(
        ~F.col("label")
    ).alias("clean")
    word_counts = materialize(words.groupBy("word").agg(*label_counts))
    n_toxic_words, n_clean_words = word_counts.agg(*_label_count_sums()).first()
    if not (n_toxic_words and n_clean_words):
        return Lexicon()

    evidence = _evidence(n_toxic_words / (n_toxic_words + n_clean_words))
    word_cues = word_counts.withColumn("cue", _explode_cues()).filter("cue IS NOT NULL")
    candidates = (
        word_cues.groupBy("cue")
        .agg(*_label_count_sums())
        .filter(F.col("toxic") + F.col("clean") >= MIN_OCCURRENCES)
    )
    candidates = materialize(candidates.select("cue", evidence.alias("evidence")))
    threshold = _benjamini_hochberg_threshold(candidates)
    significant = materialize(
        word_cues.join(
            materialize(candidates.filter(F.col("evidence") >= threshold)), "cue"
        )
    )

    productive_stems = _exclude_top_suffixes(significant).filter(
        evidence >= threshold / 2
    )
    eligible = significant.filter("cue = word").unionByName(
        significant.join(productive_stems, "cue", "left_semi")
    )
    best_cues = eligible.groupBy("word").agg(
        F.max(F.struct("evidence", F.length("cue"), "cue")).alias("best")
    )
    rank = F.row_number().over(
        Window.partitionBy("family").orderBy(F.desc("best"), "word")
    )
    ranked = (
        words.filter("label")
        .join(best_cues, "word")
        .select("family", "best.cue", rank.alias("place"))
    )
    cue_support = (
        ranked.filter(F.col("place") <= MIN_EXPLAINING_INSULTS)
        .drop("place")
        .distinct()
        .groupBy("cue")
        .count()
    )
    return Lexicon(
        tuple(
            sorted(
                row.cue
                for row in cue_support.filter(F.col("count") >= MIN_SUPPORT).collect()
            )
        )
    )


def _label_count_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "clean")]


def _explode_cues() -> Column:
    stems = (
        F.when(F.length("word") > n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in STEM_LENGTHS
    )
    return F.explode(F.array("word", *stems))


def _evidence(toxic_fraction: float) -> Column:
    """Return the log-likelihood ratio against the null hypothesis that a cue has the overall label distribution.

    The result is 0 if the toxic-to-clean rate ratio is below ``MIN_RATE_RATIO``. By the Chernoff bound,
    ``exp(-evidence)`` is a valid p-value.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean) / toxic_fraction
    clean_rate = clean / (toxic + clean) / (1 - toxic_fraction)
    log_likelihood_ratio = toxic * F.log(toxic_rate) + F.zeroifnull(
        clean * F.log(clean_rate)
    )
    return F.when(
        toxic_rate >= MIN_RATE_RATIO * clean_rate, log_likelihood_ratio
    ).otherwise(0.0)


def _benjamini_hochberg_threshold(candidates: DataFrame) -> float:
    """Return the Benjamini-Hochberg (1995) evidence threshold, or infinity if no cue is significant."""
    evidence_bin = F.floor(10 * F.least("evidence", F.lit(_MAX_EVIDENCE))) / 10
    histogram = sorted(candidates.groupBy(evidence_bin).count().collect(), reverse=True)
    n_tested = sum(count for _, count in histogram)
    n_passing = 0
    threshold = math.inf
    for evidence, count in histogram:
        n_passing += count
        if math.exp(-evidence) <= FALSE_DISCOVERY_RATE * n_passing / n_tested:
            threshold = evidence
    return threshold


def _exclude_top_suffixes(word_cues: DataFrame) -> DataFrame:
    """Return the label counts of each stem, excluding words that continue with its most common next letters."""
    letter_counts = word_cues.groupBy(
        "cue", F.substr("word", F.length("cue"), F.lit(1))
    ).agg(*_label_count_sums())
    rank = F.row_number().over(
        Window.partitionBy("cue").orderBy(F.desc("toxic"), "clean")
    )
    return (
        letter_counts.withColumn("place", rank)
        .filter(F.col("place") > NUM_TOP_SUFFIXES)
        .groupBy("cue")
        .agg(*_label_count_sums())
    )
