"""Soft domain classification with naive Bayes over hashed word features, using only built-in DataFrame functions."""

import math
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.llm.expressions import array_sum, let
from bookfeed.llm.labelled import sample_labelled_docs
from bookfeed.storage import materialize

MAX_EXAMPLES = 20_000
# The model is broadcast, so its size is capped at N_FEATURES rows of MAX_DOMAINS weights.
N_FEATURES = 1 << 16
MAX_DOMAINS = 64

SMOOTHING = 0.5
# One in this many examples is held out from training and used to select the inverse temperature.
CALIBRATION_EVERY = 5
INVERSE_TEMPERATURES = [2.0 ** (step / 2) for step in range(-10, 7)]


def _extract_features(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Split text on ASCII whitespace into one row per token. Empty tokens get a null ``feature``."""
    normalized_text = reduce(
        lambda text, char: F.replace(text, F.lit(char), F.lit(" ")),
        "\t\n\v\f\r",
        F.col("text"),
    )
    texts = docs.select(
        *passthrough_cols, F.coalesce(normalized_text, F.lit("")).alias("text")
    )
    words = texts.select(
        *texts.columns[:-1],
        F.posexplode(F.split("text", " ")).alias("position", "word"),
    )
    return words.withColumn(
        "feature",
        F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(N_FEATURES))),
    )


def _softmax(logits: Column) -> Column:
    exp_logits = let(
        logits,
        lambda values: F.transform(
            values, lambda value: F.exp(value - F.array_max(values))
        ),
    )
    return let(
        exp_logits,
        lambda values: F.transform(values, lambda value: value / array_sum(values)),
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Predicts a posterior over ``domains`` from text alone.

    Naive Bayes assumes that words are independent, which makes it overconfident. Its log-likelihood ratios are divided
    by the square root of the word count and scaled by ``sharpness``, an inverse temperature tuned on held-out examples.
    """

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: list[str],
        max_examples: int = MAX_EXAMPLES,
    ) -> "DomainClassifier":
        """Train on at most ``max_examples`` documents whose ``domain`` in ``labels`` is one of ``domains``.

        A domain without examples gets zero probability. If there are no examples at all, the posterior is uniform.
        """
        if not 0 < len(domains) <= MAX_DOMAINS:
            raise ValueError(f"there must be 1 to {MAX_DOMAINS} domains")
        label_index = F.array_position(F.lit(domains), F.col("domain")) - 1
        indexed_labels = labels.select(
            "doc_id", label_index.cast("int").alias("label")
        ).filter("label >= 0")
        examples = materialize(sample_labelled_docs(docs, indexed_labels, max_examples))
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_EVERY)) == 0

        domain_cols = [f"domain_{index}" for index in range(len(domains))]
        count_exprs = [
            F.count_if(F.col("label") == index).alias(name)
            for index, name in enumerate(domain_cols)
        ]
        counts = _extract_features(examples.filter(~is_holdout), "label").filter(
            "feature IS NOT NULL"
        )
        counts = materialize(counts.groupBy("feature").agg(*count_exprs))
        n_features, *totals = (
            total or 0
            for total in counts.agg(F.count("*"), *map(F.sum, domain_cols)).first()
        )
        # Smooth counts towards the pooled frequencies. Each weight is the log ratio of smoothed to pooled frequency.
        pooled_freq = reduce(add, map(F.col, domain_cols)) / max(sum(totals), 1)
        pseudocount = SMOOTHING * max(n_features, 1)
        weights = (
            F.log((F.col(name) / pooled_freq + pseudocount) / (n + pseudocount)).alias(
                name
            )
            for name, n in zip(domain_cols, totals)
        )

        class_sizes = examples.agg(*count_exprs).first()
        log_priors = [
            math.log(size) if size else -math.inf if any(class_sizes) else 0.0
            for size in class_sizes
        ]
        uncalibrated = cls(domains, log_priors, counts.select("feature", *weights))
        return replace(
            uncalibrated,
            sharpness=uncalibrated._best_sharpness(examples.filter(is_holdout)),
        )

    def _evidence(self, docs: DataFrame, *keys: Column | str) -> DataFrame:
        """Return each key's row count and per-row token count and ``evidence``. Rows sharing a key must be identical."""
        words = _extract_features(docs, *keys)
        grouped = words.join(F.broadcast(self.weights), "feature", "left").groupBy(
            *words.columns[: len(keys)]
        )
        domain_cols = self.weights.columns[1:]
        sums = grouped.agg(
            F.count_if(F.col("position") == 0).alias("n_rows"),
            F.count("feature").alias("n_tokens"),
            *(F.sum(name).alias(name) for name in domain_cols),
        )
        scale = F.sqrt(
            F.greatest(F.col("n_tokens") * F.col("n_rows").cast("double"), F.lit(1.0))
        )
        evidence = F.array(
            *(F.coalesce(name, F.lit(0.0)) / scale for name in domain_cols)
        )
        return sums.withColumns(
            {"evidence": evidence, "n_tokens": F.expr("n_tokens div n_rows")}
        ).drop(*domain_cols)

    def _posterior(self, inverse_temperature: Column | float) -> Column:
        logits = [
            prior + inverse_temperature * F.col("evidence")[index]
            for index, prior in enumerate(self.log_priors)
        ]
        return _softmax(F.array(*logits))

    def _best_sharpness(self, examples: DataFrame) -> float:
        evidence = self._evidence(
            examples, F.xxhash64("text").alias("text_hash"), "label"
        )
        candidates = evidence.withColumn(
            "sharpness", F.explode(F.lit(INVERSE_TEMPERATURES))
        )
        label_prob = F.get(self._posterior(F.col("sharpness")), F.col("label"))
        log_likelihoods = candidates.groupBy("sharpness").agg(
            F.round(F.sum(F.log(label_prob + 1e-9)), 6).alias("fit")
        )
        best = log_likelihoods.orderBy(F.desc("fit"), "sharpness").first()
        return best["sharpness"] if best else self.sharpness

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return ``n_rows``, per-row ``n_tokens`` and the ``posterior`` for each distinct ``doc_id`` and ``text_hash``.

        Tokens are delimited by ASCII whitespace. A null or empty text has no tokens, so its posterior is the prior.
        """
        evidence = self._evidence(docs, "doc_id", F.xxhash64("text").alias("text_hash"))
        return evidence.withColumn("posterior", self._posterior(self.sharpness)).drop(
            "evidence"
        )
