"""Resample documents with soft domain assignments to match target weights, using only built-in DataFrame functions.

A document with ``n`` tokens, posterior ``p`` and sampling rate ``r`` contributes an expected ``r * n * p`` tokens to
the domains. Rates are fitted by projected gradient descent on the squared error between the domain totals and their
targets. Each step is a single aggregation over a narrow table of all documents and returns one value per domain.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.llm.domains import MAX_EXAMPLES, DomainClassifier
from bookfeed.llm.expressions import uniform_draw
from bookfeed.llm.runtime import workspace
from bookfeed.storage import materialize, release_materialized

# Gradient descent has converged once no domain total changes by more than this fraction of the budget.
TOLERANCE = 1e-5
# Log a warning when a domain misses its target by more than this fraction of the budget.
SHARE_WARNING_THRESHOLD = 1e-3

_STEPS_PER_CHECKPOINT = 10
_RIDGE = 0.01

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Target data mixture: relative token ``weights`` per domain and a token ``budget`` as a multiple of corpus size.

    ``max_rate`` caps the expected number of copies of a document. ``max_steps`` caps the gradient descent iterations.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    max_steps: int = 60

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=-1) < 0
            or sum(self.weights.values()) <= 0
        ):
            raise ValueError("weights must not be negative, and one must be positive")

    def targets(self) -> np.ndarray:
        """Return each domain's target token count as a fraction of the corpus token count."""
        return (
            self.budget
            * np.array([*self.weights.values()])
            / sum(self.weights.values())
        )


def fit_rates(members: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a sampling ``rate`` between 0 and ``max_rate`` to the output of :meth:`DomainClassifier.posteriors`.

    Gradient descent starts from equal rates, so among the many solutions it finds one close to uniform sampling.
    Residuals are preconditioned with the inverse Gram matrix of the posteriors, so small and overlapping domains
    converge as fast as large ones. Infeasible targets are approximated within the rate bounds and logged as warnings.
    """
    token_count = F.col("n_tokens") * F.col("n_rows")
    posteriors = [F.col("posterior")[index] for index in range(len(mixture.weights))]
    members = materialize(
        members.withColumn("rate", F.lit(float(min(mixture.budget, mixture.max_rate))))
    )
    corpus_tokens, *gram_entries = members.agg(
        F.sum(token_count),
        *(F.sum(token_count * p * q) for p in posteriors for q in posteriors)
    ).first()
    if not corpus_tokens:
        return members
    gram = np.reshape(gram_entries, (len(posteriors), -1)) / corpus_tokens
    preconditioner = np.linalg.pinv(
        gram + _RIDGE * np.diag(np.diag(gram)), hermitian=True
    )

    steps: list[list[float]] = []
    totals = np.full(len(posteriors), np.inf)
    for _ in range(mixture.max_steps + 1):
        with_rates = members.withColumn(
            "rate", _apply_gradient_steps(steps, posteriors, mixture.max_rate)
        )
        if len(steps) == _STEPS_PER_CHECKPOINT:
            with_rates, steps = materialize(with_rates), []
            release_materialized(members)
            members = with_rates
        expected_tokens = with_rates.agg(
            *(
                F.sum(F.col("rate") * token_count * posterior)
                for posterior in posteriors
            )
        ).first()
        previous_totals = totals
        totals = np.array(expected_tokens) / corpus_tokens
        if np.abs(totals - previous_totals).max() <= TOLERANCE * mixture.budget:
            break
        steps.append((preconditioner @ (totals - mixture.targets())).round(12).tolist())
    for domain, total, target in zip(mixture.weights, totals, mixture.targets()):
        if abs(total - target) > SHARE_WARNING_THRESHOLD * mixture.budget:
            logger.warning(
                "Domain %s gets %.3f of the corpus's tokens instead of %.3f",
                domain,
                total,
                target,
            )
    return with_rates


def _apply_gradient_steps(
    steps: list[list[float]], posteriors: list[Column], max_rate: float
) -> Column:
    """Apply the gradient steps to the ``rate`` column, clipping to ``[0, max_rate]`` after each step."""

    def apply_step(rate: Column, residuals: Column) -> Column:
        gradient = reduce(
            add,
            (
                posterior * residuals[index]
                for index, posterior in enumerate(posteriors)
            ),
        )
        return F.least(F.greatest(rate - gradient, F.lit(0.0)), F.lit(float(max_rate)))

    return F.aggregate(
        F.lit(steps).cast("array<array<double>>"), F.col("rate"), apply_step
    )


def plan_mixture(
    docs: DataFrame,
    labels: DataFrame,
    mixture: Mixture,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Compute how many copies of each document to sample. ``labels`` maps a subset of ``doc_id`` values to a ``domain``.

    Returns one row per distinct id and text: ``doc_id``, ``text_hash``, ``n_rows``, ``n_tokens``, ``posterior``
    (ordered like the weights), ``rate`` and ``copies`` (the rate, stochastically rounded using the document's hash).

    Duplicate rows share one plan entry and all count towards the totals. Null or empty text has no tokens and uses the
    prior as its posterior. Long texts are not truncated, ids may be null, and other columns may have any name. Empty
    input returns an empty result.
    """
    with workspace(docs.sparkSession) as persist_result:
        classifier = DomainClassifier.fit(
            docs, labels, list(mixture.weights), max_examples
        )
        with_rates = fit_rates(classifier.posteriors(docs), mixture)
        uniform_sample = uniform_draw("doc_id", "text_hash", F.lit(mixture.seed))
        return persist_result(
            with_rates.withColumn("copies", F.floor(F.col("rate") + uniform_sample))
        )


def resample_documents(
    docs: DataFrame, labels: DataFrame, mixture: Mixture
) -> DataFrame:
    """Replicate or drop each row of ``docs`` according to :func:`plan_mixture`, preserving all columns."""
    sampled = plan_mixture(docs, labels, mixture).filter("copies > 0")
    plan = sampled.select(F.struct("doc_id", "text_hash").alias("key"), "copies")
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.select(join_key.alias("key"), F.struct("*").alias("row")).join(
        plan, "key"
    )
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
