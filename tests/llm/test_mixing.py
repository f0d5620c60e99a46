"""Test domain posteriors for unlabeled documents, and sampling rates against the target mixture."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookfeed.llm.domains import N_FEATURES, DomainClassifier
from bookfeed.llm.mixing import Mixture, fit_rates, resample_documents, plan_mixture
from bookfeed.llm.queries import DOMAIN_WEIGHTS, mixture_rates
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows

LETTERS = {"north": "abcdefghij", "south": "klmnopqrst"}


def expected_shares(rows):
    """Return each domain's expected share of the input token count, given (n_tokens, rate, posterior) rows."""
    tokens, rates, posteriors = map(np.array, zip(*rows))
    return (tokens * rates) @ posteriors / tokens.sum()


def members(spark, posteriors):
    rows = [(10 + n % 50, 1, posterior) for n, posterior in enumerate(posteriors)]
    return spark.createDataFrame(
        rows, "n_tokens long, n_rows long, posterior array<double>"
    ).coalesce(2)


def test_overlapping_domains_meet_targets_with_rates_at_bounds(spark):
    posteriors = np.random.default_rng(0).dirichlet([1.2, 0.5, 0.2], 2000).tolist()
    rates_df = fit_rates(
        members(spark, posteriors), Mixture({"a": 3, "b": 4, "c": 3}, max_rate=5)
    )
    rows = collect_rows(rates_df, "n_tokens", "rate", "posterior")
    assert expected_shares(rows) == pytest.approx([0.3, 0.4, 0.3], abs=1e-3)
    assert (min(rate for _, rate, _ in rows), max(rate for _, rate, _ in rows)) == (
        0,
        5,
    )


def test_unclipped_rates_match_least_squares_solution_closest_to_uniform_sampling(
    spark,
):
    mixture = Mixture({"a": 38, "b": 32, "c": 30}, budget=0.8)
    rates_df = fit_rates(
        members(spark, np.random.default_rng(1).dirichlet([1, 1, 1], 300).tolist()),
        mixture,
    )
    tokens, rates, posteriors = map(
        np.array, zip(*collect_rows(rates_df, "n_tokens", "rate", "posterior"))
    )
    sqrt_weights = np.sqrt(tokens / tokens.sum())
    residuals = mixture.targets() - 0.8 * sqrt_weights**2 @ posteriors
    assert rates == pytest.approx(
        0.8 + np.linalg.lstsq(posteriors.T * sqrt_weights, residuals)[0] / sqrt_weights,
        abs=1e-4,
    )


def test_posteriors_match_reference_naive_bayes(spark):
    random = Random(2)
    docs = documents(
        spark,
        [
            (n, generate_text(random, n % 9, vocabulary=20 + 60 * (n % 3 == 0)))
            for n in range(90)
        ],
    )
    labels = docs.filter("doc_id < 60").selectExpr(
        "doc_id", "if(doc_id % 3 = 0, 'wide', 'narrow') AS domain"
    )
    classifier = DomainClassifier.fit(docs, labels, ["narrow", "wide"])

    hashed_features = F.expr(
        f"transform(array_remove(split(text, ' '), ''), word -> pmod(xxhash64(word), {N_FEATURES}))"
    )
    rows = collect_rows(docs, "doc_id", hashed_features, F.xxhash64("text") % 5 != 0)
    counts = np.zeros((N_FEATURES, 2))
    for doc_id, features, is_train in rows:
        np.add.at(counts[:, int(doc_id % 3 == 0)], features, doc_id < 60 and is_train)
    pooled_probs = counts.sum(axis=1) / counts.sum()
    smoothing = 0.5 * counts.any(axis=1).sum()
    posteriors = dict(collect_rows(classifier.posteriors(docs), "doc_id", "posterior"))
    for doc_id, features, _ in rows:
        likelihoods = [
            (counts[i] + smoothing * pooled_probs[i]) / (counts.sum(axis=0) + smoothing)
            for i in features
            if pooled_probs[i]
        ]
        odds = np.array([40, 20]) * np.prod(likelihoods, axis=0) ** (
            classifier.sharpness / max(len(features), 1) ** 0.5
        )
        assert posteriors[doc_id] == pytest.approx(odds / odds.sum())


def test_infeasible_targets_are_logged_and_do_not_affect_other_domains(spark, caplog):
    rates_df = fit_rates(
        members(spark, [[1.0, 0.0, 0.0]] * 900 + [[0.0, 1.0, 0.0]] * 100),
        Mixture(dict(a=1, b=2, c=1)),
    )
    assert expected_shares(
        collect_rows(rates_df, "n_tokens", "rate", "posterior")
    ) == pytest.approx([0.25, 0.4, 0], abs=1e-4)
    assert [
        record.args[0]
        for record in caplog.records
        if record.name == fit_rates.__module__
    ] == ["b", "c"]


def test_sample_meets_targets_and_languages_are_classified_accurately(
    spark, sample_folder
):
    plan = mixture_rates(spark, sample_folder).collect()
    posteriors = {
        row.doc_id: [row[f"p_{domain}"] for domain in DOMAIN_WEIGHTS] for row in plan
    }
    shares = expected_shares(
        (row.n_tokens, row.rate, posteriors[row.doc_id]) for row in plan
    )
    assert shares == pytest.approx(list(DOMAIN_WEIGHTS.values()), abs=1e-3)
    assert sum(row.copies for row in plan) == pytest.approx(
        sum(row.rate for row in plan), rel=0.05
    )

    labeled_ids = {
        doc_id for (doc_id,) in read_sample_rows(sample_folder, "labels", "doc_id")
    }
    unlabeled_rows = [
        row
        for row in read_sample_rows(sample_folder, "documents", "doc_id", "lang")
        if row[0] not in labeled_ids
    ]
    assert (
        np.mean(
            [
                list(DOMAIN_WEIGHTS)[np.argmax(posteriors[n][:4])] == lang
                for n, lang in unlabeled_rows
            ]
        )
        > 0.9
    )


def test_resampling_follows_plan_including_edge_cases(spark):
    random = Random(1)
    domains = ["north"] * 160 + ["south"] * 40
    rows = [
        *(
            (n, generate_text(random, 50, LETTERS[domain]))
            for n, domain in enumerate(domains)
        ),
        *EDGE_CASE_ROWS,
    ]
    label_rows = [
        *list(enumerate(domains))[::2],
        (None, "north"),
        (9001, "south"),
        (1, None),
        (3, "elsewhere"),
    ]
    docs = documents(spark, rows)
    labels = spark.createDataFrame(label_rows, "doc_id long, domain string")
    mixture = Mixture({"north": 9, "south": 1}, budget=0.5)

    plan = {row.doc_id: row for row in plan_mixture(docs, labels, mixture).collect()}
    expected_sizes = {9001: (1, 0), 9003: (1, 0), 9005: (2, 6), -9006: (1, 400_000)}
    assert {
        n: (plan[n].n_rows, plan[n].n_tokens) for n in expected_sizes
    } == expected_sizes
    assert all(
        np.argmax(plan[n].posterior) == (domain == "south")
        for n, domain in enumerate(domains)
    )
    assert {0, 1, 4} <= {row.copies for row in plan.values()}
    resampled_df = resample_documents(docs, labels, mixture)
    assert resampled_df.columns == docs.columns
    assert_same_rows(
        collect_rows(resampled_df, "doc_id", "text"),
        [row for row in rows for _ in range(plan[row[0]].copies)],
    )


@pytest.mark.parametrize("rows", [[], [(1, "no labels here")]])
def test_posteriors_are_uniform_without_labels(spark, rows):
    labels = spark.createDataFrame([], "doc_id long, domain string")
    plan = plan_mixture(documents(spark, rows), labels, Mixture({"a": 1, "b": 1}))
    assert collect_rows(plan, "posterior", "copies") == [([0.5, 0.5], 1)] * len(rows)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": 2, "b": -1})
