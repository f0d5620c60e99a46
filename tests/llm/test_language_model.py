"""Test the Pitman-Yor seating sampler against exact enumeration, and model scores against reference counts."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookfeed.llm import language_model
from bookfeed.llm.arrays import decompress_vector
from bookfeed.llm.bigram_grid import CELL_KEYS, split_pair_keys, decode_pair_counts
from bookfeed.llm.language_model import PitmanYorConfig, score_documents
from bookfeed.llm.queries import language_model_scores
from bookfeed.llm.seating import (
    sample_new_table_weights,
    sample_table_counts,
    strength_log_likelihood,
)
from bookfeed.llm.stirling import log_stirling_by_integral, by_recurrence
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    tokenize,
)

FAST_SAMPLER = PitmanYorConfig(burn_in=1, samples=2)


def enumerate_seatings(dishes, parent_probs, discount, strength, tables=()):
    """Yield every Chinese restaurant process seating with its probability. Each table is a (dish, size) pair."""
    if not dishes:
        yield tables, 1.0
        return
    dish = dishes[0]
    normalizer = strength + sum(size for _, size in tables)
    choices = [
        ((*tables, (dish, 1)), (strength + discount * len(tables)) * parent_probs[dish])
    ]
    for i, (table_dish, size) in enumerate(tables):
        if table_dish == dish:
            choices.append(
                ((*tables[:i], (dish, size + 1), *tables[i + 1 :]), size - discount)
            )
    for next_tables, weight in choices:
        for final_tables, prob in enumerate_seatings(
            dishes[1:], parent_probs, discount, strength, next_tables
        ):
            yield final_tables, prob * weight / normalizer


def test_sampled_table_counts_match_chinese_restaurant_process():
    parent_probs = np.array([0.3, 0.1])
    rng = np.random.default_rng(0)
    exact = Counter()
    for tables, prob in enumerate_seatings(
        [0] * 4 + [1] * 3, parent_probs, discount=0.6, strength=2.0
    ):
        exact[
            tuple(
                sum(table_dish == dish for table_dish, _ in tables) for dish in (0, 1)
            )
        ] += prob
    tables, visits = np.array([1, 1]), Counter()
    for _ in range(3000):
        tables = sample_table_counts(
            rng,
            np.array([4, 3]),
            sample_new_table_weights(rng, tables.sum(), 0.6, 2.0) * parent_probs,
            0.6,
        )
        visits[tuple(tables.tolist())] += 1
    assert (
        max(
            abs(visits[state] / visits.total() - exact[state] / exact.total())
            for state in exact
        )
        < 0.03
    )


@pytest.mark.parametrize("customers", [2, 50, 5000])
@pytest.mark.parametrize("weight", [0.01, 3.0, 100.0, 2000.0, 1e7])
def test_table_counts_follow_exact_distribution_across_sizes(customers, weight):
    counts = np.arange(customers + 1)
    logits = by_recurrence(0.8, 5000)[customers, counts] + counts * math.log(weight)
    samples = sample_table_counts(
        np.random.default_rng(1), np.full(1500, customers), np.full(1500, weight), 0.8
    )
    pmf_errors = np.bincount(samples, minlength=len(counts)) / len(samples) - np.exp(
        logits - np.logaddexp.reduce(logits)
    )
    # Kolmogorov-Smirnov critical value at a significance level of 0.001.
    assert np.abs(pmf_errors.cumsum()).max() < 1.95 / math.sqrt(len(samples))


@pytest.mark.parametrize("discount", [0.1, 0.6, 0.8, 0.95])
def test_stirling_integral_matches_recurrence(discount):
    def log_stirling(customers, tables):
        return log_stirling_by_integral(
            np.full(len(tables), customers), tables, discount
        )

    assert log_stirling(1024, np.arange(1, 1025)) == pytest.approx(
        by_recurrence(discount)[1024, 1:], abs=1e-7
    )

    n = 10**9
    tables = np.array([2, 300, 10**5, 10**7, 10**8, 10**9 - 9999, 10**9 - 3, 10**9])
    next_row = log_stirling(n + 1, tables)
    new_table = log_stirling(n, tables - 1)
    existing_table = log_stirling(n, tables)
    expected = np.logaddexp(new_table, existing_table + np.log(n - discount * tables))
    assert next_row + math.log(n + 1) - expected == pytest.approx(0, abs=1e-4)


def test_log_likelihood_peaks_at_true_strength():
    rng = np.random.default_rng(2)
    tables = np.zeros(2000, int)
    for n_seated in range(60):
        tables += rng.random(len(tables)) < (20 + 0.5 * tables) / (20 + n_seated)
    strengths = np.array([1.0, 10, 20, 40, 400])
    assert (
        strengths[
            strength_log_likelihood(np.full(2000, 60), tables, 0.5, strengths).argmax()
        ]
        == 20
    )


def assert_counts_and_base(scored, rows, is_train):
    tokenized = [(doc_id, [*tokenize(text), None]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, tokens in tokenized if is_train(doc_id) for token in tokens
    )
    normalizer = counts.total() + 0.1 * (len(counts) + 1)
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    tokens_by_id = dict(tokenized)
    for row in scored:
        tokens = tokens_by_id[row.doc_id]
        assert row[1:4] == (
            not is_train(row.doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            math.fsum(
                math.log10((counts[token] + 0.1) / normalizer) for token in tokens
            )
        )
        assert (
            row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
            and row.score <= 1e-12
        )
    assert {row.train_tokens for row in scored} == {counts.total()}


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_folder):
    scored = language_model_scores(spark, sample_folder).collect()
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    assert_counts_and_base(
        scored, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 != 0
    )
    held_out = [row for row in scored if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_scores_are_partition_independent_with_many_cells_skew_and_edge_cases(spark):
    random = Random(4)
    rows = [
        *((n, generate_text(random, 300)) for n in range(200)),
        *((n, "ha " * 6000) for n in range(200, 300)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    original, repartitioned = (
        score_documents(df, F.col("doc_id") % 4 != 0, FAST_SAMPLER, block_tokens=25_000)
        .orderBy("doc_id")
        .collect()
        for df in (docs, docs.repartition(2))
    )
    assert_counts_and_base(
        original, rows, lambda doc_id: doc_id is not None and doc_id % 4 != 0
    )
    assert [row.score for row in original] == pytest.approx(
        [row.score for row in repartitioned]
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    train_rows = [(n, "a a a" if n % 3 else "a") for n in range(100, 130)]
    eval_texts = ["", "a", "?", "a a", "? ?", "a ?", "? a", "a ? a"]
    scored = score_documents(
        documents(spark, [*train_rows, *enumerate(eval_texts)]),
        F.col("doc_id") >= 100,
        FAST_SAMPLER,
    )
    probs = {
        eval_texts[row.doc_id]: 10**row.score
        for row in scored.filter("held_out").collect()
    }
    # Every text is a Markov chain path over "a" and the unknown word, so the total probability is a geometric series determined by these texts.
    p_exit_a = 1 - probs["a a"] / probs["a"]
    p_exit_unknown = 1 - probs["? ?"] / probs["?"]
    numerator = (
        probs["a"] * p_exit_unknown
        + probs["?"] * p_exit_a
        + probs["a ?"]
        + probs["? a"]
    )
    assert probs[""] + numerator / (
        p_exit_a * p_exit_unknown - probs["a ? a"] / probs["a"]
    ) == pytest.approx(1)


def test_scores_match_hierarchical_formula_on_sampled_seatings(spark, monkeypatch):
    random = Random(5)
    rows = [
        (n, " ".join(random.choices("abcd", [9, 5, 2, 0.4], k=n % 12)))
        for n in range(60)
    ] + [(-1, "d d new a")]
    bigrams = {
        n: list(zip([None, *text.split()], [*text.split(), None])) for n, text in rows
    }
    customers = Counter(bigram for n in range(60) for bigram in bigrams[n])
    counts = Counter(word for _, word in customers.elements())
    word_by_count = {count: word for word, count in counts.items()}
    assert len(word_by_count) == len(counts)
    samples = []
    original_sum = language_model._sum_log_probabilities

    def capture_seatings(grid, model, sampled_states, *sizes):
        """Record the sampled seatings. Word IDs are hash-based, so words are identified by their unique counts."""
        words_by_stripe = {
            row.stripe: [
                word_by_count.get(n, "new") for n in decompress_vector(row.counts)
            ]
            for row in grid.vocabulary.collect()
        }
        for seating, parent, totals in sampled_states:
            tables, parent_tables = Counter(), Counter()
            for cell in grid.pairs.join(seating, list(CELL_KEYS)).collect():
                for context, word, n in zip(
                    *split_pair_keys(decode_pair_counts(cell)[0]),
                    decompress_vector(cell.tables).tolist(),
                ):
                    tables[
                        words_by_stripe[cell.context_stripe][context],
                        words_by_stripe[cell.word_stripe][word],
                    ] = n
            for stripe in parent.collect():
                parent_tables.update(
                    dict(
                        zip(
                            words_by_stripe[stripe.stripe],
                            decompress_vector(stripe.tables).tolist(),
                        )
                    )
                )
            samples.append((tables, parent_tables, totals.strength))
        return original_sum(grid, model, sampled_states, *sizes)

    def predict(word, customer_counts, tables, discount, strength, backoff_prob):
        discounted_count = customer_counts[word] - discount * tables[word]
        return (
            discounted_count + (strength + discount * tables.total()) * backoff_prob
        ) / (strength + customer_counts.total())

    def bigram_probability(context, word, tables, parent_tables, strength):
        parent_customers = Counter(dish for _, dish in tables.elements())
        parent_prob = predict(
            word,
            parent_customers,
            parent_tables,
            FAST_SAMPLER.parent_discount,
            FAST_SAMPLER.parent_strength,
            1 / (len(counts) + 1),
        )
        context_counts = (
            Counter(
                dish for previous, dish in counter.elements() if previous == context
            )
            for counter in (customers, tables)
        )
        return predict(
            word, *context_counts, FAST_SAMPLER.discount, strength, parent_prob
        )

    monkeypatch.setattr(language_model, "_sum_log_probabilities", capture_seatings)
    for row in score_documents(
        documents(spark, rows), F.col("doc_id") >= 0, FAST_SAMPLER
    ).collect():
        probs = [
            np.mean([bigram_probability(*bigram, *sample) for sample in samples])
            for bigram in bigrams[row.doc_id]
        ]
        assert row.score == pytest.approx(np.log10(probs).sum())


def test_handles_empty_training_set_and_empty_input(spark):
    rows = [(1, "some words"), (2, None)]
    scored = score_documents(
        documents(spark, rows), F.lit(False), PitmanYorConfig(burn_in=0, samples=1)
    ).collect()
    assert_counts_and_base(scored, rows, lambda _: False)
    assert [row.score for row in scored] == pytest.approx([0, 0])
    assert (
        score_documents(
            documents(spark, []), F.lit(True), PitmanYorConfig(burn_in=0, samples=1)
        ).count()
        == 0
    )
