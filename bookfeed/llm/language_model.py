"""Score documents with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

The model uses the Chinese restaurant process representation. Each context word has a restaurant over the words that
follow it, and each of its tables adds a customer to a shared parent (unigram) restaurant. The parent's base
distribution is uniform over the vocabulary plus one unknown word. Every training token is a customer.

Each Gibbs sweep runs in two steps on the grid from :mod:`bookfeed.llm.bigram_grid`. First, each cell resamples the
table counts of its bigrams, given a sample of the parent's word probabilities. Then each stripe aggregates those counts
and resamples the parent. The strength (concentration) parameter of the context restaurants is also sampled, so the
weight given to context is learned from the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.llm.arrays import compress_vector, decompress_vector
from bookfeed.llm.bigram_grid import (
    BLOCK_TOKENS,
    CELL_KEYS,
    BigramGrid,
    split_pair_keys,
    decode_pair_keys,
    decode_pair_counts,
)
from bookfeed.llm.records import Record, map_cogroups, union_all
from bookfeed.llm.runtime import workspace
from bookfeed.llm.seating import (
    sample_new_table_weights,
    sample_table_counts,
    strength_log_likelihood,
)
from bookfeed.storage import materialize, release_materialized

# Candidate values for the strength of the context restaurants, with a uniform prior.
STRENGTHS = np.geomspace(0.1, 1e5, 49)
# Additive smoothing constant for the baseline unigram model.
BASE_SMOOTHING = 0.1

_SEATING = "context_stripe int, word_stripe int, sweep int, tables binary, by_context binary, by_word binary"
_PARENT = (
    "stripe int, sweep int, context_tables binary, customers binary, tables binary, "
    "n_customers long, n_tables long, evidence array<double>"
)
_SUMS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class PitmanYorConfig:
    """Model hyperparameters and Gibbs sampler settings. Predictions are averaged over ``samples`` sweeps."""

    discount: float = 0.8
    parent_discount: float = 0.6
    parent_strength: float = 10.0
    burn_in: int = 4
    samples: int = 3
    seed: int = 0


class _SweepTotals(NamedTuple):
    """Global model statistics after a Gibbs sweep."""

    sweep: int
    n_words: int
    parent_customers: int
    parent_tables: int
    strength: float


def score_documents(
    docs: DataFrame,
    trains: Column,
    model: PitmanYorConfig = PitmanYorConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Train on the documents where ``trains`` is true, then score all documents.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Returns one row per input
    row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probability of the text under an additively smoothed unigram (``base_score``) and under the model (``score``), and
    the model's ``perplexity``. Scores are deterministic for the same rows and seed, regardless of partitioning.

    A null or empty text has only the end token, and long texts are not truncated. Duplicate rows are all counted, ids
    may be null, and a null in ``trains`` is treated as false. With no training rows, every token is the unknown word
    with probability 1, so scores are 0. All other columns are dropped regardless of name, and empty input gives empty
    output.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(trains, F.lit(False)).alias("trains"),
    )
    with workspace(docs.sparkSession) as keep_result:
        grid = BigramGrid.build(input_df, block_tokens)
        n_tokens, n_words = (
            total or 0
            for total in grid.vocabulary.agg(
                F.sum("n_tokens"), F.sum("n_words")
            ).first()
        )
        samples = list(_run_gibbs_sweeps(grid, model, n_tokens, n_words))
        doc_sums = _sum_log_probabilities(grid, model, samples, n_tokens, block_tokens)
        scored_df = grid.documents.join(doc_sums, ["block", "position"]).select(
            "doc_id",
            (~F.col("trains")).alias("held_out"),
            "n_tokens",
            F.col("n_known").cast("long"),
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        )
        return keep_result(scored_df)


def _run_gibbs_sweeps(
    grid: BigramGrid, model: PitmanYorConfig, n_tokens: int, n_words: int
) -> Iterator[tuple[DataFrame, DataFrame, _SweepTotals]]:
    """Yield the cell seating, parent state and totals for each sweep after burn-in, starting from one table per token."""
    initial_counts = {name: F.col("counts") for name in ("context_tables", "customers")}
    parent = grid.vocabulary.withColumns(initial_counts).withColumn(
        "tables", F.lit(None).cast("binary")
    )
    totals = _SweepTotals(0, n_words, n_tokens, n_words, float(np.median(STRENGTHS)))
    cells = grid.pairs.select(*CELL_KEYS)
    for sweep in range(1, model.burn_in + model.samples + 1):
        side_inputs = _replicate_stripes_to_cells(
            cells, parent, ["context_tables"], ["customers", "tables"]
        )
        seating = materialize(
            map_cogroups(
                CELL_KEYS,
                partial(_resample_cell, model, totals),
                _SEATING,
                grid.pairs,
                *side_inputs,
            )
        )
        if totals.sweep <= model.burn_in:
            release_materialized(parent)
        by_context = seating.select(
            F.col("context_stripe").alias("stripe"), "by_context"
        )
        by_word = seating.select(F.col("word_stripe").alias("stripe"), "by_word")
        stripe_inputs = grid.vocabulary.select("stripe", "counts"), union_all(
            [by_context, by_word]
        )
        parent = materialize(
            map_cogroups(
                ["stripe"],
                partial(_resample_parent, model, totals),
                _PARENT,
                *stripe_inputs,
            )
        )
        totals = _update_totals(parent, totals, model)
        if sweep > model.burn_in:
            yield seating, parent, totals
        else:
            release_materialized(seating)


def _replicate_stripes_to_cells(
    cells: DataFrame, stripes: DataFrame, *columns_by_side: list[str]
) -> list[DataFrame]:
    """Join each cell to the given columns of its context stripe and its word stripe, returning one DataFrame per side."""
    sides = zip(CELL_KEYS, columns_by_side)
    return [
        cells.join(stripes.select(F.col("stripe").alias(join_key), *columns), join_key)
        for join_key, columns in sides
    ]


def _make_rng(
    model: PitmanYorConfig, totals: _SweepTotals, stream_name: str, *place: int
) -> np.random.Generator:
    """Create an independent, deterministic RNG per draw, so that all tasks and task retries sample the same values."""
    return np.random.default_rng(
        [model.seed, totals.sweep, *stream_name.encode(), *place]
    )


def _parent_probabilities(
    model: PitmanYorConfig,
    totals: _SweepTotals,
    stripe: Record,
    rng: np.random.Generator | None = None,
) -> np.ndarray:
    """Return the parent's predictive probabilities for the words in a stripe.

    If ``rng`` is given, sample from the Dirichlet with that mean instead. The normaliser and the probability mass for
    new tables are held at their means when sampling.
    """
    customers = decompress_vector(stripe["customers"])
    tables = (
        np.minimum(customers, 1)
        if stripe["tables"] is None
        else decompress_vector(stripe["tables"])
    )
    discounted_counts = customers - model.parent_discount * tables
    new_table_mass = (
        model.parent_strength + model.parent_discount * totals.parent_tables
    ) / (totals.n_words + 1)
    weights = (
        discounted_counts if rng is None else rng.standard_gamma(discounted_counts)
    )
    return (weights + new_table_mass) / (
        model.parent_strength + totals.parent_customers
    )


def _resample_cell(
    model: PitmanYorConfig,
    totals: _SweepTotals,
    cells: list[Record],
    context_sides: list[Record],
    word_sides: Iterator[Record],
) -> Iterator[Record]:
    (cell,), (context_side,), (word_side,) = cells, context_sides, word_sides
    context_stripe, word_stripe = (cell[key] for key in CELL_KEYS)
    rng = _make_rng(model, totals, "appetite", context_stripe)
    new_table_weights = sample_new_table_weights(
        rng,
        decompress_vector(context_side["context_tables"]),
        model.discount,
        totals.strength,
    )
    probabilities = _parent_probabilities(
        model, totals, word_side, _make_rng(model, totals, "parent", word_stripe)
    )
    keys, customers = decode_pair_counts(cell)
    contexts, words = split_pair_keys(keys)
    rng = _make_rng(model, totals, "cell", context_stripe, word_stripe)
    tables = sample_table_counts(
        rng,
        customers,
        new_table_weights[contexts] * probabilities[words],
        model.discount,
    )
    yield {
        "sweep": totals.sweep + 1,
        "tables": compress_vector(tables),
        "by_context": compress_vector(
            np.bincount(contexts, tables, len(new_table_weights)).astype(np.int64)
        ),
        "by_word": compress_vector(
            np.bincount(words, tables, len(probabilities)).astype(np.int64)
        ),
    }


def _resample_parent(
    model: PitmanYorConfig,
    totals: _SweepTotals,
    stripes: list[Record],
    cell_sums: Iterator[Record],
) -> Iterator[Record]:
    (vocabulary,) = stripes
    context_tables = customers = 0
    for row in cell_sums:
        if row["by_word"] is None:
            context_tables += decompress_vector(row["by_context"])
        else:
            customers += decompress_vector(row["by_word"])
    rng = _make_rng(model, totals, "root")
    new_table_weight = sample_new_table_weights(
        rng, totals.parent_tables, model.parent_discount, model.parent_strength
    )
    weights = np.full(len(customers), new_table_weight / (totals.n_words + 1))
    tables = sample_table_counts(
        _make_rng(model, totals, "stripe", vocabulary["stripe"]),
        customers,
        weights,
        model.parent_discount,
    )
    yield {
        "sweep": totals.sweep + 1,
        "context_tables": compress_vector(context_tables),
        "customers": compress_vector(customers),
        "tables": compress_vector(tables),
        "n_customers": customers.sum(),
        "n_tables": tables.sum(),
        "evidence": strength_log_likelihood(
            decompress_vector(vocabulary["counts"]),
            context_tables,
            model.discount,
            STRENGTHS,
        ),
    }


def _update_totals(
    parent: DataFrame, before: _SweepTotals, model: PitmanYorConfig
) -> _SweepTotals:
    sum_columns = [
        "n_customers",
        "n_tables",
        *(F.col("evidence")[index] for index in range(len(STRENGTHS))),
    ]
    customers, tables, *log_likelihoods = (
        total or 0 for total in parent.agg(*map(F.sum, sum_columns)).first()
    )
    strength = STRENGTHS[
        np.argmax(
            log_likelihoods
            + _make_rng(model, before, "strength").gumbel(size=len(STRENGTHS))
        )
    ]
    return _SweepTotals(
        before.sweep + 1, before.n_words, customers, tables, float(strength)
    )


def _sum_log_probabilities(
    grid: BigramGrid,
    model: PitmanYorConfig,
    samples: list[tuple[DataFrame, DataFrame, _SweepTotals]],
    n_tokens: int,
    block_tokens: int,
) -> DataFrame:
    """Score the tokens in each cell and sum the scores per document. Cells skewed by a frequent bigram are salted."""
    seatings, parents, totals = zip(*samples)
    n_salts = F.ceil(F.sum("n_tokens") / (4 * block_tokens)).alias("n_shares")
    salt_counts = materialize(grid.occurrences.groupBy(*CELL_KEYS).agg(n_salts))
    salted_cells = salt_counts.select(
        *CELL_KEYS,
        F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)).alias("share"),
    )
    occurrences = grid.occurrences.join(salt_counts, list(CELL_KEYS)).withColumn(
        "share", F.pmod(F.xxhash64("block"), "n_shares")
    )

    stripes = union_all(parents).join(
        grid.vocabulary.select("stripe", "counts"), "stripe"
    )
    partial_sums = map_cogroups(
        [*CELL_KEYS, "share"],
        partial(_score_cell, model, totals, n_tokens),
        "block long, positions binary, sums binary",
        salted_cells.join(grid.pairs, list(CELL_KEYS)),
        salted_cells.join(
            union_all(seatings).select(*CELL_KEYS, "sweep", "tables"), list(CELL_KEYS)
        ),
        *_replicate_stripes_to_cells(
            salted_cells,
            stripes,
            ["sweep", "counts", "context_tables"],
            ["sweep", "counts", "customers", "tables"],
        ),
        occurrences.drop("counts", "n_tokens", "n_shares"),
    )
    block_sums = map_cogroups(
        ["block"],
        _sum_block_scores,
        "block long, sums array<array<double>>",
        partial_sums,
    )
    doc_sums = block_sums.select(
        "block", F.posexplode("sums").alias("position", "sums")
    )
    return doc_sums.select(
        "block",
        "position",
        *(F.col("sums")[index].alias(name) for index, name in enumerate(_SUMS)),
    )


def _score_cell(
    model: PitmanYorConfig,
    samples: list[_SweepTotals],
    n_tokens: int,
    cells: list[Record],
    seatings: list[Record],
    context_sides: list[Record],
    word_sides: list[Record],
    occurrences: Iterator[Record],
) -> Iterator[Record]:
    by_sweep = (
        sorted(rows, key=itemgetter("sweep"))
        for rows in (seatings, context_sides, word_sides)
    )
    known_keys, customers = decode_pair_counts(cells[0])
    context_counts = decompress_vector(context_sides[0]["counts"])
    word_counts = decompress_vector(word_sides[0]["counts"])
    base_log_probs = np.log10(
        (word_counts + BASE_SMOOTHING)
        / (n_tokens + BASE_SMOOTHING * (samples[0].n_words + 1))
    )

    # P(word | context) = weight of the bigram's existing tables + new-table (backoff) weight * parent probability.
    bigram_weights = np.zeros(len(known_keys) + 1)
    backoff_weights = []
    parent_probs = []
    for totals, seating, context_side, word_side in zip(samples, *by_sweep):
        denominator = totals.strength + context_counts
        bigram_weights[:-1] += (
            customers - model.discount * decompress_vector(seating["tables"])
        ) / denominator[split_pair_keys(known_keys)[0]]
        backoff_weights.append(
            (
                totals.strength
                + model.discount * decompress_vector(context_side["context_tables"])
            )
            / denominator
        )
        parent_probs.append(_parent_probabilities(model, totals, word_side))

    known_keys = np.append(known_keys, np.iinfo(np.int64).max)
    for row in occurrences:
        keys = decode_pair_keys(row)
        contexts, words = split_pair_keys(keys)
        key_indices = np.searchsorted(known_keys, keys)
        prob_sums = bigram_weights[key_indices] * (known_keys[key_indices] == keys)
        prob_sums += sum(
            weights[contexts] * probs[words]
            for weights, probs in zip(backoff_weights, parent_probs)
        )
        documents, repeats = decompress_vector(row["documents"]), decompress_vector(
            row["repeats"]
        )
        positions = np.flatnonzero(np.bincount(documents))
        terms = (
            word_counts[words] > 0,
            base_log_probs[words],
            np.log10(prob_sums / len(samples)),
        )
        sums = np.column_stack(
            [
                np.bincount(documents, np.repeat(term, repeats))[positions]
                for term in terms
            ]
        )
        yield {
            "block": row["block"],
            "positions": compress_vector(positions),
            "sums": compress_vector(sums.ravel()),
        }


def _sum_block_scores(partial_sums: Iterator[Record]) -> Iterator[Record]:
    # Sort first so that the floating-point sums do not depend on row order.
    parts = [
        (decompress_vector(row["positions"]), decompress_vector(row["sums"]))
        for row in sorted(partial_sums, key=itemgetter("sums"))
    ]
    sums = np.zeros((max(positions[-1] for positions, _ in parts) + 1, len(_SUMS)))
    for positions, values in parts:
        sums[positions] += values.reshape(-1, len(_SUMS))
    yield {"sums": sums.tolist()}
