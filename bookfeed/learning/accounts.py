"""Predict expense accounts where the exact-match lookup has no match or is stale."""

from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.background import in_background
from bookfeed.functions.accounts import PLACEHOLDER_ACCOUNT, is_expense
from bookfeed.functions.text import ascii_lower, normalize_payee, trigrams, words
from bookfeed.learning.backoff import cue, cues, predict, train
from bookfeed.operators.history import ENTRY_KEYS
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.votes import most_frequent_account
from bookfeed.sinks.run import Run
from bookfeed.storage import materialize

# A payee's account can change over time, so example weights decay exponentially with this half-life.
HALF_LIFE_DAYS = 90
HOLDOUT_FRACTION = 0.2

_MAX_RECENCY_WEIGHT = 2**20


def build_expense_examples(journal: DataFrame) -> DataFrame:
    """Return each entry's first posting if it has a payee and an assigned expense account, which becomes ``label``."""
    first_postings = journal.groupBy(*ENTRY_KEYS).agg(
        F.min("posting_id").alias("posting_id")
    )
    labeled_df = journal.filter(
        F.isnotnull("payee")
        & is_expense("account")
        & (F.col("account") != PLACEHOLDER_ACCOUNT)
    )
    examples = labeled_df.join(
        first_postings, "posting_id", "left_semi"
    ).withColumnRenamed("account", "label")
    return examples.select(
        "posting_id", "book_id", "entry_date", "payee", "commodity", "amount", "label"
    )


def _with_normalized_payee(df: DataFrame) -> DataFrame:
    return df.withColumn("form", normalize_payee("payee"))


@cache
def _posting_features() -> Column:
    # The amount distinguishes transactions that share a generic description, such as "card payment".
    amount_bucket = ["commodity", F.floor(F.log1p(F.abs("amount")) * 2)]
    book_payee = ["book_id", "form"]
    global_payee = ["form"]
    return cues(
        [
            cue(*book_payee, *amount_bucket),
            cue(*book_payee),
            cue(*global_payee, *amount_bucket),
            cue(*global_payee),
            words("form"),
            cue(*amount_bucket),
        ]
    )


@cache
def _payee_features() -> Column:
    return cues(
        [cue(ascii_lower("payee")), cue("form"), words("form"), trigrams("form")]
    )


def _accuracy(prediction_col: str, weight: Column) -> Column:
    return F.try_divide(
        F.sum(F.when(F.col(prediction_col) == F.col("label"), weight).otherwise(0)),
        F.sum(weight),
    )


def run_account_model(journal: DataFrame, cutoff: date, run: Run) -> DataFrame:
    """Train on the examples dated before ``cutoff`` and return the remaining examples with their predictions.

    Writes the ``model``, the ``predictions`` made with the saved model, and a ``report`` comparing their accuracy
    with the exact-payee lookup baseline.
    """
    examples = materialize(_with_normalized_payee(build_expense_examples(journal)))
    age_days = F.datediff(F.lit(cutoff), "entry_date")
    train_df = examples.filter(age_days > 0)
    test_df = examples.filter(age_days <= 0)

    weight = F.floor(F.pow(0.5, age_days / HALF_LIFE_DAYS) * _MAX_RECENCY_WEIGHT) + 1
    model = run.store(
        "model",
        train(
            train_df.withColumns({"copies": F.lit(1), "weight": weight}),
            _posting_features(),
        ),
    )
    predictions = run.store(
        "predictions", predict(model, test_df, _posting_features(), PLACEHOLDER_ACCOUNT)
    )

    baseline_lookup = most_frequent_account(
        train_df.withColumnRenamed("label", "account"), ["book_id", "payee"]
    )
    metrics = skew_safe_join(
        predictions, baseline_lookup, ["book_id", "payee"], "left"
    ).agg(
        F.count("*").alias("examples"),
        _accuracy("predicted", F.lit(1)).alias("accuracy"),
        _accuracy("counter_account", F.lit(1)).alias("baseline_accuracy"),
    )
    run.report(metrics)
    return predictions


def _predict_payees(model: DataFrame, df: DataFrame) -> DataFrame:
    """Score each distinct payee once and join the predictions back to the input rows."""
    payees = _with_normalized_payee(df.select("payee").distinct())
    return skew_safe_join(
        df,
        predict(model, payees, _payee_features(), PLACEHOLDER_ACCOUNT).drop("form"),
        ["payee"],
    )


def run_payee_model(journal: DataFrame, entries: DataFrame, run: Run) -> DataFrame:
    """Train an account classifier on payee text only, across all books, and add predictions to ``entries``.

    Writes the ``model`` and a ``report`` from a holdout evaluation. The split is by normalized payee, so no
    spelling variant of a held-out payee leaks into the evaluation model's training data.
    """
    label_counts = (
        build_expense_examples(journal)
        .groupBy("payee", "label")
        .agg(F.count("*").alias("copies"))
    )
    examples = materialize(
        _with_normalized_payee(label_counts).withColumn("weight", F.col("copies"))
    )

    is_held_out = F.crc32("form") < HOLDOUT_FRACTION * 2**32
    eval_model = materialize(train(examples.filter(~is_held_out), _payee_features()))
    holdout_predictions = _predict_payees(eval_model, examples.filter(is_held_out))
    accuracy = _accuracy("predicted", F.col("copies")).alias("accuracy")
    metrics = holdout_predictions.agg(
        F.sum("copies").alias("held_out_examples"), accuracy
    )

    with in_background(run.spark, [partial(run.report, metrics)]):
        return _predict_payees(
            run.store("model", train(examples, _payee_features())), materialize(entries)
        )
