"""Tests that evaluate the models on held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from operator import itemgetter
from random import Random
from statistics import mean

import pytest

from bookfeed.learning.accounts import run_account_model, run_payee_model
from bookfeed.learning.backoff import cue, cues, train
from bookfeed.learning.forecast import run_forecast
from bookfeed.learning.manual_links import run_link_model
from bookfeed.operators.feed import movements
from bookfeed.plans import predictions
from bookfeed.plans.feed_sql import DISTINCT_MOVEMENTS, PENDING_POSTINGS
from tests.builders import CHECKING, entry, feed_row, purchase, table
from tests.helpers import assert_same_rows, read_tables, collect_rows, run_sql, settings
from tests.models.journal import Journal, is_on
from tests.models.results import group_by

CUTOFF = date(2024, 7, 1)


def get_labeled_examples(journal):
    first_postings = (
        entry[0] for entries in journal.entries.values() for entry in entries.values()
    )
    categorized = (
        p
        for p in first_postings
        if p["account"].startswith("Expenses:") and p["account"] != "Expenses:Misc"
    )
    return [p for p in categorized if p["payee"] is not None]


def most_common_label(examples):
    return Counter(example["account"] for example in examples).most_common(1)[0]


def test_account_model_beats_lookup_baseline_and_is_deterministic(
    spark, odd_folder, run
):
    journal = Journal(read_tables(odd_folder)["journal_postings"])
    examples = group_by(
        get_labeled_examples(journal), lambda p: p["entry_date"] < CUTOFF
    )
    history = group_by(examples[True], itemgetter("book_id", "payee"))
    baseline_labels = {
        key: most_common_label(group)[0] for key, group in history.items()
    }
    baseline_accuracy = mean(
        baseline_labels.get((p["book_id"], p["payee"])) == p["account"]
        for p in examples[False]
    )

    result = collect_rows(predictions.learn_counter_account(spark, odd_folder, run.out))
    assert_same_rows(
        [row[:2] for row in result],
        map(itemgetter("posting_id", "account"), examples[False]),
    )
    accuracy = mean(actual == predicted for _, actual, predicted, _ in result)
    assert accuracy > baseline_accuracy + 0.1
    assert collect_rows(run.table("report").read()) == [
        pytest.approx((len(result), accuracy, baseline_accuracy))
    ]
    assert all(0 <= confidence <= 1 for *_, confidence in result)

    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(
            collect_rows(predictions.learn_counter_account(spark, odd_folder)), result
        )


def test_account_model_favors_recent_labels_without_leaking_future_labels(spark, run):
    days = [date(2023, 1, 1)] * 3 + [date(2024, 6, 20)] * 2 + [CUTOFF] * 9
    accounts = ["Expenses:Old"] * 3 + ["Expenses:New"] * 2 + ["Expenses:Future"] * 9
    postings = [
        p
        for n, (day, account) in enumerate(zip(days, accounts))
        for p in purchase(n, "Shop", account, day=day)
    ]
    predictions_df = run_account_model(
        table(spark, "journal_postings", postings), CUTOFF, run
    )
    assert collect_rows(predictions_df, "predicted") == [("Expenses:New",)] * 9


def test_account_model_falls_back_to_placeholder_without_training_data(spark, run):
    journal_df = table(
        spark, "journal_postings", purchase(1, "Shop", "Expenses:Food", day=CUTOFF)
    )
    assert collect_rows(
        run_account_model(journal_df, CUTOFF, run), "predicted", "confidence"
    ) == [("Expenses:Misc", 0.0)]


def test_payee_model_generalizes_from_tokens_and_ignores_case(spark, run):
    train_labels = {
        "Oak Bakery": "Food",
        "Elm Bakery 12": "Food",
        "Oak Fuel": "Car",
        "Ash Fuel": "Car",
        "Fuel Bakery": "Gifts",
    }
    postings = [
        p
        for n, payee in enumerate(list(train_labels) * 5)
        for p in purchase(n, payee, f"Expenses:{train_labels[payee]}")
    ]
    expected = {
        "Pine Bakery": "Food",
        "PINE BAKERY": "Food",
        "Yew Fuel 7": "Car",
        "Bakeryhouse": "Food",
        "fuel bakery": "Gifts",
    }
    entries_df = spark.createDataFrame(
        [(payee,) for payee in [*expected, ""]], "payee string"
    )

    predicted = {
        payee: rest
        for payee, *rest in collect_rows(
            run_payee_model(table(spark, "journal_postings", postings), entries_df, run)
        )
    }
    assert {payee: predicted[payee][0] for payee in expected} == {
        payee: f"Expenses:{name}" for payee, name in expected.items()
    }
    assert predicted["Pine Bakery"] == predicted["PINE BAKERY"]
    assert predicted[""][1] < predicted["Pine Bakery"][1]


def test_payee_model_covers_all_unseen_spending_and_matches_majority_labels(
    spark, sample_folder, run
):
    tables = read_tables(sample_folder)
    journal = Journal(tables["journal_postings"])
    feed = {row["row_id"]: row for row in tables["statement_rows"]}
    _, spending = run_sql(
        sample_folder,
        f"SELECT row_id, payee FROM ({PENDING_POSTINGS}) WHERE pos = 0 AND amount > 0",
    )

    def has_history(row_id, payee):
        return journal.election(
            feed[row_id]["book_id"],
            payee,
            lambda name: is_on(name, feed[row_id]["acct"]),
        )[2]

    result = collect_rows(
        predictions.learn_unseen_payee_account(spark, sample_folder, run.out)
    )
    assert_same_rows(
        [row[:2] for row in result], [row for row in spending if not has_history(*row)]
    )
    examples = group_by(get_labeled_examples(journal), itemgetter("payee"))
    top_labels = (
        (payee, *most_common_label(group), len(group))
        for payee, group in examples.items()
        if len(group) >= 5
    )
    majority_labels = {
        payee: label for payee, label, votes, total in top_labels if 2 * votes > total
    }
    assert (
        mean(
            predicted == majority_labels[payee]
            for _, payee, predicted, _ in result
            if payee in majority_labels
        )
        >= 0.8
    )
    assert run.table("report").read().first().accuracy > 0.5


def test_train_counts_all_labels_when_label_cardinality_is_high(spark):
    labels = [f"Expenses:{n}" for n in range(300)] + ["Expenses:7"]
    examples_df = spark.createDataFrame(
        [("Shop", label, 1, 1) for label in labels],
        ["payee", "label", "copies", "weight"],
    )
    model = train(examples_df, cues([cue("payee")]))
    assert (
        collect_rows(model, "label", "share", "support")
        == [("Expenses:7", 2 / 301, 301)] * 2
    )


def test_forecast_beats_naive_last_month_baseline(spark, sample_folder, run):
    result = collect_rows(
        predictions.forecast_monthly_outflow(spark, sample_folder, run.out)
    )
    assert set(Counter(row[:3] for row in result).values()) == {3}
    outflows = defaultdict(Counter)
    outflow_sql = f"SELECT book_id, acct, currency, completed_at::DATE, -amount FROM ({DISTINCT_MOVEMENTS}) WHERE amount < 0"
    for *series_key, day, amount in run_sql(
        sample_folder, f"{outflow_sql} AND completed_at < '2024-10-01'"
    )[1]:
        outflows[tuple(series_key)][day.replace(day=1)] += float(amount)

    def normalized_mae(forecast_fn):
        return mean(
            abs(forecast_fn(row) - float(row[4])) / mean(outflows[row[:3]].values())
            for row in result
        )

    errors = normalized_mae(itemgetter(5)), normalized_mae(
        lambda row: outflows[row[:3]][date(2024, 9, 1)]
    )
    assert errors[0] < errors[1]
    assert collect_rows(run.table("report").read(), "error", "baseline_error") == [
        pytest.approx(errors, abs=1e-5)
    ]


def test_forecast_ignores_outliers_future_data_and_dormant_accounts(spark, run):
    spending = {
        "Assets:Steady:Checking": {4: 100, 5: 100, 6: 5000, 7: 9000},
        "Assets:Closed:Checking": {3: 1, 4: 1, 5: 1},
    }
    monthly_amounts = [
        (acct, month, amount)
        for acct, amounts in spending.items()
        for month, amount in amounts.items()
    ]
    rows = [
        feed_row(n, 1, "Shop", f"-{amount}", acct, f"2024-{month}-9 9:0:0")
        for n, (acct, month, amount) in enumerate(monthly_amounts)
    ]
    forecast_df = run_forecast(
        movements(table(spark, "statement_rows", rows)), CUTOFF, run
    )
    assert collect_rows(forecast_df.orderBy("month_start"), "actual", "forecast") == [
        (9000, 100.0),
        (0, 100.0),
        (0, 100.0),
    ]


def test_link_model_matches_noisy_manual_entries_to_movements(spark, run):
    # Synthetic purchases. Every second one has a manual entry with a shortened payee and a noisy date or amount.
    rng, rows, postings = Random(1), [], []
    names = [
        prefix + suffix
        for prefix in ("Bar", "Kel", "Mon", "Sil", "Tor", "Ven")
        for suffix in ("dak", "lin", "mor", "pes")
    ]
    for n in range(600):
        day = date(2024, 1, 1) + timedelta(rng.randrange(360))
        amount = Decimal(rng.randrange(-20_000, -500)) / 100
        name = rng.choice(names)
        if n < 500:
            rows.append(
                feed_row(
                    n, 1, f"{name} Market {n}", str(amount), time=f"{day} 12:00:00"
                )
            )
        if n % 2:
            manual_amount = rng.choice([amount, round(amount)])
            manual_day = day + timedelta(rng.randint(-3, 3))
            postings += entry(
                n, name.lower(), (CHECKING, manual_amount), day=manual_day
            )

    links_df = run_link_model(
        movements(table(spark, "statement_rows", rows)),
        table(spark, "journal_postings", postings),
        run,
    )
    pairs = collect_rows(links_df, "row_id", "posting_id")
    n_correct = sum(posting_id == row_id * 10 for row_id, posting_id in pairs)
    assert (
        len(dict(pairs)) == len({posting_id for _, posting_id in pairs}) == len(pairs)
    )
    assert n_correct >= 0.95 * 250 and n_correct >= 0.95 * len(pairs)


def test_link_model_matches_similar_same_day_purchases_one_to_one(spark, run):
    # Synthetic (payee, bank amount, manual amount) tuples. Only the last "Books" purchase has a manual entry.
    purchases = [
        ("Cafe", "-10.40", "-10"),
        ("Cafe", "-11.20", "-11"),
        *[("Bus", "-2.90", "-2.90")] * 2,
    ]
    purchases += [
        ("Books", "-34", None),
        ("Books", "-32", None),
        ("Books", "-30.10", "-30"),
    ]
    rows = [
        feed_row(n, 1, payee, amount) for n, (payee, amount, _) in enumerate(purchases)
    ]
    postings = [
        entry(n, payee, (CHECKING, manual_amount))[0]
        for n, (payee, _, manual_amount) in enumerate(purchases)
        if manual_amount
    ]
    movements_df = movements(table(spark, "statement_rows", rows))
    journal_df = table(spark, "journal_postings", postings)
    links = collect_rows(
        run_link_model(movements_df, journal_df, run), "row_id", "posting_id"
    )
    assert_same_rows(links, [(n, 10 * n) for n in (0, 1, 2, 3, 6)])


def test_infers_column_roles_and_formats_for_unknown_layout(spark, sample_folder):
    proposals_df = predictions.infer_unknown_layout(spark, sample_folder)
    top_proposals = {}
    for (header, *proposal), _ in Counter(
        collect_rows(proposals_df, "header", "role", "date_pattern", "number_style")
    ).most_common():
        top_proposals.setdefault(header, tuple(proposal))
    assert {
        name: top_proposals[name]
        for name in ("Posted", "Counterparty", "Debit", "Credit", "Ccy", "Reference")
    } == {
        "Posted": ("date", "yyyy-M-d", None),
        "Counterparty": ("payee", None, None),
        "Debit": ("debit", None, "us"),
        "Credit": ("credit", None, "us"),
        "Ccy": ("currency", None, None),
        "Reference": ("reference", None, None),
    }
