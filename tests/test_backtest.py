"""Tests for the payee lookup backtest, using a synthetic journal."""

import re

from bookfeed.operators import running
from bookfeed.operators.lookup_quality import backtest
from tests.builders import CHECKING, entry, purchase, table
from tests.helpers import get_executed_plan, collect_rows, watched_writes


def test_backtest_scales_shuffle_partitions_with_posting_count(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(running, "ROWS_PER_BLOCK", 16)
    legs = (
        (f"{CHECKING}:Card", "1"),
        ("Expenses:Tea", "1"),
        ("Expenses:Tea", "1"),
        (CHECKING, "-3"),
    )
    later_postings = [
        posting
        for n in range(2, 22)
        for posting in purchase(n, "Tea", "Expenses:Food", csvid=str(n))
    ]
    postings = entry(1, "Tea", *legs, csvid="1") + later_postings
    with watched_writes() as written_dfs:
        result_df = backtest(table(spark, "journal_postings", postings))

    assert sorted(
        collect_rows(result_df, "posting_id", "predicted", "actual", "history")
    )[:5] == [
        (13, "Expenses:Misc", "Expenses:Tea", 0),
        (21, "Expenses:Tea", "Expenses:Food", 2),
        (31, "Expenses:Tea", "Expenses:Food", 3),
        (41, "Expenses:Tea", "Expenses:Food", 4),
        (51, "Expenses:Food", "Expenses:Food", 5),
    ]
    for df in (written_dfs[0], result_df):
        shuffles = re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", get_executed_plan(df)
        )
        assert shuffles and all(
            int(n) >= len(postings) and origin == "REPARTITION_BY_NUM"
            for n, origin in shuffles
        )
