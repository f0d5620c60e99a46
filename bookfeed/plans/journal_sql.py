"""DuckDB SQL equivalents of the queries in :mod:`bookfeed.plans.journal`."""

from bookfeed.plans.common_sql import (
    IS_CHOSEN_EXPENSE,
    IS_OWN_ACCOUNT,
    POSTINGS_WITH_CSVID,
    most_frequent_account_sql,
)
from bookfeed.plans.feed_sql import ROW_IDENTITY

UNBALANCED_ENTRIES = """
    SELECT book_id, xact_id, commodity, sum(amount)::DECIMAL(28, 4) AS imbalance, count(*) AS postings,
           min(posting_id) AS first_posting_id
    FROM journal_postings GROUP BY ALL HAVING sum(amount) <> 0"""

ASSERTION_DRIFTS = """
    SELECT posting_id, running, (asserted - running)::DECIMAL(28, 4) AS drift,
           (lag(asserted - running, 1, 0) OVER (PARTITION BY book_id, account, commodity ORDER BY posting_id))
               ::DECIMAL(28, 4) AS previous_drift
    FROM (SELECT *, (sum(amount) OVER (PARTITION BY book_id, account, commodity ORDER BY posting_id))
                        ::DECIMAL(28, 4) AS running
          FROM journal_postings)
    WHERE asserted IS NOT NULL"""

BALANCE_ASSERTION_CHECK = f"""
    SELECT posting_id, running, drift, drift = 0 AS holds, drift <> previous_drift AS drift_changed
    FROM ({ASSERTION_DRIFTS})"""

DOUBLE_BOOKED_TRANSFERS = f"""
    WITH legs AS (
        FROM ({POSTINGS_WITH_CSVID}) QUALIFY count(*) OVER (PARTITION BY book_id, xact_id) = 2 AND {IS_OWN_ACCOUNT}
    ), transfers AS (
        SELECT book_id, xact_id, a.account AS from_account, b.account AS to_account, commodity, b.amount,
               a.entry_date, a.csvid IS NOT NULL AS from_sender
        FROM legs a JOIN legs b USING (book_id, xact_id, commodity)
        WHERE a.amount < 0 AND b.amount = -a.amount AND a.account <> b.account
          AND (a.csvid IS NULL) <> (b.csvid IS NULL)
    )
    SELECT book_id, sent.xact_id AS out_xact_id, received.xact_id AS in_xact_id, from_account, to_account, amount
    FROM transfers sent JOIN transfers received USING (book_id, from_account, to_account, commodity, amount)
    WHERE sent.from_sender AND NOT received.from_sender AND abs(sent.entry_date - received.entry_date) <= 2"""

JOURNAL_REMOVE_DUPLICATES = f"""
    WITH placed AS (
        SELECT *, min(posting_id) OVER entry AS place, count(*) OVER entry AS postings
        FROM ({POSTINGS_WITH_CSVID}) WINDOW entry AS (PARTITION BY book_id, xact_id)
    )
    SELECT p.book_id, p.xact_id, arg_min(earlier.xact_id, earlier.place) AS kept_xact_id, p.postings
    FROM placed p
    LEFT JOIN placed earlier ON earlier.book_id = p.book_id AND earlier.csvid = p.csvid AND earlier.place < p.place
    WHERE p.csvid IS NOT NULL
    GROUP BY ALL HAVING bool_and(earlier.xact_id IS NOT NULL)"""

_EVIDENCE = f"FROM journal_postings WHERE {IS_CHOSEN_EXPENSE} OR starts_with(account, 'Income:')"

RECATEGORIZE_MISC = f"""
    SELECT posting_id, counter_account AS new_account, votes, total
    FROM journal_postings JOIN ({most_frequent_account_sql(_EVIDENCE, "book_id, payee")}) USING (book_id, payee)
    WHERE account = 'Expenses:Misc'"""

CSVID_MIGRATION = f"""
    WITH ids AS (FROM ({ROW_IDENTITY}) JOIN (SELECT DISTINCT row_id, book_id FROM statement_rows) USING (row_id))
    SELECT posting_id, p.book_id, csvid AS old_id, arg_min(typed_id, row_id) AS new_id
    FROM ({POSTINGS_WITH_CSVID}) p JOIN ids ON ids.book_id = p.book_id AND raw_id = csvid
    WHERE NOT EXISTS (FROM ids typed WHERE typed.book_id = p.book_id AND typed.typed_id = csvid)
    GROUP BY ALL"""

CLOSE_JOURNAL_YEAR = f"""
    SELECT book_id, account, commodity, count(*) FILTER (closed) AS archived, count(*) FILTER (NOT closed) AS kept,
           coalesce(sum(amount) FILTER (closed), 0)::DECIMAL(28, 4) AS opening,
           count(DISTINCT csvid) FILTER (closed) AS carried_ids, sum(amount)::DECIMAL(28, 4) AS closing
    FROM (SELECT *, max(entry_date) OVER (PARTITION BY book_id, xact_id) < DATE '2024-01-01' AS closed
          FROM ({POSTINGS_WITH_CSVID}))
    GROUP BY book_id, account, commodity"""
