"""DuckDB SQL equivalents of the row-feed queries in :mod:`bookfeed.plans.reconcile`."""

from bookfeed.plans.common_sql import POSTINGS_WITH_CSVID, feed_time
from bookfeed.plans.feed_sql import (
    BOOKED_ROWS,
    DISTINCT_MOVEMENTS,
    MOVEMENT,
    ROW_IDENTITY,
)
from bookfeed.plans.payees_sql import SYNCED_IDS

_MOVEMENTS_WITH_SYNC_STATE = f"""
    WITH ids AS ({SYNCED_IDS})
    SELECT min(row_id) AS row_id, {MOVEMENT}, bool_or(known) AS synced
    FROM (SELECT r.*, EXISTS (FROM ids WHERE ids.book_id = r.book_id AND csvid = raw_id)
                   OR EXISTS (FROM ids WHERE ids.book_id = r.book_id AND csvid = typed_id) AS known
          FROM ({BOOKED_ROWS}) r JOIN ({ROW_IDENTITY}) USING (row_id))
    GROUP BY {MOVEMENT}"""

CLOSING_BALANCE_RECONCILE = f"""
    SELECT book_id, acct, currency, as_of, bank_balance, coalesce(posted, 0)::DECIMAL(28, 4) AS journal_total,
           unsynced_total, (bank_balance - journal_total - unsynced_total)::DECIMAL(28, 4) AS difference
    FROM (SELECT book_id, acct, currency, max(completed_at) AS as_of,
                 last(balance ORDER BY completed_at, row_id) AS bank_balance,
                 sum(if(synced, 0, amount - fee))::DECIMAL(28, 4) AS unsynced_total
          FROM ({_MOVEMENTS_WITH_SYNC_STATE}) GROUP BY ALL)
    LEFT JOIN (SELECT book_id, account AS acct, commodity AS currency, sum(amount) AS posted
               FROM journal_postings GROUP BY ALL) USING (book_id, acct, currency)"""

MANUAL_ENTRY_MATCHES = f"""
    SELECT row_id, posting_id, abs(entry_date - started_at::DATE)::INT AS days_apart
    FROM ({_MOVEMENTS_WITH_SYNC_STATE}) m
    JOIN ({POSTINGS_WITH_CSVID}) p
      ON p.book_id = m.book_id AND account = acct AND commodity = currency AND p.amount = m.amount - fee
    WHERE NOT synced AND csvid IS NULL AND days_apart <= 3
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY days_apart, posting_id) = 1
        AND row_number() OVER (PARTITION BY posting_id ORDER BY days_apart, row_id) = 1"""

OWN_TRANSFER_MATCHES = f"""
    WITH movements AS ({DISTINCT_MOVEMENTS})
    SELECT a.row_id AS out_row_id, b.row_id AS in_row_id, book_id, b.amount,
           date_diff('second', a.completed_at, b.completed_at) AS lag_seconds
    FROM movements a JOIN movements b USING (book_id, currency)
    WHERE a.amount < 0 AND b.amount = -a.amount AND a.acct <> b.acct AND lag_seconds BETWEEN 0 AND 172800
    QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY lag_seconds, b.row_id) = 1
        AND row_number() OVER (PARTITION BY b.row_id ORDER BY lag_seconds, a.row_id) = 1"""

STATEMENT_BALANCE_BREAKS = f"""
    SELECT row_id, book_id, acct, lag(row_id) OVER pocket AS previous_row_id,
           (lag(balance) OVER pocket + amount - fee)::DECIMAL(18, 4) AS expected,
           (balance - expected)::DECIMAL(18, 4) AS missing,
           (completed_at::DATE - lag(completed_at::DATE) OVER pocket)::INT AS gap_days
    FROM ({DISTINCT_MOVEMENTS})
    WINDOW pocket AS (PARTITION BY book_id, acct, currency ORDER BY completed_at, row_id)
    QUALIFY missing <> 0"""

STATEMENT_MONTH_GAPS = f"""
    SELECT book_id, acct, (covered + INTERVAL 1 MONTH)::DATE AS first_month,
           (lead(covered) OVER account - INTERVAL 1 MONTH)::DATE AS last_month,
           (date_diff('month', first_month, last_month) + 1)::INT AS "months"
    FROM (SELECT DISTINCT book_id, acct, date_trunc('month', {feed_time("completed")}) AS covered FROM statement_rows)
    WHERE covered IS NOT NULL
    WINDOW account AS (PARTITION BY book_id, acct ORDER BY covered)
    QUALIFY first_month <= last_month"""
