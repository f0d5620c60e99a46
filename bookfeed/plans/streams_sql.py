"""DuckDB SQL batch equivalents of the final results in :mod:`bookfeed.plans.streams`."""

from bookfeed.plans.common_sql import parse_us_number_sql
from bookfeed.plans.feed_sql import BOOKED_ROWS, FEED_ROWS, MOVEMENT
from bookfeed.plans.journal_sql import ASSERTION_DRIFTS
from bookfeed.plans.payees_sql import PAYEE_LOOKUP

STREAM_DEDUPE_ROWS = f"SELECT DISTINCT {MOVEMENT} FROM ({BOOKED_ROWS})"

STREAM_LATEST_BALANCES = f"""
    SELECT book_id, acct, currency, row_id, completed_at AS as_of, balance, min(completed_at) OVER pocket AS first_seen
    FROM ({BOOKED_ROWS})
    WINDOW pocket AS (PARTITION BY book_id, acct, currency)
    QUALIFY row_number() OVER (pocket ORDER BY completed_at DESC, row_id DESC) = 1"""

STREAM_MONTHLY_TOTALS = f"""
    SELECT book_id, acct, currency, date_trunc('month', completed_at)::DATE AS month_start, count(*) AS movements,
           sum(if(amount > 0, amount, 0))::DECIMAL(28, 4) AS inflow,
           sum(if(amount < 0, -amount, 0))::DECIMAL(28, 4) AS outflow, sum(fee)::DECIMAL(28, 4) AS fees
    FROM (SELECT DISTINCT {MOVEMENT} FROM ({BOOKED_ROWS}) WHERE received_at <= completed_at + INTERVAL 90 DAY)
    GROUP BY ALL"""

STREAM_PENDING_SETTLEMENT = f"""
    WITH feed AS (SELECT *, {parse_us_number_sql("amount")} AS number FROM ({FEED_ROWS}))
    SELECT p.row_id, s.row_id AS settled_row_id, coalesce(s.txn_state, 'open') AS outcome,
           p.number <> s.number AS amount_changed
    FROM feed p
    LEFT JOIN feed s ON s.book_id = p.book_id AND s.acct = p.acct AND s.product = p.product AND s.started = p.started
                    AND s.description = p.description AND s.currency = p.currency AND s.txn_state <> 'PENDING'
                    AND s.received_at BETWEEN p.received_at AND p.received_at + INTERVAL 90 DAY
    WHERE p.txn_state = 'PENDING'
    QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY s.row_id) = 1"""

STREAM_PAYEE_LOOKUP = PAYEE_LOOKUP

STREAM_ASSERTION_ALERTS = f"""
    SELECT posting_id,
           CASE WHEN previous_drift = 0 THEN 'broken' WHEN drift = 0 THEN 'repaired' ELSE 'shifted' END AS alert,
           drift, previous_drift
    FROM ({ASSERTION_DRIFTS}) WHERE drift <> previous_drift"""
