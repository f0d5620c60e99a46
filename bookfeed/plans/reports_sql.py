"""DuckDB SQL equivalents of the queries in :mod:`bookfeed.plans.reports`."""

from bookfeed.plans.feed_sql import DISTINCT_MOVEMENTS

ACCOUNT_TREE_BALANCES = """
    SELECT book_id, array_to_string(segments[:level], ':') AS node, commodity, level::INT AS depth,
           sum(amount)::DECIMAL(28, 4) AS total, sum(if(level = len(segments), amount, 0))::DECIMAL(28, 4) AS own_total,
           count(*) AS postings
    FROM (SELECT *, unnest(generate_series(1, len(segments))) AS level
          FROM (SELECT *, string_split(account, ':') AS segments FROM journal_postings))
    GROUP BY ALL"""

MONTHLY_ACCOUNT_BALANCES = """
    WITH postings AS (
        SELECT *, date_trunc('month', entry_date)::DATE AS month_start FROM journal_postings
    ), calendar AS (
        SELECT book_id, account, commodity,
               unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start
        FROM (SELECT book_id, account, commodity, min(month_start) AS first_month FROM postings GROUP BY ALL)
        JOIN (SELECT book_id, max(month_start) AS last_month FROM postings GROUP BY ALL) USING (book_id)
    ), flows AS (
        SELECT c.book_id, c.account, c.commodity, c.month_start,
               sum(if(amount > 0, amount, 0))::DECIMAL(28, 4) AS inflow,
               sum(if(amount < 0, -amount, 0))::DECIMAL(28, 4) AS outflow, count(posting_id) AS postings
        FROM calendar c
        LEFT JOIN postings p ON p.book_id = c.book_id AND p.account = c.account AND p.month_start = c.month_start
                            AND p.commodity IS NOT DISTINCT FROM c.commodity
        GROUP BY ALL
    )
    SELECT *, (sum(inflow - outflow) OVER (PARTITION BY book_id, account, commodity ORDER BY month_start))
                  ::DECIMAL(28, 4) AS closing
    FROM flows"""

BANK_FEE_SUMMARY = """
    SELECT commodity,
           CASE grouping(bank, month_start) WHEN 0 THEN 'bank_month' WHEN 1 THEN 'bank' ELSE 'all' END AS grain,
           bank, month_start, sum(amount)::DECIMAL(28, 4) AS fees, count(*) AS postings,
           count(DISTINCT book_id) AS books
    FROM (SELECT *, account[length('Expenses:Finance:') + 1:] AS bank,
                 date_trunc('month', entry_date)::DATE AS month_start
          FROM journal_postings WHERE starts_with(account, 'Expenses:Finance:'))
    GROUP BY commodity, ROLLUP (bank, month_start)"""

UNUSUAL_AMOUNTS = """
    SELECT posting_id, amount, typical,
           (quantile_disc(abs(amount - typical), 0.5) OVER (PARTITION BY book_id, payee, commodity))
               ::DECIMAL(18, 4) AS spread
    FROM (SELECT *, quantile_disc(amount, 0.5) OVER same_payee AS typical
          FROM journal_postings
          WHERE amount > 0 AND payee IS NOT NULL
            AND starts_with(account, 'Expenses:') AND NOT starts_with(account, 'Expenses:Finance:')
          WINDOW same_payee AS (PARTITION BY book_id, payee, commodity)
          QUALIFY count(*) OVER same_payee >= 8)
    QUALIFY abs(amount - typical) > 10 * spread AND 2 * abs(amount - typical) > typical"""

RECURRING_PAYMENTS = f"""
    SELECT book_id, acct, payee, currency, count(*) AS payments,
           abs(last(amount ORDER BY completed_at, row_id)) AS last_amount,
           count(*) FILTER (amount <> previous_amount) AS price_changes,
           (max(completed_at) + INTERVAL 1 MONTH)::DATE AS next_due
    FROM (SELECT *, lag(amount) OVER series AS previous_amount,
                 completed_at::DATE - lag(completed_at::DATE) OVER series AS gap
          FROM ({DISTINCT_MOVEMENTS}) WHERE amount < 0 AND payee <> ''
          WINDOW series AS (PARTITION BY book_id, acct, payee, currency ORDER BY completed_at, row_id))
    GROUP BY book_id, acct, payee, currency
    HAVING count(*) >= 4 AND 4 * count(*) FILTER (gap BETWEEN 26 AND 35) >= 3 * count(gap)"""
