"""DuckDB SQL reference implementations of the queries in :mod:`bookfeed.plans.feed`."""

from bookfeed.plans.common_sql import (
    POSTINGS_WITH_CSVID,
    feed_time,
    most_frequent_account_sql,
    related_postings_sql,
    parse_us_number_sql,
)


def _row_hash_sql(cells: str) -> str:
    escaped = r"""coalesce(array_to_string(list_transform(regexp_extract_all(cell, '(?s).'), lambda c: CASE
        WHEN c = '\' THEN '\\' WHEN c = chr(9) THEN '\t' WHEN c = chr(10) THEN '\n' WHEN c = chr(13) THEN '\r'
        WHEN regexp_matches(c, '[\pL\pM\pN\pP\pS ]') THEN c
        WHEN unicode(c) < 256 THEN printf('\x%02x', unicode(c))
        WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
        ELSE printf('\U%08x', unicode(c)) END), ''), '')"""
    cell_repr = rf"""CASE WHEN contains(cell, '''') AND NOT contains(cell, '"') THEN '"' || {escaped} || '"'
        ELSE '''' || replace({escaped}, '''', '\''') || '''' END"""
    return f"md5('(' || array_to_string(list_transform([{cells}], lambda cell: {cell_repr}), ', ') || ')')"


def _normalize_number_sql(cell: str) -> str:
    return rf"""CASE
        WHEN bool_and(regexp_full_match({cell}, '[+-]?\d{{1,11}}')) OVER (PARTITION BY file_id)
            THEN TRY_CAST({cell} AS BIGINT)::VARCHAR
        WHEN {parse_us_number_sql(cell)} IS NOT NULL THEN TRY_CAST({cell} AS DOUBLE)::VARCHAR
        ELSE {cell} END"""


FEED_ROWS = r"""
    SELECT *, regexp_replace(regexp_replace(description, '^(From |To |Payment from )', ''),
                             '^Net interest paid to [^\n]*', 'Net interest paid') AS payee
    FROM (SELECT DISTINCT row_id, file_id, book_id, acct, received_at,
                 coalesce(COLUMNS(* EXCLUDE (row_id, file_id, book_id, acct, received_at)), '')
          FROM statement_rows)"""

ROW_IDENTITY = f"""
    SELECT row_id, payee,
           {_row_hash_sql("product, started, completed, payee, amount, fee, currency, txn_state, balance")} AS raw_id,
           {_row_hash_sql("product, started, completed, payee, amount2, fee2, currency, txn_state, balance2")} AS typed_id
    FROM (SELECT *, {_normalize_number_sql("amount")} AS amount2, {_normalize_number_sql("fee")} AS fee2, {_normalize_number_sql("balance")} AS balance2
          FROM ({FEED_ROWS}))"""

_TYPED_ROWS = f"""
    SELECT *, CASE
        WHEN leaf NOT IN ('Checking', 'Savings') THEN 'bad_account'
        WHEN product <> if(leaf = 'Checking', 'Current', 'Deposit') THEN 'other_product'
        WHEN txn_state IN ('PENDING', 'REVERTED') THEN 'not_final'
        WHEN started_at IS NULL OR completed_at IS NULL THEN 'bad_date'
        WHEN amount IS NULL OR fee IS NULL OR balance IS NULL THEN 'bad_amount'
        ELSE 'booked' END AS status
    FROM (SELECT * REPLACE ({parse_us_number_sql("amount")} AS amount, {parse_us_number_sql("fee")} AS fee,
                            {parse_us_number_sql("balance")} AS balance),
                 {feed_time("started")} AS started_at, {feed_time("completed")} AS completed_at,
                 string_split(acct, ':')[-1] AS leaf
          FROM ({FEED_ROWS}))"""

BOOKED_ROWS = f"SELECT * FROM ({_TYPED_ROWS}) WHERE status = 'booked'"

CLEAN_STATEMENT_ROWS = f"""
    SELECT row_id, status, started_at, completed_at, payee, amount, fee, balance, currency FROM ({_TYPED_ROWS})"""

MOVEMENT = (
    "book_id, acct, started_at, completed_at, payee, amount, fee, currency, balance"
)

DISTINCT_MOVEMENTS = f"""
    SELECT min(row_id) AS row_id, {MOVEMENT}, count(*) AS copies, count(DISTINCT file_id) AS files
    FROM ({BOOKED_ROWS}) GROUP BY {MOVEMENT}"""

_FEED_LOOKUP = most_frequent_account_sql(
    related_postings_sql("SELECT DISTINCT book_id, acct FROM statement_rows"),
    "book_id, acct, payee",
)

PENDING_ENTRIES = f"""
    SELECT r.*, typed_id AS csvid, started_at::DATE AS entry_date, lookup.votes IS NOT NULL AS has_history,
           coalesce(lookup.counter_account, 'Expenses:Misc') AS counter_account
    FROM ({BOOKED_ROWS}) r
    JOIN (SELECT row_id, typed_id FROM ({ROW_IDENTITY})) USING (row_id)
    LEFT JOIN ({_FEED_LOOKUP}) lookup USING (book_id, acct, payee)
    WHERE NOT EXISTS (FROM ({POSTINGS_WITH_CSVID}) p WHERE p.book_id = r.book_id AND p.csvid = typed_id)"""

PENDING_POSTINGS = f"""
    SELECT row_id, pos, entry_date, nullif(completed_at::DATE, entry_date) AS aux_date,
           txn_state = 'COMPLETED' AS cleared, payee,
           [counter_account, acct, 'Expenses:Finance:Revolut'][pos + 1] AS account,
           [-amount, amount - fee, fee][pos + 1]::DECIMAL(18, 4) AS amount,
           currency, if(pos = 1, balance, NULL) AS asserted, if(pos = 1, csvid, NULL) AS csvid
    FROM (SELECT *, unnest(if(fee > 0, [0, 1, 2], [0, 1])) AS pos FROM ({PENDING_ENTRIES}))"""

STATEMENT_STATE_UPSERT = f"""
    SELECT row_id, book_id, acct, txn_state, amount, count(*) OVER payment AS versions,
           bool_or(txn_state = 'PENDING') OVER payment AS was_pending
    FROM ({FEED_ROWS})
    WINDOW payment AS (PARTITION BY book_id, acct, product, started, description, currency)
    QUALIFY row_number() OVER (payment ORDER BY txn_state = 'PENDING', row_id DESC) = 1"""
