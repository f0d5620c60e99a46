"""DuckDB SQL equivalents of the queries in :mod:`bookfeed.plans.payees`."""

from bookfeed.plans.common_sql import (
    IS_CHOSEN_EXPENSE,
    IS_OWN_ACCOUNT,
    POSTINGS_WITH_CSVID,
    normalize_payee_sql,
    most_frequent_account_sql,
    related_postings_sql,
)
from bookfeed.plans.feed_sql import BOOKED_ROWS, PENDING_ENTRIES

SYNCED_IDS = f"""
    SELECT book_id, csvid, count(*) AS postings, min(posting_id) AS first_posting_id
    FROM ({POSTINGS_WITH_CSVID}) WHERE csvid IS NOT NULL GROUP BY ALL"""

_OWN_ACCOUNTS = f"SELECT DISTINCT book_id, account AS acct FROM journal_postings WHERE {IS_OWN_ACCOUNT}"

RELATED_POSTINGS = (
    f"SELECT * EXCLUDE (xact_id) FROM ({related_postings_sql(_OWN_ACCOUNTS)})"
)

PAYEE_LOOKUP = most_frequent_account_sql(
    f"FROM ({RELATED_POSTINGS}) WHERE payee IS NOT NULL", "book_id, acct, payee"
)

PAYEE_LOOKUP_BY_PATTERN = most_frequent_account_sql(
    """
    SELECT *, regexp_matches(translate(account, 'ACEGHIKNSV', 'aceghiknsv'), 'checking|savings') AS matches
    FROM journal_postings
    QUALIFY bool_or(matches) OVER (PARTITION BY book_id, xact_id) AND NOT matches AND payee IS NOT NULL""",
    "book_id, payee",
)

_FIELD = r'"((?:[^"\\]|\\.)*)"'

RELATED_REPORT_LOOKUP = most_frequent_account_sql(
    rf"""
    SELECT *, regexp_replace(fields[3], '(?s)\\(.)', '\1', 'g') AS payee,
           regexp_replace(fields[4], '(?s)\\(.)', '\1', 'g') AS account
    FROM (SELECT *, regexp_extract_all(line_text, '(?s){_FIELD}', 1) AS fields FROM related_lines)
    WHERE regexp_full_match(line_text, '(?s){_FIELD}(,{_FIELD}){{7}}')""",
    "book_id, acct, payee",
    order="line_id",
)

LOOKUP_BACKTEST = f"""
    WITH places AS (
        SELECT book_id, xact_id, min(posting_id) AS place FROM journal_postings GROUP BY ALL
    ), synced AS (
        SELECT posting_id, book_id, xact_id, account AS acct, payee, place
        FROM ({POSTINGS_WITH_CSVID}) JOIN places USING (book_id, xact_id)
        WHERE csvid IS NOT NULL AND payee IS NOT NULL
    ), related AS (
        FROM ({related_postings_sql("SELECT DISTINCT book_id, acct FROM synced")}) JOIN places USING (book_id, xact_id)
    ), actuals AS (
        SELECT s.posting_id, arg_min(r.account, r.posting_id) AS actual
        FROM synced s JOIN related r USING (book_id, xact_id, acct) GROUP BY ALL
    ), earlier AS (
        SELECT s.posting_id, r.account, r.posting_id AS ballot_id
        FROM synced s JOIN related r USING (book_id, acct, payee) WHERE r.place < s.place
    )
    SELECT posting_id, coalesce(counter_account, 'Expenses:Misc') AS predicted, actual,
           coalesce(total, 0) AS history, predicted = actual AS correct
    FROM actuals LEFT JOIN ({most_frequent_account_sql("FROM earlier", "posting_id", "ballot_id")}) USING (posting_id)"""

LOOKUP_DRIFT = f"""
    WITH ballots AS (
        SELECT *, first_value(account) OVER backwards AS recent_account,
               min(account) OVER backwards = max(account) OVER backwards AS in_streak
        FROM ({RELATED_POSTINGS})
        WINDOW backwards AS (PARTITION BY book_id, acct, payee ORDER BY posting_id DESC)
    )
    SELECT book_id, acct, payee, counter_account, recent_account, count(*) AS streak,
           min(posting_id) AS since_posting_id
    FROM ballots JOIN ({PAYEE_LOOKUP}) USING (book_id, acct, payee)
    WHERE in_streak AND recent_account <> counter_account
    GROUP BY ALL HAVING count(*) >= 3"""

_FOLDED_EXPENSES = f"SELECT *, {normalize_payee_sql('payee')} AS folded_payee FROM journal_postings WHERE {IS_CHOSEN_EXPENSE}"

SHARED_PAYEE_SUGGESTIONS = f"""
    SELECT folded_payee, counter_account AS suggested_account, count(*) AS agreeing,
           (sum(count(*)) OVER (PARTITION BY folded_payee))::BIGINT AS books
    FROM ({most_frequent_account_sql(_FOLDED_EXPENSES, "book_id, folded_payee")})
    WHERE folded_payee <> '' GROUP BY folded_payee, counter_account
    QUALIFY books >= 3 AND row_number() OVER (PARTITION BY folded_payee ORDER BY count(*) DESC, counter_account) = 1"""

UNKNOWN_PAYEE_BACKLOG = f"""
    SELECT book_id,
           (row_number() OVER (PARTITION BY book_id ORDER BY entries DESC, last_date DESC, payee))::INT AS place,
           payee, entries, first_date, last_date
    FROM (SELECT book_id, payee, count(DISTINCT csvid) AS entries, min(entry_date) AS first_date,
                 max(entry_date) AS last_date
          FROM ({PENDING_ENTRIES}) WHERE counter_account = 'Expenses:Misc' GROUP BY ALL)
    QUALIFY place <= 10"""

ALL_SIMILAR_PAYEES = f"""
    WITH known AS (
        SELECT DISTINCT book_id, payee FROM journal_postings WHERE payee IS NOT NULL
    ), unseen AS (
        SELECT book_id, payee FROM ({BOOKED_ROWS}) EXCEPT FROM known
    ), grams AS (
        SELECT payee, list_distinct(list_transform(range(1, length(form) - 1), lambda i: form[i:i + 2])) AS grams
        FROM (SELECT payee, {normalize_payee_sql("payee")} AS form FROM (SELECT payee FROM known UNION SELECT payee FROM unseen))
    )
    SELECT book_id, a.payee, b.payee AS known_payee,
           len(list_intersect(a.grams, b.grams)) / greatest(len(list_distinct(a.grams || b.grams)), 1) AS similarity
    FROM (FROM unseen JOIN grams USING (payee)) a JOIN (FROM known JOIN grams USING (payee)) b USING (book_id)
    WHERE similarity >= 0.5"""
