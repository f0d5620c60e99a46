"""Shared SQL fragments for the ``*_sql`` modules.

Those modules are reference implementations of the queries in plain DuckDB SQL, using whole-group windows and
pairwise joins. They provide the expected results for the tests and are never run on Spark.
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def parse_us_number_sql(expr: str) -> str:
    """Return SQL that parses a US-formatted number, or yields null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d{{1,11}}(\.\d{{1,4}})?') THEN {expr}::DECIMAL(18, 4) END"


def feed_time(expr: str) -> str:
    """Return SQL that parses a feed timestamp, or yields null if it is invalid."""
    return rf"""
        CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d?-\d\d? +\d\d?:\d\d?:\d\d?') AND {expr} NOT LIKE '0000%'
             THEN try_strptime(regexp_replace({expr}, ' +', ' '), '%Y-%m-%d %H:%M:%S') END"""


def normalize_payee_sql(payee: str) -> str:
    """Return SQL that lowercases a payee's ASCII letters, removes digits, and collapses and trims whitespace."""
    lowered = f"translate({payee}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', 'abcdefghijklmnopqrstuvwxyz')"
    return f"trim(regexp_replace({lowered}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def is_on(account: str, parent: str) -> str:
    """Return a SQL predicate that is true if ``account`` is ``parent`` or one of its subaccounts."""
    return f"({account} = {parent} OR starts_with({account}, {parent} || ':'))"


def most_frequent_account_sql(
    source_sql: str, keys: str, order: str = "posting_id"
) -> str:
    """Return SQL for each group's most frequent account, breaking ties by first occurrence."""
    return f"""
    SELECT {keys}, account AS counter_account, count(*) AS votes,
           (sum(count(*)) OVER (PARTITION BY {keys}))::BIGINT AS total
    FROM ({source_sql}) GROUP BY {keys}, account
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, min({order})) = 1"""


def related_postings_sql(accounts_sql: str) -> str:
    """Return SQL for the postings on other accounts in entries that post to ``acct`` or its subaccounts."""
    return f"""
    SELECT touched.acct, p.posting_id, p.book_id, p.xact_id, p.payee, p.account, p.amount
    FROM (SELECT DISTINCT a.book_id, a.acct, own.xact_id
          FROM ({accounts_sql}) a
          JOIN journal_postings own ON own.book_id = a.book_id AND {is_on("own.account", "a.acct")}) touched
    JOIN journal_postings p USING (book_id, xact_id)
    WHERE NOT {is_on("p.account", "touched.acct")}"""


IS_OWN_ACCOUNT = (
    "(starts_with(account, 'Assets:') OR starts_with(account, 'Liabilities:'))"
)
IS_CHOSEN_EXPENSE = (
    "(starts_with(account, 'Expenses:') AND account <> 'Expenses:Misc'"
    " AND NOT starts_with(account, 'Expenses:Finance:'))"
)

POSTINGS_WITH_CSVID = """
    SELECT *, list_filter(meta, lambda item: item.tag = 'csvid' AND item.val IS NOT NULL)[-1].val AS csvid
    FROM journal_postings"""
