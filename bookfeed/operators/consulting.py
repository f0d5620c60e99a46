"""Journal queries used by a sync: finding missing rows and looking up their payees' counter-accounts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from bookfeed.functions.render import normalize_meta_value
from bookfeed.operators.history import (
    ACCOUNT_PAYEE_KEYS,
    ROW_ID_KEYS,
    book_filter,
    filter_not_in_journal,
    count_lookup_votes,
)
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.pattern_lookup import (
    BOOK_PAYEE_KEYS,
    lookup_by_account_substring,
    lookup_by_pattern,
)
from bookfeed.operators.votes import select_top_account

# When used as an account pattern, this resolves to each file's own account, matched literally.
ACCOUNT_PLACEHOLDER = "{account}"

WRITTEN_ID_KEYS = ("book_id", "written_id")


@dataclass(frozen=True)
class Books:
    """The journals that a sync queries. DataFrames passed to the methods are read more than once, so materialize them.

    Attributes:
        postings: A postings table.
        written_ids: For plain-text journals, the ``book_id`` and ``written_id`` of every id line. These are used
            instead of the postings' ids, because an entry that fails to load has still been booked.
        archived_ids: The ``book_id`` and ``csvid`` of closed postings, which also count as booked.
    """

    postings: DataFrame
    written_ids: DataFrame | None = None
    archived_ids: DataFrame | None = None

    @classmethod
    def of(cls, journal: DataFrame | Books) -> Books:
        """Wrap a postings table in :class:`Books`, or return an existing instance unchanged."""
        return journal if isinstance(journal, Books) else cls(journal)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``csvid`` is not in their book. Duplicates are preserved."""
        book_predicate = book_filter(df)
        if self.archived_ids is not None:
            df = skew_safe_join(
                df,
                self.archived_ids.filter(book_predicate).select(*ROW_ID_KEYS),
                ROW_ID_KEYS,
                "left_anti",
            )
        if self.written_ids is None:
            return filter_not_in_journal(df, self.postings.filter(book_predicate))
        existing_ids = self.written_ids.filter(book_predicate).distinct()
        return skew_safe_join(
            df.withColumn("written_id", normalize_meta_value("csvid")),
            existing_ids,
            WRITTEN_ID_KEYS,
            "left_anti",
        )

    def lookup(self, df: DataFrame, pattern: str | None = None) -> DataFrame:
        """Build the payee lookup for the books, accounts and payees in ``df``.

        By default, history comes from the entries of a row's account and its sub-accounts. If ``pattern`` is given (a
        regular expression or :data:`ACCOUNT_PLACEHOLDER`), it comes from all accounts that contain a case-insensitive match.
        """
        if pattern is None:
            return select_top_account(
                count_lookup_votes(self.postings, df), ACCOUNT_PAYEE_KEYS
            )
        postings = self.postings.filter(book_filter(df))
        if pattern == ACCOUNT_PLACEHOLDER:
            return lookup_by_account_substring(postings, df)
        return skew_safe_join(
            df.select(*ACCOUNT_PAYEE_KEYS).distinct(),
            lookup_by_pattern(postings, pattern),
            BOOK_PAYEE_KEYS,
        )
