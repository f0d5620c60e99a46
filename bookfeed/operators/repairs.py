"""Journal corrections. Each function returns the postings to update; applying the updates is idempotent."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.accounts import PLACEHOLDER_ACCOUNT, is_categorized_expense
from bookfeed.functions.identity import digest
from bookfeed.layouts import Catalog, Layout, Record
from bookfeed.operators.bookings import filter_bookings, classify
from bookfeed.operators.feed import with_identity_columns
from bookfeed.operators.history import (
    ROW_ID_KEYS,
    filter_synced_postings,
    with_journal_count,
)
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.votes import most_frequent_account
from bookfeed.sources.exports import Exports, raw_cell, scan_exports

# Legacy runs hashed unnormalized numbers ("raw") or read empty cells as "nan". The current id kind comes first.
ID_KINDS = ("current", "raw", "nan")
MISSING_CELL = "nan"


def find_id_migrations(feed: DataFrame, journal: DataFrame) -> DataFrame:
    """Find postings whose csvid hashes a feed row's unnormalized numbers, with the ``new_id`` that a sync expects.

    Ids that are also some row's typed id are skipped, since migrating them would cause that row to be synced again.
    """
    ids = with_identity_columns(feed).select(
        "book_id",
        "row_id",
        "typed_id",
        F.posexplode(F.array("raw_id", "typed_id")).alias("is_typed", "csvid"),
    )
    id_mapping = ids.groupBy(*ROW_ID_KEYS).agg(
        F.max("is_typed").alias("is_typed"),
        F.min_by("typed_id", "row_id").alias("new_id"),
    )
    migrations = skew_safe_join(
        filter_synced_postings(journal), id_mapping.filter("is_typed = 0"), ROW_ID_KEYS
    )
    return migrations.select(
        "posting_id", "book_id", F.col("csvid").alias("old_id"), "new_id"
    )


def _get_hash_columns(layout: Layout) -> list[Column] | None:
    return layout.rule(Record(layout.headers)).hashed


def _with_legacy_ids(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``raw_id`` and ``nan_id`` by applying each layout's rule to the cells as legacy runs parsed them."""
    raw_fields = catalog.case(
        lambda layout: F.array(*(raw_cell(layout, header) for header in layout.headers))
    )
    nan_fields = F.transform(
        "plain_fields", lambda cell: F.when(cell != "", cell).otherwise(MISSING_CELL)
    )
    hash_inputs = catalog.case(lambda layout: F.array(*_get_hash_columns(layout)))
    rows = rows.withColumnRenamed("fields", "plain_fields")
    for name, fields in {"raw_id": raw_fields, "nan_id": nan_fields}.items():
        rows = (
            rows.withColumn("fields", fields)
            .withColumn(name, hash_inputs)
            .withColumn(name, digest(F.col(name)))
        )
    return rows.drop("fields").withColumnRenamed("plain_fields", "fields")


def find_export_id_migrations(exports: Exports, journal: DataFrame) -> DataFrame:
    """Return each exported booking's possible ``old_id`` values, with ``kind``, ``new_id`` and ``postings`` count.

    Ids that are also some booking's current id are skipped, since migrating them would sync that booking again.
    """
    hash_catalog = Catalog(
        tuple(
            layout
            for layout in exports.catalog.exported_as()
            if _get_hash_columns(layout)
        )
    )
    exports = replace(
        exports,
        files=exports.files.filter(F.col("layout").isin(*hash_catalog.names)),
        catalog=hash_catalog,
    )
    bookings = filter_bookings(
        classify(scan_exports(exports).transform(_with_legacy_ids))
    ).withColumnRenamed("csvid", "new_id")
    ids = bookings.select(
        "*", F.posexplode(F.array("new_id", "raw_id", "nan_id")).alias("kind", "csvid")
    )
    id_mapping = ids.groupBy(*ROW_ID_KEYS).agg(
        F.min("kind").alias("newest_kind"),
        F.min(F.struct("file_id", "row_no", "kind", "new_id")).alias("first"),
    )
    return with_journal_count(id_mapping.filter("newest_kind > 0"), journal).select(
        "book_id",
        F.col("csvid").alias("old_id"),
        "first.new_id",
        F.get(F.lit(list(ID_KINDS)), F.col("first.kind")).alias("kind"),
        F.col("in_journal").alias("postings"),
    )


def suggest_recategorizations(journal: DataFrame) -> DataFrame:
    """Suggest a ``new_account`` for placeholder postings: the payee's most frequent account in the same book."""
    keys = ["book_id", "payee"]
    with_payee = journal.filter(F.isnotnull("payee"))
    categorized = with_payee.filter(
        is_categorized_expense("account") | F.col("account").startswith("Income:")
    )
    suggestions = skew_safe_join(
        with_payee.filter(F.col("account") == PLACEHOLDER_ACCOUNT),
        most_frequent_account(categorized, keys),
        keys,
    )
    return suggestions.select(
        "posting_id", F.col("counter_account").alias("new_account"), "votes", "total"
    )
