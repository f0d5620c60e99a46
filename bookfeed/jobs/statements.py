"""Jobs that store statement data in standalone tables, independent of any journal."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.dates import month_key
from bookfeed.operators.bookings import (
    filter_bookings,
    classify,
    net_amount,
    get_quarantined_input,
)
from bookfeed.operators.joins import skew_safe_join
from bookfeed.operators.payments import (
    PAYMENT_KEYS,
    resolve_payment_states,
    payment_versions,
)
from bookfeed.sinks.periods import KeyedTable
from bookfeed.sinks.run import Run
from bookfeed.sources.exports import Exports, scan_exports
from bookfeed.sources.scan import Scan
from bookfeed.storage import materialize, scratch_scope

_STATEMENT_PARTITIONS = ("layout", "month")


def _build_statements(classified: Scan) -> DataFrame:
    return filter_bookings(classified).select(
        "file_id",
        "row_no",
        "book_id",
        "acct",
        "layout",
        "event_time",
        "entry_date",
        "aux_date",
        "payee",
        net_amount().alias("amount"),
        "fee",
        "balance",
        "currency",
        "csvid",
        month_key("entry_date").alias("month"),
    )


def run_normalize(exports: Exports, run: Run) -> DataFrame:
    """Write the bookings of all layouts to the ``statements`` table, partitioned by layout and month.

    The ``amount`` column is the balance change net of fees. Returns the written rows.
    """
    with scratch_scope(run.spark):
        classified = classify(scan_exports(exports))
        with run.quarantining(**get_quarantined_input(classified)):
            statements = _build_statements(classified).hint(
                "rebalance", *_STATEMENT_PARTITIONS
            )
            return run.store("statements", statements, _STATEMENT_PARTITIONS)


def get_payments_table(run: Run) -> KeyedTable:
    """Return the table that holds the latest known state of each payment."""
    return run.keyed_table("payments", PAYMENT_KEYS)


def merge_payments(versions: DataFrame, run: Run) -> None:
    """Upsert one load of :func:`~bookfeed.operators.payments.payment_versions` into the payments table.

    Each version is stored once in ``payment_versions``, and the payments affected by the load are recomputed from
    their version history. Loads can therefore arrive out of order, overlap or be replayed without double counting.
    """
    versions_table = run.table("payment_versions", by_book=True)
    existing_df = versions_table.read(versions.schema, before=run.load, books=versions)
    existing_df = skew_safe_join(
        existing_df,
        versions.select(*PAYMENT_KEYS).distinct(),
        PAYMENT_KEYS,
        "left_semi",
    )
    new_df = versions_table.append(
        versions.join(existing_df, "row_id", "left_anti"), run.load
    )
    get_payments_table(run).upsert(
        resolve_payment_states(existing_df.unionByName(new_df)), run.load
    )


def run_payment_loads(feed: DataFrame, run: Run) -> DataFrame:
    """Upsert feed rows into the payments table, one load per run and ``received_at`` quarter, and return the table."""
    quarter = F.format_string(
        "%04dQ%d", F.year("received_at"), F.quarter("received_at")
    )
    versions = payment_versions(feed.withColumn("quarter", quarter), "quarter")
    with scratch_scope(run.spark):
        partitioned_df = materialize(
            versions.hint("rebalance", "quarter"), partition_by=["quarter"]
        )
        for (quarter_key,) in sorted(
            partitioned_df.select("quarter").distinct().collect()
        ):
            quarter_df = partitioned_df.filter(F.col("quarter") == quarter_key).drop(
                "quarter"
            )
            merge_payments(quarter_df, replace(run, load=f"{run.load}-{quarter_key}"))
    return get_payments_table(run).current(resolve_payment_states(versions).schema)
