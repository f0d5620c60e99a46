"""Close the books: archive old entries and replace them with opening balances, keeping the state that syncs need."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfeed.functions.numbers import sum_money
from bookfeed.operators.closing import (
    IS_OPENING,
    compact_history,
    build_opening_postings,
    with_is_closed,
)
from bookfeed.operators.consulting import Books
from bookfeed.operators.history import filter_synced_postings
from bookfeed.operators.journal_audit import BALANCE_KEYS
from bookfeed.sinks.run import Run
from bookfeed.sinks.tables import StoredTable
from bookfeed.storage import materialize, scratch_scope


@dataclass(frozen=True)
class ClosedJournal:
    """Reader for the tables that :func:`run_closing` writes under ``out``."""

    spark: SparkSession
    out: str

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.out}/{name}")

    def live(self) -> DataFrame:
        """Return the journal after the latest closing. ``is_opening`` flags the postings of opening entries."""
        return self._table("live").latest()

    def archive(self) -> DataFrame:
        """Return the original postings of all closed entries."""
        return self._table("archive").read()

    def books(self) -> Books:
        """Return books that give a sync the same lookup results as the full journal, without reading the archive."""
        postings = self.live().unionByName(
            self._table("carried_history").read(), allowMissingColumns=True
        )
        return Books(postings, archived_ids=self._table("carried_ids").read())

    def summary(self) -> DataFrame:
        """Return the ``archived``, ``kept`` and ``carried_ids`` counts and the balances per account and commodity."""
        is_opening, one = F.col(IS_OPENING), F.lit(1)
        live_columns = {
            "kept": F.when(~is_opening, one),
            "opening": F.when(is_opening, F.col("amount")),
        }
        combined_df = (
            self.live()
            .withColumns(live_columns)
            .select(*BALANCE_KEYS, *live_columns, "amount")
        )
        carried_ids = self._table("carried_ids").read().distinct()
        for name, df in {
            "archived": self.archive(),
            "carried_ids": carried_ids,
        }.items():
            combined_df = combined_df.unionByName(
                df.select(*BALANCE_KEYS, one.alias(name)), allowMissingColumns=True
            )
        return combined_df.groupBy(*BALANCE_KEYS).agg(
            F.count("archived").alias("archived"),
            F.count("kept").alias("kept"),
            sum_money("opening").alias("opening"),
            F.count("carried_ids").alias("carried_ids"),
            sum_money("amount").alias("closing"),
        )


def run_closing(journal: DataFrame, cutoff: date, run: Run) -> ClosedJournal:
    """Archive the entries whose postings are all dated before ``cutoff``, and write the rest as the live journal.

    The input journal isn't modified. For a later cutoff, pass either the full journal or the live journal plus any
    entries added since. Previous opening entries are rolled into the new ones, and nothing is archived twice.

    Loads are named after the cutoff and the live journal is committed last, so the job is idempotent: rerunning with
    the same cutoff resumes an interrupted run and is otherwise a no-op. A new cutoff earlier than the latest one
    raises ``ValueError``.
    """
    run, closed_journal = replace(run, load=f"before-{cutoff}"), ClosedJournal(
        run.spark, run.out
    )
    committed_loads = run.table("live").loads()
    if run.load in committed_loads:
        return closed_journal
    if run.load < max(committed_loads, default=""):
        raise ValueError(
            f"the books in {run.out} are closed {max(committed_loads).replace('-', ' ', 1)} already"
        )

    postings = (
        journal
        if IS_OPENING in journal.columns
        else journal.withColumn(IS_OPENING, F.lit(False))
    )
    with scratch_scope(run.spark):
        flagged_df = materialize(
            with_is_closed(postings.fillna(False, [IS_OPENING]), cutoff)
        )
        closed_df, live_df = (
            flagged_df.filter(F.col("is_closed") == flag).drop("is_closed")
            for flag in (True, False)
        )
        archived_df = closed_df.filter(~F.col(IS_OPENING)).drop(IS_OPENING)
        if committed_loads:
            existing_df = run.table("archive").read(before=run.load)
            archived_df = materialize(
                archived_df.to(existing_df.schema).join(
                    existing_df, "posting_id", "left_anti"
                )
            )
        carried_ids = (
            filter_synced_postings(archived_df)
            .select(*BALANCE_KEYS, "csvid")
            .distinct()
        )
        with run.storing(
            archive=archived_df,
            carried_ids=carried_ids,
            carried_history=compact_history(archived_df),
        ):
            min_ids = (
                flagged_df.agg(F.min("posting_id"), F.min("xact_id")).fillna(0).first()
            )
            opening_df = build_opening_postings(closed_df, cutoff, min_ids)
        run.store("live", live_df.unionByName(opening_df, allowMissingColumns=True))
    return closed_journal
