"""Sink for monthly CSV files, one per book, account, month and sub-account.

Monthly files are overwritten, never merged: the latest export with records in a month supplies the whole file. The
manifest tracks which exports had records in each month, so a late-arriving older export overwrites nothing.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfeed.functions.dates import month_start
from bookfeed.operators.joins import skew_safe_join
from bookfeed.sinks.commits import CommitLog
from bookfeed.sinks.periods import PeriodSpec, PeriodTable
from bookfeed.sinks.text_files import account_folder, publishing, read_text_files
from bookfeed.sources.exports import chronological_sort_key
from bookfeed.sources.scan import Scan
from bookfeed.storage import materialize, scratch_scope

MONTH_KEYS = ("book_id", "acct", "chunk")
LOCK_TIMEOUT_SECONDS = 1800.0


def _get_monthly_deliveries(scan: Scan) -> DataFrame:
    """Return one row per export and month in which that export has records."""
    monthly_records = scan.records.filter("chunk IS NOT NULL")
    monthly_stats = monthly_records.groupBy(
        *MONTH_KEYS, "received_at", "file_id", "layout"
    ).agg(
        F.count("*").alias("records"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return monthly_stats.withColumn("path", F.concat_ws("/", account_folder(), "chunk"))


def _build_csv_lines(scan: Scan, latest_deliveries: DataFrame) -> DataFrame:
    """Return the header and record lines of each given delivery, with their ``path`` and sort key (``place``)."""
    lines = scan.records.select(
        "file_id",
        "chunk",
        chronological_sort_key(scan.catalog).alias("place"),
        "csv_line",
    )
    records = skew_safe_join(lines, latest_deliveries, ["file_id", "chunk"]).select(
        "path", "place", "csv_line"
    )
    headers = latest_deliveries.join(
        scan.files.select("file_id", "csv_line"), "file_id"
    ).select("path", "csv_line")
    return records.unionByName(headers, allowMissingColumns=True)


@dataclass(frozen=True)
class MonthlyFolder:
    """Manages ``<out>/months/<book>/<account>/<yyyyMM>-<layout><suffix>.csv`` and the ``<out>/manifest`` table."""

    spark: SparkSession
    out: str

    @property
    def _deliveries(self) -> PeriodTable:
        period_spec = PeriodSpec.of_time(month_start(F.col("first_time")))
        return PeriodTable(
            self.spark, f"{self.out}/manifest", period_spec, sorted_by="book_id"
        )

    def update(
        self,
        scan: Scan,
        load: str,
        timeout_seconds: float = LOCK_TIMEOUT_SECONDS,
        records_per_part: int | None = None,
    ) -> None:
        """Write the months for which a scanned export is the latest so far, leaving all others unchanged.

        The scan must be materialized with its CSV lines. The files are rolled back unless the manifest load is
        committed after them, so a failed run changes neither the files nor the manifest. If the process is killed,
        rerun the same load to complete it.

        Concurrent runs publish under a lock, so an older export never overwrites a newer one. After waiting
        ``timeout_seconds``, a run raises :class:`~bookfeed.sinks.commits.ConcurrentLoadError` without making changes.

        If ``records_per_part`` is set, each month is sorted and written in parallel, in parts of at most that size.
        """
        part_index = (
            F.call_function("div", F.col("place"), F.lit(records_per_part))
            if records_per_part
            else None
        )
        with CommitLog(self.spark, self._deliveries.path).turn(
            load, timeout_seconds
        ), scratch_scope(self.spark):
            if load in self._deliveries.loads():
                return
            flagged_deliveries = materialize(
                self._decide(materialize(_get_monthly_deliveries(scan)))
            )
            csv_lines = _build_csv_lines(
                scan,
                flagged_deliveries.filter("written").select("file_id", "chunk", "path"),
            )
            with publishing(
                csv_lines,
                f"{self.out}/months",
                [F.asc_nulls_first("place")],
                "csv_line",
                part_index,
            ):
                self._record(flagged_deliveries, load)

    def _decide(self, new_deliveries: DataFrame) -> DataFrame:
        """Add ``written`` (whether the delivery is its month's latest) and ``previous`` (the latest stored delivery)."""
        stored_deliveries = self._deliveries.near(new_deliveries, new_deliveries.schema)
        prior_deliveries = skew_safe_join(
            stored_deliveries,
            new_deliveries.select(*MONTH_KEYS).distinct(),
            MONTH_KEYS,
            "left_semi",
        ).withColumn("old", F.lit(True))
        delivery = F.struct("received_at", "file_id", "records")
        agg_exprs = F.max(delivery).alias("latest"), F.max(
            F.when(F.col("old"), delivery)
        ).alias("previous")
        latest_by_month = (
            new_deliveries.unionByName(prior_deliveries, allowMissingColumns=True)
            .groupBy(*MONTH_KEYS)
            .agg(*agg_exprs)
        )
        joined_df = skew_safe_join(new_deliveries, latest_by_month, MONTH_KEYS)
        return joined_df.withColumn(
            "written", F.col("file_id") == F.col("latest.file_id")
        ).drop("latest")

    def _record(self, flagged_deliveries: DataFrame, load: str) -> None:
        self._deliveries.append(flagged_deliveries, load)

    def written_by(self, load: str) -> DataFrame:
        """Return the files written by ``load``, even if since overwritten, with details of the files they replaced."""
        previous_cols = (
            F.col("previous")[name].alias(f"previous_{name}")
            for name in ("file_id", "records")
        )
        return (
            self._deliveries.read_load(load)
            .filter("written")
            .select(*MONTH_KEYS, "path", "file_id", "records", *previous_cols)
        )

    def manifest(self) -> DataFrame:
        """Return one row per monthly file: its ``path``, source export, and the number of exports it ``replaced``."""
        details = F.struct(
            "received_at",
            "file_id",
            "layout",
            "path",
            "records",
            "first_time",
            "last_time",
        )
        return (
            self._deliveries.read()
            .groupBy(*MONTH_KEYS)
            .agg(
                F.max(details).alias("winner"),
                (F.count_distinct("file_id") - 1).alias("replaced"),
            )
            .select(*MONTH_KEYS, "winner.*", "replaced")
        )

    def read_files(self) -> DataFrame:
        """Return the manifest with each monthly file's current contents in ``body``."""
        return read_text_files(self.manifest(), f"{self.out}/months")
