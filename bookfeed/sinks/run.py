"""Output tables and bad-input handling for a single job run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookfeed.background import in_background
from bookfeed.sinks.periods import PeriodSpec, KeyedTable, PeriodTable
from bookfeed.sinks.tables import StoredTable, validate_load_name
from bookfeed.storage import glob_paths, new_checkpoint_path

logger = logging.getLogger(__name__)


class BadInputError(ValueError):
    """Raised in strict mode for a file or record that would otherwise only be quarantined."""


@dataclass(frozen=True)
class Run:
    """A single run of a job.

    Attributes:
        out: The job's output folder, which can be shared by any number of runs.
        load: The run's name and idempotency key. Retrying an interrupted run under the same name completes it
            without duplicates. Different input, or another job in the same folder, therefore needs a new name.
        strict: Fail on bad input instead of skipping it.
    """

    spark: SparkSession
    out: str
    load: str
    strict: bool = False

    def __post_init__(self) -> None:
        validate_load_name(self.load)

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        out: str | None = None,
        load: str | None = None,
        strict: bool = False,
    ) -> Run:
        """Create a run, defaulting to a new output folder on shared storage and a UTC timestamp as the load name."""
        load_name = load or datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
        return cls(
            spark,
            (out or new_checkpoint_path(spark, "output")).rstrip("/"),
            load_name,
            strict,
        )

    def table(self, name: str, by_book: bool = False) -> StoredTable:
        """Return an append-only table in the output folder."""
        return StoredTable(self.spark, f"{self.out}/{name}", by_book=by_book)

    def period_table(
        self, name: str, period_spec: PeriodSpec, sorted_by: str | None = None
    ) -> PeriodTable:
        """Return an append-only table in the output folder, partitioned by event time or a counter."""
        return PeriodTable(
            self.spark, f"{self.out}/{name}", period_spec, sorted_by=sorted_by
        )

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table in the output folder with one current row per key. ``keys`` must include ``book_id``."""
        return KeyedTable(self.spark, f"{self.out}/{name}", PeriodSpec.of_books(), keys)

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to a table as this run's load, and return the stored rows."""
        return self.table(name).append(df, self.load, partition_by)

    def storing(self, **tables: DataFrame) -> AbstractContextManager[None]:
        """Write tables with no downstream dependencies in the background while the ``with`` block runs."""
        return in_background(
            self.spark, (partial(self.store, name, df) for name, df in tables.items())
        )

    def report(self, metrics_df: DataFrame) -> None:
        """Write one row of run metrics to the ``report`` table and log it."""
        logger.info(
            "Report of run %s: %s",
            self.load,
            self.store("report", metrics_df).first().asDict(),
        )

    def earlier(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the rows that previous runs wrote to a table, using the schema of ``template_df``."""
        return self.table(name).read(template_df.schema, before=self.load)

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Write invalid input to ``quarantine/<name>``. In strict mode, raise if there is any."""
        # Only very large files need a bigint row_no, but always cast it to keep the schema consistent across loads.
        stored_df = self.store(f"quarantine/{name}", _cast_row_no("bigint", df))
        if self.strict and (sample_row := stored_df.first()):
            raise BadInputError(
                f"bad {name}, all listed in {self.out}/quarantine/{name}, such as {sample_row.asDict()}"
            )
        return _cast_row_no(dict(df.dtypes).get("row_no"), stored_df)

    def quarantining(self, **tables: DataFrame) -> AbstractContextManager[None]:
        """Quarantine tables while the ``with`` block runs. Strict mode does so first and may raise before the block."""
        if not self.strict:
            return in_background(
                self.spark,
                (partial(self.quarantine, name, df) for name, df in tables.items()),
            )
        for name, df in tables.items():
            self.quarantine(name, df)
        return nullcontext()

    def quarantined(self) -> dict[str, int]:
        """Return the number of rows this run wrote to each quarantine table, omitting zero counts."""
        names = (
            path.rpartition("/")[2]
            for path in glob_paths(self.spark, f"{self.out}/quarantine/*")
        )
        tables = {name: self.table(f"quarantine/{name}") for name in names}
        quarantined_dfs = {
            name: table.read_load(self.load)
            for name, table in tables.items()
            if self.load in table.loads()
        }
        return {
            name: count for name, df in quarantined_dfs.items() if (count := df.count())
        }


def _cast_row_no(data_type: str | None, df: DataFrame) -> DataFrame:
    return (
        df.withColumn("row_no", df["row_no"].cast(data_type))
        if "row_no" in df.columns
        else df
    )
