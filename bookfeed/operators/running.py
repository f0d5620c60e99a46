"""Skew-resistant running aggregates that split each group across tasks.

A window partitioned by account sorts a hot account in a single task. Here each group is split into *blocks*
of consecutive rows and each block is pre-aggregated. A window over those few partial aggregates computes each
block's *carry*, the aggregate of all preceding blocks, which is prepended as a seed row to the block's own window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bookfeed.functions.text import ColumnOrName, as_column
from bookfeed.storage import materialize

ROWS_PER_BLOCK = 2**16
ROWS_PER_TASK = 2**18

_BLOCK = "_block"
_CARRY = "_carry"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """Specification of a running aggregate over ``value``.

    ``merge`` must give the same result when applied to its own partial aggregates, as ``F.sum``, ``F.min`` and
    ``F.max`` do. If ``include_current`` is false, only preceding rows are aggregated and the first row gets null.
    """

    merge: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    include_current: bool = True


def previous(order: Sequence[str], *payload: str) -> RunningAggregate:
    """Return a lag aggregate: a struct of the previous row's order and payload. The order must be ascending and unique."""
    return RunningAggregate(F.max, F.struct(*order, *payload), include_current=False)


def row_number() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within each group."""
    return RunningAggregate(F.sum, F.lit(1))


def id_block(id_column: ColumnOrName) -> Column:
    """Return the block number for rows ordered by a sequential id such as ``posting_id``."""
    return F.shiftright(id_column, ROWS_PER_BLOCK.bit_length() - 1)


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return a partition count for materialized rows that averages at most :data:`ROWS_PER_TASK` and uses all cores.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory needed to sort repetitive rows.
    """
    return max(
        rows.count() // ROWS_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _window_aggregates(
    window: WindowSpec, aggregates: Mapping[str, RunningAggregate]
) -> dict[str, Column]:
    return {
        name: agg.merge(name).over(
            window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.include_current else -1
            )
        )
        for name, agg in aggregates.items()
    }


def _with_aggregate_inputs(
    rows: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    return rows.withColumns(
        {name: as_column(agg.value) for name, agg in aggregates.items()}
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    num_partitions: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``keys`` and ordered by ``order``.

    ``block`` must be non-decreasing in that order. ``num_partitions`` applies to each sort; by default Spark decides.
    """

    def maybe_repartition(df: DataFrame, *columns: str) -> DataFrame:
        return (
            df.repartition(num_partitions, *columns)
            if num_partitions and columns
            else df
        )

    rows = _with_aggregate_inputs(rows.withColumn(_BLOCK, block), aggregates)
    agg_exprs = (agg.merge(name).alias(name) for name, agg in aggregates.items())
    block_partials = (
        maybe_repartition(rows, *keys, _BLOCK).groupBy(*keys, _BLOCK).agg(*agg_exprs)
    )
    carry_aggregates = {
        name: replace(agg, include_current=False) for name, agg in aggregates.items()
    }
    carries = maybe_repartition(block_partials, *keys).withColumns(
        {
            _CARRY: F.lit(True),
            **_window_aggregates(
                Window.partitionBy(*keys).orderBy(_BLOCK), carry_aggregates
            ),
        }
    )

    seeded = rows.unionByName(
        carries.dropna(how="all", subset=list(aggregates)), allowMissingColumns=True
    )
    seeded = maybe_repartition(seeded, *keys, _BLOCK)
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(
        F.asc_nulls_last(_CARRY), *order
    )
    return (
        seeded.withColumns(_window_aggregates(block_window, aggregates))
        .filter(F.isnull(_CARRY))
        .drop(_BLOCK, _CARRY)
    )


def with_running_in_any_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Apply :func:`with_running_aggregates` for an ordering that has no natural block column.

    The rows are range-partitioned into blocks of even size, and materialized so that the sampled boundaries stay fixed.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            _BLOCK, F.spark_partition_id()
        )
    )
    return with_running_aggregates(
        partitioned, keys, order, F.col(_BLOCK), **aggregates
    )
