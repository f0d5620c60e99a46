"""Transformations that process rows one at a time as dictionaries, e.g. for large rows of packed vectors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookfeed.llm.runtime import Batches, map_batches

Record = dict[str, Any]

_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def map_to_records(
    df: DataFrame, function: Callable[[Batches], Iterator[Record]], schema: str
) -> DataFrame:
    """Apply a function that reads a partition's batches and yields rows as dictionaries. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_batches(
        df, _records_to_batches, schema, records_of=function, arrow_schema=arrow_schema
    )


def _records_to_batches(
    batches: Batches,
    records_of: Callable[[Batches], Iterator[Record]],
    arrow_schema: pa.Schema,
) -> Batches:
    buffer, buffered_bytes = [], 0
    for record in records_of(batches):
        buffer.append(record)
        buffered_bytes += sum(
            len(value) for value in record.values() if isinstance(value, bytes)
        )
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)


def map_cogroups(
    keys: Sequence[str],
    function: Callable[..., Iterator[Record]],
    schema: str,
    *dfs: DataFrame
) -> DataFrame:
    """Cogroup any number of DataFrames and call ``function`` once per key with the matching rows from each.

    Rows from the last DataFrame are streamed as an iterator, so they need not fit in memory; the others are passed as
    lists. The key columns are added to each output row.
    """
    union_df = union_all(
        df.withColumn("table_no", F.lit(index)) for index, df in enumerate(dfs)
    )
    sorted_df = union_df.repartition(*keys).sortWithinPartitions(*keys, "table_no")
    return map_to_records(
        sorted_df,
        partial(_apply_per_group, keys=keys, function=function, n_tables=len(dfs)),
        schema,
    )


def _apply_per_group(
    batches: Batches,
    keys: Sequence[str],
    function: Callable[..., Iterator[Record]],
    n_tables: int,
) -> Iterator[Record]:
    rows = (
        row
        for batch in batches
        for index in range(len(batch))
        for row in batch.slice(index, 1).to_pylist()
    )
    for key, group in groupby(rows, lambda row: {name: row[name] for name in keys}):
        buffered_rows: list[list[Record]] = [[] for _ in range(n_tables - 1)]
        streamed_rows: Iterator[Record] = iter(())
        for row in group:
            if row["table_no"] == len(buffered_rows):
                streamed_rows = chain([row], group)
                break
            buffered_rows[row["table_no"]].append(row)
        yield from (key | record for record in function(*buffered_rows, streamed_rows))
