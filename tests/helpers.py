"""Test helpers for comparing results and inspecting data directories, output files and query plans."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bookfeed import storage
from bookfeed.sinks import tables
from bookfeed.sources.tables import SCHEMAS, table_schema

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def collect_rows(frame, *columns):
    """Collect a DataFrame as plain tuples, optionally selecting only the given columns."""
    return [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]


def assert_same_rows(actual, expected):
    """Assert that both sides contain the same rows, including duplicates, ignoring order."""
    actual, expected = Counter(actual), Counter(map(tuple, expected))
    surplus, missing = (
        sorted(rows.elements(), key=repr)
        for rows in (actual - expected, expected - actual)
    )
    assert not (
        surplus or missing
    ), f"{len(surplus)} surplus: {surplus[:3]}\n{len(missing)} missing: {missing[:3]}"


def read_tables(folder):
    """Read each table in a data directory as a list of dicts, keyed by table name."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def run_sql(folder, sql):
    """Run a DuckDB query over a data directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'").fetchall()
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def write_tables(contents, folder):
    """Write lists of dicts as Parquet tables. Requires an active session, because Spark parses the schemas."""
    for name, rows in contents.items():
        schema = to_arrow_schema(table_schema(name))
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def read_visible_files(folder):
    """Return the text of each non-hidden file under a directory, keyed and sorted by relative path."""
    paths = sorted(path for path in Path(folder).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in paths}


def get_executed_plan(frame):
    """Execute a DataFrame and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def planned(frame):
    """Return the initial physical plan of a DataFrame without executing it."""
    return frame._jdf.queryExecution().executedPlan().toString()


def get_scan_metrics(frame, path_filter=""):
    """Execute a DataFrame and count the files and rows scanned from tables whose path contains ``path_filter``."""
    frame.collect()
    num_files = 0
    num_rows = 0
    queue = [frame._jdf.queryExecution().executedPlan()]
    for node in queue:
        node_type, children = node.getClass().getSimpleName(), node.children()
        queue += [children.apply(index) for index in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            queue.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            queue.append(node.plan())
        elif (
            node_type == "FileSourceScanExec"
            and path_filter in node.relation().location().rootPaths().toString()
        ):
            num_files += node.metrics().apply("numFiles").value()
            num_rows += node.metrics().apply("numOutputRows").value()
    return num_files, num_rows


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def watched_writes():
    """Yield a list that records the DataFrames materialized inside the block."""
    written_dfs = []
    original_write = storage.write_parquet

    def record_write(df, *args):
        written_dfs.append(df)
        original_write(df, *args)

    with patch.object(storage, "write_parquet", record_write):
        yield written_dfs


@contextmanager
def failing_write(table):
    """Make loads of a table fail after their data is written but before they are committed."""
    original_write = tables.write_parquet

    def write_then_fail(df, path, *args):
        original_write(df, path, *args)
        if f"/{table}/load=" in path:
            raise OSError(f"stopped while writing {table}")

    with patch.object(tables, "write_parquet", write_then_fail):
        yield


def max_tasks_per_stage(spark, job_group):
    """Return the highest task count of any stage in a job group."""
    tracker = spark.sparkContext.statusTracker()
    stages = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
