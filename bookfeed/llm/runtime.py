"""Runtime support for multi-step operators: shipping code to executors and cleaning up intermediate files."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bookfeed.storage import scratch_scope, get_session_scratch_dir, write_bytes

Batches = Iterator[pa.RecordBatch]

# Every step is materialized to shared storage, so its shuffle files can be deleted as soon as it finishes.
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@cache
def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per session, so it does not have to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{get_session_scratch_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)


def map_batches(
    df: DataFrame, function: Callable[..., Batches], schema: str, /, **kwargs: object
) -> DataFrame:
    """Run ``function(batches, **kwargs)`` over each partition's Arrow batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(function, **kwargs), schema)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose materialized intermediate results and shuffle files are deleted by the time it exits.

    Yields a function that materializes a DataFrame so that it outlives the scope.
    """
    previous_conf = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    for key, value in _STEP_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        with scratch_scope(spark) as persist_result:
            yield persist_result
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)
