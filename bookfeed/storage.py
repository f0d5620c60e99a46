"""File system utilities for the storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks, they
survive executor loss, give the optimizer accurate size statistics, and support column pruning.
"""

import logging
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from bookfeed.background import in_background

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"

_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()

logger = logging.getLogger(__name__)


def _hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system, in the format Spark uses."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of the path, on the file system Spark resolves it to."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted."""
    fs, hadoop_path = _hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or directory into ``folder`` on the same file system, creating ``folder`` if needed."""
    fs, source = _hadoop_path(spark, path)
    _, target = _hadoop_path(spark, f"{folder}/{source.getName()}")
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"could not move {path} into {folder}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_if_absent(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create a small file if it does not exist, and return whether this call created it.

    Exactly one concurrent call succeeds on mounted file systems and on stores with atomic rename, such as HDFS.
    """
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, content)
    (fs, source), (_, target) = _hadoop_path(spark, temp_path), _hadoop_path(
        spark, path
    )
    try:
        if fs.getUri().getScheme() == "file":
            # A local rename would overwrite an existing target, whereas creating a hard link fails.
            os.link(
                *(
                    fs.makeQualified(hadoop_path).toUri().getPath()
                    for hadoop_path in (source, target)
                )
            )
        elif not fs.rename(source, target):
            raise OSError(f"could not create {path}")
    except (OSError, Py4JJavaError):
        if not fs.exists(target):
            raise
        return False
    finally:
        remove_temp_path(spark, temp_path)
    return True


def read_if_exists(spark: SparkSession, path: str) -> bytes | None:
    """Return the content of a small file, or None if it does not exist or is deleted concurrently."""
    fs, hadoop_path = _hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() not in (
            "FileNotFoundException",
            "NoSuchFileException",
        ):
            raise
        return None


def remove_temp_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary path. Only use this on randomly named paths that the caller created."""
    fs, hadoop_path = _hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured for the cluster.

    If none is set, fall back to a per-session directory in the warehouse that is deleted when Spark exits.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        folder.rstrip("/")
        if folder
        else _get_session_dir(spark, spark.conf.get(WAREHOUSE_SETTING).rstrip("/"))
    )


def new_checkpoint_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/bookfeed-{purpose}-{uuid.uuid4().hex}"


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    page_rows: int | None = None,
) -> None:
    """Write a new Parquet directory. ``page_rows`` caps the rows per page, the smallest unit a reader can skip."""
    options = {"parquet.page.row.count.limit": page_rows} if page_rows else {}
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)


def materialize(
    rows: DataFrame, *more_rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Additional DataFrames with the same schema are written concurrently and unioned into the result. The files
    are kept until they are released, the enclosing :func:`scratch_scope` ends or, outside a scope, Spark exits.
    """
    spark = rows.sparkSession
    path, *more_paths = (_new_scratch_path(spark) for _ in (rows, *more_rows))
    with in_background(
        spark,
        (
            partial(write_parquet, *args, partition_by)
            for args in zip(more_rows, more_paths)
        ),
    ):
        write_parquet(rows, path, partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path, *more_paths)
    _materialized_paths[materialized_df] = [path, *more_paths]
    return materialized_df


def release_materialized(*copies: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in copies:
        for path in _materialized_paths.pop(df, ()):
            remove_temp_path(df.sparkSession, path)


def _new_scratch_path(spark: SparkSession) -> str:
    return (
        f"{_scoped_scratch.get() or get_session_scratch_dir(spark)}/{uuid.uuid4().hex}"
    )


def get_session_scratch_dir(spark: SparkSession) -> str:
    """Return a shared scratch directory that is deleted when Spark exits."""
    return _get_session_dir(spark, get_checkpoint_dir(spark))


@cache
def _get_session_dir(spark: SparkSession, parent: str) -> str:
    session_dir = f"{parent}/bookfeed-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _hadoop_path(spark, session_dir)
    if fs.getUri().getScheme() == "file" and not spark.sparkContext.master.startswith(
        "local"
    ):
        logger.warning(
            "%s must be mounted on all executors; else set %s",
            parent,
            SHARED_FOLDER_SETTING,
        )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return session_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized inside the block on exit, so jobs and streams leave no temporary files.

    Yields a function that materializes a DataFrame outside the scope, for results that must outlive the block.
    """
    materialize_outside_scope = partial(copy_context().run, materialize)
    scratch_dir = new_checkpoint_path(spark, "scratch")
    token = _scoped_scratch.set(scratch_dir)
    try:
        yield materialize_outside_scope
    finally:
        _scoped_scratch.reset(token)
        remove_temp_path(spark, scratch_dir)
