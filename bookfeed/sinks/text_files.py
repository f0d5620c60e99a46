"""Read and write text files with explicit names, such as ``202401-revolut.csv``.

Spark's writers generate their own file names, and a single process commits every folder and later lists every file.
That doesn't suit millions of small files that users open by name. Here Spark partitions and sorts the text, and
each task streams its own files to and from shared storage.
"""

import posixpath
import sys
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfeed.functions.text import ColumnOrName, as_column
from bookfeed.sinks.drafts import (
    STAGING_PREFIX,
    MAX_OPEN_FILES,
    StagingArea,
    NamedFiles,
    write_parts,
)
from bookfeed.storage import qualified_uri

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FILES_PER_BATCH = 64
_IS_REGISTERED = "bookfeed.namedFiles.registered"


def book_folder() -> Column:
    """Return the folder name for a row's ``book_id``."""
    return F.concat(F.lit("book-"), F.col("book_id").cast("string"))


def account_folder() -> Column:
    """Return the folder for a row's ``book_id`` and ``acct``, such as ``book-7/Assets.Bank.Checking-<hash>``.

    Account names may contain any character, so the readable part is sanitized and truncated. The hash suffix
    prevents the collisions that this, or a case-insensitive file system, could otherwise cause.
    """
    sanitized_name = F.left(F.regexp_replace("acct", "[^A-Za-z0-9]+", "."), F.lit(100))
    folder_name = F.concat_ws(
        "-", F.btrim(sanitized_name, F.lit(".")), F.left(F.sha2("acct", 256), F.lit(16))
    )
    return F.concat_ws("/", book_folder(), folder_name)


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    scheme, rest = qualified_uri(spark, folder).split(":", 1)
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def _register_format(spark: SparkSession) -> None:
    # Spark resolves Python data sources through the thread's active session, which is unset in a new thread.
    getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    if not spark.conf.get(_IS_REGISTERED, None):
        spark.dataSource.register(NamedFiles)
        spark.conf.set(_IS_REGISTERED, "true")


def _partition_by_path(
    pieces: DataFrame, order: Sequence[ColumnOrName], text: ColumnOrName
) -> DataFrame:
    sorted_df = pieces.repartition("path").sortWithinPartitions("path", *order)
    return sorted_df.select("path", as_column(text).alias("content"))


def _write_parts(contents: DataFrame, folder: str, job: str) -> DataFrame:
    """Stage contents whose ``path`` ends in ``/<part>``, and return each output file's staged parts in order."""
    staged_df = contents.mapInArrow(
        partial(write_parts, folder, job), "path string, draft string"
    )
    part = F.substring_index("path", "/", -1).try_cast("bigint").alias("part")
    parts_df = staged_df.select(
        F.regexp_replace("path", r"/[^/]*\z", "").alias("path"), part, "draft"
    )
    # The listing is tiny compared to the parts it references, so Spark would otherwise process it in a single task.
    repartitioned_df = parts_df.repartition(
        contents.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.sortWithinPartitions("path", "part")


@contextmanager
def publishing(
    pieces: DataFrame,
    folder: str,
    order: Sequence[ColumnOrName],
    text: ColumnOrName = "text",
    part: Column | None = None,
) -> Iterator[None]:
    """Write each row's ``text`` to the file at its relative ``path``, sorted by ``order``, then run the ``with`` block.

    Strings are written as UTF-8 and bytes unchanged. All files are staged before any is published, and each atomically
    replaces its previous version. If the write or the block fails, all files are rolled back and staging is cleaned up.

    For very large files, pass ``part``: an integer that is non-decreasing in ``order`` and may be null for leading
    rows. Each part is then sorted and written by its own task.
    """
    spark = pieces.sparkSession
    options = {"folder": _to_arrow_uri(spark, folder), "job": uuid.uuid4().hex}
    if part is None:
        staging_steps = {"draft": _partition_by_path(pieces, order, text)}
    else:
        parts_df = pieces.withColumn(
            "path", F.concat_ws("/", "path", F.coalesce(part.cast("string"), F.lit("")))
        )
        staging_steps = {
            "join": _write_parts(_partition_by_path(parts_df, order, text), **options)
        }
    num_shards = spark.sparkContext.defaultParallelism
    shards_df = spark.range(num_shards, numPartitions=num_shards).selectExpr(
        "id AS share", f"{num_shards} AS shares"
    )

    _register_format(spark)
    staging_area = StagingArea(*options.values())
    staging_area.create()
    try:
        for step, df in {**staging_steps, "publish": shards_df}.items():
            df.write.save(format=NamedFiles.name(), mode="append", step=step, **options)
        yield
    except BaseException:
        staging_area.withdraw()
        raise
    staging_area.remove()


def write_text_files(
    pieces: DataFrame,
    folder: str,
    order: Sequence[ColumnOrName],
    text: ColumnOrName = "text",
    part: Column | None = None,
) -> None:
    """Write text files, rolling all of them back on failure. See :func:`publishing`."""
    with publishing(pieces, folder, order, text, part):
        pass


def _list_partition(
    folder_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(folder_uri)

    def to_row(info: FileInfo) -> dict[str, object]:
        modified_ms = info.mtime_ns // 1_000_000 if info.is_file else None
        return {
            "path": posixpath.relpath(info.path, folder),
            "size": info.size,
            "modified_ms": modified_ms,
        }

    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        for path in batch.filter(batch["size"].is_null())["path"].to_pylist():
            selector = FileSelector(
                posixpath.join(folder, path), allow_not_found=True, recursive=recursive
            )
            yield pa.RecordBatch.from_pylist(
                [to_row(info) for info in file_system.get_file_info(selector)],
                batch.schema,
            )


def list_files(
    spark: SparkSession, folder: str, include_hidden: bool = False
) -> DataFrame:
    """List the relative ``path``, ``size`` and ``modified_ms`` of every file under a folder, including empty files.

    Names starting with ``.`` or ``_`` are skipped unless ``include_hidden`` is set, and staged files are always
    skipped. Subfolders are listed in parallel on the executors. A missing folder gives an empty result.
    """
    uri = _to_arrow_uri(spark, folder)
    schema = "path string, size bigint, modified_ms bigint"
    root_df = spark.sql(
        "SELECT '' AS path, bigint(NULL) AS size, bigint(NULL) AS modified_ms"
    )
    top_level_df = root_df.mapInArrow(partial(_list_partition, uri, False), schema)
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    listing_df = repartitioned_df.mapInArrow(
        partial(_list_partition, uri, True), schema
    )
    return listing_df.filter(
        F.isnotnull("size")
        & ~F.col("path").rlike(f"(^|/){STAGING_PREFIX if include_hidden else '[._]'}")
    )


def _read_partition(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(folder_uri)

    def read_bytes(path: str | None) -> bytes | None:
        if path is None:
            return None
        try:
            with file_system.open_input_stream(
                posixpath.join(folder, path), compression=None
            ) as stream:
                return stream.readall()
        except (FileNotFoundError, PermissionError):
            return None

    with ThreadPoolExecutor(MAX_OPEN_FILES) as pool:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                files = batch.slice(start, _FILES_PER_BATCH)
                contents = pa.array(
                    pool.map(read_bytes, files["wanted"].to_pylist()), pa.binary()
                )
                yield files.drop_columns("wanted").append_column("content", contents)


def read_files(
    files: DataFrame, folder: str, condition: Column | bool = True
) -> DataFrame:
    """Add the bytes at each row's relative ``path`` as ``content``; null if unreadable or ``condition`` is false."""
    spark = files.sparkSession
    read_batches = partial(_read_partition, _to_arrow_uri(spark, folder))
    schema = files.withColumn("content", F.lit(None).cast("binary")).schema
    # The listing is tiny compared to the files it references, so Spark would otherwise process it in very few tasks.
    repartitioned_df = files.repartition(spark.sparkContext.defaultParallelism, "path")
    return repartitioned_df.withColumn(
        "wanted", F.when(F.lit(condition), F.col("path"))
    ).mapInArrow(read_batches, schema)


def read_text_files(files: DataFrame, folder: str) -> DataFrame:
    """Add the text of the file at each row's relative ``path`` as ``body``; null if it is missing or unreadable."""
    body = F.make_valid_utf8(F.col("content").cast("string"))
    return read_files(files, folder).withColumn("body", body).drop("content")
