"""A Spark data source that writes explicitly named files with all-or-nothing semantics.

The write has two phases. In the first, each task attempt stages files in its own hidden folder, and the commit records
the successful attempts. In the second, tasks move the staged files into place and back up any files they overwrite, so
no single process has to touch every file. Aborting either phase restores the original files and removes the staged ones.

A very large file is first written in parallel as staged parts that are never published. The task that stages the final
file then only concatenates their bytes in order.
"""

import json
import posixpath
import sys
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

# Pickle this module's classes by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STAGING_PREFIX = "_drafts-"
# Each file takes several round trips to storage, so a task processes this many concurrently.
MAX_OPEN_FILES = 8

_MAX_PENDING_FILES = 64
_COPY_BUFFER_BYTES = 1 << 20
_MAX_DELETE_ATTEMPTS = 10


class StagingArea:
    """The hidden staging folder for the files of one ``job``.

    Each task attempt's folder holds numbered staged files, a ``paths`` list of targets, and ``<number>.old`` backups.
    """

    def __init__(self, folder_uri: str, job: str):
        self._store, self._folder = FileSystem.from_uri(folder_uri)
        self._root = f"{self._folder}/{STAGING_PREFIX}{job}"

    def create(self) -> None:
        """Create the staging folder."""
        self._store.create_dir(self._root)

    def write(self, chunks: Iterator[tuple[str, pa.Buffer]]) -> str:
        """Stage one file per group of consecutive chunks with the same path, and return the attempt ID."""
        attempt_id = uuid.uuid4().hex
        paths = []
        pending_writes = deque()
        # Non-recursive, so a task that outlives its aborted job cannot recreate the staging folder.
        self._store.create_dir(f"{self._root}/{attempt_id}", recursive=False)
        with ThreadPoolExecutor(MAX_OPEN_FILES) as pool:
            for path, path_chunks in groupby(chunks, key=itemgetter(0)):
                if posixpath.isabs(path) or ".." in path.split("/"):
                    raise ValueError(f"{path!r} leads out of the folder")
                staged_name, contents = f"{attempt_id}/{len(paths)}", map(
                    itemgetter(1), path_chunks
                )
                paths.append(path)
                if len(first_chunks := list(islice(contents, 2))) == 1:
                    pending_writes.append(
                        pool.submit(self._put, staged_name, first_chunks)
                    )
                else:
                    # Stream multi-batch files from this thread to avoid holding them fully in memory.
                    self._put(staged_name, chain(first_chunks, contents))
                if len(pending_writes) > _MAX_PENDING_FILES:
                    pending_writes.popleft().result()
        for future in pending_writes:
            future.result()
        self._put_list(f"{attempt_id}/paths", paths)
        return attempt_id

    def listed(self, attempt_id: str) -> dict[str, str]:
        """Return a mapping from target path to staged file name for one attempt."""
        return {
            path: f"{attempt_id}/{index}"
            for index, path in enumerate(self._get_list(f"{attempt_id}/paths"))
        }

    def read(self, staged_name: str) -> Iterator[pa.Buffer]:
        """Yield a staged file's bytes as one or more chunks of bounded size."""
        with self._store.open_input_stream(
            f"{self._root}/{staged_name}", compression=None
        ) as stream:
            yield stream.read_buffer(_COPY_BUFFER_BYTES)
            while chunk := stream.read_buffer(_COPY_BUFFER_BYTES):
                yield chunk

    def seal(self, attempt_ids: list[str]) -> None:
        """Record the committed task attempts, one per partition."""
        self._put_list("sealed", attempt_ids)

    def sealed_attempts(self) -> list[str]:
        """Return the IDs of the committed task attempts."""
        return self._get_list("sealed")

    def publish(self, attempt_id: str) -> None:
        """Move an attempt's staged files to their target paths. A retry resumes with the remaining files."""
        remaining_paths = {
            info.path
            for info in self._store.get_file_info(
                FileSelector(f"{self._root}/{attempt_id}")
            )
        }
        ensure_folder = lru_cache(maxsize=MAX_OPEN_FILES)(self._store.create_dir)

        def publish_file(staged_path: str, target: str) -> None:
            ensure_folder(posixpath.dirname(target))
            if self._is_file(target):
                self._store.copy_file(target, f"{staged_path}.old")
            self._store.move(staged_path, target)

        pending_moves = {
            staged_path: target
            for staged_path, target in self._targets(attempt_id)
            if staged_path in remaining_paths
        }
        with ThreadPoolExecutor(MAX_OPEN_FILES) as pool:
            list(pool.map(publish_file, pending_moves.keys(), pending_moves.values()))

    def withdraw(self) -> None:
        """Roll back any published files and remove the staging folder."""
        if self._is_file(f"{self._root}/sealed"):
            attempt_ids = self.sealed_attempts()
            # Delete the marker first: a second rollback would mistake restored files for newly published ones.
            self._store.delete_file(f"{self._root}/sealed")
            with ThreadPoolExecutor(MAX_OPEN_FILES) as pool:
                for attempt_id in attempt_ids:
                    list(
                        pool.map(
                            lambda path_pair: self._take_back(*path_pair),
                            self._targets(attempt_id),
                        )
                    )
        self.remove()

    def remove(self) -> None:
        """Remove the staging folder, with retries because cancelled tasks may briefly keep writing to it."""
        for attempts_left in reversed(range(_MAX_DELETE_ATTEMPTS)):
            try:
                with suppress(FileNotFoundError):
                    self._store.delete_dir(self._root)
                return
            except OSError:
                if not attempts_left:
                    raise

    def _take_back(self, staged_path: str, target: str) -> None:
        # The delete fails if the file was already published; otherwise it stops a running task from publishing it later.
        try:
            self._store.delete_file(staged_path)
        except FileNotFoundError:
            if self._is_file(f"{staged_path}.old"):
                self._store.move(f"{staged_path}.old", target)
            else:
                self._store.delete_file(target)

    def _is_file(self, path: str) -> bool:
        return self._store.get_file_info(path).is_file

    def _targets(self, attempt_id: str) -> Iterator[tuple[str, str]]:
        for index, path in enumerate(self._get_list(f"{attempt_id}/paths")):
            yield f"{self._root}/{attempt_id}/{index}", f"{self._folder}/{path}"

    def _put(self, name: str, contents: Iterable[bytes | pa.Buffer]) -> None:
        with self._store.open_output_stream(
            f"{self._root}/{name}", compression=None
        ) as stream:
            for content in contents:
                stream.write(content)

    def _put_list(self, name: str, items: list[str]) -> None:
        self._put(name, [json.dumps(items).encode()])

    def _get_list(self, name: str) -> list[str]:
        with self._store.open_input_stream(
            f"{self._root}/{name}", compression=None
        ) as stream:
            return json.loads(stream.readall())


@dataclass
class _WriteResult(WriterCommitMessage):
    attempt: str | None = None


@dataclass
class _StagingWriter(DataSourceArrowWriter):
    """Stages ``(path, content)`` rows as files. Rows with the same path must be contiguous within one partition."""

    folder_uri: str
    job: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WriteResult:
        return _WriteResult(
            StagingArea(self.folder_uri, self.job).write(
                chain.from_iterable(map(_concat_content_by_path, iterator))
            )
        )

    def commit(self, messages: list[_WriteResult]) -> None:
        StagingArea(self.folder_uri, self.job).seal(
            [message.attempt for message in messages]
        )

    def abort(self, messages: list[_WriteResult | None]) -> None:
        StagingArea(self.folder_uri, self.job).remove()


def write_parts(
    folder_uri: str, job: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stage a partition's ``content`` as uncommitted parts, and yield each ``path`` with its staged name (``draft``)."""
    staging = StagingArea(folder_uri, job)
    if staged_files := staging.listed(
        staging.write(chain.from_iterable(map(_concat_content_by_path, batches)))
    ):
        yield pa.RecordBatch.from_pydict(
            {"path": list(staged_files), "draft": list(staged_files.values())}
        )


@dataclass
class _PartMerger(_StagingWriter):
    """Concatenates staged parts from ``(path, draft)`` rows. A path's rows must be in order within one partition."""

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WriteResult:
        staging = StagingArea(self.folder_uri, self.job)
        parts = chain.from_iterable(batch.to_pylist() for batch in iterator)
        return _WriteResult(
            staging.write(
                (part["path"], chunk)
                for part in parts
                for chunk in staging.read(part["draft"])
            )
        )


def _concat_content_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    paths = pc.run_end_encode(batch["path"])
    content = batch["content"]
    content_by_path = pa.ListArray.from_arrays(
        [0, *paths.run_ends.to_pylist()], content
    )
    for path, concatenated in zip(
        paths.values, pc.binary_join(content_by_path, pa.scalar("", content.type))
    ):
        yield path.as_py(), concatenated.as_buffer()


@dataclass
class _Publisher(DataSourceArrowWriter):
    """Publishes the committed attempts. Each input row gives a shard index (``share``) and shard count (``shares``)."""

    folder_uri: str
    job: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WriteResult:
        staging = StagingArea(self.folder_uri, self.job)
        for row in chain.from_iterable(batch.to_pylist() for batch in iterator):
            for attempt_id in staging.sealed_attempts()[row["share"] :: row["shares"]]:
                staging.publish(attempt_id)
        return _WriteResult()

    def abort(self, messages: list[_WriteResult | None]) -> None:
        StagingArea(self.folder_uri, self.job).withdraw()


class NamedFiles(DataSource):
    """Named-file data source. Options: ``folder`` (a URI), ``job``, and ``step`` (``draft``, ``join`` or ``publish``)."""

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "bookfeed_named_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        """Return the writer for the configured step."""
        writer_cls = {
            "draft": _StagingWriter,
            "join": _PartMerger,
            "publish": _Publisher,
        }[self.options["step"]]
        return writer_cls(self.options["folder"], self.options["job"])
