"""Arrow and NumPy helpers for the code that runs inside tasks."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from bookfeed.llm.runtime import Batches

# Splitting text into words takes some twenty times its size in memory.
SLICE_BYTES = 2 << 20

TRAILING_PUNCTUATION = ".,;:!?"
# Unicode's white space, within ASCII and beyond it.
_ASCII_SPACES = b"\t\n\v\f\r "
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Both tables are indexed by two bytes in a row.
_ENDS_A_SPACE, _MAY_BREAK = np.zeros((2, 256, 256), bool)
_ENDS_A_SPACE[:, list(_ASCII_SPACES)] = _MAY_BREAK[:, list(_ASCII_SPACES)] = True
_ENDS_A_SPACE[tuple(zip(*(chr(space).encode()[-2:] for space in _UNICODE_SPACES)))] = (
    True
)
_MAY_BREAK[
    np.ix_(list(ascii_letters.encode()), list(TRAILING_PUNCTUATION.encode()))
] = True


def slice_text_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Cut batches between rows, so that each holds about ``slice_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in runs(np.cumsum(sizes, dtype=np.int64) // slice_bytes):
            yield batch.slice(start, end - start)


class TokenizedTexts(NamedTuple):
    """The words of several texts: each distinct one once, and the running words as indexes into those."""

    distinct: pa.Array
    indexes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    bounds = pieces.offsets.to_numpy()
    counts = np.diff(lengths_to_offsets(filled)[bounds - bounds[0]])
    encoded = pc.dictionary_encode(
        flat if filled.all() else flat.filter(pa.array(filled))
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def split_before_breaks(texts: pa.Array) -> TokenizedTexts:
    """Cut where ASCII white space follows anything but white space, and where :data:`WORD_ENDS` follow A to Z.

    No byte is lost, and a null text has no words.
    """
    utf8, bounds = get_utf8_buffers(texts.fill_null(""))
    places = np.flatnonzero(utf8[2:] < ord("A")) + 2
    here, before = utf8[places], utf8[places - 1]
    is_start = np.zeros(len(utf8) + 1, bool)
    is_start[places] = (
        _MAY_BREAK[before, here] & ~_ENDS_A_SPACE[utf8[places - 2], before]
    )
    is_start[bounds] = True
    starts = np.flatnonzero(is_start[:-1])
    encoded = pc.dictionary_encode(split_utf8_at(utf8, starts))
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(starts, bounds)),
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends. Nothing is copied."""
    bounds = np.frombuffer(
        texts.buffers()[1],
        np.int64 if pa.types.is_large_string(texts.type) else np.int32,
    )
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_utf8_at(utf8: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The texts that run from each start to the next, and from the last to the end. Nothing is copied."""
    bounds = np.append(starts, len(utf8)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(utf8)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of the keys takes a new value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each run of equal keys."""
    return pairwise([*find_run_starts(*keys).tolist(), len(keys[0])])


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Recut batches that are sorted by numeric keys so that none splits a group, and say where the groups lie."""

    def groups(batch: pa.RecordBatch) -> list[slice]:
        return [slice(*run) for run in runs(*(batch[key].to_numpy() for key in keys))]

    unfinished = None
    for batch in filter(len, batches):
        joined = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        *finished, last = groups(joined)
        if finished:
            yield joined.slice(0, last.start), finished
        unfinished = joined.slice(last.start)
    if unfinished is not None:
        yield unfinished, groups(unfinished)


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, the shorter ones filled up with zeros."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def to_list_column(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive pieces of ``values`` as a column of lists."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), pa.array(values)
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    return to_list_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``values`` as a column of their raw bytes."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_column(column: pa.Array, dtype: type) -> list[np.ndarray]:
    """The arrays that :func:`binary_column` stored."""
    return [
        np.frombuffer(value, dtype) for value in column.to_numpy(zero_copy_only=False)
    ]


def compress_vector(values: np.ndarray) -> bytes:
    """Compress a vector. Bytes of equal significance are put together, so small numbers take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return values.dtype.char.encode() + zstandard.compress(planes.tobytes(), 1)


def decompress_vector(packed: bytes) -> np.ndarray:
    """The vector that :func:`pack` compressed."""
    dtype = np.dtype(chr(packed[0]))
    planes = np.frombuffer(
        zstandard.decompress(memoryview(packed)[1:]), np.uint8
    ).reshape(dtype.itemsize, -1)
    return np.stack(list(planes), axis=1).view(dtype).ravel()
