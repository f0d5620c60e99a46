"""Corpus bigram counts as a sparse matrix, partitioned into a grid of cells that each fit in one task.

The vocabulary is hash-partitioned into *stripes*, and each word has an ID within its stripe. A bigram belongs to the
cell keyed by its context's stripe and its word's stripe. Per-word statistics are thus plain vectors, one per stripe,
and a cell needs only two of them. Nothing is broadcast, and tokens are shuffled as one packed row per block and cell.

Word IDs are assigned in *lanes*, sub-partitions of a stripe whose number grows with the corpus so that each fits in one
task. A frequent word is spread over a whole row and column of cells, and bigrams are pre-aggregated before the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.llm.arrays import (
    lengths_to_offsets,
    compress_vector,
    find_run_starts,
    runs,
    split_words,
    expand_ranges,
    slice_text_batches,
    decompress_vector,
)
from bookfeed.llm.records import Record, map_cogroups, map_to_records
from bookfeed.llm.runtime import Batches
from bookfeed.storage import materialize, release_materialized

# Target number of tokens per document block, and the average per cell.
BLOCK_TOKENS = 1_500_000

CELL_KEYS = ("context_stripe", "word_stripe")

# The end-of-text token also serves as the context of a text's first word.
_END_TOKEN = 0
_BYTES_PER_TOKEN = 6
_MAX_BLOCK_DOCUMENTS = 1 << 15
_CELLS_PER_LANE = 4
_BLOCKS_SCHEMA = (
    "documents array<struct<doc_id: long, trains: boolean, n_tokens: long>>, tokens binary, "
    "vocabulary array<struct<lane: int, hashes: binary, counts: binary>>"
)
_LANES_SCHEMA = "lane int, block long, numbers binary, counts binary"
_STRIPES_SCHEMA = "stripe int, counts binary, n_tokens long, n_words long"
_OCCURRENCES_SCHEMA = (
    "context_stripe int, word_stripe int, block long, contexts binary, words binary, counts binary, "
    "repeats binary, documents binary, n_tokens long"
)
_PAIRS_SCHEMA = "context_stripe int, word_stripe int, pairs binary, pair_counts binary"


@dataclass(frozen=True)
class BigramGrid:
    """The bigram index of a corpus. Binary columns hold packed vectors, and counts cover training documents only.

    - ``documents``: ``block``, ``position`` within the block, ``doc_id``, ``trains`` and ``n_tokens``.
    - ``vocabulary``: per ``stripe``, the word ``counts``, their sum ``n_tokens`` and the distinct count ``n_words``.
    - ``pairs``: per cell, the distinct ``pairs`` in the training documents and their ``pair_counts``.
    - ``occurrences``: per cell and block, each distinct pair and the ``documents`` that contain it.
    """

    documents: DataFrame
    vocabulary: DataFrame
    pairs: DataFrame
    occurrences: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, block_tokens: int = BLOCK_TOKENS) -> "BigramGrid":
        """Build the index from a DataFrame with ``doc_id``, ``text`` and ``trains`` columns."""
        text_bytes = (
            docs.agg(
                F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_TOKEN)
            ).first()[0]
            or 1
        )
        n_stripes = math.ceil(math.sqrt(text_bytes / _BYTES_PER_TOKEN / block_tokens))
        lanes = math.ceil(n_stripes / _CELLS_PER_LANE)
        split_blocks = partial(
            _split_into_blocks, all_lanes=n_stripes * lanes, block_tokens=block_tokens
        )
        blocks = materialize(
            map_to_records(docs, split_blocks, _BLOCKS_SCHEMA).withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
        exploded_docs = blocks.select(
            "block", F.posexplode("documents").alias("position", "document")
        )
        documents = materialize(exploded_docs.select("block", "position", "document.*"))

        block_vocabularies = blocks.select("block", F.inline("vocabulary"))
        lane_records = map_cogroups(
            ["lane"],
            partial(_assign_word_ids, lanes),
            _LANES_SCHEMA,
            block_vocabularies,
        )
        lane_records = materialize(
            lane_records.withColumn(
                "stripe", F.floor(F.col("lane") / lanes).cast("int")
            )
        )
        vocabulary = map_cogroups(
            ["stripe"],
            partial(_merge_lane_counts, lanes),
            _STRIPES_SCHEMA,
            lane_records.filter("block IS NULL"),
        )
        word_ids = lane_records.filter("block IS NOT NULL").drop("counts")
        texts = blocks.select(
            "block", "tokens", "documents.trains", "documents.n_tokens"
        )
        occurrences = materialize(
            map_cogroups(
                ["block"], _emit_pair_occurrences, _OCCURRENCES_SCHEMA, texts, word_ids
            )
        )
        release_materialized(blocks)

        partial_counts = occurrences.select(*CELL_KEYS, "contexts", "words", "counts")
        pairs = map_cogroups(
            CELL_KEYS,
            partial(_count_pairs, block_tokens),
            _PAIRS_SCHEMA,
            partial_counts,
        )
        return cls(documents, materialize(vocabulary), materialize(pairs), occurrences)


def decode_pair_keys(occurrence: Record) -> np.ndarray:
    """Decode the sorted pair keys of an ``occurrences`` row: context ID in the high 32 bits, word ID in the low 32."""
    return np.cumsum(
        decompress_vector(occurrence["contexts"]), dtype=np.int64
    ) << 32 | decompress_vector(occurrence["words"])


def decode_pair_counts(cell: Record) -> tuple[np.ndarray, np.ndarray]:
    """Decode the keys and counts of a ``pairs`` row."""
    return np.cumsum(decompress_vector(cell["pairs"])), decompress_vector(
        cell["pair_counts"]
    )


def split_pair_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split pair keys into context IDs and word IDs, each local to its stripe."""
    return keys >> 32, keys & 0xFFFFFFFF


def _split_into_blocks(
    batches: Batches, all_lanes: int, block_tokens: int
) -> Iterator[Record]:
    documents, tokens = [], []
    for batch in slice_text_batches(batches, block_tokens):
        words = split_words(pc.ascii_lower(batch["text"]))
        offsets = lengths_to_offsets(words.counts + 1)
        hashes = np.full(offsets[-1], _END_TOKEN, np.uint64)
        hashes[expand_ranges(offsets[:-1], words.counts)] = words.hashes()[
            words.indexes
        ]
        tokens.append(hashes)
        documents.extend(
            batch.drop_columns("text")
            .append_column("n_tokens", pa.array(words.counts + 1))
            .to_pylist()
        )
        if (
            sum(map(len, tokens)) >= block_tokens
            or len(documents) >= _MAX_BLOCK_DOCUMENTS
        ):
            yield _encode_block(documents, tokens, all_lanes)
            documents, tokens = [], []
    if documents:
        yield _encode_block(documents, tokens, all_lanes)


def _encode_block(
    documents: list[Record], tokens: list[np.ndarray], all_lanes: int
) -> Record:
    """Dictionary-encode tokens against a block-local vocabulary sorted by lane."""
    encoded = pc.dictionary_encode(pa.array(np.concatenate(tokens)))
    hashes = encoded.dictionary.to_numpy()
    indexes = encoded.indices.to_numpy()
    train_mask = np.repeat(
        [row["trains"] for row in documents], [row["n_tokens"] for row in documents]
    )
    counts = np.bincount(indexes[train_mask], minlength=len(hashes)).astype(np.uint32)
    lane_ids = (hashes % np.uint64(all_lanes)).astype(np.int32)
    order = np.argsort(lane_ids, kind="stable")
    positions = np.empty(len(order), np.uint32)
    positions[order] = np.arange(len(order))
    lane_indexes = (order[start:end] for start, end in runs(lane_ids[order]))
    vocabulary = [
        {
            "lane": lane_ids[idx[0]],
            "hashes": compress_vector(hashes[idx]),
            "counts": compress_vector(counts[idx]),
        }
        for idx in lane_indexes
    ]
    return {
        "documents": documents,
        "tokens": compress_vector(positions[indexes]),
        "vocabulary": vocabulary,
    }


def _assign_word_ids(lanes: int, spellings: Iterator[Record]) -> Iterator[Record]:
    """Assign IDs to a lane's words by descending frequency. Yield the lane's counts, then each block's word IDs.

    IDs are interleaved across the lanes of a stripe, so no lane needs to know the size of another.
    """
    rows = list(spellings)
    hashes = [decompress_vector(row["hashes"]) for row in rows]
    encoded = pc.dictionary_encode(pa.array(np.concatenate(hashes)))
    distinct_hashes = encoded.dictionary.to_numpy()
    indexes = encoded.indices.to_numpy()
    counts = np.bincount(
        indexes, np.concatenate([decompress_vector(row["counts"]) for row in rows])
    ).astype(np.int64)
    order = np.lexsort((distinct_hashes, -counts))
    word_ids = np.empty(len(order), np.uint32)
    word_ids[order] = np.arange(len(order)) * lanes + rows[0]["lane"] % lanes
    yield {"counts": compress_vector(counts[order])}
    for row, block_word_ids in zip(
        rows,
        np.split(
            word_ids[indexes], np.cumsum([len(block_hashes) for block_hashes in hashes])
        ),
    ):
        yield {"block": row["block"], "numbers": compress_vector(block_word_ids)}


def _merge_lane_counts(lanes: int, counted: Iterator[Record]) -> Iterator[Record]:
    counts_by_lane = {
        row["lane"] % lanes: decompress_vector(row["counts"]) for row in counted
    }
    counts = np.zeros((max(map(len, counts_by_lane.values())), lanes), np.int64)
    for lane_offset, lane_counts in counts_by_lane.items():
        counts[: len(lane_counts), lane_offset] = lane_counts
    yield {
        "counts": compress_vector(counts.ravel()),
        "n_tokens": counts.sum(),
        "n_words": np.count_nonzero(counts),
    }


def _emit_pair_occurrences(
    texts: list[Record], numbers: Iterator[Record]
) -> Iterator[Record]:
    """Sort a block's tokens by cell and pair, and yield one ``occurrences`` row per cell."""
    (block,) = texts
    lane_word_ids = [
        (row["stripe"], decompress_vector(row["numbers"]))
        for row in sorted(numbers, key=itemgetter("lane"))
    ]
    tokens = decompress_vector(block["tokens"])
    stripes = np.concatenate(
        [np.full(len(ids), stripe, np.uint16) for stripe, ids in lane_word_ids]
    )[tokens]
    word_ids = np.concatenate([ids for _, ids in lane_word_ids])[tokens]
    doc_indexes = np.repeat(
        np.arange(len(block["n_tokens"]), dtype=np.int32), block["n_tokens"]
    )
    is_training = np.array(block["trains"], np.uint32)
    context_stripes = np.roll(stripes, 1)
    cell_order = np.lexsort((stripes, context_stripes))
    for start, end in runs(context_stripes[cell_order], stripes[cell_order]):
        positions = cell_order[start:end]
        keys = word_ids[positions - 1].astype(np.int64) << 32 | word_ids[positions]
        order = np.argsort(keys, kind="stable")
        run_starts = find_run_starts(keys[order])
        pair_docs = doc_indexes[positions[order]]
        contexts, pair_words = split_pair_keys(keys[order[run_starts]])
        yield {
            "context_stripe": int(context_stripes[positions[0]]),
            "word_stripe": int(stripes[positions[0]]),
            "contexts": compress_vector(np.diff(contexts, prepend=0).astype(np.uint32)),
            "words": compress_vector(pair_words.astype(np.uint32)),
            "counts": compress_vector(
                np.add.reduceat(is_training[pair_docs], run_starts, dtype=np.uint32)
            ),
            "repeats": compress_vector(
                np.diff(run_starts, append=len(order)).astype(np.uint32)
            ),
            "documents": compress_vector(pair_docs),
            "n_tokens": len(pair_docs),
        }


def _count_pairs(block_tokens: int, occurrences: Iterator[Record]) -> Iterator[Record]:
    """Merge per-block counts incrementally, so that memory use stays close to the cell's number of distinct pairs."""
    partial_counts, n_buffered = [], 0
    for row in occurrences:
        counts = decompress_vector(row["counts"])
        partial_counts.append((decode_pair_keys(row)[counts > 0], counts[counts > 0]))
        n_buffered += len(counts)
        if n_buffered > 2 * block_tokens:
            partial_counts = [_merge_pair_counts(partial_counts)]
            n_buffered = 0
    keys, counts = _merge_pair_counts(partial_counts)
    yield {
        "pairs": compress_vector(np.diff(keys, prepend=0)),
        "pair_counts": compress_vector(counts),
    }


def _merge_pair_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    return keys[order[run_starts]], np.add.reduceat(
        counts[order], run_starts, dtype=np.int64
    )
