"""Pack tokenised documents into training sequences with minimal padding.

:func:`tokenize_and_split` tokenises each text once and splits only documents that exceed the sequence length.
:func:`pack_pieces` builds a plan from the length histogram and assigns the n-th piece of each length to the n-th slot
planned for that length. :func:`assemble_sequences` concatenates the pieces' token ids.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.llm.arrays import to_binary_column, expand_ranges, slice_text_batches
from bookfeed.llm.packing_plan import MAX_DEPTH, PackingPattern, plan_sequences
from bookfeed.llm.runtime import Batches, map_batches
from bookfeed.llm.token_ids import encoder_for
from bookfeed.storage import materialize

# Lengths can be heavily skewed, so pieces of each length are ranked in salted partitions of at most about this size.
PIECES_PER_PARTITION = 100_000
MIN_PARTITIONS = 256

_ID_BYTES = 4
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("length", "first_rank", "n", "first_sequence", "times", "first_offset"),
        pa.int64(),
    )
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, window: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of ``window`` tokens plus a remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (encoded as little-endian uint32). The tokenizer file must be at the same path on all executors.

    Null or empty text produces one piece containing only ``end_id``. Duplicate rows and rows with null ids each produce
    their own pieces. Other columns are dropped, so their names cannot conflict. Empty input returns an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        texts,
        _tokenize_and_split_batches,
        schema,
        tokenizer_file=tokenizer_file,
        window=window,
        end_id=end_id,
    )


def _tokenize_and_split_batches(
    batches: Batches, tokenizer_file: str, window: int, end_id: int
) -> Batches:
    for batch in slice_text_batches(batches):
        token_ids, token_counts = encoder_for(tokenizer_file).encode(batch["text"])
        token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
            "<u4", copy=False
        )
        doc_tokens = token_counts + 1
        n_pieces = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        starts = expand_ranges(np.zeros(len(batch), np.int64), n_pieces) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_column(token_ids, lengths),
            }
        )


def pack_pieces(
    pieces: DataFrame, window: int, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` between 1 and ``window``.

    Sequences are numbered from 0 and hold at most ``window`` tokens, with no gaps between pieces. Pieces of equal
    length are ordered by a hash of ``doc_id`` and ``start``. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, and all other columns are preserved. Empty input returns an empty result.
    """
    return pack_with_planner(
        pieces, window, partial(plan_sequences, max_depth=max_depth)
    )


def pack_with_planner(
    pieces: DataFrame,
    window: int,
    planner: Callable[[np.ndarray], list[PackingPattern]],
) -> DataFrame:
    """Assign pieces to sequences using the packing patterns that ``planner`` builds from the length histogram.

    The pieces are materialised to avoid tokenising them twice, then shuffled once with all their columns.
    """
    piece_hash = F.xxhash64("doc_id", "start").alias("lot")
    rows = materialize(
        pieces.select("length", piece_hash, F.struct("*").alias("piece"))
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in rows.groupBy("length").count().collect():
        histogram[length] = count

    placements = pa.Table.from_pylist(
        list(_places(planner(histogram))), _PLACEMENT_SCHEMA
    )
    ranked = _rank_by_length(
        rows, max(MIN_PARTITIONS, int(histogram.max()) // PIECES_PER_PARTITION)
    )
    candidates = ranked.join(
        F.broadcast(pieces.sparkSession.createDataFrame(placements)), "length"
    )
    index = F.col("rank") - F.col("first_rank")
    pieces_per_sequence = F.col("times")
    piece = F.col("piece").withField(
        "sequence_id",
        F.col("first_sequence") + F.call_function("div", index, pieces_per_sequence),
    )
    piece = piece.withField(
        "offset", F.col("first_offset") + index % pieces_per_sequence * F.col("length")
    )
    return (
        candidates.filter((index >= 0) & (index < F.col("n")))
        .select(piece.alias("piece"))
        .select("piece.*")
    )


def _places(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the rank range assigned to each pattern and length. The result has only a few rows per possible length."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in Counter(pattern.lengths).items():
            placement = {
                "first_sequence": sequence_id,
                "times": count,
                "first_offset": offset,
            }
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "n": count * pattern.repeats,
            } | placement
            next_rank[length] += count * pattern.repeats
            offset += count * length
        sequence_id += pattern.repeats


def _rank_by_length(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Add a zero-based ``rank`` per length by offsetting each salted partition's row numbers by the preceding counts."""
    rows = rows.withColumn("lane", F.pmod("lot", F.lit(n_partitions)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    partition_offsets = (
        rows.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("lot")
    )
    return rows.join(partition_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )


def assemble_sequences(
    packed_pieces: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``.

    ``offsets`` holds the start of each piece. ``ids`` uses the same encoding as the pieces and is padded to ``window``
    tokens unless the token count is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    token_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    n_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
        * _ID_BYTES
    )
    padded_ids = F.rpad(token_ids, n_bytes, F.lit(pad_id.to_bytes(_ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
