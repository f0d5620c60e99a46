"""Pairwise comparison within hash buckets, using bounded-size tiles to avoid materializing a row per pair.

Each bucket is split into blocks, and a tile holds one or two blocks. :func:`screen` prefilters a tile on its compact
signatures and keeps the members that are in a candidate pair, each with a bitmap of its candidates. Full records only
need to be fetched for those members. The exact comparison then reads the tiles through :func:`iter_candidate_pairs`.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.llm.arrays import rebatch_by_group
from bookfeed.llm.runtime import Batches, map_batches
from bookfeed.llm.skew import join_salted_summary

TILE_KEYS = ("bucket", "low_block", "high_block")

# Takes two arrays of row indices and returns a mask of the pairs that need an exact comparison.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def assign_to_tiles(
    members: DataFrame, buckets: DataFrame, block_size: int
) -> DataFrame:
    """Replicate members across tiles so that each pair within a bucket is compared exactly once.

    ``members`` has ``bucket``, ``node`` and ``component`` columns. ``buckets`` has one row per bucket to compare, with
    its ``salts``, ``size``, ``anchor`` component (nullable) and ``anchor_size``. Pairs within the anchor component can
    be skipped, so for a large bucket dominated by one component the tile count grows linearly with bucket size rather
    than quadratically.
    """
    is_small = F.col("size") <= block_size
    open_blocks = F.when(is_small, 1).otherwise(
        F.ceil((F.col("size") - F.col("anchor_size")) / block_size)
    )
    anchor_blocks = F.when(is_small, 0).otherwise(
        F.ceil(F.col("anchor_size") / block_size)
    )
    layout_cols = {
        "open_blocks": open_blocks.cast("int"),
        "anchor_blocks": anchor_blocks.cast("int"),
    }
    layouts = buckets.withColumns(layout_cols).select(
        "bucket", "salts", "anchor", *layout_cols
    )

    open_blocks = F.col("open_blocks")
    anchor_blocks = F.col("anchor_blocks")
    in_anchor = (anchor_blocks > 0) & F.col("component").eqNullSafe(F.col("anchor"))
    member_hash = F.xxhash64("bucket", "node")
    block = F.when(
        in_anchor, open_blocks + F.pmod(member_hash, anchor_blocks)
    ).otherwise(F.pmod(member_hash, open_blocks))
    n_tiles = F.when(in_anchor, open_blocks).otherwise(open_blocks + anchor_blocks)
    replicated = join_salted_summary(members, layouts, "bucket", "node").select(
        *members.columns,
        block.cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)),
    )
    tile_cols = {
        "low_block": F.least("block", "col"),
        "high_block": F.greatest("block", "col"),
    }
    return replicated.withColumns(tile_cols).drop("col")


def repartition_by_tile(df: DataFrame, order: str) -> DataFrame:
    """Repartition by tile key and sort each tile's rows by the ``order`` column."""
    return df.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, order)


def screen(
    tiled: DataFrame,
    test_for: Callable[[pa.RecordBatch], PairPredicate],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Filter each tile to the members that are in at least one candidate pair.

    Returns the tile keys, ``passthrough_cols``, ``slot`` (the index among the tile's remaining members) and
    ``partners`` (a bitmap over those slots). Each pair is recorded only at its lower slot.
    """
    selected_cols = [*TILE_KEYS, *passthrough_cols]
    schema = f"{tiled.select(*selected_cols).schema.toDDL()}, slot int, partners binary"
    return map_batches(
        repartition_by_tile(tiled, "block"),
        _prefilter_pairs,
        schema,
        test_for=test_for,
        kept=selected_cols,
    )


def _prefilter_pairs(
    batches: Batches,
    test_for: Callable[[pa.RecordBatch], PairPredicate],
    kept: list[str],
) -> Batches:
    for batch, tiles in rebatch_by_group(batches, TILE_KEYS):
        predicate = test_for(batch)
        block, low_block, high_block = (
            batch[name].to_numpy() for name in ("block", "low_block", "high_block")
        )
        row_indices, slots, bitmaps = [], [], []
        for tile in tiles:
            members = np.arange(tile.start, tile.stop)
            left = members[block[tile] == low_block[tile]]
            right = members[block[tile] == high_block[tile]]
            if not (len(left) and len(right)):
                continue
            pair_mask = np.zeros((len(members), len(members)), bool)
            pair_mask[: len(left), -len(right) :] = predicate(left, right)
            pair_mask = np.triu(pair_mask, 1)
            candidates = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
            if len(candidates):
                row_indices.append(members[candidates])
                slots.append(np.arange(len(candidates), dtype=np.int32))
                bitmaps.extend(
                    map(
                        bytes, np.packbits(pair_mask[candidates][:, candidates], axis=1)
                    )
                )
        if row_indices:
            filtered = batch.select(kept).take(np.concatenate(row_indices))
            with_slots = filtered.append_column("slot", pa.array(np.concatenate(slots)))
            yield with_slots.append_column("partners", pa.array(bitmaps, pa.binary()))


def iter_candidate_pairs(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each screened tile's rows and its boolean matrix of candidate pairs.

    The batches must be partitioned and sorted with ``repartition_by_tile(df, "slot")``.
    """
    for batch, tiles in rebatch_by_group(batches, TILE_KEYS):
        bitmaps = batch["partners"].to_numpy(zero_copy_only=False)
        for tile in tiles:
            size = tile.stop - tile.start
            packed = np.frombuffer(b"".join(bitmaps[tile]), np.uint8).reshape(size, -1)
            yield batch.slice(tile.start, size), np.unpackbits(
                packed, axis=1, count=size
            ).view(bool)


def coalesce_batches(
    parts: Iterator[tuple[np.ndarray, ...]],
    names: Sequence[str],
    target_rows: int = 50_000,
) -> Batches:
    """Concatenate small per-tile results into record batches of roughly ``target_rows`` rows."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part[0]) + 1
        if size >= target_rows:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*buffer)], names=list(names)
            )
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*buffer)], names=list(names)
        )
