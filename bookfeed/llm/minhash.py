"""Near-duplicate document detection using MinHash with LSH banding (Broder, 1997).

1. Compute a shingle set digest and a MinHash signature for each document in one pass. Documents with identical sets
   collapse into a single node.
2. Assign nodes to the same bucket when their signatures match on an entire band.
3. Compare each node with its most frequent bucket leader. This takes linear time and connects most of each
   near-duplicate cluster, regardless of its size.
4. Run a tiled all-pairs comparison on buckets that still span multiple components, so no connecting edge is missed.

Candidate pairs are prefiltered by signature similarity, then verified against their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.llm.arrays import (
    to_binary_column,
    from_binary_column,
    lengths_to_offsets,
    split_words,
    expand_ranges,
    slice_text_batches,
)
from bookfeed.llm.components import connected_components, with_component_id
from bookfeed.llm.runtime import Batches, map_batches, workspace
from bookfeed.llm.skew import (
    join_salted_summary,
    salted_lookup_join,
    salt_bitmask,
    aggregate_with_salts,
)
from bookfeed.llm.tiles import (
    PairPredicate,
    repartition_by_tile,
    assign_to_tiles,
    coalesce_batches,
    iter_candidate_pairs,
    screen,
)
from bookfeed.storage import materialize

# Capacity of a tile block, in slots. Each node uses ceil(n_shingles / SHINGLES_PER_SLOT) slots.
BLOCK_SIZE = 512
SHINGLES_PER_SLOT = 2048

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_CHUNK_SIZE = 1 << 15
_COMPARE_BATCH_SIZE = 32
# The prefilter rejects a pair at the threshold only if its match count is this many standard deviations below the mean.
_SIGNATURE_TOLERANCE = 5.5


@dataclass(frozen=True)
class MinHashConfig:
    """Parameters for shingling, MinHash signatures and similarity comparison.

    With the default banding, a pair with a Jaccard similarity of 0.8 shares no bucket with probability 3e-6.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.rows_per_band

    @cached_property
    def _coefficients(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            0, 1 << 64, (self.n_hashes, 2), np.uint64
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one but fewer than ``shingle_words`` words produces a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad between texts so that a short text still fills one complete shingle.
        offsets = lengths_to_offsets(words.counts + self.shingle_words)
        padded_hashes = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        padded_hashes[expand_ranges(offsets[:-1], words.counts)] = words.hashes()[
            words.indexes
        ]
        shingles = np.zeros(offsets[-1], np.uint64)
        for position in range(self.shingle_words):
            shingles += padded_hashes[position : position + len(shingles)]
            shingles *= _HASH_MULTIPLIER
            shingles ^= shingles >> 29
        sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return [
            _distinct(shingles[start : start + size])
            for start, size in zip(offsets.tolist(), sizes.tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature, keeping 16 bits per 2-universal multiply-add-shift hash function."""
        keys = np.concatenate(shingle_sets) >> 32
        set_indices = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        min_hashes = np.full(
            (self.n_hashes, len(shingle_sets)), np.iinfo(np.uint64).max, np.uint64
        )
        for start in range(0, len(keys), _SHINGLE_CHUNK_SIZE):
            chunk_keys = keys[start : start + _SHINGLE_CHUNK_SIZE]
            chunk_sets, set_offsets = np.unique(
                set_indices[start : start + _SHINGLE_CHUNK_SIZE], return_index=True
            )
            hashes = np.empty_like(chunk_keys)
            chunk_mins = np.empty((self.n_hashes, len(chunk_sets)), np.uint64)
            for row, (multiplier, increment) in zip(chunk_mins, self._coefficients):
                np.add(
                    np.multiply(chunk_keys, multiplier, out=hashes),
                    increment,
                    out=hashes,
                )
                np.minimum.reduceat(hashes, set_offsets, out=row)
            min_hashes[:, chunk_sets] = np.minimum(
                min_hashes[:, chunk_sets], chunk_mins
            )
        return (min_hashes.T >> 32).astype(np.uint16, order="C")

    def signatures_allow(self, match_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs with enough matching signature values to pass the prefilter."""
        std_dev = math.sqrt(self.n_hashes * self.threshold * (1 - self.threshold))
        return (
            match_counts
            >= self.n_hashes * self.threshold - _SIGNATURE_TOLERANCE * std_dev
        )

    def is_link(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic.

        ``overlap`` is the size of the intersection and ``total_size`` is the sum of the two set sizes.
        """
        return (
            overlap * self._exact_threshold.denominator
            >= (total_size - overlap) * self._exact_threshold.numerator
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def near_duplicate_groups(
    docs: DataFrame,
    scheme: MinHashConfig = MinHashConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster documents into connected components of pairs that meet the Jaccard similarity threshold.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether that id is the document's own). Text is split on ASCII whitespace and ASCII-lowercased.

    Null or blank text has an empty shingle set and never matches. Rows with a null id never match either, and are kept
    with a null component. Rows that share an id are treated as one document, which can match on any of its texts.
    Long texts are not truncated, and empty input returns an empty result. Other columns are dropped, so their names
    cannot conflict.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with workspace(docs.sparkSession) as persist_result:
        schema = "doc_id long, n_shingles long, digest binary, signature binary"
        signatures = materialize(
            map_batches(docs, _compute_signatures, schema, scheme=scheme)
        )
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        shared_cols = (
            F.any_value(name).alias(name) for name in ("n_shingles", "signature")
        )
        min_doc_id = F.min("doc_id").alias("node")
        nodes = materialize(
            aggregate_with_salts(
                signatures.filter(is_eligible),
                "digest",
                "doc_id",
                min_doc_id,
                *shared_cols,
            )
        )

        members = materialize(_bucket_members(nodes, scheme))
        candidates = materialize(
            _with_shingle_sets(
                docs, nodes.join(members.select("node").distinct(), "node"), scheme
            )
        )
        initial_components = connected_components(
            _find_leader_edges(members, candidates, scheme)
        )
        doc_nodes = join_salted_summary(
            signatures.filter(is_eligible),
            nodes.select("digest", "salts", "node"),
            "digest",
            "doc_id",
        )
        cross_edges = _find_cross_component_edges(
            members, initial_components, candidates, scheme, block_size
        )
        components = connected_components(
            initial_components.union(cross_edges).union(
                doc_nodes.select("doc_id", "node")
            )
        )
        return persist_result(
            with_component_id(
                signatures.select("doc_id", "n_shingles"), "doc_id", components
            )
        )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster and deduplicate by id and text, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, scheme).filter("NOT kept").select("doc_id")
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("doc_id", "text_hash").orderBy("text_hash")
    ranked = rows.join(duplicate_ids, "doc_id", "left_anti").withColumn(
        "repeat", F.row_number().over(dedup_window)
    )
    return ranked.filter("repeat = 1").select("row.*")


def _hash_shingle_sets(shingle_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())


def _compute_signatures(batches: Batches, scheme: MinHashConfig) -> Batches:
    for batch in slice_text_batches(batches):
        shingle_sets = scheme.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": _hash_shingle_sets(shingle_sets),
                "signature": to_binary_column(
                    scheme.signatures(shingle_sets).ravel(),
                    np.full(len(shingle_sets), scheme.n_hashes),
                ),
            }
        )


def _bucket_members(nodes: DataFrame, scheme: MinHashConfig) -> DataFrame:
    """Return the members of each LSH bucket with more than one node, with the smallest node id as ``leader``.

    The bucket id encodes the band index as ``bucket % scheme.bands``.
    """
    band_bytes = 2 * scheme.rows_per_band
    band_hashes = (
        F.xxhash64(F.substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(scheme.bands)
    )
    bucket_ids = (
        F.shiftright(key, scheme.bands.bit_length()) * scheme.bands + band
        for band, key in enumerate(band_hashes)
    )
    node_buckets = nodes.select("node", F.explode(F.array(*bucket_ids)).alias("bucket"))
    buckets = aggregate_with_salts(
        node_buckets,
        "bucket",
        "node",
        F.min("node").alias("leader"),
        F.max("node").alias("last"),
    )
    return join_salted_summary(
        node_buckets, buckets.filter("leader < last").drop("last"), "bucket", "node"
    )


def _with_shingle_sets(
    docs: DataFrame, nodes: DataFrame, scheme: MinHashConfig
) -> DataFrame:
    """Recompute shingle sets for the given nodes, which is cheaper than storing them for every document."""
    node_metadata = nodes.select("node", "digest", "n_shingles", "signature")
    texts = docs.withColumnRenamed("doc_id", "node").join(node_metadata, "node")
    schema = (
        "node long, digest binary, n_shingles long, signature binary, shingles binary"
    )
    return map_batches(texts, _compute_shingles, schema, scheme=scheme).dropDuplicates(
        ["node", "digest"]
    )


def _compute_shingles(batches: Batches, scheme: MinHashConfig) -> Batches:
    for batch in slice_text_batches(batches):
        shingle_sets = scheme.shingle_sets(batch["text"])
        shingles = to_binary_column(
            np.concatenate(shingle_sets),
            np.array([len(shingles) for shingles in shingle_sets]),
        )
        with_shingles = batch.drop_columns("text").append_column("shingles", shingles)
        yield with_shingles.filter(
            pc.equal(batch["digest"], _hash_shingle_sets(shingle_sets))
        )


def _find_leader_edges(
    members: DataFrame, candidates: DataFrame, scheme: MinHashConfig
) -> DataFrame:
    most_frequent_leader = F.mode("leader", deterministic=True).alias("leader")
    node_leaders = materialize(
        members.filter("leader < node").groupBy("node").agg(most_frequent_leader)
    )
    shingle_sets = candidates.select("node", "signature", "shingles")
    pairs = salted_lookup_join(
        node_leaders,
        shingle_sets.toDF("leader", "leader_signature", "leader_shingles"),
        "leader",
        "node",
    )
    return map_batches(
        pairs.join(shingle_sets, "node"),
        _verify_candidate_pairs,
        "node long, leader long",
        scheme=scheme,
    )


def _verify_candidate_pairs(batches: Batches, scheme: MinHashConfig) -> Batches:
    for batch in filter(len, batches):
        node_sigs, leader_sigs = (
            np.stack(from_binary_column(batch[name], np.uint16))
            for name in ("signature", "leader_signature")
        )
        candidates = batch.filter(
            pa.array(scheme.signatures_allow((node_sigs == leader_sigs).sum(axis=1)))
        )
        set_pairs = zip(
            from_binary_column(candidates["shingles"], np.uint64),
            from_binary_column(candidates["leader_shingles"], np.uint64),
        )
        is_match = [
            scheme.is_link(
                len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
            )
            for a, b in set_pairs
        ]
        yield candidates.select(["node", "leader"]).filter(
            pa.array(is_match, pa.bool_())
        )


def _find_cross_component_edges(
    members: DataFrame,
    initial_components: DataFrame,
    candidates: DataFrame,
    scheme: MinHashConfig,
    block_size: int,
) -> DataFrame:
    """Find edges between distinct components that share an LSH bucket."""
    slots = F.ceil(F.col("n_shingles") / SHINGLES_PER_SLOT).alias("slots")
    node_components = candidates.join(initial_components, "node", "left").select(
        "node", F.coalesce("component", "node"), slots
    )
    members = materialize(
        members.drop("leader").join(
            node_components.toDF("node", "component", "slots"), "node"
        )
    )
    by_component = members.groupBy("bucket", "component")
    component_sizes = by_component.agg(
        F.sum("slots").alias("size"), salt_bitmask("node").alias("salts")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.bit_or("salts").alias("salts"),
        F.sum("size").alias("size"),
        F.max(F.struct("size", "component"))["component"].alias("anchor"),
        F.max("size").alias("anchor_size"),
    )
    tiled = assign_to_tiles(
        members.drop("slots"), buckets.filter("anchor_size < size"), block_size
    )
    with_signatures = tiled.join(
        candidates.select("node", "digest", "signature"), "node"
    )
    prefiltered = screen(
        with_signatures,
        partial(_make_signature_predicate, scheme),
        ["node", "digest", "component"],
    )
    with_shingles = prefiltered.join(
        candidates.select("node", "digest", "shingles"), ["node", "digest"]
    )
    return map_batches(
        repartition_by_tile(with_shingles, "slot"),
        _verify_tiles,
        "node long, component long",
        scheme=scheme,
    )


def _make_signature_predicate(
    scheme: MinHashConfig, batch: pa.RecordBatch
) -> PairPredicate:
    signature_matrix = np.stack(
        from_binary_column(batch["signature"], np.uint16), axis=1
    )
    components = batch["component"].to_numpy()
    bands = batch["bucket"].to_numpy() % scheme.bands

    def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        candidate_mask = components[left, None] != components[right]
        band = bands[left[0]]
        left_sigs = signature_matrix.take(left, axis=1)
        right_sigs = signature_matrix.take(right, axis=1)
        for start in range(0, len(left), _COMPARE_BATCH_SIZE):
            chunk = slice(start, start + _COMPARE_BATCH_SIZE)
            matches = left_sigs[:, chunk, None] == right_sigs[:, None, :]
            earlier_bands = matches[: band * scheme.rows_per_band].reshape(
                band, scheme.rows_per_band, *matches.shape[1:]
            )
            shares_earlier_band = earlier_bands.all(axis=1).any(axis=0)
            candidate_mask[chunk] &= ~shares_earlier_band & scheme.signatures_allow(
                matches.sum(axis=0, dtype=np.uint16)
            )
        return candidate_mask

    return is_candidate_pair


def _verify_tiles(batches: Batches, scheme: MinHashConfig) -> Batches:
    edges = (
        edge
        for tile in iter_candidate_pairs(batches)
        for edge in _find_spanning_edges(*tile, scheme)
    )
    return coalesce_batches(edges, ["node", "component"])


def _find_spanning_edges(
    tile: pa.RecordBatch, candidate_mask: np.ndarray, scheme: MinHashConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verify a tile's candidate pairs against their full shingle sets, skipping pairs that are already connected."""
    shingle_sets = from_binary_column(tile["shingles"], np.uint64)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)
    in_current_set = np.zeros(len(unique_shingles), bool)
    components = tile["component"].to_numpy().copy()
    for row in np.flatnonzero(candidate_mask.any(axis=1)):
        candidates = np.flatnonzero(
            candidate_mask[row] & (components != components[row])
        )
        if not len(candidates):
            continue
        current_set = shingle_ids[offsets[row] : offsets[row + 1]]
        in_current_set[current_set] = True
        hits = in_current_set[
            shingle_ids[expand_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_current_set[current_set] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matched_components = np.unique(
            components[
                candidates[scheme.is_link(overlap, sizes[candidates] + sizes[row])]
            ]
        )
        if len(matched_components):
            yield matched_components, np.full(len(matched_components), components[row])
            components[np.isin(components, matched_components)] = components[row]
