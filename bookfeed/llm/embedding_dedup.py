"""Near-duplicate detection for embeddings, prefiltered with the binary codes of :mod:`bookfeed.llm.binary_codes`.

1. Identical vectors with the same label are deduplicated into one weighted node.
2. Random-hyperplane LSH assigns each label's nodes to one bucket per band. The number of hyperplanes scales with the
   size of the largest label, and the number of bands is chosen to keep the miss probability constant at any size.
3. Only codes are shuffled to the buckets. A pair is a candidate if the upper confidence bound of its estimate reaches
   the threshold, and is evaluated only in the first band where it collides.
4. Full vectors are joined back for the nodes in candidate pairs, and those pairs are verified exactly. Each tile emits
   a link count and one spanning edge per node, never a row per pair.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.llm.arrays import matrix_to_list_column, to_padded_matrix
from bookfeed.llm.binary_codes import (
    QUERY_BITS,
    BinaryCodes,
    encode,
    estimate,
    standard_error,
    l2_normalize,
)
from bookfeed.llm.components import (
    connected_components,
    local_components,
    with_component_id,
)
from bookfeed.llm.runtime import Batches, map_batches, workspace
from bookfeed.llm.skew import join_salted_summary, aggregate_with_salts
from bookfeed.llm.tiles import (
    PairPredicate,
    repartition_by_tile,
    assign_to_tiles,
    coalesce_batches,
    iter_candidate_pairs,
    screen,
)
from bookfeed.storage import materialize

_ENCODE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and recall settings for the cosine search.

    A pair exactly at the ``threshold`` shares no bucket with probability ``miss_rate``, and is filtered out only if
    its estimate is ``confidence`` standard errors too low. Both false negative rates fall quickly for closer pairs.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-7
    confidence: float = 6.0
    bucket_size: int = 128
    block_size: int = 512
    seed: int = 0

    def banding(self, max_label_size: int) -> tuple[int, int]:
        """Return the number of bands and of hyperplanes per band for a label with this many distinct vectors."""
        hyperplanes = math.ceil(math.log2(max(1, max_label_size / self.bucket_size)))
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** hyperplanes
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        ), hyperplanes


def all_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null or non-finite components."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf)), F.lit(False)
    )


def similar_vector_groups(
    embeddings: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity reaches the threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest ID in its connected component) and ``kept`` (whether that is the row's own ID).

    A row has no links if its ID or label is null, or its vector is null, empty, zero or contains a null or non-finite
    component. Vectors of different dimensions are never linked. Duplicate rows link to each other, rows with the same
    ID share a component, and empty input gives empty output. All other columns are dropped, whatever their names.
    """
    vector = F.col("embedding").cast("array<double>")
    has_keys = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    can_link = has_keys & all_finite(vector) & F.exists(vector, lambda x: x != 0)
    digest_parts = (
        F.xxhash64(F.lit(part), "label", vector).alias(part)
        for part in ("upper", "lower")
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.xxhash64("label", F.size(vector)).alias("family"),
        F.struct(*digest_parts).alias("digest"),
        can_link.alias("can_link"),
    )
    with workspace(rows.sparkSession) as persist_result:
        value_aggs = (F.any_value(name).alias(name) for name in ("family", "embedding"))
        dedup_aggs = (F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        nodes = aggregate_with_salts(
            rows.filter("can_link"), "digest", "vec_id", *dedup_aggs, *value_aggs
        )
        nodes = materialize(
            nodes.sortWithinPartitions("digest").withColumn(
                "node", F.monotonically_increasing_id()
            )
        )

        vectors = nodes.select("node", "first_id", "copies", "embedding")
        tiles = repartition_by_tile(
            _screen_candidates(nodes, search).join(vectors, "node"), "slot"
        )
        schema = "node long, n_links long, first_id long, linked_id long"
        verified_links = materialize(
            map_batches(tiles, _verify_candidates, schema, threshold=search.threshold)
        )

        link_counts = nodes.join(
            verified_links.groupBy("node").agg(F.sum("n_links").alias("to_others")),
            "node",
            "left",
        )
        n_links = (F.coalesce("to_others", F.lit(0)) + F.col("copies") - 1).alias(
            "n_links"
        )
        link_counts = link_counts.select("digest", "salts", "first_id", n_links)
        valid_rows = join_salted_summary(
            rows.filter("can_link"), link_counts, "digest", "vec_id"
        )
        valid_rows = materialize(valid_rows.select("vec_id", "first_id", "n_links"))
        components = connected_components(
            verified_links.select("first_id", "linked_id").union(
                valid_rows.drop("n_links")
            )
        )
        all_rows = valid_rows.select("vec_id", "n_links").union(
            rows.filter("NOT can_link").select("vec_id", F.lit(0))
        )
        return persist_result(with_component_id(all_rows, "vec_id", components))


def _screen_candidates(nodes: DataFrame, search: CosineSearch) -> DataFrame:
    max_label_size = nodes.groupBy("family").count().agg(F.max("count")).first()[0] or 0
    bands, hyperplanes = search.banding(max_label_size)
    schema = "node long, family long, cells array<long>, bits array<long>, factor float, low float, step float"
    vectors = nodes.select("node", "family", "embedding")
    codes = materialize(
        map_batches(
            vectors,
            _encode_batches,
            schema,
            bands=bands,
            hyperplanes=hyperplanes,
            seed=search.seed,
        )
    )

    band_hashes = codes.select(
        "node", "family", F.posexplode("cells").alias("band", "cell")
    )
    members = band_hashes.selectExpr(
        "node", "node AS component", "band", "xxhash64(family, band, cell) AS bucket"
    )
    buckets = aggregate_with_salts(
        members, "bucket", "node", F.count("*").alias("size")
    ).filter("size > 1")
    unanchored_buckets = buckets.withColumns(
        {"anchor": F.lit(None).cast("long"), "anchor_size": F.lit(0)}
    )
    tiled = assign_to_tiles(members, unanchored_buckets, search.block_size).join(
        codes, "node"
    )
    tiled = tiled.withColumn("earlier_cells", F.slice("cells", 1, F.col("band")))
    return screen(
        tiled.drop("cells", "family", "component"),
        partial(_build_bound_test, search),
        ["node"],
    )


def _encode_batches(
    batches: Batches, bands: int, hyperplanes: int, seed: int
) -> Batches:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in pc.unique(dims).to_pylist():
            same_dim_batch = batch.filter(pc.equal(dims, dim))
            normals = np.random.default_rng([seed, 1]).normal(
                size=(dim, bands * hyperplanes)
            )
            for start in range(0, len(same_dim_batch), _ENCODE_BATCH_SIZE):
                chunk = same_dim_batch.slice(start, _ENCODE_BATCH_SIZE)
                unit_vectors = l2_normalize(
                    to_padded_matrix(chunk["embedding"], np.float64)
                )
                hash_bits = (unit_vectors @ normals > 0).reshape(
                    len(unit_vectors), bands, hyperplanes
                )
                codes = encode(unit_vectors, seed)
                yield pa.record_batch(
                    {
                        "node": chunk["node"],
                        "family": chunk["family"],
                        "cells": matrix_to_list_column(
                            hash_bits @ (1 << np.arange(hyperplanes))
                        ),
                        "bits": matrix_to_list_column(
                            codes.bits.view(np.int64).reshape(len(unit_vectors), -1)
                        ),
                        "factor": codes.factor.astype(np.float32),
                        "low": codes.low.astype(np.float32),
                        "step": codes.step.astype(np.float32),
                    }
                )


def _build_bound_test(search: CosineSearch, batch: pa.RecordBatch) -> PairPredicate:
    bits = to_padded_matrix(batch["bits"], np.int64).view(np.uint64)
    n_words = pc.list_value_length(batch["bits"]).to_numpy()
    scalars = [batch[name].to_numpy() for name in ("factor", "low", "step")]
    earlier_hashes = to_padded_matrix(batch["earlier_cells"], np.int64)
    band = batch["band"].to_numpy()

    def get_codes(rows: np.ndarray) -> BinaryCodes:
        bit_planes = bits[rows, : n_words[rows[0]]].reshape(
            len(rows), 1 + QUERY_BITS, -1
        )
        return BinaryCodes(bit_planes, *(values[rows] for values in scalars))

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_first_collision = np.ones((len(left), len(right)), bool)
        for band_hashes in earlier_hashes.T[: band[left[0]]]:
            is_first_collision &= band_hashes[left, None] != band_hashes[right]
        if not is_first_collision.any():
            return is_first_collision
        stored = get_codes(left)
        queries = get_codes(right)
        upper_bound = estimate(stored, queries) + search.confidence * standard_error(
            stored, queries, search.threshold
        )
        return is_first_collision & (upper_bound >= search.threshold)

    return is_candidate


def _verify_candidates(batches: Batches, threshold: float) -> Batches:
    links = (
        _compute_exact_links(tile, candidate_mask, threshold)
        for tile, candidate_mask in iter_candidate_pairs(batches)
    )
    return coalesce_batches(links, ["node", "n_links", "first_id", "linked_id"])


def _compute_exact_links(
    tile: pa.RecordBatch, candidate_mask: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    unit_vectors = l2_normalize(to_padded_matrix(tile["embedding"], np.float64))
    adjacency = candidate_mask & (unit_vectors @ unit_vectors.T >= threshold)
    adjacency |= adjacency.T
    nodes, first_ids, copies = (
        tile[name].to_numpy() for name in ("node", "first_id", "copies")
    )
    n_links = adjacency @ copies
    has_links = n_links > 0
    return (
        nodes[has_links],
        n_links[has_links],
        first_ids[has_links],
        first_ids[local_components(adjacency)][has_links],
    )
