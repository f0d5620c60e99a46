"""Test the M-tree and the sharded top-k search against brute-force pairwise scoring."""

import math
from collections import Counter

import numpy as np
import pytest

from bookfeed.llm.arrays import decompress_vector
from bookfeed.llm.metric_tree import KnnSearch, bulk_load
from bookfeed.llm.queries import top_inner_products
from bookfeed.llm.top_k import MetricIndex, quantize
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import embeddings, read_sample_rows


def brute_force_top_k(rows, every, k):
    quantized = {
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, vector, *_ in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id, query in quantized:
        if query_id % every == 0:
            ranked = sorted(
                (-sum(a * b for a, b in zip(query, v)), n)
                for n, v in quantized
                if n != query_id
            )
            yield from (
                (query_id, rank, n, -neg_score)
                for rank, (neg_score, n) in enumerate(ranked[:k], start=1)
            )


def shard_sizes(index):
    leaves = collect_rows(index.pages.filter("is_leaf"), "shard", "targets")
    return Counter(
        shard for shard, targets in leaves for _ in decompress_vector(targets)
    )


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 12)) * 1000
    return (
        centroids[rng.integers(40, size=6000)] + rng.normal(size=(6000, 12)) * 40
    ).astype(int)


def test_pages_respect_capacity_and_store_exact_radii_and_parent_distances(clustered):
    pages, squared_radius = bulk_load(np.arange(len(clustered)), clustered, capacity=16)

    def lift_to_sphere(vectors):
        return np.column_stack(
            [vectors, np.sqrt(squared_radius - (vectors**2).sum(axis=1))]
        )

    def validate_subtree(page, routing_point):
        points = lift_to_sphere(page.vectors)
        assert len(points) <= 16
        assert routing_point is None or np.allclose(
            page.parent_distances, np.linalg.norm(points - routing_point, axis=1)
        )
        if page.is_leaf:
            return points
        subtrees = [
            validate_subtree(pages[child], point)
            for child, point in zip(page.targets, points)
        ]
        assert np.allclose(
            page.radii,
            [
                np.linalg.norm(subtree - center, axis=1).max()
                for subtree, center in zip(subtrees, points)
            ],
        )
        return np.concatenate(subtrees)

    assert len(validate_subtree(pages[0], None)) == len(clustered)


def test_pruning_skips_most_inner_products_and_stays_exact(clustered):
    ids = np.arange(len(clustered))
    result = KnnSearch(
        *bulk_load(ids, clustered, capacity=32), -1 - ids[:200], clustered[:200], k=5
    )
    assert (
        result.ids
        == np.argsort(-clustered[:200] @ clustered.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert result.n_computed < 0.3 * 200 * len(clustered)


def test_search_handles_multiple_shards_blocks_ties_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    vectors = [
        *(rng.integers(-2, 3, (400, 4)) * rng.choice([0.5, 3], (400, 1))).tolist(),
        *[[6.0] * 4] * 200,
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan] * 4,
        [-math.inf] * 4,
        [-0.0001],
        [9.0] * 6,
        [1e6] * 4,
    ]
    rows = [
        (n, vector, None)
        for n, vector in [*enumerate(vectors), *zip(range(-900, 0, 10), edge_cases * 2)]
    ]
    rows += [(None, [9.0] * 4, 1), rows[0], rows[1]]
    quantized_df = quantize(embeddings(spark, rows), 1024)
    index = MetricIndex.build(quantized_df, shard_components=1000, page_capacity=8)
    neighbors_df = index.search(
        quantized_df.filter("vec_id % 10 = 0"), k=7, block_components=200
    )
    assert len(shard_sizes(index)) > 1
    assert_same_rows(collect_rows(neighbors_df), brute_force_top_k(rows, every=10, k=7))


def test_search_prunes_most_shards_and_duplicate_vectors_respect_shard_capacity(
    spark, clustered, monkeypatch
):
    vectors = np.where(
        np.arange(len(clustered))[:, None] % 3 == 1, clustered[1], clustered
    )
    rows = [(n, vector, 0) for n, vector in enumerate((vectors / 1024).tolist())]
    quantized_df = quantize(embeddings(spark, rows), 1024)
    original_visit = MetricIndex._visit
    visit_counts = []
    index = MetricIndex.build(quantized_df, shard_components=300 * 12, page_capacity=32)
    sizes = shard_sizes(index)
    assert sizes.total() == len(rows) and max(sizes.values()) <= 300

    monkeypatch.setattr(
        MetricIndex,
        "_visit",
        lambda *args: visit_counts.append(args[1].count()) or original_visit(*args),
    )
    neighbors_df = index.search(quantized_df.filter("vec_id % 100 = 0"), k=5)
    assert_same_rows(
        collect_rows(neighbors_df), brute_force_top_k(rows, every=100, k=5)
    )
    assert sum(visit_counts) < 0.25 * 60 * len(sizes)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_search_handles_fewer_than_k_candidates(spark, n_rows):
    rows = [(n, [1.0, float(n)], 0) for n in range(n_rows)]
    quantized_df = quantize(embeddings(spark, rows), 1024)
    assert_same_rows(
        collect_rows(MetricIndex.build(quantized_df).search(quantized_df, k=10)),
        brute_force_top_k(rows, every=1, k=10),
    )


def test_scores_saturate_on_int64_overflow():
    vectors = np.array([[2**62, 2**62], [2**62, 0], [-(2**62), 0]])
    result = KnnSearch(
        *bulk_load(np.arange(3), vectors, capacity=4), np.array([0]), vectors[:1], k=2
    )
    assert result.scores.tolist() == [[2**63 - 1, -(2**63)]]


def test_sample_top_k_matches_brute_force(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        collect_rows(top_inner_products(spark, sample_folder)),
        brute_force_top_k(rows, every=100, k=10),
    )
