"""Tests for binary codes, and for embedding deduplication against a brute-force all-pairs reference."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from bookfeed.llm.binary_codes import encode, estimate, standard_error, l2_normalize
from bookfeed.llm.embedding_dedup import CosineSearch, similar_vector_groups
from bookfeed.llm.queries import embedding_duplicates
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import embeddings, read_sample_rows, smallest_reachable


def brute_force_dedup(rows):
    def normalize_if_valid(vec_id, vector, label):
        if (
            None not in (vec_id, vector, label)
            and None not in vector
            and 0 < math.hypot(*vector) < math.inf
        ):
            return np.array(vector) / math.hypot(*vector)

    unit_vectors = {
        index: normalized
        for index, row in enumerate(rows)
        if (normalized := normalize_if_valid(*row)) is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if rows[a][2] == rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    degrees = Counter(index for edge in edges for index in edge)
    roots = smallest_reachable(
        (row[0] for row in rows), ((rows[a][0], rows[b][0]) for a, b in edges)
    )
    return [
        (row[0], degrees[index], roots[row[0]], roots[row[0]] == row[0])
        for index, row in enumerate(rows)
    ]


@pytest.mark.parametrize("cosine", [0.0, 0.7, 0.98])
def test_estimates_are_unbiased_and_match_standard_error(cosine):
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (cosine, math.sqrt(1 - cosine**2))
    codes_per_seed = [encode(pair, seed) for seed in range(400)]
    errors = np.array(
        [estimate(codes, codes)[0, 1] - cosine for codes in codes_per_seed]
    )
    expected_std = np.mean(
        [standard_error(codes, codes, cosine)[0, 1] for codes in codes_per_seed]
    )
    assert abs(errors.mean()) < 3 * expected_std / math.sqrt(len(errors))
    assert 0.7 * expected_std < errors.std() < 1.1 * expected_std


def test_confidence_bound_prunes_unrelated_pairs():
    codes = encode(
        l2_normalize(np.random.default_rng(0).normal(size=(300, 64))), seed=0
    )
    is_candidate = (
        estimate(codes, codes)
        + CosineSearch.confidence * standard_error(codes, codes, 0.98)
        >= 0.98
    )
    assert (is_candidate == np.eye(300, dtype=bool)).all()


@pytest.mark.parametrize("size", [0, 100, 10_000, 10**10])
def test_banding_bounds_miss_rate_and_bucket_size(size):
    bands, hyperplanes = CosineSearch().banding(size)
    assert (
        1 - (1 - math.acos(0.98) / math.pi) ** hyperplanes
    ) ** bands <= CosineSearch.miss_rate
    assert size / 2**hyperplanes <= CosineSearch.bucket_size


def test_handles_dense_clusters_duplicates_borderline_pairs_and_edge_cases(spark):
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=24)
    cluster = centroid + rng.normal(size=(250, 24)) * rng.uniform(0.05, 0.25, (250, 1))
    vectors = [
        *cluster.tolist(),
        *rng.normal(size=(100, 24)).tolist(),
        *[cluster[0].tolist()] * 120,
    ]
    rows = [
        (int(n), vector, int(n % 7 == 0))
        for n, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1e200, 1e200],
        [1e-200] * 2,
        [1.0] * 3,
    ]
    rows += [(1000 + n, vector, 0) for n, vector in enumerate(edge_cases * 2)]
    rows += [
        (2000, vectors[1], None),
        (2001, vectors[1], None),
        (None, vectors[1], 0),
        rows[5],
    ]
    actual = similar_vector_groups(
        embeddings(spark, rows), CosineSearch(bucket_size=16, block_size=32)
    )
    assert_same_rows(collect_rows(actual), brute_force_dedup(rows))


def test_sample_data_matches_brute_force(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "embeddings", "vec_id", "embedding", "label")
    assert_same_rows(
        collect_rows(embedding_duplicates(spark, sample_folder)),
        brute_force_dedup(rows),
    )


def test_empty_input_returns_no_groups(spark):
    assert similar_vector_groups(embeddings(spark, [])).count() == 0
