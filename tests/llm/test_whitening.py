"""Test the eigensolver against LAPACK, and distributed whitening against an in-memory NumPy reference."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from bookfeed.llm.qdwh import leading_eigenpairs, polar_factor
from bookfeed.llm.queries import whitened_components
from bookfeed.llm.whitening import MAX_WIDTH, Whitening, compute_moments
from tests.helpers import collect_rows, settings
from tests.llm.corpus import embeddings, read_sample_rows

INVALID_VECTORS = [None, [1.0, None, 1.0], [math.nan] * 3, [0.0, math.inf, 0.0]]
SPECTRA = {
    "spread": np.linspace(-3, 5, 40),
    "graded": np.geomspace(1e-12, 1e6, 30),
    "repeated": np.repeat([0.0, 1.0, 2.0], 7),
    "clustered": 1e6 + np.arange(12) * 1e-7,
    "rank_one": np.r_[np.zeros(15), 3.0],
    "even": np.full(6, 2.0),
    "zero": np.zeros(4),
    "single": np.array([7.0]),
}


def assert_valid_eigendecomposition(matrix):
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, len(matrix))
    tolerance = 1e-13 * np.linalg.norm(matrix)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1], rel=0, abs=tolerance
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-13
    assert leading_eigenpairs(matrix, 3)[0] == pytest.approx(
        eigenvalues[:3], rel=0, abs=tolerance
    )


def test_polar_factor_matches_svd():
    left, _, right = np.linalg.svd(np.random.default_rng(0).normal(size=(20, 20)))
    assert polar_factor(left * np.geomspace(1e-6, 1, 20) @ right) == pytest.approx(
        left @ right, abs=1e-9
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigensolver_is_accurate_to_double_precision(name):
    spectrum = SPECTRA[name]
    for seed in range(5):
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(len(spectrum),) * 2)
        ).Q
        matrix = rotation * spectrum @ rotation.T
        assert_valid_eigendecomposition((matrix + matrix.T) / 2)


def test_eigensolver_handles_shifts_equal_to_eigenvalues_of_integer_matrices():
    rng = np.random.default_rng(1)
    for size in [2, 3, 4, 6] * 50:
        matrix = rng.integers(-1, 2, (size, size)) * (rng.random((size, size)) < 0.4)
        assert_valid_eigendecomposition((matrix + matrix.T).astype(float))


def test_whitened_sample_matches_numpy_reference(spark, sample_folder):
    ids, vectors = zip(
        *sorted(read_sample_rows(sample_folder, "embeddings", "vec_id", "embedding"))
    )
    quantized = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    centered = quantized - quantized.mean(axis=0)
    eigenvalues, components = (
        part[..., ::-1] for part in np.linalg.eigh(centered.T @ centered / len(ids))
    )
    expected = (centered @ components / np.sqrt(eigenvalues))[:, :8]

    result = (
        whitened_components(spark, sample_folder)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 8) for name in result.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == range(1, 9)
    ).all()
    assert (actual["n"] == len(ids)).all() and actual["identity_error"].max() < 1e-10
    assert (
        actual["deviation"].T
        == ((len(ids) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * actual["whitened"][0]), abs=1e-8
    )
    assert actual["explained"] == pytest.approx(
        np.tile(eigenvalues[:8] / eigenvalues.sum(), (len(ids), 1))
    )


def test_whitening_handles_large_mean_duplicates_and_invalid_vectors(spark):
    valid = (
        1e9 + np.random.default_rng(2).normal(size=(200, 3)) @ np.triu(np.ones((3, 3)))
    ).tolist()
    valid += valid[:1] * 100
    df = embeddings(
        spark,
        [
            (n % 250 or None, vector, None)
            for n, vector in enumerate(valid + INVALID_VECTORS)
        ],
    )
    whitening = Whitening.fit(df)
    result = whitening.apply(df)
    whitened = np.array([vector for (vector,) in collect_rows(result, "embedding")])
    assert result.columns == df.columns and whitening.moments.count == len(
        whitened
    ) == len(valid)
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(3), abs=1e-6)
    assert (
        whitening.identity_error(df)
        < 1e-6
        < whitening.identity_error(df.filter("vec_id > 100"))
    )


def test_moments_are_single_pass_and_independent_of_partitioning_and_batching(spark):
    rng = np.random.default_rng(3)
    widths = [0] * 20 + [2] * 25 + [5, 1, 3] * 10 + [4] * 5
    vectors = [
        (100.0 * i + rng.normal(size=width)).tolist() for i, width in enumerate(widths)
    ]
    matrix = np.array([vector + [0] * (5 - len(vector)) for vector in vectors])
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<double>"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    for n_passes, n_partitions in enumerate([1, 4], start=1):
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
            count, mean, covariance = compute_moments(
                df.coalesce(n_partitions).mapInArrow(count_rows, df.schema)
            )
        assert count == len(vectors) and rows_read.value == n_passes * count
        assert mean == pytest.approx(matrix.mean(axis=0), rel=1e-13)
        assert covariance == pytest.approx(np.cov(matrix.T, bias=True), rel=1e-12)


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_drops_invalid_vectors_at_any_batch_position(spark, batch_rows):
    vectors = [
        [math.nan],
        [],
        [1.0, 2.0],
        None,
        [3.0, -math.inf],
        [],
        [None, 4.0],
        [5.0],
        *INVALID_VECTORS,
        [6.0, 9.0],
    ]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vector int, embedding array<float>"
    ).coalesce(1)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        whitening = Whitening.fit(df)
        assert collect_rows(whitening.apply(df), "vector") == [
            (1,),
            (2,),
            (5,),
            (7,),
            (12,),
        ]
    assert whitening.moments.count == 5 and whitening.moments.mean == pytest.approx(
        [12 / 5, 11 / 5]
    )


def test_identical_vectors_have_zero_variance_across_partitions(spark):
    whitening = Whitening.fit(
        spark.range(100, numPartitions=7).selectExpr(
            "array(0.1D, 1e9D / 3) AS embedding"
        )
    )
    assert (
        whitening.moments.mean.tolist() == [0.1, 1e9 / 3]
        and not whitening.moments.covariance.any()
    )


def test_rejects_vectors_exceeding_max_width(spark):
    with pytest.raises(PythonException, match="too wide"):
        Whitening.fit(
            spark.sql(f"SELECT array_repeat(1D, {MAX_WIDTH + 1}) AS embedding")
        )


@pytest.mark.parametrize("n_rows", [0, 50])
def test_save_load_round_trip_preserves_transform(spark, tmp_path, n_rows):
    df = spark.range(60, numPartitions=2).selectExpr(
        "id", "array(sin(id), cos(id * id), id % 7) AS embedding"
    )
    fitted = Whitening.fit(df.filter(f"id < {n_rows}"), n_components=2)
    fitted.save(spark, f"{tmp_path}/whitening")
    loaded = Whitening.load(spark, f"{tmp_path}/whitening")
    assert (
        loaded.moments.count == n_rows
        and loaded.explained.tolist() == fitted.explained.tolist()
    )
    assert collect_rows(loaded.apply(df)) == collect_rows(fitted.apply(df))


@pytest.mark.parametrize("n_earlier", [0, 25, 60])
def test_incremental_refit_matches_full_fit(spark, n_earlier):
    matrix = np.random.default_rng(4).normal(size=(60, 3)) + np.arange(60)[:, None] / 10
    matrix[:25, 2] = 0
    rows = [
        (n, vector[: 2 if n < 25 else 3], 0) for n, vector in enumerate(matrix.tolist())
    ]
    initial_fit = Whitening.fit(embeddings(spark, rows[:n_earlier]), n_components=1)
    refitted = initial_fit.refit_with(
        embeddings(spark, [*rows[n_earlier:], (60, None, 0)])
    )
    eigenvalues, components = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(matrix.T, bias=True))
    )
    assert refitted.moments.count == 60 and refitted.variances == pytest.approx(
        eigenvalues, rel=1e-12
    )
    assert np.abs(refitted.components.T @ components) == pytest.approx(
        np.eye(3), abs=1e-10
    )


def test_handles_ragged_vectors_tied_eigenvalues_and_zero_variance_components(spark):
    vectors = [[1.0], [-1.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0], []]
    df = embeddings(spark, [(n, vector, 0) for n, vector in enumerate(vectors)])
    whitening = Whitening.fit(df, n_components=8)
    assert (
        whitening.explained.tolist() == [0.5, 0.5, 0]
        and whitening.identity_error(df) < 1e-12
    )
    assert {
        vector[2] for (vector,) in collect_rows(whitening.apply(df), "embedding")
    } == {0}


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        (INVALID_VECTORS, []),
        ([[0.5]], [(0, 1, 1, 0, 0.0, 0.0, 0.0)]),
        (
            [[1e30], [0.0]],
            [(0, 1, 2, None, 1.0, 1.0, 0.0), (1, 1, 2, None, -1.0, 1.0, 0.0)],
        ),
    ],
)
def test_whitened_components_handles_empty_invalid_single_and_extreme_inputs(
    spark, tmp_path, vectors, expected
):
    rows = [(n, vector, 0) for n, vector in enumerate(vectors)]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(collect_rows(whitened_components(spark, str(tmp_path)))) == [
        pytest.approx(row) for row in expected
    ]
