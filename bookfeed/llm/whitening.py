"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Each batch of vectors is centred on its own mean before products are computed. Tasks merge the moments of their batches,
and Spark merges the per-task moments element-wise (Chan, Golub and LeVeque, 1983), so fitting takes a single pass. Only
the covariance matrix is collected to the driver, where :mod:`bookfeed.llm.qdwh` computes its eigendecomposition. The
broadcast projection is equally small, so neither grows with the row count, and the vectors are never shuffled.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookfeed.llm.arrays import (
    matrix_to_list_column,
    lengths_to_offsets,
    to_padded_matrix,
)
from bookfeed.llm.qdwh import EPSILON, leading_eigenpairs
from bookfeed.llm.runtime import Batches, map_batches

# A covariance matrix of this width takes 128 MiB.
MAX_WIDTH = 4096

_PARTIAL_MOMENTS_SCHEMA = (
    "place long, count long, row_mean double, column_mean double, own double"
)
_COUNT_ROW_INDEX = -1


class Moments(NamedTuple):
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute the moments of the rows of a non-empty matrix."""
        if (width := matrix.shape[1]) > MAX_WIDTH:
            raise ValueError(
                f"vectors of {width} entries are too wide for one covariance; the most is {MAX_WIDTH}"
            )
        shifted = matrix - matrix[0]
        centred = shifted - shifted.mean(axis=0)
        return cls(
            len(matrix),
            matrix[0] + shifted.mean(axis=0),
            centred.T @ centred / len(matrix),
        )

    def pooled_with(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of vectors, zero-padding the narrower ones."""
        narrow, wide = sorted((self, other), key=lambda moments: len(moments.mean))
        padding = (0, len(wide.mean) - len(narrow.mean))
        weight = narrow.count / (self.count + other.count)
        delta = np.pad(narrow.mean, padding) - wide.mean
        within = (
            weight * np.pad(narrow.covariance, padding) + (1 - weight) * wide.covariance
        )
        between = np.outer(weight * delta, (1 - weight) * delta)
        return Moments(
            self.count + other.count, wide.mean + weight * delta, within + between
        )


def _filter_finite_vectors(batches: Batches, column: str) -> Batches:
    """Keep the rows whose vector is non-null and entirely finite, skipping empty batches.

    Spark would evaluate this filter per element in interpreted mode, which is slower than all the subsequent
    arithmetic.
    """
    for batch in batches:
        vectors = batch[column]
        offsets = lengths_to_offsets(
            pc.list_value_length(vectors).fill_null(0).to_numpy()
        )
        non_finite = np.flatnonzero(
            ~np.isfinite(pc.list_flatten(vectors).to_numpy(zero_copy_only=False))
        )
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False) & (
            np.diff(np.searchsorted(non_finite, offsets)) == 0
        )
        if is_valid.any():
            yield batch if is_valid.all() else batch.filter(pa.array(is_valid))


def compute_moments(embeddings: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors in one pass, centring them before products are computed."""
    return _merge_moments(
        map_batches(
            _select_vectors(embeddings, column),
            _partial_moments,
            _PARTIAL_MOMENTS_SCHEMA,
        )
    )


def _select_vectors(embeddings: DataFrame, column: str) -> DataFrame:
    return embeddings.select(F.col(column).cast("array<double>").alias("vector"))


def _partial_moments(batches: Batches) -> Batches:
    """Yield a task's moments as one row per lower-triangle covariance entry, plus one count-only row."""
    total = Moments(0, np.zeros(0), np.zeros((0, 0)))
    for batch in _filter_finite_vectors(batches, "vector"):
        total = total.pooled_with(
            Moments.of(to_padded_matrix(batch["vector"], np.float64))
        )
    rows, columns = np.tril_indices(len(total.mean))
    moment_cols = {
        "row_mean": total.mean[rows],
        "column_mean": total.mean[columns],
        "own": total.covariance[rows, columns],
    }
    metadata_cols = {
        "place": np.arange(_COUNT_ROW_INDEX, len(rows)),
        "count": np.full(len(rows) + 1, total.count),
    }
    if total.count:
        yield pa.record_batch(
            metadata_cols
            | {name: np.append(0.0, values) for name, values in moment_cols.items()}
        )


def _merge_moments(partials: DataFrame) -> Moments:
    """Merge per-task moments element-wise: the weighted mean of the covariances plus the covariance of the means."""
    entry_window = Window.partitionBy("place")
    weighted = partials.withColumn(
        "share", F.col("count") / F.sum("count").over(entry_window)
    )
    weight = F.col("share")
    mean_cols = ("row_mean", "column_mean")
    # Average the means as offsets from their minimum, so identical means incur no rounding error.
    with_minimums = weighted.withColumns(
        {f"lowest_{name}": F.min(name).over(entry_window) for name in mean_cols}
    )
    offsets = {
        name: F.sum(weight * (F.col(name) - F.col(f"lowest_{name}"))).over(entry_window)
        for name in mean_cols
    }
    with_pooled_means = with_minimums.withColumns(
        {
            f"pooled_{name}": F.col(f"lowest_{name}") + offsets[name]
            for name in mean_cols
        }
    )
    row_delta, column_delta = (
        F.col(name) - F.col(f"pooled_{name}") for name in mean_cols
    )
    pooled_covariance = F.sum(weight * (F.col("own") + row_delta * column_delta))
    pooled = with_pooled_means.groupBy("place").agg(
        F.sum("count"),
        *(F.max(f"pooled_{name}") for name in mean_cols),
        pooled_covariance,
    )
    _, counts, *moment_arrays = (
        column.to_numpy() for column in pooled.toArrow().sort_by("place").columns
    )

    count, (row_means, column_means, covariances) = int(counts.max(initial=0)), (
        values[1:] for values in moment_arrays
    )
    coverage = counts[1:] / max(count, 1)
    rows, columns = np.tril_indices(width := math.isqrt(2 * len(coverage)))
    mean = (coverage * row_means)[rows == columns]
    covariance = np.zeros((width, width))
    # A task whose vectors are all too short for an entry's row dimension contributes zeros in that dimension, but not
    # necessarily in the entry's column dimension.
    between = np.where(coverage < 1, row_means * (column_means - mean[columns]), 0.0)
    covariance[rows, columns] = covariance[columns, rows] = coverage * (
        covariances + between
    )
    return Moments(count, mean, covariance)


def _center_vectors(vectors: pa.Array, mean: np.ndarray) -> np.ndarray:
    matrix = to_padded_matrix(vectors, np.float64)[:, : len(mean)]
    return np.pad(matrix, ((0, 0), (0, len(mean) - matrix.shape[1]))) - mean


@dataclass(frozen=True, eq=False)
class Whitening:
    """A whitening transform defined by the leading principal components of a set of vectors.

    Attributes:
        moments: Moments of the training vectors.
        variances: Eigenvalues in descending order, with those at the level of rounding error set to 0.
        components: Unit eigenvectors of the covariance matrix, as columns.
    """

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        n_components: int = MAX_WIDTH,
        column: str = "embedding",
    ) -> "Whitening":
        """Fit the principal components on all non-null vectors that have no null or non-finite entry.

        The number of components is capped at the length of the longest vector, and shorter vectors are zero-padded.
        Rows are not deduplicated. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. Empty
        input produces no components.
        """
        return cls.of(compute_moments(embeddings, column), n_components)

    def refit_with(
        self,
        new_embeddings: DataFrame,
        n_components: int = MAX_WIDTH,
        column: str = "embedding",
    ) -> "Whitening":
        """Refit incrementally, reading only ``new_embeddings``. Equivalent to :meth:`fit` on the old and new vectors.

        Components may rotate or flip sign, so previously whitened vectors must be recomputed.
        """
        new_moments = compute_moments(new_embeddings, column)
        return self.of(
            (
                self.moments.pooled_with(new_moments)
                if new_moments.count
                else self.moments
            ),
            n_components,
        )

    @classmethod
    def of(cls, moments: Moments, n_components: int = MAX_WIDTH) -> "Whitening":
        """Build the transform from precomputed moments."""
        if not np.isfinite(np.linalg.norm(moments.covariance)):
            raise ValueError(
                "the vectors' entries are too large for a covariance in double precision"
            )
        variances, components = leading_eigenpairs(moments.covariance, n_components)
        tolerance = (
            len(moments.mean)
            * EPSILON
            * (np.trace(moments.covariance) + EPSILON * moments.mean @ moments.mean)
        )
        return cls(moments, np.where(variances > tolerance, variances, 0.0), components)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the transform to a new Parquet directory, one row per dimension, so later jobs can reuse it."""
        width = len(self.moments.mean)
        table = {
            "dimension": np.arange(width),
            "count": np.full(width, self.moments.count),
            "mean": self.moments.mean,
            "variance": np.pad(self.variances, (0, width - len(self.variances))),
            "covariance": matrix_to_list_column(self.moments.covariance),
            "components": matrix_to_list_column(self.components),
        }
        spark.createDataFrame(pa.table(table)).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a transform written by :meth:`save`. The round trip is bit-exact."""
        table = spark.read.parquet(path).toArrow().sort_by("dimension")
        counts, mean, variances = (
            table[name].to_numpy() for name in ("count", "mean", "variance")
        )
        matrices = (
            table[name].combine_chunks() for name in ("covariance", "components")
        )
        covariance, components = (
            to_padded_matrix(rows, np.float64) for rows in matrices
        )
        return cls(
            Moments(int(counts.max(initial=0)), mean, covariance),
            variances[: components.shape[1]],
            components,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (np.trace(self.moments.covariance) or 1.0)

    def apply(self, embeddings: DataFrame, column: str = "embedding") -> DataFrame:
        """Replace ``column`` with the whitened vector, dropping rows whose vector is invalid.

        Zero-variance components are 0 in every row, and entries beyond the fitted width are ignored. Other columns are
        preserved regardless of name, and empty input returns no rows.
        """
        df = embeddings.withColumn(column, F.col(column).cast("array<double>"))
        return map_batches(
            df,
            _whiten,
            df.schema.toDDL(),
            column=column,
            shared=self._shared(df.sparkSession),
        )

    def identity_error(self, embeddings: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance of all rows and the identity matrix.

        Zero-variance components are expected to keep a variance of 0.
        """
        vectors = _select_vectors(embeddings, column)
        broadcast_transform = self._shared(embeddings.sparkSession)
        measured = _merge_moments(
            map_batches(
                vectors,
                _whitened_moments,
                _PARTIAL_MOMENTS_SCHEMA,
                shared=broadcast_transform,
            )
        )
        if not measured.count:
            return 0.0
        return float(
            np.abs(measured.covariance - np.diag(self.variances > 0)).max(initial=0)
        )

    def _shared(self, spark: SparkSession) -> Broadcast:
        scales = np.divide(
            1,
            np.sqrt(self.variances),
            out=np.zeros(len(self.variances)),
            where=self.variances > 0,
        )
        return spark.sparkContext.broadcast(
            (self.moments.mean, self.components * scales)
        )


def _whiten(batches: Batches, column: str, shared: Broadcast) -> Batches:
    mean, projection = shared.value
    for batch in _filter_finite_vectors(batches, column):
        whitened = matrix_to_list_column(
            _center_vectors(batch[column], mean) @ projection
        )
        yield batch.set_column(batch.schema.get_field_index(column), column, whitened)


def _whitened_moments(batches: Batches, shared: Broadcast) -> Batches:
    return _partial_moments(_whiten(batches, "vector", shared))
