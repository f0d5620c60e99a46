"""Exact top-k search by integer inner product, using a forest of M-trees under a single root.

Each vector is assigned to the ball of its nearest pivot, and the balls are partitioned into shards of bounded size.
Each shard is bulk-loaded into a tree whose pages are stored as table rows. A query searches its most promising shard
first, then uses the k-th score as a lower bound to search only the shards that :mod:`bookfeed.llm.routing` can't prune.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.llm.arrays import (
    matrix_to_list_column,
    compress_vector,
    to_padded_matrix,
    decompress_vector,
)
from bookfeed.llm.embedding_dedup import all_finite
from bookfeed.llm.expressions import uniform_draw
from bookfeed.llm.metric_tree import Page, KnnSearch, bulk_load
from bookfeed.llm.routing import (
    BallIndex,
    assign_balls_to_shards,
    find_nearest_pivots,
    select_farthest_pivots,
)
from bookfeed.llm.runtime import Batches, map_batches, workspace
from bookfeed.operators.joins import skew_safe_join
from bookfeed.storage import materialize

# Vector components per shard or query block, e.g. 16,384 vectors of 64 dimensions.
SHARD_COMPONENTS = 1 << 20
PAGE_CAPACITY = 128

# Pivots are selected from a sample of at most this many components, which also bounds the size of the broadcast root.
# The choice of pivots affects pruning efficiency, never the results.
SAMPLE_COMPONENTS = 1 << 20
MAX_PIVOTS = 2048
VECTORS_PER_PIVOT = 16

_ROWS_PER_SLICE = 1024
_PACKED_COLUMNS = ("targets", "vectors", "radii", "parent_distances")
_PAGE_SCHEMA = "shard long, page_no long, sphere double, is_leaf boolean, " + ", ".join(
    f"{name} binary" for name in _PACKED_COLUMNS
)
_MEMBER_SCHEMA = "vec_id long, vector array<long>, ball long, distance double"
_ROUTE_SCHEMA = "first_shard long, n_shards long"


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if the id is null, or if the embedding is null or contains a null or non-finite component.
    """
    embedding = F.col("embedding").cast("array<double>")
    valid = embeddings.filter(F.col("vec_id").isNotNull() & all_finite(embedding))
    vector = F.transform(embedding, lambda x: F.floor(x * scale))
    return valid.select(F.col("vec_id").cast("long"), vector.alias("vector"))


@dataclass(frozen=True)
class MetricIndex:
    """An index of the root's ``balls`` and the ``pages`` of one M-tree per shard. Both can be saved as tables."""

    balls: DataFrame
    pages: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_components: int = SHARD_COMPONENTS,
        page_capacity: int = PAGE_CAPACITY,
        max_pivots: int = MAX_PIVOTS,
    ) -> "MetricIndex":
        """Build an index from ``vec_id`` and ``vector`` rows, as returned by :func:`quantize`.

        Rows are deduplicated and other columns are ignored, regardless of name. Identical vectors with different ids
        are spread over as many shards as needed. Empty input produces an index that returns no results.
        """
        spark = vectors.sparkSession
        with workspace(spark) as retain:
            distinct = materialize(vectors.select("vec_id", "vector").distinct())
            pivots = _choose_pivots(distinct, max_pivots)
            broadcast_pivots = spark.sparkContext.broadcast(pivots)
            members = materialize(
                map_batches(
                    distinct, _assign_to_balls, _MEMBER_SCHEMA, shared=broadcast_pivots
                )
            )
            ball_stats = members.groupBy("ball").agg(
                F.count("*").alias("size"), F.max("distance").alias("radius")
            )
            balls = _build_shard_assignments(
                ball_stats.toArrow().sort_by("ball"),
                pivots,
                max(shard_components // pivots.shape[1], 1),
            )
            balls = retain(spark.createDataFrame(balls))

            assigned = members.join(F.broadcast(balls.drop("pivot")), "ball")
            shard = F.col("first_shard") + F.pmod(
                F.xxhash64("vec_id", "vector"), "n_shards"
            )
            shards = assigned.select("vec_id", "vector", shard.alias("shard")).groupBy(
                "shard"
            )
            return cls(
                balls,
                retain(
                    shards.applyInArrow(
                        lambda rows: _build_tree(rows, page_capacity), _PAGE_SCHEMA
                    )
                ),
            )

    def search(
        self, queries: DataFrame, k: int, block_components: int = SHARD_COMPONENTS
    ) -> DataFrame:
        """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Queries have the same columns as the indexed rows and never match a row with their own id. Ties are broken by
        the smaller id, and a query with fewer than ``k`` candidates returns fewer rows. Queries are deduplicated by
        id, keeping the smallest vector. Shorter vectors are zero-padded, and scores are clamped to the range of a long.
        """
        ball_table = self.balls.toArrow()
        columns = (
            ball_table[name].to_numpy()
            for name in ("radius", "first_shard", "n_shards")
        )
        root = queries.sparkSession.sparkContext.broadcast(
            BallIndex(to_padded_matrix(ball_table["pivot"], np.float64), *columns)
        )

        def route(df: DataFrame) -> DataFrame:
            return map_batches(
                df, _route_queries, f"{df.schema.toDDL()}, {_ROUTE_SCHEMA}", root=root
            )

        with workspace(queries.sparkSession) as retain:
            routed = route(
                queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
            )
            home_shard = F.col("first_shard") + F.pmod(
                F.xxhash64("vec_id", "vector"), "n_shards"
            )
            initial_probes = materialize(
                routed.select(
                    "vec_id",
                    "vector",
                    home_shard.alias("shard"),
                    F.lit(-np.inf).alias("floor"),
                )
            )
            initial_results = materialize(
                self._visit(initial_probes, k, block_components)
            )

            bounded = _with_score_lower_bounds(
                initial_probes, initial_results, k
            ).withColumnRenamed("shard", "home")
            shard_ids = F.explode(
                F.sequence("first_shard", F.col("first_shard") + F.col("n_shards") - 1)
            )
            remaining_probes = (
                route(bounded)
                .withColumn("shard", shard_ids)
                .filter("shard <> home")
                .select(*initial_probes.columns)
            )
            candidates = initial_results.union(
                self._visit(materialize(remaining_probes), k, block_components)
            )
            rank = F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            )
            return retain(
                candidates.select(
                    "query_id", rank.alias("rank"), "vec_id", "score"
                ).filter(F.col("rank") <= k)
            )

    def _visit(self, probes: DataFrame, k: int, block_components: int) -> DataFrame:
        """Search each query's ``shard``. A shard's tree is replicated once per block of queries routed to it."""
        n_components = F.count("*") * F.greatest(F.max(F.size("vector")), F.lit(1))
        block_counts = materialize(
            probes.groupBy("shard").agg(
                F.ceil(n_components / block_components).alias("n_blocks")
            )
        )
        queries = skew_safe_join(probes, block_counts, ["shard"]).withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), "n_blocks")
        )
        block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
        trees = self.pages.join(block_counts, "shard").withColumn("block", block_ids)
        cogrouped = (
            trees.drop("n_blocks")
            .groupBy("shard", "block")
            .cogroup(queries.groupBy("shard", "block"))
        )
        schema = "query_id long, vec_id long, score long"
        return cogrouped.applyInArrow(
            lambda pages, query_block: _search_tree(pages, query_block, k), schema
        )


def _choose_pivots(vectors: DataFrame, max_pivots: int) -> np.ndarray:
    n_rows, width = vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample_size = max(
        min(SAMPLE_COMPONENTS // width, max_pivots * VECTORS_PER_PIVOT), 1
    )
    sample_key = uniform_draw("vec_id", "vector")
    sample = (
        vectors.filter(sample_key < (2 * sample_size + 100) / max(n_rows, 1))
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    return select_farthest_pivots(
        _to_padded_matrix(sample["vector"], width),
        min(max_pivots, n_rows // VECTORS_PER_PIVOT + 1),
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = to_padded_matrix(vectors, np.float64)[:, :width]
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _slice_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _ROWS_PER_SLICE)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_SLICE)
    )


def _assign_to_balls(batches: Batches, shared: Broadcast) -> Batches:
    pivots = shared.value
    for batch in _slice_batches(batches):
        points = _to_padded_matrix(batch["vector"], pivots.shape[1])
        balls = find_nearest_pivots(points, pivots)
        distances = np.linalg.norm(points - pivots[balls], axis=1)
        yield batch.append_column("ball", pa.array(balls)).append_column(
            "distance", pa.array(distances)
        )


def _build_shard_assignments(
    ball_stats: pa.Table, pivots: np.ndarray, capacity: int
) -> pa.Table:
    pivots = pivots[ball_stats["ball"].to_numpy()]
    first_shards, n_shards = assign_balls_to_shards(
        pivots, ball_stats["size"].to_numpy(), capacity
    )
    assignment_cols = {
        "pivot": matrix_to_list_column(pivots),
        "first_shard": first_shards,
        "n_shards": n_shards,
    }
    return pa.table(
        {"ball": ball_stats["ball"], "radius": ball_stats["radius"], **assignment_cols}
    )


def _with_score_lower_bounds(
    queries: DataFrame, results: DataFrame, k: int
) -> DataFrame:
    """Set each query's ``floor`` to its k-th score, unless it has fewer results or that score is the minimum long."""
    kth_score = F.when(
        (F.count("*") == k) & (F.min("score") > -(2**63)), F.min("score").cast("double")
    )
    lower_bounds = results.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score.alias("kth")
    )
    return (
        queries.join(lower_bounds, "vec_id", "left")
        .withColumn("floor", F.coalesce("kth", "floor"))
        .drop("kth")
    )


def _route_queries(batches: Batches, root: Broadcast) -> Batches:
    """Route each query to its most promising shard range or, given a ``floor``, to all that may reach that score."""
    balls = root.value
    for batch in _slice_batches(batches) if len(balls.pivots) else ():
        queries = _to_padded_matrix(batch["vector"], balls.pivots.shape[1])
        if "floor" in batch.column_names:
            query_indices, ball_indices = balls.in_reach(
                queries, batch["floor"].to_numpy()
            )
        else:
            query_indices = np.arange(len(batch))
            ball_indices = balls.most_promising(queries)
        for start in range(0, len(query_indices), _ROWS_PER_SLICE):
            chunk = slice(start, start + _ROWS_PER_SLICE)
            routed = batch.take(query_indices[chunk]).append_column(
                "first_shard", pa.array(balls.first_shards[ball_indices[chunk]])
            )
            yield routed.append_column(
                "n_shards", pa.array(balls.n_shards[ball_indices[chunk]])
            )


def _build_tree(rows: pa.Table, capacity: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    pages, sphere = bulk_load(
        rows["vec_id"].to_numpy(), to_padded_matrix(rows["vector"], np.int64), capacity
    )
    return pa.Table.from_pylist(
        [
            {
                "shard": rows["shard"][0].as_py(),
                "page_no": page_no,
                "sphere": sphere,
                "is_leaf": page.is_leaf,
            }
            | {
                name: compress_vector(getattr(page, name).ravel())
                for name in _PACKED_COLUMNS
            }
            for page_no, page in enumerate(pages)
        ]
    )


def _read_page(row: dict) -> Page:
    targets, vectors, radii, parent_distances = (
        decompress_vector(row[name]) for name in _PACKED_COLUMNS
    )
    vectors = vectors.reshape(len(targets), len(vectors) // len(targets))
    return Page(row["is_leaf"], targets, vectors, radii, parent_distances)


def _search_tree(page_rows: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    results = [(np.zeros(0, np.int64),) * 3]
    if len(page_rows) and len(query_block):
        pages = [_read_page(row) for row in page_rows.sort_by("page_no").to_pylist()]
        ids = query_block["vec_id"].to_numpy()
        queries = to_padded_matrix(query_block["vector"], np.int64)
        sphere = page_rows["sphere"][0].as_py()
        lower_bounds = query_block["floor"].to_numpy()
        for start in range(0, len(ids), _ROWS_PER_SLICE):
            chunk = slice(start, start + _ROWS_PER_SLICE)
            knn = KnnSearch(
                pages, sphere, ids[chunk], queries[chunk], k, lower_bounds[chunk]
            )
            query_ids = np.repeat(ids[chunk], knn.found.sum(axis=1))
            results.append((query_ids, knn.ids[knn.found], knn.scores[knn.found]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )
