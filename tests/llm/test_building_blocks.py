"""Tests for salted joins, tiling, connected components and vector compression."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bookfeed.llm.arrays import (
    compress_vector,
    split_words,
    decompress_vector,
    rebatch_by_group,
)
from bookfeed.llm.components import connected_components, local_components
from bookfeed.llm.runtime import workspace
from bookfeed.llm.skew import salted_lookup_join, aggregate_with_salts
from bookfeed.llm.tiles import TILE_KEYS, assign_to_tiles
from bookfeed.storage import materialize
from tests.helpers import assert_same_rows, collect_rows, settings
from tests.llm.corpus import smallest_reachable


@pytest.mark.parametrize("dtype", [np.uint32, np.int64, np.uint64, np.float64])
@pytest.mark.parametrize("size", [0, 1, 1000])
def test_vector_compression_round_trips(dtype, size):
    values = np.random.default_rng(0).integers(0, 2**32, size).astype(dtype)
    assert (
        decompress_vector(compress_vector(values)).dtype == dtype
        and (decompress_vector(compress_vector(values)) == values).all()
    )


def test_split_words_splits_on_ascii_whitespace_only():
    words = split_words(
        pa.array(["skipped", " a\x0bb\u00a0c  a ", None, "", "\x1cd"])[1:]
    )
    assert words.distinct.take(words.indexes).to_pylist() == [
        "a",
        "b\u00a0c",
        "a",
        "\x1cd",
    ]
    assert words.counts.tolist() == [3, 0, 0, 1]


def test_rebatch_preserves_groups_spanning_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3, 4], [4])
    ]
    groups = [
        batch["key"][group].to_pylist()
        for batch, batch_groups in rebatch_by_group(iter(batches), ["key"])
        for group in batch_groups
    ]
    assert groups == [[1], [2, 2, 2], [3], [4, 4]]


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "16"}):
        joined = collect_rows(
            salted_lookup_join(skewed_df, lookup_df, "key", "id"),
            "id",
            "value",
            F.spark_partition_id(),
        )
    assert sorted(row[:2] for row in joined) == [
        (n, -n if n % 3 else 0) for n in range(30_000)
    ]
    assert max(Counter(partition_id for *_, partition_id in joined).values()) < 4000


def test_each_pair_is_assigned_to_one_bounded_tile_unless_both_are_in_anchor_component(
    spark,
):
    members = spark.range(300).selectExpr(
        "7L AS bucket", "id AS node", "if(id < 250, 0, id) AS component"
    )
    bucket_sizes = aggregate_with_salts(
        members, "bucket", "node", F.count("*").alias("size")
    )
    tiled = assign_to_tiles(
        members,
        bucket_sizes.withColumns({"anchor": F.lit(0), "anchor_size": F.lit(250)}),
        20,
    )
    pair_counts = Counter()
    for _, low, high, rows in collect_rows(
        tiled.groupBy(*TILE_KEYS).agg(F.collect_list(F.struct("node", "block")))
    ):
        assert len(rows) < 70
        pair_counts.update(
            (a.node, b.node)
            for a, b in combinations(sorted(rows), 2)
            if {a.block, b.block} == {low, high}
        )
    assert pair_counts == Counter(
        pair for pair in combinations(range(300), 2) if pair[1] >= 250
    )


def test_connected_components_on_path_star_and_random_edges(spark):
    rng = Random(5)
    random_edges = [
        (rng.randrange(700, 800), rng.randrange(700, 800)) for _ in range(60)
    ]
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((500, leaf) for leaf in range(300, 700)),
        *random_edges * 2,
    ]
    expected = smallest_reachable(range(800), edges)
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(
        collect_rows(actual),
        [(node, root) for node, root in expected.items() if node != root],
    )

    adjacency = np.zeros((800, 800), bool)
    adjacency[tuple(zip(*edges))] = True
    assert local_components(adjacency | adjacency.T).tolist() == list(expected.values())


def test_workspace_keeps_only_result_and_restores_session_config(spark):
    original_conf = dict(spark.conf.getAll)
    with workspace(spark) as materialize_result:
        intermediate_df = materialize(spark.range(5))
        result = materialize_result(intermediate_df)
    assert result.count() == 5
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
    assert original_conf.items() <= spark.conf.getAll.items()
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        intermediate_df.collect()
