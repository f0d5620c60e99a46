"""Iterative graph operators.

Nodes may be of any orderable type, including structs. Every step is an aggregation and a join, so no
neighbourhood or component is ever collected in a single task, and every iteration is materialized to shared
storage. There is no iteration limit: each loop runs until it converges on the exact result.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.text import ColumnOrName, as_column
from bookfeed.operators.joins import skew_safe_join
from bookfeed.storage import materialize, release_materialized


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lower"))
        .withColumnRenamed("high", "low")
    )
    return skew_safe_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lower", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return skew_safe_join(edges, min_neighbours, ["high"]).select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").isEmpty()


def with_connected_component(
    df: DataFrame, node_col: ColumnOrName, edge_list: DataFrame
) -> DataFrame:
    """Add ``component``: the smallest node in the connected component of ``node_col``, or the node itself if isolated.

    ``edge_list`` has two node columns. Implements the alternating algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which takes about log n iterations and never increases the edge count.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = materialize(edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)).distinct())
        release_materialized(previous_edges)
    labelled = skew_safe_join(
        df.withColumn("high", as_column(node_col)), edges, ["high"], "left"
    )
    return labelled.withColumn("component", F.coalesce("low", "high")).drop(
        "high", "low"
    )


def compute_hop_distances(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute the minimum number of ``hops`` from any of the ``sources`` to each reachable ``node``.

    ``memberships`` maps each ``node`` to a ``clique`` whose members are all one hop apart. The breadth-first search
    alternates between nodes and cliques, so it never expands a clique into pairwise edges. Visited cliques are
    dropped, so each iteration reads only the unvisited ones and a fully explored component adds no further cost.
    """
    levels = [materialize(sources.select("node"))]
    unvisited = memberships.select("node", "clique")
    to_release = []
    while not levels[-1].isEmpty():
        frontier_cliques = skew_safe_join(
            unvisited, levels[-1], ["node"], "left_semi"
        ).select("clique", F.lit(True).alias("crossed"))
        flagged = materialize(
            skew_safe_join(unvisited, frontier_cliques.distinct(), ["clique"], "left")
        )
        # Nodes from earlier levels have no unvisited cliques left, so only the last level needs to be excluded.
        reached = flagged.filter("crossed").select("node").distinct()
        levels.append(materialize(reached.join(levels[-1], "node", "left_anti")))
        release_materialized(*to_release)
        to_release = [flagged]
        unvisited = flagged.filter("crossed IS NULL").drop("crossed")
    return reduce(
        DataFrame.union,
        (level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)),
    )


def rank_linked_lists(nodes: DataFrame) -> DataFrame:
    """Return the ``head`` and the 1-based position, ``place``, of each ``node`` in a set of disjoint linked lists.

    ``predecessor`` is null for a head node. Nodes in a cycle get nulls. Uses pointer jumping: each iteration doubles
    the distance a pointer covers, and only nodes that haven't reached their head go on to the next iteration.
    """
    is_head = F.isnull("predecessor")
    initial = nodes.select(
        "node",
        F.coalesce("predecessor", "node").alias("head"),
        F.when(is_head, 0).otherwise(1).cast("bigint").alias("distance"),
        is_head.alias("done"),
    )
    current, finished = materialize(initial), []
    # If no node finishes in an iteration, only cycles remain.
    while current.agg(F.bool_or("done") & ~F.bool_and("done")).first()[0]:
        all_nodes = reduce(DataFrame.union, finished, current)
        pointers = all_nodes.select(
            F.col("node").alias("head"),
            F.struct("head", "distance", "done").alias("ahead"),
        )
        distance = F.col("distance") + F.col("ahead.distance")
        jumped = current.filter("NOT done").join(pointers, "head")
        finished.append(current.filter("done"))
        current = materialize(
            jumped.select(
                "node", "ahead.head", distance.alias("distance"), "ahead.done"
            )
        )
    is_done = F.col("done")
    return reduce(DataFrame.union, finished, current).select(
        "node",
        F.when(is_done, F.col("head")).alias("head"),
        F.when(is_done, F.col("distance") + 1).alias("place"),
    )
