"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.llm.skew import join_salted_summary, aggregate_with_salts
from bookfeed.storage import materialize, release_materialized


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute the connected components of the graph whose edges are the first two columns of ``edge_list``.

    Returns ``node`` and ``component``, the smallest reachable node, for every node except those smallest nodes.
    Duplicate edges, reversed edges and self-loops are allowed. The number of iterations is logarithmic in the longest
    path, each iteration is materialized to shared storage, and high-degree nodes are salted.
    """
    endpoints = [edge_list[name] for name in edge_list.columns[:2]]
    edges = edge_list.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialize(edges.filter("high <> low").distinct())
    while True:
        neighbourhoods = materialize(_aggregate_neighbourhoods(edges))
        # Converged once the graph is a star forest: each node has only larger neighbours, or only its star's centre.
        if neighbourhoods.filter("smallest < low AND degree > 1").isEmpty():
            release_materialized(neighbourhoods)
            return edges.toDF("node", "component")
        next_edges = materialize(_small_star(_large_star(edges, neighbourhoods)))
        release_materialized(edges, neighbourhoods)
        edges = next_edges


def with_component_id(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add each row's ``component_id``, and a ``kept`` flag for whether it equals ``node_col`` (null-safe)."""
    joined = df.join(components.toDF(node_col, "component_id"), node_col, "left")
    component_id = F.coalesce("component_id", node_col)
    return joined.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col(node_col))}
    )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.union(edges.select("low", "high"))
    min_node = F.min(F.least("high", "low")).alias("smallest")
    return aggregate_with_salts(
        symmetric_edges, "low", "high", min_node, F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node of its neighbourhood."""
    return join_salted_summary(edges, neighbourhoods, "low", "high").select(
        "high", F.col("smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_salted_summary(
        edges,
        aggregate_with_salts(edges, "high", "low", F.min("low").alias("smallest")),
        "high",
        "low",
    )
    relinked_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        relinked_node.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def local_components(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node of a small symmetric adjacency matrix."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (min_labels == labels).all():
            return labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]
