"""Joins that handle data skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64


def skew_safe_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, with ``lookup_df``, which has few rows per key.

    The join is null-safe: null keys match each other, as in a ``groupBy``. For keys that are never null or skewed,
    such as entry keys, prefer a plain join, which preserves their partitioning.

    No broadcast hint is used: Spark broadcasts a side if it is small enough, and otherwise splits the skewed
    partitions of ``skewed_df``. It can only split a join when both sides come directly from a shuffle, but a
    plain join with an aggregate on the same keys reuses that aggregate's partitioning instead. Null-safe
    keys hash differently, so both sides always get the shuffle that splitting requires, and no downstream
    step inherits the skewed partitioning.
    """
    aliases = {key: f"_attached_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return skewed_df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join that spreads each key's rows over :data:`NUM_SALTS` tasks, at the cost of replicating ``lookup_df``."""
    salted = skewed_df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALTS)))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")
