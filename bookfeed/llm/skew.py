"""Salted joins for skewed data, where one join key accounts for a large share of the rows.

Each row gets one of :data:`NUM_SALTS` salts. The other side is replicated only for the salts each key actually uses, so
hot keys are spread across many tasks while rare keys add no overhead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64


def row_salt(*salt_cols: Column | str) -> Column:
    """Return a row's salt. It is deterministic, so a retried task partitions its rows the same way."""
    return F.pmod(F.xxhash64(*salt_cols), F.lit(NUM_SALTS)).cast("int")


def salt_bitmask(*salt_cols: Column | str) -> Column:
    """Aggregate the salts of a group's rows into a bitmask."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), row_salt(*salt_cols))
    )


def join_salted_summary(
    df: DataFrame, summary_df: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary that has one row per key and that key's :func:`salt_bitmask` in a ``salts`` column."""
    bitmask = F.col("salts")
    all_salts = F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))
    # Fast path: most keys have one row, so their single salt can be computed without testing every bit.
    used_salts = F.when(
        (F.bit_count(bitmask) == 1) & (bitmask > 0), F.array(F.bit_count(bitmask - 1))
    ).otherwise(F.filter(all_salts, lambda salt: F.bit_get(bitmask, salt) == 1))
    replicated_df = summary_df.withColumn("salt", F.explode(used_salts)).drop("salts")
    return (
        df.withColumn("salt", row_salt(salt_col))
        .join(replicated_df, [key, "salt"], how)
        .drop("salt")
    )


def aggregate_with_salts(
    df: DataFrame, key: str, salt_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by key, adding the ``salts`` bitmask that :func:`join_salted_summary` requires."""
    return df.groupBy(key).agg(salt_bitmask(salt_col).alias("salts"), *aggregates)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to a lookup table with few rows per key."""
    return join_salted_summary(
        df,
        lookup_df.join(aggregate_with_salts(df, key, salt_col), key),
        key,
        salt_col,
        how,
    )
