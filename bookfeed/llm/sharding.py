"""Size-bounded sharding using extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

Documents are assigned to buckets by the leading bits of their hash. Only buckets over the byte limit are split on the
next bit, so as the corpus grows, documents move only out of the shards that overflow.

The directory is a multi-level lookup table. Each level is keyed by a fixed-length hash prefix, the *slot*, and several
slots may point to the same bucket. Deeper levels cover only the oversized slots, so a few huge documents don't
repeatedly double the whole directory. It is built from hashes and sizes alone; text is shuffled once, for the write.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.llm.runtime import workspace
from bookfeed.storage import materialize

# Bytes counted per row in addition to the UTF-8 size of its text.
ROW_OVERHEAD = 16

# Target total bytes written per task, independent of corpus size.
TASK_BYTES = 64 << 20

HASH_BITS = 62
# Levels with up to 2**20 slots use a broadcast join; larger levels use a shuffle join.
BROADCAST_BITS = 20

# Bits added to each level beyond what uniformly distributed data would need, so most corpora need only one level.
_EXTRA_BITS = 2
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def row_bytes() -> Column:
    """Return a document's size in bytes, including the per-row overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD


def row_hash() -> Column:
    """Return a document's hash. It includes the text so that rows with null or duplicate IDs are also distributed."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def _leading_bits(col_name: str, width: int, bits: Column | int) -> Column:
    """Return the ``bits`` most significant bits of a column of ``width``-bit integers."""
    return F.call_function("shiftright", F.col(col_name), F.lit(width) - bits)


@dataclass(frozen=True)
class Directory:
    """Extendible hashing directory.

    Each level is a bit count and a lookup table from ``slot`` to a ``bucket`` struct of ``depth``, ``prefix`` and
    ``bytes``.
    """

    levels: list[tuple[int, DataFrame]]
    max_bytes: int
    total_bytes: int
    overflows: bool

    @classmethod
    def build(cls, docs: DataFrame, max_bytes: int) -> "Directory":
        """Split buckets until each is at most ``max_bytes`` or holds a single hash value and cannot be split."""
        with workspace(docs.sparkSession) as persist_result:
            unassigned = materialize(
                docs.select(row_hash().alias("hash"), row_bytes().alias("bytes"))
            )
            levels, bits, overflows = [], 0, False
            max_unassigned_bytes = total_bytes = (
                unassigned.agg(F.sum("bytes")).first()[0] or 0
            )
            while max_unassigned_bytes:
                required_bits = max(
                    0, math.ceil(math.log2(max_unassigned_bytes / max_bytes))
                )
                min_depth, bits = bits, min(
                    HASH_BITS, bits + required_bits + _EXTRA_BITS
                )
                slots = persist_result(_split(unassigned, min_depth, bits, max_bytes))
                level = slots.filter("bucket IS NOT NULL").select("slot", "bucket")
                levels.append((bits, level))
                max_unassigned_expr = F.max(
                    F.when(F.col("bucket").isNull(), F.col("bytes"))
                )
                max_unassigned_bytes, max_bucket_bytes = slots.agg(
                    max_unassigned_expr, F.max("bucket.bytes")
                ).first()
                overflows |= (max_bucket_bytes or 0) > max_bytes
                unassigned = unassigned.join(
                    level,
                    _leading_bits("hash", HASH_BITS, bits) == F.col("slot"),
                    "left_anti",
                )
        return cls(levels, max_bytes, total_bytes, overflows)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``shard``, the shard's local ``depth``, ``n_bytes`` and the full ``document`` struct.

        A shard's name is ``s`` followed by its binary hash prefix. Duplicate rows that together exceed the limit go to
        overflow shards, whose names have a suffix. A single document over the limit gets its own shard, the only case
        in which a shard is oversized. Null IDs and text are assigned normally. Empty input produces empty output.
        """
        df = docs.select(
            row_hash().alias("hash"),
            row_bytes().alias("n_bytes"),
            F.struct("*").alias("document"),
            F.lit(None)
            .cast("struct<depth: int, prefix: long, bytes: long>")
            .alias("bucket"),
        )
        for bits, level in self.levels:
            entries = level.withColumnRenamed("bucket", "entry")
            entries = F.broadcast(entries) if bits <= BROADCAST_BITS else entries
            df = df.join(
                entries, _leading_bits("hash", HASH_BITS, bits) == F.col("slot"), "left"
            )
            df = df.withColumn("bucket", F.coalesce("bucket", "entry")).drop(
                "slot", "entry"
            )
        shard_name = F.concat(
            F.lit("s"),
            F.lpad(F.bin("bucket.prefix"), F.col("bucket.depth"), F.lit("0")),
        )
        assigned = df.withColumn("shard", shard_name)
        if self.overflows:
            fits = F.col("bucket.bytes") <= F.greatest("n_bytes", F.lit(self.max_bytes))
            assigned = assigned.filter(fits).union(self._paged(assigned.filter(~fits)))
        return assigned.select("shard", "bucket.depth", "n_bytes", "document")

    def _paged(self, duplicates: DataFrame) -> DataFrame:
        """Assign duplicate rows to overflow shards per input partition, to avoid sending all copies to one task."""
        df = duplicates.withColumn("origin", F.spark_partition_id())
        row_index = (
            F.row_number().over(Window.partitionBy("shard", "origin").orderBy("hash"))
            - 1
        )
        page = F.floor(
            row_index / F.greatest(F.floor(self.max_bytes / F.col("n_bytes")), F.lit(1))
        )
        return df.withColumn("shard", F.concat_ws("-", "shard", "origin", page)).drop(
            "origin"
        )


def _split(df: DataFrame, min_depth: int, bits: int, max_bytes: int) -> DataFrame:
    """Map each slot to its shallowest enclosing bucket that needs no split, or null if the slot itself needs one."""
    aggs = (
        F.sum("bytes").alias("bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    df = df.withColumns({"lowest": F.col("hash"), "highest": F.col("hash")})
    slots = materialize(
        df.groupBy(_leading_bits("hash", HASH_BITS, bits).alias("slot")).agg(*aggs)
    )
    prefixes = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(bits)))
    )
    prefixes = prefixes.withColumn(
        "prefix", _leading_bits("slot", bits, F.col("depth"))
    )
    buckets = prefixes.groupBy("depth", "prefix").agg(*aggs)
    eligible = buckets.filter(
        (F.col("bytes") <= max_bytes) | (F.col("lowest") == F.col("highest"))
    )
    eligible = eligible.select(
        "depth", "prefix", F.struct("depth", "prefix", "bytes").alias("bucket")
    )
    return (
        prefixes.join(eligible, ["depth", "prefix"], "left")
        .groupBy("slot", "bytes")
        .agg(F.min("bucket").alias("bucket"))
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Write each shard from :meth:`Directory.assign` as one Parquet file under a new ``path``, and read them back.

    Uses one write task per ``task_bytes`` of input, or one per shuffle partition if that is more.
    Extra columns may have any name. Empty input produces no shards.
    """
    spark = docs.sparkSession
    with workspace(spark):
        directory = Directory.build(docs, max_bytes)
        n_tasks = max(
            math.ceil(directory.total_bytes / task_bytes),
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        )
        assigned = directory.assign(docs).repartitionById(
            n_tasks, _write_partition_id(n_tasks)
        )
        assigned.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(assigned.schema).parquet(path)


def _write_partition_id(n_tasks: int) -> Column:
    """Range-partition shards by hash prefix to balance bytes per task. Overflow shards are hash-partitioned by name."""
    prefix = F.conv(F.replace("shard", F.lit("s"), F.lit("0")), 2, 10).cast("long")
    overflow_partition = F.when(
        F.col("shard").contains("-"), F.pmod(F.xxhash64("shard"), F.lit(n_tasks))
    )
    return overflow_partition.otherwise(
        F.floor(prefix / F.pow(2.0, "depth") * n_tasks)
    ).cast("int")
