"""A blocked Bloom filter of the journal's csvids, stored as a table with one shard per book bucket.

All bits for an id fall in a single 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007). Building the filter is therefore a ``bit_or`` per word, and probing it is a join on the word index.
A probe reads only the shards for its rows' books, so a run over a subset of books can broadcast those shards even
when the full filter is far too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.text import lookup_constant
from bookfeed.operators.buckets import (
    BUCKET,
    MIN_BITS,
    book_bucket,
    bucket_bits,
    bucket_filter,
)
from bookfeed.operators.history import ROW_ID_KEYS, filter_synced_postings
from bookfeed.operators.joins import skew_safe_join

# Together these give a false positive rate of about 1%. A word and its index take 16 bytes, or 3.2 bytes per id.
IDS_PER_WORD = 5
BITS_PER_ID = 6
# Split across the shards. Keeps the false positive rate low for small journals, where a few collisions would dominate.
EXTRA_WORDS = 1024

_WORD_KEYS = (BUCKET, "word_no")
# Sentinel word index of a stored shard's header row, whose ``bits`` column holds the shard's word count.
_HEADER_WORD_NO = -1


def _with_word_and_mask(df: DataFrame, word_counts: Mapping[str, int]) -> DataFrame:
    # Each bit position comes from the next six bits of a second hash, since a shift uses only the lowest six.
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(probe, {6 * i}) & 63))"
        for i in range(BITS_PER_ID)
    )
    sharded = df.withColumn(
        BUCKET,
        book_bucket(max((len(bucket) - 1 for bucket in word_counts), default=MIN_BITS)),
    )
    word_index = F.pmod(
        F.xxhash64(*ROW_ID_KEYS), lookup_constant(word_counts, BUCKET, "bigint")
    )
    hashed = sharded.withColumns(
        {"word_no": word_index, "probe": F.xxhash64(*reversed(ROW_ID_KEYS))}
    )
    return hashed.withColumn("mask", F.expr(mask_sql)).drop("probe")


@dataclass(frozen=True)
class IdBloomFilter:
    """A sharded Bloom filter. ``words`` has one row per non-zero word: its bucket, 0-based ``word_no`` and ``bits``."""

    words: DataFrame
    word_counts: Mapping[str, int]

    @classmethod
    def build(cls, journal: DataFrame) -> IdBloomFilter:
        """Build a filter of all ``(book_id, csvid)`` pairs in the journal, sizing each shard by its distinct id count."""
        ids = filter_synced_postings(journal).select(*ROW_ID_KEYS)
        approx_distinct = F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*ROW_ID_KEYS))
        )
        shard_sizes = (
            ids.groupBy(book_bucket(bucket_bits(journal.count())))
            .agg(approx_distinct)
            .collect()
        )
        word_counts = {
            bucket: size // IDS_PER_WORD + max(EXTRA_WORDS // len(shard_sizes), 1)
            for bucket, size in shard_sizes
        }
        return cls(
            _with_word_and_mask(ids, word_counts)
            .groupBy(*_WORD_KEYS)
            .agg(F.bit_or("mask").alias("bits")),
            word_counts,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> IdBloomFilter:
        """Load a filter from a table produced by :meth:`as_table`."""
        is_header = F.col("word_no") == _HEADER_WORD_NO
        return cls(
            table.filter(~is_header),
            dict(table.filter(is_header).select(BUCKET, "bits").collect()),
        )

    def as_table(self) -> DataFrame:
        """Serialize the filter to a DataFrame for storage, partitioned by bucket."""
        headers = [
            (bucket, _HEADER_WORD_NO, count)
            for bucket, count in self.word_counts.items()
        ]
        return self.words.union(
            self.words.sparkSession.createDataFrame(headers, self.words.schema)
        ).hint("rebalance", BUCKET)

    def screen(self, df: DataFrame) -> DataFrame:
        """Probe the filter and add ``maybe_synced``. If false, the row's ``csvid`` is definitely not in its book."""
        probed = skew_safe_join(
            _with_word_and_mask(df, self.word_counts),
            self.words.filter(bucket_filter(df)),
            _WORD_KEYS,
            "left",
        )
        might_contain = (
            F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
        )
        return probed.select(*df.columns, might_contain.alias("maybe_synced"))
