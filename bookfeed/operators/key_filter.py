"""Bloom filter predicates that prefilter a large table by the keys of another, without a join.

A semi-join whose other side is too large to broadcast shuffles the table by the join keys, which sends a hot key to a
single task. A Bloom filter has a bounded size regardless of the keys, and is applied as a plain ``where`` with no
shuffle. It allows false positives, so it must be followed by an exact filter or join.
"""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 256 KiB. The false positive rate is about 1 in 300 with 100,000 keys, and 1 in 7 with 500,000.
MAX_WORDS = 1 << 15
BITS_PER_KEY = 4
MAX_RANGES = 32
# A sparse filter is folded in half until its words have about this many bits set, which keeps query plans small.
_SET_BITS_PER_WORD = 12


def build_bloom_predicate(
    df: DataFrame, keys: Sequence[str], max_words: int = MAX_WORDS
) -> Column:
    """Build a predicate that matches all ``keys`` in ``df``, with a few false positives. Evaluates ``df`` eagerly.

    The first key must be an integer. The predicate includes range filters on it that are pushed down to the Parquet
    reader, enabling page skipping on tables sorted by that key. If there are too many keys for ``max_words``, the
    filter saturates and matches nearly everything in those ranges. Null keys match each other.
    """
    leading_key = F.col(keys[0]).cast("bigint")
    key_hash = F.xxhash64(leading_key, *keys[1:])
    word_index = F.shiftrightunsigned(key_hash, 33).cast("int")
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.expr("1L"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), bit_masks)

    key_stats = (
        F.min(F.zeroifnull(leading_key)),
        F.max(F.zeroifnull(leading_key)),
        F.bool_or(leading_key.isNull()),
    )
    word_rows = (
        df.groupBy(word_index % max_words).agg(F.bit_or(mask), *key_stats).collect()
    )
    if not word_rows:
        return F.lit(False)
    indices, bits, min_keys, max_keys, has_null = zip(*word_rows)
    words = _fold_bloom_words(dict(zip(indices, bits)), max_words)
    word = F.get(
        F.from_json(F.lit(json.dumps(words)), "array<bigint>"), word_index % len(words)
    )
    in_ranges = reduce(
        or_,
        (
            F.col(keys[0]).between(*bounds)
            for bounds in _covering_ranges(zip(min_keys, max_keys))
        ),
    )
    if any(has_null):
        in_ranges |= F.isnull(keys[0])
    return in_ranges & (F.bitwise_not(word).bitwiseAND(mask) == 0)


def _covering_ranges(intervals: Iterable[tuple[int, int]]) -> Iterable[tuple[int, int]]:
    """Merge ``intervals`` into at most :data:`MAX_RANGES` covering ranges, splitting at the widest gaps."""
    (min_start, max_end), *remaining = sorted(intervals)
    gaps = []
    for start, end in remaining:
        if start > max_end + 1:
            gaps.append((max_end, start))
        max_end = max(max_end, end)
    widest_gaps = nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [min_start, *chain.from_iterable(sorted(widest_gaps)), max_end]
    return zip(bounds[::2], bounds[1::2])


def _fold_bloom_words(bits_by_index: dict[int, int], num_words: int) -> list[int]:
    num_set_bits = sum((bits % 2**64).bit_count() for bits in bits_by_index.values())
    while num_words % 2 == 0 and num_words // 2 * _SET_BITS_PER_WORD >= num_set_bits:
        num_words //= 2
    words = [0] * num_words
    for index, bits in bits_by_index.items():
        words[index % num_words] |= bits
    return words
