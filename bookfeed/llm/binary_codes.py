"""Binary quantisation of randomly rotated unit vectors for unbiased inner product estimation (Gao and Long, 2024).

A vector ``x`` is stored as the sign bits of its rotation, which encode a vertex ``c`` of a hypercube inscribed in the
unit sphere, plus the correction factor ``<c, x>``. For any unit vector ``q``, ``<c, q> / <c, x>`` is then an unbiased
estimator of ``<x, q>`` over random rotations, with a known standard error. The query ``q`` is quantised to four bits per
component with stochastic rounding, which adds no bias either. Computing ``<c, q>`` only requires popcounts.
"""

import math
from functools import cache
from typing import NamedTuple

import numpy as np
import xxhash

QUERY_BITS = 4
MIN_CODE_BITS = 128

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class BinaryCodes(NamedTuple):
    """The binary codes of a batch of vectors.

    ``bits`` is indexed by vector, bit plane and 64-bit word. Plane 0 holds the signs, and the other planes hold the
    quantised components, which decode as ``low + step * level``.
    """

    bits: np.ndarray
    factor: np.ndarray
    low: np.ndarray
    step: np.ndarray


def code_bits(dimensions: int) -> int:
    """Return the code length in bits. Short vectors are rotated into a larger space to reduce the estimation error."""
    return max(MIN_CODE_BITS, 64 * math.ceil(dimensions / 64))


@cache
def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(
        np.random.default_rng([seed, 0]).normal(
            size=(code_bits(dimensions), dimensions)
        )
    )
    return (q * np.sign(np.diag(r))).T


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length, even if squaring their components would overflow or underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _dither(unit_vectors: np.ndarray, n_bits: int, seed: int) -> np.ndarray:
    """Generate uniform noise from each vector's hash, so that its code does not depend on partitioning."""
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(row.tobytes(), seed) for row in unit_vectors],
        np.uint64,
    )
    mixed = hashes[:, None] + np.arange(n_bits, dtype=np.uint64) * _GOLDEN_RATIO
    for _ in range(2):
        mixed = (mixed ^ (mixed >> 32)) * _GOLDEN_RATIO
    return (mixed >> 11) / 2.0**53


def encode(unit_vectors: np.ndarray, seed: int) -> BinaryCodes:
    """Rotate unit vectors of equal dimension, and quantise them for use as both stored vectors and queries."""
    rotated = unit_vectors @ _random_rotation(unit_vectors.shape[1], seed)
    n_bits = rotated.shape[1]
    max_level = 2**QUERY_BITS - 1
    low = rotated.min(axis=1)
    step = (rotated.max(axis=1) - low) / max_level
    levels = (rotated - low[:, None]) / step[:, None] + _dither(
        unit_vectors, n_bits, seed
    )
    levels = np.minimum(levels, max_level).astype(np.uint8)
    bit_planes = np.stack(
        [rotated > 0, *((levels >> bit) & 1 for bit in range(QUERY_BITS))], axis=1
    )
    factor = np.abs(rotated).sum(axis=1) / math.sqrt(n_bits)
    return BinaryCodes(
        np.packbits(bit_planes, axis=2).view(np.uint64), factor, low, step
    )


def estimate(stored: BinaryCodes, queries: BinaryCodes) -> np.ndarray:
    """Estimate the inner product of each stored vector with each query."""
    signs = stored.bits[:, 0]
    n_bits = 64 * signs.shape[1]
    positive_level_sum = np.zeros((len(signs), len(queries.bits)), np.int32)
    for bit in range(QUERY_BITS):
        for word in range(signs.shape[1]):
            popcount = np.bitwise_count(
                signs[:, word, None] & queries.bits[:, 1 + bit, word]
            )
            positive_level_sum += np.left_shift(popcount, bit, dtype=np.int32)
    level_sum = np.bitwise_count(queries.bits[:, 1:]).sum(axis=2, dtype=np.int32) @ (
        1 << np.arange(QUERY_BITS)
    )
    sign_sum = 2 * np.bitwise_count(signs).sum(axis=1, dtype=np.int32) - n_bits
    sign_dot_query = (
        queries.step * (2 * positive_level_sum - level_sum)
        + queries.low * sign_sum[:, None]
    )
    return sign_dot_query / (math.sqrt(n_bits) * stored.factor[:, None])


def standard_error(
    stored: BinaryCodes, queries: BinaryCodes, cosine: float
) -> np.ndarray:
    """Return the standard error of :func:`estimate` at this true cosine, from sign quantisation and query rounding."""
    squared_factor = stored.factor[:, None] ** 2
    sign_variance = (
        (1 - cosine**2) * (1 - squared_factor) / (64 * stored.bits.shape[2] - 1)
    )
    return np.sqrt((sign_variance + queries.step**2 / 4) / squared_factor)
