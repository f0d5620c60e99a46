"""Conversion between code point offsets and byte offsets in UTF-8, without decoding it.

The two offsets are equal for ASCII, so only multibyte characters are indexed: the position of each one, and the
cumulative number of extra bytes before it. Converting an offset takes one binary search and one addition.
"""

from typing import NamedTuple

import numpy as np

from bookfeed.llm.arrays import lengths_to_offsets

# The smallest leading bytes of two-, three- and four-byte characters.
_LEADING_BYTES = np.array([0xC0, 0xE0, 0xF0], np.uint8)


class ExceptionIndex(NamedTuple):
    """The code point and byte offsets of multibyte characters, and the cumulative ``excess`` bytes before each.

    ``excess`` has one extra entry for the end of the text. The index is empty for ASCII text of any length.
    """

    code_points: np.ndarray
    byte_offsets: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, utf8: np.ndarray) -> "ExceptionIndex":
        """Build the index from valid UTF-8 bytes, which may hold several concatenated texts."""
        byte_offsets = np.flatnonzero(utf8 >= _LEADING_BYTES[0])
        excess = lengths_to_offsets(
            np.searchsorted(_LEADING_BYTES, utf8[byte_offsets], side="right")
        )
        return cls(byte_offsets - excess[:-1], byte_offsets, excess)

    def to_bytes(self, code_points: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return code_points + self.excess[np.searchsorted(self.code_points, code_points)]

    def to_code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must fall on character boundaries, to code point offsets."""
        return (
            byte_offsets - self.excess[np.searchsorted(self.byte_offsets, byte_offsets)]
        )
