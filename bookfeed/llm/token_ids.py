"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import json
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bookfeed.llm.arrays import (
    TRAILING_PUNCTUATION,
    TokenizedTexts,
    lengths_to_offsets,
    split_before_breaks,
    split_words,
    expand_ranges,
)

# Each worker caches the token ids of this many words (about 40 bytes each) before clearing its cache.
WORD_CACHE_SIZE = 2_000_000

_WORDS_PER_CALL = 256

# Tokenizer pipeline steps that are known to process each word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SPACE_DROPPING_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPACE_PRESERVING_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}


def get_word_splitter(
    tokenizer: Tokenizer,
) -> Callable[[pa.Array], TokenizedTexts] | None:
    """Return a splitter for which word-by-word encoding matches whole-text encoding, or None if none is known."""
    config = json.loads(tokenizer.to_str())
    normalizer = config["normalizer"] or {"normalizers": []}
    pretokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer])
    first_pretokenizer = pretokenizer.get("pretokenizers", [pretokenizer])[0]
    spans_words = (
        token["rstrip"] or re.search(rf"[\s{TRAILING_PUNCTUATION}]", token["content"])
        for token in config["added_tokens"]
    )
    if config["model"].get("dropout") or any(spans_words):
        return None
    if first_pretokenizer == _SPACE_DROPPING_PRETOKENIZER and all(
        step in _WORDWISE_NORMALIZERS for step in normalizers
    ):
        return split_words
    return (
        split_before_breaks
        if _SPACE_PRESERVING_PRETOKENIZER.items() <= pretokenizer.items()
        and not normalizers
        else None
    )


class Encoder:
    """Encodes batches of texts without special tokens.

    If :func:`get_word_splitter` supports the tokenizer, each distinct word is encoded once and cached, which is many
    times faster. Otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer_file: str, cache_size: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._remembered_words = cache_size
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._split = get_word_splitter(self._tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._offsets, self._known_ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        if self._split is None:
            ids = [
                np.array(self._ids(text or ""), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])
        words = self._split(texts)
        entries = self._look_up(words.distinct, words.hashes())
        starts = self._offsets[entries]
        starts, lengths = (
            starts[words.indexes],
            (self._offsets[entries + 1] - starts)[words.indexes],
        )
        return self._known_ids[expand_ranges(starts, lengths)], np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)]
        )

    def _look_up(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        if (
            len(self._hashes) > self._remembered_words
            or len(self._known_ids) > 8 * self._remembered_words
        ):
            self._forget()
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        is_cached = positions < len(self._hashes)
        is_cached[is_cached] = (
            self._hashes[positions[is_cached]] == hashes[order[is_cached]]
        )
        misses = order[~is_cached]
        entries = np.empty(len(words), np.int32)
        entries[order[is_cached]] = self._entries[positions[is_cached]]
        entries[misses] = len(self._hashes) + np.arange(len(misses))
        self._learn(words.take(misses).to_numpy(zero_copy_only=False).tolist())
        self._hashes = np.insert(self._hashes, positions[~is_cached], hashes[misses])
        self._entries = np.insert(self._entries, positions[~is_cached], entries[misses])
        return entries

    def _learn(self, words: list[str]) -> None:
        ids = [self._known_ids]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
            )
        self._offsets = np.append(
            self._offsets, self._offsets[-1] + np.cumsum(np.concatenate(lengths))
        )
        self._known_ids = np.concatenate(ids)


@cache
def encoder_for(tokenizer_file: str) -> Encoder:
    """Return the cached encoder shared by all tasks in this worker process."""
    return Encoder(tokenizer_file)
