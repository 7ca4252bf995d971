"""Vectorized word tokenization and 64-bit hashing of words and n-grams."""

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_strings,
    to_list_array,
    mix64,
    concat_ranges,
)

# Words longer than this many bytes are rare, so they are hashed individually.
_LONG_WORD_THRESHOLD = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class WordRule(NamedTuple):
    """Tokenization rule: a lookup table of word bytes, and whether to lowercase ASCII letters."""

    word_bytes: bytes
    fold_case: bool


def _build_word_rule(byte_pattern: bytes, fold_case: bool) -> WordRule:
    return WordRule(
        bytes(bool(re.match(byte_pattern, bytes([n]))) for n in range(256)), fold_case
    )


WHITESPACE_DELIMITED = _build_word_rule(rb"[^\x20\x09-\x0D]", fold_case=False)
WHITESPACE_DELIMITED_LOWERCASE = WHITESPACE_DELIMITED._replace(fold_case=True)
ALPHANUMERIC_LOWERCASE = _build_word_rule(rb"[0-9a-z\x80-\xFF]", fold_case=True)


class Words:
    """Word spans for a batch of non-null texts, indexed consecutively across the batch.

    ``bounds[n:n + 2]`` is the word index range of text ``n``. ``data`` holds the concatenated UTF-8
    bytes, with word byte offsets in ``starts`` and ``ends`` and text offsets in ``text_bounds``.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        data, self.text_bounds = flatten_strings(texts)
        self.data = data.tobytes().lower() if rule.fold_case else data.tobytes()
        is_word_byte = np.frombuffer(self.data.translate(rule.word_bytes), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of each sliding window of ``size`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts() - size + 1, 0))

    def spelled(self) -> pa.Array:
        """Return the words as a string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = to_binary_array(np.frombuffer(self.data, np.uint8), offsets)
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2)).view(
            pa.large_string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), 0, (1,)
        )
        sizes = self.ends - self.starts
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = extended(sizes.view(np.uint64), first_block)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            remaining = sizes[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = extended(hashes[pending], block)
            pending = pending[remaining > 8]
        for i in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[i] : self.ends[i]], digest_size=8
            )
            hashes[i] = int.from_bytes(digest.digest())
        return hashes


def extended(sequences: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with its next element and return the updated hashes."""
    return mix64(sequences * _HASH_MULTIPLIER + following)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` consecutive hashes, indexed by start position."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def build_phrases(words: pa.Array, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a space-separated phrase of ``sizes[i]`` words from each index ``starts[i]``."""
    phrase_words = to_list_array(
        words.take(concat_ranges(starts, sizes)), sizes_to_offsets(sizes)
    )
    return pc.binary_join(phrase_words, pa.scalar(" ", words.type))
