"""Multiclass language classification with error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 bits, and each bit is predicted by a logistic
regression on hashed byte n-grams. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010):
each bit is weighted by its classifier's accuracy on the language being scored.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import (
    flatten_strings,
    offsets_to_row_indices,
    find_run_offsets,
)
from rollbook.llm.tasks import ROW_BITS

_FEATURE_BITS = 32 - ROW_BITS
_LONGEST_GRAM = 4
_HASH_MULTIPLIER = 0x9E3779B1

# Up to this many languages, use an exhaustive code with one bit per binary split.
_MAX_EXHAUSTIVE_CLASSES = 6
_CODE_TRIALS = 100

_EPOCHS = 5
_LEARNING_RATE = 0.5

# Lowercase ASCII letters and map all other ASCII bytes to spaces before classification.
_BYTE_NORMALISATION_TABLE = bytes(
    n if n > 127 or chr(n).isalpha() else 32 for n in range(256)
).lower()


class NgramFeatures(NamedTuple):
    """One sparse unit vector per text: n-gram ids and square roots of their relative frequencies."""

    ids: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def extract_ngram_features(texts: pa.Array) -> NgramFeatures:
    """Extract hashed 1- to 4-byte n-grams from a slice of texts, each padded with spaces."""
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, pa.scalar("", texts.type))
    data, text_offsets = flatten_strings(padded)
    text_bytes = np.frombuffer(
        data.tobytes().translate(_BYTE_NORMALISATION_TABLE), np.uint8
    )
    row_keys = offsets_to_row_indices(text_offsets).astype(np.uint32) << _FEATURE_BITS
    # Collapse consecutive spaces so that punctuation and layout add no extra n-grams.
    keep_mask = np.append(
        True,
        (text_bytes[1:] != 32)
        | (text_bytes[:-1] != 32)
        | (row_keys[1:] != row_keys[:-1]),
    )
    text_bytes = text_bytes[keep_mask]
    row_keys = row_keys[keep_mask]
    ngrams = np.zeros(len(text_bytes), np.uint32)
    keys = []
    for size in range(1, min(_LONGEST_GRAM, len(text_bytes)) + 1):
        count = len(text_bytes) - size + 1
        ngrams = (ngrams[:count] << 8) | text_bytes[size - 1 :]
        is_valid = (ngrams != 32) & (row_keys[:count] == row_keys[size - 1 :])
        keys.append(
            (row_keys[:count] | ((ngrams * _HASH_MULTIPLIER) >> ROW_BITS))[is_valid]
        )
    keys = np.sort(np.concatenate(keys))
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    offsets = np.searchsorted(
        keys >> _FEATURE_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    frequencies = counts / np.repeat(np.diff(run_offsets[offsets]), np.diff(offsets))
    ids = (keys & ((1 << _FEATURE_BITS) - 1)).view(np.int32)
    return NgramFeatures(ids, np.sqrt(frequencies, dtype=np.float32), offsets)


def generate_codewords(num_classes: int, rng: np.random.Generator) -> np.ndarray:
    """Generate one +1/-1 codeword per class, well separated in Hamming distance."""
    if num_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 1 << max(num_classes - 1, 0))
        return 1 - 2 * ((splits >> np.arange(num_classes)[:, None]) & 1)
    shape = (num_classes, math.ceil(10 * math.log2(num_classes)))

    def max_similarity(code: np.ndarray) -> int:
        return (code @ code.T)[np.triu_indices(num_classes, 1)].max()

    return min(
        (rng.choice([-1, 1], shape) for _ in range(_CODE_TRIALS)), key=max_similarity
    )


class OutputCodeClassifier:
    """ECOC classifier trained on (feature ids, values) examples; ``labels`` index ``languages``."""

    def __init__(
        self, languages: Sequence[str], labels: np.ndarray, examples: list, seed: int
    ):
        rng = np.random.default_rng(seed)
        self.languages = list(languages)
        self.code = generate_codewords(len(languages), rng)
        self._weights = np.zeros((1 << _FEATURE_BITS, self.code.shape[1]), np.float32)
        squared_grad_sums = np.full_like(self._weights, 1e-4)
        # Count correct predictions in the first epoch only, to measure per-bit accuracy on unseen text.
        correct_counts = np.ones(self.code.shape)
        for epoch in range(_EPOCHS):
            for i in rng.permutation(len(labels)):
                margins = self._learn(
                    *examples[i], self.code[labels[i]], squared_grad_sums
                )
                correct_counts[labels[i]] += (margins > 0) & (epoch == 0)
        self._trust = correct_counts / correct_counts.sum(axis=1, keepdims=True)

    def margins(self, features: NgramFeatures) -> np.ndarray:
        """Return the log-odds of +1 for each text and bit."""
        spans = pairwise(features.bounds.tolist())
        rows = (
            features.values[start:end]
            @ self._weights.take(features.ids[start:end], axis=0)
            for start, end in spans
        )
        return np.array(list(rows))

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities as a softmax over negative weighted losses."""
        losses = np.logaddexp(0, -margins) @ (self._trust * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (self._trust * (self.code < 0)).T
        odds = np.exp(self.code.shape[1] * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def _learn(
        self,
        ids: np.ndarray,
        values: np.ndarray,
        target: np.ndarray,
        squared_grad_sums: np.ndarray,
    ) -> np.ndarray:
        """Run one AdaGrad step for all bits and return the pre-update margins, signed by target."""
        weights = self._weights.take(ids, axis=0)
        margins = (values @ weights) * target
        residuals = (target * np.exp(-np.logaddexp(0, margins))).astype(np.float32)
        if np.abs(residuals).max(initial=0) > 1e-3:
            gradient = np.outer(values, residuals)
            squared_grad_sums[ids] = updated_sums = (
                squared_grad_sums.take(ids, axis=0) + gradient**2
            )
            self._weights[ids] = weights + _LEARNING_RATE * gradient / np.sqrt(
                updated_sums
            )
        return margins
