"""TF-IDF weighting, weighted MinHash sampling and Jaccard similarity for bags of word shingles."""

import hashlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import (
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from rollbook.llm.tasks import hash_to_bucket
from rollbook.llm.words import (
    WHITESPACE_DELIMITED_LOWERCASE,
    Words,
    extended,
    hash_ngrams,
)

_ID_BITS = 48
_TABLE_BITS = 12
_SHINGLES_PER_STEP = 512
_COLUMNS_PER_STEP = 2048


class ShingleBags(NamedTuple):
    """Distinct shingle ids for each text, in ascending order, with their occurrence counts."""

    ids: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return the TF-IDF weight of each shingle."""
        return self.counts * idf[hash_to_bucket(self.ids, len(idf))].astype(float)

    def digests(self) -> list[bytes]:
        """Return a 16-byte digest per bag. Identical bags have identical digests."""
        entries = np.column_stack([self.ids, self.counts.view(np.uint64)])
        spans = pairwise(self.bounds.tolist())
        return [
            hashlib.sha256(entries[start:end]).digest()[:16] for start, end in spans
        ]


def build_shingle_bags(texts: pa.Array, size: int) -> ShingleBags:
    """Build a bag of ``size``-word shingles per text. A shorter, non-empty text is one shingle."""
    words = Words(texts, WHITESPACE_DELIMITED_LOWERCASE)
    hashes = words.hashes()
    windows = words.windows(size)
    shingles = [hash_ngrams(hashes, size)[windows]]
    text_indices = [offsets_to_row_indices(words.bounds)[windows]]
    for length in range(1, size):
        short_indices = np.flatnonzero(words.counts() == length)
        short_hashes = hashes[
            concat_ranges(words.bounds[short_indices], words.counts()[short_indices])
        ]
        shingles.append(hash_ngrams(short_hashes, length)[::length])
        text_indices.append(short_indices)
    keys = np.concatenate(text_indices).view(np.uint64) << _ID_BITS
    keys |= np.concatenate(shingles) >> (64 - _ID_BITS)
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(
        keys >> _ID_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    return ShingleBags(keys & ((1 << _ID_BITS) - 1), counts, offsets)


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two bags produce the same sample with a probability equal to their weighted Jaccard similarity.
    For each sample a shingle needs ``r`` and ``c`` from Gamma(2, 1) and a uniform ``beta``. These
    are looked up in seeded tables indexed by bit fields of the shingle id; ``c`` is the sum of two
    exponential variates.
    """

    def __init__(self, num_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (1 << _TABLE_BITS, num_samples)
        self._r = rng.standard_gamma(2, shape, np.float32)
        self._beta = rng.random(shape, np.float32)
        self._c = rng.standard_exponential((2, *shape), np.float32)

    def draw(self, ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a fingerprint of the selected shingle and its quantised weight for each sample."""
        sample_indices = np.arange(self._r.shape[1])
        min_log_a = np.full(len(sample_indices), np.inf)
        signature = np.zeros(len(sample_indices), np.uint64)
        for start in range(0, len(ids), _SHINGLES_PER_STEP):
            chunk = slice(start, start + _SHINGLES_PER_STEP)
            levels, log_a = self._bids(ids[chunk], weights[chunk])
            min_indices = log_a.argmin(axis=0)
            chunk_min = log_a[min_indices, sample_indices]
            level = levels[min_indices, sample_indices].astype(np.int64).view(np.uint64)
            signature = np.where(
                chunk_min < min_log_a,
                ids[chunk][min_indices] | (level << _ID_BITS),
                signature,
            )
            min_log_a = np.minimum(chunk_min, min_log_a)
        return signature

    def _bids(
        self, ids: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the paper's ``t`` and ``ln a`` for each shingle and sample."""
        shifts = np.arange(0, _ID_BITS, _TABLE_BITS)[:, None]
        rows = (ids.view(np.int64) >> shifts) & ((1 << _TABLE_BITS) - 1)
        r, beta = self._r[rows[0]], self._beta[rows[1]]
        levels = np.floor(np.log(weights).astype(np.float32)[:, None] / r + beta)
        return levels, np.log(self._c[0][rows[2]] + self._c[1][rows[3]]) - r * (
            levels - beta + 1
        )


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per band for each signature. Different bands never share a key."""
    keys = np.tile(mix64(np.arange(num_bands, dtype=np.uint64)), (len(signatures), 1))
    for start in range(0, signatures.shape[1], num_bands):
        keys = extended(keys, signatures[:, start : start + num_bands])
    return keys.view(np.int64)


def paired_similarity(
    left: ShingleBags, right: ShingleBags, idf: np.ndarray
) -> np.ndarray:
    """Compute the row-wise weighted Jaccard similarity of non-empty left and right bags."""
    left_weights = left.weights(idf)
    right_weights = right.weights(idf)
    similarities = []
    for (a_start, a_end), (b_start, b_end) in zip(
        pairwise(left.bounds), pairwise(right.bounds)
    ):
        a_weights = left_weights[a_start:a_end]
        b_weights = right_weights[b_start:b_end]
        _, i, j = np.intersect1d(
            left.ids[a_start:a_end], right.ids[b_start:b_end], True, True
        )
        intersection = np.minimum(a_weights[i], b_weights[j]).sum()
        similarities.append(
            intersection / (a_weights.sum() + b_weights.sum() - intersection)
        )
    return np.array(similarities)


def similarity_matrix(bags: ShingleBags, idf: np.ndarray) -> np.ndarray:
    """Compute all-pairs weighted Jaccard similarity for up to a few hundred non-empty bags.

    Giving the n-th occurrence of each shingle its own column turns the sum of minimum weights into
    a matrix product. Columns present in only one bag do not contribute and are skipped.
    """
    num_bags = len(bags.bounds) - 1
    bag_indices = np.repeat(offsets_to_row_indices(bags.bounds), bags.counts)
    weights = np.repeat(bags.weights(idf) / bags.counts, bags.counts)
    occurrence = concat_ranges(np.zeros_like(bags.counts), bags.counts).view(np.uint64)
    keys = extended(np.repeat(bags.ids, bags.counts), occurrence)
    order = np.argsort(keys)
    key_counts = np.diff(find_run_offsets(keys[order]))
    shared = order[np.repeat(key_counts > 1, key_counts)]
    num_columns = np.count_nonzero(key_counts > 1)
    columns = np.repeat(np.arange(num_columns), key_counts[key_counts > 1])
    intersection = np.zeros((num_bags, num_bags))
    for start in range(0, num_columns, _COLUMNS_PER_STEP):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_STEP]))
        block = np.zeros((num_bags, _COLUMNS_PER_STEP))
        block[bag_indices[shared[chunk]], columns[chunk] - start] = weights[
            shared[chunk]
        ]
        intersection += block @ (block > 0).T
    totals = np.bincount(bag_indices, weights, num_bags)
    np.fill_diagonal(intersection, totals)
    return intersection / (totals[:, None] + totals - intersection)
