"""Batch phrase search over one segment of a positional inverted index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    iter_row_slices,
    concat_ranges,
    flatten_lists,
)
from rollbook.llm.words import ALPHANUMERIC_LOWERCASE, Words

_PHRASES_PER_STEP = 1 << 16
_CANDIDATES_PER_STEP = 1 << 19
_TERM_SHIFT = 40


class PhraseSet:
    """All word n-grams of length ``size`` in each text; a shorter, non-empty text is one phrase.

    ``terms`` holds the sorted distinct word hashes, and ``words`` holds each word's index into
    ``terms``. Phrase ``n`` belongs to text ``texts[n]`` and spans ``lengths[n]`` words from
    ``starts[n]``.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts, ALPHANUMERIC_LOWERCASE)
        self.terms, self.words = np.unique(
            words.hashes().view(np.int64), return_inverse=True
        )
        phrase_counts = np.maximum(words.counts() - size + 1, words.counts() > 0)
        self.texts = offsets_to_row_indices(sizes_to_offsets(phrase_counts))
        self.starts = concat_ranges(words.bounds[:-1], phrase_counts)
        self.lengths = np.minimum(words.counts(), size)[self.texts]
        self.size = size


class IndexSegment:
    """One index segment's posting lists for the terms in a phrase set."""

    def __init__(self, phrases: PhraseSet, terms: np.ndarray, positions: pa.Array):
        self._phrases = phrases
        order = np.argsort(terms)
        self._positions, offsets = flatten_lists(positions.take(order))
        self._sizes = np.zeros(len(phrases.terms), np.int64)
        self._sizes[np.searchsorted(phrases.terms, terms[order])] = np.diff(offsets)
        self._bounds = sizes_to_offsets(self._sizes)
        # Pack all posting lists into one sorted array with a sentinel at each end.
        postings = (
            offsets_to_row_indices(self._bounds) << _TERM_SHIFT
        ) + self._positions
        self._postings = np.concatenate([[-(1 << 62)], postings, [1 << 62]])

    def occurrences(
        self, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (phrase ids, starts, ends) for in-order matches with up to ``slop`` extra words.

        Candidates come from the postings of each phrase's rarest term. They are intersected with
        the other terms' posting lists, rarest first, each shifted by its offset in the phrase.
        """
        phrases = self._phrases
        missing_cumsum = sizes_to_offsets(self._sizes[phrases.words] == 0)
        candidate_ids = np.flatnonzero(
            missing_cumsum[phrases.starts + phrases.lengths]
            == missing_cumsum[phrases.starts]
        )
        for batch_start in range(0, len(candidate_ids), _PHRASES_PER_STEP):
            phrase_ids = candidate_ids[batch_start : batch_start + _PHRASES_PER_STEP]
            # Pad short phrases by repeating the last word's offset, which adds no constraint.
            offsets = np.minimum(
                np.arange(phrases.size), phrases.lengths[phrase_ids, None] - 1
            )
            terms = phrases.words[phrases.starts[phrase_ids, None] + offsets]
            frequency_order = np.argsort(self._sizes[terms], axis=1, kind="stable")
            terms, offsets = (
                np.take_along_axis(array, frequency_order, 1)
                for array in (terms, offsets)
            )
            for row_slice in iter_row_slices(
                sizes_to_offsets(self._sizes[terms[:, 0]]), _CANDIDATES_PER_STEP
            ):
                rows, positions = self._intersect(
                    terms[row_slice], offsets[row_slice], slop
                )
                yield self._in_order(
                    phrase_ids[row_slice][rows],
                    offsets[row_slice][rows, 0],
                    positions,
                    slop,
                )

    def _intersect(
        self, terms: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and first-term positions where all other terms align within ``slop``."""
        sizes = self._sizes[terms[:, 0]]
        rows = offsets_to_row_indices(sizes_to_offsets(sizes))
        positions = self._positions[
            concat_ranges(self._bounds[terms[:, 0]], sizes)
        ].astype(np.int64)
        for column in range(1, terms.shape[1]):
            expected = positions + offsets[rows, column] - offsets[rows, 0]
            has_match = (
                self._next(terms[rows, column], expected - slop) <= expected + slop
            )
            rows = rows[has_match]
            positions = positions[has_match]
        return rows, positions

    def _in_order(
        self,
        phrase_ids: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify word order from each possible start by greedily matching each word's next posting."""
        phrases = self._phrases
        starts = ((positions - offsets)[:, None] - np.arange(slop + 1)).ravel()
        phrase_ids = np.repeat(phrase_ids, slop + 1)
        is_valid_start = (
            self._next(phrases.words[phrases.starts[phrase_ids]], starts) == starts
        )
        phrase_ids = phrase_ids[is_valid_start]
        starts = starts[is_valid_start]
        ends = starts + 1
        for offset in range(1, phrases.size):
            active = np.flatnonzero(offset < phrases.lengths[phrase_ids])
            terms = phrases.words[phrases.starts[phrase_ids[active]] + offset]
            ends[active] = self._next(terms, ends[active]) + 1
            within_slop = ends - starts <= offset + 1 + slop
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop]
        return phrase_ids, starts, ends

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``positions``, or a huge value if none exists."""
        base = terms << _TERM_SHIFT
        return self._postings[np.searchsorted(self._postings, base + positions)] - base
