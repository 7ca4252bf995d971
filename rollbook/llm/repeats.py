"""Substring deduplication using seed-and-extend matching.

*Seed.* Winnowing selects one anchor for every window of ``min_words`` words: the n-gram of
``anchor_words`` words with the minimum hash. Identical windows have identical anchors, so only
anchors that occur more than once can be part of a repeat.

*Extend.* Each later occurrence of such an anchor is joined only to the first occurrence, avoiding
an all-pairs join, and the match is extended word by word in both directions. A window that differs
from the first occurrence may still match a later one, so uncovered windows are matched against
each other. Matches on the same diagonal are then chained into maximal repeats.

Together these steps find exactly the windows that have an earlier occurrence, either in a document
with a smaller id or earlier in the same document.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    reverse,
    row_number,
    size,
    split,
    struct,
    when,
    zip_with,
)

from rollbook.llm import arrays
from rollbook.llm.corpus import prepare_texts
from rollbook.llm.tasks import Columns, map_slices
from rollbook.llm.words import (
    WHITESPACE_DELIMITED,
    Words,
    extended,
    hash_ngrams,
    build_phrases,
)
from rollbook.operators.relations import join_summary
from rollbook.operators.sieve import prefiltered_join
from rollbook.storage.scratch import Scratch, materialize_for_session

_LOW_32_MASK = (1 << 32) - 1


class _WindowSizes(NamedTuple):
    """Window and anchor lengths, in words."""

    window: int
    anchor: int

    @property
    def flanks(self) -> int:
        """Number of words in a window outside its anchor."""
        return self.window - self.anchor


class _Anchors(NamedTuple):
    """Each anchor's hash, text index, start position, and the left and right extent of its windows."""

    hashes: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    left: np.ndarray
    right: np.ndarray


def find_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Find repeated passages of at least ``min_words`` whitespace-delimited words.

    The zero-based word range ``[start, end)`` of ``doc_id`` matches the words starting at
    ``source_start`` in ``source_id``, which is the first occurrence of each window in the range.
    A repeat may overlap its own source and other repeats. Texts shorter than ``min_words`` have
    no repeats.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    sizes = _WindowSizes(min_words, anchor_words)
    texts = prepare_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        texts_with_seeds = prefiltered_join(
            texts, scratch.keep(_find_shared_anchors(texts, sizes)), ["doc_id"]
        )
        schema = "anchor long, doc_id long, at int, holders long, before string, after string"
        seeds = scratch.keep(
            map_slices(texts_with_seeds, partial(_attach_seed_context, sizes), schema)
        )
        extended_seeds = scratch.keep(_extend_seeds(seeds))
        direct_matches = extended_seeds.filter(
            f"left + right >= {sizes.flanks}"
        ).selectExpr(
            "doc_id",
            "at - left AS start",
            f"at + {sizes.anchor} + right AS end",
            "source_id",
            "at - source_at AS shift",
        )
        uncovered = scratch.keep(_find_uncovered_windows(extended_seeds, sizes))
        return materialize_for_session(
            _chain_matches(
                direct_matches.unionByName(_match_duplicate_windows(uncovered, sizes))
            )
        )


def remove_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove repeated passages from each document and return ``doc_id, text, n_words, n_removed``.

    The first occurrence of a passage is kept. Words are removed with their trailing whitespace,
    and all other text is unchanged. A null text becomes an empty string with zero words.
    """
    repeats = find_repeats(docs, min_words, anchor_words)
    spans = repeats.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("spans")
    )
    texts_with_spans = prefiltered_join(prepare_texts(docs), spans, ["doc_id"], "left")
    texts_with_spans = texts_with_spans.withColumn("spans", flatten("spans"))
    return map_slices(
        texts_with_spans,
        _remove_spans,
        "doc_id long, text string, n_words long, n_removed long",
    )


def _winnow(words: Words, sizes: _WindowSizes) -> _Anchors:
    """Select the minimum-hash n-gram in each window, taking the leftmost on ties."""
    ngram_hashes = hash_ngrams(words.hashes(), sizes.anchor)
    min_keys = (ngram_hashes >> 32 << 32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    while width <= sizes.flanks:
        step = min(width, sizes.flanks + 1 - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    windows = words.windows(sizes.window)
    selected = min_keys[windows].view(np.int64) & _LOW_32_MASK
    run_offsets = arrays.find_run_offsets(selected)
    positions = selected[run_offsets[:-1]]
    first = windows[run_offsets[:-1]]
    last = windows[run_offsets[1:] - 1]
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    return _Anchors(
        ngram_hashes[positions],
        text_indices,
        positions,
        positions - first,
        last + sizes.flanks - positions,
    )


def _count_anchors(sizes: _WindowSizes, batch: pa.RecordBatch) -> Columns:
    """Emit a slice's anchor occurrences, storing each anchor's count in its first row's ``tally``.

    Later occurrences are already known to be duplicates. They get a ``tally`` of 0 and a unique
    key to avoid skew: a hot anchor sends only one row per slice to the task that counts it.
    """
    words = Words(batch["text"], WHITESPACE_DELIMITED)
    anchors = _winnow(words, sizes)
    doc_ids = batch["doc_id"].to_numpy()[anchors.texts]
    doc_positions = anchors.places - words.bounds[anchors.texts]
    order = np.lexsort((doc_ids, anchors.hashes))
    run_offsets = arrays.find_run_offsets(anchors.hashes[order])
    first_indices = order[run_offsets[:-1]]
    keys = extended(doc_ids.view(np.uint64), doc_positions.view(np.uint64))
    counts = np.zeros_like(doc_ids)
    keys[first_indices], counts[first_indices] = anchors.hashes[first_indices], np.diff(
        run_offsets
    )
    return keys.view(np.int64), doc_ids, doc_positions, counts


def _find_shared_anchors(texts: DataFrame, sizes: _WindowSizes) -> DataFrame:
    """Return each document's repeated anchors as ``seeds``: flattened (position, count) pairs.

    The count is the anchor's total for its first occurrence and 0 for later occurrences.
    """
    schema = "key long, doc_id long, at int, tally int"
    key_window = Window.partitionBy("key").orderBy("doc_id", "at")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        map_slices(texts, partial(_count_anchors, sizes), schema)
        .withColumns(
            {
                "total": F.sum("tally").over(unbounded_window),
                "n": row_number().over(key_window),
            }
        )
        .filter("total != 1 OR tally = 0")
        .groupBy("doc_id")
        .agg(
            expr("flatten(collect_list(array(at, if(n = 1, total, 0))))").alias("seeds")
        )
    )


def _attach_seed_context(sizes: _WindowSizes, batch: pa.RecordBatch) -> Columns:
    """Return each seed with the words before and after it that fall within its windows."""
    words = Words(batch["text"], WHITESPACE_DELIMITED)
    anchors = _winnow(words, sizes)
    word_strings = words.spelled()
    seeds, offsets = arrays.flatten_lists(batch["seeds"])
    (doc_positions, counts), text_indices = seeds.reshape(
        -1, 2
    ).T, arrays.offsets_to_row_indices(offsets // 2)
    order = np.lexsort((doc_positions, text_indices))
    doc_positions = doc_positions[order]
    counts = counts[order]
    positions = words.bounds[text_indices] + doc_positions
    anchor_indices = np.searchsorted(anchors.places, positions)
    before = build_phrases(
        word_strings,
        positions - anchors.left[anchor_indices],
        anchors.left[anchor_indices],
    )
    after = build_phrases(
        word_strings, positions + sizes.anchor, anchors.right[anchor_indices]
    )
    hashes = anchors.hashes[anchor_indices].view(np.int64)
    return (
        hashes,
        batch["doc_id"].take(text_indices),
        doc_positions,
        counts,
        before,
        after,
    )


def _order_words_from_anchor(context_col: str) -> Column:
    """Split a context column into words, ordered from the anchor outwards."""
    words = array_remove(split(context_col, " "), "")
    return reverse(words) if context_col.endswith("before") else words


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Count the words ``left`` and ``right`` of each later occurrence that match the first one."""

    def match_length(context_col: str) -> Column:
        words = _order_words_from_anchor(context_col)
        source_words = _order_words_from_anchor(f"source_{context_col}")
        matches = zip_with(words, source_words, lambda a, b: a.eqNullSafe(b))
        is_full_match = col(context_col) == col(f"source_{context_col}")
        return (
            when(is_full_match, size(words))
            .otherwise(array_position(matches, False) - 1)
            .cast("int")
        )

    sources = seeds.filter("holders > 0").toDF(
        "anchor", "source_id", "source_at", "holders", "source_before", "source_after"
    )
    # Keep the context only if it differs from the source's and could match a third occurrence.
    needs_context = expr(
        "holders > 2 AND (before != source_before OR after != source_after)"
    )
    return (
        seeds.filter("holders = 0")
        .drop("holders")
        .join(sources, "anchor")
        .select(
            *("doc_id", "at", "source_id", "source_at"),
            match_length("before").alias("left"),
            match_length("after").alias("right"),
            *(
                when(needs_context, col(name)).alias(name)
                for name in ("anchor", "before", "after")
            ),
        )
    )


def _find_uncovered_windows(
    extended_seeds: DataFrame, sizes: _WindowSizes
) -> DataFrame:
    """Find windows of later occurrences not covered by the match with the first occurrence."""
    context_size = sizes.flanks
    return (
        extended_seeds.filter("anchor IS NOT NULL")
        .withColumns(
            {
                "before": _order_words_from_anchor("before"),
                "after": _order_words_from_anchor("after"),
            }
        )
        .withColumn(
            "lead",
            expr(f"explode(sequence({context_size} - size(after), size(before)))"),
        )
        .filter(f"lead > left OR {context_size} - lead > right")
        .selectExpr(
            "anchor",
            f"xxhash64(lead, slice(before, 1, lead), slice(after, 1, {context_size} - lead)) AS flanks",
            "doc_id",
            "at - lead AS start",
        )
    )


def _match_duplicate_windows(windows: DataFrame, sizes: _WindowSizes) -> DataFrame:
    """Match each duplicate window to its first occurrence in ``windows``."""
    join_keys = ["anchor", "flanks"]
    first_occurrences = (
        windows.groupBy(join_keys)
        .agg(
            F.min(struct("doc_id", "start")).alias("source"),
            count("*").alias("holders"),
        )
        .filter("holders > 1")
    )
    return (
        join_summary(windows, first_occurrences, join_keys)
        .filter("struct(doc_id, start) != source")
        .selectExpr(
            "doc_id",
            "start",
            f"start + {sizes.window} AS end",
            "source.doc_id AS source_id",
            "start - source.start AS shift",
        )
    )


def _chain_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches on the same diagonal (document pair and shift)."""
    diagonal_keys = ["doc_id", "source_id", "shift"]
    diagonal_window = Window.partitionBy(diagonal_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        diagonal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("repeat", count_if("after_gap").over(diagonal_window))
        .groupBy(*diagonal_keys, "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .selectExpr(
            "doc_id", "start", "end", "source_id", "start - shift AS source_start"
        )
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"], WHITESPACE_DELIMITED)
    endpoints, offsets = arrays.flatten_lists(batch["spans"])
    starts, ends = (
        (endpoints + words.bounds[arrays.offsets_to_row_indices(offsets)])
        .reshape(-1, 2)
        .T
    )
    removed_words = np.flatnonzero(arrays.coverage_mask(starts, ends, len(words)))
    text_indices = np.searchsorted(words.bounds, removed_words, "right") - 1
    next_starts = np.append(words.starts, len(words.data))[removed_words + 1]
    byte_lengths = (
        np.minimum(next_starts, words.text_bounds[text_indices + 1])
        - words.starts[removed_words]
    )
    removed_bytes = arrays.concat_ranges(words.starts[removed_words], byte_lengths)
    deduplicated_texts = arrays.to_binary_array(
        np.delete(np.frombuffer(words.data, np.uint8), removed_bytes),
        words.text_bounds - np.searchsorted(removed_bytes, words.text_bounds),
    )
    return (
        batch["doc_id"],
        deduplicated_texts,
        words.counts(),
        np.bincount(text_indices, minlength=len(batch)),
    )
