"""Benchmark decontamination with a distributed positional inverted index.

The index is partitioned by document: each segment holds the postings for a few megabytes of text.
Building it therefore shuffles no text, and even the most frequent term's posting list is evenly
distributed. A search reads the postings for the benchmark's terms and intersects them per segment.

Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_set,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from rollbook.llm.arrays import sizes_to_offsets, to_list_array, flatten_lists
from rollbook.llm.corpus import prepare_texts, clean_text
from rollbook.llm.postings import PhraseSet, IndexSegment
from rollbook.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    slice_batches,
)
from rollbook.llm.words import ALPHANUMERIC_LOWERCASE, Words
from rollbook.operators.relations import union_all

# Each segment has one row per term, plus a metadata row with a null term that lists its documents.
# In that row, ``positions`` holds each document's start offset and the last document's end offset.
_INDEX_SCHEMA = "segment long, term long, positions array<int>, doc_ids array<long>"


def write_index(docs: DataFrame, path: str, segment_bytes: int = 4 << 20) -> DataFrame:
    """Write an inverted index of all words in ``docs`` to a new ``path`` and return the index."""
    index_df = map_partitions(
        prepare_texts(docs),
        partial(_build_index_segments, segment_bytes),
        _INDEX_SCHEMA,
    )
    index_df.write.option("parquet.enable.dictionary", False).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by :func:`write_index`. It can be reused across benchmarks."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Search the corpus for word windows from the ``benchmark`` items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words, or the whole item if it is shorter. It matches
    when its words appear in order in one document, with at most ``slop`` intervening words in total.
    Returns ``doc_id, item_id, start, end, exact``, with zero-based, end-exclusive word positions.
    Overlapping matches with the same item and ``exact`` flag are merged. Items with null text or
    no words have no windows. Items are deduplicated and broadcast in blocks of about ``block_bytes``.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {id_type}, start int, end int, exact boolean"

    def search_block(items: pa.Table) -> DataFrame:
        phrases = PhraseSet(items["text"].combine_chunks(), window_words)
        terms_df = index.sparkSession.createDataFrame(
            pa.table({"wanted": phrases.terms})
        )
        joined_df = index.join(
            broadcast(terms_df), col("term") == col("wanted"), "left"
        )
        filtered_df = joined_df.filter("term <=> wanted").drop("wanted")
        search_fn = partial(
            _search_segment, phrases, items["item_id"].combine_chunks(), slop
        )
        return map_groups(filtered_df, ["segment"], search_fn, schema)

    return union_all(map(search_block, _iter_benchmark_blocks(benchmark, block_bytes)))


def compute_contamination(
    index: DataFrame, matches: DataFrame, threshold_denominator: int = 20
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, items, contaminated`` for each indexed document.

    ``n_hit`` counts the words covered by any match, and ``items`` holds the sorted matching item
    ids. Items with a null id count towards ``n_hit`` but are not listed. A document is contaminated
    if it has matches and they cover at least ``1 / threshold_denominator`` of its words. A null or
    empty text has no words.
    """
    doc_lengths = index.filter("term IS NULL").selectExpr(
        """inline(transform(doc_ids, (id, n) ->
            struct(id AS doc_id, bigint(positions[n + 1] - positions[n]) AS n_words)))"""
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    match_stats = (
        matches.withColumn(
            "new", greatest(col("end") - greatest("start", prev_max_end), lit(0))
        )
        .groupBy("doc_id")
        .agg(
            F.sum("new").alias("hit"), array_sort(collect_set("item_id")).alias("found")
        )
    )
    return doc_lengths.join(match_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(hit, 0) AS n_hit",
        "coalesce(found, array()) AS items",
        f"coalesce({threshold_denominator} * hit >= n_words, false) AS contaminated",
    )


def _build_index_segments(segment_bytes: int, batches: Batches) -> Iterator[Columns]:
    """Yield index segments, using each segment's first ``doc_id`` as its id."""
    null_doc_ids = partial(pa.nulls, type=pa.list_(pa.int64()))
    for batch in slice_batches(batches, segment_bytes):
        words = Words(batch["text"], ALPHANUMERIC_LOWERCASE)
        doc_ids = batch["doc_id"].to_numpy()
        encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
        terms = encoded.dictionary
        term_indices = encoded.indices.to_numpy().astype(np.int64)
        positions_by_term = np.sort(
            (term_indices << 32) | np.arange(len(words))
        ).astype(np.int32)
        posting_lists = to_list_array(
            positions_by_term, sizes_to_offsets(np.bincount(term_indices))
        )
        yield doc_ids[:1], [None], [words.bounds.astype(np.int32)], [doc_ids]
        yield np.full(len(terms), doc_ids[0]), terms, posting_lists, null_doc_ids(
            len(terms)
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield deduplicated items, hash-partitioned by id into blocks of about ``block_bytes``."""
    items = benchmark.select("item_id", clean_text())
    total_bytes = items.selectExpr("sum(octet_length(text) + 16)").first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id"), num_blocks) == block_id
        ).toArrow()
        yield block.group_by(block.column_names, use_threads=False).aggregate([])


def _search_segment(
    phrases: PhraseSet, item_ids: pa.Array, slop: int, rows: pa.RecordBatch
) -> Columns:
    metadata = rows.filter(rows["term"].is_null())
    postings = rows.filter(rows["term"].is_valid())
    doc_ids = flatten_lists(metadata["doc_ids"])[0]
    doc_offsets = flatten_lists(metadata["positions"])[0]
    segment = IndexSegment(phrases, postings["term"].to_numpy(), postings["positions"])
    spans = np.zeros((0, 3), np.int64)
    for phrase_indices, starts, ends in segment.occurrences(slop):
        group_keys = 2 * phrases.texts[phrase_indices] + (
            ends - starts == phrases.lengths[phrase_indices]
        )
        in_one_document = (
            ends <= doc_offsets[np.searchsorted(doc_offsets, starts, "right")]
        )
        spans = _merge_overlapping_spans(
            np.vstack(
                [spans, np.column_stack([group_keys, starts, ends])[in_one_document]]
            )
        )
    group_keys, starts, ends = spans.T
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    starts = starts - doc_offsets[doc_indices]
    ends = ends - doc_offsets[doc_indices]
    return (
        doc_ids[doc_indices],
        item_ids.take(group_keys // 2),
        starts,
        ends,
        group_keys % 2 == 1,
    )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping ``(group_key, start, end)`` rows that share a group key."""
    group_keys, starts, ends = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    running_max_end = np.maximum.accumulate((group_keys << 32) + ends)
    first_indices = np.flatnonzero(
        (group_keys << 32) + starts >= np.append(0, running_max_end)[:-1]
    )
    return np.column_stack(
        [
            group_keys[first_indices],
            starts[first_indices],
            np.maximum.reduceat(ends, first_indices),
        ]
    )
