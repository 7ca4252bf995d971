"""SentencePiece N-best encoding of whole texts, and decoding.

A text's lattice is a chain of per-chunk lattices, split at positions that no piece spans. The N
best paths can differ from the best path only in the N - 1 chunks with the smallest score gap
between their two best paths. The forward Viterbi pass therefore covers the whole text, while the
backward A* search only visits those chunks. Only ids are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from rollbook.llm.arrays import (
    sizes_to_offsets,
    flatten_strings,
    to_list_array,
    iter_row_slices,
    flatten_lists,
)
from rollbook.llm.chunks import ChunkCache, split_into_chunks
from rollbook.llm.corpus import prepare_texts
from rollbook.llm.piece_lattice import Lattice
from rollbook.llm.piece_model import PieceModel
from rollbook.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    slice_batches,
)

_LATTICE_BYTES = 1 << 17


def encode(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Return each document's N-best segmentations as ``doc_id, rank, score, ids, round_trip``.

    ``rank`` starts at 1 in descending order of ``score``, the sum of the pieces' log-probabilities.
    Tie-breaking depends only on the text. A text with fewer than ``n_best`` segmentations yields
    fewer rows; a null or empty text yields one row with no ids. ``round_trip`` indicates whether
    decoding reproduces the text, which holds unless the model's normalisation is lossy.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")

    # Each text is encoded and decoded N times, so use smaller slices as the output grows.
    slice_bytes = SLICE_BYTES // min(n_best, 8)

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        cache = ChunkCache(partial(_viterbi, model))
        return (
            _segment(model, cache, n_best, batch)
            for batch in slice_batches(batches, slice_bytes)
        )

    schema = "doc_id long, rank int, score double, ids array<int>, round_trip boolean"
    return map_partitions(prepare_texts(docs), encode_partition, schema)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into the ``text`` column.

    A null array decodes to null. Control pieces produce no text, null or out-of-range ids decode
    as the unknown piece, and byte pieces that form invalid UTF-8 are replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pc.if_else(ids.is_valid(), model.decoded(ids), None).cast(pa.binary())

    return df.withColumn("text", make_valid_utf8(decode_ids("ids").cast("string")))


def _viterbi(model: PieceModel, chunks: pa.Array) -> pa.RecordBatch:
    """Return each chunk's best ``ids``, their ``score``, and the gap to the next best (``regret``)."""
    results = []
    for row_slice in list(
        iter_row_slices(flatten_strings(chunks)[1], _LATTICE_BYTES)
    ) or [slice(0)]:
        lattice = Lattice(model, chunks[row_slice])
        columns = [
            to_list_array(*lattice.best_ids()),
            lattice.best_scores(),
            lattice.regrets(),
        ]
        results.append(pa.record_batch(columns, ["ids", "score", "regret"]))
    return pa.concat_batches(results)


def _segment(
    model: PieceModel, cache: ChunkCache, n_best: int, batch: pa.RecordBatch
) -> Columns:
    chunks, offsets = split_into_chunks(
        model.normalized(batch["text"]), model.separable
    )
    best_paths = cache.rows_for(chunks)
    best_ids, id_offsets = flatten_lists(best_paths["ids"])
    best_scores = best_paths["score"].to_numpy()
    score_gaps = best_paths["regret"].to_numpy()
    candidate_chunks = [
        start + _smallest_k_indices(score_gaps[start:end], n_best - 1)
        for start, end in pairwise(offsets)
    ]
    lattice = Lattice(model, chunks.take(np.concatenate(candidate_chunks)))

    text_indices = []
    ranks = []
    scores = []
    edges = []
    for text_idx, chunk_range in enumerate(
        pairwise(sizes_to_offsets([len(indices) for indices in candidate_chunks]))
    ):
        top_score = best_scores[offsets[text_idx] : offsets[text_idx + 1]].sum()
        for rank, (score_gap, path) in enumerate(
            islice(lattice.paths(*chunk_range), n_best), start=1
        ):
            text_indices.append(text_idx)
            ranks.append(rank)
            scores.append(top_score - score_gap)
            edges += path

    path_ids, path_offsets = lattice.spell(np.array(edges, np.int64))
    replacement_ids = (
        path_ids[start:end] for start, end in pairwise(path_offsets.tolist())
    )
    segmentations = []
    for text_idx in text_indices:
        parts, cursor = [], id_offsets[offsets[text_idx]]
        for chunk_idx in candidate_chunks[text_idx].tolist():
            parts += [best_ids[cursor : id_offsets[chunk_idx]], next(replacement_ids)]
            cursor = id_offsets[chunk_idx + 1]
        segmentations.append(
            np.concatenate(
                [*parts, best_ids[cursor : id_offsets[offsets[text_idx + 1]]]]
            )
        )

    ids = to_list_array(
        np.concatenate(segmentations),
        sizes_to_offsets([len(row) for row in segmentations]),
    )
    source = batch.take(text_indices)
    round_trip = pc.equal(model.decoded(ids), source["text"].cast(pa.large_binary()))
    return source["doc_id"], ranks, scores, ids, round_trip


def _smallest_k_indices(score_gaps: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest finite gaps, breaking ties by lower index."""
    threshold = np.partition(score_gaps, k)[k] if k < len(score_gaps) else np.inf
    indices = np.flatnonzero(score_gaps <= min(threshold, np.finfo(float).max))
    return np.sort(indices[np.argsort(score_gaps[indices], kind="stable")[:k]])
