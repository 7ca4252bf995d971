"""K-nearest neighbour search using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks by id, and each block pair is one task.
Within a task, dot products of the quantised vectors approximate every distance to within the sum
of the two quantisation errors. Pairs whose lower bound exceeds the k-th smallest upper bound are
pruned; the rest are reranked using the original vectors and merged into a per-query heap. The
bounds always hold, so the result is identical to a brute-force search.
"""

import heapq
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from rollbook.llm.arrays import offsets_to_row_indices, find_run_offsets
from rollbook.llm.corpus import deduplicate_by_id
from rollbook.llm.tasks import Columns, map_groups
from rollbook.operators.relations import join_summary

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_VALUES_PER_STEP = 1 << 21

# Allows for floating-point error in the bounds themselves, relative to the vector's norm.
_ROUNDING_TOLERANCE = 1e-7

# Maximum number of int8 products that float32 can sum exactly.
_MAX_EXACT_FLOAT32_DIMS = (1 << 24) // 127**2


class _QuantisedVectors(NamedTuple):
    """Vectors approximated as ``scales * codes``, with each approximation's squared norm and error."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> Self:
        vectors = (
            rows["embedding"].flatten().to_numpy().astype(float).reshape(len(rows), -1)
        )
        scales = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        errors = np.linalg.norm(vectors - dequantised, axis=1)
        errors += _ROUNDING_TOLERANCE * np.linalg.norm(vectors, axis=1)
        return cls(
            rows["vec_id"].to_numpy(),
            vectors,
            codes,
            scales,
            (dequantised**2).sum(1),
            errors,
        )


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_values: int = 1 << 20
) -> DataFrame:
    """Return the ``k`` nearest candidates for each query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. ``score`` is the double-precision
    Euclidean distance, with ties broken by the smaller id. A query never matches its own id or
    vectors of a different dimension, and gets fewer than ``k`` rows if there are too few candidates.

    Rows with a null id are dropped, as are vectors that are null, empty, all zeros, or contain a
    null or non-finite value. Duplicate ids are resolved by keeping the greatest vector. Each block
    holds about ``block_values`` vector elements.
    """
    query_df = _prepare_vectors(queries).withColumn("asks", lit(True))
    combined_df = query_df.union(
        _prepare_vectors(candidates).withColumn("asks", lit(False))
    )
    block_counts_df = combined_df.groupBy("dimension").agg(
        expr(f"ceil(count_if(asks) * dimension / {block_values}) AS query_blocks"),
        expr(
            f"ceil(count_if(NOT asks) * dimension / {block_values}) AS candidate_blocks"
        ),
    )
    blocked_df = (
        join_summary(
            combined_df,
            block_counts_df.filter("query_blocks > 0 AND candidate_blocks > 0"),
            ["dimension"],
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(vec_id), if(asks, query_blocks, candidate_blocks)) AS own",
            "explode(sequence(0L, if(asks, candidate_blocks, query_blocks) - 1)) AS other",
        )
        .selectExpr(
            *combined_df.columns,
            "if(asks, own, other) AS query_block",
            "if(asks, other, own) AS candidate_block",
        )
    )
    neighbours_df = map_groups(
        blocked_df,
        ["dimension", "query_block", "candidate_block"],
        partial(_search_blocks, k),
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return neighbours_df.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"{all_finite} AND exists(embedding, x -> x != 0)"
    )
    return deduplicate_by_id(valid_df, "vec_id", ["embedding"]).withColumn(
        "dimension", F.size("embedding")
    )


def _search_blocks(k: int, rows: pa.RecordBatch) -> Columns:
    """Find each query's ``k`` nearest candidates within one block pair, tile by tile."""

    def quantise_tiles(block: pa.RecordBatch, size: int) -> list[_QuantisedVectors]:
        return [
            _QuantisedVectors.of(block[start : start + size])
            for start in range(0, len(block), size)
        ]

    candidate_tiles = quantise_tiles(
        rows.filter(pc.invert(rows["asks"])), _TILE_CANDIDATES
    )
    query_ids, neighbours = [], []
    for queries in quantise_tiles(rows.filter(rows["asks"]), _TILE_QUERIES):
        # Negate entries to get a max-heap, with the farthest neighbour on top.
        heaps = [[] for _ in queries.ids]
        for candidates in candidate_tiles:
            thresholds = np.array(
                [-heap[0][0] if len(heap) == k else np.inf for heap in heaps]
            )
            candidate_pairs = _prune_candidate_pairs(queries, candidates, k, thresholds)
            for query_idx, distance, vec_id in _rerank_exact(
                queries, candidates, k, *candidate_pairs
            ):
                push = (
                    heapq.heappush if len(heaps[query_idx]) < k else heapq.heappushpop
                )
                push(heaps[query_idx], (-distance, -vec_id))
        query_ids += [
            query_id for query_id, heap in zip(queries.ids, heaps) for _ in heap
        ]
        neighbours += [entry for heap in heaps for entry in heap]
    return (
        query_ids,
        [-vec_id for _, vec_id in neighbours],
        [-distance for distance, _ in neighbours],
    )


def _prune_candidate_pairs(
    queries: _QuantisedVectors,
    candidates: _QuantisedVectors,
    k: int,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the indices of the pairs in a tile that the error bounds cannot rule out."""
    exact_dtype = (
        np.float32 if queries.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    )
    code_products = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    dot_products = code_products * np.outer(queries.scales, candidates.scales)
    distances = np.sqrt(
        np.maximum(queries.squares[:, None] + candidates.squares - 2 * dot_products, 0)
    )
    errors = queries.errors[:, None] + candidates.errors
    is_self_match = queries.ids[:, None] == candidates.ids
    if len(candidates.ids) > k:
        upper_bounds = np.where(is_self_match, np.inf, distances + errors)
        thresholds = np.minimum(
            thresholds, np.partition(upper_bounds, k - 1, axis=1)[:, k - 1]
        )
    return np.nonzero(~((distances - errors > thresholds[:, None]) | is_self_match))


def _rerank_exact(
    queries: _QuantisedVectors,
    candidates: _QuantisedVectors,
    k: int,
    rows: np.ndarray,
    columns: np.ndarray,
) -> zip:
    """Return (query index, exact distance, candidate id) for each query's top ``k`` unpruned pairs."""
    distances = np.zeros(len(rows))
    batch_size = max(_VALUES_PER_STEP // queries.vectors.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch_slice = slice(start, start + batch_size)
        differences = (
            queries.vectors[rows[batch_slice]]
            - candidates.vectors[columns[batch_slice]]
        )
        distances[batch_slice] = np.sqrt((differences**2).sum(axis=1))
    ids = candidates.ids[columns]
    offsets = find_run_offsets(rows)
    top_k = np.lexsort((ids, distances, rows))[
        np.arange(len(rows)) - offsets[offsets_to_row_indices(offsets)] < k
    ]
    return zip(rows[top_k].tolist(), distances[top_k].tolist(), ids[top_k].tolist())
