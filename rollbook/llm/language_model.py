"""Train a probabilistic suffix tree on a corpus and use it to score documents.

The tree grows with the corpus, so it is counted, pruned and stored as tables, and document n-grams
are shuffled to the shard that holds their weight. Only bounded-size structures are broadcast to
tasks: the weights of the most frequent n-grams, and Bloom filters. Both reduce shuffle volume
without affecting results; a saturated Bloom filter simply stops saving work.

N-grams take several times the space of their source text. A large corpus is therefore counted and
scored in a few passes (waves), with n-grams partitioned by their last token. Each pass has its own
filters, and its shuffle files are released before the next pass starts.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, isnotnull, log2, pmod

from rollbook.llm.arrays import mix64, offsets_to_row_indices, find_run_offsets
from rollbook.llm.corpus import prepare_texts
from rollbook.llm.parcels import repartition_by_shard, pack_records, unpack_records
from rollbook.llm.suffix_tree import (
    BEGIN,
    PSEUDOCOUNT,
    TokenSequences,
    SuffixTree,
    build_suffix_tree,
)
from rollbook.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    map_slices,
    slice_batches,
)
from rollbook.llm.words import extended
from rollbook.operators.relations import union_all
from rollbook.storage.scratch import Scratch, materialize_for_session, release_shuffles

# There is one hash bucket per byte of text, aggregated in shards of 2 ** _SHARD_BITS buckets.
_SHARD_BITS = 20

# Each pass rescans the whole corpus, so the number of passes is capped.
_WAVE_BYTES, _MOST_WAVES = 512 << 20, 4

# Per-task targets: bytes of text to count n-grams for, and weight rows to hold in memory.
_SHARD_BYTES, _SHARD_ROWS = 8 << 20, 1 << 20

_MOST_FILTER_WORDS, _KEYS_PER_WORD = 1 << 22, 4
_FILTER_SHIFTS = (32, 40, 48, 56)

_COUNT_DTYPES = {
    "length": np.uint8,
    "context": np.int64,
    "token": np.int64,
    "n": np.uint32,
}
_WEIGHT_DTYPES = {"gram": np.int64, "at_root": np.float64, "gain": np.float64}
_SUM_DTYPES = {
    "doc_id": np.int64,
    "at_root": np.float64,
    "gain": np.float64,
    "n_known": np.uint32,
    "n_tokens": np.uint32,
}


class LanguageModel(NamedTuple):
    """A suffix tree, its vocabulary (token ``gram``, count ``n``) and the training token count."""

    tree: SuffixTree
    vocabulary: DataFrame
    tokens: int


class _NgramPass(NamedTuple):
    """One of ``waves`` partitions of the n-grams, equivalent to ``size`` bytes of text."""

    number: int
    waves: int
    size: int

    @property
    def tasks(self) -> int:
        return math.ceil(self.size / _SHARD_BYTES)

    def places(self, sequences: TokenSequences) -> np.ndarray:
        """Return this pass's n-gram end positions. An n-gram and its suffixes share a pass."""
        return np.flatnonzero(
            sequences.symbols.view(np.int64) % self.waves == self.number
        )

    def weights(self, tree: SuffixTree) -> DataFrame:
        return tree.weights.where(pmod("token", self.waves) == self.number)


class _BloomFilter:
    """A Bloom filter of at most 32 MB, built from the fingerprints in a DataFrame's ``key`` column."""

    def __init__(self, keys: DataFrame):
        num_words = min(
            1 << (keys.count() // _KEYS_PER_WORD).bit_length(), _MOST_FILTER_WORDS
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
        keys_by_word = keys.groupBy(expr(f"int(key & {num_words - 1}) AS word"))
        word_masks = keys_by_word.agg(expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
        self._words = np.zeros(num_words, np.int64)
        self._words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()

    def passes(self, keys: np.ndarray) -> np.ndarray:
        words = self._words[keys & (len(self._words) - 1)]
        maybe_present = np.ones_like(keys)
        for shift in _FILTER_SHIFTS:
            maybe_present &= words >> (keys >> shift & 63)
        return maybe_present.astype(bool)


def fit(
    docs: DataFrame, max_depth: int = 3, min_count: int = 5, min_divergence: float = 4.0
) -> LanguageModel:
    """Train on all of ``docs``. Tokens are whitespace-delimited words and an end-of-text marker.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size. The
    first stage counts n-grams in hash buckets, which can only overestimate. The second computes
    exact counts for all words and for the n-grams whose bucket reaches the threshold. A rare n-gram
    therefore costs only a few shuffle bytes, and no frequent n-gram is missed. A model trained on
    an empty corpus gives every token a probability of 1.
    """
    spark = docs.sparkSession
    texts = prepare_texts(docs)
    max_ngram_length = max_depth + 1
    with Scratch(spark) as scratch:
        counts_by_pass = []
        for wave in _plan_passes(texts):
            candidate_filter = _BloomFilter(
                scratch.keep(
                    _find_frequent_buckets(texts, max_ngram_length, wave, min_count)
                )
            )
            release_shuffles(spark)
            counts_by_pass.append(
                scratch.keep(
                    _count_frequent_ngrams(
                        texts, max_ngram_length, wave, candidate_filter, min_count
                    )
                )
            )
            release_shuffles(spark)
        ngram_counts = union_all(counts_by_pass)
        unigrams = ngram_counts.where(f"length = 1 AND gram != {BEGIN}")
        num_tokens, vocab_size = unigrams.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        smoothed_total = num_tokens + PSEUDOCOUNT * (vocab_size + 1)
        tree = build_suffix_tree(
            ngram_counts, smoothed_total, max_depth, min_count, min_divergence
        )
    vocabulary = tree.weights.where(f"at_root IS NOT NULL AND gram != {BEGIN}").select(
        "gram", "n"
    )
    return LanguageModel(tree, vocabulary, num_tokens)


def score(
    docs: DataFrame, model: LanguageModel, max_broadcast_ngrams: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for each document.

    ``score`` is the log10 probability of the whole text, with each token conditioned on the longest
    retained suffix of its context. ``base_score`` is the same under the unigram model at the root,
    and ``n_known`` counts the tokens seen in training. A null or empty text has a single token,
    the end-of-text marker.

    At most ``max_broadcast_ngrams`` weights are broadcast with the tasks; the rest are shuffled.
    """
    texts, sums_by_pass = prepare_texts(docs), []
    is_common = _is_top_ngram(model.tree.weights, max_broadcast_ngrams)
    waves = _plan_passes(texts)
    for wave in waves:
        sums_by_pass.append(
            materialize_for_session(_sum_weights(texts, model.tree, is_common, wave))
        )
        release_shuffles(docs.sparkSession)
    totals = map_partitions(
        repartition_by_shard(union_all(sums_by_pass), waves[0].tasks),
        lambda parcels: [_sum_by_document(*unpack_records(parcels, **_SUM_DTYPES))],
        "doc_id long, at_root double, gain double, n_known long, n_tokens long",
    )
    base_score = col("at_root") + expr("n_tokens - n_known") * model.tree.unknown
    score_columns = base_score.alias("base_score"), (base_score + col("gain")).alias(
        "score"
    )
    return totals.select("doc_id", "n_tokens", "n_known", *score_columns)


def _plan_passes(texts: DataFrame) -> list[_NgramPass]:
    total_bytes = texts.selectExpr("sum(octet_length(text) + 2L)").first()[0] or 1
    num_passes = min(math.ceil(total_bytes / _WAVE_BYTES), _MOST_WAVES)
    return [
        _NgramPass(pass_index, num_passes, math.ceil(total_bytes / num_passes))
        for pass_index in range(num_passes)
    ]


def _build_packed_schema(*fields: str) -> str:
    return ", ".join(["shard int", *(f"{name} binary" for name in fields)])


def _find_frequent_buckets(
    texts: DataFrame, longest: int, wave: _NgramPass, min_count: int
) -> DataFrame:
    """Return the ``key`` of each hash bucket with at least ``min_count`` n-gram occurrences (n > 1)."""

    def encode_buckets(batch: pa.RecordBatch) -> Columns:
        sequences = TokenSequences(batch["text"])
        positions = wave.places(sequences)
        ngram_keys = [np.zeros(0, np.int64)]
        for length in range(2, longest + 1):
            positions, _, keys = sequences.grams(positions, length)
            ngram_keys.append(keys)
        bucket_ids = np.sort(np.concatenate(ngram_keys).view(np.uint64) % wave.size)
        # Cap each bucket's count, since occurrences beyond the threshold do not affect the result.
        cap = max(min_count, 1)
        bucket_ids = np.append(
            bucket_ids[:cap], bucket_ids[cap:][bucket_ids[cap:] != bucket_ids[:-cap]]
        )
        offsets, deltas = find_run_offsets(
            bucket_ids >> _SHARD_BITS
        ), bucket_ids - np.roll(bucket_ids, 1)
        deltas[offsets[:-1]] = bucket_ids[offsets[:-1]] & ((1 << _SHARD_BITS) - 1)
        deltas = deltas.astype(np.min_scalar_type(deltas.max(initial=0)))
        packed = [deltas[start:end].tobytes() for start, end in pairwise(offsets)]
        return (
            (bucket_ids[offsets[:-1]] >> _SHARD_BITS).tolist(),
            [deltas.dtype.str] * len(packed),
            packed,
        )

    def select_frequent_buckets(batch: pa.RecordBatch) -> Columns:
        deltas = map(
            np.frombuffer, batch["gaps"].to_pylist(), batch["type"].to_pylist()
        )
        counts = np.bincount(
            np.concatenate([part.cumsum(dtype=np.int64) for part in deltas])
        )
        frequent_buckets = np.flatnonzero(counts >= min_count) + (
            batch["shard"][0].as_py() << _SHARD_BITS
        )
        return [mix64(frequent_buckets.view(np.uint64)).view(np.int64)]

    encoded_df = map_slices(
        texts, encode_buckets, "shard long, type string, gaps binary"
    )
    return map_groups(encoded_df, ["shard"], select_frequent_buckets, "key long")


def _count_frequent_ngrams(
    texts: DataFrame,
    longest: int,
    wave: _NgramPass,
    candidate_filter: _BloomFilter,
    min_count: int,
) -> DataFrame:
    """Count a pass's unigrams and frequent n-grams, in the format :func:`build_suffix_tree` expects."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        sequences = TokenSequences(batch["text"])
        partial_counts = []
        positions = wave.places(sequences)
        tokens = sequences.symbols.view(np.int64)
        for length in range(1, longest + 1):
            positions, contexts, keys = sequences.grams(positions, length)
            if length > 1:
                # An n-gram is never more frequent than its suffix, so prune rejected positions.
                is_candidate = candidate_filter.passes(
                    mix64(keys.view(np.uint64) % wave.size).view(np.int64)
                )
                positions = positions[is_candidate]
                contexts = contexts[is_candidate]
                keys = keys[is_candidate]
            codes, unique_indices = _factorise_keys(keys)
            lengths = np.full(len(unique_indices), length, np.uint8)
            counts = np.uint32(np.bincount(codes))
            partial_counts.append(
                (
                    keys[unique_indices],
                    lengths,
                    contexts[unique_indices],
                    tokens[positions[unique_indices]],
                    counts,
                )
            )
        keys, *fields = map(np.concatenate, zip(*partial_counts))
        return pack_records(keys, wave.tasks, *fields)

    def merge_counts(parcels: Batches) -> Iterator[Columns]:
        lengths, contexts, tokens, counts = unpack_records(parcels, **_COUNT_DTYPES)
        extended_keys = extended(contexts.view(np.uint64), tokens.view(np.uint64)).view(
            np.int64
        )
        keys = np.where(lengths == 1, tokens, extended_keys)
        codes, unique_indices = _factorise_keys(keys)
        totals = np.bincount(codes, counts).astype(np.int64)
        keep_mask = (lengths[unique_indices] == 1) | (totals >= min_count)
        keep_indices = unique_indices[keep_mask]
        yield lengths[keep_indices], contexts[keep_indices], tokens[
            keep_indices
        ], totals[keep_mask], keys[keep_indices]

    sharded_counts = repartition_by_shard(
        map_slices(texts, count_batch, _build_packed_schema(*_COUNT_DTYPES)), wave.tasks
    )
    return map_partitions(
        sharded_counts,
        merge_counts,
        "length int, context long, token long, n long, gram long",
    )


def _factorise_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the index of one occurrence of each unique key."""
    codes, unique_keys = pd.factorize(keys)
    unique_indices = np.zeros(len(unique_keys), np.int64)
    unique_indices[codes] = np.arange(len(keys))
    return codes, unique_indices


def _is_top_ngram(weights: DataFrame, limit: int) -> Column:
    """Return a predicate that selects at most ``limit`` of the most frequent n-grams."""
    frequency_bin = floor(8 * log2("n"))
    min_bin = math.inf
    for bin_id, bin_size in sorted(
        weights.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (limit := limit - bin_size) >= 0:
            min_bin = bin_id
    return frequency_bin >= min_bin


def _sum_weights(
    texts: DataFrame, tree: SuffixTree, common: Column, wave: _NgramPass
) -> DataFrame:
    """Return packed per-document weight sums for the n-grams of one pass.

    Each shard receives its weights first, followed by the lookup requests. Map-side partial sums
    pass through the shards unchanged, so that the texts are scanned only once.
    """
    weights = wave.weights(tree)
    rare_weights = weights.where(~common)
    min_shards = min(texts.sparkSession.sparkContext.defaultParallelism, wave.tasks)
    num_shards = max(math.ceil(rare_weights.count() / _SHARD_ROWS), min_shards)

    def pack_weights(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            fields = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            yield pack_records(fields[0], num_shards, *fields)

    def merge_sums(parcels: Batches) -> Iterator[Columns]:
        sums = _sum_by_document(*unpack_records(parcels, **_SUM_DTYPES))
        yield pack_records(sums[0], wave.tasks, *sums)

    score_partition = partial(
        _compute_partial_scores,
        len(tree.states_by_depth) + 1,
        wave,
        weights.where(common).select(*_WEIGHT_DTYPES).toArrow(),
        _BloomFilter(rare_weights.where("at_root IS NULL").selectExpr("gram AS key")),
        num_shards,
    )
    packed_weights = map_partitions(
        rare_weights.select(*_WEIGHT_DTYPES),
        pack_weights,
        _build_packed_schema(*_WEIGHT_DTYPES),
    )
    sums_and_requests = map_partitions(
        texts, score_partition, _build_packed_schema(*_SUM_DTYPES, "gram")
    )
    sharded_df = repartition_by_shard(
        union_all([packed_weights, sums_and_requests]), num_shards
    ).sortWithinPartitions(isnotnull("doc_id"))
    partial_sums = map_partitions(
        sharded_df, partial(_look_up, wave.tasks), _build_packed_schema(*_SUM_DTYPES)
    )
    return map_partitions(
        repartition_by_shard(partial_sums, wave.tasks),
        merge_sums,
        _build_packed_schema(*_SUM_DTYPES),
    )


class _WeightTable:
    """An in-memory lookup table for a subset of tree weights. ``at_root`` is NaN for non-unigrams."""

    def __init__(self, ngrams: np.ndarray, at_root: np.ndarray, gain: np.ndarray):
        self._index = pd.Index(ngrams)
        self._values = (
            np.nan_to_num(at_root),
            gain,
            ~np.isnan(at_root) & (ngrams != BEGIN),
        )

    def of(self, ngrams: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return a mask of the n-grams found, and their ``at_root``, ``gain`` and is-token flags."""
        indices = self._index.get_indexer(ngrams)
        found_indices = indices[is_found := indices >= 0]
        return is_found, [values[found_indices] for values in self._values]


def _compute_partial_scores(
    longest: int,
    wave: _NgramPass,
    common: pa.Table,
    others: _BloomFilter,
    shards: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Yield packed per-document sums for the ``common`` n-grams and lookup requests for the rest."""
    weights = _WeightTable(*(column.to_numpy() for column in common.columns))
    for batch in slice_batches(batches):
        sequences, doc_ids = TokenSequences(batch["text"]), batch["doc_id"].to_numpy()
        doc_indices = offsets_to_row_indices(sequences.bounds)
        positions = wave.places(sequences)
        token_counts = np.bincount(
            doc_indices[positions], sequences.symbols[positions] != BEGIN, len(doc_ids)
        )
        sums, requests = np.zeros((3, len(doc_ids))), []
        for length in range(1, longest + 1):
            positions, _, keys = sequences.grams(positions, length)
            is_found, values = weights.of(keys)
            row_indices, needs_lookup = doc_indices[positions[is_found]], ~is_found
            sums += [np.bincount(row_indices, value, len(doc_ids)) for value in values]
            if length > 1:
                needs_lookup[~is_found] = others.passes(keys[~is_found])
            requests.append(
                (keys[needs_lookup], doc_ids[doc_indices[positions[needs_lookup]]])
            )
            # An n-gram has a weight only if its suffix has one.
            positions = positions[is_found | needs_lookup]
        keys, request_doc_ids = map(np.concatenate, zip(*requests))
        order = np.argsort(keys)
        shard_ids, request_doc_ids, keys = pack_records(
            keys[order], shards, request_doc_ids[order], keys[order]
        )
        yield shard_ids, request_doc_ids, *[pa.nulls(len(shard_ids))] * 4, keys
        packed_sums = pack_records(
            doc_ids, shards, *_sum_by_document(doc_ids, *sums, token_counts)
        )
        yield *packed_sums, pa.nulls(len(packed_sums[0]))


def _look_up(buckets: int, parcels: Batches) -> Iterator[Columns]:
    """Resolve one shard's lookup requests and yield packed per-document sums.

    Only the shard's weights are held in memory; requests are streamed.
    """
    weight_batches, pending_batches = [], []
    for batch in parcels:
        weight_batches.append(batch[: batch["doc_id"].null_count])
        if len(weight_batches[-1]) < len(batch):
            pending_batches = [batch[len(weight_batches[-1]) :]]
            break
    weights = _WeightTable(*unpack_records(weight_batches, **_WEIGHT_DTYPES))
    for batch in chain(pending_batches, parcels):
        requests = batch.filter(batch["gram"].is_valid())
        doc_ids, ngrams = unpack_records([requests], doc_id=np.int64, gram=np.int64)
        is_found, values = weights.of(ngrams)
        lookup_sums = _sum_by_document(
            doc_ids[is_found], *values, np.zeros(len(values[0]))
        )
        map_side_sums = unpack_records(
            [batch.filter(batch["gram"].is_null())], **_SUM_DTYPES
        )
        sums = [np.concatenate(parts) for parts in zip(lookup_sums, map_side_sums)]
        yield pack_records(sums[0], buckets, *sums)


def _sum_by_document(doc_ids: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Sum ``values`` by document id and return one array per field of ``_SUM_DTYPES``."""
    codes, unique_ids = pd.factorize(doc_ids)
    sums = [unique_ids, *(np.bincount(codes, value) for value in values)]
    return [
        field.astype(dtype)
        for field, dtype in zip(sums, _SUM_DTYPES.values(), strict=True)
    ]
