"""Near-duplicate clustering with weighted MinHash over TF-IDF shingles.

Exact duplicates are collapsed first. The remaining texts are grouped into LSH buckets by signature
band, and two texts in a bucket share an edge if their exact weighted Jaccard similarity reaches the
threshold. Clusters are the connected components, found without enumerating all pairs in a bucket:

1. Every member is verified against the bucket's most central member, which resolves most buckets.
2. In unresolved buckets, members outside the current largest cluster are verified against all
   members, in bounded-size tiles that each return a spanning forest.

Bucket size is therefore not capped, and a bucket of a million near duplicates costs a million
comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, explode, expr

from rollbook.llm import shingles
from rollbook.llm.arrays import to_list_array, offsets_to_row_indices, find_run_offsets
from rollbook.llm.corpus import prepare_texts
from rollbook.llm.shingles import build_shingle_bags
from rollbook.llm.tasks import (
    Batches,
    Columns,
    hash_to_bucket,
    count_hash_buckets,
    map_groups,
    map_partitions,
    slice_batches,
)
from rollbook.operators.components import find_connected_components
from rollbook.operators.relations import join_summary
from rollbook.operators.sieve import split_by_candidate_keys
from rollbook.storage.scratch import Scratch, materialize_for_session

_EDGE_SCHEMA = "node long, root long"
_FREQUENCY_BUCKETS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and search settings for near-duplicate detection.

    A shingle that appears in a fraction ``s`` of all documents has inverse document frequency
    ``ln(1 + 1 / (s + rare_share))``. This downweights boilerplate and gives about equal weight to
    shingles much rarer than ``rare_share``, so a pair's similarity does not drift as the corpus
    grows. Frequencies are counted in hash buckets over all documents; collisions add about one
    millionth to ``s`` per shingle in an average document. With the default bands, the false negative
    rate for a pair at the threshold is 1 in 2,800.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rare_share: float = 0.01
    bands: int = 20
    samples_per_band: int = 5
    seed: int = 0
    # Approximate size of each of a tile's two blocks. Does not affect the result.
    block_documents: int = 256
    block_shingles: int = 250_000


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id`` per document, where ``class_id`` is its cluster's minimum ``doc_id``.

    Words are split on whitespace, with ASCII letters lowercased. A text shorter than a shingle is
    treated as one shingle. A text that is null or has no words forms a singleton cluster.
    """
    texts = prepare_texts(docs)
    idf = compute_idf(texts, similarity)
    sketch_fn = partial(_compute_sketches, similarity, idf)
    with Scratch(docs.sparkSession) as scratch:
        schema = "doc_id long, digest binary, size long, buckets array<long>"
        sketches = scratch.keep(map_partitions(texts, sketch_fn, schema))
        canonical_ids = scratch.keep(_find_canonical_documents(sketches))
        unique_sketches = sketches.join(
            canonical_ids.filter("doc_id = original"), "doc_id", "left_semi"
        )
        members = scratch.keep(
            _find_candidate_buckets(unique_sketches.filter("size > 0"))
        )
        candidate_texts = scratch.keep(
            split_by_candidate_keys(texts, members, ["doc_id"])[0]
        )

        clusters = find_connected_components(
            _build_centre_edges(members, candidate_texts, similarity, idf)
        )
        tiles = _assign_tiles(
            scratch.keep(_find_unresolved_members(members, clusters)), similarity
        ).join(candidate_texts, "doc_id")
        forest_edges = map_groups(
            tiles,
            ["bucket", "tile"],
            partial(_build_spanning_forest, similarity, idf),
            _EDGE_SCHEMA,
        )
        clusters = find_connected_components(clusters.unionByName(forest_edges))
        return materialize_for_session(
            canonical_ids.join(clusters, col("original") == col("node"), "left").select(
                "doc_id", coalesce("root", "original").alias("class_id")
            )
        )


def compute_idf(texts: DataFrame, similarity: SimilarityConfig) -> np.ndarray:
    """Compute the IDF weight of each shingle hash bucket over all of ``texts``."""

    def get_distinct_doc_buckets(batch: pa.RecordBatch) -> np.ndarray:
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        doc_bucket_keys = np.sort(
            offsets_to_row_indices(bags.bounds) * _FREQUENCY_BUCKETS
            + hash_to_bucket(bags.ids, _FREQUENCY_BUCKETS)
        )
        return doc_bucket_keys[find_run_offsets(doc_bucket_keys)[:-1]]

    doc_frequencies = count_hash_buckets(
        texts, get_distinct_doc_buckets, _FREQUENCY_BUCKETS
    ) / max(texts.count(), 1)
    return np.log1p(1 / (doc_frequencies + similarity.rare_share)).astype(np.float32)


def _compute_sketches(
    similarity: SimilarityConfig, idf: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    num_bands = similarity.bands
    sampler = shingles.WeightedMinHashSampler(
        num_bands * similarity.samples_per_band, similarity.seed
    )
    for batch in slice_batches(batches):
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        weights, spans = bags.weights(idf), pairwise(bags.bounds.tolist())
        signatures = np.array(
            [
                sampler.draw(bags.ids[start:end], weights[start:end])
                for start, end in spans
            ]
        )
        band_keys = shingles.band_keys(signatures, num_bands)
        shingle_counts = np.bincount(
            offsets_to_row_indices(bags.bounds), bags.counts, len(batch)
        ).astype(np.int64)
        buckets = to_list_array(
            band_keys.ravel(), np.arange(len(batch) + 1) * num_bands
        )
        yield batch["doc_id"], bags.digests(), shingle_counts, buckets


def _find_canonical_documents(sketches: DataFrame) -> DataFrame:
    """Map each document to its ``original``: the minimum ``doc_id`` with the same bag of shingles."""
    duplicate_groups = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_summary(sketches, duplicate_groups, ["digest"], "left").select(
        "doc_id", coalesce("original", "doc_id").alias("original")
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents, each with its bucket's ``centre``.

    The centre is the member with the most collisions summed over all of its buckets.
    """
    bucket_entries = sketches.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    bucket_sizes = (
        bucket_entries.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    members = join_summary(bucket_entries, bucket_sizes, ["bucket"]).withColumn(
        "met", F.sum(col("crowd") - 1).over(Window.partitionBy("doc_id"))
    )
    centres = members.groupBy("bucket").agg(
        expr("max(struct(met, doc_id)).doc_id AS centre")
    )
    return join_summary(members, centres, ["bucket"]).drop("met")


def _build_centre_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, idf: np.ndarray
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, texts=("text", "centre_text")):
            member_bags = build_shingle_bags(batch["text"], similarity.shingle_words)
            centre_bags = build_shingle_bags(
                batch["centre_text"], similarity.shingle_words
            )
            is_similar = (
                shingles.paired_similarity(member_bags, centre_bags, idf)
                >= similarity.threshold
            )
            yield batch["doc_id"].filter(is_similar), batch["centre"].filter(is_similar)

    candidate_pairs = (
        members.filter("doc_id != centre").select("doc_id", "centre").distinct()
    )
    text_pairs = candidate_pairs.join(texts, "doc_id").join(
        texts.toDF("centre", "centre_text"), "centre"
    )
    return map_partitions(text_pairs, verify_pairs, _EDGE_SCHEMA)


def _find_unresolved_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members not yet compared with their whole bucket, with their current cluster."""
    return (
        members.filter("crowd > 2 AND doc_id != centre")
        .join(clusters, col("doc_id") == col("node"), "left")
        .select(
            "bucket", "doc_id", "size", coalesce("root", "doc_id").alias("class_id")
        )
    )


def _assign_tiles(
    unresolved_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Partition each bucket into blocks and assign each member to its tiles (pairs of blocks).

    The largest cluster gets the last blocks, which need not be compared with each other. Buckets
    with identical members are deduplicated, and a bucket that fits in one block is a single tile.
    """
    load_sql = f"greatest(1 / {similarity.block_documents}, size / {similarity.block_shingles})"
    cluster_stats = unresolved_members.groupBy("bucket", "class_id").agg(
        expr(f"sum(CAST({load_sql} AS decimal(20, 9))) AS load"),
        expr("bit_xor(xxhash64(doc_id)) AS roll"),
    )
    unresolved_buckets = (
        cluster_stats.groupBy("bucket")
        .agg(
            expr("max(struct(load, class_id)) AS largest"),
            F.sum("load").alias("load"),
            bit_xor("roll").alias("roll"),
        )
        .filter("load > largest.load")
        .groupBy("roll", "load", "largest")
        .agg(F.min("bucket").alias("bucket"))
        .selectExpr(
            "bucket",
            "largest.class_id AS largest",
            "int(ceil(load - largest.load)) AS outer",
            "int(if(load > 1, ceil(largest.load), 0)) AS inner",
        )
    )
    block_sql = """if(class_id = largest AND `inner` > 0,
        `outer` + pmod(xxhash64(doc_id), `inner`), pmod(xxhash64(doc_id), `outer`))"""
    partner_blocks_sql = (
        "explode(sequence(0, `outer` + if(block < `outer`, `inner`, 0) - 1))"
    )
    return (
        join_summary(unresolved_members, unresolved_buckets, ["bucket"])
        .withColumn("block", expr(block_sql))
        .withColumn("partner", expr(partner_blocks_sql))
        .filter("partner != block OR `outer` + `inner` = 1")
        .selectExpr(
            "bucket",
            "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile",
            "doc_id",
            "class_id",
        )
    )


def _build_spanning_forest(
    similarity: SimilarityConfig, idf: np.ndarray, tile: pa.RecordBatch
) -> Columns:
    """Return spanning forest edges for the tile's similarity graph, at most one per cluster."""
    bags = build_shingle_bags(tile["text"], similarity.shingle_words)
    adjacency = shingles.similarity_matrix(bags, idf) >= similarity.threshold
    cluster_ids, labels = np.unique(tile["class_id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(cluster_ids))
    for neighbours in adjacency:
        neighbour_roots = np.unique(roots[labels[neighbours]])
        if len(neighbour_roots) > 1:
            roots[np.isin(roots, neighbour_roots)] = neighbour_roots[0]
    is_merged = roots != np.arange(len(cluster_ids))
    return cluster_ids[is_merged], cluster_ids[roots[is_merged]]
