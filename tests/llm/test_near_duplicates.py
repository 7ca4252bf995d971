"""Test weighted MinHash against brute-force pairwise similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import shingles
from rollbook.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    lowercase_ascii,
    generate_text,
    spaced_words,
)
from tests.support.compare import collect_sorted_rows


def count_shingles(text: str) -> Counter:
    words = spaced_words(lowercase_ascii(text))
    return Counter(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def cluster_by_brute_force(texts: dict[int, str]) -> list[tuple[int, int]]:
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    doc_frequencies = Counter(shingle for bag in bags.values() for shingle in bag)
    idf = {
        shingle: math.log1p(1 / (n / len(bags) + 0.01))
        for shingle, n in doc_frequencies.items()
    }

    def sum_weights(counts: Counter) -> float:
        return sum(idf[shingle] * n for shingle, n in counts.items())

    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (intersection := bags[a] & bags[b]) and sum_weights(
            intersection
        ) >= 0.8 * sum_weights(bags[a] | bags[b]):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return sorted(cluster_ids.items())


@pytest.mark.parametrize("block_documents", [256, 7])
def test_clusters_match_connected_components_of_similar_pairs(spark, block_documents):
    rng = random.Random(1)
    base = generate_text(rng, 300)
    footer = generate_text(rng, 60)
    texts = [
        base,
        base,
        base.upper(),
        *(replace_random_words(rng, base, rng.randrange(8)) for _ in range(25)),
    ]
    # Derive each text from the previous one so that only adjacent texts are similar.
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 3))
    texts += [f"{generate_text(rng, 6)} {footer}" for _ in range(30)]
    texts += [generate_text(rng, 40) for _ in range(60)] + [
        "two words",
        "Two  words",
        "two",
        "",
        " ",
    ]
    texts_by_id = dict(zip(rng.sample(range(1000), len(texts)), texts))
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts_by_id),
        SimilarityConfig(block_documents=block_documents),
    )
    expected = cluster_by_brute_force(texts_by_id)
    assert collect_sorted_rows(clusters_df) == expected
    assert 90 < len({cluster_id for _, cluster_id in expected}) < 125


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    ids = rng.integers(1 << 48, size=1500).astype(np.uint64)
    left_weights = rng.uniform(0.5, 9, len(ids))
    sampler = shingles.WeightedMinHashSampler(2000, seed=3)
    for right_weights in (
        left_weights,
        left_weights * 2,
        left_weights * rng.uniform(0.7, 1.3, len(ids)),
    ):
        similarity = (
            np.minimum(left_weights, right_weights).sum()
            / np.maximum(left_weights, right_weights).sum()
        )
        collision_rate = np.mean(
            sampler.draw(ids, left_weights) == sampler.draw(ids, right_weights)
        )
        assert collision_rate == pytest.approx(similarity, abs=0.04)


def test_matrix_and_paired_similarity_count_repeated_shingles():
    texts = ["ha " * 14, "ha " * 9, "ha ha ha ha ha ho", "other"]
    idf = np.ones(16, np.float32)
    bags = shingles.build_shingle_bags(pa.array(texts), 5)
    expected = [1, 5 / 10, 1 / 11, 0]
    assert shingles.similarity_matrix(bags, idf)[0].tolist() == expected
    left_bags = shingles.build_shingle_bags(pa.array(texts[:1] * 4), 5)
    assert shingles.paired_similarity(left_bags, bags, idf).tolist() == expected
