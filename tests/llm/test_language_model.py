"""Test the suffix tree model against a recursive count-based reference and on held-out text."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from rollbook.llm import language_model
from tests.llm.support import create_documents_df, lowercase_ascii, spaced_words
from tests.support.compare import collect_sorted_rows


def generate_trigram_text(rng: random.Random) -> str:
    """Mix random words with two trigrams whose last word depends on their first."""
    phrases = [
        "Red then apple",
        "blue then sky",
        *(f"w{rng.randrange(300)}" for _ in range(3)),
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(25)))


def tokens(text: str) -> tuple[str, ...]:
    return "< >", *spaced_words(lowercase_ascii(text)), "</ >"


class ReferenceTreeModel:
    def __init__(self, texts: list[str]):
        ngram_counts = Counter(
            doc_tokens[start : start + size]
            for doc_tokens in map(tokens, texts)
            for size in range(1, 5)
            for start in range(len(doc_tokens) - size + 1)
        )
        self.words = Counter(word for text in texts for word in tokens(text)[1:])
        self.listed = defaultdict(dict)
        for ngram, count in ngram_counts.items():
            if len(ngram) > 1 and count >= 5:
                self.listed[ngram[:-1]][ngram[-1]] = (count - 0.75) / ngram_counts[
                    ngram[:-1]
                ]
        retained_states = [
            s
            for s, explicit_probs in self.listed.items()
            if ngram_counts[s] * self.gap(s) > 4 * len(explicit_probs)
        ]
        self.states = {()} | {
            state[start:] for state in retained_states for start in range(len(state))
        }

    @cache
    def probability(self, state: tuple, word: str | None) -> float:
        if not state:
            return (self.words[word] + 0.1) / (
                self.words.total() + 0.1 * (len(self.words) + 1)
            )
        explicit_probs = self.listed[state]
        remaining_parent_mass = 1 - sum(
            self.probability(state[1:], other) for other in explicit_probs
        )
        backoff_prob = self.probability(state[1:], word) / remaining_parent_mass
        return explicit_probs.get(
            word, (1 - sum(explicit_probs.values())) * backoff_prob
        )

    def gap(self, state: tuple) -> float:
        probs = {word: self.probability(state, word) for word in [*self.words, None]}
        assert sum(probs.values()) == pytest.approx(1)
        return sum(
            p * math.log(p / self.probability(state[1:], w)) for w, p in probs.items()
        )

    def score(self, text: str) -> tuple[int, int, float, float]:
        doc_tokens = tokens(text)
        unigram_score = 0
        tree_score = 0
        for position, word in enumerate(doc_tokens[1:], start=1):
            state = next(
                doc_tokens[n:position]
                for n in range(position + 1)
                if doc_tokens[n:position] in self.states
            )
            unigram_score += math.log10(self.probability((), word))
            tree_score += math.log10(self.probability(state, word))
        return (
            len(doc_tokens) - 1,
            sum(word in self.words for word in doc_tokens[1:]),
            unigram_score,
            tree_score,
        )


def test_scores_use_longest_retained_suffix(spark):
    rng = random.Random(1)
    train_texts = {n: generate_trigram_text(rng) for n in range(300)}
    test_texts = {n: generate_trigram_text(rng) for n in range(300, 360)} | {
        360: "",
        361: "red then nonsense",
    }
    model = language_model.fit(create_documents_df(spark, train_texts))
    reference = ReferenceTreeModel(list(train_texts.values()))
    scores = collect_sorted_rows(
        language_model.score(create_documents_df(spark, test_texts), model)
    )
    assert scores == [
        pytest.approx((n, *reference.score(text))) for n, text in test_texts.items()
    ]

    depth_counts = Counter(map(len, reference.states))
    assert model.tree.states_by_depth.tolist() == [
        depth_counts[1],
        depth_counts[2],
        depth_counts[3],
    ]
    assert ("red", "then") in reference.states and len(reference.states) < len(
        reference.listed
    )
    assert sum(row[-1] for row in scores) > 0.8 * sum(row[-2] for row in scores)


def test_retains_context_with_five_occurrences_in_large_corpus(spark):
    phrase = "quince before medlar"
    train_texts = dict(
        enumerate(["a b " * 50_000] * 26 + [phrase] * 5 + ["sloe before haw"] * 4)
    )
    test_texts = {1: phrase, 2: "sloe before haw", 3: "a quince before b"}
    model = language_model.fit(create_documents_df(spark, train_texts))
    reference = ReferenceTreeModel(list(train_texts.values()))
    assert ("quince",) in reference.states and ("sloe",) not in reference.states
    scores = collect_sorted_rows(
        language_model.score(create_documents_df(spark, test_texts), model)
    )
    assert scores == [
        pytest.approx((n, *reference.score(text))) for n, text in test_texts.items()
    ]


def test_joined_and_broadcast_weights_give_same_scores(spark):
    rng = random.Random(2)
    train_texts = {n: generate_trigram_text(rng) for n in range(300)}
    test_texts = {n: generate_trigram_text(rng) for n in range(30)} | {
        30: "",
        31: "odd odd red then odd",
    }
    model = language_model.fit(create_documents_df(spark, train_texts))
    reference = ReferenceTreeModel(list(train_texts.values()))
    for broadcast_limit in (0, 20):
        scores = collect_sorted_rows(
            language_model.score(
                create_documents_df(spark, test_texts), model, broadcast_limit
            )
        )
        assert scores == [
            pytest.approx((n, *reference.score(text))) for n, text in test_texts.items()
        ]


def test_multi_pass_processing_of_large_corpus_preserves_scores(spark, monkeypatch):
    release_calls = []
    monkeypatch.setattr(language_model, "_WAVE_BYTES", 1000)
    monkeypatch.setattr(language_model, "_SHARD_BYTES", 2000)
    monkeypatch.setattr(language_model, "_SHARD_ROWS", 40)
    monkeypatch.setattr(language_model, "_MOST_FILTER_WORDS", 1)
    monkeypatch.setattr(language_model, "release_shuffles", release_calls.append)
    rng = random.Random(3)
    train_texts = {n: generate_trigram_text(rng) for n in range(300)}
    test_texts = {n: generate_trigram_text(rng) for n in range(-30, 30)} | {
        30: "",
        2**62: "odd odd red then odd",
    }
    model = language_model.fit(create_documents_df(spark, train_texts))
    reference = ReferenceTreeModel(list(train_texts.values()))
    scores = collect_sorted_rows(
        language_model.score(create_documents_df(spark, test_texts), model, 20)
    )
    assert scores == [
        pytest.approx((n, *reference.score(text))) for n, text in test_texts.items()
    ]
    assert len(release_calls) == 3 * 4


def test_empty_model_returns_zero_log_probability(spark):
    model = language_model.fit(create_documents_df(spark, {}))
    assert collect_sorted_rows(
        language_model.score(create_documents_df(spark, {1: "a b"}), model)
    ) == [(1, 3, 0, 0, 0)]
