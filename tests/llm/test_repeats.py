"""Test seed-and-extend passage deduplication against a brute-force sliding window."""

import random

import pytest

from rollbook.llm.repeats import find_repeats, remove_repeats
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_text,
    spaced_words,
)
from tests.support.compare import collect_sorted_rows


def remove_repeated_passages(
    texts: dict[int, str], window_size: int
) -> dict[int, list[str]]:
    seen_windows, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = spaced_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen_windows:
                duplicate_positions.update(range(start, start + window_size))
            seen_windows.add(window)
        deduplicated[doc_id] = [
            word for n, word in enumerate(words) if n not in duplicate_positions
        ]
    return deduplicated


@pytest.mark.parametrize(("size", "anchor"), [(20, 8), (9, 2), (4, 4)])
def test_removes_only_words_in_previously_seen_windows(spark, size, anchor):
    rng = random.Random(size)
    base = generate_text(rng, 120)
    texts = [replace_random_words(rng, base, rng.randrange(6)) for _ in range(12)]
    # Copies of edited texts share passages that do not appear in the earliest document.
    texts += [replace_random_words(rng, rng.choice(texts), 2) for _ in range(12)]
    # A two-word vocabulary produces anchors that recur in many different contexts.
    texts += [
        " ".join(rng.choices("ab", [9, 1], k=rng.randrange(80))) for _ in range(30)
    ]
    texts += [
        "echo " * 50,
        "one\ttwo\n three " * 20,
        base.upper(),
        generate_text(rng, 19),
        " \n ",
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = remove_repeated_passages(texts_by_id, size)
    deduplicated = collect_sorted_rows(
        remove_repeats(create_documents_df(spark, texts_by_id), size, anchor)
    )
    assert {doc_id: spaced_words(text) for doc_id, text, *_ in deduplicated} == expected
    for doc_id, text, n_words, n_removed in deduplicated:
        assert (
            n_words
            == len(spaced_words(texts_by_id[doc_id]))
            == n_removed + len(expected[doc_id])
        )
        assert n_removed or text == texts_by_id[doc_id]


def test_reports_maximal_repeat_with_source_location(spark):
    def build_passage(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    texts = {
        1: f"{build_passage('a', 5)} {build_passage('long', 70)} {build_passage('b', 9)} {build_passage('short', 19)}",
        2: f"{build_passage('short', 19)} {build_passage('c', 11)} {build_passage('long', 70)} {build_passage('d', 3)}",
    }
    assert collect_sorted_rows(find_repeats(create_documents_df(spark, texts))) == [
        (2, 30, 100, 1, 5)
    ]
