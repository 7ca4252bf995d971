"""Test indexed phrase and proximity search against a brute-force scan."""

import random

import pytest

from rollbook.llm.contamination import compute_contamination, find_matches, write_index
from rollbook.session import create_local_df
from tests.llm.support import create_documents_df
from tests.support.compare import collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def find_contaminated_words(
    texts: dict[int, str], items: dict[int, str], window_size: int, slop: int
) -> set[tuple]:
    def find_match_end(window: list[str], words: list[str], start: int) -> int | None:
        position = start
        for word in window:
            if word not in words[position : start + len(window) + slop]:
                return None
            position = words.index(word, position) + 1
        return position if words[start] == window[0] else None

    return {
        (doc_id, item_id, position, end - start == len(window))
        for item_id, item_words in ((n, text.split()) for n, text in items.items())
        for window in (
            item_words[n : n + window_size]
            for n in range(max(len(item_words) - window_size + 1, 1))
        )
        for doc_id, words in ((n, text.split()) for n, text in texts.items())
        for start in range(len(words))
        if (end := find_match_end(window, words, start))
        for position in range(start, end)
    }


@pytest.mark.parametrize("slop", [0, 2])
def test_finds_all_matches_across_segments_and_blocks(spark, tmp_path, slop):
    rng = random.Random(slop)

    def generate_random_text(num_words: int) -> str:
        return " ".join(rng.choices("abcdez", [9, 7, 5, 3, 1, 0.2], k=num_words))

    texts = {n: generate_random_text(rng.randrange(60)) for n in range(80)}
    items = {n: generate_random_text(rng.randint(1, 9)) for n in range(20)} | {
        20: "a b unseen",
        21: "a a a a a",
    }
    index = write_index(
        create_documents_df(spark, texts), str(tmp_path / "index"), segment_bytes=400
    )
    benchmark_df = create_local_df(spark, items.items(), ITEM_SCHEMA)
    matches = collect_sorted_rows(
        find_matches(index, benchmark_df, window_words=5, slop=slop, block_bytes=300)
    )
    actual = {
        (*ids, n, exact)
        for *ids, start, end, exact in matches
        for n in range(start, end)
    }
    assert actual == find_contaminated_words(texts, items, 5, slop)
    assert {exact for *_, exact in actual} == {True, not slop}


def test_flags_contamination_at_five_percent_word_overlap(spark, tmp_path):
    texts = {
        1: "Key-PHRASE! " + "x " * 38,
        2: "key phrase " + "x " * 39,
        3: "x key",
        4: "phrase",
    }
    items = [
        (10, "key phrase"),
        (10, "key phrase"),
        (9, "KEY, phrase"),
        (8, None),
        (7, "?!"),
    ]
    index = write_index(
        create_documents_df(spark, texts | {5: "lone", 6: None}),
        str(tmp_path / "index"),
    )
    matches_df = find_matches(
        index, create_local_df(spark, [*items, (None, "lone")], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(compute_contamination(index, matches_df)) == [
        (1, 40, 2, [9, 10], True),
        (2, 41, 2, [9, 10], False),
        (3, 2, 0, [], False),
        (4, 1, 0, [], False),
        (5, 1, 1, [], True),
        (6, 0, 0, [], False),
    ]
    assert find_matches(index, create_local_df(spark, [], ITEM_SCHEMA)).isEmpty()
