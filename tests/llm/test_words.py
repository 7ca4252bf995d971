"""Check the vectorised word helpers against regex reference implementations."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.words import ALPHANUMERIC_LOWERCASE, WHITESPACE_DELIMITED, Words
from tests.llm.support import lowercase_ascii, spaced_words

FRAGMENTS = [
    "a",
    "B",
    "7",
    " ",
    "\t",
    "\n",
    "\x00",
    ".",
    "é",
    "\xa0",
    "語",
    "x" * 7,
    "y" * 60,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
)


def alphanumeric_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_reference_and_map_one_to_one_to_hashes(texts):
    sliced = pa.array(["not", *texts, "these"])[1:-1]
    for rule, reference_split in (
        (WHITESPACE_DELIMITED, spaced_words),
        (ALPHANUMERIC_LOWERCASE, alphanumeric_words),
    ):
        words, expected = Words(sliced, rule), [reference_split(text) for text in texts]
        actual = words.spelled().to_pylist()
        hashes = words.hashes().tolist()
        assert words.counts().tolist() == list(map(len, expected))
        assert actual == [word for doc_words in expected for word in doc_words]
        assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))
