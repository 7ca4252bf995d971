"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import random
import re
import string
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import create_local_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "tu", "sa", "ri"],
    "bb": ["schü", "ber", "tz", "ach", "ung", "pf", "ö"],
    "cc": ["eau", "qué", "oi", "ç", "ment", "vy", "è"],
    "dd": ["жи", "ло", "пра", "вы", "ть", "ско", "я"],
}

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, texts_by_id: Mapping[int, str | None]
) -> DataFrame:
    """Create an unordered documents DataFrame, hash-partitioned by ``doc_id``."""
    return create_local_df(
        spark, texts_by_id.items(), "doc_id long, text string"
    ).repartition(3, "doc_id")
