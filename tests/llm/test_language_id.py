"""Test language identification with error-correcting output codes on synthetic languages."""

import random
from itertools import combinations

import numpy as np
import pytest

from rollbook.llm import language_id
from rollbook.llm.output_codes import generate_codewords
from rollbook.session import create_local_df
from tests.llm.support import SYLLABLES, create_documents_df, generate_text
from tests.support.compare import collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 30, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 60)
    ]
    return language_id.fit(
        create_local_df(spark, rows, LABELLED_SCHEMA), per_language=50
    )


def test_identifies_language_of_unseen_texts(spark, classifier):
    rng = random.Random(2)
    labels = dict(enumerate([*SYLLABLES] * 50))
    texts = {
        doc_id: generate_text(rng, rng.randint(4, 40), language)
        for doc_id, language in labels.items()
    }
    predictions_df = language_id.identify_languages(
        create_documents_df(spark, texts), classifier
    ).drop("score")
    assert collect_sorted_rows(predictions_df) == [
        (doc_id, language, False) for doc_id, language in labels.items()
    ]


def test_flags_texts_without_letters_or_in_unknown_script(spark, classifier):
    texts = {1: None, 2: "12 + 3 = 15 🙂", 3: "ᚠᚢᚦᚨᚱᚲᚷᚹᚺᚾᛁᛃᛇᛈᛉᛊᛏᛒᛖᛗᛚᛜᛞᛟ"}
    *no_letter_rows, runic_row = collect_sorted_rows(
        language_id.identify_languages(
            create_documents_df(spark, texts), classifier, 0.9
        )
    )
    assert no_letter_rows == [(1, "und", 0, True), (2, "und", 0, True)]
    assert runic_row[1] in SYLLABLES and 0 < runic_row[2] < 1 and runic_row[3]


def test_decoding_corrects_single_bit_errors_and_scores_ties_equally(classifier):
    codewords = classifier.code.astype(float)
    for bit in range(codewords.shape[1]):
        flipped = codewords * np.where(np.arange(codewords.shape[1]) == bit, -3, 3)
        assert classifier.decode(flipped).argmax(axis=1).tolist() == [0, 1, 2, 3]
    [tied_scores] = classifier.decode(3 * (codewords[:1] + codewords[1:2]))
    assert tied_scores == pytest.approx([0.5, 0.5, 0, 0], abs=0.05)


@pytest.mark.parametrize(("classes", "distance"), [(2, 1), (4, 4), (6, 16), (40, 14)])
def test_codewords_meet_minimum_hamming_distance(classes, distance):
    codewords = generate_codewords(classes, np.random.default_rng(0))
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= distance


@pytest.mark.parametrize(
    "label, expected", [("aa", ("aa", 1, False)), (None, ("und", 0, True))]
)
def test_handles_single_language_or_unlabelled_training_data(spark, label, expected):
    docs_df = create_local_df(spark, [(1, "kalo mine", label)], LABELLED_SCHEMA)
    assert collect_sorted_rows(
        language_id.identify_languages(docs_df, language_id.fit(docs_df))
    ) == [(1, *expected)]
