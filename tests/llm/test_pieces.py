"""Test n-best segmentation against exhaustive enumeration and SentencePiece's encoder and decoder."""

import random
import struct
from collections import defaultdict
from functools import cache

import pytest
import sentencepiece

from rollbook.llm import pieces
from rollbook.llm.piece_model import PieceModel
from rollbook.llm.queries import load_piece_model, get_tokenizer_path
from rollbook.session import create_local_df
from tests.llm.support import create_documents_df, generate_text
from tests.support.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )


def get_ranked_segmentations(spark, texts, model, n_best) -> dict[int, list[tuple]]:
    segmentations_by_doc = defaultdict(list)
    encoded_df = pieces.encode(
        create_documents_df(spark, dict(enumerate(texts))), model, n_best
    )
    for doc_id, rank, *segmentation in collect_sorted_rows(encoded_df):
        segmentations_by_doc[doc_id].append(segmentation)
        assert rank == len(segmentations_by_doc[doc_id])
    return segmentations_by_doc


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialise a synthetic unigram model as a protobuf with an identity normaliser."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    encoded_pieces = b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )
    return (
        encode_piece("<unk>", 0, 2)
        + encoded_pieces
        + encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    )


def test_n_best_segmentations_match_exhaustive_search(spark, model, library):
    @cache
    def get_top_scores(text: str) -> list[float]:
        scores = [] if text else [0.0]
        for size in range(1, len(text) + 1):
            piece_id = library.piece_to_id(text[:size])
            is_special = library.is_control(piece_id) or library.is_byte(piece_id)
            if not (is_special or library.is_unknown(piece_id)) or size == 1:
                scores += [
                    model.scores[piece_id] + suffix_score
                    for suffix_score in get_top_scores(text[size:])
                ]
        return sorted(scores, reverse=True)[:40]

    rng = random.Random(1)
    texts = [
        "a",
        "the the the the",
        "  two\n\nlines ",
        "aaaaaaaaaaaa",
        "日本語 🙂 ꙮ",
        "<s> <0x41>",
    ]
    texts += [
        generate_text(rng, rng.randint(1, 12), language)
        for language in ("aa", "bb", "cc", "dd") * 4
    ]
    for doc_id, actual in get_ranked_segmentations(spark, texts, model, 9).items():
        scores, segmentations, round_trips = zip(*actual)
        assert list(scores) == get_top_scores(library.normalize(texts[doc_id]))[:9]
        assert len(set(map(tuple, segmentations))) == len(actual)
        assert all(round_trips) and set(library.decode(list(segmentations))) == {
            texts[doc_id]
        }


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = {
        *"▁abc",
        *("".join(rng.choices("▁abc", k=rng.randint(2, 4))) for _ in range(60)),
    }
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model({text: rng.uniform(-9, -2) for text in sorted(vocabulary)})
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    model = PieceModel(str(path))
    texts = ["".join(rng.choices("abc ", k=rng.randint(1, 30))) for _ in range(30)] + [
        "abzca"
    ]
    for doc_id, actual in get_ranked_segmentations(spark, texts, model, 6).items():
        expected = processor.nbest_encode(texts[doc_id], nbest_size=6)
        assert [score for score, *_ in actual] == [
            model.scores[ids].sum() for ids in expected
        ]
        assert all(model.scores[ids].sum() == score for score, ids, _ in actual)
        assert actual[0][2] == ("z" not in texts[doc_id])


def test_decoding_matches_sentencepiece_and_handles_invalid_ids(spark, model, library):
    valid_ids = [
        library.encode(" Grüße,\n世界"),
        [1, *library.encode("x"), 2],
        [],
        [3 + 0xFF],
    ]
    ids_df = create_local_df(
        spark, enumerate([*valid_ids, None, [-1, None, 10**6]]), "n int, ids array<int>"
    )
    texts = [
        text
        for _, text in collect_sorted_rows(pieces.decode(ids_df, model).drop("ids"))
    ]
    assert texts[:5] == [*map(library.decode, valid_ids[:2]), "", "�", None]
    assert texts[5].split() == ["⁇"] * 3
