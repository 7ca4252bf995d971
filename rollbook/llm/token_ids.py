"""Batch text encoding that produces the same token IDs as the given ``tokenizers`` definition."""

import json
import os
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from rollbook.llm.arrays import (
    sizes_to_offsets,
    flatten_strings,
    to_list_array,
    iter_row_slices,
    flatten_lists,
)
from rollbook.llm.chunks import ChunkCache, split_into_chunks

# Latin, Greek or Cyrillic letters after an optional space. The pre-tokenizer never splits these.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-џ]+$"

# A control character and its representation in byte-level vocabularies.
_SEPARATOR, _SEPARATOR_TOKEN = "\x01", "ā"

_WORDS_PER_TEXT = 64
_MAX_BYTES_PER_CALL = 1 << 16


class Encoder:
    """Encodes texts with any tokenizer, without truncation, padding or added special tokens.

    Byte-level BPE pre-tokenizes with a fixed regex before merging. For these tokenizers, texts are
    split at guaranteed regex boundaries, and each distinct chunk is encoded once and cached.
    """

    def __init__(self, definition: str):
        # Spark allocates one core per task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._memo = tokenizer, None
        if _is_plain_byte_bpe(json.loads(definition)):
            merger = Tokenizer(tokenizer.model)
            merger.pre_tokenizer = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._memo = ChunkCache(partial(_encode_chunks, tokenizer, merger))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the flattened token IDs and per-text offsets."""
        if not self._memo:
            return _encode_texts(self._tokenizer, texts)
        chunks, text_offsets = split_into_chunks(texts, _find_safe_split_points)
        ids, chunk_offsets = flatten_lists(self._memo.rows_for(chunks)["ids"])
        return ids, chunk_offsets[text_offsets]


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    id_batches = [np.zeros(0, np.int32)]
    token_counts = []
    for row_slice in iter_row_slices(flatten_strings(texts)[1], _MAX_BYTES_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            texts[row_slice].to_pylist(), add_special_tokens=False
        )
        id_batches.append(
            np.fromiter(chain.from_iterable(e.ids for e in encodings), np.int32)
        )
        token_counts += map(len, encodings)
    return np.concatenate(id_batches), sizes_to_offsets(token_counts)


def _encode_chunks(
    tokenizer: Tokenizer, merger: Tokenizer, chunks: pa.Array
) -> pa.RecordBatch:
    """Encode chunks, joining single words with a non-merging separator to reduce call overhead."""
    chunks = chunks.cast(pa.string())
    is_word = pc.match_substring_regex(chunks, _SINGLE_WORD_PATTERN)
    words = pc.binary_join_element_wise(chunks.filter(is_word), "", _SEPARATOR)
    batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
    ids, _ = _encode_texts(
        merger, pc.binary_join(to_list_array(words, batch_offsets), "")
    )
    sep_indices = np.flatnonzero(ids == merger.token_to_id(_SEPARATOR_TOKEN))
    word_ids = to_list_array(
        np.delete(ids, sep_indices),
        np.append(0, sep_indices - np.arange(len(sep_indices))),
    )
    other_ids = to_list_array(
        *_encode_texts(tokenizer, chunks.filter(pc.invert(is_word)))
    )
    input_order = pc.rank(is_word, tiebreaker="first").to_numpy() - 1
    return pa.record_batch(
        [pa.concat_arrays([other_ids, word_ids]).take(input_order)], ["ids"]
    )


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Return whether the tokenizer applies only the byte-level regex split and BPE merges."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return not (
        definition["normalizer"]
        or (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or [token for token in model["vocab"] if _SEPARATOR_TOKEN in token]
        != [_SEPARATOR_TOKEN]
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n,.")
            for token in definition["added_tokens"]
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of adjacent byte pairs that can be split without changing the token IDs.

    The pre-tokenizer regex always splits between a visible character and a following space or
    newline, between that newline and a following visible character, and between a-z and a
    following comma or period.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_printable = (data > 0x20) & (data < 0x7F)
    is_visible = is_printable[:-1].copy()
    # The range U+00C0 to U+07FF contains no whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_line_end = is_visible & (next_bytes == ord("\n"))
    is_lowercase = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    split_mask = is_line_end | (is_visible & (next_bytes == ord(" ")))
    split_mask[1:] |= is_line_end[:-1] & is_printable[2:]
    return split_mask | (
        is_lowercase & ((next_bytes == ord(",")) | (next_bytes == ord(".")))
    )
