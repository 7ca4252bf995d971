"""Array-backed SentencePiece model: a trie of pieces with their scores and surface forms."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from rollbook.llm.arrays import to_binary_array, sizes_to_offsets, flatten_strings

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

# Score penalty for an out-of-vocabulary character, relative to the least likely piece.
_UNKNOWN_PENALTY = 10.0


class PieceModel:
    """Vocabulary from a ``.model`` file. ``sentencepiece`` is used only to load it and normalise text.

    Unigram scores are log-probabilities and are used unchanged. A BPE model only stores merge
    ranks, so log-probabilities are derived from the ranks using Zipf's law. The best path may then
    differ from the greedy BPE segmentation, but it decodes to the same text.
    """

    def __init__(self, model_file: str):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_file=model_file
        )
        self.unknown_id = processor.unk_id()
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARKER)
        surfaces, normal_ids, byte_ids = [], [], {}
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                byte_ids[byte_value := int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([byte_value]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
                if not processor.is_unused(piece_id):
                    normal_ids.append(piece_id)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self.byte_ids = (
            np.array([byte_ids[n] for n in range(256)]) if byte_ids else None
        )
        self.scores = np.zeros(len(surfaces))
        self.scores[normal_ids] = _to_log_probabilities(
            np.array(processor.get_score(normal_ids))
        )
        self.scores[self.unknown_id] = self.scores.min() - _UNKNOWN_PENALTY
        self._build_trie({surfaces[piece_id]: piece_id for piece_id in normal_ids})

    def normalized(self, texts: pa.Array) -> pa.Array:
        """Apply the model's text normalisation, replacing space markers with plain spaces."""
        normalized_texts = [
            self._library.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        return pa.array(normalized_texts, pa.large_string())

    def separable(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that no piece or character spans."""
        return self._unjoined.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte, returning 0 (also the root) if there is no transition."""
        return self._branches.get_indexer(nodes * 256 + next_bytes) + 1

    def decoded(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Out-of-range ids decode as the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self.unknown_id,
        )
        data, piece_offsets = flatten_strings(self._surfaces.take(flat_ids))
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        texts = to_binary_array(data, piece_offsets[sizes_to_offsets(sizes)])
        if not self._adds_space:
            return texts
        unprefixed = pc.binary_replace_slice(texts, 0, 1, b"")
        return pc.if_else(pc.starts_with(texts, " "), unprefixed, texts)

    def _build_trie(self, pieces: dict[bytes, int]) -> None:
        transitions: dict[int, int] = {}
        piece_id_by_node = {}
        self._unjoined = np.ones((256, 256), bool)
        self._unjoined[:, 0x80:0xC0] = False
        for surface, piece_id in pieces.items():
            node = 0
            for byte_value in surface:
                node = transitions.setdefault(
                    node * 256 + byte_value, len(transitions) + 1
                )
            piece_id_by_node[node] = piece_id
            self._unjoined[list(surface[:-1]), list(surface[1:])] = False
        self._branches = pd.Index(list(transitions), dtype=np.int64)
        self.piece_at = np.full(len(transitions) + 1, -1)
        self.piece_at[list(piece_id_by_node)] = list(piece_id_by_node.values())


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert scores to float32 log-probabilities, so that float64 sums and ties are exact."""
    if np.array_equal(scores, np.round(scores)):
        weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(weights / weights.sum())
    return scores.astype(np.float32)
