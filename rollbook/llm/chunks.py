"""Text chunking and caching, so that each distinct chunk is tokenized once.

A tokenizer never merges certain character pairs. Splitting at those boundaries yields roughly
word-sized chunks, about 90% of which occur more than once within a task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import to_binary_array, flatten_strings

_CACHE_BYTES = 14 << 20

# Per-chunk memory overhead of Arrow's hash table, which is rebuilt for each lookup.
_LOOKUP_OVERHEAD_BYTES = 128


def split_into_chunks(
    texts: pa.Array, can_split: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all chunks and each text's offsets into it.

    ``can_split`` takes a byte array and returns a mask of the adjacent pairs that may be split.
    """
    data, text_offsets = flatten_strings(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split(data)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


class ChunkCache:
    """LFU cache of the row that ``compute`` returns for each chunk.

    Chunks, rows and the lookup hash table all count towards the size limit. When the cache is
    full, it evicts the least frequently used half.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.RecordBatch]):
        self._compute = compute
        self._chunks = pa.array([], pa.large_binary())
        self._rows = compute(self._chunks)
        self._uses = np.zeros(0, np.int64)

    def rows_for(self, chunks: pa.Array) -> pa.RecordBatch:
        self._make_room()
        num_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks, indices = encoded.dictionary, encoded.indices[num_cached:]
        self._rows = pa.concat_batches(
            [self._rows, self._compute(self._chunks[num_cached:])]
        )
        access_counts = np.bincount(indices.to_numpy(), minlength=len(self._chunks))
        access_counts[:num_cached] += self._uses
        self._uses = access_counts
        return self._rows.take(indices)

    def _make_room(self) -> None:
        count = len(self._chunks)
        while (
            self._chunks.nbytes + self._rows.nbytes + count * _LOOKUP_OVERHEAD_BYTES
            > _CACHE_BYTES
        ):
            top_indices = np.argsort(-self._uses, kind="stable")[
                : (count := count // 2)
            ]
            self._chunks, self._rows = self._chunks.take(top_indices), self._rows.take(
                top_indices
            )
            self._uses = self._uses[top_indices]
