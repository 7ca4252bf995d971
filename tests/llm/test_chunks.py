"""Test the chunk cache's memory usage, correctness and retention of frequent chunks."""

import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.chunks import ChunkCache


def test_cache_bounds_result_memory_and_retains_frequent_chunks():
    frequent_chunk_misses = []

    def repeat_chunks(chunks: pa.Array) -> pa.RecordBatch:
        frequent_chunk_misses.extend(
            chunk for chunk in chunks.to_pylist() if chunk == b"the"
        )
        return pa.record_batch([pc.binary_repeat(chunks, 50)], ["result"])

    baseline_bytes = pa.total_allocated_bytes()
    cache = ChunkCache(repeat_chunks)
    for start in range(0, 200_000, 5_000):
        chunks = [b"%d" % n for n in range(start, start + 5_000)] + [b"the"] * (
            start > 20_000
        )
        actual = cache.rows_for(pa.array(chunks, pa.large_binary()))[
            "result"
        ].to_pylist()
        assert actual == [chunk * 50 for chunk in chunks]
        assert pa.total_allocated_bytes() - baseline_bytes < 16 << 20
    assert frequent_chunk_misses == [b"the"]
