"""Tests for the peak memory usage of file-processing tasks."""

import tracemalloc

import pyarrow as pa

from rollbook.sources import objects


def test_for_each_row_copies_one_input_file_at_a_time(tmp_path):
    def get_file_size(client: objects.FolderClient, file: dict) -> list[dict]:
        return [{"size": len(file["content"]), "content": None}]

    batch = pa.record_batch({"id": range(40), "content": [bytes(1 << 20)] * 40})
    schema = pa.schema({"id": pa.int64(), "size": pa.int64()})
    tracemalloc.start()
    try:
        (result,) = objects.for_each_row(
            tmp_path.as_uri(), get_file_size, schema, iter([batch])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result.to_pylist() == [{"id": n, "size": 1 << 20} for n in range(40)]
    assert peak_bytes < 5 << 20


def test_for_each_row_limits_buffered_output(tmp_path):
    def read_file(client: objects.FolderClient, file: dict) -> list[dict]:
        return [{"content": bytes(4000)}]

    batch = pa.record_batch({"id": range(10_000), "path": ["folder/" * 30] * 10_000})
    schema = pa.schema({"id": pa.int64(), "content": pa.binary()})
    row_count = 0
    tracemalloc.start()
    try:
        for result in objects.for_each_row(
            tmp_path.as_uri(), read_file, schema, iter([batch])
        ):
            assert result["id"].to_pylist() == list(
                range(row_count, row_count := row_count + len(result))
            )
            assert 4000 * len(result) <= result.nbytes < 1 << 20
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert row_count == 10_000
    assert peak_bytes < 3 << 20
