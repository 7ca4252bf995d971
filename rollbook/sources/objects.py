"""Helpers to list, hash, copy and read files within tasks, streaming a few megabytes at a time.

Spark has no writer for raw bytes, and its binary reader skips empty files, fails on unreadable
ones and loads each file fully into memory. Paths are relative to a root URI.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

_CHUNK_BYTES = 8 << 20

# Keep output batches small: each is copied several times, and the worker retains that memory.
_BATCH_BYTES = 512 << 10
_ROWS_PER_BATCH = 1000


class FolderClient:
    """Executor-side filesystem client for the files under one root URI."""

    def __init__(self, uri: str):
        self._fs, root = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
        self._root = root.rstrip("/") + "/"

    def entries(self, path: str, recursive: bool) -> Iterator[dict]:
        """List the files and subfolders in the folder ``path``."""
        for entry in self._fs.get_file_info(
            fs.FileSelector(self._root + path, True, recursive)
        ):
            relative_path = entry.path.removeprefix(self._root)
            yield {
                "path": relative_path,
                "is_file": entry.is_file,
                "modified_at": entry.mtime,
            }

    def chunks(self, path: str, size: int = _CHUNK_BYTES) -> Iterator[bytes]:
        """Stream a file in chunks of up to ``size`` bytes."""
        with self._fs.open_input_stream(self._root + path, compression=None) as stream:
            while chunk := stream.read(size):
                yield chunk

    def read(self, path: str, offset: int, size: int) -> bytes:
        """Read a byte range from a file."""
        with self._fs.open_input_file(self._root + path) as file:
            return file.read_at(size, offset)

    def measure(self, path: str) -> tuple[str, int]:
        """Return a file's SHA-256 checksum and size in bytes."""
        digest, size = hashlib.sha256(), 0
        for chunk in self.chunks(path):
            digest.update(chunk)
            size += len(chunk)
        return digest.hexdigest(), size

    def put(
        self, candidate_paths: Iterable[str], checksum: str, chunks: Iterable[bytes]
    ) -> None:
        """Write bytes to the first unused path, unless already stored. Never overwrites."""
        for path in candidate_paths:
            if not self._fs.get_file_info(self._root + path).is_file:
                return self._create(
                    self._root + path, verify_checksum(chunks, checksum)
                )
            if self.measure(path)[0] == checksum:
                return None
        raise FileExistsError("other content is stored under this name")

    def _create(self, target: str, chunks: Iterable[bytes]) -> None:
        parent = posixpath.dirname(target)
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        self._fs.create_dir(parent)
        try:
            with self._fs.open_output_stream(temp_path, compression=None) as stream:
                for chunk in chunks:
                    stream.write(chunk)
        except OSError:
            self._fs.delete_file(temp_path)
            raise
        self._fs.move(temp_path, target)


def verify_checksum(chunks: Iterable[bytes], checksum: str) -> Iterator[bytes]:
    """Yield the chunks unchanged, then raise ``OSError`` if their SHA-256 does not match."""
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
        yield chunk
    if digest.hexdigest() != checksum:
        raise OSError("the file has changed since its checksum was taken")


def places(object_path: str, checksum: str) -> tuple[str, str]:
    """Return an object's primary path and a checksum-suffixed fallback for other versions.

    Senders control parts of the path, so unsafe characters are escaped to prevent path traversal.
    """
    unsafe_pattern = r"[%\\\x00-\x1f]|(?<![^/])[./]"
    escaped_path = re.sub(
        unsafe_pattern, lambda match: f"%{ord(match[0]):02X}", object_path
    )
    return escaped_path, f"{escaped_path}.{checksum}"


def for_each_row(
    uri: str,
    work: Callable[[FolderClient, dict], Iterable[dict]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flat-map ``work`` over the rows, merging each result over its input row's values."""
    client = FolderClient(uri)
    output_rows = []
    buffered_bytes = 0
    for batch in _slice_batches(batches):
        for row in _iter_rows(batch):
            for result in work(client, row):
                output_rows.append(row | result)
                buffered_bytes += len(output_rows[-1].get("content") or b"")
                if (
                    buffered_bytes >= _BATCH_BYTES
                    or len(output_rows) >= _ROWS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(output_rows, schema)
                    output_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(output_rows, schema)
    pa.default_memory_pool().release_unused()


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into smaller ones, since rows use far more memory as Python objects."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over a batch's rows, copying each ``content`` value lazily."""
    if "content" not in batch.column_names:
        return iter(batch.to_pylist())
    rows = zip(batch.drop_columns("content").to_pylist(), batch["content"], strict=True)
    return (row | {"content": content.as_py()} for row, content in rows)
