"""Split a byte stream on record boundaries so that each split can be parsed independently."""

import codecs
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Bounds a task's memory usage. A longer record is assumed to have an unterminated quote.
MAX_RECORD_BYTES = 256 << 20


class FileSplit(NamedTuple):
    """A byte range of a file, with its CRC-32 and the number of preceding data records.

    With ``head`` prepended, the range can be parsed as a standalone file.
    """

    offset: int
    size: int
    crc: int
    records_before: int
    head: bytes


class RecordTooLong(Exception):
    """Raised when no record boundary is found within ``MAX_RECORD_BYTES``."""


class RecordSplitter(NamedTuple):
    """Splits files using ``record``, a regex for a record and line break (None if unsplittable)."""

    record: re.Pattern | None
    has_header: bool = False

    def pieces(self, chunks: Iterable[bytes]) -> Iterator[FileSplit]:
        """Yield about one split per chunk. A single-chunk file is one split and is not scanned."""
        buffer = b""
        offset = 0
        record_count = 0
        head = b""
        for chunk in chunks:
            if boundaries := self._record_ends(buffer, opens_file=not offset):
                yield FileSplit(
                    offset,
                    boundaries[-1],
                    zlib.crc32(buffer[: boundaries[-1]]),
                    record_count,
                    head,
                )
                record_count += len(boundaries) - (self.has_header and not offset)
                head = head or self._head(buffer[: boundaries[0]])
                buffer = buffer[boundaries[-1] :]
                offset = offset + boundaries[-1]
            if len(buffer) > MAX_RECORD_BYTES:
                raise RecordTooLong
            buffer += chunk
        yield FileSplit(offset, len(buffer), zlib.crc32(buffer), record_count, head)

    def _record_ends(self, data: bytes, opens_file: bool) -> list[int]:
        """Return record end offsets, ignoring a trailing CR that may be the start of a CRLF."""
        boundaries = []
        pos = len(codecs.BOM_UTF8) * (opens_file and data.startswith(codecs.BOM_UTF8))
        while self.record and (match := self.record.match(data, pos)):
            boundaries.append(pos := match.end())
        return (
            boundaries[:-1] if pos == len(data) and data.endswith(b"\r") else boundaries
        )

    def _head(self, first_record: bytes) -> bytes:
        """Return the split prefix: the header, or else a BOM so one in the data is not stripped."""
        return (
            first_record.rstrip(b"\r\n") + b"\n" if self.has_header else codecs.BOM_UTF8
        )
