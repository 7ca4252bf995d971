"""Reference implementation of intake and parsing using Python's CSV, JSON and XML readers."""

import csv
import hashlib
import io
import json
import re
import zipfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

import pyarrow.parquet as pq

from rollbook.config import default_config
from rollbook.config.feeds import Feed
from tests.support.builders import MANIFEST_FILE

FEEDS = {feed.file_pattern: feed for feed in default_config().feeds}


@dataclass
class ParsedFile:
    """A file's structural status, with its valid and rejected rows keyed by row number."""

    structure: str
    header: list[str] | None = None
    rows: dict[int, tuple] = field(default_factory=dict)
    rejects: dict[int, tuple[str, str | None]] = field(default_factory=dict)
    payloads: dict[int, dict] = field(default_factory=dict)


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def validate_manifest(content: bytes | None) -> tuple[str, str | None]:
    if content is None:
        return "missing", None
    try:
        manifest = json.loads(content.decode(), parse_constant=int)
    except ValueError:
        return "not_json", None
    if not isinstance(manifest, dict):
        return "not_object", None
    if not isinstance(manifest.get("arguments"), dict):
        return "no_arguments", None
    year = manifest["arguments"].get("school_year")
    if not (isinstance(year, str) and re.fullmatch("(?s).{4}-.{4}", year)):
        return "bad_year", None
    return (
        ("ok", year)
        if manifest.get("synthetic_data") is True
        else ("not_synthetic", None)
    )


def validate_manifests(inbox: Sequence[dict]) -> dict[int, tuple[str, str | None]]:
    manifests = {
        f["delivery_id"]: f["content"] for f in inbox if f["file_name"] == MANIFEST_FILE
    }
    return {
        f["delivery_id"]: validate_manifest(manifests.get(f["delivery_id"]))
        for f in inbox
    }


def simulate_intake(inbox: Sequence[dict], source_files: Sequence[dict]) -> list[dict]:
    """Return the feed files of accepted deliveries, with ``checksum``, ``outcome`` and ``path``."""
    manifest_results = validate_manifests(inbox)
    matched_files = []
    seen = {
        (f["source_system"], f["sha256_checksum"])
        for f in source_files
        if f["status"] == "loaded"
    }
    for file in sorted(
        inbox, key=lambda f: (f["delivered_at"], f["delivery_id"], f["file_name"])
    ):
        status, year = manifest_results[file["delivery_id"]]
        if status != "ok" or file["file_name"] not in FEEDS:
            continue
        system = FEEDS[file["file_name"]].system
        checksum = "0" * 64
        outcome = "failed"
        if file["content"] is not None:
            checksum = hashlib.sha256(file["content"]).hexdigest()
            outcome = "skipped" if (system, checksum) in seen else "loaded"
            seen.add((system, checksum))
        path_template = "{}/{}/{delivered_at:%Y-%m-%d}/{delivery_id}/{file_name}"
        path = path_template.format(system, year, **file)
        path = None if outcome == "skipped" else path
        matched_files.append(
            file | dict(system=system, checksum=checksum, outcome=outcome, path=path)
        )
    return matched_files


def parse_inbox(inbox: Sequence[dict]) -> Iterator[tuple[dict, Feed, ParsedFile]]:
    for file in inbox:
        if file["content"] is not None and (feed := FEEDS.get(file["file_name"])):
            yield file, feed, parse_file(file["content"], feed)


def get_staging_status(parsed: ParsedFile, feed: Feed) -> str:
    if parsed.structure != "ok":
        return "bad_structure"
    required_indexes = [feed.field_names.index(name) for name in feed.required_values]
    is_complete = all(
        row[i] is not None for row in parsed.rows.values() for i in required_indexes
    )
    return "matched" if is_complete else "null_value"


def parse_file(content: bytes, feed: Feed) -> ParsedFile:
    if content in (b"", b"\xef\xbb\xbf"):
        return ParsedFile("empty")
    try:
        if feed.file_format == "xlsx":
            return _parse_table(_sheet(content), feed)
        text = content.decode("utf-8-sig")
        if feed.file_format == "jsonl":
            return _parse_jsonl(text, feed)
        return _parse_table(
            list(csv.reader(io.StringIO(text, newline=""), strict=True)), feed
        )
    except UnicodeDecodeError:
        return ParsedFile("bad_encoding")
    except (csv.Error, zipfile.BadZipFile):
        return ParsedFile("malformed")


def to_snake_case(name: str | None) -> str:
    return "_".join(re.findall("[a-z0-9]+", (name or "").lower()))


def _validate_header(names: Sequence[str], feed: Feed) -> str | None:
    columns = {to_snake_case(name) for name in names} - {""}
    if len(columns) < len(names):
        return "bad_header"
    return None if columns.issuperset(feed.required_columns) else "missing_columns"


def _parse_table(rows: list[list], feed: Feed) -> ParsedFile:
    if error := (_validate_header(rows[0], feed) if rows else "empty"):
        return ParsedFile(error)
    parsed = ParsedFile("ok", [to_snake_case(name) for name in rows[0]])
    for row_number, row in enumerate(rows[1:], start=2):
        if len(row) == len(rows[0]):
            parsed.payloads[row_number] = dict(zip(rows[0], row))
            _add_record(parsed, row_number, parsed.payloads[row_number], feed)
        else:
            parsed.rejects[row_number] = ("wrong_count", None)
            parsed.payloads[row_number] = {"_headers": rows[0], "_values": row}
    return parsed


def _parse_jsonl(text: str, feed: Feed) -> ParsedFile:
    parsed, has_valid_object = ParsedFile("ok"), False
    for row_number, line in enumerate(io.StringIO(text, newline=None), start=1):
        line = line.removesuffix("\n")
        members = _parse_json_members(line)
        if members is None or _validate_header([name for name, _ in members], feed):
            parsed.rejects[row_number] = (
                "not_object" if members is None else "bad_keys",
                None,
            )
            parsed.payloads[row_number] = {"_raw_line": line}
        else:
            has_valid_object, parsed.payloads[row_number] = True, json.loads(line)
            _add_record(parsed, row_number, dict(members), feed)
    return parsed if has_valid_object else ParsedFile("missing_columns")


def _parse_json_members(line: str) -> list[tuple[str, str | None]] | None:
    """Return a JSON object's key-value pairs. Values other than strings and nulls stay raw JSON."""
    decoder = json.JSONDecoder(object_pairs_hook=tuple, parse_constant=int)
    try:
        pairs = decoder.decode(line)
    except ValueError:
        return None
    if not isinstance(pairs, tuple):
        return None
    members, end = [], 0
    for name, value in pairs:
        _, end = decoder.raw_decode(line, line.index('"', end))
        start = len(line) - len(line[end:].lstrip(" \t:"))
        _, end = decoder.raw_decode(line, start)
        members.append(
            (name, value if isinstance(value, str | None) else line[start:end])
        )
    return members


def _sheet(content: bytes) -> list[list]:
    """Read a workbook's last sheet, padded to the header width. Only style 1 is read as a date."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        names = sorted(name for name in archive.namelist() if part in name)
        return names and minidom.parse(archive.open(names[-1])).getElementsByTagName(
            tag
        )

    def get_text(node) -> str:
        return node.nodeValue or "".join(map(get_text, node.childNodes))

    shared_strings = [get_text(item) for item in find_elements("sharedStrings", "si")]
    cells = {}
    for cell in find_elements("worksheets/", "c"):
        value = get_text(cell)
        cell_ref = cell.getAttribute("r")
        if cell.getAttribute("t") == "s":
            value = shared_strings[int(value)]
        elif cell.getAttribute("t") == "b":
            value = str(value == "1")
        elif cell.getAttribute("s") == "1":
            value = str(date(1899, 12, 30) + timedelta(days=int(float(value))))
        cells[int(cell_ref[1:]), ord(cell_ref[0]) - 65] = value
    height = max((row for row, _ in cells), default=0)
    width = max((column + 1 for row, column in cells if row == 1), default=0)
    return [
        [cells.get((row + 1, column)) for column in range(width)]
        for row in range(height)
    ]


def _add_record(parsed: ParsedFile, row_number: int, record: dict, feed: Feed) -> None:
    normalised = {
        to_snake_case(name): (value or "").strip() for name, value in record.items()
    }
    values = []
    for field_spec in feed.fields:
        pattern, convert = _TYPE_PARSERS[field_spec.type]
        try:
            text = normalised.get(field_spec.name)
            values.append(
                convert(re.fullmatch(pattern, text, re.ASCII)[0]) if text else None
            )
        except (TypeError, ValueError, ArithmeticError):
            parsed.rejects[row_number] = ("bad_value", field_spec.name)
            return
    parsed.rows[row_number] = tuple(values)


def _parse_integer(text: str) -> int:
    int(text).to_bytes(4, signed=True)
    return int(text)


def _parse_decimal(text: str) -> Decimal:
    value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    if abs(value) >= 10**8:
        raise OverflowError
    return value


def _parse_timestamp(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPE_PARSERS = {
    "string": ("(?s).*", str),
    "integer": (r"[-+]?\d+", _parse_integer),
    "decimal": (r"[-+\d.eE]+", _parse_decimal),
    "boolean": ("(?i)true|false|[01]", lambda text: text[0] in "tT1"),
    "date": (_DATE_PATTERN, date.fromisoformat),
    "timestamp": (
        _DATE_PATTERN + r"([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[-+]\d\d:[0-5]\d)?)?",
        _parse_timestamp,
    ),
}
