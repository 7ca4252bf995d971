"""Parser for the active sheet of an Office Open XML workbook, which Spark cannot read natively.

This module runs on executors and imports nothing else from Rollbook.
"""

import codecs
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

Cell = tuple[str, str | None]

SHEET_COLUMN = "sheet array<array<struct<kind: string, text: string>>>"

_SHEET_TYPE = pa.list_(pa.list_(pa.struct({"kind": pa.string(), "text": pa.string()})))
_WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# From ECMA-376: the maximum sheet dimensions and the built-in number format IDs for dates.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``content`` with ``SHEET_COLUMN``, parsing one workbook at a time."""
    for batch in batches:
        for index, content in enumerate(batch["content"]):
            sheet = pa.array([read_active_sheet(content.as_py())], _SHEET_TYPE)
            yield batch.drop_columns("content").slice(index, 1).append_column(
                "sheet", sheet
            )


def read_active_sheet(content: bytes) -> list[list[Cell]] | None:
    """Return the active sheet's cells as ``(kind, text)``, or None for an unreadable workbook."""
    try:
        return (
            _Workbook(content).rows() if content.removeprefix(codecs.BOM_UTF8) else []
        )
    except _WORKBOOK_READ_ERRORS:
        return None


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._xml("xl/workbook.xml")
        # Searching by fully qualified tag is several times faster than using a namespace wildcard.
        self._ns = workbook.tag.removesuffix("workbook")
        part_paths = {}
        for rel in self._xml("xl/_rels/workbook.xml.rels"):
            path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[1:]
            part_paths[rel.attrib["Id"]] = part_paths[
                posixpath.basename(rel.attrib["Type"])
            ] = path
        view = workbook.find("{*}bookViews/{*}workbookView[@activeTab]")
        active_sheet = workbook.findall("{*}sheets/{*}sheet")[
            0 if view is None else int(view.get("activeTab"))
        ]
        self._sheet = part_paths[
            {name.rpartition("}")[2]: v for name, v in active_sheet.items()}["id"]
        ]
        shared_strings = self._xml(part_paths.get("sharedStrings"))
        self._strings = [
            self._text(item) for item in shared_strings.findall(f"{self._ns}si")
        ]
        self._date_styles = _date_styles(self._xml(part_paths.get("styles")))
        properties = workbook.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

    def rows(self) -> list[list[Cell]]:
        """Return all rows up to the last one that has a cell, filling gaps with empty rows."""
        cells_by_row, row_number = {}, 0
        with self._archive.open(self._sheet) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag.endswith("}row"):
                    row_number = int(element.get("r", row_number + 1))
                    if cells := self._cells(element):
                        cells_by_row[row_number] = cells
                    element.clear()
        return _to_dense_list(cells_by_row, [], _MAX_ROWS)

    def _cells(self, row: Element) -> list[Cell]:
        cells_by_column, column_number = {}, 0
        for cell in row.findall(f"{self._ns}c"):
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            cells_by_column[column_number] = self._value(cell)
        return _to_dense_list(cells_by_column, ("text", None), _MAX_COLUMNS)

    def _value(self, cell: Element) -> Cell:
        cell_type = cell.get("t", "n")
        stored = cell.findtext(f"{self._ns}v")
        if cell_type == "inlineStr":
            return "text", "".join(map(self._text, cell.findall(f"{self._ns}is")))
        if not stored:
            return "text", None
        if cell_type == "s":
            return "text", self._strings[int(stored)]
        if cell_type == "b":
            return "boolean", str(stored in ("1", "true"))
        if cell_type == "n" and int(cell.get("s", 0)) in self._date_styles:
            return self._date(stored)
        return {"n": "number", "d": "date"}.get(cell_type, "text"), stored

    def _text(self, item: Element) -> str:
        """Concatenate a string's rich text runs, excluding phonetic hints."""
        runs = [item, *item.findall(f"{self._ns}r")]
        return "".join([run.findtext(f"{self._ns}t", "") for run in runs])

    def _date(self, stored: str) -> Cell:
        try:
            days = float(stored)
            # Excel's leap year bug: day 60 of the 1900 date system is a nonexistent 29 February.
            epoch_1900 = datetime(1899, 12, 31 if days < 60 else 30)
            epoch = datetime(1904, 1, 1) if self._from_1904 else epoch_1900
            return (
                "date",
                (epoch + timedelta(milliseconds=round(days * 86_400_000))).isoformat(),
            )
        except (OverflowError, ValueError):
            return "number", stored

    def _xml(self, path: str | None) -> Element:
        return (
            ElementTree.fromstring(self._archive.read(path))
            if path
            else Element("absent")
        )


def _to_dense_list(
    values_by_position: dict, fill_value: object, max_length: int
) -> list:
    length = max(values_by_position, default=0)
    if length > max_length:
        raise ValueError("a cell lies outside the sheet")
    return [
        values_by_position.get(position, fill_value)
        for position in range(1, length + 1)
    ]


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number of a cell address such as ``AB12``, or 0 if it is empty."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _date_styles(styles: Element) -> set[int]:
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        if re.search("[dy]", symbols, re.IGNORECASE):
            date_format_ids.add(custom_format.get("numFmtId"))
    cell_formats = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        index
        for index, style in enumerate(cell_formats)
        if style.get("numFmtId") in date_format_ids
    }
