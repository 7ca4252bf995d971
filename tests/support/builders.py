"""Builders for small test deliveries and tables. All names, ids and results are synthetic."""

import csv
import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from importlib import resources
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollbook.config import Config, default_config, load_config
from rollbook.session import create_local_df
from rollbook.storage import tables

MANIFEST_FILE = "generation_manifest.json"
STUDENTS_FILE = "students.csv"
ENROLLMENTS_FILE = "enrollments.csv"
ATTENDANCE_FILE = "attendance_events.jsonl"
ASSESSMENTS_FILE = "assessments.xlsx"

VALID_MANIFEST = b'{"synthetic_data": true, "arguments": {"school_year": "2025-2026"}}'
BASE_ARRIVAL_TIME = datetime(2026, 3, 2, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,4)": pa.decimal128(12, 4),
}
_SHEET_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_LINK_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def export_tables(folder: Path, rows_by_table: Mapping[str, Sequence[dict]]) -> str:
    """Write every table as ``<name>.parquet``; those not in ``rows_by_table`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    staging_tables = map(tables.staged, default_config().feeds)
    for table in (
        tables.INBOX_FILES,
        tables.ERASURE_REQUESTS,
        *tables.AUDIT_TABLES,
        *staging_tables,
    ):
        schema = pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in table.fields}
        )
        arrow_table = pa.Table.from_pylist(
            list(rows_by_table.get(table.name, [])), schema
        )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def edit_and_load_config(folder: Path, name: str, old: str, new: str) -> Config:
    """Replace the first ``old`` with ``new`` in ``<name>.toml`` and load the folder's config."""
    path = folder / f"{name}.toml"
    source = (
        path
        if path.exists()
        else resources.files("rollbook.config") / "defaults" / path.name
    )
    assert old in source.read_text()
    path.write_text(source.read_text().replace(old, new, 1))
    return load_config(folder)


def write_delivery(folder: Path, files: Mapping[str, bytes]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)


def build_inbox_rows(
    deliveries: Mapping[int, Mapping[str, bytes | None]],
) -> list[dict]:
    """Build inbox rows. Delivery ``n`` arrives ``n`` hours after noon; file ids start at ``100 * n``."""
    return [
        {
            "inbox_file_id": 100 * delivery_id + index,
            "delivery_id": delivery_id,
            "job_name": "north_office",
            "file_name": name,
            "delivered_at": BASE_ARRIVAL_TIME + timedelta(hours=delivery_id),
            "content": content,
        }
        for delivery_id, files in deliveries.items()
        for index, (name, content) in enumerate(files.items())
    ]


def inbox(
    spark: SparkSession, deliveries: Mapping[int, Mapping[str, bytes | None]]
) -> DataFrame:
    rows = [tuple(row.values()) for row in build_inbox_rows(deliveries)]
    return create_local_df(spark, rows, tables.INBOX_FILES.columns)


def build_school_records(
    office: str, students: int, days: int = 10
) -> dict[str, list[dict]]:
    """Build valid records for one class. Every fifth student is absent every fifth day."""
    school_keys = {"district_id": "SYN-D01", "school_id": "SYN-D01-E01"}
    records = {
        STUDENTS_FILE: [],
        ENROLLMENTS_FILE: [],
        ATTENDANCE_FILE: [],
        ASSESSMENTS_FILE: [],
    }
    for n in range(students):
        student_keys = {"student_id": f"{office}-{n}", **school_keys}
        records[STUDENTS_FILE].append(
            student_keys
            | {"local_student_number": f"{office}{n}", "first_name": f"Given{n}"}
            | {
                "last_name": office,
                "birth_date": date(2016, 1, 1),
                "gender": "not_reported",
            }
            | {"grade_level": "04", "active": True}
        )
        records[ENROLLMENTS_FILE].append(
            student_keys
            | {"enrollment_id": f"E-{office}-{n}", "academic_year": "2025-2026"}
            | {"grade_level": "04", "entry_date": date(2025, 8, 25), "exit_date": None}
            | {"enrollment_status": "active"}
        )
        records[ASSESSMENTS_FILE].append(
            student_keys
            | {"assessment_event_id": f"A-{office}-{n}", "academic_year": "2025-2026"}
            | {
                "assessment_name": "Autumn",
                "subject": "reading",
                "scale_score": 40 + n % 60,
            }
            | {
                "assessment_date": date(2025, 10, 1),
                "performance_level": "meets_standard",
            }
        )
        for offset in range(days):
            is_absent = n % 5 == 0 and offset % 5 == 0
            records[ATTENDANCE_FILE].append(
                student_keys
                | {"instructional_date": date(2025, 9, 1) + timedelta(days=offset)}
                | {"attendance_status": "absent_excused" if is_absent else "present"}
                | {
                    "minutes_attended": 0 if is_absent else 420,
                    "recorded_at": "2026-03-01T16:00:00Z",
                }
            )
    return records


def build_delivery(records: Mapping[str, list[dict]]) -> dict[str, bytes]:
    """Serialise each file of a delivery in its feed's format and add a valid manifest."""
    assessments = records[ASSESSMENTS_FILE]
    return {
        STUDENTS_FILE: build_csv(records[STUDENTS_FILE]),
        ENROLLMENTS_FILE: build_csv(records[ENROLLMENTS_FILE]),
        ATTENDANCE_FILE: build_jsonl(records[ATTENDANCE_FILE]),
        ASSESSMENTS_FILE: build_workbook(
            [list(assessments[0]), *(list(row.values()) for row in assessments)]
        ),
        MANIFEST_FILE: VALID_MANIFEST,
    }


def build_valid_delivery(
    office: str = "North", students: int = 5, days: int = 10
) -> dict[str, bytes]:
    return build_delivery(build_school_records(office, students, days))


def build_csv(records: Sequence[dict]) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(records[0]))
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode()


def build_jsonl(records: Iterable[dict]) -> bytes:
    return "".join(
        json.dumps(record, default=str) + "\n" for record in records
    ).encode()


class RawCellXml(str):
    """Raw XML for a cell's attributes and content, inserted verbatim after ``<c r="A1"``."""


def build_workbook(
    rows: Sequence[Sequence],
    shared_strings: Sequence[str] = (),
    cover: bool = False,
    settings: str = "",
) -> bytes:
    """Build an XLSX workbook. Styles 1 and 2 format dates; style 3 appends "days" to a number."""

    def render_cell(value) -> str:
        if isinstance(value, RawCellXml):
            return value
        if isinstance(value, str):
            return (
                f' t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
            )
        if isinstance(value, bool):
            return f' t="b"><v>{int(value)}</v>'
        if isinstance(value, date):
            return f' s="1"><v>{(value - date(1899, 12, 30)).days}</v>'
        return f"><v>{value}</v>"

    def render_sheet(sheet_rows: Sequence[Sequence]) -> str:
        body = ""
        for row_number, row in enumerate(sheet_rows, start=1):
            non_null = [
                (chr(65 + i), value) for i, value in enumerate(row) if value is not None
            ]
            cells = "".join(
                f'<c r="{column}{row_number}"{render_cell(v)}</c>'
                for column, v in non_null
            )
            body += f'<row r="{row_number}">{cells}</row>' if row else ""
        return f"<worksheet {_SHEET_NS}><sheetData>{body}</sheetData></worksheet>"

    sheets = [[["Read me first"]], rows] if cover else [rows]
    sheet_indexes = range(len(sheets))
    strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    sheets_xml = "".join(
        f'<sheet name="s{n}" sheetId="{n + 1}" r:id="l{n}"/>' for n in sheet_indexes
    )
    relationships = [
        ("worksheet", f"/xl/worksheets/sheet{n}.xml") for n in sheet_indexes
    ]
    relationships += [("styles", "styles.xml"), ("sharedStrings", "sharedStrings.xml")]
    parts = {
        "xl/workbook.xml": f"""<workbook {_SHEET_NS} xmlns:r="{_LINK_NS}"><workbookPr {settings}/>
            <bookViews><workbookView activeTab="{len(sheets) - 1}"/></bookViews>
            <sheets>{sheets_xml}</sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": "<Relationships>{}</Relationships>".format(
            "".join(
                f'<Relationship Id="l{n}" Type="{_LINK_NS}/{rel_type}" Target="{target}"/>'
                for n, (rel_type, target) in enumerate(relationships)
            )
        ),
        "xl/styles.xml": f"""<styleSheet {_SHEET_NS}><numFmts>
            <numFmt numFmtId="164" formatCode="yyyy-mm-dd h:mm"/>
            <numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs>
            <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
            </cellXfs></styleSheet>""",
        "xl/sharedStrings.xml": f"<sst {_SHEET_NS}>{strings_xml}</sst>",
        **{
            f"xl/worksheets/sheet{n}.xml": render_sheet(sheet_rows)
            for n, sheet_rows in enumerate(sheets)
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
