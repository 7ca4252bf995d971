"""Generate deliberately corrupted synthetic deliveries to fuzz the file readers."""

import random
from datetime import date

from tests.support import builders
from tests.support.builders import (
    ASSESSMENTS_FILE,
    ATTENDANCE_FILE,
    ENROLLMENTS_FILE,
    MANIFEST_FILE,
    STUDENTS_FILE,
)

_NOISE_BYTES = [
    *(bytes([byte]) for byte in b'",,""\r\n\n\\{}[]: \t0-.eN\x00\xff'),
    *[
        b"\r\n",
        b'""',
        b'","',
        b"\xef\xbb\xbf",
        b"\xc2\xa0",
        b"\xe2\x80\xa8",
        b"\xc2\x85",
    ],
]
_LONG_TEXT = "x" * 9000
_TEXTS = [
    'a, "b"\r\nc',
    " \u3000padded\xa0",
    "NULL",
    "NA",
    "back\\",
    "\U0001f600",
    "007",
    _LONG_TEXT,
]
_DATES = [
    "2025-9-3",
    "2025",
    "2025-02-30",
    "2024-02-29",
    "0000-01-01",
    " 2025-01-02 ",
    "20250102",
]
_EDGE_CASE_VALUES = {
    "student_id": _TEXTS,
    "gender": ["", " "],
    "birth_date": [*_DATES, "1500-03-01", "2025-01-02T10", "\u0662025-01-02"],
    "active": ["TRUE", "0", "yes", "t", "2", "1.0", " False "],
    "exit_date": _DATES,
    "enrollment_status": _TEXTS,
    "instructional_date": [*_DATES, 20250102, True],
    "minutes_attended": [
        420.0,
        " +12 ",
        "-0",
        True,
        [420],
        2**31,
        -(2**31),
        "0" * 30 + "7",
        "1_0",
    ],
    "reason_code": [*_TEXTS, None, "", 7, 1.5, False, {"a": ["}", {"b": ":"}]}, []],
    "recorded_at": [
        *[
            "2025-01-02",
            "2025-01-02 03:04",
            "2025-01-02T03:04:05.678901-07:30",
            "2025-01-02Z",
        ],
        *[
            "2025-01-02T03:04:05.1234567Z",
            "2025-01-02T24:00",
            "2025-01-02T03:04:60",
            1735787045,
        ],
        *["2025-01-02T03:04+23:59", "2025-01-02T03:04-00:30", "2025-01-02T03:04+0100"],
        *[
            "2025-09-28T02:30:00",
            "1900-01-01T00:00Z",
            "2025-02-30T03:04Z",
            "2025-01-02T03",
        ],
    ],
    "assessment_date": [*_DATES, 45000, True, date(2024, 2, 29)],
    "scale_score": [
        *[
            "1e2",
            "+.5",
            "5.",
            "12,5",
            "50%",
            "NaN",
            "Infinity",
            "1d",
            True,
            0.00005,
            -0.00005,
        ],
        *[
            "99999999.99994",
            "99999999.99995",
            "1e-400",
            "1e400",
            "0e99",
            date(2025, 1, 1),
        ],
    ],
    "assessment_name": [12, 1.25, "007"],
}
_EDGE_CASE_JSON_LINES = [
    *[
        b"",
        b" ",
        b"null",
        b"[1]",
        b"{}",
        b"{} {}",
        b"{},{}",
        b'{}] "',
        b"{'a': 1}",
        b'{"a": NaN}',
    ],
    *[
        b'{"a": 01}',
        b'{"a": 1,}',
        b'{"a": "\t"}',
        b'{"a": tru}',
        b'{"a": [1}',
        b'{"a": "\\x"}',
    ],
]
_EDGE_CASE_JSON_VALUES = [
    b"1.50",
    b"1E3",
    b"-0",
    b"1e999",
    b'[ 1 , 2.0 ,"]" ]',
    b'{ "k" : null }',
    b"NaN",
]
_EDGE_CASE_MANIFESTS = [
    *[
        None,
        b"",
        b"[]",
        b"7",
        b"null",
        b'"text"',
        b"{}",
        b'{"arguments": "{}"}',
        b'1, "x": 2',
    ],
    b"\xef\xbb\xbf" + builders.VALID_MANIFEST,
    builders.VALID_MANIFEST * 2,
    builders.VALID_MANIFEST.replace(b"true", b'"true"'),
    builders.VALID_MANIFEST.replace(b"true", b"1"),
    builders.VALID_MANIFEST.replace(b'"2025-2026"', b"1.0e-1234"),
    builders.VALID_MANIFEST.replace(b"2025-2026", b"../.-/../"),
    builders.VALID_MANIFEST.replace(b"2025-2026", b"\\u00e9\\n\xf0\x9f\x98\x80:-a %b"),
    builders.VALID_MANIFEST.replace(b"}}", b'}, "synthetic_data": false}'),
    b'{"arguments": 1, "synthetic_data": 0,\n' + builders.VALID_MANIFEST[1:] + b"\n",
    builders.VALID_MANIFEST.replace(b"arguments", b"Arguments"),
]


def generate_corrupted_inbox(seed: int, count: int = 120) -> list[dict]:
    """Generate inbox rows for ``count`` deliveries, most of them corrupted."""
    rng, deliveries = random.Random(seed), {}
    for delivery_id in range(count):
        records = builders.build_school_records(f"O{delivery_id}", students=4, days=3)
        if delivery_id % 8:
            for record in (record for rows in records.values() for record in rows):
                missing_fields = ["reason_code"] if "recorded_at" in record else []
                name = rng.choice([*record, *missing_fields])
                record[name] = rng.choice(_EDGE_CASE_VALUES.get(name) or [record[name]])
        files = builders.build_delivery(records)
        if delivery_id % 8:
            _corrupt_files(files, rng)
        if delivery_id < len(_EDGE_CASE_MANIFESTS):
            files[MANIFEST_FILE] = _EDGE_CASE_MANIFESTS[delivery_id]
        deliveries[delivery_id] = (
            deliveries[delivery_id - 1] if delivery_id % 20 == 19 else files
        )
    return builders.build_inbox_rows(deliveries)


def _corrupt_files(files: dict, rng: random.Random) -> None:
    json_prefix = files[ATTENDANCE_FILE].split(b"\n")[0][:-1]
    for name in (b"Reason Code", b"Student-Id", b"student_id", b"*"):
        files[ATTENDANCE_FILE] += b'%s, "%s": %s}\r' % (
            json_prefix,
            name,
            rng.choice(_EDGE_CASE_JSON_VALUES),
        )
    files[ATTENDANCE_FILE] += b"\r\n".join(rng.sample(_EDGE_CASE_JSON_LINES, 3))
    for name in (STUDENTS_FILE, ENROLLMENTS_FILE, ATTENDANCE_FILE):
        for _ in range(rng.choice([0, 1, 1, 3])):
            offset = rng.randrange(len(files[name]) + 1)
            noise = rng.choice(_NOISE_BYTES)
            bytes_replaced = rng.randrange(2)
            files[name] = (
                files[name][:offset] + noise + files[name][offset + bytes_replaced :]
            )
    name = rng.choice(
        [STUDENTS_FILE, ENROLLMENTS_FILE, ATTENDANCE_FILE, ASSESSMENTS_FILE]
    )
    content = files[name]
    bom = b"" if name == ASSESSMENTS_FILE else b"\xef\xbb\xbf"
    files[name] = rng.choice(
        [content] * 8 + [None, b"", bom, b"\n", content[:200], bom + content]
    )
    files[rng.choice(["Students.CSV", "students.csv.bak", "notes.txt"])] = files[
        STUDENTS_FILE
    ]
