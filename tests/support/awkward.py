"""Generate a small synthetic load history full of key collisions and edge cases.

Values are drawn from small pools, producing ties on every sort key, overlapping and reversed
date ranges, blank ids, orphan rows that reference unknown runs and files, and one placeholder
student id on about a third of all rows. A few runs are fully valid, so that some pass validation.
"""

import json
import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from rollbook.config import default_config
from rollbook.config.feeds import Feed
from tests.support.builders import build_school_records

_TIMESTAMPS = [
    datetime(2025, 9, 20, 23, 30, tzinfo=UTC),
    datetime(2025, 10, 3, 0, 0, tzinfo=UTC),
    datetime(2025, 10, 3, 23, 59, 59, 999999, tzinfo=UTC),
    datetime(2025, 12, 31, 23, 59, 59, tzinfo=UTC),
    datetime(2026, 1, 1, tzinfo=UTC),
    datetime(2026, 5, 31, tzinfo=UTC),
    datetime(2026, 6, 2, tzinfo=UTC),
]
_DAYS = [date(2025, 8, 22) + timedelta(days=n) for n in range(16)]
_STUDENT_IDS = ["UNKNOWN"] * 24 + [
    "",
    " ",
    "\xa0\t",
    "s1",
    "S1 ",
    *(f"S{n}" for n in range(45)),
]

_VALUE_POOLS = {
    "student_id": _STUDENT_IDS,
    "local_student_number": [" ", *map(str, range(6000))],
    "first_name": ["\xc9lo", "\xe9lo", "", *(f"Given{n}" for n in range(40))],
    "last_name": ["Testwood", "TESTWOOD", " ", *(f"Family{n}" for n in range(40))],
    "birth_date": [date(2015, 1, 1), date(2016, 12, 31), date(1500, 1, 1)],
    "gender": ["female", "male", None, "F", ""],
    "grade_level": ["K", "01", "01", "01", "1", "k"],
    "district_id": ["SYN-D01"] * 4 + ["SYN-D02", ""],
    "school_id": ["SYN-D01-E01"] * 6
    + ["SYN-D01-M02"] * 3
    + ["SYN-D01-E01\n", "syn-d01-e01", ""],
    "active": [True, True, False],
    "enrollment_id": [f"E{n}" for n in range(400)],
    "academic_year": ["2025-2026"] * 9
    + ["2024-2025", "2025-26", "0000-2026", "2020-2030", ""],
    "entry_date": _DAYS,
    "exit_date": [None] * 8 + _DAYS,
    "enrollment_status": ["active", "exited", "Active"],
    "instructional_date": _DAYS,
    "attendance_status": ["present"] * 4
    + ["tardy", "absent_excused", "absent_unexcused", "P"],
    "minutes_attended": [420] * 12 + [378, 378, 0, 421, -5, 2**31 - 1],
    "reason_code": [None, "illness", "went to the fair"],
    "recorded_at": _TIMESTAMPS[:3],
    "assessment_event_id": [f"A{n}" for n in range(200)],
    "assessment_name": ["Autumn", "Spring"],
    "subject": ["reading"] * 4 + ["science", "Reading"],
    "assessment_date": [*_DAYS, date(2024, 2, 29)],
    "scale_score": [
        *map(Decimal, ["0", "100", "100.0001", "-0.0001", "55.5", "99999999.9999"])
    ],
    "performance_level": [
        "meets_standard",
        "exceeds_standard",
        "below_standard",
        "Meets_Standard",
    ],
}
_PAYLOADS = ['{"student_id": "x"}'] * 30 + [
    '{" Student - ID*": "x", "school_id": {"nested": [1.50, "}"]}}',
    '{"StudentID": null, "b": 1, "B ": 2, "": 3}',
    '{"Subject": "first", "subject": 1e3, "active": true, "gender": null}',
    "{'single': 'quotes'}",
    '{"extra": 1} trailing',
    '[{"extra": 1}]',
    "null",
    "{}",
    "",
]
_ROW_COUNTS = {"students": 12, "enrollments": 16, "attendance": 110, "assessments": 10}


def generate_edge_case_history(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the staging, audit and quarantine tables, keyed by table name."""
    return _HistoryGenerator(seed).build()


class _HistoryGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._ids = iter(self._random.sample(range(-50_000, 50_000), 100_000))
        self._rows: dict[str, list[dict]] = defaultdict(list)

    def build(self) -> dict[str, list[dict]]:
        self._add_registries()
        for index, student_id in enumerate(
            ["\ts1", "S1", "north-3", "X", " ", None, "nobody"]
        ):
            self._add(
                "erasure_requests", erasure_request_id=index, student_id=student_id
            )
        for index in range(36):
            run_id = next(self._ids)
            valid_records = (
                build_school_records("North", 12 + index % 5)
                if index % 6 == 0
                else None
            )
            if index != 1:
                self._add_run(run_id)
            for feed in default_config().feeds:
                for _ in range(1 if valid_records else self._pick([0, 1, 1, 1, 1, 2])):
                    self._add_file(
                        run_id, feed, valid_records and valid_records[feed.file_pattern]
                    )
            for _ in range(self._pick([0, 1, 1, 1, 2, 3])):
                self._add_validation(run_id)
            self._quarantine(run_id, None, 0)
        return self._rows

    def _add(self, table: str, /, **row) -> None:
        self._rows[table].append(row)

    def _add_registries(self) -> None:
        for code in ("simulated_sis", "simulated_attendance", "silent_system"):
            category = self._pick(["synthetic", "Public"])
            self._add(
                "source_systems",
                source_system_code=code,
                name=code.title(),
                data_category=category,
                is_active=code != "simulated_sis",
            )
        rule_codes = [
            "source_contract_parse_error",
            "STU-003",
            "ATT-004",
            "ATT-004",
            "ENR-002",
        ]
        for rule_id, code in enumerate([*rule_codes, "PIPE-001", "OLD-001", "OLD-002"]):
            self._add(
                "quality_rules",
                rule_id=rule_id,
                rule_code=code,
                severity=self._pick(["error", "fatal"]),
                blocking=code not in ("ENR-002", "OLD-002"),
                is_active=self._pick([True, False]),
                **dict.fromkeys(
                    ["name", "dataset", "rule_type", "remediation_guidance"], "old"
                ),
                configuration="{}",
            )

    def _add_run(self, run_id: int) -> None:
        self._add(
            "load_runs",
            run_id=run_id,
            job_name=self._pick(["north", "north", "north", "North", ""]),
            started_at=self._pick(_TIMESTAMPS),
            finished_at=self._pick([None, _TIMESTAMPS[-1]]),
            status=self._pick(["completed"] * 3 + ["failed", "running", "Completed"]),
            records_discovered=4,
            records_loaded=self._pick([4, 0, -1]),
            records_rejected=self._pick([0, 1]),
        )

    def _add_file(
        self, run_id: int, feed: Feed, valid_records: list[dict] | None
    ) -> None:
        file_id = next(self._ids)
        num_rows = self._pick([0, 1, 1, 1, 2]) * _ROW_COUNTS[feed.dataset]
        if valid_records or self._random.random() > 0.04:
            self._add(
                "source_files",
                source_file_id=file_id,
                run_id=run_id,
                source_system=feed.system,
                original_filename=feed.file_pattern,
                object_path=f"old/{file_id}",
                sha256_checksum=self._pick(["a" * 64, "short"]),
                file_size_bytes=self._pick([0, 900, -1]),
                discovered_at=_TIMESTAMPS[0],
                loaded_at=self._pick([None, *_TIMESTAMPS]),
                status=(
                    "loaded"
                    if valid_records
                    else self._pick(["loaded"] * 6 + ["failed"])
                ),
                row_count=self._pick([None, 0, num_rows, num_rows, 100, 125, 126]),
            )
        for index, record in enumerate(valid_records or [None] * num_rows):
            fields = {name: self._pick(_VALUE_POOLS[name]) for name in feed.field_names}
            if record:
                fields |= record | {"recorded_at": _TIMESTAMPS[0]}
            elif feed.dataset == "students" and self._random.random() < 0.05:
                fields["student_id"] = None
            # Give every other row a high row number to cover large files too.
            row_number = 2 + index + index % 2 * 777_777
            self._add(
                f"staged_{feed.dataset}",
                staging_row_id=next(self._ids),
                run_id=run_id,
                source_file_id=file_id,
                source_row_number=row_number,
                source_schema_version=(
                    "1.0.0" if record else self._pick(["1.0.0"] * 40 + ["0.9"])
                ),
                ingested_at=self._pick(_TIMESTAMPS),
                raw_payload=(
                    json.dumps(record, default=str) if record else self._pick(_PAYLOADS)
                ),
                **fields,
            )
            for _ in range(self._pick([0] * 18 + [1, 2])):
                self._quarantine(run_id, file_id, row_number)
                if index % 3:
                    unnormalised = {
                        name.upper(): f" {value}" for name, value in fields.items()
                    }
                    self._rows["rejected_records"][-1]["raw_payload"] = json.dumps(
                        unnormalised
                    )

    def _add_validation(self, run_id: int) -> None:
        quality_run_id = next(self._ids)
        enabled_rule_count = self._pick([0, 3, 18, 64, 1600])
        self._add(
            "quality_runs",
            quality_run_id=quality_run_id,
            run_id=run_id,
            started_at=self._pick(
                [*_TIMESTAMPS[2:5], datetime(2999, 1, 1, tzinfo=UTC)]
            ),
            finished_at=self._pick([None, *_TIMESTAMPS]),
            status=self._pick(["passed"] * 7 + ["failed", "Passed"]),
            enabled_rule_count=enabled_rule_count,
            failure_count=self._pick([0, 9]),
            blocking_failure_count=self._pick([0, 4]),
        )
        for rule_id in range(self._pick([0, 1, 3, 7])):
            self._add(
                "rule_results",
                rule_result_id=next(self._ids),
                quality_run_id=quality_run_id,
                run_id=run_id,
                rule_id=rule_id,
                rule_code="OLD-001",
                dataset="students",
                severity=self._pick(["warning", "Warning", "error"]),
                blocking=True,
                failure_count=self._pick([0, 2]),
                status=self._pick(["passed", "passed", "failed"]),
            )

    def _quarantine(self, run_id: int, file_id: int | None, row_number: int) -> None:
        self._add(
            "rejected_records",
            rejected_record_id=next(self._ids),
            run_id=run_id,
            source_file_id=file_id,
            source_system="simulated_sis",
            source_row_number=row_number,
            rule_id=self._random.randrange(9),
            severity=self._pick(["error", "Error"]),
            error_message="held",
            raw_payload=self._pick(_PAYLOADS[28:]),
            detected_at=self._pick(_TIMESTAMPS),
            resolution_status=self._pick(["unresolved", "resolved", "waived"]),
            resolved_at=self._pick([None, *_TIMESTAMPS]),
        )
