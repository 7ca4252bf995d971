"""Boundary tests at and around each threshold, using synthetic rows and hand-computed results."""

from collections import defaultdict
from datetime import UTC, date, datetime
from itertools import count

import pytest

from rollbook.queries import flows, models, privacy, rules
from tests.support.builders import STUDENTS_FILE, export_tables
from tests.support.compare import collect_sorted_rows

AUTUMN = datetime(2025, 10, 1, tzinfo=UTC)
WINTER = datetime(2025, 12, 1, tzinfo=UTC)
SPRING = datetime(2026, 3, 1, tzinfo=UTC)
DAY = date(2025, 9, 2)


class HistoryBuilder:
    """Build load history tables in which run ``n`` has a single source file with ID ``n``."""

    def __init__(self, folder):
        self._folder = folder
        self._rows = defaultdict(list)
        self._ids = count()

    def run(self, run_id: int, started_at: datetime, row_count: int = 0) -> None:
        file = {
            "source_file_id": run_id,
            "source_system": "simulated_sis",
            "status": "loaded",
        }
        self._add("load_runs", run_id, started_at=started_at, job_name="north")
        self._add(
            "source_files",
            run_id,
            **file,
            original_filename=STUDENTS_FILE,
            row_count=row_count,
        )
        self.verdict(run_id, started_at, "passed")

    def verdict(self, run_id: int, started_at: datetime, status: str) -> None:
        quality_run = {
            "quality_run_id": next(self._ids),
            "started_at": started_at,
            "status": status,
        }
        self._add("quality_runs", run_id, **quality_run)

    def period(self, run_id: int, student: int, grade: str) -> None:
        enrollment = {
            "enrollment_id": f"E{student}",
            "academic_year": "2025-2026",
            "entry_date": DAY,
        }
        self._stage("enrollments", run_id, student, **enrollment, grade_level=grade)

    def mark(self, run_id: int, student: int, minutes: int = 420) -> None:
        self._stage(
            "attendance",
            run_id,
            student,
            instructional_date=DAY,
            minutes_attended=minutes,
        )

    def export(self) -> str:
        return export_tables(self._folder, self._rows)

    def _stage(self, dataset: str, run_id: int, student: int, **fields) -> None:
        identifiers = {
            "student_id": f"S{student}",
            "district_id": "D",
            "school_id": "E",
        }
        position = {"source_file_id": run_id, "source_row_number": student}
        self._add(f"staged_{dataset}", run_id, **identifiers, **position, **fields)

    def _add(self, table: str, run_id: int, **row) -> None:
        self._rows[table].append({"run_id": run_id, **row})


@pytest.fixture
def history(tmp_path) -> HistoryBuilder:
    return HistoryBuilder(tmp_path)


def test_absence_of_exactly_ten_percent_is_chronic(spark, history):
    history.run(1, AUTUMN)
    for student, minutes in enumerate([377, 378, 379]):
        history.period(1, student, f"0{student + 1}")
        history.mark(1, student, minutes)
    mart_df = models.mart_chronic_absenteeism(spark, history.export())
    chronic_df = mart_df.select("grade_level", "chronically_absent_student_count")
    assert collect_sorted_rows(chronic_df) == [("01", 1), ("02", 1), ("03", 0)]


def test_row_count_change_of_exactly_25_percent_does_not_warn(spark, history):
    for run_id, row_count in enumerate([400, 500, 375, 469, 351, 0, 0, 1], start=1):
        history.run(run_id, AUTUMN.replace(day=run_id), row_count)
    warnings_df = rules.rule_row_count_change(spark, history.export())
    assert collect_sorted_rows(
        warnings_df.select("run_id", "previous_row_count", "row_count")
    ) == [
        (4, 375, 469),
        (5, 469, 351),
        (6, 351, 0),
        (8, 0, 1),
    ]


def test_group_of_ten_is_published_and_group_of_nine_is_suppressed(spark, history):
    history.run(1, AUTUMN)
    for student in range(19):
        history.period(1, student, "01" if student < 10 else "02")
        history.mark(1, student, 420 * (student % 5 > 0))
    published_df = privacy.publish_suppressed_absenteeism(spark, history.export())
    columns = [
        "grade_level",
        "suppressed",
        "enrolled_student_count",
        "chronic_absenteeism_rate",
    ]
    assert collect_sorted_rows(
        published_df.filter("grade_level IS NOT NULL").select(columns)
    ) == [
        ("01", False, 10, 0.2),
        ("02", True, None, None),
    ]


def test_newly_untrusted_attendance_is_retained_unless_older_version_exists(
    spark, history
):
    for run_id, started_at, students in [(1, AUTUMN, [1, 2, 3]), (2, WINTER, [2, 4])]:
        history.run(run_id, started_at)
        for student in students:
            history.mark(run_id, student)
    history.verdict(2, SPRING, "failed")
    history.run(3, SPRING)
    for student in (3, 5):
        history.mark(3, student)
    merged_df = flows.refresh_facts_incrementally(spark, history.export())
    assert collect_sorted_rows(
        merged_df.select("source_row_number", "run_id", "change")
    ) == [
        (1, 1, "unchanged"),
        (2, 1, "updated"),
        (3, 3, "updated"),
        (4, 2, "retained"),
        (5, 3, "inserted"),
    ]
