"""Test that invalid config is rejected before any job runs, with a message locating the error."""

import json
from datetime import UTC, datetime

import pytest

from rollbook.config import load_config
from rollbook.config.expected import ExpectedFigures
from rollbook.config.settings import BuildSettings
from rollbook.errors import ConfigError, RequestError
from rollbook.operators.checks import CHECK_TYPES
from tests.support.builders import edit_and_load_config

EXPECTED_METRICS = {
    "synthetic_data": True,
    "school_year": "2025-2026",
    "instructional_days": 180,
    "metrics": {
        "student_count": 5,
        "enrollment_count": 5,
        "assessment_event_count": 10,
        "attendance_rate": 0.9,
        "chronic_absence_rate": 0.2,
        "assessment_proficiency_rate": None,
    },
}


def test_packaged_config(config):
    assert len(config.feeds) == 4
    assert len(config.rules) == 18
    assert {rule.type for rule in config.rules} == set(CHECK_TYPES)
    assert [rule.code for rule in config.rules if not rule.blocking] == ["PIPE-001"]


@pytest.mark.parametrize(
    ("file", "old", "new", "complaint"),
    [
        (
            "rules",
            "maximum = 420",
            'maximum = "420"',
            "ATT-007.parameters.maximum must be a number",
        ),
        ("rules", "value = 420", "value = true", "must be a number"),
        ("rules", 'fields = ["student_id"]', "fields = []", "non-empty list"),
        ("rules", 'dataset = "students"', 'dataset = "teachers"', "no feed fills"),
        ("rules", 'dataset = "run"', 'dataset = "students"', "cannot apply"),
        ("rules", 'parent = "students"', 'parent = "alumni"', "no feed fills"),
        (
            "rules",
            'field = "scale_score"',
            'field = "score"',
            "fields that assessments lacks",
        ),
        ("rules", 'type = "required"', 'type = "wished_for"', "unknown type"),
        ("rules", "STU-002", "STU-001", "used more than once"),
        ("rules", "STU-002", "stu-2", "not like"),
        ("rules", "[EMH]", "(EMH", "not valid"),
        ("rules", "minimum = 0", "minimum = 101", "minimum above"),
        ("rules", 'severity = "warning"', 'severity = "mild"', "must be one of"),
        ("rules", "blocking = false", "blokcing = false", "unknown settings"),
        ("rules", "[[rules]]", "[[rules]", "not valid TOML"),
        (
            "feeds",
            'system = "simulated_sis"',
            'system = "elsewhere"',
            "unknown systems",
        ),
        (
            "feeds",
            'natural_key = ["student_id"]',
            'natural_key = ["id"]',
            "unknown key fields",
        ),
        ("feeds", '"last_name"', '"first_name"', "used more than once"),
        ("feeds", "enrollments.csv", "students.csv", "file patterns"),
        ("privacy", "min_group_size = 10", "min_group_size = 0", "at least 1"),
        ("privacy", '"subject"', '"birth_date"', "allowed as dimensions"),
        ("privacy", '"raw_payload", "student_id"', '"raw_payload"', "not prohibited"),
        (
            "metrics",
            'name = "attended_days"',
            'name = "attendance_rate"',
            "used more than once",
        ),
    ],
)
def test_invalid_config_is_rejected(tmp_path, file, old, new, complaint):
    with pytest.raises(ConfigError, match=complaint):
        edit_and_load_config(tmp_path, file, old, new)


def test_missing_config_directory_does_not_fall_back_to_defaults(tmp_path):
    with pytest.raises(ConfigError, match="does not exist"):
        load_config(tmp_path / "absent")


def test_disabled_source_system_cannot_be_selected(tmp_path):
    code_line = 'code = "simulated_sis"'
    sources = edit_and_load_config(
        tmp_path, "feeds", code_line, f"{code_line}\nenabled = false"
    ).sources
    assert [feed.dataset for feed in sources.select("all")] == [
        "attendance",
        "assessments",
    ]
    for selector in ("simulated_sis", "sis_students", "nobody"):
        with pytest.raises(RequestError):
            sources.select(selector)


def test_build_settings_require_salt_and_omit_it_from_repr():
    now = datetime.now(UTC)
    with pytest.raises(ConfigError, match="salt"):
        BuildSettings(" ", now)
    # Dummy salt, used only for testing.
    assert "pepper" not in repr(BuildSettings("pepper", now))


def test_expected_metrics_round_trip_through_json():
    metrics = ExpectedFigures.from_json(
        json.dumps(EXPECTED_METRICS | {"sender_note": "ignored"})
    )
    assert json.loads(metrics.to_json()) == EXPECTED_METRICS


@pytest.mark.parametrize(
    "change",
    [
        {"synthetic_data": False},
        {"synthetic_data": "true"},
        {"school_year": ""},
        {"instructional_days": -1},
        {"instructional_days": 1.5},
        {"metrics": {"student_count": 5}},
        {"metrics": EXPECTED_METRICS["metrics"] | {"extra": 1}},
    ],
)
def test_invalid_expected_metrics_are_rejected(change):
    with pytest.raises(ConfigError):
        ExpectedFigures.from_json(json.dumps(EXPECTED_METRICS | change))
