"""Expected control totals, supplied by data providers as JSON for warehouse reconciliation."""

import json
from dataclasses import asdict, dataclass, replace
from typing import Self

from rollbook.config.strict import build, require
from rollbook.errors import ConfigError


@dataclass(frozen=True)
class HeadlineMetrics:
    """The six control totals. Rates are null when there are no input rows."""

    student_count: float
    enrollment_count: float
    assessment_event_count: float
    attendance_rate: float | None
    chronic_absence_rate: float | None
    assessment_proficiency_rate: float | None


@dataclass(frozen=True)
class ExpectedFigures:
    synthetic_data: bool
    school_year: str | None
    instructional_days: int
    metrics: HeadlineMetrics

    def __post_init__(self):
        require(self.synthetic_data, "the expected figures are not labelled synthetic")
        require(self.instructional_days >= 0, "the expected number of days is negative")

    @classmethod
    def from_json(cls, text: str, derived: bool = False) -> Self:
        """Parse and validate a JSON document, ignoring unknown top-level keys.

        The school year may be null or blank only if the totals were ``derived`` from the feeds.
        """
        try:
            document = json.loads(text)
        except ValueError as error:
            raise ConfigError(f"the expected figures are not JSON: {error}") from error
        require(
            isinstance(document, dict), "the expected figures are not a JSON object"
        )
        known_fields = {
            name: document[name] for name in cls.__annotations__ if name in document
        }
        school_year = known_fields.get("school_year")
        if derived and "school_year" in known_fields:
            known_fields["school_year"] = "any"
        require(
            known_fields.get("school_year"), "the expected figures state no school year"
        )
        return replace(
            build(cls, known_fields, "expected figures"), school_year=school_year
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    def numbers(self) -> dict[str, float | None]:
        """Return the six metrics and the instructional day count, keyed by name."""
        return {**asdict(self.metrics), "instructional_days": self.instructional_days}
