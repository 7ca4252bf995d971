"""Governed metrics, each with a single definition used for both documentation and queries."""

from dataclasses import dataclass
from typing import Literal

from rollbook.config.strict import require_distinct
from rollbook.errors import RequestError


@dataclass(frozen=True)
class Metric:
    """A named Spark SQL aggregate that is valid at every aggregation level of its subject.

    A ``supporting`` metric, such as a rate's denominator, is queryable but not governed separately.
    """

    name: str
    description: str
    formula: str
    supporting: bool = False


@dataclass(frozen=True)
class Dimension:
    """A grouping column, derived from ``formula`` if the model has no such column."""

    name: str
    formula: str | None = None


@dataclass(frozen=True)
class Subject:
    """A group of metrics that share a warehouse model and a set of dimensions.

    They are published in ``mart``, at the grain of its key unless ``grain_columns`` overrides it.
    """

    name: str
    model: str
    mart: str
    grain: str
    refresh_expectation: str
    privacy: Literal["public", "internal", "sensitive_aggregate", "restricted"]
    dimensions: tuple[Dimension, ...]
    metrics: tuple[Metric, ...]
    grain_columns: tuple[str, ...] = ()

    def __post_init__(self):
        require_distinct(
            self.dimension_names + self.metric_names, f"names in {self.name}"
        )

    @property
    def dimension_names(self) -> list[str]:
        return [dimension.name for dimension in self.dimensions]

    @property
    def metric_names(self) -> list[str]:
        return [metric.name for metric in self.metrics]

    @property
    def governed(self) -> list[Metric]:
        return [metric for metric in self.metrics if not metric.supporting]


@dataclass(frozen=True)
class MetricCatalog:
    """All metric subjects. If several define the same metric name, the first takes precedence."""

    version: str
    subjects: tuple[Subject, ...]

    def __post_init__(self):
        require_distinct((subject.name for subject in self.subjects), "metric subjects")

    def subject_of(self, *metric_names: str) -> Subject:
        """Return the first subject that defines all of ``metric_names``."""
        for subject in self.subjects:
            if metric_names and set(metric_names) <= set(subject.metric_names):
                return subject
        raise RequestError(
            f"metrics {list(metric_names)} are unknown or don't share a subject"
        )

    def to_markdown(self) -> str:
        """Render the catalog as Markdown documentation for metric consumers."""
        lines = [
            "# Metric catalog",
            "",
            "Written by `rollbook catalog` from `metrics.toml`.",
        ]
        lines.append(f"This is version {self.version}.")
        for subject in self.subjects:
            lines += [
                "",
                f"## {subject.name}",
                "",
                f"- Model: `{subject.model}`",
                f"- Dimensions: {', '.join(f'`{name}`' for name in subject.dimension_names)}",
                f"- Published in: `{subject.mart}`",
                f"- Grain: {subject.grain}",
                f"- Refreshed: {subject.refresh_expectation}",
                f"- Privacy: {subject.privacy}",
                "",
                "| Metric | Meaning | Formula |",
                "| --- | --- | --- |",
            ]
            for metric in subject.metrics:
                formula = " ".join(metric.formula.split())
                lines.append(
                    f"| `{metric.name}` | {metric.description} | `{formula}` |"
                )
        return "\n".join(lines)
