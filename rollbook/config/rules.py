"""Data quality rules, each defining a check, its scope and how failures are handled."""

import re
from dataclasses import dataclass
from typing import Literal, get_args

from rollbook.config.strict import build, require, require_distinct, require_known
from rollbook.operators.checks import CHECK_TYPES, Check

Severity = Literal["info", "warning", "error", "critical"]
SEVERITIES = get_args(Severity)

# Sentinel dataset for run-level rules, which check a run's files or the rows of all its feeds.
RUN_SCOPE = "run"

_RULE_CODE_PATTERN = re.compile(r"[A-Z]{3,4}-[0-9]{3}")


@dataclass(frozen=True)
class Rule:
    """A configured check. Violations of a ``blocking`` rule fail the run and are quarantined."""

    code: str
    name: str
    dataset: str
    type: str
    parameters: dict
    severity: Severity
    remediation: str
    blocking: bool = True
    enabled: bool = True

    def __post_init__(self):
        require(
            _RULE_CODE_PATTERN.fullmatch(self.code),
            f"rule code {self.code!r} is not like ABC-001",
        )
        require_known([self.type], CHECK_TYPES, f"{self.code} has an unknown type")
        require(
            self.check.whole_run == (self.dataset == RUN_SCOPE),
            f"{self.code}: a {self.type} rule cannot apply to dataset {self.dataset!r}",
        )

    @property
    def check(self) -> Check:
        """The check built from this rule's type and parameters."""
        return build(CHECK_TYPES[self.type], self.parameters, f"{self.code}.parameters")

    def applies_to(self, dataset: str) -> bool:
        return self.dataset in (dataset, RUN_SCOPE)


@dataclass(frozen=True)
class RuleSet:
    """All configured rules, including disabled ones."""

    rules: tuple[Rule, ...]

    def __post_init__(self):
        require_distinct((rule.code for rule in self.rules), "rule codes")
