"""Data contracts for source systems and their feeds."""

import re
from dataclasses import dataclass
from typing import Literal

from rollbook.config.strict import require, require_distinct, require_known
from rollbook.errors import RequestError
from rollbook.functions.casts import DECIMAL_TYPE

ALL_SOURCES = "all"

_NAME_PATTERN = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")


@dataclass(frozen=True)
class Field:
    """A column in a feed's schema.

    An ``optional`` column may be absent from a file. A ``nullable`` column must be present, but
    may contain empty values. An empty value in any other column fails staging for the whole file.
    """

    name: str
    type: Literal["string", "integer", "decimal", "boolean", "date", "timestamp"] = (
        "string"
    )
    sensitivity: Literal[
        "direct_identifier",
        "quasi_identifier",
        "sensitive",
        "operational",
        "non_sensitive",
    ] = "sensitive"
    optional: bool = False
    nullable: bool = False
    codes: tuple[str, ...] = ()

    def __post_init__(self):
        require(
            _NAME_PATTERN.fullmatch(self.name),
            f"field {self.name!r} is not in lower snake case",
        )

    @property
    def sql_type(self) -> str:
        return {"integer": "int", "decimal": DECIMAL_TYPE}.get(self.type, self.type)


@dataclass(frozen=True)
class Feed:
    """The format, schema and target staging dataset for one type of source file."""

    name: str
    description: str
    grain: str
    system: str
    dataset: str
    file_pattern: str
    file_format: Literal["csv", "jsonl", "xlsx"]
    schema_version: str
    natural_key: tuple[str, ...]
    fields: tuple[Field, ...]

    def __post_init__(self):
        require(
            _NAME_PATTERN.fullmatch(self.dataset),
            f"dataset {self.dataset!r} is not a table name",
        )
        require_distinct(self.field_names, f"fields of {self.name}")
        require(
            self.required_columns, f"{self.name} needs a field that is not optional"
        )
        require_known(
            self.natural_key, self.field_names, f"{self.name} has unknown key fields"
        )

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        """The columns that must be present in every file."""
        return [field.name for field in self.fields if not field.optional]

    @property
    def required_values(self) -> list[str]:
        """The fields that must be non-null in every staged record."""
        return [
            field.name
            for field in self.fields
            if not (field.optional or field.nullable)
        ]


@dataclass(frozen=True)
class System:
    """A source system. Ingestion skips feeds from disabled systems."""

    code: str
    name: str
    data_category: Literal["synthetic", "public"]
    description: str | None = None
    enabled: bool = True


@dataclass(frozen=True)
class Sources:
    """All source systems and feeds, plus the filename of each delivery's manifest."""

    manifest_name: str
    systems: tuple[System, ...]
    feeds: tuple[Feed, ...]

    def __post_init__(self):
        system_codes = [system.code for system in self.systems]
        require_distinct(
            [ALL_SOURCES, *system_codes, *(feed.name for feed in self.feeds)],
            "source names",
        )
        require_distinct((feed.dataset for feed in self.feeds), "datasets")
        require_distinct((feed.file_pattern for feed in self.feeds), "file patterns")
        require_known(
            (feed.system for feed in self.feeds),
            system_codes,
            "feeds name unknown systems",
        )

    @property
    def selectors(self) -> dict[str, list[Feed]]:
        """The enabled feeds, keyed by selector: ``all``, a feed name or a system code."""
        enabled_systems = {system.code for system in self.systems if system.enabled}
        feeds_by_selector: dict[str, list[Feed]] = {}
        for feed in self.feeds:
            if feed.system in enabled_systems:
                for selector in (ALL_SOURCES, feed.name, feed.system):
                    feeds_by_selector.setdefault(selector, []).append(feed)
        return feeds_by_selector

    def select(self, selector: str) -> list[Feed]:
        """Return the enabled feeds matching ``selector``."""
        if selector not in self.selectors:
            choices = ", ".join(sorted(self.selectors))
            raise RequestError(
                f"source {selector!r} is unknown or disabled; choose from {choices}"
            )
        return self.selectors[selector]
