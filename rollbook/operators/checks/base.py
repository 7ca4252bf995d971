"""Base classes for row-level, cross-row and run-level data quality checks."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame

type FieldsRead = list[tuple[str, Sequence[str]]]


class FeedLayout(Protocol):
    """Schema metadata for the feed being checked."""

    schema_version: str
    field_names: list[str]


class Check(ABC):
    """Base class for all checks.

    ``whole_run`` marks checks that are not tied to a single dataset. ``compares_own_rows`` marks
    checks that need the complete dataset before they can evaluate a row.
    """

    whole_run = False
    compares_own_rows = False

    def reads(self, dataset: str) -> FieldsRead:
        """Return the fields required from each dataset when checking ``dataset``."""
        return [(dataset, [])]

    @abstractmethod
    def message(self) -> Column:
        """Build the failure message from a failing row and its evidence columns."""


class RowCheck(Check):
    """Evaluates each row independently, so multiple checks share one scan with no shuffle."""

    def evidence(self, layout: FeedLayout) -> dict[str, Column]:
        """Return the derived columns used by :meth:`fails` and :meth:`message`."""
        return {}

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows and false or null otherwise."""

    def may_fail(self, layout: FeedLayout) -> Column:
        """Return a prefilter covering all failing rows. Evidence is computed only for matches."""
        return self.fails()


class SetCheck(Check):
    """Compares a row with other rows in the same run."""

    @abstractmethod
    def failing(self, df: DataFrame, datasets: Mapping[str, DataFrame]) -> DataFrame:
        """Return the failing rows of ``df``, with any evidence columns added."""


class RunCheck(Check):
    """Validates the files loaded by a run."""

    whole_run = True

    @abstractmethod
    def failing(self, runs: DataFrame, loaded_files: DataFrame) -> DataFrame:
        """Return ``run_id``, ``source_file_id``, ``original_filename`` and evidence per failure."""

    @abstractmethod
    def evaluated(self, loaded_file_count: Column) -> Column:
        """Return the number of items the check evaluates in a run."""
