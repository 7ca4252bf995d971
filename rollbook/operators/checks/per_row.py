"""Row-level checks that evaluate each row independently."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, format_string, lit

from rollbook.errors import ConfigError
from rollbook.functions.numbers import decimal_literal
from rollbook.functions.payloads import may_have_undeclared_keys, undeclared_keys
from rollbook.functions.text import is_not_blank, matches_fully
from rollbook.operators.checks.base import FieldsRead, FeedLayout, RowCheck


@dataclass(frozen=True)
class _FieldCheck(RowCheck):
    field: str

    def reads(self, dataset: str) -> FieldsRead:
        return [(dataset, [self.field])]

    def _text(self) -> Column:
        return col(self.field).cast("string")

    def _complaint(self, reason: str) -> Column:
        return format_string(f"{self.field} '%s' %s", self._text(), lit(reason))


@dataclass(frozen=True)
class Required(_FieldCheck):
    """Requires the field to be neither null nor blank."""

    def fails(self) -> Column:
        return ~is_not_blank(self.field)

    def message(self) -> Column:
        return lit(f"{self.field} is empty")


@dataclass(frozen=True)
class Pattern(_FieldCheck):
    """Requires the entire value to match a regular expression. Nulls fail."""

    pattern: str

    def __post_init__(self):
        try:
            re.compile(self.pattern)
        except re.error as error:
            raise ConfigError(
                f"pattern {self.pattern!r} is not valid: {error}"
            ) from error

    def fails(self) -> Column:
        return ~matches_fully(self._text(), self.pattern).eqNullSafe(True)

    def message(self) -> Column:
        return self._complaint(f"does not match {self.pattern}")


@dataclass(frozen=True)
class AcceptedValues(_FieldCheck):
    """Requires the value to exactly match one of the accepted strings. Nulls fail."""

    values: tuple[str, ...]

    def fails(self) -> Column:
        return ~self._text().isin(*self.values).eqNullSafe(True)

    def message(self) -> Column:
        return self._complaint("is not an accepted code")


@dataclass(frozen=True)
class Maximum(_FieldCheck):
    """Requires the value to be at most ``maximum``. Nulls pass."""

    maximum: float

    def fails(self) -> Column:
        return col(self.field) > decimal_literal(self.maximum)

    def message(self) -> Column:
        return self._complaint(f"is above {self.maximum}")


@dataclass(frozen=True)
class Range(_FieldCheck):
    """Requires the value to be between ``minimum`` and ``maximum``, inclusive. Nulls fail."""

    minimum: float
    maximum: float

    def __post_init__(self):
        if self.minimum > self.maximum:
            raise ConfigError(
                f"the range of {self.field} has its minimum above its maximum"
            )

    def fails(self) -> Column:
        in_range = col(self.field).between(
            decimal_literal(self.minimum), decimal_literal(self.maximum)
        )
        return ~in_range.eqNullSafe(True)

    def message(self) -> Column:
        return self._complaint(f"is not between {self.minimum} and {self.maximum}")


@dataclass(frozen=True)
class DateOrder(RowCheck):
    """Requires the end date to be on or after the start date. Open-ended periods pass."""

    start: str
    end: str

    def reads(self, dataset: str) -> FieldsRead:
        return [(dataset, [self.start, self.end])]

    def fails(self) -> Column:
        return col(self.start) > col(self.end)

    def message(self) -> Column:
        return concat_ws(
            " ", lit("begins on"), self.start, lit("but ends on"), self.end
        )


@dataclass(frozen=True)
class PositiveParameter(RowCheck):
    """Requires a config parameter to be positive. Otherwise, every row that depends on it fails."""

    name: str
    value: float

    def fails(self) -> Column:
        return lit(self.value <= 0)

    def message(self) -> Column:
        return lit(f"{self.name} is configured as {self.value}")


@dataclass(frozen=True)
class KnownSchema(RowCheck):
    """Requires the feed's schema version and, optionally, no undeclared source fields."""

    undeclared_fields: bool

    whole_run = True

    def evidence(self, layout: FeedLayout) -> dict[str, Column]:
        return {
            "wrong_version": self._wrong_version(layout),
            "unknown_fields": undeclared_keys(col("raw_payload"), layout.field_names),
        }

    def fails(self) -> Column:
        if not self.undeclared_fields:
            return col("wrong_version")
        return expr("wrong_version OR size(unknown_fields) > 0")

    def may_fail(self, layout: FeedLayout) -> Column:
        if not self.undeclared_fields:
            return self._wrong_version(layout)
        may_have_unknown_fields = may_have_undeclared_keys(
            col("raw_payload"), layout.field_names
        )
        return self._wrong_version(layout) | may_have_unknown_fields

    def message(self) -> Column:
        return expr("""concat_ws('; ',
                if(wrong_version, 'unknown schema version ' || source_schema_version, NULL),
                if(size(unknown_fields) > 0,
                   'undeclared fields: ' || array_join(unknown_fields, ', '), NULL))""")

    @staticmethod
    def _wrong_version(layout: FeedLayout) -> Column:
        return ~col("source_schema_version").eqNullSafe(layout.schema_version)
