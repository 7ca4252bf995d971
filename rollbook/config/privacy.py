"""Privacy policy for data published from the warehouse."""

from collections.abc import Iterable
from dataclasses import dataclass

from rollbook.config.strict import require, require_known
from rollbook.errors import RequestError


@dataclass(frozen=True)
class PrivacyPolicy:
    """The small-group suppression threshold and the fields that may be exposed to dashboards."""

    min_group_size: int
    direct_identifiers: tuple[str, ...]
    prohibited_fields: tuple[str, ...]
    allowed_dimensions: tuple[str, ...]

    def __post_init__(self):
        require(self.min_group_size >= 1, "min_group_size must be at least 1")
        require_known(
            self.direct_identifiers,
            self.prohibited_fields,
            "direct identifiers are not prohibited",
        )
        conflicts = sorted(
            set(self.allowed_dimensions).intersection(self.prohibited_fields)
        )
        require(
            not conflicts, f"prohibited fields are allowed as dimensions: {conflicts}"
        )

    def check_dimensions(self, dimensions: Iterable[str]) -> None:
        """Raise ``RequestError`` if any requested dimension is not allowed."""
        disallowed = [
            name for name in dimensions if name not in self.allowed_dimensions
        ]
        if disallowed:
            raise RequestError(
                f"the privacy policy does not allow grouping by {disallowed}"
            )
