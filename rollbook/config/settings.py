"""Parameters for a warehouse build."""

from dataclasses import dataclass, field
from datetime import datetime

from rollbook.config.strict import require


@dataclass(frozen=True)
class BuildSettings:
    """``salt`` pseudonymises personal identifiers; ``as_of`` is the reference time for freshness.

    Passing the time explicitly makes builds deterministic.
    """

    salt: str = field(repr=False)
    as_of: datetime
    chronic_absence_threshold: float = 0.1
    freshness_sla_hours: float = 24.0

    def __post_init__(self):
        require(self.salt and self.salt.strip(), "a salt is required")
        require(self.as_of.tzinfo, "the as-of time needs a time zone")
        require(
            0 <= self.chronic_absence_threshold <= 1,
            "the absence threshold is not a share",
        )
        require(self.freshness_sla_hours >= 0, "the freshness limit is negative")
