"""Business rules that differ between installations."""

from dataclasses import dataclass
from datetime import date, datetime

# Default reference time for detecting future-dated and stale data.
# It is fixed rather than read from the system clock so that reruns are deterministic.
DEFAULT_AS_OF = datetime(2025, 2, 1)


@dataclass(frozen=True)
class Settings:
    """Business rules shared by all models in a warehouse.

    Attributes:
        reporting_zone: IANA time zone whose local time is used for reporting.
        epoch_cutoff: Dates on or before this are treated as source sentinels for a missing date.
            Defaults to one day after the epoch because time zone conversion shifts midnight.
        unknown_key: Key of each dimension's unknown member. Negative to avoid colliding with real keys.
        calendar_start: First day of the date dimension.
        calendar_end: Last day of the date dimension.
        max_quantity: Quantities above this threshold are treated as corrupt.
    """

    reporting_zone: str = "Europe/Oslo"
    epoch_cutoff: date = date(1970, 1, 2)
    unknown_key: int = -1
    calendar_start: date = date(2022, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    max_quantity: int = 1_000_000

    def __post_init__(self) -> None:
        if self.unknown_key >= 0:
            raise ValueError(
                "unknown_key must be negative, or it could collide with a real key"
            )
        if self.calendar_start > self.calendar_end:
            raise ValueError("calendar_start lies after calendar_end")
