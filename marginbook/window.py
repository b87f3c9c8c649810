"""Lookback window for reports."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from typing import Any, Self

DEFAULT_DAYS = 90


def today() -> date:
    """Return the current date in UTC, the time zone of all order timestamps."""
    return datetime.now(UTC).date()


def cutoff_date(as_of: date, days: int) -> date:
    """Return the start date of the lookback window, `days` days before `as_of`."""
    if days < 0:
        raise ValueError(f"days must not be negative, got {days}")
    return as_of - timedelta(days=days)


@dataclass(frozen=True)
class ReportWindow:
    """A lookback window that starts at midnight `days` days before `as_of`, inclusive.

    `as_of` only anchors the cutoff so that runs are reproducible. It is not an upper bound:
    future-dated orders are included.
    """

    as_of: date = field(default_factory=today)
    days: int = DEFAULT_DAYS

    def __post_init__(self) -> None:
        cutoff_date(self.as_of, self.days)

    @property
    def cutoff(self) -> date:
        return cutoff_date(self.as_of, self.days)

    def to_json(self) -> dict[str, Any]:
        return {"as_of": self.as_of.isoformat(), "days": self.days}

    @classmethod
    def from_json(cls, fields: dict[str, Any]) -> Self:
        return cls(date.fromisoformat(fields["as_of"]), fields["days"])
