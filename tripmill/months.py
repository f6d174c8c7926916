"""Calendar months, the unit in which trips are published and reported."""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted as `YYYY-MM`."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"{self} is not a month")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def parse(cls, label: str) -> "Month":
        """Parse a `YYYY-MM` label."""
        first_day = date.fromisoformat(f"{label}-01")
        return cls(first_day.year, first_day.month)

    @property
    def day_count(self) -> int:
        """The number of days in the month."""
        return calendar.monthrange(self.year, self.month)[1]

    @property
    def start(self) -> date:
        """The first day of the month."""
        return date(self.year, self.month, 1)

    @property
    def end(self) -> date:
        """The first day of the next month (exclusive upper bound)."""
        return self.start + timedelta(days=self.day_count)

    @property
    def days(self) -> list[date]:
        """Every day of the month, in order."""
        return [self.start + timedelta(days=offset) for offset in range(self.day_count)]
