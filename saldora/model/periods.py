"""Business date ranges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive range of calendar days. Iterating yields each date."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def of_day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def spanning(cls, days: Iterable[date]) -> Period:
        sorted_days = sorted(days)
        return cls(sorted_days[0], sorted_days[-1])

    @classmethod
    def for_report_date(cls, report_date: date) -> Period:
        """Return the period from the first day of the previous month through the day before the report date.

        This is exactly one calendar month only when the report date is the first of a month.
        """
        previous_month_end = report_date.replace(day=1) - ONE_DAY
        return cls(previous_month_end.replace(day=1), report_date - ONE_DAY)

    @property
    def eve(self) -> date:
        """The day before the period. Its closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    @property
    def closed_at(self) -> datetime:
        """The period's exclusive end timestamp: midnight after its last day."""
        return datetime.combine(self.last + ONE_DAY, time.min)

    def month_ends(self) -> list[date]:
        return [day for day in self if (day + ONE_DAY).day == 1]

    def split_after(self, days: Iterable[date]) -> list[Period]:
        """Split the period after each of ``days`` that falls within it."""
        ends = sorted({day for day in days if day in self} | {self.last})
        starts = [self.first, *(end + ONE_DAY for end in ends[:-1])]
        return [Period(start, end) for start, end in zip(starts, ends)]

    def months(self) -> list[Period]:
        return self.split_after(self.month_ends())

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"
