"""Column expressions for weeks, months and fiscal years, so fact tables need no join to a date dimension."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    concat,
    concat_ws,
    date_sub,
    lit,
    lpad,
    monthname,
    pmod,
    sequence,
    trunc,
    weekday,
)

from tillmart.functions.columns import as_column, reusable

# English month abbreviations, as used in the headers of the budget sheet and of wide reports.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


@reusable
def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


@reusable
def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def day_of_week_no(day: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


@reusable
def month_label(day: Column | str) -> Column:
    """Format the month as a label, e.g. ``Mar 2024``."""
    return concat_ws(" ", monthname(day), F.year(day))


def period_last_day(start_date: Column | str, months: Column | int) -> Column:
    """Return the last day of the period that begins on ``start_date`` and spans ``months`` months."""
    return date_sub(add_months(start_date, months), 1)


def months_after(start_date: date, months: int) -> date:
    """Return the first day of the month that is ``months`` after ``start_date``. The offset may be negative."""
    years, month = divmod(start_date.month - 1 + months, 12)
    return date(start_date.year + years, month + 1, 1)


def months_in_range(start: date, end: date) -> list[date]:
    """Return the first day of every month that overlaps the inclusive date range."""
    return [
        months_after(start, n)
        for n in range(12 * (end.year - start.year) + end.month - start.month + 1)
    ]


@dataclass(frozen=True)
class FiscalCalendar:
    """A calendar of consecutive full fiscal years, each named after the calendar year in which it ends."""

    first_day: date
    years: int

    def __post_init__(self) -> None:
        if self.first_day.day != 1 or self.years < 1:
            raise ValueError(
                "a calendar starts on the first of a month and spans at least one year"
            )

    @property
    def last_day(self) -> date:
        return self.first_day.replace(
            year=self.first_day.year + self.years
        ) - timedelta(days=1)

    @property
    def month_names(self) -> tuple[str, ...]:
        """The month abbreviations in fiscal order."""
        offset = self.first_day.month - 1
        return MONTH_NAMES[offset:] + MONTH_NAMES[:offset]

    @reusable
    def contains(self, day: Column | str) -> Column:
        return as_column(day).between(self.first_day, self.last_day)

    def days(self) -> Column:
        """Return an array of every date in the calendar."""
        return sequence(lit(self.first_day), lit(self.last_day))

    @reusable
    def month_no(self, day: Column | str) -> Column:
        """Return the fiscal month number, from 1 to 12."""
        return self._months_into_year(day) + 1

    @reusable
    def period_start(self, day: Column | str, months: Column | int) -> Column:
        """Truncate ``day`` to the start of its fiscal year (12 months), half (6), quarter (3) or month (1)."""
        return add_months(month_start(day), -(self._months_into_year(day) % months))

    def year_no(self, day: Column | str) -> Column:
        return F.year(add_months(day, (13 - self.first_day.month) % 12))

    @reusable
    def year(self, day: Column | str) -> Column:
        """Format the fiscal year as a label, e.g. ``FY26``."""
        return concat(lit("FY"), lpad((self.year_no(day) % 100).cast("string"), 2, "0"))

    @reusable
    def half(self, day: Column | str) -> Column:
        return self._part_of_year("H", day, 6)

    @reusable
    def quarter(self, day: Column | str) -> Column:
        return self._part_of_year("Q", day, 3)

    def _part_of_year(self, prefix: str, day: Column | str, months: int) -> Column:
        return concat(lit(prefix), ceil(self.month_no(day) / months).cast("string"))

    def _months_into_year(self, day: Column | str) -> Column:
        return pmod(F.month(day) - self.first_day.month, lit(12))
