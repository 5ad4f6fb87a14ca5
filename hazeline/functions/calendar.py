"""UTC calendar fields derived from reading times.

Dates are computed directly from epoch milliseconds without casting to a timestamp, so results are
independent of the session time zone and locale. Times are expected to fall in the years
1900 to 2100. This bounds each series at about 73,400 days, 10,500 weeks or 2,400 months,
which keeps window functions over daily, weekly or monthly totals safe even when data is skewed by county.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Supported time range: the years 1900 to 2100.
MIN_EPOCH_MS = -2_208_988_800_000
MAX_EPOCH_MS = 4_133_980_799_999
TIME_OUT_OF_RANGE = "time_off_calendar"

# Period names used in reports, ordered to match Spark's dayofweek and month.
WEEKDAYS = (
    "SUNDAY",
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
)
MONTHS = (
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
)


def is_supported_time(time_col: str = "epoch_ms") -> Column:
    """Check whether a time is in the supported range. This catches values given in micro- or nanoseconds."""
    return F.col(time_col).between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def time_bucket(width_ms: int, time_col: str = "epoch_ms") -> Column:
    """Return the index of the `width_ms`-wide bucket containing a time. Indexes are negative before 1970."""
    return F.expr(f"floor({time_col} / {width_ms})")


def utc_date(time_col: str = "epoch_ms") -> Column:
    """Convert epoch milliseconds to a UTC date; -1 maps to 1969-12-31."""
    return F.date_from_unix_date(time_bucket(DAY_MS, time_col).cast("int"))


def utc_year(time_col: str = "epoch_ms") -> Column:
    """Extract the UTC calendar year from epoch milliseconds."""
    return F.year(utc_date(time_col))


@dataclass(frozen=True)
class Cycle:
    """A cyclical calendar field, such as weekday or month, for aggregating across years.

    Jobs group by `number`, which is cheaper, and look up `name` after aggregation.
    """

    unit: str
    field: str
    names: Sequence[str]

    def number(self, day: Column) -> Column:
        """Return the 1-based period number of a date."""
        return F.date_part(F.lit(self.field), day)

    def name(self, number: Column) -> Column:
        """Return the full uppercase English name for a period number."""
        return F.elt(number, *map(F.lit, self.names))


WEEKDAY = Cycle("weekday", "DAYOFWEEK", WEEKDAYS)
MONTH = Cycle("month", "MONTH", MONTHS)
CYCLES = (WEEKDAY, MONTH)


@dataclass(frozen=True)
class WeekRule:
    """A week-numbering convention that maps dates to a year and week number.

    Attributes:
        first_day: the first day of the week, from Sunday = 1 to Saturday = 7.
        min_days: the minimum number of days of the new year in week 1.
        calendar_year: pair the week number with the calendar year instead of the week-based year.
            The last days of December can then share (year, week 1) with the preceding January.
    """

    first_day: int = 1
    min_days: int = 1
    calendar_year: bool = False

    def __post_init__(self) -> None:
        if not (1 <= self.first_day <= 7 and 1 <= self.min_days <= 7):
            raise ValueError("first_day and min_days must lie between 1 and 7")

    def start(self, day: Column) -> Column:
        """Return the start date of the week containing `day`."""
        return F.date_sub(day, F.pmod(F.dayofweek(day) - self.first_day, F.lit(7)))

    def week(self, day: Column) -> Column:
        """Return the week number of a date, from 1 to 53."""
        return F.ceil(F.dayofyear(self._deciding_day(day)) / 7).cast("int")

    def year(self, day: Column) -> Column:
        """Return a date's week-based year, or its calendar year if `calendar_year` is set."""
        return F.year(day if self.calendar_year else self._deciding_day(day))

    def _deciding_day(self, day: Column) -> Column:
        """Return the anchor date that determines the week-based year, such as Thursday for ISO weeks."""
        return F.date_add(self.start(day), 7 - self.min_days)


# The reports use CALENDAR_WEEKS: 28 December 2020 is averaged with 1 to 4 January 2020.
CALENDAR_WEEKS = WeekRule(calendar_year=True)
SUNDAY_WEEKS = WeekRule()
ISO_WEEKS = WeekRule(first_day=2, min_days=4)
WEEK_RULES = {"calendar": CALENDAR_WEEKS, "sunday": SUNDAY_WEEKS, "iso": ISO_WEEKS}


def year_and_week(
    rule: WeekRule = CALENDAR_WEEKS, time_col: str = "epoch_ms"
) -> list[Column]:
    """Derive the `year` and `week` columns from epoch milliseconds."""
    day = utc_date(time_col)
    return [rule.year(day).alias("year"), rule.week(day).alias("week")]


def week_start(time_col: str = "epoch_ms") -> Column:
    """Return the Sunday that starts the week containing a time. Weeks are not split at year boundaries."""
    return SUNDAY_WEEKS.start(utc_date(time_col))
