"""The six standard air-quality reports.

Each report defines a filter on the readings, an aggregation grain, a transformation from totals to
result rows, and an output line format. `Report.compute` runs a report on typed readings, and
`hazeline.jobs.reports` runs it end to end, from text files to written output.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.analyses import changes, periods, rankings
from hazeline.defaults import LISTED_COUNTIES, REPORT_YEAR, TOP_CHANGES, TOP_COUNTIES
from hazeline.functions.calendar import (
    CALENDAR_WEEKS,
    MONTH,
    WEEKDAY,
    Cycle,
    WeekRule,
    utc_date,
    year_and_week,
)
from hazeline.functions.text import format_report_line
from hazeline.operators.filters import TimeRange, drop_null_rows, is_listed
from hazeline.operators.ranking import number_rows, top_k
from hazeline.operators.totals import totals_by, with_mean


@dataclass(frozen=True)
class Report(ABC):
    """Base class for a report and its parameters. Use `dataclasses.replace` to customize a standard report."""

    name: str

    # Output layout of the underlying weekly means, which the job also writes. None if the report has none.
    weekly_layout: ClassVar[str | None] = None

    def compute(self, readings: DataFrame) -> DataFrame:
        """Compute the report's rows from typed readings."""
        return self.rows(
            totals_by(drop_null_rows(readings).where(self.keeps()), *self.grain())
        )

    def keeps(self) -> Column:
        """Return the filter predicate that selects the report's readings."""
        return F.lit(True)

    @abstractmethod
    def grain(self) -> list[Column]:
        """Return the grouping keys for the totals. They must depend only on a reading's county and UTC date."""

    @abstractmethod
    def rows(self, totals: DataFrame) -> DataFrame:
        """Build the typed result rows from the totals."""

    @abstractmethod
    def in_order(self, report_df: DataFrame) -> DataFrame:
        """Sort the result rows for output."""

    @abstractmethod
    def line(self) -> Column:
        """Return the expression that formats a result row as an output line."""

    @abstractmethod
    def entries(self, report_df: DataFrame) -> DataFrame:
        """Project the result rows to the columns shared by all reports: one-based position, item, value."""


@dataclass(frozen=True)
class PeriodExtremes(Report):
    """Report of the weekday or month with the lowest mean AQI, followed by the one with the highest."""

    cycle: Cycle
    lowest_label: str
    highest_label: str

    def grain(self) -> list[Column]:
        return [self.cycle.number(utc_date()).alias("period")]

    def rows(self, totals: DataFrame) -> DataFrame:
        extremes = periods.period_extremes(
            totals.withColumn("period", self.cycle.name(F.col("period")))
        )
        label = F.when(F.col("extreme") == "lowest", self.lowest_label).otherwise(
            self.highest_label
        )
        return extremes.select(
            "extreme", "period", "mean_aqi", F.concat(label, "period").alias("label")
        )

    def in_order(self, report_df: DataFrame) -> DataFrame:
        return report_df.orderBy(F.col("extreme") == "highest").limit(2)

    def line(self) -> Column:
        return format_report_line("label", "mean_aqi")

    def entries(self, report_df: DataFrame) -> DataFrame:
        return report_df.select(
            F.when(F.col("extreme") == "lowest", 1).otherwise(2), "period", "mean_aqi"
        )


@dataclass(frozen=True)
class CountyRanking(Report):
    """Report of the `k` 'cleanest' or 'most_polluted' counties in a time range."""

    side: str
    period: TimeRange = REPORT_YEAR
    k: int = TOP_COUNTIES

    def keeps(self) -> Column:
        return self.period.holds()

    def grain(self) -> list[Column]:
        return [F.col("county")]

    def rows(self, totals: DataFrame) -> DataFrame:
        ranked = top_k(with_mean(totals), rankings.side_order(self.side), self.k)
        return ranked.select("position", "county", "mean_aqi")

    def in_order(self, report_df: DataFrame) -> DataFrame:
        return report_df.orderBy("position").limit(self.k)

    def line(self) -> Column:
        return format_report_line("county", "mean_aqi")

    def entries(self, report_df: DataFrame) -> DataFrame:
        return report_df.select("position", "county", "mean_aqi")


@dataclass(frozen=True)
class LargestWeeklyChange(Report):
    """Report of each county's largest-magnitude signed change between successive weekly means."""

    rule: WeekRule = CALENDAR_WEEKS

    weekly_layout = "county_first"

    def grain(self) -> list[Column]:
        return [F.col("county"), *year_and_week(self.rule)]

    def rows(self, totals: DataFrame) -> DataFrame:
        return changes.largest_weekly_change(with_mean(totals)).select(
            "county", "max_change"
        )

    def in_order(self, report_df: DataFrame) -> DataFrame:
        return report_df.orderBy("county")

    def line(self) -> Column:
        return format_report_line("county", "max_change")

    def entries(self, report_df: DataFrame) -> DataFrame:
        return number_rows(report_df, [F.asc("county")]).select(
            "position", "county", "max_change"
        )


@dataclass(frozen=True)
class TopYearlyChanges(Report):
    """Report of the `k` largest year-over-year changes in weekly mean AQI among the listed counties."""

    counties: Sequence[str] = LISTED_COUNTIES
    k: int = TOP_CHANGES
    rule: WeekRule = CALENDAR_WEEKS

    weekly_layout = "year_first"

    def keeps(self) -> Column:
        return is_listed(self.counties)

    def grain(self) -> list[Column]:
        return [F.col("county"), *year_and_week(self.rule)]

    def rows(self, totals: DataFrame) -> DataFrame:
        return changes.top_changes(
            changes.largest_yearly_changes(with_mean(totals)), self.k
        )

    def in_order(self, report_df: DataFrame) -> DataFrame:
        return report_df.orderBy("rank").limit(self.k)

    def line(self) -> Column:
        return changes.format_change_line()

    def entries(self, report_df: DataFrame) -> DataFrame:
        return report_df.select(F.col("rank") + 1, changes.change_key(), "abs_change")


# Labels are written verbatim, including the capital D in "Highest Day".
WEEKDAY_EXTREMES = PeriodExtremes(
    "weekday_extremes_report", WEEKDAY, "Lowest day: ", "Highest Day: "
)
MONTH_EXTREMES = PeriodExtremes("month_extremes_report", MONTH, "Lowest: ", "Highest: ")
CLEANEST_COUNTIES = CountyRanking("cleanest_counties_report", "cleanest")
MOST_POLLUTED_COUNTIES = CountyRanking("most_polluted_counties_report", "most_polluted")
LARGEST_WEEKLY_CHANGE = LargestWeeklyChange("largest_weekly_change_report")
TOP_YEARLY_CHANGES = TopYearlyChanges("top_yearly_changes_report")

STANDARD_REPORTS = (
    WEEKDAY_EXTREMES,
    MONTH_EXTREMES,
    CLEANEST_COUNTIES,
    MOST_POLLUTED_COUNTIES,
    LARGEST_WEEKLY_CHANGE,
    TOP_YEARLY_CHANGES,
)
