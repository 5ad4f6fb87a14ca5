"""Daily and weekly time series analyses per county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.analyses import daily, weekly
from hazeline.sources.tables import read_table


def annual_county_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute days per AQI category and the median, 90th-percentile and maximum daily AQI by county and year."""
    return daily.annual_county_summary(read_table(spark, tables, "readings"))


def unhealthy_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find streaks of consecutive days with AQI above 100."""
    return daily.unhealthy_streaks(read_table(spark, tables, "readings"))


def rolling_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily means along with trailing 7-day and 30-day means."""
    return daily.rolling_means(read_table(spark, tables, "readings"))


def reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find reporting gaps of two weeks or more, including ongoing gaps."""
    return daily.reporting_gaps(read_table(spark, tables, "readings"))


def seasonal_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Find days that deviate strongly from the county's baseline for the same month in other years."""
    return daily.seasonal_anomalies(read_table(spark, tables, "readings"))


def filled_weekly_series(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weekly means, interpolating gaps of up to four weeks."""
    return weekly.filled_weekly_series(read_table(spark, tables, "readings"))


def county_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the long-term slope of each county's weekly means, in AQI points per year."""
    return weekly.county_trends(read_table(spark, tables, "readings"))


def county_level_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Segment each weekly series at level shifts that last a year or longer."""
    return weekly.detect_level_shifts(read_table(spark, tables, "readings"))
