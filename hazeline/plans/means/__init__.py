"""Queries for calendar fields and mean AQI by weekday, month, week and county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.analyses import changes, periods, rankings
from hazeline.functions.calendar import MONTH, WEEKDAY
from hazeline.sources.tables import read_table


def calendar_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the UTC date, weekday, month, year and week numbers of each reading timestamp."""
    return periods.calendar_fields(read_table(spark, tables, "readings"))


def mean_by_weekday(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean AQI of all readings by day of the week."""
    return periods.period_means(read_table(spark, tables, "readings"), WEEKDAY)


def mean_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean AQI of all readings by month of the year."""
    return periods.period_means(read_table(spark, tables, "readings"), MONTH)


def mean_by_county(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each county's mean AQI for 2020."""
    return rankings.county_means(read_table(spark, tables, "readings"))


def weekly_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean AQI by county, calendar year and week number."""
    return changes.weekly_means(read_table(spark, tables, "readings"))


def county_period_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the best and worst weekday and month for each county."""
    return periods.county_period_extremes(read_table(spark, tables, "readings"))
