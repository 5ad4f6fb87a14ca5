"""Models fitted to the archive. They have no SQL equivalent; the tests check their accuracy instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.models import forecasts, gap_filling, profiles, season_adjustment
from hazeline.runtime.folders import work_path
from hazeline.sources.tables import read_table


def season_adjusted_county_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute county means adjusted for the months and years in which each county reported."""
    return season_adjustment.season_adjusted_means(
        read_table(spark, tables, "readings")
    )


def seasonal_profile_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster counties into four groups by seasonal AQI profile."""
    return profiles.cluster_profiles(
        read_table(spark, tables, "readings"), work_path(spark, "output")
    )


def next_week_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest one-week-ahead forecasts of weekly means against actuals from July 2020 onward."""
    return forecasts.backtest_forecast(
        read_table(spark, tables, "readings"), work_path(spark, "output")
    )


def unhealthy_week_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the predicted weekly probability of an unhealthy reading against actuals from July 2020 onward."""
    return forecasts.backtest_risk(
        read_table(spark, tables, "readings"), work_path(spark, "output")
    )


def missing_week_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Impute each county's missing weeks in 2020, along with a 10% holdout set."""
    readings = read_table(spark, tables, "readings")
    counties = read_table(spark, tables, "counties")
    return gap_filling.estimate_missing_weeks(
        readings, counties, work_path(spark, "output")
    )
