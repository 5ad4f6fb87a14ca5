"""Queries that compare counties within and across states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.analyses import rankings, states
from hazeline.sources.tables import read_table


def state_county_rankings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten cleanest and ten most polluted counties per state and year."""
    return rankings.state_county_rankings(*_read_readings_and_counties(spark, tables))


def county_rank_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all counties in each year and compute their change in rank."""
    return rankings.county_rank_changes(read_table(spark, tables, "readings"))


def state_period_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up AQI by state, year and month, with subtotals."""
    return states.state_period_rollup(*_read_readings_and_counties(spark, tables))


def population_weighted_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the population-weighted mean AQI per state and year."""
    return states.population_weighted_means(*_read_readings_and_counties(spark, tables))


def unhealthy_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Compute person-days of exposure to unhealthy air per state and year."""
    return states.unhealthy_exposure(*_read_readings_and_counties(spark, tables))


def approx_aqi_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the median, 90th and 99th percentile AQI per state and year."""
    return states.aqi_percentiles(*_read_readings_and_counties(spark, tables))


def _read_readings_and_counties(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "readings"), read_table(spark, tables, "counties")
