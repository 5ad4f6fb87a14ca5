"""Queries that measure the uncertainty of the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.analyses import certainty
from hazeline.sources.tables import read_table


def county_mean_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute confidence intervals for the 2020 county means used in the rankings."""
    return certainty.county_mean_intervals(read_table(spark, tables, "readings"))


def weekend_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each county's AQI difference between weekends and weekdays of the same week."""
    return certainty.weekend_effect(read_table(spark, tables, "readings"))


def ranking_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """Compare both 2020 top-ten rankings by position, before and after applying the feed's corrections."""
    readings = read_table(spark, tables, "readings")
    messages = read_table(spark, tables, "reading_feed")
    return certainty.ranking_restatements(readings, messages)
