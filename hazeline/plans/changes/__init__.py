"""Week-over-week and year-over-year changes in the archive's weekly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.analyses import changes
from hazeline.jobs.reports import run_change_ranking
from hazeline.runtime.folders import work_path
from hazeline.sources.tables import read_table


def weekly_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each weekly mean's change from the county's previous weekly mean."""
    return changes.weekly_deltas(
        changes.weekly_means(read_table(spark, tables, "readings"))
    )


def yearly_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each weekly mean's change from the same week in the latest earlier year with data for it."""
    return changes.yearly_deltas(
        changes.weekly_means(read_table(spark, tables, "readings"))
    )


def yearly_change_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Run the year-over-year report for all counties, with no row limit."""
    return run_change_ranking(
        read_table(spark, tables, "readings"), work_path(spark, "output")
    )


def watchlist_top_yearly_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 25 year-over-year changes for each user's watchlist."""
    return changes.watchlist_top_changes(
        read_table(spark, tables, "readings"), read_table(spark, tables, "watchlists")
    )


def weekly_change_by_week_rule(spark: SparkSession, tables: str) -> DataFrame:
    """Return each county's largest weekly change under calendar, Sunday and ISO week numbering."""
    return changes.weekly_change_by_week_rule(read_table(spark, tables, "readings"))
