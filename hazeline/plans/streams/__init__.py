"""Streaming jobs, run to completion on a replay of the stored inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.runtime.folders import work_path
from hazeline.sources.replay import replay_lines, replay_table
from hazeline.sources.tables import read_table
from hazeline.streaming import alerts, feed, files, readings


def stream_export_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Append the valid elements of each delivery as exports arrive."""
    job = files.ExportIngest(spark, work_path(spark, "output"))
    return job.catch_up(replay_table(spark, tables, "export_files"))


def stream_period_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Update the best and worst weekday and month as text files of readings arrive."""
    job = files.PeriodExtremes(spark, work_path(spark, "output"))
    return job.catch_up(
        replay_lines(read_table(spark, tables, "reading_lines"), "line")
    )


def stream_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Update token counts as text files arrive."""
    job = files.WordCount(spark, work_path(spark, "output"))
    return job.catch_up(replay_lines(read_table(spark, tables, "text_lines"), "text"))


def stream_county_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Update each year's ten cleanest and ten most polluted counties as readings arrive."""
    job = readings.CountyLeaderboard(spark, work_path(spark, "output"))
    return job.catch_up(replay_table(spark, tables, "readings"))


def stream_largest_weekly_change(spark: SparkSession, tables: str) -> DataFrame:
    """Track each county's largest weekly change, updating it when late readings affect past weeks."""
    job = readings.LargestWeeklyChange(spark, work_path(spark, "output"))
    return job.catch_up(replay_table(spark, tables, "readings"))


def stream_unhealthy_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize unhealthy readings at most three days apart, merging spells that a late reading bridges."""
    job = readings.UnhealthySpells(spark, work_path(spark, "output"))
    return job.catch_up(replay_table(spark, tables, "readings"))


def stream_weekly_means(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain weekly means of the feed's active readings."""
    job = feed.WeeklyMeans(spark, work_path(spark, "output"))
    return job.catch_up(replay_table(spark, tables, "reading_feed"))


def stream_current_aqi(spark: SparkSession, tables: str) -> DataFrame:
    """Track each county's latest reading that has not been withdrawn."""
    job = feed.CurrentAqi(spark, work_path(spark, "output"))
    return job.catch_up(replay_table(spark, tables, "reading_feed"))


def stream_daily_means_on_time(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily means from messages that arrived within three days, separating out late messages."""
    job = feed.DailyMeansOnTime(spark, work_path(spark, "output"))
    return job.catch_up(replay_table(spark, tables, "reading_feed"))


def stream_watchlist_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Emit one alert per watchlist, county and day on which the feed breaches the watchlist's threshold."""
    job = alerts.WatchlistAlerts(
        spark, work_path(spark, "output"), read_table(spark, tables, "watchlists")
    )
    return job.catch_up(replay_table(spark, tables, "reading_feed"))


def stream_neighbor_confirmations(spark: SparkSession, tables: str) -> DataFrame:
    """For each unhealthy message, count the adjacent counties that also had one within a day."""
    job = alerts.NeighborConfirmations(
        spark, work_path(spark, "output"), read_table(spark, tables, "counties")
    )
    return job.catch_up(replay_table(spark, tables, "reading_feed"))
