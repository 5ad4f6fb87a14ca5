"""Registry of streaming jobs and their input sources, keyed by job name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.tables import stream_table
from hazeline.sources.text_files import stream_lines
from hazeline.streaming import alerts, feed, files, readings
from hazeline.streaming.base import StreamJob


@dataclass(frozen=True)
class StreamSpec:
    """Configuration for a streaming job.

    Attributes:
        job: factory that builds the job from a session, an output folder and the `lookups`.
        table: the input table to stream from Parquet files, or None for text files.
        lookups: the lookup tables that the job reads in full at startup.
    """

    job: Callable[..., StreamJob]
    table: str | None
    lookups: tuple[str, ...] = ()

    def source(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the job's input files as they arrive in `folder`."""
        if self.table is None:
            return stream_lines(spark, folder, files_per_batch)
        return stream_table(spark, self.table, folder, files_per_batch)


STREAMS = {
    "export_ingest": StreamSpec(files.ExportIngest, "export_files"),
    "period_extremes": StreamSpec(files.PeriodExtremes, None),
    "word_count": StreamSpec(files.WordCount, None),
    "county_leaderboard": StreamSpec(readings.CountyLeaderboard, "readings"),
    "largest_weekly_change": StreamSpec(readings.LargestWeeklyChange, "readings"),
    "unhealthy_spells": StreamSpec(readings.UnhealthySpells, "readings"),
    "weekly_means": StreamSpec(feed.WeeklyMeans, "reading_feed"),
    "current_aqi": StreamSpec(feed.CurrentAqi, "reading_feed"),
    "daily_means_on_time": StreamSpec(feed.DailyMeansOnTime, "reading_feed"),
    "watchlist_alerts": StreamSpec(
        alerts.WatchlistAlerts, "reading_feed", ("watchlists",)
    ),
    "neighbor_confirmations": StreamSpec(
        alerts.NeighborConfirmations, "reading_feed", ("counties",)
    ),
}
