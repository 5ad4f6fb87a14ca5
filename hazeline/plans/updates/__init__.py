"""Incremental batch updates to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs.archive import ReadingArchive, WeeklyMeansTable
from hazeline.jobs.deliveries import DeliveredReadings
from hazeline.operators.revisions import build_revision_history
from hazeline.runtime.folders import work_path
from hazeline.sources.parquet import publish_table
from hazeline.sources.replay import split_into_batches
from hazeline.sources.tables import read_table

RUNS = 2


def incremental_export_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load a subset of deliveries, then all of them, and return the records of each export's current delivery."""
    deliveries = read_table(spark, tables, "export_files")
    table = DeliveredReadings(spark, work_path(spark, "output"))
    table.load(split_into_batches(deliveries, "file_id", RUNS)[0])
    table.load(deliveries)
    return table.read()


def merge_reading_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the feed into the archive in batches and return the updated archive."""
    archive = ReadingArchive(spark, work_path(spark, "output"))
    archive.create(read_table(spark, tables, "readings"))
    for batch_df in split_into_batches(
        read_table(spark, tables, "reading_feed"), "message_id", RUNS
    ):
        archive.merge(batch_df)
    return archive.read()


def refresh_weekly_means(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the stored weekly means from the feed and return the changed rows with old and new values."""
    table = WeeklyMeansTable(
        spark, work_path(spark, "output"), read_table(spark, tables, "readings")
    )
    return table.refresh(read_table(spark, tables, "reading_feed"))


def reading_revision_history(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every revision of each reading in the feed, with its validity interval."""
    history = build_revision_history(read_table(spark, tables, "reading_feed"))
    return publish_table(history, work_path(spark, "output"), "history")
