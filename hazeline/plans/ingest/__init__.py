"""Queries that convert readings between three formats: JSON exports, text and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs import extracts, ingest
from hazeline.runtime.folders import work_path
from hazeline.sources.replay import stage_export_bundles
from hazeline.sources.tables import read_table, spread


def export_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the JSON exports into the readings text format."""
    exports = stage_export_bundles(read_table(spark, tables, "export_files"))
    return ingest.ingest_exports(
        spark, exports, work_path(spark, "output"), bundled=True
    )


def load_reading_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Load the text readings into a typed table partitioned by year."""
    return ingest.load_lines(
        read_table(spark, tables, "reading_lines"), work_path(spark, "output")
    )


def consolidated_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the exports, text readings and archive into one value per county and timestamp."""
    return ingest.consolidate_readings(
        spread(read_table(spark, tables, "export_files")),
        read_table(spark, tables, "reading_lines"),
        read_table(spark, tables, "readings"),
        work_path(spark, "output"),
    )


def county_code_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve misspelled and retired county codes in the text readings to their counties."""
    inputs = (
        read_table(spark, tables, name)
        for name in ("reading_lines", "readings", "counties")
    )
    return ingest.repair_county_codes(*inputs, work_path(spark, "output"))


def readings_text_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the archive in the readings text format."""
    return extracts.export_readings_text(
        read_table(spark, tables, "readings"), work_path(spark, "output")
    )


def listed_county_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the listed counties' 2020 readings into one directory per county."""
    return extracts.extract_counties(
        read_table(spark, tables, "readings"), work_path(spark, "output")
    )


def weekly_means_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the weekly means as text in both layouts and read them back."""
    return extracts.export_weekly_means(
        read_table(spark, tables, "readings"), work_path(spark, "output")
    )
