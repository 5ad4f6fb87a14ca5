"""Data quality and coverage queries for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.analyses import quality, summaries
from hazeline.operators.filters import filter_valid_rows
from hazeline.runtime.folders import work_path
from hazeline.sources.exports import parse_exports
from hazeline.sources.parquet import publish_table
from hazeline.sources.tables import read_table, spread, with_row_ids


def rejected_reading_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the malformed reading lines with their source files and rejection reasons."""
    return quality.rejected_lines(read_table(spark, tables, "reading_lines"))


def export_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report each delivered export's status, its valid elements and their coverage."""
    return quality.audit_exports(spread(read_table(spark, tables, "export_files")))


def readings_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the archive by county code for data quality issues that would distort a report."""
    return quality.quality_profile(
        read_table(spark, tables, "readings"), read_table(spark, tables, "counties")
    )


def feed_delay_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Report the feed's daily message volume, redeliveries and latency."""
    return quality.feed_delay_profile(read_table(spark, tables, "reading_feed"))


def export_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the exports against the archive for each county."""
    exported_readings = filter_valid_rows(
        parse_exports(spread(read_table(spark, tables, "export_files")))
    )
    return quality.reconcile(exported_readings, read_table(spark, tables, "readings"))


def approx_monitoring_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct monitored counties and county-days by month, year and overall from stored monthly sketches."""
    sketches = summaries.monthly_coverage_sketches(
        read_table(spark, tables, "readings")
    )
    return summaries.estimate_coverage(
        publish_table(sketches, work_path(spark, "output"), "sketches")
    )


def stratified_reading_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Sample 20 random readings per county and year, with sampling weights."""
    return summaries.sample_readings(
        with_row_ids(read_table(spark, tables, "readings"))
    )
