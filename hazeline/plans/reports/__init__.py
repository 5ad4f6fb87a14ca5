"""File-to-file report jobs that run on the stored raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.analyses import reports
from hazeline.jobs import full_run
from hazeline.jobs.reports import run_report, run_word_count
from hazeline.runtime.folders import work_path
from hazeline.sources.replay import stage_export_bundles, stage_text_files
from hazeline.sources.tables import read_table


def weekday_extremes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the weekdays with the lowest and highest mean AQI."""
    return _run_report_from_lines(spark, tables, reports.WEEKDAY_EXTREMES)


def month_extremes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the calendar months with the lowest and highest mean AQI."""
    return _run_report_from_lines(spark, tables, reports.MONTH_EXTREMES)


def cleanest_counties_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the ten counties with the lowest mean AQI in 2020."""
    return _run_report_from_lines(spark, tables, reports.CLEANEST_COUNTIES)


def most_polluted_counties_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the ten counties with the highest mean AQI in 2020."""
    return _run_report_from_lines(spark, tables, reports.MOST_POLLUTED_COUNTIES)


def largest_weekly_change_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each county's largest week-over-week increase or decrease in mean AQI."""
    return _run_report_from_lines(spark, tables, reports.LARGEST_WEEKLY_CHANGE)


def top_yearly_changes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the 25 weeks with the largest year-over-year change in the listed counties."""
    return _run_report_from_lines(spark, tables, reports.TOP_YEARLY_CHANGES)


def word_count_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each token in the text corpus."""
    input_path = stage_text_files(read_table(spark, tables, "text_lines"), "text")
    return run_word_count(spark, input_path, work_path(spark, "output"))


def exports_to_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Build the six air-quality reports from the JSON exports in one restartable run and return their lines."""
    output_path = work_path(spark, "output")
    full_run.run_all(
        spark,
        stage_export_bundles(read_table(spark, tables, "export_files")),
        output_path,
        bundled=True,
    )
    return full_run.list_reports(spark, output_path)


def _run_report_from_lines(
    spark: SparkSession, tables: str, report: reports.Report
) -> DataFrame:
    input_path = stage_text_files(read_table(spark, tables, "reading_lines"), "line")
    return run_report(spark, report, input_path, work_path(spark, "output"))
