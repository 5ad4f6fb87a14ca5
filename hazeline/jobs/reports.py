"""Jobs that generate reports from text files.

The `report` output holds the formatted lines, which are in order when its files are sorted by name.
Each job fails if the output folder already exists, unless `replace` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.analyses import changes, words
from hazeline.analyses.reports import Report
from hazeline.functions.calendar import CALENDAR_WEEKS, WeekRule
from hazeline.functions.text import format_report_line
from hazeline.operators.totals import with_mean
from hazeline.sources.parquet import quarantine, write_table
from hazeline.sources.reading_lines import read_reading_lines, tally_lines
from hazeline.sources.text_files import Paths, read_lines, write_lines
from hazeline.sources.versions import Version, publish
from hazeline.sources.weekly_lines import write_weekly_means


def run_report(
    spark: SparkSession,
    report: Report,
    input_paths: Paths,
    output_path: str,
    *,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Run an air-quality report in a single scan of the readings text files and return its typed rows.

    Besides `report`, this writes the same rows as Parquet to `table`, malformed lines to
    `quarantine` and, for the two change reports, the `weekly_means` text folder. If `strict`, a
    malformed line fails the job after the quarantine is written, and no report is published.
    """
    with (
        publish(spark, output_path, replace=replace) as version,
        tally_lines(
            read_reading_lines(spark, input_paths), report.grain(), report.keeps()
        ) as (totals, malformed),
    ):
        quarantine(malformed, version, strict=strict)
        return write_report(report, totals, version)


def write_report(report: Report, totals: DataFrame, version: Version) -> DataFrame:
    """Write a report's output folders from its totals and return its typed rows."""
    if report.weekly_layout:
        write_weekly_means(
            with_mean(totals), version.folder("weekly_means"), report.weekly_layout
        )
    rows = write_table(report.rows(totals), version.folder("table"))
    write_lines(report.in_order(rows), report.line(), version.folder("report"))
    return rows


def run_word_count(
    spark: SparkSession, input_paths: Paths, output_path: str, *, replace: bool = False
) -> DataFrame:
    """Count the tokens in text files, write tab-separated (word, n) lines in byte order, and return the written rows."""
    with publish(spark, output_path, replace=replace) as version:
        counts = words.word_counts(
            read_lines(spark, input_paths).withColumnRenamed("line", "text")
        )
        write_lines(
            counts.orderBy("word"),
            format_report_line("word", "n"),
            version.folder("report"),
        )
    written = read_lines(spark, version.folder("report")).select(
        F.split("line", "\t").alias("fields")
    )
    return written.selectExpr("fields[0] AS word", "bigint(fields[1]) AS n")


def run_change_ranking(
    readings: DataFrame,
    output_path: str,
    *,
    rule: WeekRule = CALENDAR_WEEKS,
    replace: bool = False,
) -> DataFrame:
    """Write a ranked report of the largest year-over-year change for each county and week number."""
    with publish(readings.sparkSession, output_path, replace=replace) as version:
        ranked = changes.rank_all_changes(
            changes.largest_yearly_changes(changes.weekly_means(readings, rule))
        )
        write_lines(ranked, F.col("line"), version.folder("report"))
    return ranked
