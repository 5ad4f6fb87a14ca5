"""CLI commands. Keyword-only parameters become options, and the first line of a docstring is the help text."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hazeline.cli.options import REPORTS
from hazeline.defaults import LISTED_COUNTIES, REPORT_YEAR
from hazeline.errors import UsageError
from hazeline.functions.calendar import CALENDAR_WEEKS, WeekRule
from hazeline.jobs import archive, extracts, full_run, reports
from hazeline.jobs.deliveries import DeliveredReadings
from hazeline.jobs.ingest import ingest_exports, load_lines
from hazeline.operators.filters import TimeRange
from hazeline.plans.catalog import get_all_queries
from hazeline.sources.parquet import write_table
from hazeline.sources.reading_lines import read_reading_lines
from hazeline.sources.tables import read_with_schema, read_table
from hazeline.sources.versions import current_folder, publish
from hazeline.streaming.catalog import STREAMS


def ingest(
    spark: SparkSession, exports: list[str], output: str, *, bundled: bool, strict: bool
) -> None:
    """Flatten JSON exports into text-format readings."""
    ingest_exports(spark, exports, output, bundled=bundled, strict=strict)


def report(
    spark: SparkSession,
    report: str,
    inputs: list[str],
    output: str,
    *,
    strict: bool,
    replace: bool,
    k: int | None,
    period: TimeRange | None,
    counties: Sequence[str] | None,
    rule: WeekRule | None,
) -> None:
    """Write one of the six air-quality reports from text-format readings."""
    options = {"k": k, "period": period, "counties": counties, "rule": rule}
    overrides = {name: value for name, value in options.items() if value is not None}
    for name in overrides:
        if not hasattr(REPORTS[report], name):
            raise UsageError(f"--{name} does not apply to {report}")
    configured_report = dataclasses.replace(REPORTS[report], **overrides)
    reports.run_report(
        spark, configured_report, inputs, output, strict=strict, replace=replace
    )


def all_reports(
    spark: SparkSession,
    exports: list[str],
    output: str,
    *,
    bundled: bool,
    strict: bool,
    replace: bool,
) -> None:
    """Ingest JSON exports and write all six reports. Rerun to resume an interrupted run."""
    full_run.run_all(
        spark, exports, output, bundled=bundled, strict=strict, replace=replace
    )


def word_count(
    spark: SparkSession, inputs: list[str], output: str, *, replace: bool
) -> None:
    """Count the tokens of text files."""
    reports.run_word_count(spark, inputs, output, replace=replace)


def load(spark: SparkSession, inputs: list[str], output: str, *, strict: bool) -> None:
    """Load text-format readings into a typed table, partitioned by year."""
    load_lines(read_reading_lines(spark, inputs), output, strict=strict)


def export_text(
    spark: SparkSession, readings: str, output: str, *, strict: bool
) -> None:
    """Export a typed readings table as text."""
    extracts.export_readings_text(
        read_with_schema(spark, "readings", readings), output, strict=strict
    )


def export_weeks(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    replace: bool,
    rule: WeekRule = CALENDAR_WEEKS,
) -> None:
    """Export weekly means as text, in both layouts."""
    extracts.export_weekly_means(
        read_with_schema(spark, "readings", readings),
        output,
        rule=rule,
        replace=replace,
    )


def extract(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    counties: Sequence[str] = LISTED_COUNTIES,
    period: TimeRange = REPORT_YEAR,
) -> None:
    """Extract readings for the given counties and time range, partitioned by county."""
    extracts.extract_counties(
        read_with_schema(spark, "readings", readings), output, counties, period
    )


def rank_changes(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    replace: bool,
    rule: WeekRule = CALENDAR_WEEKS,
) -> None:
    """Write the year-over-year report for all counties, with no row limit."""
    reports.run_change_ranking(
        read_with_schema(spark, "readings", readings),
        output,
        rule=rule,
        replace=replace,
    )


def load_deliveries(spark: SparkSession, deliveries: str, output: str) -> None:
    """Load unprocessed export deliveries. A redelivered file replaces its earlier records."""
    DeliveredReadings(spark, output).load(
        read_with_schema(spark, "export_files", deliveries)
    )


def merge_feed(
    spark: SparkSession, readings: str, messages: str, output: str, *, compact: bool
) -> None:
    """Merge feed messages into the archive, initializing it from the readings on the first run."""
    table = archive.ReadingArchive(spark, output)
    table.create(read_with_schema(spark, "readings", readings))
    table.merge(read_with_schema(spark, "reading_feed", messages))
    if compact:
        table.compact()


def refresh_weeks(
    spark: SparkSession,
    readings: str,
    messages: str,
    output: str,
    *,
    rule: WeekRule = CALENDAR_WEEKS,
) -> None:
    """Incrementally refresh the stored weekly means of the readings from feed messages."""
    table = archive.WeeklyMeansTable(
        spark, output, read_with_schema(spark, "readings", readings), rule
    )
    table.refresh(read_with_schema(spark, "reading_feed", messages))


def stream(
    spark: SparkSession,
    stream: str,
    arrivals: str,
    output: str,
    *,
    tables: str | None,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    """Start or resume a streaming job."""
    spec = STREAMS[stream]
    if spec.lookups and not tables:
        raise UsageError(
            f"{stream} needs --tables to find {' and '.join(spec.lookups)}"
        )
    job = spec.job(
        spark, output, *(read_table(spark, tables, name) for name in spec.lookups)
    )
    job.start(spec.source(spark, arrivals, files_per_batch), every).awaitTermination()


def query(
    spark: SparkSession, query: str, tables: str, *, output: str | None, replace: bool
) -> None:
    """Run a named query and show its first rows, or write all rows to the table 'result'."""
    if output is None:
        get_all_queries()[query](spark, tables).show(truncate=False)
        return
    with publish(spark, output, replace=replace) as version:
        write_table(get_all_queries()[query](spark, tables), version.folder("result"))


def queries() -> None:
    """List the named queries."""
    for name, query_fn in get_all_queries().items():
        print(f"{name:<32}{query_fn.__doc__}")


def where(spark: SparkSession, output: str, result: str) -> None:
    """Print the path to the current version of a job's result."""
    print(current_folder(spark, output, result))


COMMANDS = (
    ingest,
    report,
    all_reports,
    word_count,
    load,
    export_text,
    export_weeks,
    extract,
    rank_changes,
    load_deliveries,
    merge_feed,
    refresh_weeks,
    stream,
    query,
    queries,
    where,
)
