"""A restartable end-to-end job that ingests JSON exports and writes all reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.analyses.reports import STANDARD_REPORTS, Report
from hazeline.functions.calendar import TIME_OUT_OF_RANGE, is_supported_time, utc_date
from hazeline.functions.text import format_csv_line
from hazeline.jobs.ingest import write_ingested
from hazeline.jobs.reports import write_report
from hazeline.operators.filters import READING_COLUMNS
from hazeline.operators.totals import count_and_sum, merge_totals
from hazeline.runtime.folders import join_path
from hazeline.runtime.lineage import materialize
from hazeline.sources.exports import read_elements
from hazeline.sources.parquet import require_no_rejects
from hazeline.sources.reading_lines import read_readings
from hazeline.sources.text_files import Paths, files_fingerprint
from hazeline.sources.versions import VersionedFolder, current_folder

log = logging.getLogger(__name__)


def run_all(
    spark: SparkSession,
    export_paths: Paths,
    output_path: str,
    reports: Sequence[Report] = STANDARD_REPORTS,
    *,
    bundled: bool = False,
    strict: bool = False,
    replace: bool = False,
) -> None:
    """Ingest the exports into the `ingest` folder, then write each report to a folder named after it.

    A failed stage publishes nothing and fails the run. Rerunning with the same output path skips
    completed stages and runs the rest. If a completed stage used different exports or parameters,
    the run fails unless `replace` is set, in which case the stage is recomputed.
    Readings with unsupported timestamps are quarantined along with the usual ingest rejects.
    """
    ingest_stage = VersionedFolder(
        spark,
        join_path(output_path, "ingest"),
        {"exports": files_fingerprint(spark, export_paths), "bundled": bundled},
    )
    if _is_pending(ingest_stage, replace):
        with ingest_stage.new_version(afresh=True) as version:
            write_ingested(
                _flag_out_of_range_times(
                    read_elements(spark, export_paths, bundled=bundled)
                ),
                version,
                strict=strict,
            )
    elif strict:
        quarantine_path = ingest_stage.current().folder("quarantine")
        require_no_rejects(spark.read.parquet(quarantine_path), quarantine_path)
    stages = [
        (
            report,
            VersionedFolder(
                spark,
                join_path(output_path, report.name),
                {**ingest_stage.parameters, "report": report},
            ),
        )
        for report in reports
    ]
    if pending := [
        (report, stage) for report, stage in stages if _is_pending(stage, replace)
    ]:
        _write_reports(pending, read_readings(spark, ingest_stage.path))


def list_reports(
    spark: SparkSession, output_path: str, reports: Sequence[Report] = STANDARD_REPORTS
) -> DataFrame:
    """Return one (report, position, item, value) row per report line of a completed run."""
    return reduce(
        DataFrame.unionByName,
        (_read_report_entries(spark, report, output_path) for report in reports),
    )


def _is_pending(stage: VersionedFolder, replace: bool) -> bool:
    if not stage.n_versions() or (replace and stage.changed_parameters()):
        return True
    stage.require_same_parameters()
    log.info("keeping the finished stage %s", stage.path)
    return False


def _flag_out_of_range_times(elements: DataFrame) -> DataFrame:
    is_out_of_range = F.isnull("reason") & ~is_supported_time()
    updates = {
        "reason": F.lit(TIME_OUT_OF_RANGE),
        "content": format_csv_line(*READING_COLUMNS),
    }
    return elements.withColumns(
        {
            name: F.when(is_out_of_range, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def _write_reports(
    stages: Sequence[tuple[Report, VersionedFolder]], readings: DataFrame
) -> None:
    """Pre-aggregate readings in one scan, then write reports concurrently, as none can saturate a cluster alone."""
    spark = readings.sparkSession
    daily_totals = materialize(
        _compute_shared_totals([report for report, _ in stages], readings)
    )

    def publish_report(report: Report, folder: VersionedFolder) -> None:
        with folder.new_version(afresh=True) as version:
            write_report(
                report,
                merge_totals(daily_totals.where(report.keeps()), *report.grain()),
                version,
            )

    with ThreadPoolExecutor(len(stages)) as pool:
        # Wrap the target once per report so that each thread gets its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(publish_report), *stage)
            for stage in stages
        ]
    for future in futures:
        future.result()


def _compute_shared_totals(reports: Sequence[Report], readings: DataFrame) -> DataFrame:
    """Aggregate readings by county, UTC date and every report's filter, keeping each group's earliest timestamp."""
    grouped = readings.groupBy(
        "county", utc_date(), *(report.keeps() for report in reports)
    )
    totals = grouped.agg(F.min("epoch_ms").alias("epoch_ms"), *count_and_sum())
    return totals.select("county", "epoch_ms", "n_readings", "aqi_sum")


def _read_report_entries(
    spark: SparkSession, report: Report, output_path: str
) -> DataFrame:
    rows = spark.read.parquet(
        current_folder(spark, join_path(output_path, report.name), "table")
    )
    entries = report.entries(rows).toDF("position", "item", "value")
    return entries.select(
        F.lit(report.name).alias("report"),
        F.col("position").cast("bigint"),
        "item",
        "value",
    )
