"""Jobs that ingest readings from JSON exports and text files. A rerun replaces the previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.analyses import codes, quality
from hazeline.functions.calendar import utc_year
from hazeline.operators.filters import READING_COLUMNS, filter_valid_rows, rejected
from hazeline.runtime import sizing
from hazeline.runtime.folders import join_path
from hazeline.runtime.lineage import materialize
from hazeline.runtime.settings import BATCH_SETTINGS, default_settings
from hazeline.sources.exports import parse_exports, read_elements
from hazeline.sources.parquet import (
    publish_table,
    quarantine,
    require_no_rejects,
    write_table,
)
from hazeline.sources.reading_lines import (
    parse_dated_lines,
    parse_lines,
    read_readings,
    write_readings,
)
from hazeline.sources.text_files import Paths
from hazeline.sources.versions import Version, publish


def ingest_exports(
    spark: SparkSession,
    export_paths: Paths,
    output_path: str,
    *,
    bundled: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Flatten JSON export files of any size into the `readings` text folder and return the written readings.

    Duplicates are kept. Unreadable exports and invalid elements go to `quarantine`. If `strict`,
    either one fails the job and the previous readings stay current. See `read_exports` for `bundled`.
    """
    with publish(spark, output_path) as version:
        write_ingested(
            read_elements(spark, export_paths, bundled=bundled), version, strict=strict
        )
    return read_readings(spark, version.folder("readings"))


def write_ingested(elements: DataFrame, version: Version, *, strict: bool) -> None:
    """Write rejected elements to `quarantine` with their source file and position, then valid ones to `readings`."""
    id_columns = [name for name in ("file_id", "file_name") if name in elements.columns]
    rejects = rejected(elements).select(*id_columns, "position", "content", "reason")
    quarantine(rejects.hint("rebalance"), version, strict=strict)
    write_readings(filter_valid_rows(elements), version.folder("readings"))


def load_lines(
    lines: DataFrame, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Parse (file_name, line) rows into typed readings, write them partitioned by year, and return them.

    A single pass writes each line to exactly one partition of the `lines` table. `outcome=loaded`
    holds the reading and any extra identifying columns; `outcome=quarantined` also holds the
    file name, the raw line and the rejection reason.
    """
    is_malformed = F.col("reason").isNotNull()
    outcomes = parse_dated_lines(lines).withColumns(
        {
            "file_name": F.when(is_malformed, F.col("file_name")),
            "line": F.when(is_malformed, F.col("line")),
            "outcome": F.when(is_malformed, "quarantined").otherwise("loaded"),
            "year": F.when(~is_malformed, utc_year()),
        }
    )
    with publish(lines.sparkSession, output_path) as version, default_settings(
        lines.sparkSession, BATCH_SETTINGS
    ):
        stored = write_table(
            outcomes, version.folder("lines"), partition_by=["outcome", "year"]
        )
        if strict:
            require_no_rejects(
                stored.where("outcome = 'quarantined'"),
                join_path(version.folder("lines"), "outcome=quarantined"),
            )
    return stored.where("outcome = 'loaded'").drop(
        "outcome", "file_name", "line", "reason"
    )


def repair_county_codes(
    lines: DataFrame, readings: DataFrame, counties: DataFrame, output_path: str
) -> DataFrame:
    """Correct the county codes in (line_id, file_name, line) rows so that no report splits a county across codes.

    Writes the repaired text to `readings`, all unknown codes to the `codes` table (see `resolve_county_codes`),
    and malformed lines to `quarantine`. Returns each valid line with its `code`, `county` and `basis`.
    """
    with publish(lines.sparkSession, output_path) as version, default_settings(
        lines.sparkSession, BATCH_SETTINGS
    ):
        parsed = materialize(
            parse_lines(lines).withColumn(
                "line", F.when(F.isnotnull("reason"), F.col("line"))
            )
        )
        quarantine(rejected(parsed).drop(*READING_COLUMNS), version)
        valid = filter_valid_rows(parsed).withColumnRenamed("county", "code")
        code_mapping = write_table(
            codes.resolve_county_codes(valid, readings, counties),
            version.folder("codes"),
        )
        county_exprs = (
            "coalesce(county, code) AS county",
            "coalesce(basis, 'known') AS basis",
        )
        repaired = valid.join(code_mapping, "code", "left").selectExpr(
            "line_id", "code", *county_exprs, "aqi", "epoch_ms"
        )
        write_readings(repaired, version.folder("readings"))
    return repaired


def consolidate_readings(
    deliveries: DataFrame, lines: DataFrame, archive: DataFrame, output_path: str
) -> DataFrame:
    """Write one value per county and timestamp to `readings`, preferring exports, then text, then the archive.

    Duplicate keys are rare, so a task holds nearly all of its input rows in memory, both before and
    after the shuffle. The lines and the archive are therefore counted first to size the tasks; for
    Parquet, this reads no columns. Exports are not counted, as that would require parsing them twice.
    """
    spark = archive.sparkSession
    sources = {
        "export": filter_valid_rows(parse_exports(deliveries)),
        "line": filter_valid_rows(parse_lines(lines)),
        "archive": archive,
    }
    n_rows = lines.count() + archive.count()
    with default_settings(
        spark, sizing.task_settings(spark, n_rows, sizing.ROWS_PER_TASK)
    ):
        return publish_table(quality.consolidate(sources), output_path, "readings")
