"""Jobs that export the archive for downstream consumers. Each returns its output as read back from storage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.analyses.changes import weekly_means
from hazeline.defaults import LISTED_COUNTIES, REPORT_YEAR
from hazeline.functions.calendar import CALENDAR_WEEKS, WeekRule
from hazeline.functions.text import is_safe_unquoted_field
from hazeline.operators.filters import (
    TimeRange,
    filter_valid_rows,
    drop_null_rows,
    is_listed,
    rejected,
)
from hazeline.runtime.lineage import cached
from hazeline.sources.parquet import publish_table, quarantine
from hazeline.sources.reading_lines import validate_writable, write_readings
from hazeline.sources.text_files import read_lines
from hazeline.sources.versions import publish
from hazeline.sources.weekly_lines import LAYOUTS, read_weekly_means, write_weekly_means


def export_readings_text(
    readings: DataFrame, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Write typed readings as text to the `readings` folder, replacing any previous export.

    Readings that cannot be serialized, due to a null or a delimiter in the county, go to `quarantine`.
    """
    validated = validate_writable(readings)
    with publish(readings.sparkSession, output_path) as version:
        quarantine(rejected(validated).hint("rebalance"), version, strict=strict)
        write_readings(filter_valid_rows(validated), version.folder("readings"))
    return read_lines(readings.sparkSession, version.folder("readings")).select("line")


def extract_counties(
    readings: DataFrame,
    output_path: str,
    counties: Sequence[str] = LISTED_COUNTIES,
    period: TimeRange = REPORT_YEAR,
) -> DataFrame:
    """Write the readings for the given counties and time range to `readings`, partitioned by county."""
    filtered = drop_null_rows(readings).where(is_listed(counties) & period.holds())
    # Rebalancing writes a small county to a single file while still splitting a skewed one across tasks.
    stored = publish_table(
        filtered.hint("rebalance", "county"),
        output_path,
        "readings",
        partition_by=["county"],
    )
    # Spark writes an empty county code to the default partition, which it reads back as null.
    return stored.fillna({"county": ""})


def export_weekly_means(
    readings: DataFrame,
    output_path: str,
    *,
    rule: WeekRule = CALENDAR_WEEKS,
    replace: bool = False,
) -> DataFrame:
    """Write the weekly means to one text folder per layout, skipping counties that cannot be written unquoted."""
    spark = readings.sparkSession
    means = weekly_means(
        readings.where(is_safe_unquoted_field(F.col("county"))), rule
    ).drop("n_readings")
    with publish(spark, output_path, replace=replace) as version, cached(means):
        for layout in LAYOUTS:
            write_weekly_means(means, version.folder(layout), layout)
    reloaded = (
        read_weekly_means(spark, version.folder(layout), layout).select(
            F.lit(layout).alias("layout"), "*"
        )
        for layout in LAYOUTS
    )
    return reduce(DataFrame.unionByName, reloaded)
