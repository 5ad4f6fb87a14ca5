"""Data quality checks on the inputs, and reconciliation of the exports, text files and archive."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.defaults import MAX_DELAY_MS, AQI_SCALE_MAX
from hazeline.functions.calendar import DAY_MS, HOUR_MS, time_bucket, utc_date
from hazeline.operators.filters import READING_COLUMNS, drop_null_rows, rejected
from hazeline.operators.revisions import validate_messages
from hazeline.runtime.sizing import with_bounded_scan_tasks
from hazeline.sources.exports import UNREADABLE, parse_exports
from hazeline.sources.reading_lines import parse_lines

# Number of days of a county's readings that `quality_profile` collects into one row. Does not affect results.
SERIES_DAYS = 100


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid input lines unchanged, each with its rejection `reason`."""
    return rejected(parse_lines(lines)).select(*lines.columns, "reason")


def audit_exports(export_files: DataFrame) -> DataFrame:
    """Classify each export file as 'unreadable', 'empty', 'clean' or 'flawed', and summarize its valid elements."""
    is_valid = F.col("reason").isNull()
    file_stats = (
        parse_exports(export_files.select("file_id", "body"))
        .groupBy("file_id")
        .agg(
            F.bool_or(F.col("reason") == UNREADABLE).alias("unreadable"),
            F.count("position").alias("n_elements"),
            F.count_if(is_valid).alias("n_valid"),
            F.count_distinct(F.when(is_valid, F.col("county"))).alias("n_counties"),
            F.min(F.when(is_valid, F.col("epoch_ms"))).alias("first_ms"),
            F.max(F.when(is_valid, F.col("epoch_ms"))).alias("last_ms"),
        )
    )
    count_cols = ["n_elements", "n_valid", "n_counties"]
    status = (
        F.when(F.col("unreadable"), "unreadable")
        .when(F.col("n_elements") == 0, "empty")
        .when(F.col("n_valid") == F.col("n_elements"), "clean")
        .otherwise("flawed")
    )
    return (
        export_files.select("file_id", "file_name")
        .join(file_stats, "file_id", "left")
        .fillna(0, count_cols)
        .select(
            "file_id",
            "file_name",
            status.alias("status"),
            *count_cols,
            "first_ms",
            "last_ms",
        )
    )


def quality_profile(readings: DataFrame, counties: DataFrame) -> DataFrame:
    """Count nulls, out-of-range values, duplicates and conflicts per county code, and flag known codes.

    No rows are dropped, even those with a null code. A conflict is a timestamp with multiple distinct values.
    Readings are shuffled once, grouped into series: a county's distinct values at one time of day over
    `SERIES_DAYS` days. Duplicates do not grow a series and more frequent readings create more series, so
    neither causes skew. An initial count sizes the tasks; for Parquet files, the count reads no columns.
    """
    # `start_ms` and `day` together encode the exact timestamp, so rows with equal timestamps share a series.
    with_day_offset = readings.withColumn("day", time_bucket(DAY_MS) % SERIES_DAYS)
    series = with_day_offset.groupBy(
        "county", (F.col("epoch_ms") - F.col("day") * DAY_MS).alias("start_ms")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("aqi")).alias("n_null_aqi"),
        F.count_if(~F.col("aqi").between(0, AQI_SCALE_MAX)).alias("n_off_scale"),
        F.sort_array(F.collect_set(F.struct("day", "aqi"))).alias("distinct_rows"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))

    def conflicts_with_next(row: Column, index: Column) -> Column:
        return row["aqi"].isNotNull() & (
            row["day"] == F.get("distinct_rows", index + 1)["day"]
        )

    conflicts = F.array_distinct(F.filter("distinct_rows", conflicts_with_next)["day"])
    profile = series.groupBy("county").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_null_aqi").alias("n_null_aqi"),
        count_rows_where(F.isnull("start_ms")).alias("n_null_time"),
        F.sum("n_off_scale").alias("n_off_scale"),
        F.sum(F.col("n_rows") - F.size("distinct_rows")).alias("n_repeats"),
        F.sum(F.size(conflicts)).alias("n_conflicts"),
    )
    known_counties = counties.select("county", F.lit(True).alias("known"))
    result = profile.join(known_counties, "county", "left").fillna({"known": False})
    return with_bounded_scan_tasks(result, readings.count(), collects=True)


def feed_delay_profile(
    messages: DataFrame, max_delay_ms: int = MAX_DELAY_MS
) -> DataFrame:
    """Summarize message volume, status and arrival delay per day of receipt.

    A message is early if it arrived before its event time, and late if its delay exceeds `max_delay_ms`.
    `usual_delay_hours` is the mean delay of on-time messages. Redeliveries count only toward `n_redeliveries`.
    """
    deduped = validate_messages(
        messages.groupBy(*messages.columns).agg(F.count("*").alias("n_copies"))
    )
    is_valid = F.isnull("reason")
    delay_ms = F.when(is_valid, F.col("received_ms") - F.col("epoch_ms"))
    return deduped.groupBy(utc_date("received_ms").alias("day")).agg(
        F.count("*").alias("n_messages"),
        F.sum(F.col("n_copies") - 1).alias("n_redeliveries"),
        F.count("reason").alias("n_unusable"),
        F.count_if(is_valid & F.col("withdrawn")).alias("n_withdrawals"),
        F.count_if(delay_ms < 0).alias("n_early"),
        F.count_if(delay_ms > max_delay_ms).alias("n_late"),
        (F.avg(F.when(delay_ms.between(0, max_delay_ms), delay_ms)) / HOUR_MS).alias(
            "usual_delay_hours"
        ),
        (F.max(delay_ms) / HOUR_MS).alias("max_delay_hours"),
    )


def reconcile(exported: DataFrame, archived: DataFrame) -> DataFrame:
    """Count, per county, the timestamps whose value sets match, differ, or exist in only one of the two tables."""
    in_export = F.col("in_export")
    in_archive = F.col("in_archive")
    value_flags = (
        _union_readings([exported, archived])
        .groupBy(*READING_COLUMNS)
        .agg(
            F.bool_or(F.col("origin") == 0).alias("in_export"),
            F.bool_or(F.col("origin") == 1).alias("in_archive"),
        )
    )
    timestamp_flags = value_flags.groupBy("county", "epoch_ms").agg(
        F.bool_or(in_export).alias("in_export"),
        F.bool_or(in_archive).alias("in_archive"),
        F.bool_and(in_export & in_archive).alias("equal"),
    )
    return timestamp_flags.groupBy("county").agg(
        F.count_if("equal").alias("n_equal"),
        F.count_if(in_export & in_archive & ~F.col("equal")).alias("n_different"),
        F.count_if(~in_archive).alias("n_export_only"),
        F.count_if(~in_export).alias("n_archive_only"),
    )


def consolidate(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge named sources of readings, given highest priority first, into one value per county and timestamp.

    `origin` is the first source that contains the reading, and `aqi` is that source's maximum value for it.
    `n_rows` counts the reading's rows across all sources.
    """
    max_per_source = [
        F.max(F.when(F.col("origin") == index, F.col("aqi")))
        for index in range(len(sources))
    ]
    return (
        _union_readings(list(sources.values()))
        .groupBy("county", "epoch_ms")
        .agg(
            F.coalesce(*max_per_source).alias("aqi"),
            F.get(F.lit(list(sources)), F.min("origin")).alias("origin"),
            F.count("*").alias("n_rows"),
        )
    )


def _union_readings(tables: list[DataFrame]) -> DataFrame:
    """Union the tables' non-null readings, keeping duplicates and adding each table's index as `origin`."""
    tagged = (
        drop_null_rows(table).select(*READING_COLUMNS, F.lit(index).alias("origin"))
        for index, table in enumerate(tables)
    )
    return reduce(DataFrame.unionByName, tagged)
