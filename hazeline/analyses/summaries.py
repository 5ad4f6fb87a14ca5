"""Compact summaries of the archive: monthly coverage sketches and a weighted sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.calendar import utc_date, utc_year
from hazeline.operators.filters import drop_null_rows
from hazeline.operators.sampling import stratified_sample

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# Pre-merge each month's sketches in this many groups, so no single task merges a sketch from every partition.
MERGE_GROUPS = 256


def monthly_coverage_sketches(readings: DataFrame) -> DataFrame:
    """Return one bounded-size row per month with an exact reading count and county and county-day HLL sketches."""
    day = utc_date()
    # Hash county codes first because the sketch ignores empty strings.
    partial_sketches = (
        drop_null_rows(readings)
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy(F.trunc(day, "month").alias("month"), "merge_group")
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg(F.xxhash64("county"), SKETCH_BITS).alias("counties"),
            F.hll_sketch_agg(F.xxhash64("county", day), SKETCH_BITS).alias(
                "county_days"
            ),
        )
    )
    return _merge_sketches(partial_sketches, "month")


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counties and county-days for each month ('2020-03'), each year ('2020') and 'all'."""
    iso_date = F.col("month").cast("string")
    periods = F.array(
        F.substring(iso_date, 1, 7), F.substring(iso_date, 1, 4), F.lit("all")
    )
    return _merge_sketches(
        sketches.withColumn("period", F.explode(periods)), "period"
    ).select(
        "period",
        "n_readings",
        F.hll_sketch_estimate("counties").alias("n_counties"),
        F.hll_sketch_estimate("county_days").alias("n_county_days"),
    )


def sample_readings(readings: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to `size` readings per county and year. `weight` is the number of readings each row represents.

    Requires a `row_id` column so that duplicate readings are sampled independently; see `with_row_ids`.
    """
    with_year = drop_null_rows(readings).select(
        "county", utc_year().alias("year"), "aqi", "epoch_ms", "row_id"
    )
    sampled = stratified_sample(
        with_year, ["county", "year"], size, seed
    ).withColumnRenamed("stratum_size", "n_readings")
    return sampled.drop("row_id").withColumn(
        "weight", F.col("n_readings") / F.least("n_readings", F.lit(size))
    )


def _merge_sketches(sketches: DataFrame, group_col: str) -> DataFrame:
    return sketches.groupBy(group_col).agg(
        F.sum("n_readings").alias("n_readings"),
        F.hll_union_agg("counties").alias("counties"),
        F.hll_union_agg("county_days").alias("county_days"),
    )
