"""Analyses of each county's daily time series.

Readings are aggregated by day before any sort, so window partitions and arrays are bounded by the number
of calendar days. The only exception is `daily_peaks` with `by_month`, for counties that fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.defaults import UNHEALTHY_AQI_THRESHOLD
from hazeline.functions.calendar import DAY_MS, time_bucket, utc_date
from hazeline.operators.filters import drop_null_rows, is_listed
from hazeline.operators.runs import with_run_ids
from hazeline.operators.totals import totals_by, with_mean
from hazeline.runtime.lineage import materialize
from hazeline.runtime.sizing import count_with_hot_keys, with_bounded_scan_tasks

# AQI health bands as (name, min, max), with inclusive bounds. The first and last are open-ended.
HEALTH_BANDS = (
    ("good", -(2**31), 50),
    ("moderate", 51, 100),
    ("sensitive", 101, 150),
    ("unhealthy", 151, 200),
    ("very_unhealthy", 201, 300),
    ("hazardous", 301, 2**31 - 1),
)


def daily_peaks(
    readings: DataFrame, *, by_month: bool = False, busy: Sequence[str] = ()
) -> DataFrame:
    """Return each county's maximum reading per day as (county, day, aqi).

    `by_month` adds the `month` of the year and partitions by county and month, so that grouping by
    those keys needs no second shuffle. This shuffles every distinct value of each day. The `busy`
    counties (hot keys) are pre-aggregated to daily peaks, since each would otherwise skew twelve tasks.
    """
    dated = drop_null_rows(readings).select("county", utc_date().alias("day"), "aqi")
    peaks = dated.groupBy("county", "day").agg(F.max("aqi").alias("aqi"))
    if not by_month:
        return peaks
    candidates = dated.where(~is_listed(busy)).unionByName(peaks.where(is_listed(busy)))
    monthly_values = candidates.groupBy("county", F.month("day").alias("month")).agg(
        F.sort_array(F.collect_set(F.struct("day", "aqi"))).alias("values")
    )

    def is_last_of_day(value: Column, index: Column) -> Column:
        return ~value["day"].eqNullSafe(F.get("values", index + 1)["day"])

    return monthly_values.select(
        "county", "month", F.inline(F.filter("values", is_last_of_day))
    )


def annual_county_summary(readings: DataFrame) -> DataFrame:
    """Summarize daily peaks by county and year: days per health band, exact median and p90, and the worst day."""
    band_counts = {
        f"{name}_days": F.count_if(F.col("aqi").between(low, high))
        for name, low, high in HEALTH_BANDS
    }
    yearly_stats = (
        daily_peaks(readings)
        .groupBy("county", F.year("day").alias("year"))
        .agg(
            F.count("*").alias("n_days"),
            *(day_count.alias(name) for name, day_count in band_counts.items()),
            F.sort_array(F.collect_list("aqi")).alias("peaks"),
            _earliest_peak_day().alias("worst_day"),
        )
    )

    def percentile(percent: int) -> Column:
        return F.element_at(
            "peaks", F.ceil(F.col("n_days") * percent / 100).cast("int")
        )

    return yearly_stats.select(
        "county",
        "year",
        "n_days",
        *band_counts,
        percentile(50).alias("median_aqi"),
        percentile(90).alias("p90_aqi"),
        percentile(100).alias("max_aqi"),
        "worst_day",
    )


def unhealthy_streaks(
    readings: DataFrame, threshold: int = UNHEALTHY_AQI_THRESHOLD
) -> DataFrame:
    """Find every maximal run of consecutive days with a reading above `threshold`. A day with no data ends a run."""
    unhealthy_days = daily_peaks(readings.where(F.col("aqi") > threshold))
    return (
        with_run_ids(unhealthy_days, ["county"], F.unix_date("day"), max_gap=1)
        .groupBy("county", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_days"),
            F.max("aqi").alias("peak_aqi"),
            _earliest_peak_day().alias("peak_day"),
        )
        .drop("run")
    )


def rolling_means(
    readings: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute daily means, plus `mean_<size>d`: the mean of all readings in the trailing `size` calendar days."""
    daily_totals = totals_by(
        drop_null_rows(readings), "county", time_bucket(DAY_MS).cast("int").alias("day")
    )

    def cumulative_sum(col_name: str, days_ago: int) -> Column:
        window = (
            Window.partitionBy("county")
            .orderBy("day")
            .rangeBetween(Window.unboundedPreceding, -days_ago)
        )
        return F.coalesce(F.sum(col_name).over(window), F.lit(0))

    # Spark recomputes a sliding frame for every row. Subtracting cumulative sums costs the same for any window size.
    def rolling_sum(col_name: str, size: int) -> Column:
        return cumulative_sum(col_name, 0) - cumulative_sum(col_name, size)

    means = {
        f"mean_{size}d": rolling_sum("aqi_sum", size) / rolling_sum("n_readings", size)
        for size in window_sizes
    }
    daily_stats = daily_totals.withColumns(means)
    return with_mean(daily_stats).withColumn("day", F.date_from_unix_date("day"))


def reporting_gaps(readings: DataFrame, min_days: int = 14) -> DataFrame:
    """Find each county's reporting gaps of at least `min_days`, up to the last day on which any county reported.

    Such a gap cannot fall between two readings in the same bucket of `min_days` days, so only each
    bucket's first and last reporting days are shuffled. `ongoing` flags a county that never reported again.
    """
    buckets = drop_null_rows(readings).groupBy(
        "county", time_bucket(min_days * DAY_MS).alias("slot")
    )
    bounds = buckets.agg(
        F.min(utc_date()).alias("first_seen"), F.max(utc_date()).alias("last_seen")
    )
    next_seen = F.lead("first_seen").over(Window.partitionBy("county").orderBy("slot"))
    # This small result includes every county's last reporting day, so it also gives the global maximum date.
    gap_candidates = materialize(
        bounds.withColumn("resumed", next_seen).where(
            f"resumed IS NULL OR datediff(resumed, last_seen) > {min_days}"
        )
    )
    max_date = gap_candidates.agg(F.max("last_seen")).scalar()
    gaps = gap_candidates.select(
        "county",
        F.date_add("last_seen", 1).alias("first_day"),
        F.coalesce(F.date_sub("resumed", 1), max_date).alias("last_day"),
        F.col("resumed").isNull().alias("ongoing"),
    )
    return (
        gaps.withColumn(
            "n_days", (F.datediff("last_day", "first_day") + 1).cast("bigint")
        )
        .where(F.col("n_days") >= min_days)
        .select("county", "first_day", "last_day", "n_days", "ongoing")
    )


def seasonal_anomalies(
    readings: DataFrame, min_baseline_days: int = 20, threshold: float = 3.0
) -> DataFrame:
    """Find days whose peak AQI is more than `threshold` standard deviations from the seasonal baseline.

    The baseline covers the same county and month in all other years. It is computed by subtracting
    the day's own year from the sums over all years, which avoids a self-join. The sums are exact
    integers, so a constant baseline has a variance of exactly 0. Such baselines are skipped, as are
    those with fewer than `min_baseline_days` days. An initial pass over the county codes sizes the
    tasks and detects hot keys.
    """
    n_readings, hot_keys = count_with_hot_keys(readings, "county")
    aqi = F.col("aqi").cast("bigint")
    monthly = (
        daily_peaks(readings, by_month=True, busy=hot_keys)
        .groupBy("county", "month", F.year("day"))
        .agg(
            F.count("*").alias("n"),
            F.sum(aqi).alias("total"),
            F.sum((aqi * aqi).cast("decimal(19,0)")).alias("squares"),
            F.collect_list(F.struct("day", "aqi")).alias("days"),
        )
    )
    window = Window.partitionBy("county", "month")
    other_years = monthly.withColumns(
        {
            name: F.sum(name).over(window) - F.col(name)
            for name in ("n", "total", "squares")
        }
    )
    n, total = F.col("n"), F.col("total")
    variance_numerator = (
        n * F.col("squares") - total.cast("decimal(19,0)") * total
    ).cast("double")
    baselines = other_years.where(
        (n >= min_baseline_days) & (variance_numerator > 0)
    ).select(
        "county",
        "days",
        (total / n).alias("baseline_aqi"),
        F.sqrt(variance_numerator / (n * (n - 1))).alias("baseline_sd"),
    )
    anomalies = (
        baselines.select("county", F.inline("days"), "baseline_aqi", "baseline_sd")
        .withColumn(
            "score", (F.col("aqi") - F.col("baseline_aqi")) / F.col("baseline_sd")
        )
        .where(F.abs("score") > threshold)
    )
    return with_bounded_scan_tasks(anomalies, n_readings, collects=True)


def _earliest_peak_day() -> Column:
    """Return the earliest day with the group's maximum AQI, packing both into one 64-bit sort key."""
    return F.max_by(
        "day", F.shiftleft(F.col("aqi").cast("bigint"), 24) - F.unix_date("day")
    )
