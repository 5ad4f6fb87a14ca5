"""Uncertainty in the reports: margins of error, and restatements caused by later corrections.

Daily readings are autocorrelated, so standard errors treat each week, rather than each reading, as one observation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.analyses.rankings import leaderboards
from hazeline.defaults import REPORT_YEAR, TOP_COUNTIES
from hazeline.functions.calendar import ISO_WEEKS, utc_date, week_start
from hazeline.operators.filters import TimeRange, drop_null_rows
from hazeline.operators.revisions import (
    READING_KEY,
    filter_valid_messages,
    filter_value_messages,
    winning_messages,
)
from hazeline.operators.totals import totals_by
from hazeline.runtime.lineage import materialize

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def county_mean_intervals(
    readings: DataFrame, period: TimeRange = REPORT_YEAR
) -> DataFrame:
    """Compute each county's mean AQI in `period`, with a week-clustered standard error and 95% confidence interval.

    The rankings have no minimum sample size; a wide interval shows where that matters.
    The standard error and interval are null for a county with only one week of readings.
    """
    weekly_totals = totals_by(
        drop_null_rows(readings).where(period.holds()), "county", week_start()
    )
    county_window = Window.partitionBy("county")
    mean = F.col("mean_aqi")
    std_error = F.col("standard_error")
    return (
        weekly_totals.withColumn(
            "mean_aqi",
            F.sum("aqi_sum").over(county_window)
            / F.sum("n_readings").over(county_window),
        )
        .groupBy("county")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.count("*").alias("n_weeks"),
            F.max(mean).alias("mean_aqi"),
            F.sum(F.pow(F.col("aqi_sum") - F.col("n_readings") * mean, 2)).alias(
                "squares"
            ),
        )
        .withColumn(
            "standard_error",
            F.expr("sqrt(try_divide(squares * n_weeks, n_weeks - 1)) / n_readings"),
        )
        .withColumns(
            {"low_aqi": mean - Z_95 * std_error, "high_aqi": mean + Z_95 * std_error}
        )
        .drop("squares")
    )


def weekend_effect(readings: DataFrame, min_weeks: int = 26) -> DataFrame:
    """Estimate each county's weekend mean AQI minus that of the five preceding days, with its standard error.

    The weekday report pools all seasons and counties. Pairing within each county and week controls for both.
    Only weeks with both weekday and weekend readings are included.
    """
    is_weekend = F.weekday(utc_date()) >= 5

    def conditional_mean(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("aqi"))) / F.nullifzero(
            F.count_if(condition)
        )

    weekly_diffs = (
        drop_null_rows(readings)
        .groupBy("county", ISO_WEEKS.start(utc_date()))
        .agg(
            (conditional_mean(is_weekend) - conditional_mean(~is_weekend)).alias(
                "difference"
            )
        )
    )
    effects = weekly_diffs.groupBy("county").agg(
        F.count("difference").alias("n_weeks"),
        F.avg("difference").alias("weekend_excess"),
        F.sqrt(F.try_divide(F.var_samp("difference"), F.count("difference"))).alias(
            "standard_error"
        ),
    )
    return effects.where(F.col("n_weeks") >= min_weeks)


def ranking_restatements(
    readings: DataFrame,
    messages: DataFrame,
    period: TimeRange = REPORT_YEAR,
    k: int = TOP_COUNTIES,
) -> DataFrame:
    """Compare both county rankings before and after the feed's corrections, flagging changed rows as `restated`."""
    corrections = materialize(
        winning_messages(filter_valid_messages(messages).where(period.holds()))
    )
    superseded_keys = corrections.select(*READING_KEY, F.lit(True).alias("displaced"))
    archived = (
        drop_null_rows(readings)
        .where(period.holds())
        .join(superseded_keys, READING_KEY, "left")
    )
    values = archived.selectExpr(
        "county", "aqi AS old", "if(displaced, NULL, aqi) AS new"
    ).unionByName(
        filter_value_messages(corrections).selectExpr("county", "aqi AS new"),
        allowMissingColumns=True,
    )
    versions = ("old", "new")
    means = values.groupBy("county").agg(
        *(F.try_divide(F.sum(name), F.count(name)).alias(name) for name in versions)
    )
    ranked = leaderboards(
        means.unpivot("county", versions, "version", "mean_aqi").dropna(),
        by=["version"],
        k=k,
    )
    pivoted = ranked.groupBy("side", "position").pivot("version", list(versions))
    comparison = pivoted.agg(
        F.max("county").alias("county"), F.max("mean_aqi").alias("mean")
    )
    return comparison.withColumn(
        "restated", F.expr("NOT (old_county <=> new_county AND old_mean <=> new_mean)")
    )
