"""Mean AQI by weekday and month, and the lowest and highest of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.calendar import (
    CYCLES,
    ISO_WEEKS,
    MONTH,
    SUNDAY_WEEKS,
    WEEKDAY,
    Cycle,
    utc_date,
)
from hazeline.operators.filters import drop_null_rows
from hazeline.operators.ranking import extremes
from hazeline.operators.totals import sum_totals, totals_by, with_mean


def calendar_fields(readings: DataFrame) -> DataFrame:
    """Derive calendar fields for each distinct reading timestamp, including Sunday-start and ISO weeks."""
    day = F.col("day")
    timestamps = drop_null_rows(readings.select("epoch_ms"), ["epoch_ms"]).distinct()
    return timestamps.withColumn("day", utc_date()).withColumns(
        {
            "weekday": WEEKDAY.name(WEEKDAY.number(day)),
            "month": MONTH.name(MONTH.number(day)),
            "year": F.year(day),
            "week": SUNDAY_WEEKS.week(day),
            "week_year": SUNDAY_WEEKS.year(day),
            "iso_week": ISO_WEEKS.week(day),
            "iso_year": ISO_WEEKS.year(day),
        }
    )


def period_means(readings: DataFrame, cycle: Cycle) -> DataFrame:
    """Return (period, n_readings, mean_aqi) for each weekday or month, across all counties and years."""
    totals = totals_by(
        drop_null_rows(readings), cycle.number(utc_date()).alias("period")
    )
    return with_mean(totals).withColumn("period", cycle.name(F.col("period")))


def weekday_and_month_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up totals by the weekday and by the month of `day`, keyed by (unit, period) within each `by` group."""
    units = [cycle.unit for cycle in CYCLES]
    with_periods = totals.withColumns(
        {cycle.unit: cycle.number(F.col("day")) for cycle in CYCLES}
    )
    aggregated = with_periods.groupingSets(
        [[*by, unit] for unit in units], *by, *units
    ).agg(*sum_totals())
    return aggregated.select(
        *by,
        F.coalesce(*(F.when(F.isnotnull(unit), unit) for unit in units)).alias("unit"),
        F.coalesce(*(cycle.name(F.col(cycle.unit)) for cycle in CYCLES)).alias(
            "period"
        ),
        "n_readings",
        "aqi_sum",
    )


def period_extremes(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per `extreme` ('lowest' and 'highest' mean AQI) from totals keyed by `period` name.

    Ties are broken alphabetically: 'lowest' takes the first name and 'highest' the last.
    """
    min_max = extremes(with_mean(totals), ["mean_aqi", "period", "n_readings"], by)
    unpivoted = min_max.unpivot(list(by), ["lowest", "highest"], "extreme", "end")
    return unpivoted.select(
        *by, "extreme", "end.period", "end.n_readings", "end.mean_aqi"
    )


def county_period_extremes(readings: DataFrame) -> DataFrame:
    """Find each county's weekdays and months with the lowest and highest mean AQI in a single scan."""
    row_totals = drop_null_rows(readings).withColumns(
        {"day": utc_date(), "n_readings": F.lit(1), "aqi_sum": F.col("aqi")}
    )
    means = with_mean(weekday_and_month_totals(row_totals, by=["county"]))
    return extremes(means, ["mean_aqi", "period"], by=["county", "unit"]).select(
        "county",
        "unit",
        F.col("lowest.period").alias("lowest_period"),
        F.col("lowest.mean_aqi").alias("lowest_aqi"),
        F.col("highest.period").alias("highest_period"),
        F.col("highest.mean_aqi").alias("highest_aqi"),
    )
