"""State-level AQI aggregations.

Readings are always pre-aggregated by county before joining the counties table, so the join has no
hot key and does not depend on that table being small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.analyses.daily import daily_peaks
from hazeline.analyses.rankings import yearly_county_means
from hazeline.defaults import UNHEALTHY_AQI_THRESHOLD
from hazeline.functions.calendar import utc_date, utc_year
from hazeline.operators.filters import drop_null_rows
from hazeline.operators.percentiles import histogram_percentiles
from hazeline.operators.totals import count_and_sum, sum_totals, with_mean

UNKNOWN_STATE = "UNKNOWN"


def with_state_name(county_stats: DataFrame, counties: DataFrame) -> DataFrame:
    """Add `state_name`, defaulting to 'UNKNOWN' for codes missing from the counties table."""
    joined = county_stats.join(
        counties.select("county", "state_name"), "county", "left"
    )
    return joined.fillna({"state_name": UNKNOWN_STATE})


def state_period_rollup(readings: DataFrame, counties: DataFrame) -> DataFrame:
    """Roll up reading counts, distinct counties, and mean and max AQI at month, year, state and total levels."""
    county_months = (
        drop_null_rows(readings)
        .groupBy("county", utc_year().alias("year"), F.month(utc_date()).alias("month"))
        .agg(*count_and_sum(), F.max("aqi").alias("max_aqi"))
    )
    level = F.get(
        F.lit(["month", "year", "state", "total"]), F.bit_count(F.grouping_id())
    )
    rolled_up = (
        with_state_name(county_months, counties)
        .rollup("state_name", "year", "month")
        .agg(
            level.alias("level"),
            *sum_totals(),
            F.count_distinct("county").alias("n_counties"),
            F.max("max_aqi").alias("max_aqi"),
        )
    )
    return with_mean(rolled_up).select(
        "level",
        "state_name",
        "year",
        "month",
        "n_readings",
        "n_counties",
        "mean_aqi",
        "max_aqi",
    )


def population_weighted_means(readings: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute the population-weighted mean of county means and the population covered, per state and year.

    Only counties with a positive population are included.
    """
    populated_counties = _filter_populated_counties(counties)
    state_populations = populated_counties.groupBy("state_name").agg(
        F.sum("population").alias("state_population")
    )
    state_totals = (
        yearly_county_means(readings)
        .join(populated_counties, "county")
        .groupBy("state_name", "year")
        .agg(
            F.count("*").alias("n_counties"),
            F.sum("population").alias("covered_population"),
            F.sum(F.col("population") * F.col("mean_aqi")).alias("exposure"),
        )
    )
    return state_totals.join(state_populations, "state_name").select(
        "state_name",
        "year",
        "n_counties",
        "covered_population",
        (F.col("covered_population") / F.col("state_population")).alias(
            "covered_share"
        ),
        (F.col("exposure") / F.col("covered_population")).alias("weighted_aqi"),
    )


def unhealthy_exposure(
    readings: DataFrame, counties: DataFrame, threshold: int = UNHEALTHY_AQI_THRESHOLD
) -> DataFrame:
    """Compute monitored person-days and person-days with a reading above `threshold`, per state and year."""
    county_years = (
        daily_peaks(readings)
        .groupBy("county", F.year("day").alias("year"))
        .agg(
            F.count("*").alias("monitored"),
            F.count_if(F.col("aqi") > threshold).alias("unhealthy"),
        )
    )
    person_days = (
        F.expr(f"sum({days} * population) AS {days}_person_days")
        for days in ("monitored", "unhealthy")
    )
    exposure = (
        county_years.join(_filter_populated_counties(counties), "county")
        .groupBy("state_name", "year")
        .agg(*person_days)
    )
    return exposure.withColumn(
        "unhealthy_share",
        F.col("unhealthy_person_days") / F.col("monitored_person_days"),
    )


def aqi_percentiles(
    readings: DataFrame, counties: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute AQI percentiles per state and year, as columns p50, p90 and so on.

    AQI has low cardinality, so a histogram is both exact and cheaper than a quantile sketch.
    """
    grouped = drop_null_rows(readings).groupBy(
        "county", utc_year().alias("year"), "aqi"
    )
    histogram = with_state_name(grouped.agg(F.count("*").alias("n_readings")), counties)
    return histogram_percentiles(
        histogram, ["state_name", "year"], "aqi", "n_readings", percentiles
    )


def _filter_populated_counties(counties: DataFrame) -> DataFrame:
    return counties.where(F.col("population") > 0).select(
        "county", "state_name", "population"
    )
