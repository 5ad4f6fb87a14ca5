"""Weekly time series analyses per county, using Sunday-to-Saturday weeks that span year boundaries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.calendar import week_start
from hazeline.operators.filters import drop_null_rows
from hazeline.operators.totals import means_by

DAYS_PER_YEAR = 365.25


def weekly_series(readings: DataFrame) -> DataFrame:
    """Return (county, week_start, n_readings, mean_aqi) for each week with readings."""
    return means_by(
        drop_null_rows(readings), "county", week_start().alias("week_start")
    )


def filled_weekly_series(readings: DataFrame, max_gap_weeks: int = 4) -> DataFrame:
    """Return the weekly series with gaps of up to `max_gap_weeks` weeks filled by linear interpolation."""
    county_window = Window.partitionBy("county").orderBy("week_start")
    spans = weekly_series(readings).withColumns(
        {
            "span": (
                F.datediff(F.lead("week_start").over(county_window), "week_start") / 7
            ).cast("int"),
            "rise": F.lead("mean_aqi").over(county_window) - F.col("mean_aqi"),
        }
    )
    span, step = F.col("span"), F.col("step")
    weeks_to_fill = F.when(span - 1 <= max_gap_weeks, span - 1).otherwise(0)
    return spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), weeks_to_fill))
    ).select(
        "county",
        F.date_add("week_start", step * 7).alias("week_start"),
        (
            F.col("mean_aqi")
            + F.when(step > 0, F.col("rise") * step / span).otherwise(0.0)
        ).alias("mean_aqi"),
        (step > 0).alias("filled"),
    )


def county_trends(readings: DataFrame, min_weeks: int = 52) -> DataFrame:
    """Compute the least-squares slope of each county's weekly means, in AQI points per year."""
    slope = F.regr_slope("mean_aqi", F.unix_date("week_start") / DAYS_PER_YEAR)
    trends = (
        weekly_series(readings)
        .groupBy("county")
        .agg(
            F.count("*").alias("n_weeks"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.when(F.min("mean_aqi") < F.max("mean_aqi"), slope)
            .otherwise(0.0)
            .alias("slope_per_year"),
        )
    )
    return trends.where(F.col("n_weeks") >= min_weeks)


def detect_level_shifts(
    readings: DataFrame, min_weeks: int = 52, min_shift: float = 10.0
) -> DataFrame:
    """Split each county's weekly series at change points in the mean, using binary segmentation.

    Each split minimizes the sum of squared errors while leaving at least `min_weeks` values on
    each side, and is accepted only if the two means differ by more than `min_shift`. The supported
    date range bounds the series length, so each is collected into one array and split without further shuffles.
    """
    series = (
        weekly_series(readings)
        .groupBy("county")
        .agg(
            F.sort_array(F.collect_list(F.struct("week_start", "mean_aqi"))).alias(
                "weeks"
            )
        )
        .withColumn(
            "bounds", _segment_bounds(F.col("weeks.mean_aqi"), min_weeks, min_shift)
        )
    )
    bounds = F.col("bounds")
    segments = F.transform(
        F.slice(bounds, 2, F.size(bounds) - 1),
        lambda stop, i: F.slice("weeks", bounds[i] + 1, stop - bounds[i]),
    )
    return series.select("county", F.explode(segments).alias("segment")).select(
        "county",
        F.array_min("segment.week_start").alias("first_week"),
        F.array_max("segment.week_start").alias("last_week"),
        F.size("segment").cast("bigint").alias("n_weeks"),
        (
            F.aggregate("segment.mean_aqi", F.lit(0.0), lambda acc, x: acc + x)
            / F.size("segment")
        ).alias("mean_aqi"),
    )


def _segment_bounds(values: Column, min_length: int, min_shift: float) -> Column:
    """Return the start offset of each final segment, followed by the series length."""
    # Relative tolerance below which differences are treated as floating-point error.
    tolerance = 1e-11

    def find_best_split(segment: np.ndarray) -> int | None:
        n_left = np.arange(min_length, len(segment) - min_length + 1)
        if not len(n_left):
            return None
        n_right = len(segment) - n_left
        prefix_sums = np.cumsum(segment - segment[0])
        shifts = np.abs(
            prefix_sums[n_left - 1] / n_left
            - (prefix_sums[-1] - prefix_sums[n_left - 1]) / n_right
        )
        gains = n_left * n_right * shifts**2
        best_index = np.argmax(gains >= gains.max() * (1 - tolerance))
        return (
            int(n_left[best_index])
            if shifts[best_index] > min_shift * (1 + tolerance)
            else None
        )

    def find_starts(segment: np.ndarray) -> list[int]:
        split = find_best_split(segment)
        return (
            [0]
            if split is None
            else find_starts(segment[:split])
            + [split + start for start in find_starts(segment[split:])]
        )

    @F.pandas_udf("array<int>")
    def segment_bounds(batch: pd.Series) -> pd.Series:
        return batch.map(lambda series: [*find_starts(series), len(series)])

    return segment_bounds(values)
