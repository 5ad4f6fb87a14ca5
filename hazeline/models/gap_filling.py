"""Impute the weekly means that counties failed to report.

On the log scale, a weekly mean is modeled as the week's average across all counties, plus the
county's average offset, plus a local residual. The residual is regressed on that week's residuals in
the neighboring counties and the state, and on how the county differed from them in surrounding weeks.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.analyses.regions import borders
from hazeline.analyses.weekly import weekly_series
from hazeline.functions.calendar import DAY_MS
from hazeline.models.features import (
    from_log,
    on_scale,
    to_log,
    training_set,
    with_vector,
)
from hazeline.operators.filters import TimeRange
from hazeline.runtime.lineage import materialize
from hazeline.sources.parquet import publish_table

FIRST_WEEK = date(2020, 1, 5)
N_WEEKS = 52

# One week in ten is held out from the model and also imputed, so that every run measures its own error.
HOLDOUT_INTERVAL = 10

# Fallback estimate when there are no usable observations: the midpoint of the 'good' band.
DEFAULT_AQI = 25

# Weight of the state residual relative to that of one neighboring county.
STATE_WEIGHT = 0.5


def estimate_missing_weeks(
    readings: DataFrame,
    counties: DataFrame,
    output: str,
    first_week: date = FIRST_WEEK,
    n_weeks: int = N_WEEKS,
) -> DataFrame:
    """Write the table `estimates`: (county, week_start, actual_aqi, estimated_aqi).

    Covers the missing and held-out weeks in the `n_weeks` starting on the Sunday `first_week`,
    for every known county that reported in that period. `actual_aqi` is null for missing weeks.
    """
    if first_week.isoweekday() != 7:
        raise ValueError(f"{first_week} is not a Sunday")
    grid = materialize(
        _with_baseline_and_residual(
            _build_week_grid(readings, counties, first_week, n_weeks)
        )
    )
    features = _features()
    features_df = materialize(
        _with_spatial_features(grid, counties).withColumn(
            "features", F.array(*features)
        )
    )
    examples = features_df.where(F.col("local").isNotNull()).withColumn(
        "label", F.col("local")
    )
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        training_set(examples, len(features), [-0.1, 0.1])
    )
    estimates = model.transform(
        with_vector(features_df.where(F.col("local").isNull()))
    ).select(
        "county",
        "week_start",
        "actual_aqi",
        on_scale(from_log(F.col("expected") + F.col("prediction"))).alias(
            "estimated_aqi"
        ),
    )
    return publish_table(estimates, output, "estimates")


def is_held_out(week_number: Column) -> Column:
    """Return whether a county's week is held out, staggered across counties by the last character of the code."""
    return (week_number + F.ascii(F.substring("county", -1, 1))) % HOLDOUT_INTERVAL == 0


def _build_week_grid(
    readings: DataFrame, counties: DataFrame, first_week: date, n_weeks: int
) -> DataFrame:
    """Return one row per reporting county and week. `seen` is the log-scale mean, null if missing or held out."""
    start_ms = (first_week - date(1970, 1, 1)).days * DAY_MS
    period = TimeRange(start_ms, start_ms + n_weeks * 7 * DAY_MS)
    means_by_week = F.map_from_entries(
        F.collect_list(F.struct("week_start", "mean_aqi"))
    )
    is_training_week = F.col("actual_aqi").isNotNull() & ~is_held_out(F.col("number"))
    return (
        weekly_series(readings.where(period.holds()))
        .groupBy("county")
        .agg(means_by_week.alias("means"))
        .join(counties.select("county", "state_name"), "county")
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(n_weeks))))
        .withColumn(
            "week_start", F.date_add(F.lit(first_week), (F.col("number") - 1) * 7)
        )
        .withColumn("actual_aqi", F.try_element_at("means", "week_start"))
        .withColumn(
            "seen", F.when(is_training_week, to_log(on_scale(F.col("actual_aqi"))))
        )
        .drop("means", "number")
    )


def _with_baseline_and_residual(grid: DataFrame) -> DataFrame:
    """Add the baseline `expected` (weekly level plus county offset) and the residual `local`."""
    county_window = Window.partitionBy("county")
    weekly_levels = grid.groupBy("week_start").agg(F.avg("seen").alias("level"))
    level = F.coalesce(
        "level", F.avg("level").over(county_window), to_log(F.lit(DEFAULT_AQI))
    )
    offset = F.coalesce(
        F.avg(F.col("seen") - F.col("level")).over(county_window), F.lit(0.0)
    )
    # The broadcast side has one row per week of the period.
    return (
        grid.join(F.broadcast(weekly_levels), "week_start")
        .withColumn("level", level)
        .withColumn("expected", F.col("level") + offset)
        .withColumn("local", F.col("seen") - F.col("expected"))
        .drop("level", "seen")
    )


def _with_spatial_features(grid: DataFrame, counties: DataFrame) -> DataFrame:
    """Add the smoothed mean residuals of the rest of the state (`state`) and of neighboring counties (`nearby`)."""
    observed = grid.where(F.col("local").isNotNull())
    state_totals = observed.groupBy("state_name", "week_start").agg(
        F.count("*").alias("n_state"), F.sum("local").alias("state")
    )
    neighbor_totals = (
        borders(counties)
        .join(
            observed.select(F.col("county").alias("neighbor"), "week_start", "local"),
            "neighbor",
        )
        .groupBy("county", "week_start")
        .agg(F.count("*").alias("n_nearby"), F.sum("local").alias("nearby"))
    )
    own_residual = F.coalesce("local", F.lit(0.0))
    own_count = F.col("local").isNotNull().cast("int")
    return (
        grid.join(state_totals, ["state_name", "week_start"], "left")
        .join(neighbor_totals, ["county", "week_start"], "left")
        .fillna(0, ["n_state", "state", "n_nearby", "nearby"])
        .withColumn(
            "state",
            (F.col("state") - own_residual) / (F.col("n_state") - own_count + 1),
        )
        .withColumn(
            "nearby",
            (F.col("nearby") + STATE_WEIGHT * F.col("state"))
            / (F.col("n_nearby") + STATE_WEIGHT),
        )
    )


def _features() -> list[Column]:
    county_window = Window.partitionBy("county").orderBy("week_start")
    residuals = (F.col("local"), F.col("local") - F.col("nearby"))
    lag_features = (
        F.coalesce(F.lag(value, lag).over(county_window), F.lit(0.0))
        for value in residuals
        for lag in (-2, -1, 1, 2)
    )
    return [F.col("nearby"), F.col("state"), *lag_features]
