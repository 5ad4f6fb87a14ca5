"""Validate the models against brute-force reference fits and held-out readings."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.analyses.weekly import detect_level_shifts
from hazeline.functions.calendar import DAY_MS
from hazeline.models import forecasts, gap_filling
from hazeline.models.profiles import cluster_profiles
from hazeline.models.season_adjustment import season_adjusted_means
from hazeline.sources.tables import read_table
from tests.support import (
    make_dated_readings,
    make_df,
    to_epoch_ms,
    load_pandas_readings,
    query_cases,
    rows,
    read_output_table,
)

WEEK_KEY = ["county", "week_start"]


def to_indexed_pandas(result: DataFrame | pa.Table, keys: list[str]) -> pd.DataFrame:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pandas().set_index(keys).sort_index()


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def backtest_weeks(tables: str) -> pd.DataFrame:
    """Return the mean and max AQI per county and backtest week, with the prior week's mean as `previous`."""
    weeks = (
        load_pandas_readings(tables)
        .groupby(WEEK_KEY)["aqi"]
        .agg(["mean", "max"])
        .reset_index()
    )
    lagged = weeks.assign(
        week_start=weeks["week_start"] + timedelta(7), previous=weeks["mean"]
    )[[*WEEK_KEY, "previous"]]
    return (
        weeks[weeks["week_start"] >= date(2020, 7, 5)]
        .merge(lagged)
        .set_index(WEEK_KEY)
        .sort_index()
    )


@query_cases("season_adjusted_county_means")
def test_adjusted_means_match_least_squares_fit(tables, result):
    readings = load_pandas_readings(tables)
    county_idx = pd.factorize(readings["county"], sort=True)[0]
    month_idx = pd.factorize(readings["day"].dt.to_period("M"))[0]
    aqi = readings["aqi"].to_numpy(float)
    month_effects = np.zeros(month_idx.max() + 1)
    for _ in range(500):
        county_levels = np.bincount(
            county_idx, aqi - month_effects[month_idx]
        ) / np.bincount(county_idx)
        month_effects = np.bincount(
            month_idx, aqi - county_levels[county_idx]
        ) / np.bincount(month_idx)
    actual = to_indexed_pandas(result, ["county"])
    np.testing.assert_allclose(
        actual["adjusted_aqi"], county_levels, rtol=1e-9, atol=1e-4
    )
    unadjusted = readings.groupby("county")["aqi"].agg(["size", "mean"])
    np.testing.assert_allclose(actual[["n_readings", "mean_aqi"]], unadjusted)


def test_counties_with_disjoint_months_are_adjusted_independently(spark):
    connected = [
        ("winter", 10, "2020-01-01"),
        ("both", 20, "2020-01-01"),
        ("both", 60, "2020-07-01"),
    ]
    connected += [("summer", 50, "2020-07-01")]
    isolated = [
        ("apart", 7, "1999-01-01"),
        ("apart", 9, "1999-02-01"),
        ("alone", 3, "1998-01-01"),
    ]
    adjusted = dict(
        rows(
            season_adjusted_means(
                make_dated_readings(spark, connected + isolated)
            ).select("county", "adjusted_aqi")
        )
    )
    assert adjusted == pytest.approx(
        {"winter": 30, "both": 40, "summer": 30, "apart": 8, "alone": 3}
    )


def split_segments(means: pd.Series) -> list[pd.Series]:
    values = means.to_numpy()
    candidate_splits = range(52, len(values) - 51)
    if not candidate_splits:
        return [means]
    best_split = min(
        candidate_splits,
        key=lambda i: values[:i].var() * i + values[i:].var() * (len(values) - i),
    )
    if abs(values[:best_split].mean() - values[best_split:].mean()) <= 10:
        return [means]
    return split_segments(means.iloc[:best_split]) + split_segments(
        means.iloc[best_split:]
    )


@query_cases("county_level_shifts")
def test_level_shifts_match_exhaustive_split_search(tables, result):
    weekly_means = load_pandas_readings(tables).groupby(WEEK_KEY)["aqi"].mean()
    expected = [
        (
            *segment.index[0],
            segment.index[-1][1],
            len(segment),
            pytest.approx(segment.mean()),
        )
        for _, means in weekly_means.groupby("county")
        for segment in split_segments(means)
    ]
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == expected


def test_level_shifts_use_earliest_tied_split_and_ignore_shift_at_threshold(spark):
    series_by_county = {
        "tied": [0, 0, 33, 0, 0],
        "ten": [1, 1, 11, 11],
        "steps": [0, 0, 20, 20, 90, 90],
    }
    readings = [
        (county, aqi, week * 7 * DAY_MS)
        for county, series in series_by_county.items()
        for week, aqi in enumerate(series)
    ]
    actual = detect_level_shifts(
        make_df(spark, "readings", readings), min_weeks=2
    ).orderBy("county", "first_week")
    assert rows(actual.select("county", "n_weeks")) == [("steps", 2)] * 3 + [
        ("ten", 4),
        ("tied", 2),
        ("tied", 3),
    ]


@pytest.mark.parametrize("inputs", ["medium_tables", "odd_tables"])
def test_clusters_converge_and_beat_peak_quarter_baseline(spark, tables, output):
    readings = load_pandas_readings(tables)
    means = (
        readings.groupby(["county", readings["day"].dt.month])["aqi"]
        .mean()
        .unstack()
        .dropna()
    )
    profiles = means.div(means.mean(axis=1), axis=0)[means.mean(axis=1) > 0]
    result = to_indexed_pandas(
        cluster_profiles(read_table(spark, tables, "readings"), output), ["county"]
    )
    assert result["peak_month"].to_dict() == profiles.idxmax(axis=1).to_dict()

    centers = profiles.groupby(result["cluster"]).mean()
    assert list(centers.index) == [0, 1, 2, 3]
    stored_centers = to_indexed_pandas(
        read_output_table(spark, output, "centers"), ["cluster"]
    )
    np.testing.assert_allclose(np.stack(stored_centers["center"]), centers)
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centers.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        result["distance"],
        distances[np.arange(len(result)), result["cluster"]],
        atol=1e-12,
    )
    assert (distances.argmin(axis=1) == result["cluster"]).mean() >= 0.98
    baseline_residuals = profiles - profiles.groupby(
        (result["peak_month"] - 1) // 3
    ).transform("mean")
    assert (result["distance"] ** 2).sum() <= (baseline_residuals**2).sum(axis=1).sum()


@pytest.mark.parametrize("n_shapes", [1, 3, 5])
def test_cluster_count_is_distinct_profile_count_capped_at_four(
    spark, output, n_shapes
):
    readings = [
        (
            f"{shape}-{scale}",
            scale * (10 + shape * (month == 1)),
            f"2020-{month:02d}-01",
        )
        for shape in range(n_shapes)
        for scale in (1, 3)
        for month in range(1, 13)
    ]
    clusters = {
        row.cluster
        for row in cluster_profiles(
            make_dated_readings(spark, readings), output
        ).collect()
    }
    assert clusters == set(range(min(n_shapes, 4)))


@query_cases("next_week_forecast")
def test_forecast_beats_persistence_baseline(tables, result):
    expected = backtest_weeks(tables)
    actual = to_indexed_pandas(result, WEEK_KEY)
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(
        actual[["previous_aqi", "actual_aqi"]], expected[["previous", "mean"]]
    )
    assert np.isfinite(actual["predicted_aqi"]).all()
    assert rmse(actual["predicted_aqi"] - expected["mean"]) <= 0.98 * rmse(
        expected["previous"] - expected["mean"]
    )


@query_cases("unhealthy_week_risk", ["odd_tables"])
def test_risk_is_a_probability_for_every_scored_week(tables, result):
    actual = to_indexed_pandas(result, WEEK_KEY)
    assert (
        actual["unhealthy"].to_dict() == (backtest_weeks(tables)["max"] > 100).to_dict()
    )
    assert actual["risk"].between(0, 1).all()


@query_cases("unhealthy_week_risk", ["medium_tables"])
def test_risk_meets_auc_threshold_and_beats_constant_baseline(result):
    actual = to_indexed_pandas(result, WEEK_KEY)
    unhealthy = actual["unhealthy"]
    risk = actual["risk"]
    roc_auc = (risk.rank()[unhealthy].mean() - (unhealthy.sum() + 1) / 2) / (
        ~unhealthy
    ).sum()
    assert roc_auc >= 0.8
    assert rmse(risk - unhealthy) < rmse(unhealthy.mean() - unhealthy)


@pytest.mark.parametrize(
    ("backtest", "column"),
    [(forecasts.backtest_forecast, "predicted_aqi"), (forecasts.backtest_risk, "risk")],
)
def test_predictions_have_no_leakage_from_target_or_future_weeks(
    spark, small_tables, output, backtest, column
):
    readings = read_table(spark, small_tables, "readings")
    perturbed_readings = readings.withColumn(
        "aqi", F.expr(f"if(epoch_ms >= {to_epoch_ms('2020-07-05')}, aqi + 200, aqi)")
    )
    baseline, perturbed = (
        to_indexed_pandas(
            backtest(df, output).where("week_start = '2020-07-05'"), WEEK_KEY
        )
        for df in (readings, perturbed_readings)
    )
    assert len(baseline) > 0
    np.testing.assert_allclose(perturbed[column], baseline[column], rtol=1e-6)


def build_week_grid(tables: str) -> pd.DataFrame:
    """Build a 52-week grid for each known county with readings, with AQI size, sum, mean and a `held_out` flag."""
    week_numbers = {
        date(2020, 1, 5) + timedelta(7 * week): week + 1 for week in range(52)
    }
    readings = load_pandas_readings(tables)
    known_counties = pd.read_parquet(f"{tables}/counties.parquet")["county"]
    filtered = readings[
        readings["week_start"].isin(week_numbers)
        & readings["county"].isin(known_counties)
    ]
    grid_index = pd.MultiIndex.from_product(
        [sorted(set(filtered["county"])), week_numbers], names=WEEK_KEY
    )
    grid = (
        filtered.groupby(WEEK_KEY)["aqi"]
        .agg(["size", "sum", "mean"])
        .reindex(grid_index)
    )
    return grid.assign(
        held_out=[
            (week_numbers[week] + ord(county[-1:] or "\0")) % 10 == 0
            for county, week in grid_index
        ]
    )


@query_cases("missing_week_estimates", ["odd_tables"])
def test_estimates_cover_missing_and_held_out_weeks(tables, result):
    grid = build_week_grid(tables)
    expected = grid[grid["held_out"] | grid["mean"].isna()]
    actual = to_indexed_pandas(result, WEEK_KEY)
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual["actual_aqi"], expected["mean"])
    assert np.isfinite(actual["estimated_aqi"]).all()


@query_cases("missing_week_estimates", ["medium_tables"])
def test_estimates_beat_county_mean_baseline_on_held_out_weeks(tables, result):
    grid = build_week_grid(tables)
    train_totals = grid[~grid["held_out"]].groupby("county")[["size", "sum"]].sum()
    actual = to_indexed_pandas(result, WEEK_KEY)
    scored = actual.join(
        (train_totals["sum"] / train_totals["size"]).rename("usual")
    ).dropna()
    assert len(scored) >= 500
    assert rmse(scored["estimated_aqi"] - scored["actual_aqi"]) <= 0.9 * rmse(
        scored["usual"] - scored["actual_aqi"]
    )


def test_estimates_have_no_leakage_from_held_out_readings(spark, small_tables, output):
    readings = read_table(spark, small_tables, "readings")
    counties = read_table(spark, small_tables, "counties")
    week_number = (
        F.floor((F.col("epoch_ms") - to_epoch_ms("2020-01-05")) / (7 * DAY_MS)) + 1
    )
    perturbed_readings = readings.withColumn(
        "aqi",
        F.col("aqi") + F.when(gap_filling.is_held_out(week_number), 200).otherwise(0),
    )
    baseline, perturbed = (
        to_indexed_pandas(
            gap_filling.estimate_missing_weeks(df, counties, output), WEEK_KEY
        )
        for df in (readings, perturbed_readings)
    )
    np.testing.assert_allclose(perturbed["actual_aqi"], baseline["actual_aqi"] + 200)
    np.testing.assert_allclose(
        perturbed["estimated_aqi"], baseline["estimated_aqi"], rtol=1e-6
    )
