"""Daily peaks and seasonal anomalies must not depend on which counties are treated as hot keys."""

from __future__ import annotations

import random
import re

import pytest

from hazeline.analyses.daily import daily_peaks, seasonal_anomalies
from hazeline.functions.calendar import DAY_MS, MIN_EPOCH_MS, MAX_EPOCH_MS
from hazeline.plans import series
from hazeline.plans.catalog import get_sql_definition
from hazeline.runtime import sizing
from hazeline.sources.parquet import write_table
from hazeline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    row_multiset,
    make_df,
    get_physical_plan,
    run_sql,
)


@pytest.mark.parametrize("busy", [[], ["A", "absent"], ["A", "a", ""]])
def test_peaks_by_month_match_default_peaks_with_nulls_duplicates_and_conflicts(
    spark, busy
):
    # Synthetic readings on both sides of midnight and of the Unix epoch.
    county_codes = ["A", "A", "a", "", None]
    aqi_values = [None, -(2**31), -1, 0, 7, 501, 2**31 - 1]
    timestamps = [
        day * DAY_MS + offset for day in range(-400, 400) for offset in (-1, 0)
    ] + [MIN_EPOCH_MS, MAX_EPOCH_MS, None]
    choice = random.Random(0).choice
    readings = make_df(
        spark,
        "readings",
        [
            (choice(county_codes), choice(aqi_values), choice(timestamps))
            for _ in range(10_000)
        ]
        * 2,
    )
    expected = daily_peaks(readings).selectExpr("county", "month(day)", "day", "aqi")
    assert row_multiset(
        daily_peaks(readings, by_month=True, busy=busy)
    ) == row_multiset(expected)


def test_anomalies_match_sql_on_edge_cases_with_small_tasks_and_hot_keys(
    spark, monkeypatch, odd_tables
):
    readings = read_table(spark, odd_tables, "readings")
    n_tasks = 2 * max(
        spark.sparkContext.defaultParallelism,
        readings.select("county").distinct().count(),
    )
    monkeypatch.setattr(sizing, "ROWS_PER_COLLECTING_TASK", readings.count() // n_tasks)
    assert sizing.count_with_hot_keys(readings, "county")[1]
    expected = run_sql(get_sql_definition(series.seasonal_anomalies), odd_tables)
    assert_same_rows(seasonal_anomalies(readings).toArrow(), expected)


def test_only_counties_above_task_row_limit_are_preaggregated_by_day(
    spark, monkeypatch, output
):
    monkeypatch.setattr(sizing, "ROWS_PER_COLLECTING_TASK", 100)
    row_counts = {"busy": 101, "quiet": 100, None: 101}
    readings = write_table(
        make_df(
            spark,
            "readings",
            [(code, 1, 0) for code, n in row_counts.items() for _ in range(n)],
        ),
        output,
    )
    assert sizing.count_with_hot_keys(readings, "county") == (302, ["busy"])
    assert sizing.count_with_hot_keys(readings.limit(0), "county") == (0, [])
    plan = get_physical_plan(daily_peaks(readings, by_month=True, busy=["busy"]))
    assert re.search(r"partial_max\(aqi.*, EqualTo\(county,busy\)", plan, re.DOTALL)
