"""Quality profile counts must be exact regardless of how readings are distributed across series and tasks."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hazeline.analyses.quality import quality_profile
from hazeline.functions.calendar import DAY_MS
from hazeline.runtime import sizing
from tests.support import row_multiset, make_df


def reference_profile(readings: list[tuple], county_code: str | None) -> tuple:
    county_readings = [
        (aqi, epoch_ms) for county, aqi, epoch_ms in readings if county == county_code
    ]
    distinct_aqi_counts = Counter(
        epoch_ms
        for aqi, epoch_ms in set(county_readings)
        if aqi is not None and epoch_ms is not None
    )
    return (
        county_code,
        len(county_readings),
        sum(aqi is None for aqi, _ in county_readings),
        sum(epoch_ms is None for _, epoch_ms in county_readings),
        sum(aqi is not None and not 0 <= aqi <= 500 for aqi, _ in county_readings),
        len(county_readings) - len(set(county_readings)),
        sum(n > 1 for n in distinct_aqi_counts.values()),
    )


@pytest.mark.parametrize("small_tasks", [False, True])
def test_null_duplicate_and_conflict_counts_are_exact_over_full_timestamp_range(
    spark, monkeypatch, small_tasks
):
    # Synthetic readings, skewed toward county A.
    county_codes = ["A", "A", "A", "a", "", None]
    aqi_values = [None, -(2**31), -1, 0, 500, 501, 2**31 - 1]
    timestamps = [
        day * DAY_MS + offset for day in range(-300, 300) for offset in (-1, 0, 1)
    ]
    timestamps += [
        *range(2, 600),
        -(2**63),
        1 - 2**63,
        2**63 - 2,
        2**63 - 1,
        *[None] * 20,
    ]
    choice = random.Random(0).choice
    readings = [
        (choice(county_codes), choice(aqi_values), choice(timestamps))
        for _ in range(20_000)
    ] + [("A", 0, 0)] * 5000
    if small_tasks:
        n_tasks = 2 * spark.sparkContext.defaultParallelism
        monkeypatch.setattr(
            sizing, "ROWS_PER_COLLECTING_TASK", len(readings) // n_tasks
        )
    result = quality_profile(
        make_df(spark, "readings", readings),
        make_df(spark, "county string", [("A",), (None,)]),
    )
    assert row_multiset(result) == row_multiset(
        (*reference_profile(readings, code), code == "A") for code in set(county_codes)
    )


def test_duplicate_county_entry_produces_duplicate_profile_rows(spark):
    result = quality_profile(
        make_df(spark, "readings", [("A", 1, 1)]),
        make_df(spark, "county string", [("A",)] * 2),
    )
    assert row_multiset(result) == {("A", 1, 0, 0, 0, 0, 0, True): 2}
