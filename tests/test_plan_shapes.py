"""Tests for the physical plan properties that let queries scale to large, skewed inputs."""

from __future__ import annotations

import re

import pytest

from hazeline.analyses import certainty, daily
from hazeline.analyses.reports import STANDARD_REPORTS, TOP_YEARLY_CHANGES
from hazeline.plans.catalog import get_all_queries
from hazeline.runtime.settings import default_settings
from hazeline.sources.tables import read_table
from tests.support import NO_BROADCAST, with_read_counter, get_physical_plan

QUERIES = get_all_queries()

# Maximum shuffle count for each query that runs as a single lazy plan over the readings table.
EXPECTED_SHUFFLES = {
    "calendar_fields": 1,
    "mean_by_weekday": 1,
    "mean_by_month": 1,
    "mean_by_county": 1,
    "weekly_means": 1,
    "county_period_extremes": 2,
    "weekly_deltas": 2,
    "yearly_deltas": 2,
    "weekly_change_by_week_rule": 2,
    "annual_county_summary": 2,
    "unhealthy_streaks": 2,
    "rolling_means": 2,
    "seasonal_anomalies": 1,
    "filled_weekly_series": 2,
    "county_trends": 2,
    "county_mean_intervals": 2,
    "weekend_effect": 2,
    "state_county_rankings": 2,
    "readings_quality_profile": 2,
}


def assert_reduced_before_any_shuffle(plan: str) -> None:
    """Assert that readings are scanned once and aggregated in that stage, with no Python operators or cross joins."""
    plan_above_scan, _ = re.split(r".*FileScan.*readings\.parquet.*", plan)
    assert "HashAggregate" in plan_above_scan.rpartition("Exchange")[2]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_readings_are_aggregated_before_shuffle(spark, small_tables, name):
    plan = get_physical_plan(QUERIES[name](spark, small_tables))
    assert_reduced_before_any_shuffle(plan)
    assert "SinglePartition" not in plan
    assert plan.count("- Exchange") <= EXPECTED_SHUFFLES[name]


@pytest.mark.parametrize("report", STANDARD_REPORTS, ids=lambda report: report.name)
def test_reports_avoid_global_sort(spark, small_tables, report):
    plan = get_physical_plan(
        report.compute(read_table(spark, small_tables, "readings"))
    )
    assert_reduced_before_any_shuffle(plan)
    assert "rangepartitioning" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables):
    assert "GreaterThanOrEqual(epoch_ms,1577836800000)" in get_physical_plan(
        QUERIES["mean_by_county"](spark, small_tables)
    )
    assert "GreaterThan(aqi,100)" in get_physical_plan(
        QUERIES["unhealthy_streaks"](spark, small_tables)
    )
    assert "ReadSchema: struct<epoch_ms:bigint>" in get_physical_plan(
        QUERIES["calendar_fields"](spark, small_tables)
    )
    assert "In(county, [G0600070" in get_physical_plan(
        TOP_YEARLY_CHANGES.compute(read_table(spark, small_tables, "readings"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "state_county_rankings",
        "top_words_by_source",
        "stratified_reading_sample",
        "watchlist_top_yearly_changes",
    ],
)
def test_top_k_queries_apply_partial_limit_before_shuffle(spark, small_tables, name):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES[name](spark, small_tables)),
    )


def test_lines_and_exports_are_parsed_once(spark, small_tables):
    assert (
        get_physical_plan(QUERIES["rejected_reading_lines"](spark, small_tables)).count(
            "split("
        )
        == 1
    )
    plan = get_physical_plan(QUERIES["export_reconciliation"](spark, small_tables))
    assert plan.count("from_json(") == plan.count("variant_get(") == 1
    assert not re.search(r"Generate.*\bbody#", plan)


@pytest.mark.parametrize(
    ("analysis", "other_tables"),
    [
        (daily.reporting_gaps, []),
        (certainty.ranking_restatements, ["reading_feed"]),
    ],
)
def test_multi_step_analyses_scan_readings_once(
    spark, small_tables, analysis, other_tables
):
    source_df = read_table(spark, small_tables, "readings")
    readings, read_counter = with_read_counter(source_df)
    with default_settings(spark, NO_BROADCAST):
        analysis(
            readings, *(read_table(spark, small_tables, name) for name in other_tables)
        ).collect()
    assert read_counter.value == source_df.count()
