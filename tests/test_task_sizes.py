"""Tests that larger inputs increase task count rather than task size, without affecting results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.analyses.changes import weekly_change_by_week_rule
from hazeline.functions.calendar import DAY_MS, WEEK_RULES
from hazeline.jobs.ingest import consolidate_readings
from hazeline.runtime import sizing
from hazeline.runtime.settings import default_settings
from hazeline.sources.parquet import write_table
from hazeline.sources.tables import stream_table
from hazeline.streaming.readings import LargestWeeklyChange
from tests.support import row_multiset, make_df, to_epoch_ms

N_WEEKS = 10
ROWS_PER_TASK = 1000
# Prevent AQE from coalescing the tiny shuffle partitions in these tests.
NO_COALESCING = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


def make_rising_readings(n_counties: int, weeks: range = range(N_WEEKS)) -> list[tuple]:
    """Build synthetic readings of 0, 1, 4, ... 81 for each county, on the Wednesdays of weeks 2 to 11 of 2020."""
    start_ms = to_epoch_ms("2020-01-08")
    return [
        (f"C{county}", week**2, start_ms + week * 7 * DAY_MS)
        for county in range(n_counties)
        for week in weeks
    ]


def expected_largest_changes(n_counties: int) -> list[tuple]:
    return [
        (f"C{county}", rule, 17.0, 2020, 11)
        for county in range(n_counties)
        for rule in WEEK_RULES
    ]


def max_rows_per_task(task_ids: DataFrame) -> int:
    return max(row_multiset(task_ids).values())


@pytest.mark.parametrize("n_counties", [200, 1000])
def test_weekly_change_by_week_rule_bounds_rows_per_task(
    spark, monkeypatch, n_counties
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    result = weekly_change_by_week_rule(
        make_df(spark, "readings", make_rising_readings(n_counties))
    )
    assert (
        max_rows_per_task(result.select(F.spark_partition_id())) * N_WEEKS
        <= 2 * ROWS_PER_TASK
    )
    assert row_multiset(result) == row_multiset(expected_largest_changes(n_counties))


def test_small_scan_tasks_do_not_affect_weekly_change_by_week_rule(
    spark, monkeypatch, output
):
    monkeypatch.setattr(sizing, "ROWS_PER_SCAN_TASK", N_WEEKS)
    n_counties = 2 * spark.sparkContext.defaultParallelism
    readings = write_table(
        make_df(spark, "readings", make_rising_readings(n_counties)), output
    )
    assert row_multiset(weekly_change_by_week_rule(readings)) == row_multiset(
        expected_largest_changes(n_counties)
    )


def test_large_scan_is_split_by_row_count_and_config_is_restored(
    spark, monkeypatch, output
):
    monkeypatch.setattr(sizing, "ROWS_PER_SCAN_TASK", ROWS_PER_TASK)
    n_rows = 4 * spark.sparkContext.defaultParallelism * ROWS_PER_TASK
    with default_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_TASK)}
    ):
        scan = write_table(spark.range(n_rows), output)
    original_conf = spark.conf.getAll
    task_ids = sizing.with_bounded_scan_tasks(
        scan.select(F.spark_partition_id().alias("task")), n_rows
    )
    assert spark.conf.getAll == original_conf
    assert task_ids.count() == n_rows
    assert max_rows_per_task(task_ids) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("n_counties", [400, 2000])
def test_stream_sizes_tasks_by_history_of_counties_in_batch(
    spark, monkeypatch, tmp_path, n_counties
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    input_dir = str(tmp_path / "arrivals")
    job = LargestWeeklyChange(spark, str(tmp_path / "output"))
    for weeks in (range(1, N_WEEKS), range(1)):
        make_df(spark, "readings", make_rising_readings(n_counties, weeks)).write.mode(
            "append"
        ).parquet(input_dir)
        result = job.catch_up(stream_table(spark, "readings", input_dir))
    assert (
        max_rows_per_task(job.changes.written_after(1).select(F.input_file_name()))
        * N_WEEKS
        <= 2 * ROWS_PER_TASK
    )
    assert row_multiset(result) == row_multiset(
        (f"C{county}", N_WEEKS, 17.0) for county in range(n_counties)
    )


@pytest.mark.parametrize("tasks_per_core", [3, 6])
def test_consolidation_bounds_rows_per_task_before_and_after_shuffle(
    spark, monkeypatch, tmp_path, output, tasks_per_core
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    n_rows = tasks_per_core * spark.sparkContext.defaultParallelism * ROWS_PER_TASK
    with default_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_TASK)}
    ):
        timestamps = write_table(spark.range(n_rows), str(tmp_path / "times"))
    # The aqi column identifies each row's scan task, and the output file name identifies its write task.
    archive = timestamps.selectExpr(
        "'A' AS county", "spark_partition_id() AS aqi", "id AS epoch_ms"
    )
    with default_settings(spark, NO_COALESCING):
        original_conf = spark.conf.getAll
        result = consolidate_readings(
            make_df(spark, "export_files", []),
            make_df(spark, "reading_lines", []),
            archive,
            output,
        )
        assert spark.conf.getAll == original_conf
    assert result.count() == n_rows
    assert max_rows_per_task(result.select("aqi")) <= 2 * ROWS_PER_TASK
    assert max_rows_per_task(result.select(F.input_file_name())) <= 2 * ROWS_PER_TASK


def test_consolidation_in_small_tasks_counts_duplicates_and_skips_nulls(
    spark, monkeypatch, output
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    n_copies = 2 * spark.sparkContext.defaultParallelism
    # Synthetic exports and lines, both valid and malformed.
    bodies = [
        '[{"GISJOIN": "A", "aqi": -1, "epoch_time": {"$numberLong": "1"}}, null]',
        "[]",
        "[{",
        None,
    ]
    lines = ["A,5,1", "A,5,2", "A,6,2", ",7,1", "", "A,x,3"]
    archive = [("A", 9, 1), ("A", 9, 3)] * n_copies + [
        (None, 1, 1),
        ("A", None, 1),
        ("A", 1, None),
    ]
    result = consolidate_readings(
        make_df(spark, "export_files", [(1, "f", 0, body) for body in bodies]),
        make_df(spark, "reading_lines", [(1, "f", line) for line in lines]),
        make_df(spark, "readings", archive),
        output,
    )
    assert row_multiset(result) == row_multiset(
        [
            ("A", 1, -1, "export", n_copies + 2),
            ("A", 2, 6, "line", 2),
            ("A", 3, 9, "archive", n_copies),
            ("", 1, 7, "line", 1),
        ]
    )
