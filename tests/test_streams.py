"""Tests for streaming jobs with late-arriving data and recovery from failures around publishing."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from hazeline.errors import ParameterMismatchError
from hazeline.functions.calendar import DAY_MS, HOUR_MS, ISO_WEEKS
from hazeline.operators import joins
from hazeline.plans.catalog import get_sql_definition
from hazeline.sources import stored
from hazeline.sources.replay import DEFAULT_BATCHES, replay_table
from hazeline.sources.tables import read_table, table_path
from hazeline.streaming.catalog import STREAMS
from hazeline.streaming.readings import CountyLeaderboard
from tests.stops import stop_after_publishing, stop_before_publishing
from tests.support import (
    make_arrow_table,
    make_df,
    make_message,
    get_physical_plan,
    rows,
)

TEXT_INPUTS = {"period_extremes": "reading_lines", "word_count": "text_lines"}


class StreamHarness:
    """Writes input files for a streaming job and recreates the job on each run to simulate a restart."""

    def __init__(self, spark, name: str, folder: Path, *lookups: DataFrame):
        self.spark = spark
        self.kind = STREAMS[name]
        self.lookups = lookups
        self.arrivals = folder / "arrivals"
        self.output = str(folder / "output")
        self.arrivals.mkdir()

    def deliver(self, data: pa.Table | list[tuple]) -> StreamHarness:
        path = self.arrivals.with_name(uuid.uuid4().hex)
        if self.kind.table is None:
            path.write_bytes(
                "".join(
                    f"{line}\n" for line in ["", *data.columns[-1].to_pylist()]
                ).encode()
            )
        else:
            pq.write_table(
                (
                    data
                    if isinstance(data, pa.Table)
                    else make_arrow_table(self.kind.table, data)
                ),
                path,
            )
        path.rename(self.arrivals / path.name)
        return self

    def job(self):
        return self.kind.job(self.spark, self.output, *self.lookups)

    def run(self) -> DataFrame:
        return self.job().catch_up(self.kind.source(self.spark, str(self.arrivals), 1))


def run_with_stops(spark, name: str, tables: str, folder: Path) -> pa.Table:
    """Run a stream over three batches, injecting failures just before and after the second is published."""
    harness = StreamHarness(
        spark,
        name,
        folder,
        *(read_table(spark, tables, lookup) for lookup in STREAMS[name].lookups),
    )
    data = pq.read_table(table_path(tables, STREAMS[name].table or TEXT_INPUTS[name]))
    first_batch, second_batch, third_batch = (
        data.take(list(range(offset, len(data), 3))) for offset in range(3)
    )
    harness.deliver(first_batch).run()
    harness.deliver(second_batch)
    for inject_failure in (stop_before_publishing, stop_after_publishing):
        with pytest.raises(StreamingQueryException, match="Stopped"), inject_failure(
            harness.output
        ):
            harness.run()
    return harness.deliver(third_batch).run().toArrow()


@pytest.fixture(scope="module")
def interrupted(spark, odd_tables, tmp_path_factory):
    """Run every stream with injected failures, frequent compaction and key filters with many false positives."""
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(stored, "MAX_PARTS", 2)
        patch.setattr(joins, "FILTER_WORD_BITS", 1)
        return {
            name: pool.submit(
                run_with_stops, spark, name, odd_tables, tmp_path_factory.mktemp(name)
            )
            for name in STREAMS
        }


def test_leaderboard_updates_as_files_arrive_and_county_can_reenter(spark, tmp_path):
    harness = StreamHarness(spark, "county_leaderboard", tmp_path)
    job = CountyLeaderboard(spark, harness.output, k=1)
    query = job.start(
        harness.kind.source(spark, str(harness.arrivals)), every="200 milliseconds"
    )
    cleanest = []
    try:
        for readings in ([("A", 10, 0), ("B", 20, 0)], [("A", 50, 0)], [("B", 90, 0)]):
            harness.deliver(readings)
            while job.folder.n_versions() == len(cleanest):
                query.processAllAvailable()
            cleanest += rows(
                job.read().where("side = 'cleanest'").select("county", "mean_aqi")
            )
    finally:
        query.stop()
    assert cleanest == [("A", 10.0), ("B", 20.0), ("A", 30.0)]


def test_replay_table_emits_all_rows_in_multiple_batches(spark, small_tables, output):
    batch_sizes = []
    writer = replay_table(spark, small_tables, "readings").writeStream.trigger(
        availableNow=True
    )
    query = writer.foreachBatch(
        lambda batch, _: batch_sizes.append(batch.count())
    ).start(checkpointLocation=output)
    query.awaitTermination()
    assert len(batch_sizes) == DEFAULT_BATCHES and min(batch_sizes) > 0
    assert sum(batch_sizes) == read_table(spark, small_tables, "readings").count()


def test_deleting_latest_reading_restores_previous_reading(spark, tmp_path):
    harness = StreamHarness(spark, "current_aqi", tmp_path)
    harness.deliver(
        [
            make_message(1, "A", 1, 10),
            make_message(2, "A", 2, 20),
            make_message(3, "B", 1, 30),
            make_message(4, "C", 1, 40),
        ]
    )
    harness.run()
    superseded = make_message(0, "C", 1, None)
    harness.deliver(
        [
            make_message(5, "A", 1, 11),
            make_message(6, "A", 2, None),
            make_message(7, "B", 1, None),
            superseded,
        ]
    )
    assert sorted(rows(harness.run())) == [("A", 1, 11, 5), ("C", 1, 40, 4)]


def test_late_reading_merges_two_spells(spark, tmp_path):
    gap_ms = 72 * HOUR_MS
    harness = StreamHarness(spark, "unhealthy_spells", tmp_path)
    assert (
        len(
            rows(
                harness.deliver(
                    [("A", 101, 0), ("A", 150, 2 * gap_ms), ("A", 120, 3 * gap_ms + 1)]
                ).run()
            )
        )
        == 3
    )
    merged = harness.deliver([("A", 110, gap_ms), ("A", 100, 3 * gap_ms)]).run()
    assert sorted(rows(merged)) == [
        ("A", 0, 2 * gap_ms, 3, 150),
        ("A", 3 * gap_ms + 1, 3 * gap_ms + 1, 1, 120),
    ]


def test_late_message_is_written_to_late_table_once(spark, tmp_path):
    messages = [
        make_message(1, "A", 0, 10, received_ms=72 * HOUR_MS),
        make_message(2, "A", 0, 90, received_ms=72 * HOUR_MS + 1),
    ]
    harness = StreamHarness(spark, "daily_means_on_time", tmp_path)
    daily_means = harness.deliver(messages * 2).deliver(messages).run()
    assert rows(daily_means.drop("day")) == [("A", 1, 1, 10.0, 10)]
    assert rows(harness.job().late.read()) == messages[1:]


def test_alert_is_appended_by_first_triggering_batch(spark, tmp_path):
    watchlists = make_df(
        spark, "watchlists", [(1, "A", None), (2, "A", 150), (2, "A", 200)]
    )
    harness = StreamHarness(spark, "watchlist_alerts", tmp_path, watchlists)
    assert rows(harness.deliver([make_message(1, "A", 0, 150)]).run().drop("day")) == [
        (1, "A", 100)
    ]
    harness.deliver([make_message(2, "A", 1, 151)]).run()
    assert rows(
        harness.job().alerts.written_after(1).select("watchlist_id", "alert_level")
    ) == [(2, 150)]


def test_confirmation_window_is_one_day_inclusive_in_both_directions(spark, tmp_path):
    counties = make_df(
        spark, "counties", [("A", None, "S", 1, ["B"]), ("B", None, "S", 1, None)]
    )
    event_times = [
        HOUR_MS + offset for offset in (-DAY_MS - 1, -DAY_MS, 0, DAY_MS, DAY_MS + 1)
    ]
    harness = StreamHarness(spark, "neighbor_confirmations", tmp_path, counties)
    harness.deliver(
        [
            make_message(message_id, "A", epoch_ms, 101)
            for message_id, epoch_ms in enumerate(event_times)
        ]
    ).run()
    confirmations = (
        harness.deliver([make_message(5, "B", HOUR_MS, 101)])
        .run()
        .orderBy("message_id")
    )
    assert [row.n_confirming for row in confirmations.collect()] == [0, 1, 1, 1, 0, 1]

    harness.deliver([make_message(6, "B", HOUR_MS + 1, 101)]).run()
    assert sorted(
        rows(harness.job().confirmations.written_after(2).select("message_id"))
    ) == [(4,), (6,)]
    assert rows(harness.job().cover.written_after(2).select("county", "slot")) == [
        ("B", 1)
    ]


def test_stream_fails_when_tables_are_ahead_of_checkpoint(spark, tmp_path):
    harness = StreamHarness(spark, "unhealthy_spells", tmp_path).deliver(
        [("A", 101, 0)]
    )
    for _ in range(2):
        with harness.job().folder.new_version():
            pass
    with pytest.raises(StreamingQueryException, match="CheckpointMismatchError"):
        harness.run()


@pytest.mark.parametrize(
    ("name", "change"),
    [
        ("county_leaderboard", {"k": 3}),
        ("largest_weekly_change", {"rule": ISO_WEEKS}),
        ("weekly_means", {"rule": ISO_WEEKS}),
        ("unhealthy_spells", {"above": 150}),
        ("unhealthy_spells", {"max_gap_ms": 1}),
        ("daily_means_on_time", {"max_delay_ms": 1}),
        ("neighbor_confirmations", {"reach_ms": 1}),
    ],
)
def test_resuming_stream_with_changed_parameters_fails(spark, tmp_path, name, change):
    harness = StreamHarness(
        spark,
        name,
        tmp_path,
        *(make_df(spark, lookup, []) for lookup in STREAMS[name].lookups),
    )
    with harness.job().folder.new_version():
        pass
    changed_job = harness.kind.job(spark, harness.output, *harness.lookups, **change)
    with pytest.raises(
        ParameterMismatchError, match=f"continued: {next(iter(change))} was [^;]*$"
    ):
        changed_job.start(harness.kind.source(spark, str(harness.arrivals)))


def test_weekly_means_stream_reads_each_batch_once(spark, tmp_path):
    harness = StreamHarness(spark, "weekly_means", tmp_path)
    for batch_id in range(2):
        harness.deliver(
            [make_message(10 * batch_id + n, "A", n * DAY_MS, n) for n in range(10)]
        )
    query = harness.job().start(harness.kind.source(spark, str(harness.arrivals), 1))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [10, 10]


def test_county_filter_is_pushed_down_to_history_scan(spark, tmp_path):
    harness = StreamHarness(spark, "unhealthy_spells", tmp_path)
    harness.deliver([(f"C{n}", 101, 0) for n in range(100)]).run()
    history = harness.job().spells.stored_rows()
    for path in history.inputFiles():
        buckets = pq.read_table(path)["bucket"].to_pylist()
        assert buckets == sorted(buckets)
    filtered = joins.CountyFilter(make_df(spark, "county string", [("C7",)]))(history)
    assert rows(filtered.select("county")) == [("C7",)]
    assert f"EqualTo(bucket,{filtered.first().bucket})" in get_physical_plan(filtered)
