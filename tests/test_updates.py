"""Tests for stored table updates with out-of-order, replayed and interrupted batches."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from hazeline.analyses.changes import weekly_means
from hazeline.errors import NoOutputError, ParameterMismatchError
from hazeline.functions.calendar import DAY_MS, HOUR_MS, ISO_WEEKS
from hazeline.jobs import deliveries
from hazeline.jobs.archive import ReadingArchive, WeeklyMeansTable
from hazeline.jobs.deliveries import DeliveredReadings
from hazeline.operators.revisions import (
    apply_revisions,
    build_revision_history,
    filter_valid_messages,
)
from hazeline.runtime.settings import default_settings
from hazeline.sources import stored
from hazeline.sources.replay import split_into_batches
from hazeline.sources.tables import read_table
from tests.stops import Stopped, stop_before_publishing
from tests.support import (
    NO_BROADCAST,
    make_arrow_table,
    row_multiset,
    make_df,
    make_message,
    get_physical_plan,
    rows,
)


@pytest.fixture(autouse=True)
def frequent_merges(monkeypatch):
    monkeypatch.setattr(stored, "MAX_PARTS", 2)


def make_delivery(
    file_id: int, file_name: str, delivered_at: int, aqi_values: list | None
) -> tuple:
    records = [
        {"GISJOIN": "A", "aqi": aqi, "epoch_time": {"$numberLong": 0}}
        for aqi in aqi_values or []
    ]
    return (
        file_id,
        file_name,
        delivered_at,
        None if aqi_values is None else json.dumps(records),
    )


def test_older_message_does_not_overwrite_newer_message(spark, output):
    archive = ReadingArchive(spark, output)
    readings = [
        ("A", 1, 1),
        ("A", 2, 1),
        ("A", 3, 2),
        ("A", 4, 3),
        ("A", 4, 3),
        ("A", None, 4),
    ]
    archive.create(make_df(spark, "readings", readings))
    newer_batch = make_df(
        spark,
        "reading_feed",
        [
            make_message(8, "A", 1, 80),
            make_message(9, "A", 2, None),
            make_message(7, None, 1, 5),
        ],
    )
    older_batch = make_df(
        spark,
        "reading_feed",
        [
            make_message(1, "A", 1, 10),
            make_message(2, "A", 2, 20),
            make_message(3, "B", 1, 30),
        ],
    )
    archive.merge(newer_batch)
    archive.compact()
    archive.merge(older_batch)
    expected = [("A", 1, 80, 8), ("A", 3, 4, None), ("A", 3, 4, None), ("B", 1, 30, 3)]
    assert row_multiset(archive.read()) == row_multiset(expected)

    archive.create(make_df(spark, "readings", []))
    archive.merge(newer_batch)
    with pytest.raises(Stopped), stop_before_publishing(output):
        archive.merge(make_df(spark, "reading_feed", [make_message(99, "A", 3, None)]))
    assert row_multiset(ReadingArchive(spark, output).read()) == row_multiset(expected)
    assert row_multiset(archive.read(version=2)) == row_multiset(expected[:3])
    assert rows(archive.quarantine.read().select("message_id", "reason")) == [
        (7, "no_county")
    ]


def test_refresh_returns_only_changed_weeks(spark, output):
    week1_ms, week2_ms, week3_ms = (4 + 7 * week * DAY_MS for week in range(3))
    table = WeeklyMeansTable(
        spark,
        output,
        make_df(spark, "readings", [("A", 10, week1_ms), ("A", 20, week2_ms)] * 2),
    )
    messages = [
        make_message(1, "A", week1_ms, None),
        make_message(2, "A", week3_ms, 5),
        make_message(3, "B", week1_ms, None),
    ]
    messages += [
        make_message(4, "A", week2_ms, 30),
        make_message(5, "A", week2_ms + 1, 10),
    ]
    changed_weeks = table.refresh(make_df(spark, "reading_feed", messages))
    assert sorted(rows(changed_weeks)) == [
        ("A", 1970, 1, 2, 0, 10.0, None),
        ("A", 1970, 3, 0, 1, None, 5.0),
    ]
    assert sorted(rows(table.read())) == [
        ("A", 1970, 2, 2, 20.0),
        ("A", 1970, 3, 1, 5.0),
    ]


def test_incremental_refresh_matches_full_recomputation(spark, odd_tables, output):
    readings = read_table(spark, odd_tables, "readings")
    feed = read_table(spark, odd_tables, "reading_feed")
    table = WeeklyMeansTable(spark, output, readings)
    first_batch, second_batch = split_into_batches(feed, "message_id", 2)
    table.refresh(first_batch)
    with pytest.raises(Stopped), stop_before_publishing(output):
        table.refresh(second_batch)
    table.refresh(second_batch)
    assert rows(table.refresh(feed)) == []
    assert row_multiset(table.read()) == row_multiset(
        weekly_means(apply_revisions(readings, filter_valid_messages(feed)))
    )


def test_redelivered_file_replaces_its_records(spark, output):
    first_batch = [
        make_delivery(1, "a", 5, [1, 2]),
        make_delivery(2, "b", 5, [3]),
        make_delivery(3, "c", 5, [4]),
        make_delivery(4, "d", 5, [5]),
    ]
    second_batch = [make_delivery(5, "a", 5, ["x", 6]), make_delivery(6, "b", 4, [7])]
    second_batch += [make_delivery(7, "c", 6, None), make_delivery(8, "d", 6, [])]
    table = DeliveredReadings(spark, output)
    table.load(make_df(spark, "export_files", first_batch))
    with pytest.raises(Stopped), stop_before_publishing(output):
        table.load(make_df(spark, "export_files", second_batch))
    assert sorted(row.aqi for row in table.read().collect()) == [1, 2, 3, 4, 5]

    for _ in range(2):
        DeliveredReadings(spark, output).load(
            make_df(spark, "export_files", first_batch + second_batch)
        )
        current = table.read().select("file_name", "position", "file_id", "aqi")
        assert sorted(rows(current)) == [("a", 2, 5, 6), ("b", 1, 2, 3), ("c", 1, 3, 4)]
    assert dict(rows(table.quarantine.read().select("file_id", "reason"))) == {
        5: "invalid_aqi",
        7: "unreadable_file",
    }
    assert table.ledger.read().count() == 8


@pytest.mark.parametrize("step_ms", [1, HOUR_MS // 3, HOUR_MS])
def test_revision_history_skips_no_op_messages(spark, step_ms):
    aqi_values = [None, 10, 10, 20, 20, 20, None, None, 20, 10, 10]
    messages = [
        make_message(step, "A", 0, aqi, received_ms=step * step_ms)
        for step, aqi in enumerate(aqi_values)
    ]
    superseded = make_message(-1, "A", 0, 99, received_ms=3 * step_ms)
    history = build_revision_history(
        make_df(spark, "reading_feed", [*messages, *messages, superseded])
    )
    intervals = [(1, 3, 10), (3, 6, 20), (8, 9, 20), (9, None, 10)]
    assert row_multiset(history) == row_multiset(
        ("A", 0, start * step_ms, end and end * step_ms, aqi, start)
        for start, end, aqi in intervals
    )


def test_merge_and_compact_require_existing_archive(spark, output):
    archive = ReadingArchive(spark, output)
    with pytest.raises(NoOutputError):
        archive.merge(make_df(spark, "reading_feed", [make_message(1, "A", 1, 10)]))
    with pytest.raises(NoOutputError):
        archive.compact()
    assert archive.folder.n_versions() == 0


def test_reading_merged_archive_scans_base_rows_once(spark, output):
    archive = ReadingArchive(spark, output)
    archive.create(make_df(spark, "readings", [("A", 1, 1)]))
    archive.merge(make_df(spark, "reading_feed", [make_message(1, "A", 1, 10)]))
    with default_settings(spark, NO_BROADCAST):
        assert get_physical_plan(archive.read()).count("v000001/rows") == 1


def test_refresh_prunes_archive_scan_and_rejects_changed_archive_or_rule(
    spark, tmp_path, output, monkeypatch
):
    def append_to_archive(name: str, aqi: int):
        pq.write_table(
            make_arrow_table("readings", [("A", aqi, 0)]), tmp_path / f"{name}.parquet"
        )
        return spark.read.parquet(f"{tmp_path}/*.parquet")

    archive = append_to_archive("first", 10)
    messages = make_df(
        spark,
        "reading_feed",
        [make_message(1, "A", 0, 20), make_message(2, "A", 900 * DAY_MS + 5, 30)],
    )
    table = WeeklyMeansTable(spark, output, archive)
    plans = []
    original_write = table.weeks.write
    monkeypatch.setattr(
        table.weeks,
        "write",
        lambda version, df: plans.append(get_physical_plan(df))
        or original_write(version, df),
    )
    table.refresh(messages)
    for start_ms in (0, 900 * DAY_MS):
        assert (
            f"And(GreaterThanOrEqual(epoch_ms,{start_ms}),LessThan(epoch_ms,{start_ms + DAY_MS}))"
            in plans[-1]
        )

    assert rows(WeeklyMeansTable(spark, output, archive).refresh(messages)) == []
    with pytest.raises(ParameterMismatchError, match="rule was"):
        WeeklyMeansTable(spark, output, archive, ISO_WEEKS).refresh(messages)
    for other_archive in (
        append_to_archive("grown", 100),
        make_df(spark, "readings", [("A", 11, 0)]),
        None,
    ):
        with pytest.raises(ParameterMismatchError, match="archive was"):
            WeeklyMeansTable(spark, output, other_archive).refresh(messages)
    assert sorted(row.mean_aqi for row in table.read().collect()) == [20, 30]


def test_load_reads_only_new_file_bodies_without_shuffling_them(
    spark, tmp_path, output, monkeypatch
):
    def deliver(mtime: int, *file_ids: int):
        exports = make_arrow_table(
            "export_files",
            [
                make_delivery(file_id, str(file_id), 0, [file_id])
                for file_id in file_ids
            ],
        )
        pq.write_table(exports, tmp_path / f"{mtime}.parquet")
        os.utime(tmp_path / f"{mtime}.parquet", (mtime, mtime))
        return spark.read.parquet(f"{tmp_path}/*.parquet")

    parse_inputs = []
    original_parse = deliveries.parse_exports
    monkeypatch.setattr(
        deliveries,
        "parse_exports",
        lambda df: parse_inputs.append(df) or original_parse(df),
    )
    monkeypatch.setattr(deliveries, "spread", lambda df: df)
    table = DeliveredReadings(spark, output)
    with default_settings(spark, NO_BROADCAST):
        table.load(deliver(1, 1, 3))
        all_deliveries = deliver(2, 0, 2, 4)
        table.load(all_deliveries)
        table.load(all_deliveries)
        plan = get_physical_plan(parse_inputs[-1])
    assert len(parse_inputs) == table.folder.n_versions() == 2
    plan_above_scan, _, scan = plan.partition("FileScan")
    assert (
        "Exchange" not in plan_above_scan
        and "file_modification_time" in scan.partition("Format:")[0]
    )
    assert sorted(row.aqi for row in table.read().collect()) == [0, 1, 2, 3, 4]


def test_key_filter_false_positives_do_not_duplicate_loaded_deliveries(
    spark, output, monkeypatch
):
    monkeypatch.setattr("hazeline.operators.joins.FILTER_WORD_BITS", 1)
    all_deliveries = make_df(
        spark, "export_files", [make_delivery(n, str(n), 0, [n]) for n in range(300)]
    )
    table = DeliveredReadings(spark, output)
    table.load(all_deliveries.where("file_id % 2 = 0"))
    table.load(all_deliveries)
    assert sorted(row.aqi for row in table.read().collect()) == list(range(300))
