from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazeline.cli.main import main
from hazeline.cli.options import week_rule
from hazeline.functions.calendar import CALENDAR_WEEKS, ISO_WEEKS, WeekRule
from hazeline.jobs.archive import ReadingArchive, WeeklyMeansTable
from hazeline.jobs.deliveries import DeliveredReadings
from hazeline.streaming.files import WordCount
from tests.support import (
    make_arrow_table,
    make_message,
    to_epoch_ms,
    rows,
    write_files,
    read_output_lines,
    read_output_table,
)

READINGS = [
    ("A", 10, to_epoch_ms("2019-03-05")),
    ("B", 20, to_epoch_ms("2019-03-05")),
    ("B", 90, to_epoch_ms("2020-03-03")),
]
EXPORT = json.dumps(
    [{"GISJOIN": c, "aqi": a, "epoch_time": {"$numberLong": t}} for c, a, t in READINGS]
)


@pytest.fixture
def parquet(tmp_path):
    def write_parquet(name: str, data: list[tuple]) -> str:
        pq.write_table(make_arrow_table(name, data), tmp_path / f"{name}.parquet")
        return str(tmp_path / f"{name}.parquet")

    return write_parquet


def test_report_with_options_reads_ingest_output(spark, tmp_path, output, capsys):
    ingest_dir = str(tmp_path / "ingested")
    assert (
        main(
            [
                "ingest",
                write_files(tmp_path / "in", {"a.json": EXPORT}),
                ingest_dir,
                "--strict",
            ]
        )
        == 0
    )
    report_args = [
        "report",
        "most_polluted_counties",
        ingest_dir,
        output,
        "--k",
        "1",
        "--period",
        "2019-01-01/2020-01-01",
    ]
    assert main(report_args) == 0
    assert main(["where", output, "report"]) == 0
    assert (
        "".join(
            part.read_text()
            for part in Path(capsys.readouterr().out.strip()).glob("part-*")
        )
        == "B\t20.0\n"
    )

    assert main(report_args) == 1
    assert "already exists" in capsys.readouterr().err
    assert main(["where", output, "readings"]) == 1
    assert "no result named readings" in capsys.readouterr().err


def test_all_reports_reads_bundled_jsonl_exports(spark, tmp_path, output):
    input_dir = write_files(tmp_path / "in", {"a.jsonl": f"{EXPORT}\n{EXPORT}\n"})
    assert (
        main(["all-reports", input_dir, output, "--bundled", "--strict", "--replace"])
        == 0
    )
    assert read_output_lines(spark, f"{output}/largest_weekly_change_report") == [
        "A\t0.0",
        "B\t70.0",
    ]


@pytest.mark.parametrize(
    ("command", "folder", "line"),
    [
        (["export-text"], "readings", "A,10,1551744000000"),
        (["export-weeks", "--rule", "iso"], "year_first", "2019,10,A,10.0"),
        (["export-weeks", "--rule", "wednesday,7"], "year_first", "2019,09,A,10.0"),
        (["rank-changes"], "report", "0\t00070.00000000,B,10,2020-2019"),
    ],
)
def test_archive_commands_write_text_output(
    spark, parquet, output, command, folder, line
):
    assert main([*command, parquet("readings", READINGS), output]) == 0
    assert line in read_output_lines(spark, output, folder)


def test_commands_write_parquet_output(spark, parquet, tmp_path, output):
    assert (
        main(["extract", parquet("readings", READINGS), output, "--counties", "A,B"])
        == 0
    )
    assert rows(
        read_output_table(spark, output, "readings").select("county", "aqi")
    ) == [("B", 90)]
    assert main(["load", write_files(tmp_path / "in", {"a.csv": "A,1,0"}), output]) == 0
    assert rows(read_output_table(spark, output, "lines").select("county", "year")) == [
        ("A", 1970)
    ]
    assert (
        main(
            ["query", "mean_by_county", str(tmp_path), "--output", output, "--replace"]
        )
        == 0
    )
    assert rows(read_output_table(spark, output, "result")) == [("B", 1, 90.0)]


def test_commands_update_stored_tables(spark, parquet, output):
    input_paths = [
        parquet("readings", READINGS[:1]),
        parquet("reading_feed", [make_message(1, "A", READINGS[0][2], 11)]),
    ]
    assert main(["merge-feed", *input_paths, f"{output}/archive", "--compact"]) == 0
    assert rows(
        ReadingArchive(spark, f"{output}/archive").rows.read().select("aqi")
    ) == [(11,)]
    assert main(["refresh-weeks", *input_paths, f"{output}/weeks"]) == 0
    assert rows(WeeklyMeansTable(spark, f"{output}/weeks").read()) == [
        ("A", 2019, 10, 1, 11.0)
    ]
    assert (
        main(
            [
                "load-deliveries",
                parquet("export_files", [(1, "a", 0, EXPORT)]),
                f"{output}/records",
            ]
        )
        == 0
    )
    assert DeliveredReadings(spark, f"{output}/records").read().count() == 3


def test_word_count_in_batch_and_streaming_modes(spark, tmp_path, output):
    input_dir = write_files(tmp_path / "in", {"a.txt": "smog haze smog"})
    assert main(["word-count", input_dir, f"{output}/job"]) == 0
    assert read_output_lines(spark, f"{output}/job") == ["haze\t1", "smog\t2"]
    assert main(["stream", "word_count", input_dir, f"{output}/stream"]) == 0
    assert sorted(rows(WordCount(spark, f"{output}/stream").read())) == [
        ("haze", 1),
        ("smog", 2),
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["report", "month_extremes", "in", "out", "--k", "3"], "--k does not apply"),
        (["stream", "watchlist_alerts", "in", "out"], "needs --tables"),
        (["where", "nowhere", "report"], "no finished output"),
    ],
)
def test_invalid_usage_prints_error_message(spark, capsys, arguments, complaint):
    assert main(arguments) == 1
    assert complaint in capsys.readouterr().err


def test_queries_are_listed_without_a_session(capsys):
    assert main(["queries"]) == 0
    assert "weekly_means " in capsys.readouterr().out


def test_week_rule_option_is_parsed_and_validated():
    expected = [
        CALENDAR_WEEKS,
        ISO_WEEKS,
        WeekRule(first_day=2, min_days=4, calendar_year=True),
    ]
    assert [
        week_rule(text) for text in ("calendar", "monday,4", "Monday,4,calendar")
    ] == expected
    for text in ("monday", "someday,1", "monday,8", "monday,4,fiscal"):
        with pytest.raises(ValueError):
            week_rule(text)
