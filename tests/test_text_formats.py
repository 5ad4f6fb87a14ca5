"""Tests for the readings and weekly-means text formats and tokenization. The malformed lines are synthetic."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import PySparkException

from hazeline.analyses.words import tokenize_lines
from hazeline.sources.reading_lines import parse_lines, read_readings, write_readings
from hazeline.sources.weekly_lines import read_weekly_means, write_weekly_means
from tests.support import row_multiset, make_df, rows, write_files


def test_parses_valid_lines(spark):
    expected = {
        "A,42,0": ("A", 42, 0),
        "A,42,0,extra,,more": ("A", 42, 0),
        "A,+42,-1": ("A", 42, -1),
        "A,00000000000000000007,0": ("A", 7, 0),
        ",-2147483648,0": ("", -(2**31), 0),
        '"A" ,42,0': ('"A" ', 42, 0),
    }
    parsed = parse_lines(make_df(spark, "line string", [(line,) for line in expected]))
    assert row_multiset(parsed) == row_multiset(
        (line, *fields, None) for line, fields in expected.items()
    )


def test_malformed_lines_get_first_matching_rejection_reason(spark):
    expected = {
        "missing_field": ["", "A", "A,42", "A,,0", "A,x,", "A;42;0"],
        "not_integer": [
            "A, 42,0",
            "A,42,0\t",
            "A,42.0,0",
            "A,None,0",
            "county,aqi,ms",
            "A,99999999999,x",
            "A,-,0",
        ],
        "out_of_range": ["A,2147483648,0", "A,42,9223372036854775808"],
    }
    cases = [(line, reason) for reason, lines in expected.items() for line in lines]
    parsed = parse_lines(make_df(spark, "line string", [(line,) for line, _ in cases]))
    assert row_multiset(parsed.select("line", "reason")) == row_multiset(cases)


def test_reads_nested_and_compressed_files_with_mixed_line_endings(spark, tmp_path):
    write_files(
        tmp_path / "nested", {"mixed.csv": "\ufeffA,1,0\r\nB,2,0\rC,3,0\nD,4,0"}
    )
    (tmp_path / "more.csv.gz").write_bytes(gzip.compress(b"A,1,0\n"))
    assert sorted(row.county for row in read_readings(spark, tmp_path).collect()) == [
        "A",
        "A",
        "B",
        "C",
        "D",
    ]
    assert read_readings(spark, f"{tmp_path}/*.gz").count() == 1


def test_read_fails_on_malformed_line_even_if_invalid_column_is_pruned(spark, tmp_path):
    folder = write_files(tmp_path, {"bad.csv": "A,1,0\nA,None,0\n"})
    with pytest.raises(PySparkException, match=r"not_integer.*bad\.csv: A,None,0"):
        read_readings(spark, folder).select("county").collect()


def test_readings_round_trip(spark, output):
    readings = [
        ("\ufeffmark", 1, 0),
        ("", -1, -1),
        (" pad ", 2**31 - 1, 5),
        ('"q\\"', 0, 0),
        ("", -1, -1),
    ]
    write_readings(make_df(spark, "readings", readings).coalesce(1), output)
    assert row_multiset(read_readings(spark, output)) == row_multiset(readings)


@pytest.mark.parametrize(
    ("layout", "line"),
    [("county_first", "A,07,2020,12.5"), ("year_first", "2020,07,A,12.5")],
)
def test_weekly_means_round_trip(spark, output, layout, line):
    weekly = [
        ("A", 2020, 7, 12.5),
        ("", 1969, 53, 1 / 3),
        (" pad ", 2020, 1, -1e-7),
        ('"q"', 2020, 1, 2147483646.5),
    ]
    write_weekly_means(
        make_df(spark, "county string, year int, week int, mean_aqi double", weekly),
        output,
        layout,
    )
    assert (line,) in rows(spark.read.text(output))
    assert row_multiset(read_weekly_means(spark, output, layout)) == row_multiset(
        weekly
    )


def test_tokenizer_splits_on_only_five_whitespace_characters(spark):
    texts = [(1, " a\tb  A a,\fa\vb\r\na\xa0b a\N{EM SPACE}b"), (2, " \t"), (3, "")]
    words = ["a", "b", "A", "a,", "a\vb", "a\xa0b", "a\N{EM SPACE}b"]
    tokens = tokenize_lines(make_df(spark, "line_id bigint, text string", texts))
    assert sorted(rows(tokens)) == [
        (1, position, word) for position, word in enumerate(words, start=1)
    ]
