"""Tests for the business rules of the six reports, using inputs small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace

from hazeline.analyses import reports
from hazeline.functions.calendar import SUNDAY_WEEKS
from tests.support import make_dated_readings, rows


def render_report_lines(report, readings) -> list[str]:
    return [
        line
        for (line,) in rows(
            report.in_order(report.compute(readings)).select(report.line())
        )
    ]


def make_county_series(spark, **series_by_county: dict[str, int]):
    return make_dated_readings(
        spark,
        [
            (county, aqi, day)
            for county, series in series_by_county.items()
            for day, aqi in series.items()
        ],
    )


def test_lowest_and_highest_weekday_and_month(spark):
    readings = make_county_series(
        spark,
        A={"2020-01-06": 10, "2020-02-03": 60, "2020-02-04": 5},
        B={"2020-01-06": 20, "2020-03-06": 50},
    )
    assert render_report_lines(reports.WEEKDAY_EXTREMES, readings) == [
        "Lowest day: TUESDAY\t5.0",
        "Highest Day: FRIDAY\t50.0",
    ]
    assert render_report_lines(reports.MONTH_EXTREMES, readings) == [
        "Lowest: JANUARY\t15.0",
        "Highest: MARCH\t50.0",
    ]


def test_period_ties_break_by_name_and_single_period_is_both_min_and_max(spark):
    readings = make_county_series(
        spark,
        A={"2020-01-05": 10, "2020-01-07": 10, "2020-01-10": 10, "2020-01-11": 10},
    )
    assert render_report_lines(reports.WEEKDAY_EXTREMES, readings) == [
        "Lowest day: FRIDAY\t10.0",
        "Highest Day: TUESDAY\t10.0",
    ]
    assert render_report_lines(reports.MONTH_EXTREMES, readings) == [
        "Lowest: JANUARY\t10.0",
        "Highest: JANUARY\t10.0",
    ]


def test_rankings_exclude_last_second_of_year_and_break_ties_in_opposite_order(spark):
    readings = make_county_series(
        spark,
        A={"2019-12-31T23:59:59.999": 500, "2020-01-01": 10},
        B={"2020-06-01": 10},
        C={"2020-06-01": 20, "2020-12-31T23:59:58.999": 40},
        D={"2020-06-01": 30, "2020-12-31T23:59:59": 500},
        E={"2021-01-01": 1},
    )
    assert render_report_lines(replace(reports.CLEANEST_COUNTIES, k=3), readings) == [
        "A\t10.0",
        "B\t10.0",
        "C\t30.0",
    ]
    assert render_report_lines(reports.MOST_POLLUTED_COUNTIES, readings) == [
        "D\t30.0",
        "C\t30.0",
        "B\t10.0",
        "A\t10.0",
    ]


def test_means_keep_full_precision_and_sums_do_not_overflow(spark):
    readings = make_dated_readings(
        spark,
        [("A", 2**31 - 1, "2020-06-01")] * 3
        + [("B", aqi, "2020-06-01") for aqi in (12, 13, 13)],
    )
    assert render_report_lines(reports.CLEANEST_COUNTIES, readings) == [
        "B\t12.666666666666666",
        "A\t2.147483647E9",
    ]


def test_largest_weekly_change(spark):
    readings = make_county_series(
        spark,
        earliest_wins={"2020-01-06": 10, "2020-01-13": 30, "2020-01-20": 10},
        keeps_sign={
            "2020-01-06": 40,
            "2020-01-07": 60,
            "2020-01-13": 45,
            "2020-01-20": 5,
        },
        one_week={"2020-01-06": 99},
        flat={"2020-01-06": 7, "2020-01-13": 7},
        skips_gaps={"2020-01-06": 10, "2020-06-01": 70},
        sunday_starts={"2020-01-11": 10, "2020-01-12": 25},
        wraps={"2020-01-01": 10, "2020-01-06": 20, "2020-12-28": 90},
    )
    assert render_report_lines(reports.LARGEST_WEEKLY_CHANGE, readings) == [
        "earliest_wins\t20.0",
        "flat\t0.0",
        "keeps_sign\t-40.0",
        "one_week\t0.0",
        "skips_gaps\t60.0",
        "sunday_starts\t15.0",
        "wraps\t-30.0",
    ]
    assert (
        render_report_lines(
            replace(reports.LARGEST_WEEKLY_CHANGE, rule=SUNDAY_WEEKS), readings
        )[-1]
        == "wraps\t70.0"
    )


def test_top_yearly_changes(spark):
    fractional_mean_series = {
        "2019-01-07": 0,
        "2019-01-08": 0,
        "2019-01-09": 1,
        "2020-01-06": 0,
        "2020-01-07": 1,
        "2020-01-08": 1,
    }
    readings = make_county_series(
        spark,
        A={
            "2018-01-10": 10,
            "2019-01-09": 40,
            "2020-01-08": 10,
            "2019-01-16": 50,
            "2020-01-15": 20,
        },
        B={"2017-01-11": 5, "2020-01-08": 35, "2020-01-15": 9},
        C={**fractional_mean_series, "2019-01-16": 4, "2020-01-15": 4},
        unlisted={"2019-01-09": 0, "2020-01-08": 400},
    )
    assert render_report_lines(
        replace(reports.TOP_YEARLY_CHANGES, counties=("A", "B", "C")), readings
    ) == [
        "0\t00030.00000000,B,02,2020-2017",
        "1\t00030.00000000,A,03,2020-2019",
        "2\t00030.00000000,A,02,2019-2018",
        "3\t00000.33333400,C,02,2020-2019",
        "4\t00000.00000000,C,03,",
        "5\t00000.00000000,B,03,",
    ]
