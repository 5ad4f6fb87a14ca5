from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from hazeline.analyses.periods import calendar_fields
from hazeline.functions.calendar import DAY_MS, WeekRule
from tests.support import make_df, to_epoch_ms, rows


def reference_week(day: date, rule: WeekRule) -> tuple[int, int]:
    """Return (year, week), counting from the first week with at least `rule.min_days` days in that year."""
    for year in (day.year + 1, day.year, day.year - 1):
        first_week_start = date(year, 1, rule.min_days)
        while first_week_start.isoweekday() % 7 + 1 != rule.first_day:
            first_week_start -= timedelta(1)
        if first_week_start <= day:
            break
    return year, (day - first_week_start).days // 7 + 1


def test_calendar_fields_at_year_boundaries(spark):
    expected = {
        "1969-12-31T23:59:59.999": ("WEDNESDAY", "DECEMBER", 1969, 1, 1970, 1, 1970),
        "2016-12-31": ("SATURDAY", "DECEMBER", 2016, 53, 2016, 52, 2016),
        "2017-01-01": ("SUNDAY", "JANUARY", 2017, 1, 2017, 52, 2016),
        "2019-12-29": ("SUNDAY", "DECEMBER", 2019, 1, 2020, 52, 2019),
        "2020-01-05": ("SUNDAY", "JANUARY", 2020, 2, 2020, 1, 2020),
        "2020-02-29T23:59:59": ("SATURDAY", "FEBRUARY", 2020, 9, 2020, 9, 2020),
        "2020-12-27": ("SUNDAY", "DECEMBER", 2020, 1, 2021, 52, 2020),
        "2021-01-01": ("FRIDAY", "JANUARY", 2021, 1, 2021, 53, 2020),
    }
    readings_df = make_df(
        spark,
        "readings",
        [(None, None, to_epoch_ms(iso_time)) for iso_time in expected] * 2
        + [("A", 1, None)],
    )
    assert sorted(rows(calendar_fields(readings_df))) == [
        (to_epoch_ms(iso_time), date.fromisoformat(iso_time[:10]), *fields)
        for iso_time, fields in expected.items()
    ]


@pytest.mark.parametrize(
    "rule", [WeekRule(1, 1), WeekRule(2, 4), WeekRule(7, 1), WeekRule(2, 7)]
)
def test_week_rule_matches_reference_over_two_centuries(spark, rule):
    day = F.date_from_unix_date(F.col("id").cast("int"))
    days_df = spark.range(
        to_epoch_ms("1900-01-01") // DAY_MS, to_epoch_ms("2101-01-01") // DAY_MS
    )
    weeks = days_df.select(
        day.alias("day"), rule.year(day).alias("year"), rule.week(day).alias("week")
    ).toArrow()
    assert [
        row
        for row in weeks.to_pylist()
        if (row["year"], row["week"]) != reference_week(row["day"], rule)
    ] == []


def test_rejects_invalid_week_rule():
    with pytest.raises(ValueError):
        WeekRule(first_day=0)
