"""Week-over-week and year-over-year changes in weekly mean AQI.

Weeks are keyed by (year, week). See `WeekRule` for how year boundaries are handled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.defaults import TOP_CHANGES
from hazeline.functions.calendar import (
    CALENDAR_WEEKS,
    WEEK_RULES,
    WeekRule,
    utc_date,
    year_and_week,
)
from hazeline.functions.text import (
    format_csv_line,
    format_change,
    format_week,
    format_report_line,
)
from hazeline.operators.changes import largest_change, with_deltas
from hazeline.operators.filters import drop_null_rows
from hazeline.operators.joins import KeyFilter, salted_join
from hazeline.operators.ranking import number_rows, top_k
from hazeline.operators.totals import means_by, merge_totals, totals_by, with_mean
from hazeline.runtime.sizing import repartition_by_key, with_bounded_scan_tasks

# Year-over-year comparisons round half-up: means before subtraction, and changes before ranking.
MEAN_DECIMALS = 6
CHANGE_DECIMALS = 8


def weekly_means(readings: DataFrame, rule: WeekRule = CALENDAR_WEEKS) -> DataFrame:
    """Return (county, year, week, n_readings, mean_aqi) for each week with readings."""
    return means_by(drop_null_rows(readings), "county", *year_and_week(rule))


def weekly_deltas(weekly: DataFrame) -> DataFrame:
    """Compute each weekly mean's delta from the county's previous observed week, across gaps and year boundaries."""
    return with_deltas(
        weekly.select("county", "year", "week", "mean_aqi"),
        ["county"],
        ["year", "week"],
    )


def largest_weekly_change(
    weekly: DataFrame, by: Sequence[str] = ("county",)
) -> DataFrame:
    """Return, per series, `n_weeks`, the signed `max_change`, and the year and week in which that change ended."""
    return largest_change(weekly, by, ["year", "week"]).select(
        *by,
        F.col("n_points").alias("n_weeks"),
        F.col("delta").alias("max_change"),
        "year",
        "week",
    )


def weekly_change_by_week_rule(
    readings: DataFrame, rules: Mapping[str, WeekRule] = WEEK_RULES
) -> DataFrame:
    """Compute each county's largest weekly change under several named week rules.

    Readings are pre-aggregated once into date buckets that cross no rule's week boundaries, then
    rolled up into each rule's weeks. An initial count scales the number of tasks with the input
    to keep task size bounded; for Parquet files, the count reads no columns.
    """
    n_readings = readings.count()
    starts = (
        WeekRule(first_day).start(utc_date())
        for first_day in sorted({rule.first_day for rule in rules.values()})
    )
    buckets = totals_by(
        drop_null_rows(readings),
        "county",
        F.greatest(F.trunc(utc_date(), "year"), *starts).alias("day"),
    )
    day = F.col("day")
    week_keys = (
        F.struct(
            F.lit(name).alias("week_rule"),
            rule.year(day).alias("year"),
            rule.week(day).alias("week"),
        )
        for name, rule in rules.items()
    )
    exploded = repartition_by_key(buckets, "county", n_readings * len(rules)).select(
        "*", F.inline(F.array(*week_keys))
    )
    weekly = with_mean(merge_totals(exploded, "county", "week_rule", "year", "week"))
    return with_bounded_scan_tasks(
        largest_weekly_change(weekly, by=["county", "week_rule"]).drop("n_weeks"),
        n_readings,
    )


def yearly_deltas(weekly: DataFrame) -> DataFrame:
    """Compute each rounded weekly mean's delta from the same week number in the previous observed year."""
    deltas = with_deltas(_round_weekly_means(weekly), ["county", "week"], ["year"])
    return deltas.withColumn("delta", F.round("delta", CHANGE_DECIMALS))


def largest_yearly_changes(weekly: DataFrame) -> DataFrame:
    """Return the largest `abs_change` between successive observed years for each county and week number.

    `year_pair` is formatted like '2020-2017', and is empty if the mean never changed.
    """
    return largest_change(
        _round_weekly_means(weekly), ["county", "week"], ["year"]
    ).select(
        "county",
        "week",
        F.round(F.abs("delta"), CHANGE_DECIMALS).alias("abs_change"),
        F.concat_ws("-", "year", "prev_year").alias("year_pair"),
    )


def top_changes(
    changes: DataFrame, k: int = TOP_CHANGES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` largest yearly changes per group, with a zero-based `rank`."""
    ranked = top_k(changes, _change_order(), k, by, name="rank", first=0)
    return ranked.select(*by, "rank", "abs_change", "county", "week", "year_pair")


def rank_all_changes(changes: DataFrame) -> DataFrame:
    """Return all yearly changes in rank order, with a zero-based `rank` and a formatted report `line`."""
    return number_rows(changes, _change_order(), name="rank", first=0).withColumn(
        "line", format_change_line()
    )


def watchlist_top_changes(
    readings: DataFrame, watchlists: DataFrame, k: int = TOP_CHANGES
) -> DataFrame:
    """Return the top `k` yearly changes among each watchlist's counties.

    A watchlist's top `k` is a subset of its counties' top `k` rows. These are computed once per
    county, however many watchlists include it, and are the only rows joined to the watchlists.
    """
    entries = (
        drop_null_rows(watchlists, ["county"])
        .select("watchlist_id", "county")
        .distinct()
    )
    prefiltered = KeyFilter(watchlists, ["county"]).candidates(readings)
    county_top_k = top_k(
        largest_yearly_changes(weekly_means(prefiltered)),
        _change_order(),
        k,
        by=["county"],
    )
    return top_changes(
        salted_join(entries, county_top_k, "county"), k, by=["watchlist_id"]
    )


def change_key() -> Column:
    """Build the key that identifies a yearly change, e.g. G0600570,07,2020-2019."""
    return format_csv_line("county", format_week(F.col("week")), "year_pair")


def format_change_line() -> Column:
    """Format a ranked yearly change as a report line: its rank, a tab, then its magnitude and key."""
    return format_report_line(
        "rank", format_csv_line(format_change(F.col("abs_change")), change_key())
    )


def _change_order() -> list[Column]:
    return [F.desc("abs_change"), F.desc("county"), F.desc("week")]


def _round_weekly_means(weekly: DataFrame) -> DataFrame:
    return weekly.select(
        "county", "week", "year", F.round("mean_aqi", MEAN_DECIMALS).alias("mean_aqi")
    )
