"""Rankings of the cleanest and most polluted counties by mean AQI."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.defaults import REPORT_YEAR, TOP_COUNTIES
from hazeline.functions.calendar import utc_year
from hazeline.operators.filters import TimeRange, drop_null_rows
from hazeline.operators.ranking import number_rows, top_k
from hazeline.operators.totals import means_by

# The two sides of a ranking sort by the same columns in opposite directions, including the tiebreaker.
RANKING_COLUMNS = ("mean_aqi", "county")
SIDES = {"cleanest": F.asc, "most_polluted": F.desc}


def side_order(side: str) -> list[Column]:
    """Return the sort expressions for the 'cleanest' or 'most_polluted' side of a ranking."""
    return [SIDES[side](col_name) for col_name in RANKING_COLUMNS]


def county_means(readings: DataFrame, period: TimeRange = REPORT_YEAR) -> DataFrame:
    """Return (county, n_readings, mean_aqi) for a time range, with no minimum sample size."""
    return means_by(drop_null_rows(readings).where(period.holds()), "county")


def yearly_county_means(readings: DataFrame) -> DataFrame:
    """Return (county, year, n_readings, mean_aqi) for each calendar year with readings."""
    return means_by(drop_null_rows(readings), "county", utc_year().alias("year"))


def leaderboards(
    means: DataFrame, by: Sequence[str], k: int = TOP_COUNTIES
) -> DataFrame:
    """Return the `k` cleanest and `k` most polluted counties per group, with `side` and `position` columns."""
    both_sides = means.withColumn("side", F.explode(F.lit(list(SIDES))))
    sort_order = [
        direction(F.when(F.col("side") == side, F.col(col_name)))
        for side, direction in SIDES.items()
        for col_name in RANKING_COLUMNS
    ]
    return top_k(both_sides, sort_order, k, by=[*by, "side"])


def state_county_rankings(
    readings: DataFrame, counties: DataFrame, k: int = TOP_COUNTIES
) -> DataFrame:
    """Return both leaderboards for each state and year, with county names. Unknown county codes are excluded."""
    means = yearly_county_means(readings).join(counties, "county")
    return leaderboards(means, ["state_name", "year"], k).select(
        "state_name", "year", "side", "position", "county", "county_name", "mean_aqi"
    )


def county_rank_changes(readings: DataFrame) -> DataFrame:
    """Rank counties within each year, cleanest first, and compute the rank change from the previous calendar year."""
    means = yearly_county_means(readings).drop("n_readings")
    ranked = number_rows(means, side_order("cleanest"), by=["year"])
    window = Window.partitionBy("county").orderBy("year")
    prev_position = F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag("position").over(window)
    )
    return ranked.withColumn("prev_position", prev_position).withColumn(
        "places_gained", F.col("prev_position") - F.col("position")
    )
