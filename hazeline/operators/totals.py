"""Means computed from mergeable counts and sums.

Totals are an exact count (`n_readings`) and an exact 64-bit sum (`aqi_sum`). They are partially
aggregated before the shuffle, so county skew adds no cost, and they can be merged across groups
or batches. The division happens last, so means do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTALS_SCHEMA = "n_readings bigint, aqi_sum bigint"


def count_and_sum(value: str = "aqi") -> list[Column]:
    """Return the aggregate expressions that compute totals from raw values."""
    return [F.expr("count(*) AS n_readings"), F.expr(f"sum({value}) AS aqi_sum")]


def sum_totals() -> list[Column]:
    """Return the aggregate expressions that roll up finer-grained totals."""
    return [F.expr("sum(n_readings) AS n_readings"), F.expr("sum(aqi_sum) AS aqi_sum")]


def totals_by(df: DataFrame, *keys: Column | str, value: str = "aqi") -> DataFrame:
    """Count rows and sum `value` per key. The `value` column must not be null."""
    return df.groupBy(*keys).agg(*count_and_sum(value))


def merge_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum partial totals per key."""
    return totals.groupBy(*keys).agg(*sum_totals())


def with_mean(totals: DataFrame) -> DataFrame:
    """Replace `aqi_sum` with `mean_aqi`."""
    return totals.withColumn(
        "aqi_sum", F.expr("aqi_sum / n_readings")
    ).withColumnRenamed("aqi_sum", "mean_aqi")


def means_by(df: DataFrame, *keys: Column | str, value: str = "aqi") -> DataFrame:
    """Return the keys, `n_readings` and unweighted `mean_aqi` of each group."""
    return with_mean(totals_by(df, *keys, value=value))
