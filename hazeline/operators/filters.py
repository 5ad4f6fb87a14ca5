"""Row filters. Predicates compare stored columns with literals, so they are pushed down to the Parquet scan."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.calendar import DAY_MS

READING_COLUMNS = ("county", "aqi", "epoch_ms")

MAX_TIME_RANGES = 32


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval, from `start_ms` (inclusive) to `end_ms` (exclusive)."""

    start_ms: int
    end_ms: int

    def holds(self, column: str = "epoch_ms") -> Column:
        """Return a predicate that checks whether `column`, in epoch milliseconds, is within the range."""
        return (F.col(column) >= self.start_ms) & (F.col(column) < self.end_ms)


def build_day_range_filter(days: Iterable[int]) -> Column:
    """Build a time predicate that covers the given epoch days and excludes the longest gaps between them."""
    days = sorted(days)
    if not days:
        return F.lit(False)
    gaps = [
        (day + 1, next_day) for day, next_day in pairwise(days) if next_day > day + 1
    ]
    longest_gaps = sorted(
        nlargest(MAX_TIME_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [days[0], *(bound for gap in longest_gaps for bound in gap), days[-1] + 1]
    ranges = (
        TimeRange(start * DAY_MS, end * DAY_MS)
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return reduce(operator.or_, (time_range.holds() for time_range in ranges))


def is_listed(values: Sequence[str], column: str = "county") -> Column:
    """Return a predicate that checks whether `column` exactly matches one of `values`."""
    return F.col(column).isin(list(values))


def drop_null_rows(
    df: DataFrame, columns: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation (null `reason`), dropping the `reason` column."""
    return validated_df.where(F.col("reason").isNull()).drop("reason")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation (non-null `reason`)."""
    return validated_df.where(F.col("reason").isNotNull())
