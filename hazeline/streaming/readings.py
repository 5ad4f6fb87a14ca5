"""Streaming jobs over typed readings. Rows with nulls are dropped; duplicates and late data are always counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.analyses import changes, rankings
from hazeline.defaults import TOP_COUNTIES, UNHEALTHY_AQI_THRESHOLD
from hazeline.functions.calendar import (
    CALENDAR_WEEKS,
    HOUR_MS,
    WeekRule,
    time_bucket,
    year_and_week,
)
from hazeline.operators.filters import drop_null_rows
from hazeline.operators.joins import CountyFilter, county_bucket
from hazeline.operators.runs import with_run_ids
from hazeline.operators.totals import TOTALS_SCHEMA, merge_totals, totals_by, with_mean
from hazeline.runtime.lineage import cached
from hazeline.runtime.settings import TOTALS_SETTINGS
from hazeline.runtime.sizing import repartition_by_key
from hazeline.sources.stored import AggregatedTable, KeyedTable, SnapshotTable
from hazeline.streaming.base import StreamJob


class CountyLeaderboard(StreamJob):
    """Publish every year's cleanest and most polluted counties after each batch.

    The state holds totals for all counties, since a county that drops off a leaderboard can re-enter it.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str, k: int = TOP_COUNTIES):
        super().__init__(spark, path, k=k)
        self.k = k
        self.lists = SnapshotTable(
            self.folder,
            "leaderboards",
            "year int, side string, position int, county string, n_readings bigint, mean_aqi double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return rankings.yearly_county_means(stream)

    def apply(self, batch: DataFrame) -> None:
        with self.folder.new_version() as version:
            self.lists.write(version, rankings.leaderboards(batch, ["year"], self.k))

    def read(self) -> DataFrame:
        return self.lists.read()


class LargestWeeklyChange(StreamJob):
    """Maintain each county's largest week-over-week change.

    A late reading can reduce the largest change or fill the gap it spans, so the counties in a
    batch are recomputed from their stored weekly totals.
    """

    def __init__(self, spark: SparkSession, path: str, rule: WeekRule = CALENDAR_WEEKS):
        super().__init__(spark, path, rule=rule)
        self.rule = rule
        self.weeks = AggregatedTable(
            self.folder,
            "weeks",
            f"county string, bucket int, year int, week int, {TOTALS_SCHEMA}",
            fold=lambda totals: merge_totals(
                totals, "county", "bucket", "year", "week"
            ),
            sort_by=["bucket"],
        )
        self.changes = KeyedTable(
            self.folder,
            "changes",
            "county string, n_weeks bigint, max_change double",
            ["county"],
        )

    def settings(self) -> dict[str, str]:
        """Return the aggregation settings: with no state store, batch totals need not fit in one partition per core."""
        return TOTALS_SETTINGS

    def apply(self, batch: DataFrame) -> None:
        with self.folder.new_version() as version:
            totals = totals_by(
                drop_null_rows(batch), "county", *year_and_week(self.rule)
            )
            new_totals = self.weeks.write(
                version, totals.withColumn("bucket", county_bucket())
            )
            affected = CountyFilter(new_totals)(self.weeks.stored_rows()).unionByName(
                new_totals
            )
            # The rows are pre-aggregated by week, so one shuffle serves both the sums and the per-county time series.
            weekly_totals = self.weeks.fold(
                repartition_by_key(affected, "county", affected.count())
            )
            self.changes.write(
                version, changes.largest_weekly_change(with_mean(weekly_totals))
            )

    def read(self) -> DataFrame:
        return self.changes.read()


class UnhealthySpells(StreamJob):
    """Sessionize each county's unhealthy readings into spells with gaps of at most `max_gap_ms`.

    Readings in the same time slot of that width always belong to one spell, so each batch is
    pre-aggregated by slot. Slots and stored spells are then merged as intervals, which also merges
    two spells when a late reading closes the gap between them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        above: int = UNHEALTHY_AQI_THRESHOLD,
        max_gap_ms: int = 72 * HOUR_MS,
    ):
        super().__init__(spark, path, above=above, max_gap_ms=max_gap_ms)
        self.above = above
        self.max_gap_ms = max_gap_ms
        self.spells = KeyedTable(
            self.folder,
            "spells",
            "county string, first_ms bigint, last_ms bigint, n_readings bigint, peak_aqi int, bucket int",
            ["county", "first_ms"],
            sort_by=["bucket"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        unhealthy = drop_null_rows(stream).where(F.col("aqi") > self.above)
        return unhealthy.selectExpr(
            "county",
            "epoch_ms AS first_ms",
            "epoch_ms AS last_ms",
            "1 AS n_readings",
            "aqi AS peak_aqi",
        )

    def apply(self, batch: DataFrame) -> None:
        slots = batch.groupBy(
            "county", time_bucket(self.max_gap_ms, "first_ms").alias("slot")
        ).agg(*_spell_aggregates())
        with self.folder.new_version() as version, cached(slots):
            intervals = self.spells.read(CountyFilter(slots)).unionByName(
                slots, allowMissingColumns=True
            )
            self.spells.write(
                version,
                self._changed_spells(intervals).withColumn("bucket", county_bucket()),
            )

    def read(self) -> DataFrame:
        return self.spells.read().drop("bucket")

    def _changed_spells(self, intervals: DataFrame) -> DataFrame:
        """Return the spells that contain a new slot, plus a tombstone for each stored spell merged into them."""
        runs = with_run_ids(
            intervals, ["county"], F.col("first_ms"), self.max_gap_ms, F.col("last_ms")
        )
        stored_starts = F.collect_list(F.when(F.isnull("slot"), F.col("first_ms")))
        return (
            runs.groupBy("county", "run")
            .agg(
                *_spell_aggregates(),
                stored_starts.alias("stored_starts"),
                F.count("slot").alias("n_new"),
            )
            .where("n_new > 0")
            .withColumn(
                "start", F.explode(F.array_union(F.array("first_ms"), "stored_starts"))
            )
            .withColumns(
                {
                    "deleted": F.col("start") != F.col("first_ms"),
                    "first_ms": F.col("start"),
                }
            )
        )


def _spell_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several spells into one."""
    return [
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("n_readings").alias("n_readings"),
        F.max("peak_aqi").alias("peak_aqi"),
    ]
