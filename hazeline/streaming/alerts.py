"""Streaming jobs that alert on high readings in the live feed. Revisions never retract a result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.analyses.regions import borders
from hazeline.defaults import UNHEALTHY_AQI_THRESHOLD
from hazeline.functions.calendar import DAY_MS, time_bucket
from hazeline.operators.joins import (
    KeyFilter,
    collect_calendar_slots,
    is_in_integers,
    salted_join,
)
from hazeline.operators.revisions import filter_value_messages
from hazeline.runtime.lineage import cached, materialize
from hazeline.sources.stored import AggregatedTable, KeyedTable, VersionedTable
from hazeline.sources.tables import content_fingerprint
from hazeline.streaming.base import StreamJob

COUNTY_SLOT_KEY = ["county", "slot"]
MESSAGE_COLUMNS = ["message_id", "county", "epoch_ms", "aqi", "slot"]

# Offsets from a message's time slot to the slots in which it can confirm other messages.
SLOT_OFFSETS = [-1, 0, 1]


class WatchlistAlerts(StreamJob):
    """Append an alert the first time each day that a county exceeds a watchlist's threshold.

    Duplicate counties in a watchlist use the lowest threshold, and a null threshold defaults to
    `UNHEALTHY_AQI_THRESHOLD`. Each batch is pre-aggregated to daily peaks per county before the
    join, so a high-volume county on many watchlists produces one row per watchlist and day rather
    than per watchlist and message. Watchlists may change between runs; changes apply only to
    subsequent messages.
    """

    def __init__(self, spark: SparkSession, path: str, watchlists: DataFrame):
        super().__init__(spark, path)
        min_threshold = F.min(
            F.coalesce("alert_level", F.lit(UNHEALTHY_AQI_THRESHOLD))
        ).alias("alert_level")
        self.levels = materialize(
            watchlists.where("county IS NOT NULL")
            .groupBy("watchlist_id", "county")
            .agg(min_threshold)
        )
        self.alerts = VersionedTable(
            self.folder,
            "alerts",
            "watchlist_id bigint, county string, day date, alert_level int, slot bigint",
            sort_by=["slot"],
        )

    def apply(self, batch_df: DataFrame) -> None:
        peaks_df = (
            filter_value_messages(batch_df)
            .groupBy("county", time_bucket(DAY_MS).alias("slot"))
            .agg(F.max("aqi").alias("aqi"))
        )
        with self.folder.new_version() as version, cached(peaks_df):
            triggered_df = salted_join(self.levels, peaks_df, "county").where(
                "aqi > alert_level"
            )
            existing_df = self.alerts.read().where(
                is_in_integers("slot", collect_calendar_slots(peaks_df, "slot"))
            )
            new_alerts_df = triggered_df.join(
                KeyFilter(peaks_df, COUNTY_SLOT_KEY).candidates(existing_df),
                ["watchlist_id", *COUNTY_SLOT_KEY],
                "left_anti",
            )
            self.alerts.write(
                version,
                new_alerts_df.withColumn(
                    "day", F.date_from_unix_date(F.col("slot").cast("int"))
                ),
            )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("slot")


class NeighborConfirmations(StreamJob):
    """For each high-AQI message, count the neighboring counties with a high-AQI message within `reach_ms`.

    To avoid a self-join on messages, event time is bucketed into slots of width `reach_ms`. Within
    a slot, a county's high-AQI messages reduce to one coverage row, which confirms timestamps up
    to `until_ms` and from `from_ms` onward. Each message therefore joins at most one coverage row
    per neighboring county, and its count is recomputed only when that coverage expands.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        counties: DataFrame,
        above: int = UNHEALTHY_AQI_THRESHOLD,
        reach_ms: int = DAY_MS,
    ):
        self.borders = materialize(borders(counties))
        super().__init__(
            spark,
            path,
            above=above,
            reach_ms=reach_ms,
            borders=content_fingerprint(self.borders),
        )
        self.above = above
        self.reach_ms = reach_ms
        self.cover = AggregatedTable(
            self.folder,
            "cover",
            "county string, slot bigint, until_ms bigint, from_ms bigint",
            fold=_merge_coverage,
            sort_by=["slot"],
        )
        self.confirmations = KeyedTable(
            self.folder,
            "confirmations",
            "message_id bigint, county string, epoch_ms bigint, aqi int, slot bigint, n_confirming bigint",
            MESSAGE_COLUMNS,
            sort_by=["slot"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        high_aqi_df = filter_value_messages(stream_df).where(F.col("aqi") > self.above)
        return high_aqi_df.withColumn("slot", time_bucket(self.reach_ms)).select(
            *MESSAGE_COLUMNS
        )

    def apply(self, batch_df: DataFrame) -> None:
        with self.folder.new_version() as version, cached(batch_df) as incoming_df:
            slot_filter = is_in_integers(
                "slot",
                {
                    slot + offset
                    for slot in collect_calendar_slots(incoming_df, "slot")
                    for offset in SLOT_OFFSETS
                },
            )
            stored_coverage_df = self.cover.stored_rows().where(slot_filter)
            coverage_df = _merge_coverage(
                stored_coverage_df.unionByName(self._cover_of(incoming_df))
            )
            coverage_updates_df = self.cover.write(
                version, coverage_df.subtract(stored_coverage_df)
            )
            counts_df = (
                self._messages_to_count(incoming_df, coverage_updates_df, slot_filter)
                .join(
                    self._across_borders(
                        _merge_coverage(
                            stored_coverage_df.unionByName(coverage_updates_df)
                        )
                    ),
                    COUNTY_SLOT_KEY,
                    "left",
                )
                .groupBy(*MESSAGE_COLUMNS, "n_stored")
                .agg(
                    F.expr(
                        "count_if(epoch_ms <= until_ms OR epoch_ms >= from_ms) AS n_confirming"
                    )
                )
            )
            self.confirmations.write(
                version, counts_df.where("NOT n_confirming <=> n_stored")
            )

    def read(self) -> DataFrame:
        return self.confirmations.read().drop("slot")

    def _cover_of(self, messages_df: DataFrame) -> DataFrame:
        """Return each message's coverage: the end of the previous slot, all of its own, and the start of the next."""
        offset = F.col("step")
        epoch_ms = F.col("epoch_ms")
        slot = F.col("slot") + F.col("step")
        return messages_df.withColumn("step", F.explode(F.lit(SLOT_OFFSETS))).select(
            "county",
            slot.alias("slot"),
            F.when(
                offset >= 0,
                F.least(epoch_ms + self.reach_ms, (slot + 1) * self.reach_ms),
            ).alias("until_ms"),
            F.when(offset < 0, epoch_ms - self.reach_ms).alias("from_ms"),
        )

    def _messages_to_count(
        self,
        incoming_df: DataFrame,
        coverage_updates_df: DataFrame,
        slot_filter: Column,
    ) -> DataFrame:
        """Return incoming messages and stored ones whose neighbors' coverage expanded.

        Messages are deduplicated and carry any previously stored count as `n_stored`.
        """
        affected_keys = KeyFilter(
            self._across_borders(coverage_updates_df), COUNTY_SLOT_KEY
        )
        stored_df = affected_keys.candidates(
            self.confirmations.stored_rows().where(slot_filter)
        )
        # Counts never decrease, so the maximum stored count is also the latest.
        combined_df = stored_df.unionByName(incoming_df, allowMissingColumns=True)
        return combined_df.groupBy(*MESSAGE_COLUMNS).agg(
            F.max("n_confirming").alias("n_stored")
        )

    def _across_borders(self, cover: DataFrame) -> DataFrame:
        """Fan out each county's coverage to its neighboring counties."""
        return (
            cover.withColumnRenamed("county", "neighbor")
            .join(self.borders, "neighbor")
            .drop("neighbor")
        )


def _merge_coverage(cover: DataFrame) -> DataFrame:
    return cover.groupBy(*COUNTY_SLOT_KEY).agg(
        F.max("until_ms").alias("until_ms"), F.min("from_ms").alias("from_ms")
    )
