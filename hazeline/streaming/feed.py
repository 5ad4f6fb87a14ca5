"""Streaming aggregations over the live feed, which contains revisions, withdrawals and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.defaults import MAX_DELAY_MS
from hazeline.functions.calendar import (
    CALENDAR_WEEKS,
    DAY_MS,
    WeekRule,
    time_bucket,
    utc_date,
)
from hazeline.jobs.archive import MESSAGE_SCHEMA, WeeklyMeansTable
from hazeline.operators.joins import (
    CountyFilter,
    KeyFilter,
    collect_calendar_slots,
    county_bucket,
    is_in_integers,
)
from hazeline.operators.revisions import (
    READING_KEY,
    filter_valid_messages,
    filter_value_messages,
    winning_messages,
)
from hazeline.runtime.lineage import cached
from hazeline.sources.stored import AggregatedTable, KeyedTable, VersionedTable
from hazeline.streaming.base import StreamJob

BUCKETED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, bucket int"


class WeeklyMeans(StreamJob):
    """Maintain the weekly means of active readings. A week is removed once all of its readings are withdrawn."""

    def __init__(self, spark: SparkSession, path: str, rule: WeekRule = CALENDAR_WEEKS):
        super().__init__(spark, path)
        self.means = WeeklyMeansTable(spark, path, rule=rule)
        self.folder = self.means.folder

    def apply(self, batch: DataFrame) -> None:
        self.means.refresh(batch)

    def read(self) -> DataFrame:
        return self.means.read()


class CurrentAqi(StreamJob):
    """Maintain the latest active (not withdrawn) reading for each county.

    The state store resolves the winning message for every reading in a batch. A county's new row
    can almost always be derived from those messages and its previous row. Earlier readings are
    looked up only when the current one is withdrawn.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.winners = AggregatedTable(
            self.folder,
            "winners",
            BUCKETED_MESSAGE_SCHEMA,
            fold=_bucketed_winners,
            sort_by=["bucket"],
        )
        self.current = KeyedTable(
            self.folder,
            "current",
            BUCKETED_MESSAGE_SCHEMA,
            ["county"],
            sort_by=["bucket"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _bucketed_winners(filter_valid_messages(stream))

    def apply(self, batch: DataFrame) -> None:
        with self.folder.new_version() as version:
            updates = self.winners.write(version, batch)
            with cached(self.current.read(CountyFilter(updates))) as previous:
                latest = _get_latest_active_readings(
                    self._candidates(previous, updates)
                )
                self.current.write(
                    version, latest.withColumn("bucket", county_bucket())
                )

    def read(self) -> DataFrame:
        return self.current.read().select("county", "epoch_ms", "aqi", "message_id")

    def _candidates(self, previous: DataFrame, updates: DataFrame) -> DataFrame:
        """Merge each county's previous row with its updates, and with its stored winners if that row was withdrawn."""
        withdrawn_filter = CountyFilter(
            previous.join(updates.where("withdrawn"), READING_KEY, "left_semi")
        )
        return winning_messages(
            withdrawn_filter(self.winners.stored_rows())
            .unionByName(previous)
            .unionByName(updates)
        )


class DailyMeansOnTime(StreamJob):
    """Maintain provisional daily means of the messages received within `max_delay_ms` of their event time.

    Late messages are counted and written to the `late` table. Messages are deduplicated no matter
    how late they are redelivered. Processed ids are stored by day of receipt, which is unchanged
    on redelivery, so a batch only looks up the days it contains.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay_ms: int = MAX_DELAY_MS
    ):
        super().__init__(spark, path, max_delay_ms=max_delay_ms)
        self.max_delay_ms = max_delay_ms
        self.counted = VersionedTable(
            self.folder, "counted", "message_id bigint, slot bigint", sort_by=["slot"]
        )
        self.late = VersionedTable(self.folder, "late", MESSAGE_SCHEMA)
        self.days = AggregatedTable(
            self.folder,
            "days",
            "county string, day date, n_on_time bigint, n_late bigint, aqi_sum bigint, max_aqi int",
            fold=_merge_daily_totals,
            sort_by=["day"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_value_messages(stream).withColumn(
            "slot", time_bucket(DAY_MS, "received_ms")
        )

    def apply(self, batch: DataFrame) -> None:
        on_time = F.col("received_ms") - F.col("epoch_ms") <= self.max_delay_ms
        with (
            self.folder.new_version() as version,
            cached(batch.distinct()) as incoming,
            cached(self._first_deliveries(incoming)) as messages,
        ):
            self.counted.write(version, messages)
            self.late.write(version, messages.where(~on_time))
            partial_totals = messages.withColumns(
                {
                    "day": utc_date(),
                    "n_on_time": on_time.cast("bigint"),
                    "n_late": (~on_time).cast("bigint"),
                    "aqi_sum": F.when(on_time, F.col("aqi")),
                    "max_aqi": F.when(on_time, F.col("aqi")),
                }
            )
            self.days.write(version, _merge_daily_totals(partial_totals))

    def read(self) -> DataFrame:
        mean = F.try_divide("aqi_sum", "n_on_time").alias("mean_aqi")
        return self.days.read().select(
            "county", "day", "n_on_time", "n_late", mean, "max_aqi"
        )

    def _first_deliveries(self, incoming: DataFrame) -> DataFrame:
        processed_ids = self.counted.read().where(
            is_in_integers("slot", collect_calendar_slots(incoming, "slot"))
        )
        return incoming.join(
            KeyFilter(incoming, ["message_id"]).candidates(processed_ids),
            "message_id",
            "left_anti",
        )


def _get_latest_active_readings(messages: DataFrame) -> DataFrame:
    """Return the latest revision of each county's latest active reading, or a `deleted` row if all are withdrawn."""
    sort_key = F.struct(
        F.expr("NOT withdrawn AS stands"),
        "epoch_ms",
        "received_ms",
        "message_id",
        "aqi",
        "withdrawn",
    )
    latest = messages.groupBy("county").agg(F.max(sort_key).alias("newest"))
    return latest.selectExpr("county", "newest.*", "newest.withdrawn AS deleted")


def _bucketed_winners(messages: DataFrame) -> DataFrame:
    return winning_messages(messages).withColumn("bucket", county_bucket())


def _merge_daily_totals(shares: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_on_time", "n_late", "aqi_sum"))
    return shares.groupBy("county", "day").agg(*sums, F.max("max_aqi").alias("max_aqi"))
