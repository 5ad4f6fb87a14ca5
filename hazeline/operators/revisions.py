"""Change feed processing: message validation, last-write-wins deduplication and revision history.

A message identifies a reading by county and epoch_ms, and either upserts its value or withdraws it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.calendar import HOUR_MS, time_bucket
from hazeline.operators.filters import filter_valid_rows, drop_null_rows
from hazeline.operators.joins import anti_join

READING_KEY = ["county", "epoch_ms"]


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add `reason`: null for a valid message, otherwise 'no_county', 'no_time' or 'no_value'."""
    reason = (
        F.when(F.col("county").isNull(), "no_county")
        .when(F.col("epoch_ms").isNull(), "no_time")
        .when(F.col("aqi").isNull() & ~F.col("withdrawn"), "no_value")
    )
    return messages.withColumn("reason", reason)


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that have a complete reading key and either set a value or withdraw the reading."""
    return filter_valid_rows(validate_messages(messages))


def filter_value_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that set a value. Applied to the latest messages, this gives the current readings."""
    return drop_null_rows(messages).where(~F.col("withdrawn"))


def message_precedence() -> Column:
    """Return the message as a struct that sorts by received_ms, then message_id. The greatest takes precedence."""
    return F.struct("received_ms", "message_id", "aqi", "withdrawn")


def winning_messages(usable: DataFrame) -> DataFrame:
    """Deduplicate valid messages, keeping the latest for each reading.

    Withdrawals are kept as tombstones, so a late-arriving older message cannot undo them.
    Deduplicating a union of per-batch results gives the same output regardless of batching.
    """
    return (
        usable.groupBy(*READING_KEY)
        .agg(F.max(message_precedence()).alias("winner"))
        .select(*READING_KEY, "winner.*")
    )


def find_new_winners(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each reading's latest incoming message if it supersedes all existing ones. Redeliveries are ignored.

    `is_first` is true if the reading had no existing message, and `replaced_aqi` is its previous value, if any.
    """
    df = existing.withColumn("known", message_precedence()).unionByName(
        incoming, allowMissingColumns=True
    )
    latest = df.groupBy(*READING_KEY).agg(
        F.max(message_precedence()).alias("winner"), F.max("known").alias("known")
    )
    return latest.where("NOT winner <=> known").selectExpr(
        *READING_KEY,
        "winner.*",
        "known IS NULL AS is_first",
        "if(known.withdrawn, NULL, known.aqi) AS replaced_aqi",
    )


def apply_revisions(readings: DataFrame, usable: DataFrame) -> DataFrame:
    """Upsert each reading's latest message, replacing all rows with its key. A withdrawal deletes those rows."""
    unchanged = anti_join(readings, usable, READING_KEY)
    return unchanged.unionByName(
        filter_value_messages(winning_messages(usable)).select(*readings.columns)
    )


def build_revision_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a reading's value was constant.

    Ties on received_ms are broken by the greatest message_id. Messages that do not change the
    value are ignored. `valid_to_ms` is exclusive, and null for the current value.

    A reading may have any number of messages, so its history is computed per hour first. Only
    the first and last period of each hour need to be merged with the reading's other hours.
    """
    value = F.when(~F.col("withdrawn"), F.col("aqi"))
    events = (
        filter_valid_messages(messages)
        .groupBy(*READING_KEY, F.col("received_ms").alias("valid_from_ms"))
        .agg(
            F.max_by(value, "message_id").alias("aqi"),
            F.max("message_id").alias("message_id"),
        )
    )
    periods = _merge_hourly_periods(_build_hourly_periods(events))
    return periods.where(F.col("aqi").isNotNull()).select(
        *READING_KEY, "valid_from_ms", "valid_to_ms", "aqi", "message_id"
    )


def _build_hourly_periods(events: DataFrame) -> DataFrame:
    """Keep each hour's first event and subsequent value changes; `valid_to_ms` is null for the hour's last period."""
    window = Window.partitionBy(*READING_KEY, "hour").orderBy("valid_from_ms")
    return (
        events.withColumn("hour", time_bucket(HOUR_MS, "valid_from_ms"))
        .withColumns(
            {
                "opens_hour": F.row_number().over(window) == 1,
                "before": F.lag("aqi").over(window),
            }
        )
        .where(F.col("opens_hour") | ~F.col("aqi").eqNullSafe(F.col("before")))
        .withColumn("valid_to_ms", F.lead("valid_from_ms").over(window))
    )


def _merge_hourly_periods(periods: DataFrame) -> DataFrame:
    """Close the periods left open at the end of an hour, merging consecutive periods with the same value."""
    is_interior = ~F.col("opens_hour") & F.col("valid_to_ms").isNotNull()
    # Interior periods stay partitioned by hour; each hour's first and last share the partition with a null `lane`.
    window = Window.partitionBy(*READING_KEY, "lane").orderBy("valid_from_ms")
    continues = F.col("opens_hour") & F.col("aqi").eqNullSafe(F.lag("aqi").over(window))
    return (
        periods.withColumn("lane", F.when(is_interior, F.col("hour")))
        .withColumns(
            {
                "goes_on": continues,
                "end_ms": F.coalesce(
                    "valid_to_ms", F.lead("valid_from_ms").over(window)
                ),
            }
        )
        .withColumn("period", F.count_if(~F.col("goes_on")).over(window))
        .groupBy(*READING_KEY, "lane", "period", "aqi")
        .agg(
            F.min("valid_from_ms").alias("valid_from_ms"),
            F.max_by("end_ms", "valid_from_ms").alias("valid_to_ms"),
            F.min_by("message_id", "valid_from_ms").alias("message_id"),
        )
    )
