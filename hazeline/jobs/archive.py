"""Tables updated incrementally from the feed's new readings, corrections and withdrawals.

Message batches may arrive out of order, overlap or be replayed. Each batch is applied atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.errors import NoOutputError
from hazeline.functions.calendar import (
    CALENDAR_WEEKS,
    DAY_MS,
    WeekRule,
    time_bucket,
    utc_date,
)
from hazeline.operators.filters import (
    filter_valid_rows,
    build_day_range_filter,
    drop_null_rows,
    rejected,
)
from hazeline.operators.joins import KeyFilter, is_in_integers
from hazeline.operators.revisions import (
    READING_KEY,
    apply_revisions,
    validate_messages,
    find_new_winners,
    filter_valid_messages,
    winning_messages,
)
from hazeline.operators.totals import TOTALS_SCHEMA, sum_totals, totals_by, with_mean
from hazeline.runtime.lineage import cached
from hazeline.sources.stored import AggregatedTable, KeyedTable, SnapshotTable
from hazeline.sources.tables import SCHEMAS, table_fingerprint
from hazeline.sources.versions import VersionedFolder

MESSAGE_SCHEMA = SCHEMAS["reading_feed"]
ARCHIVE_SCHEMA = "county string, epoch_ms bigint, aqi int, message_id bigint"

# Weeks are stored sorted by week_id (such as 202007), so a refresh reads only the affected weeks.
WEEK_KEY = ["county", "week_id"]
WEEK_SELECT_EXPRS = ["county", "int(week_id DIV 100) AS year", "week_id % 100 AS week"]
WEEK_SCHEMA = (
    f"county string, week_id int, {TOTALS_SCHEMA}, old_n bigint, old_sum bigint"
)
UPSERT_SCHEMA = f"{MESSAGE_SCHEMA}, week_id int, is_first boolean, replaced_aqi int"


class ReadingArchive:
    """A merge-on-read table of archived readings and feed updates.

    Corrections can go back years, so copy-on-write would rewrite nearly the whole table on every
    merge. Instead, a merge stores only its batch's winning messages, which are applied to the base
    rows at read time. `compact` materializes the merged rows, so later reads have fewer messages to apply.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = VersionedFolder(spark, path)
        self.rows = SnapshotTable(self.folder, "rows", ARCHIVE_SCHEMA)
        self.messages = AggregatedTable(
            self.folder, "messages", MESSAGE_SCHEMA, fold=winning_messages
        )
        self.quarantine = AggregatedTable(
            self.folder,
            "quarantine",
            f"{MESSAGE_SCHEMA}, reason string",
            fold=lambda df: df.distinct(),
        )

    def create(self, readings: DataFrame) -> None:
        """Write the readings without nulls as the first version. Do nothing if a version already exists."""
        if not self.folder.n_versions():
            with self.folder.new_version() as version:
                self.rows.write(
                    version,
                    drop_null_rows(readings).withColumn("message_id", F.lit(None)),
                )

    def merge(self, messages: DataFrame) -> None:
        """Merge a batch of messages into an existing archive, writing invalid ones to `quarantine`."""
        self._require_created()
        validated = validate_messages(messages)
        with self.folder.new_version() as version:
            self.quarantine.write(version, rejected(validated))
            self.messages.write(version, winning_messages(filter_valid_rows(validated)))

    def read(self, version: int | None = None) -> DataFrame:
        """Return all rows as of `version` (default: latest). `message_id` is null for rows unaffected by the feed."""
        version_number = version or self.folder.n_versions()
        snapshot = self.rows.as_of(version_number)
        messages = self.messages.as_of(version_number)
        revisions = messages.stored_rows()
        snapshot_version = snapshot.last_written()
        if snapshot_version > 1:
            # Include pre-compaction messages for these keys, since they may take precedence over ones merged later.
            revisions = KeyFilter(
                messages.written_after(snapshot_version), READING_KEY
            ).candidates(revisions)
        return apply_revisions(snapshot.read(), revisions)

    def compact(self) -> None:
        """Materialize the merged rows as a new version without changing the result of `read`."""
        self._require_created()
        with self.folder.new_version() as version:
            self.rows.write(version, self.read())

    def _require_created(self) -> None:
        if not self.folder.n_versions():
            raise NoOutputError(f"{self.folder.path} holds no archive; create it first")


class WeeklyMeansTable:
    """Weekly means maintained incrementally from the feed.

    Each week stores an exact count and sum. A message that supersedes the stored ones retracts its
    reading's previous contribution and adds its own value. Weeks are never recomputed, so the cost
    of a correction does not depend on the county's data volume, and replaying one is a no-op.

    Args:
        archive: the base readings that the feed updates, or None to use only the feed. The stored totals
            depend on the archive and `rule`, so a refresh with a different archive or rule is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        archive: DataFrame | None = None,
        rule: WeekRule = CALENDAR_WEEKS,
    ):
        self.archive = None if archive is None else drop_null_rows(archive)
        self.week_id = rule.year(utc_date()) * 100 + rule.week(utc_date())
        fingerprint = None if archive is None else table_fingerprint(archive)
        self.folder = VersionedFolder(
            spark, path, {"rule": rule, "archive": fingerprint}
        )
        self.winners = KeyedTable(
            self.folder, "winners", UPSERT_SCHEMA, READING_KEY, sort_by=["week_id"]
        )
        self.weeks = KeyedTable(
            self.folder, "weeks", WEEK_SCHEMA, WEEK_KEY, sort_by=["week_id"]
        )

    def refresh(self, messages: DataFrame) -> DataFrame:
        """Apply a batch of messages: upsert the weeks that change and delete those left empty.

        Returns the changed weeks with their old and new counts and means. The first refresh
        starts by writing the archive's weekly totals as a separate version.
        """
        if self.archive is not None and not self.folder.n_versions():
            with self.folder.new_version() as version:
                totals = totals_by(
                    self.archive, "county", self.week_id.alias("week_id")
                )
                self.weeks.write(
                    version,
                    totals.withColumns({"old_n": F.lit(0), "old_sum": F.lit(0)}),
                )
        with self.folder.new_version() as version, cached(
            winning_messages(filter_valid_messages(messages))
        ) as incoming:
            week_ids, epoch_days = incoming.agg(
                F.collect_set(self.week_id), F.collect_set(time_bucket(DAY_MS))
            ).first()
            week_filter = is_in_integers("week_id", week_ids)
            existing = KeyFilter(incoming, READING_KEY).candidates(
                self.winners.stored_rows().where(week_filter)
            )
            upserts = self.winners.write(
                version,
                find_new_winners(existing, incoming).withColumn(
                    "week_id", self.week_id
                ),
            )
            stored_totals = self.weeks.read(
                KeyFilter(upserts, WEEK_KEY).candidates
            ).where(week_filter)
            changed_weeks = self.weeks.write(
                version,
                _apply_weekly_adjustments(
                    stored_totals, self._adjustments(upserts, epoch_days)
                ),
            )
        return changed_weeks.selectExpr(
            *WEEK_SELECT_EXPRS,
            "old_n",
            "n_readings AS new_n",
            "try_divide(old_sum, old_n) AS old_mean",
            "try_divide(aqi_sum, n_readings) AS new_mean",
        )

    def read(self) -> DataFrame:
        """Return (county, year, week, n_readings, mean_aqi) as of the last committed refresh."""
        return with_mean(
            self.weeks.read().selectExpr(*WEEK_SELECT_EXPRS, "n_readings", "aqi_sum")
        )

    def _adjustments(self, upserts: DataFrame, epoch_days: list[int]) -> DataFrame:
        """Compute count and sum deltas that add `upserts` and retract the messages or archive rows they supersede."""
        message_deltas = upserts.selectExpr(
            *WEEK_KEY,
            "int(NOT withdrawn) - int(replaced_aqi IS NOT NULL) AS n_readings",
            "if(withdrawn, 0L, aqi) - coalesce(replaced_aqi, 0L) AS aqi_sum",
        )
        if self.archive is None:
            return message_deltas
        first_messages = upserts.where("is_first")
        pruned_archive = self.archive.where(build_day_range_filter(epoch_days))
        archive_totals = totals_by(
            KeyFilter(first_messages, READING_KEY).candidates(pruned_archive),
            *READING_KEY,
        )
        superseded = archive_totals.join(first_messages, READING_KEY)
        return message_deltas.unionByName(
            superseded.selectExpr(
                *WEEK_KEY, "-n_readings AS n_readings", "-aqi_sum AS aqi_sum"
            )
        )


def _apply_weekly_adjustments(
    stored_totals: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Apply the adjustments and return only changed weeks, with their previous totals as `old_n` and `old_sum`."""
    return (
        stored_totals.withColumns(
            {"old_n": F.col("n_readings"), "old_sum": F.col("aqi_sum")}
        )
        .unionByName(adjustments.withColumns({"old_n": F.lit(0), "old_sum": F.lit(0)}))
        .groupBy(*WEEK_KEY)
        .agg(
            *sum_totals(),
            F.sum("old_n").alias("old_n"),
            F.sum("old_sum").alias("old_sum"),
        )
        .where("n_readings <> old_n OR aqi_sum <> old_sum")
        .withColumn("deleted", F.col("n_readings") == 0)
    )
