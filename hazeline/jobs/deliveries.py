"""Incremental loading of export deliveries, where a redelivered file supersedes its earlier records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.filters import filter_valid_rows, rejected
from hazeline.operators.joins import KeyFilter
from hazeline.runtime.lineage import materialize
from hazeline.sources.exports import QUARANTINE_SCHEMA, UNREADABLE, parse_exports
from hazeline.sources.stored import AggregatedTable, VersionedTable
from hazeline.sources.tables import file_metadata, spread
from hazeline.sources.versions import VersionedFolder

LEDGER_SCHEMA = (
    "file_id bigint, file_name string, delivered_ms bigint, readable boolean"
)
RECORD_SCHEMA = "file_name string, position int, file_id bigint, county string, aqi int, epoch_ms bigint"


class DeliveredReadings:
    """A table of the valid records from each file's current delivery.

    A file's current delivery is its latest readable one by delivered_ms, with ties broken by highest file_id.
    The ledger tracks processed deliveries and determines which are current. Superseded records are
    filtered out on read immediately, and removed when their part of the table is next compacted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = VersionedFolder(spark, path)
        self.ledger = VersionedTable(self.folder, "ledger", LEDGER_SCHEMA)
        self.records = AggregatedTable(
            self.folder,
            "records",
            RECORD_SCHEMA,
            fold=lambda records: _drop_superseded_records(records, self.ledger.read()),
        )
        self.quarantine = VersionedTable(self.folder, "quarantine", QUARANTINE_SCHEMA)

    def load(self, deliveries: DataFrame) -> None:
        """Atomically load the (file_id, file_name, delivered_ms, body) rows that have not been processed yet.

        Pending deliveries are identified without reading `body`. Bodies are then read only from files
        at least as recent as the oldest file with a pending delivery, and parsed in the tasks that
        read them. If nothing is pending, no bodies are read.
        """
        metadata = file_metadata(deliveries)
        stored_at = (
            F.lit(0)
            if metadata is None
            else F.unix_micros(metadata["file_modification_time"])
        )
        manifest = deliveries.select(
            "file_id", "file_name", "delivered_ms", stored_at.alias("stored_at")
        )
        pending = materialize(manifest.join(self.ledger.read(), "file_id", "left_anti"))
        min_stored_at, min_id, max_id = pending.agg(
            F.min("stored_at"), F.min("file_id"), F.max("file_id")
        ).first()
        if min_stored_at is None:
            return
        recent = spread(
            deliveries.where(
                (stored_at >= min_stored_at) & F.col("file_id").between(min_id, max_id)
            )
        )
        parsed = parse_exports(
            KeyFilter(pending, ["file_id"]).candidates(recent.drop("delivered_ms"))
        )
        with self.folder.new_version() as version:
            elements = _filter_pending_deliveries(materialize(parsed), pending)
            self.records.write(version, filter_valid_rows(elements))
            quarantined = self.quarantine.write(version, rejected(elements))
            unreadable = quarantined.where(F.col("reason") == UNREADABLE).select(
                "file_id", "reason"
            )
            processed = pending.join(unreadable, "file_id", "left")
            self.ledger.write(
                version, processed.withColumn("readable", F.isnull("reason"))
            )

    def read(self) -> DataFrame:
        """Return the current records as of the last completed run."""
        latest_version = self.folder.n_versions()
        return _drop_superseded_records(
            self.records.as_of(latest_version).stored_rows(),
            self.ledger.as_of(latest_version).read(),
        )


def _filter_pending_deliveries(elements: DataFrame, pending: DataFrame) -> DataFrame:
    """Drop processed deliveries that passed the key filter. Usually there are none, so the final join is skipped."""
    false_positives = (
        elements.select("file_id").distinct().join(pending, "file_id", "left_anti")
    )
    return (
        elements
        if false_positives.isEmpty()
        else elements.join(materialize(false_positives), "file_id", "left_anti")
    )


def _drop_superseded_records(records: DataFrame, ledger: DataFrame) -> DataFrame:
    readable = ledger.where("readable")
    current = readable.groupBy("file_name").agg(
        F.max(F.struct("delivered_ms", "file_id"))["file_id"].alias("file_id")
    )
    superseded = readable.select("file_id").join(current, "file_id", "left_anti")
    return records.join(superseded, "file_id", "left_anti").select(*records.columns)
