"""Streaming jobs over incoming files: JSON exports, reading lines and free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.analyses import periods, words
from hazeline.functions.calendar import utc_date
from hazeline.operators.filters import filter_valid_rows, rejected
from hazeline.operators.totals import TOTALS_SCHEMA, merge_totals
from hazeline.runtime.lineage import cached
from hazeline.sources.exports import QUARANTINE_SCHEMA, parse_exports
from hazeline.sources.reading_lines import MALFORMED_SCHEMA, tally_lines
from hazeline.sources.stored import KeyedTable, SnapshotTable, VersionedTable
from hazeline.streaming.base import StreamJob


class ExportIngest(StreamJob):
    """Append the valid records of each export file. Invalid records go to `quarantine` without failing the stream."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.quarantine = VersionedTable(self.folder, "quarantine", QUARANTINE_SCHEMA)
        self.readings = VersionedTable(
            self.folder,
            "readings",
            "file_id bigint, position int, county string, aqi int, epoch_ms bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_exports(stream.select("file_id", "file_name", "body"))

    def apply(self, batch: DataFrame) -> None:
        with self.folder.new_version() as version, cached(batch) as records:
            self.quarantine.write(version, rejected(records))
            self.readings.write(version, filter_valid_rows(records))

    def read(self) -> DataFrame:
        return self.readings.read()


class PeriodExtremes(StreamJob):
    """Publish the best and worst weekday and month after each batch of reading lines.

    The only state required is the running totals for 7 weekdays and 12 months.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.quarantine = VersionedTable(self.folder, "quarantine", MALFORMED_SCHEMA)
        self.totals = SnapshotTable(
            self.folder, "totals", f"unit string, period string, {TOTALS_SCHEMA}"
        )
        self.extremes = SnapshotTable(
            self.folder,
            "extremes",
            "unit string, extreme string, period string, n_readings bigint, mean_aqi double",
        )

    def apply(self, batch: DataFrame) -> None:
        with self.folder.new_version() as version, tally_lines(
            batch, [utc_date().alias("day")]
        ) as (daily_totals, malformed):
            self.quarantine.write(version, malformed)
            partial_totals = self.totals.read().unionByName(
                periods.weekday_and_month_totals(daily_totals)
            )
            totals = self.totals.write(
                version, merge_totals(partial_totals, "unit", "period")
            )
            self.extremes.write(version, periods.period_extremes(totals, by=["unit"]))

    def read(self) -> DataFrame:
        return self.extremes.read()


class WordCount(StreamJob):
    """Maintain token counts in the state store and upsert the counts changed by each batch of text lines."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counts = KeyedTable(
            self.folder, "counts", "word string, n bigint", ["word"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return words.word_counts(stream.select(F.col("line").alias("text")))

    def apply(self, batch: DataFrame) -> None:
        with self.folder.new_version() as version:
            self.counts.write(version, batch)

    def read(self) -> DataFrame:
        return self.counts.read()
