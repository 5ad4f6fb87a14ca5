"""Incrementally updated Parquet tables, stored in a versioned output folder.

Each version stores only its batch's changes, so write cost does not grow with table size, and
all tables in a folder are committed atomically. Plain Parquet has no upsert; replace this module
on platforms with a table format that supports it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from itertools import islice
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.runtime.folders import exists, get_folder_size
from hazeline.sources.versions import Version, VersionedFolder

# Every 32nd version compacts the last 32 parts, every 1024th the last 32 compacted parts, and so on.
# Each row is therefore rewritten once per compaction level, and readers open fewer than 32 folders per level.
MAX_PARTS = 32
# Compaction does not shrink append-only data, so it is skipped when the parts' total size exceeds this.
MAX_MERGED_BYTES = 1 << 30

Transform = Callable[[DataFrame], DataFrame]


class VersionedTable:
    """An append-only table containing the union of the rows from all its versions.

    Args:
        sort_by: columns to sort each file by, enabling data skipping for filters on them.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        name: str,
        schema: str,
        sort_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.sort_by = sort_by
        self._up_to: int | None = None

    def as_of(self, version_number: int) -> Self:
        """Return a view pinned to a committed version, for consistent reads across tables during writes."""
        snapshot = copy(self)
        snapshot._up_to = version_number
        return snapshot

    def write(self, version: Version, df: DataFrame) -> DataFrame:
        """Write this table's part of an uncommitted version, and return the written rows."""
        part = self._part(version)
        self._write(df, part)
        for span in _compaction_spans(version.number)[:-1]:
            recent_parts = [part, *self._live_parts(after=version.number - span)]
            if (
                compacted_df := self._merge(recent_parts, is_all=span == version.number)
            ) is not None:
                self._write(compacted_df.hint("rebalance"), self._part(version, span))
                break
        return self._scan([part])

    def read(self) -> DataFrame:
        """Read the table as of the latest committed version."""
        return self.stored_rows()

    def stored_rows(self) -> DataFrame:
        """Return the raw rows stored in the live parts."""
        return self._scan(self._live_parts())

    def written_after(self, version_number: int) -> DataFrame:
        """Return the rows written by versions after `version_number`."""
        return self._scan(
            self._present(
                map(self._part, self.folder.versions(version_number, self._up_to))
            )
        )

    def last_written(self) -> int:
        """Return the number of the latest version that wrote to this table, or 0 if none did."""
        spark = self.folder.spark
        versions = self.folder.versions(up_to=self._up_to)
        return next(
            (
                version.number
                for version in versions
                if exists(spark, self._part(version))
            ),
            0,
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded folders that a retention job can delete once active readers have finished."""
        versions = self.folder.versions(up_to=self._up_to)
        parts = self._present(
            self._part(version, span)
            for version in versions
            for span in _compaction_spans(version.number)
        )
        return sorted(set(parts) - set(self._live_parts()))

    def _part(self, version: Version, span: int = 1) -> str:
        """Return the path of the part covering the `span` versions ending at `version`."""
        return version.folder(self.name if span == 1 else f"{self.name}-last{span}")

    def _present(self, parts: Iterable[str]) -> Iterator[str]:
        return (part for part in parts if exists(self.folder.spark, part))

    def _live_parts(self, after: int = 0) -> Iterator[str]:
        """Yield the minimal set of parts covering versions newer than `after`, newest first."""
        version_number = (
            self.folder.n_versions() if self._up_to is None else self._up_to
        )
        while version_number > after:
            version = next(self.folder.versions(up_to=version_number))
            span_by_part = {
                self._part(version, span): span
                for span in _compaction_spans(version_number)
            }
            if max_span_part := next(self._present(span_by_part), None):
                yield max_span_part
            version_number -= span_by_part.get(max_span_part, 1)

    def _merge(self, parts: list[str], is_all: bool) -> DataFrame | None:
        """Return the compacted rows that replace `parts`, or None to skip compaction."""
        within_size_limit = (
            sum(get_folder_size(self.folder.spark, part) for part in parts)
            <= MAX_MERGED_BYTES
        )
        return self._scan(parts) if within_size_limit else None

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in self.schema
            )
        )
        (df.sortWithinPartitions(*self.sort_by) if self.sort_by else df).write.parquet(
            path
        )

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        spark, paths = self.folder.spark, list(parts)
        if paths:
            return spark.read.schema(self.schema).parquet(*paths)
        return spark.range(0).select().to(self.schema).limit(0)


class SnapshotTable(VersionedTable):
    """A table where each write is a full snapshot that replaces the previous one."""

    def _live_parts(self, after: int = 0) -> Iterator[str]:
        return islice(super()._live_parts(after), 1)

    def _merge(self, parts: list[str], is_all: bool) -> None:
        return None


class AggregatedTable(VersionedTable):
    """A merge-on-read table that aggregates the rows of all its versions with `fold`.

    `fold` must be an aggregation that can be reapplied to its own output, such as sums or the
    latest row per key. It is also applied during compaction.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        name: str,
        schema: str,
        fold: Transform,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(folder, name, schema, sort_by)
        self.fold = fold

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the table. `key_filter` runs before aggregation and must keep all rows of each selected key."""
        return self.fold(
            key_filter(self.stored_rows()) if key_filter else self.stored_rows()
        )

    def _merge(self, parts: list[str], is_all: bool) -> DataFrame:
        return self.fold(self._scan(parts))


class KeyedTable(AggregatedTable):
    """A table with one row per key that supports upserts and deletes."""

    def __init__(
        self,
        folder: VersionedFolder,
        name: str,
        schema: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        super().__init__(
            folder,
            name,
            f"{schema}, deleted boolean, version bigint",
            self._newest,
            sort_by,
        )
        self.keys = list(keys)

    def write(self, version: Version, df: DataFrame) -> DataFrame:
        """Upsert `df` (at most one row per key). Rows with the optional `deleted` flag set delete their key."""
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", F.lit(False))
        return super().write(version, df.withColumn("version", F.lit(version.number)))

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        return super().read(key_filter).where("NOT deleted").drop("deleted", "version")

    def _merge(self, parts: list[str], is_all: bool) -> DataFrame:
        """Compact to the latest row per key, retaining tombstones while an older part may contain the key."""
        latest_df = super()._merge(parts, is_all)
        return latest_df.where("NOT deleted") if is_all else latest_df

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.keys]
        latest_df = df.groupBy(*self.keys).agg(
            *(F.expr(f"max_by({name}, version) AS {name}") for name in value_columns)
        )
        return latest_df.select(*self.schema.names)


def _compaction_spans(version_number: int) -> list[int]:
    """Return how many versions a part may span: the powers of `MAX_PARTS` dividing `version_number`, descending."""
    spans = [1]
    while version_number % (spans[0] * MAX_PARTS) == 0:
        spans.insert(0, spans[0] * MAX_PARTS)
    return spans
