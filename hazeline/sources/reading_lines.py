"""Readings as text: headerless, unquoted `county,aqi,epoch_ms` lines.

Spark's CSV reader does not fit this format. It skips blank lines, strips quotes, objects to
extra fields and leaves unused columns unchecked, so the lines are split with expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.calendar import TIME_OUT_OF_RANGE, is_supported_time
from hazeline.functions.text import (
    format_csv_line,
    is_safe_unquoted_field,
    is_integer,
    leading_fields,
    parse_strict_integer,
)
from hazeline.operators.filters import READING_COLUMNS, filter_valid_rows, rejected
from hazeline.operators.totals import totals_by
from hazeline.runtime.lineage import cached
from hazeline.sources.text_files import Paths, to_path_list, read_lines, write_lines
from hazeline.sources.versions import VersionedFolder, current_folder

MALFORMED_SCHEMA = "file_name string, line string, reason string, n_copies bigint"


def read_reading_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read readings text as (file_name, line). An ingest output folder resolves to its current readings."""

    def resolve_path(path: str) -> str:
        return (
            current_folder(spark, path, "readings")
            if VersionedFolder(spark, path).is_in_use()
            else path
        )

    return read_lines(spark, [resolve_path(path) for path in to_path_list(paths)])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add county, aqi, epoch_ms and reason to rows that have a `line`.

    The county may be anything, even empty, and fields after the third are ignored. `reason` is
    null for a valid line, else the first that applies of 'missing_field', 'not_integer' and
    'out_of_range'.
    """
    raw_columns = {
        name: F.get("fields", index)
        for index, name in enumerate(["county", "aqi_text", "time_text"])
    }
    split_df = lines.withColumn(
        "fields", leading_fields("line", len(raw_columns))
    ).withColumns(raw_columns)
    aqi_text = F.col("aqi_text")
    time_text = F.col("time_text")
    typed_df = split_df.withColumns(
        {
            "aqi": parse_strict_integer(aqi_text, "int"),
            "epoch_ms": parse_strict_integer(time_text, "bigint"),
        }
    )
    reason = (
        F.when(F.col("aqi").isNotNull() & F.col("epoch_ms").isNotNull(), None)
        .when(is_integer(aqi_text) & is_integer(time_text), "out_of_range")
        .when((aqi_text != "") & (time_text != ""), "not_integer")
        .otherwise("missing_field")
    )
    # The generator acts as a barrier to predicate pushdown. Without it, downstream filters
    # would be inlined and split each line again for every condition.
    parsed_columns = F.inline(
        F.array(F.struct(*READING_COLUMNS, reason.alias("reason")))
    )
    return typed_df.select(*lines.columns, parsed_columns)


def parse_dated_lines(lines: DataFrame) -> DataFrame:
    """Like `parse_lines`, but null out timestamps outside the supported range and flag them in `reason`."""
    reason = F.coalesce("reason", F.when(~is_supported_time(), TIME_OUT_OF_RANGE))
    return parse_lines(lines).withColumns(
        {"reason": reason, "epoch_ms": F.when(is_supported_time(), F.col("epoch_ms"))}
    )


def read_readings(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read readings text as (county, aqi, epoch_ms). A malformed line fails the query."""
    parsed_df = parse_lines(read_reading_lines(spark, paths))
    parse_error = F.raise_error(
        F.format_string("malformed line (%s) in %s: %s", "reason", "file_name", "line")
    )
    return parsed_df.where(
        F.when(F.col("reason").isNull(), True).otherwise(parse_error)
    ).select(*READING_COLUMNS)


@contextmanager
def tally_lines(
    lines: DataFrame, grain: Sequence[Column], keep: Column | bool = True
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the totals of readings matching `keep` and the malformed lines, scanning (file_name, line) once.

    Malformed lines go through the same aggregation as the readings, under separate grouping keys,
    so only the small aggregate is cached rather than the raw text.
    """
    is_malformed = F.col("reason").isNotNull()
    malformed_keys = [
        F.when(is_malformed, F.col(name)).alias(name) for name in ("file_name", "line")
    ]
    parsed_df = parse_dated_lines(lines).where(is_malformed | keep)
    with cached(totals_by(parsed_df, *grain, *malformed_keys, "reason")) as totals_df:
        malformed_df = rejected(totals_df).select(
            "file_name", "line", "reason", F.col("n_readings").alias("n_copies")
        )
        yield filter_valid_rows(totals_df).drop("file_name", "line"), malformed_df


def validate_writable(readings_df: DataFrame) -> DataFrame:
    """Add `reason`: null if a reading round-trips as text, otherwise 'null_field' or 'delimiter_in_county'."""
    has_null = (
        F.col("county").isNull() | F.col("aqi").isNull() | F.col("epoch_ms").isNull()
    )
    reason = F.when(has_null, "null_field").when(
        ~is_safe_unquoted_field(F.col("county")), "delimiter_in_county"
    )
    return readings_df.withColumn("reason", reason)


def write_readings(readings_df: DataFrame, folder: str) -> None:
    """Write readings as text files to a new folder. They must already pass `validate_writable`."""
    write_lines(readings_df, format_csv_line(*READING_COLUMNS), folder)
