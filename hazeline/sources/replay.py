"""Replay stored tables in their original input format.

Raw inputs (text lines, JSON file bodies and messages) are stored as tables. To rerun a file-based
job or backfill a stream, this module stages them as files or micro-batches in the shared work
folder. No rows are added, modified or dropped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.runtime.folders import work_path
from hazeline.sources.exports import write_bundles
from hazeline.sources.tables import (
    read_with_schema,
    read_table,
    stream_table,
    table_path,
)
from hazeline.sources.text_files import read_lines, stream_lines, write_lines

DEFAULT_BATCHES = 3


def stage_text_files(lines_df: DataFrame, column: str) -> str:
    """Write a column of lines as text files, and return their folder."""
    folder = work_path(lines_df.sparkSession, "text")
    write_lines(lines_df, F.col(column), folder)
    return folder


def stage_export_bundles(deliveries_df: DataFrame) -> str:
    """Write the deliveries as files with one labelled export per line, and return their folder."""
    folder = work_path(deliveries_df.sparkSession, "exports")
    write_bundles(deliveries_df, folder)
    return folder


def split_into_batches(df: DataFrame, key: str, n_batches: int) -> list[DataFrame]:
    """Hash-partition all rows by `key` into disjoint batches of roughly equal size."""
    batch_index = F.pmod(F.xxhash64(key), F.lit(n_batches))
    return [df.where(batch_index == index) for index in range(n_batches)]


def replay_table(
    spark: SparkSession, tables_dir: str, name: str, n_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream a stored input table in micro-batches. It is copied first only if it has fewer files than batches."""
    folder = table_path(tables_dir, name)
    df = read_table(spark, tables_dir, name)
    if len(df.inputFiles()) < n_batches:
        folder = work_path(spark, name)
        df.write.option("maxRecordsPerFile", _rows_per_file(df, n_batches)).parquet(
            folder
        )
        df = read_with_schema(spark, name, folder)
    return stream_table(spark, name, folder, _files_per_batch(df, n_batches))


def replay_lines(
    lines_df: DataFrame, column: str, n_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stage a column of lines as text files and stream them in micro-batches."""
    spark = lines_df.sparkSession
    folder = work_path(lines_df.sparkSession, "text")
    write_lines(lines_df, F.col(column), folder, _rows_per_file(lines_df, n_batches))
    return stream_lines(
        spark, folder, _files_per_batch(read_lines(spark, folder), n_batches)
    )


def _rows_per_file(df: DataFrame, n_batches: int) -> int:
    """Return the row limit per file that gives each batch about one file per core."""
    return (
        df.count() // (n_batches * df.sparkSession.sparkContext.defaultParallelism) + 1
    )


def _files_per_batch(df: DataFrame, n_batches: int) -> int:
    return math.ceil(len(df.inputFiles()) / n_batches)
