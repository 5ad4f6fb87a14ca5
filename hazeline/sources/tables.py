"""Schemas and readers for the input tables, each stored as `NAME.parquet` in one folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.runtime.folders import join_path

SCHEMAS = {
    "readings": "county string, aqi int, epoch_ms bigint",
    "reading_lines": "line_id bigint, file_name string, line string",
    "export_files": "file_id bigint, file_name string, delivered_ms bigint, body string",
    "reading_feed": (
        "message_id bigint, county string, aqi int, epoch_ms bigint, withdrawn boolean, received_ms bigint"
    ),
    "counties": (
        "county string, county_name string, state_name string, population bigint, neighbors array<string>"
    ),
    "watchlists": "watchlist_id bigint, county string, alert_level int",
    "text_lines": "line_id bigint, file_name string, text string",
    "documents": "doc_id bigint, text string, source string",
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a table in `tables_dir`."""
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table from `tables_dir`."""
    return read_with_schema(spark, name, table_path(tables_dir, name))


def read_with_schema(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read Parquet files with the declared schema of an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add `row_id`, the Parquet file name and row index. It is stable regardless of scan partitioning."""
    return df.withColumn(
        "row_id", F.struct("_metadata.file_name", "_metadata.row_index")
    )


def file_metadata(df: DataFrame) -> Column | None:
    """Return Spark's file `_metadata` column, or None if `df` is not backed by a single file-source scan."""
    try:
        return df.metadataColumn("_metadata")
    except AnalysisException:
        return None


def table_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint for change detection. File scans use only metadata and read no data columns."""
    if (metadata := file_metadata(df)) is None:
        return content_fingerprint(df)
    return content_fingerprint(
        df.select(metadata["file_size"], metadata["file_modification_time"])
    )


def content_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows."""
    # Truncate the hashes to 16 bits so the sums cannot overflow at any realistic table size.
    checksums = (
        F.sum(F.shiftright(F.xxhash64(F.lit(seed), "*"), 48)) for seed in range(2)
    )
    return "{} rows with checksums {} and {}".format(
        *df.agg(F.count("*"), *checksums).first()
    )


def stream_table(
    spark: SparkSession, name: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files as they arrive in `folder`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions than that.

    This is worthwhile before expensive per-row work, such as parsing whole files. A large table
    is returned unchanged, without a shuffle.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )
