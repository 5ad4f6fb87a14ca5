"""Read and write folders of plain text files, one row per line."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from os import PathLike
from os.path import splitext
from urllib.parse import quote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.partitions import row_in_partition
from hazeline.runtime.folders import is_file, qualify_path

BYTE_ORDER_MARK = "\ufeff"
MAX_LINES_PER_FILE = 100_000_000

_MOUNT_PREFIX = "viewfs://hazeline-"

Paths = str | PathLike | Sequence[str | PathLike]


def to_path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list of strings."""
    return (
        [str(paths)]
        if isinstance(paths, str | PathLike)
        else [str(path) for path in paths]
    )


def scan_files(
    spark: SparkSession, paths: Paths, file_format: str, **options: object
) -> DataFrame:
    """Scan files and folders recursively, skipping hidden files (`_` or `.` prefix) unless explicitly listed.

    Spark skips hidden files even when explicitly listed, so those are mounted under a ViewFS alias.
    """
    reader = spark.read.format(file_format).options(recursiveFileLookup=True, **options)
    mount_uri = f"{_MOUNT_PREFIX}{uuid.uuid4().hex}"
    load_paths = []
    for path in to_path_list(paths):
        if path.rpartition("/")[2].startswith(("_", ".")) and is_file(spark, path):
            target = qualify_path(spark, path)
            # Preserve the file extension, which determines the compression codec.
            link = f"/{target.encode().hex()}.{''.join(filter(str.isalnum, splitext(path)[1]))}"
            reader.option(
                f"fs.viewfs.mounttable.{urlsplit(mount_uri).netloc}.link.{link}",
                quote(target, "/:@"),
            )
            path = mount_uri + link
        load_paths.append(path)
    return reader.load(load_paths)


def file_name(scanned_path: Column) -> Column:
    """Return the original path of a file read by `scan_files`, resolving any ViewFS alias."""
    target = F.unhex(F.regexp_extract(scanned_path, r"/([0-9a-f]+)\.[^/]*$", 1)).cast(
        "string"
    )
    return (
        F.when(scanned_path.startswith(_MOUNT_PREFIX), target)
        .otherwise(scanned_path)
        .alias("file_name")
    )


def files_fingerprint(spark: SparkSession, paths: Paths) -> str:
    """Return a fingerprint that changes when a file is added, removed, renamed or rewritten."""
    files_df = scan_files(spark, paths, "binaryFile")
    checksum_expr = F.sum(
        F.xxhash64(file_name(F.col("path")), "length", "modificationTime").cast(
            "decimal(38)"
        )
    )
    n_bytes, checksum = files_df.agg(F.sum("length"), checksum_expr).first()
    return f"{list_input_files(files_df).count()} files of {n_bytes or 0} bytes with checksum {checksum or 0}"


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of every input file, including empty ones the scan skips. The list stays in the JVM."""
    spark = df.sparkSession
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, or folders recursively, as (file_name, line). LF, CR and CRLF are all line terminators."""
    return _select_lines_with_file_name(scan_files(spark, paths, "text"))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files arriving in `folder` as (file_name, line)."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_lines_with_file_name(reader.text(folder, recursiveFileLookup=True))


def write_lines(
    df: DataFrame, line: Column, folder: str, lines_per_file: int = MAX_LINES_PER_FILE
) -> None:
    """Write one `line` per row to a new folder. Sort order is preserved when the files are read in name order."""
    lines_df = df.select(
        line.alias("line"),
        (row_in_partition() % lines_per_file == 0).alias("opens_file"),
    )
    # Readers strip a file's leading byte order mark, so prepend an extra one if the data starts with one.
    line_expr = f"if(opens_file AND startswith(line, '{BYTE_ORDER_MARK}'), '{BYTE_ORDER_MARK}' || line, line) AS line"
    lines_df.selectExpr(line_expr).write.option(
        "maxRecordsPerFile", lines_per_file
    ).text(folder)


def _select_lines_with_file_name(df: DataFrame) -> DataFrame:
    return df.select(
        file_name(F.col("_metadata.file_path")), F.col("value").alias("line")
    )
