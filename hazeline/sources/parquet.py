"""Write result and quarantine tables as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.errors import RejectedInputError
from hazeline.sources.versions import Version, publish


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_table(
    df: DataFrame, output_path: str, table_name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish `df` as the current version of `table_name` under `output_path` and return the published table."""
    with publish(df.sparkSession, output_path) as version:
        return write_table(df, version.folder(table_name), partition_by)


def quarantine(
    rejected_df: DataFrame, version: Version, *, strict: bool = False
) -> None:
    """Write rejected records to the `quarantine` table. If `strict`, raise afterwards if there are any.

    Each row represents one record, or `n_copies` records if that column is present.
    """
    quarantined_df = write_table(rejected_df, version.folder("quarantine"))
    if strict:
        require_no_rejects(quarantined_df, version.folder("quarantine"))


def require_no_rejects(rejected_df: DataFrame, path: str) -> None:
    """Raise `RejectedInputError` with the record count and quarantine path if any input was rejected."""
    n_rejected = rejected_df.agg(
        F.sum("n_copies" if "n_copies" in rejected_df.columns else F.lit(1))
    ).first()[0]
    if n_rejected:
        raise RejectedInputError(n_rejected, path)
