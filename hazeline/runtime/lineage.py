"""Materialize, checkpoint and cache intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from hazeline.runtime.folders import get_checkpoint_folder, work_path
from hazeline.runtime.settings import CACHE_SETTINGS, default_settings


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the checkpoint folder and read it back.

    Downstream steps then benefit from column pruning and accurate size statistics.
    """
    path = work_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Use instead of `materialize` when partitioning and ordering must be preserved."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block for reuse across several outputs. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with default_settings(rows.sparkSession, CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
