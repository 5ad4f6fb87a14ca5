"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once batch processing."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.errors import CheckpointMismatchError
from hazeline.runtime.folders import join_path
from hazeline.runtime.settings import BATCH_SETTINGS, default_settings, stream_settings
from hazeline.sources.versions import VersionedFolder

# A query copies the session configuration at startup, so streams must start one at a time.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder, and resumes from it.

    Each micro-batch commits exactly one version of the folder. On restart, Spark replays the batch
    missing from its commit log, and the write is skipped if that version is already committed.

    Args:
        parameters: job parameters that the stored results depend on. Resuming fails if they change.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, **parameters: object):
        self.spark = spark
        self.folder = VersionedFolder(
            spark, path, {"stream": type(self).__name__, **parameters}
        )

    def settings(self) -> dict[str, str]:
        """Return the default Spark settings applied at startup unless already set on the session."""
        return stream_settings(self.spark)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any aggregation backed by Spark's state store."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Write one new version of the folder from a micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the latest committed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, such as '1 minute', or with `availableNow` if omitted."""
        self.folder.require_same_parameters()
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_once)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _START_LOCK, default_settings(self.spark, self.settings()):
            return writer.option(
                "checkpointLocation", join_path(self.folder.path, "_checkpoint")
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        n_committed = self.folder.n_versions()
        if batch_id == n_committed:
            with default_settings(self.spark, BATCH_SETTINGS):
                self.apply(batch_df)
        elif batch_id == n_committed - 1:
            # The replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise CheckpointMismatchError(
                f"{self.folder.path} holds {n_committed} batches, but batch {batch_id} is next"
            )
