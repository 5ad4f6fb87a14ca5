"""Fault injection helpers that simulate a job crash after all of a version's files have been written."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from hazeline.runtime.folders import create_marker

_scheduled_failures: dict[str, str] = {}


class Stopped(Exception):
    """Raised to simulate process termination."""


def stop_before_publishing(output: str) -> AbstractContextManager[None]:
    return _schedule_failure(output, "before")


def stop_after_publishing(output: str) -> AbstractContextManager[None]:
    return _schedule_failure(output, "after")


def create_marker_unless_stopped(spark: SparkSession, path: str) -> None:
    moment = _scheduled_failures.get(path.partition("/_finished/")[0])
    if moment != "before":
        create_marker(spark, path)
    if moment:
        raise Stopped


@contextmanager
def _schedule_failure(output: str, moment: str) -> Iterator[None]:
    _scheduled_failures[output] = moment
    try:
        yield
    finally:
        del _scheduled_failures[output]
