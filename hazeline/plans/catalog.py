"""Catalog of named queries and their SQL definitions."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from hazeline.plans import (
    certainty,
    changes,
    ingest,
    means,
    models,
    places,
    quality,
    reports,
    series,
    streams,
    updates,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    reports,
    ingest,
    quality,
    means,
    changes,
    places,
    series,
    certainty,
    words,
    updates,
    streams,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    return {
        name: member
        for topic in TOPICS
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the equivalent DuckDB statement for a query, or None if it has no SQL definition.

    The statements read from views named after the input tables. They favor readability over
    scalability and serve as reference implementations in the tests.
    """
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (files(__package__) / "shared_steps.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
