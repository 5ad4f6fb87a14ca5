"""Seasonally adjusted county means, comparable across counties that report in different months and years.

Each reading is modeled as a county fixed effect plus a month fixed effect, fitted jointly by
least squares. Eliminating the county effects from the normal equations leaves one equation per
month. The size of that system is independent of the number of counties, so Spark aggregates it
in one pass and it is solved directly, without iterating over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.calendar import utc_date
from hazeline.operators.filters import drop_null_rows
from hazeline.operators.totals import sum_totals, totals_by, with_mean
from hazeline.runtime.lineage import materialize


def season_adjusted_means(readings: DataFrame) -> DataFrame:
    """Return each county's n_readings, unadjusted mean_aqi, and adjusted_aqi (the fitted county effect).

    Among counties connected through shared months, the month effects have a reading-weighted mean of 0.
    """
    month = F.unix_date(F.trunc(utc_date(), "month")).alias("month")
    cell = F.struct(
        "month", F.col("n_readings").alias("n"), F.col("aqi_sum").alias("total")
    )
    monthly_totals = totals_by(drop_null_rows(readings), "county", month)
    counties = monthly_totals.groupBy("county").agg(
        *sum_totals(), F.collect_list(cell).alias("cells")
    )
    counties = materialize(with_mean(counties))
    county_months = counties.select(
        "county", "n_readings", "mean_aqi", F.inline("cells")
    )
    marginals = county_months.groupBy("month").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("total") - F.col("n") * F.col("mean_aqi")).alias("excess"),
    )
    effects = _solve_effects(
        marginals.toArrow().to_pandas(),
        _compute_month_overlaps(counties).toArrow().to_pandas(),
    )
    mean_effect = F.sum(F.col("n") * F.col("effect")) / F.col("n_readings")
    # Safe to broadcast: there is one effect per calendar month, about 2,400 at most.
    return (
        county_months.join(
            F.broadcast(readings.sparkSession.createDataFrame(effects)), "month"
        )
        .groupBy("county", "n_readings", "mean_aqi")
        .agg((F.col("mean_aqi") - mean_effect).alias("adjusted_aqi"))
    )


def _compute_month_overlaps(counties: DataFrame) -> DataFrame:
    """Compute the overlap weight of each month pair: the sum over counties of n(a) * n(b) / n_readings.

    Each task computes its partial sums with one matrix product per batch of counties.
    """

    def compute_overlaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            months, col_indices = np.unique(
                np.concatenate(batch["month"].tolist()), return_inverse=True
            )
            row_indices = np.repeat(np.arange(len(batch)), batch["month"].map(len))
            counts = np.zeros((len(batch), len(months)))
            counts[row_indices, col_indices] = np.concatenate(batch["n"].tolist())
            overlaps = np.triu(
                counts.T @ (counts / counts.sum(axis=1, keepdims=True)), k=1
            )
            a, b = overlaps.nonzero()
            yield pd.DataFrame(
                {"a": months[a], "b": months[b], "overlap": overlaps[a, b]}
            )

    partials = counties.select("cells.month", "cells.n").mapInPandas(
        compute_overlaps, "a int, b int, overlap double"
    )
    return partials.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"))


def _solve_effects(marginals: pd.DataFrame, overlaps: pd.DataFrame) -> pa.Table:
    """Solve the normal equations for the month effects. The system matrix is the Laplacian of the overlaps."""
    months = pd.Index(marginals["month"])
    weights = np.zeros((len(months), len(months)))
    weights[months.get_indexer(overlaps["a"]), months.get_indexer(overlaps["b"])] = (
        overlaps["overlap"]
    )
    weights = weights + weights.T
    laplacian = np.diag(weights.sum(axis=1)) - weights
    counts = marginals["n"].to_numpy(float)
    residual_sums = marginals["excess"].to_numpy(float)
    effects = np.zeros(len(months))
    for indices in _find_connected_components(weights > 0):
        # The Laplacian determines the effects only up to a constant. This term constrains their weighted mean to 0.
        centering = np.outer(counts[indices], counts[indices]) / counts[indices].sum()
        effects[indices] = np.linalg.solve(
            laplacian[np.ix_(indices, indices)] + centering, residual_sums[indices]
        )
    return pa.table({"month": pa.array(months, pa.int32()), "effect": effects})


def _find_connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the node indices of each connected component of a symmetric boolean adjacency matrix."""
    unvisited = np.ones(len(adjacency), bool)
    while unvisited.any():
        component = frontier = np.flatnonzero(unvisited)[:1]
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            component = np.concatenate([component, frontier])
        yield component
