"""Cluster counties by their seasonal AQI profile."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.calendar import utc_date
from hazeline.operators.filters import drop_null_rows
from hazeline.operators.totals import means_by
from hazeline.runtime.lineage import materialize
from hazeline.sources.parquet import publish_table

N_MONTHS = 12
N_CLUSTERS = 4

# Profiles closer than this differ only by floating-point error.
DISTANCE_TOLERANCE = 1e-12

Centers = dict[int, list[float]]


def build_seasonal_profiles(readings: DataFrame) -> DataFrame:
    """Return (county, peak_month, profile) for counties that have all twelve monthly means, with a positive average.

    The profile is the monthly means normalized by that average, so it captures shape rather than level.
    """
    monthly = means_by(
        drop_null_rows(readings), "county", F.month(utc_date()).alias("month")
    )
    means = F.sort_array(F.collect_list(F.struct("month", "mean_aqi")))["mean_aqi"]
    return (
        monthly.groupBy("county")
        .agg(means.alias("means"), F.avg("mean_aqi").alias("level"))
        .where((F.size("means") == N_MONTHS) & (F.col("level") > 0))
        .select(
            "county",
            F.array_position("means", F.array_max("means"))
            .cast("int")
            .alias("peak_month"),
            F.transform("means", lambda mean: mean / F.col("level")).alias("profile"),
        )
    )


def cluster_profiles(
    readings: DataFrame, output: str, tolerance: float = 0.005
) -> DataFrame:
    """Assign each county to one of four clusters and compute its distance from the cluster center.

    The centers are written to the table `centers` in `output`. Uses k-means, initialized by
    grouping counties by the quarter of their peak month. MLlib's KMeans does not accept initial
    centers, and this initialization makes the result reproducible and never worse than that baseline
    grouping. Stops once the fraction of counties closer to another center is at most `tolerance`.
    """
    profiles = materialize(build_seasonal_profiles(readings))
    clustered = profiles.withColumn("cluster", _fit_kmeans(profiles, tolerance))
    centers = publish_table(
        clustered.groupBy("cluster").agg(*_cluster_aggregates()), output, "centers"
    )
    return clustered.join(F.broadcast(centers), "cluster").select(
        "county", "peak_month", "cluster", _distance(F.col("center")).alias("distance")
    )


def _fit_kmeans(profiles: DataFrame, tolerance: float) -> Column:
    """Run Lloyd's algorithm, one aggregation per iteration, and return the cluster assignment expression."""
    assignment = F.floor((F.col("peak_month") - 1) / 3).cast("int")
    centers, _ = _run_lloyd_step(profiles, assignment, assignment)
    while centers:
        reseeded_centers = _reseed_empty_clusters(profiles, centers)
        next_assignment = _nearest_center(reseeded_centers)["cluster"]
        next_centers, reassigned_fraction = _run_lloyd_step(
            profiles, assignment, next_assignment
        )
        if len(reseeded_centers) == len(centers) and reassigned_fraction <= tolerance:
            break
        assignment = next_assignment
        centers = next_centers
    # Renumber the clusters, since IDs may have gaps when there are fewer distinct profiles than clusters.
    return (
        F.array_position(F.lit(sorted(centers)).cast("array<int>"), assignment) - 1
    ).cast("int")


def _run_lloyd_step(
    profiles: DataFrame, old_assignment: Column, new_assignment: Column
) -> tuple[Centers, float]:
    """Return the centers under `new_assignment` and the fraction of counties reassigned from `old_assignment`."""
    n_reassigned = F.count_if(old_assignment != new_assignment).alias("n_moved")
    clusters = (
        profiles.groupBy(new_assignment.alias("cluster"))
        .agg(*_cluster_aggregates(), n_reassigned)
        .collect()
    )
    reassigned_fraction = sum(row.n_moved for row in clusters) / max(
        sum(row.n_counties for row in clusters), 1
    )
    return {row.cluster: row.center for row in clusters}, reassigned_fraction


def _reseed_empty_clusters(profiles: DataFrame, centers: Centers) -> Centers:
    """Reseed each empty cluster with the profile farthest from its nearest center, while distinct profiles remain."""
    centers = dict(centers)
    for cluster in sorted(set(range(N_CLUSTERS)) - set(centers)):
        farthest = (
            profiles.withColumn("gap", _nearest_center(centers)["distance"])
            .orderBy(F.desc("gap"), "county")
            .first()
        )
        if farthest.gap < DISTANCE_TOLERANCE:
            break
        centers[cluster] = farthest.profile
    return centers


def _nearest_center(centers: Centers) -> Column:
    """Return a (distance, cluster) struct for the center nearest to each profile."""
    # A JSON literal is sent to Spark in a single call; an array literal takes one call per element.
    centers_map = F.from_json(F.lit(json.dumps(centers)), "map<string, array<double>>")

    def to_candidate(center: Column) -> Column:
        return F.struct(
            _distance(center["value"]).alias("distance"),
            center["key"].cast("int").alias("cluster"),
        )

    return F.array_min(F.transform(F.map_entries(centers_map), to_candidate))


def _distance(center: Column) -> Column:
    squared_diffs = F.zip_with("profile", center, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _cluster_aggregates() -> list[Column]:
    means_sql = ", ".join(f"avg(profile[{month}])" for month in range(N_MONTHS))
    return [F.expr("count(*) AS n_counties"), F.expr(f"array({means_sql}) AS center")]
