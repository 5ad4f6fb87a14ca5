"""Partition documents into equally sized shards while co-locating linked documents.

Implements balanced label propagation (Ugander and Backstrom, 2013) using only DataFrame operations.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.frames import interval_index, columns_except, materialize_table
from hazeline.operators.graphs import symmetrize_edges

# Running totals are computed in up to 2^LANE_BITS independent hash buckets, so no task processes a whole shard.
LANE_BITS = 14
# Intermediate tables are narrow, with only a few numeric values per document.
ROWS_PER_FILE = 1_000_000


def assign_shards(
    docs: DataFrame, links: DataFrame, n_shards: int, max_steps: int = 12
) -> DataFrame:
    """Add a zero-based `shard` and a `slot` (a contiguous, shuffled index within it) to rows with `doc_id` and `size`.

    `links` contains undirected (src, dst) ID pairs; duplicate links increase the edge weight. Linked
    documents are initially hash-partitioned. In each step, documents with more neighbors in another
    shard move there, highest gain first, subject to quotas. Finally, shards above the mean size evict
    their least connected documents, which fill the remaining capacity along with unlinked documents.
    Each shard's size then differs from the mean by less than the largest document size. Connected
    components larger than a shard are split.

    Null or negative sizes count as 0. Rows with the same `doc_id`, including null, move as one
    document but get distinct slots. Self-loops and links with an unknown or null endpoint are ignored.
    Ties are broken by a hash of `doc_id`, so results are deterministic. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there has to be at least one shard")
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size")
    rows = materialize_table(
        docs.select(
            "doc_id",
            size,
            F.struct(*columns_except(docs, "shard", "slot")).alias("row"),
        )
    )
    nodes = rows.groupBy("doc_id").agg(F.sum("size").alias("size"))
    n_rows, total_size = rows.agg(F.count("*"), F.sum("size")).first()
    capacity = (total_size or 0) / n_shards
    n_files = max(
        docs.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_FILE
    )

    def materialize(df: DataFrame) -> DataFrame:
        return materialize_table(df.coalesce(n_files))

    edges = materialize(
        symmetrize_edges(links.select("src", "dst").where("src <> dst"))
    )

    linked_nodes = nodes.join(
        edges.selectExpr("src AS doc_id").distinct(), "doc_id", "left_semi"
    )
    assignments = materialize(
        linked_nodes.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")
        )
    )
    node_votes = materialize(_with_neighbor_votes(assignments, edges))
    for step in range(max_steps):
        moves = materialize(
            _select_moves_within_quota(
                node_votes, _remaining_capacity(node_votes, n_shards, capacity), step
            )
        )
        if moves.isEmpty():
            break
        nodes_with_moves = node_votes.join(moves, "doc_id", "left")
        assignments = materialize(
            nodes_with_moves.select(
                "doc_id", "size", F.coalesce("new_shard", "shard").alias("shard")
            )
        )
        node_votes = materialize(_with_neighbor_votes(assignments, edges))

    ranked_nodes = _with_running_total(
        node_votes.withColumn("priority", F.col("own_votes")), "size", "shard"
    )
    retained_nodes = materialize(
        ranked_nodes.where(F.expr("before + size") <= capacity).select(
            "doc_id", "size", "shard"
        )
    )
    unassigned_nodes = nodes.join(retained_nodes, "doc_id", "left_anti")
    new_assignments = _assign_by_capacity(
        unassigned_nodes, _remaining_capacity(retained_nodes, n_shards, capacity)
    )
    final_assignments = materialize(
        retained_nodes.unionByName(new_assignments).selectExpr("doc_id AS id", "shard")
    )
    assigned_rows = rows.join(final_assignments, F.expr("doc_id <=> id")).withColumns(
        {"one": F.lit(1), "priority": F.lit(0)}
    )
    return _with_running_total(assigned_rows, "one", "shard").select(
        "row.*", "shard", F.col("before").alias("slot")
    )


def _with_neighbor_votes(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `own_votes` (neighbor count in the document's current shard) and `best` (the shard with the most neighbors)."""
    neighbors = edges.join(
        assignments.selectExpr("doc_id AS dst", "shard AS target"), "dst"
    )
    votes = neighbors.groupBy(F.col("src").alias("doc_id"), "target").agg(
        F.count("*").alias("votes"), F.min("dst").alias("leader")
    )
    own_votes = F.coalesce(
        F.max(F.when(F.expr("target = shard"), F.col("votes"))), F.lit(0)
    )
    best_target = F.min_by(
        F.struct("target", "votes", "leader"), F.struct(-F.col("votes"), "leader")
    )
    joined_votes = assignments.join(votes, "doc_id", "left")
    return joined_votes.groupBy("doc_id", "size", "shard").agg(
        own_votes.alias("own_votes"), best_target.alias("best")
    )


def _select_moves_within_quota(
    node_votes: DataFrame, free_capacity: list[float], step: int
) -> DataFrame:
    """Return (doc_id, new_shard) for moves that have a positive gain and fit within their quota.

    The quota from one shard to another is the demand matched in the opposite direction, plus a share
    of the target's free capacity proportional to the excess demand.
    """
    # Two neighbors moving at once would just swap shards. To break symmetry, a move toward a smaller ID
    # is always eligible, while a move toward a larger ID is eligible with 50% probability after the first step.
    is_sampled = (F.xxhash64("doc_id", F.lit(step)) < 0) & F.lit(step > 0)
    eligible_nodes = node_votes.where(
        F.expr("best.votes > own_votes") & (F.expr("best.leader < doc_id") | is_sampled)
    )
    candidate_moves = eligible_nodes.selectExpr(
        "doc_id", "size", "shard", "best.target", "best.votes - own_votes AS priority"
    )

    bidirectional_expr = "stack(2, shard, target, size, 0L, target, shard, 0L, size)"
    flows = candidate_moves.selectExpr(
        f"{bidirectional_expr} AS (shard, target, there, back)"
    )
    demand = flows.groupBy("shard", "target").agg(
        F.sum("there").alias("there"), F.sum("back").alias("back")
    )
    excess = F.greatest(F.expr("there - back"), F.lit(0))
    share = F.coalesce(
        F.try_divide(excess, F.sum(excess).over(Window.partitionBy("target"))),
        F.lit(0.0),
    )
    quota = F.least("there", "back") + share * F.get(
        F.lit(free_capacity), F.col("target")
    )
    quotas = demand.select("shard", "target", quota.alias("quota"))

    ranked_moves = _with_running_total(
        candidate_moves, "size", "shard", "target", per_group=quotas
    )
    return ranked_moves.where("before + size / 2 <= quota").selectExpr(
        "doc_id", "target AS new_shard"
    )


def _remaining_capacity(
    assignments: DataFrame, n_shards: int, capacity: float
) -> list[float]:
    """Return the remaining capacity of each shard."""
    shard_sizes = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [max(0.0, capacity - shard_sizes.get(shard, 0)) for shard in range(n_shards)]


def _assign_by_capacity(
    unassigned_nodes: DataFrame, free_capacity: list[float]
) -> DataFrame:
    """Assign shards by bucketing each document's running-total midpoint into ranges of cumulative free capacity."""
    node_offsets = _with_running_total(
        unassigned_nodes.withColumn("priority", F.lit(0)), "size"
    )
    shard = interval_index(
        F.expr("before + size / 2"), list(accumulate(free_capacity[:-1], initial=0.0))
    )
    return node_offsets.select("doc_id", "size", shard.alias("shard"))


def _with_running_total(
    df: DataFrame,
    value_column: str,
    *group_columns: str,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Add `before`, the exclusive running sum of `value_column` per group, ordered by descending `priority`, then hash.

    If provided, `per_group` must have one row per group, and its columns are joined onto the result.
    """
    row_hash = F.xxhash64(*group_columns, "doc_id")
    bucket_keys = [*group_columns, "priority", "lane"]
    df = df.withColumn("lane", F.shiftright(row_hash, 64 - LANE_BITS))
    totals = df.groupBy(*bucket_keys).agg(F.sum(value_column).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*group_columns).orderBy(F.desc("priority"), "lane")
    ) - F.col("total")
    offsets = totals.select(*bucket_keys, bucket_offset.alias("offset"))
    if per_group is not None:
        offsets = offsets.join(per_group, list(group_columns))
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(row_hash, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exclusive_sum = (
        F.col("offset") + F.sum(value_column).over(running_window) - F.col(value_column)
    )
    return (
        df.join(offsets, bucket_keys)
        .withColumn("before", exclusive_sum)
        .drop("lane", "offset")
    )
