"""Iterative graph algorithms on Spark.

Each iteration is written to the shared checkpoint directory. This truncates lineage, gives the
optimizer accurate size statistics for the next iteration, and lets the job survive executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.runtime.lineage import materialize

# Approximate number of edges a task contracts at a time, regardless of partition size.
CHUNK_EDGES = 2_000_000


def symmetrize_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return each edge followed by its reverse."""
    return edges.select(
        F.inline(
            F.array(
                F.struct(src, dst),
                F.struct(F.col(dst).alias(src), F.col(src).alias(dst)),
            )
        )
    )


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Return one (node, component) row per node of an undirected (src, dst) edge list with 64-bit node IDs.

    In each iteration, every task contracts its local components (`piece`) into their lowest-ranked
    node. Local components that share a node form the edges of the next, smaller graph. This is the
    small-star operation of Kiveris et al. ("Connected Components in MapReduce and Beyond", 2014)
    applied to local components. Node ranks are rehashed in each iteration, so long chains also
    shrink geometrically. A component may span any number of tasks, but the algorithm converges
    faster when neighboring edges are in the same partition.
    """
    mappings = []
    for iteration in count():
        local_components = _contract_locally(edges, iteration, chunk_size)
        # A node has one row per chunk it appears in, regardless of its degree.
        min_label = F.min_by("piece", F.xxhash64(F.lit(iteration), "piece")).over(
            Window.partitionBy("node")
        )
        mapping = materialize(
            local_components.repartition("node")
            .distinct()
            .withColumn("component", min_label)
        )
        mappings.append(mapping.where("piece = component").drop("piece"))
        edges = mapping.where("piece <> component").selectExpr(
            "piece AS src", "component AS dst"
        )
        if edges.isEmpty():
            break
        edges = edges.distinct()
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest source for every reachable node, as (node, source, hops).

    `edges` must contain each (src, dst) edge in both directions, and `sources` needs a `node` column.
    Ties are broken by the smallest source. Runs a multi-source breadth-first search, one hop per
    iteration, until the frontier is empty.
    """
    levels = [materialize(sources.selectExpr("node", "node AS source", "0 AS hops"))]
    outgoing = materialize(edges.join(levels[0], F.expr("dst = node"), "left_anti"))
    while not levels[-1].isEmpty():
        paths = outgoing.join(levels[-1], F.expr("src = node")).selectExpr(
            "dst AS node", "source", "hops + 1 AS hops"
        )
        # A previously visited neighbor is in one of the last two levels and keeps its lower hop count.
        visited = levels[1:][-2:]
        grouped = reduce(DataFrame.unionByName, visited, paths).groupBy("node")
        nearest = grouped.agg(
            F.min("source").alias("source"), F.min("hops").alias("hops")
        )
        levels.append(materialize(nearest.where(F.col("hops") == len(levels))))
    return reduce(DataFrame.unionByName, levels)


def _contract_locally(edges: DataFrame, iteration: int, chunk_size: int) -> DataFrame:
    """Return (node, piece) rows, where `piece` is the lowest-ranked node reachable within the same edge chunk."""

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        nodes = np.concatenate([chunk["src"], chunk["dst"]])
        ranks = np.concatenate([chunk["src_rank"], chunk["dst_rank"]])
        _, first_indices, endpoints = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        root = np.arange(len(first_indices))
        src, dst = endpoints.reshape(2, -1)
        while (src != dst).any():
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root[root] != root).any():
                root = root[root]
            src, dst = root[src], root[dst]
        return pa.record_batch(
            {"node": nodes[first_indices], "piece": nodes[first_indices][root]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield contract_chunk(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield contract_chunk(pa.Table.from_batches(chunk))

    rank_cols = (
        F.xxhash64(F.lit(iteration), endpoint).alias(f"{endpoint}_rank")
        for endpoint in ("src", "dst")
    )
    # Sorting makes chunk boundaries deterministic, so a retried task produces the same output.
    sorted_edges = edges.sortWithinPartitions("src", "dst").select(
        "src", "dst", *rank_cols
    )
    return sorted_edges.mapInArrow(contract_partition, "node bigint, piece bigint")
