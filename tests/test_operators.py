"""Validate the generic operators against brute-force results on multi-partition inputs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hazeline.operators import joins
from hazeline.operators.graphs import (
    symmetrize_edges,
    connected_components,
    find_nearest_sources,
)
from hazeline.operators.percentiles import histogram_percentiles
from hazeline.operators.ranking import number_rows
from hazeline.operators.runs import with_run_ids
from hazeline.runtime.lineage import materialize
from hazeline.runtime.settings import default_settings
from tests.support import row_multiset, make_df, rows

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_rows_are_numbered_per_group_across_partitions(spark):
    rng = random.Random(1)
    values = [
        (rng.choice("aaaabcd"), value) for value in rng.sample(range(10_000), 1000)
    ]
    with default_settings(spark, NO_COALESCING):
        numbered = rows(
            number_rows(
                make_df(spark, "name string, value int", values),
                [F.desc("value")],
                by=["name"],
            )
        )
    assert sorted(numbered) == [
        (
            name,
            value,
            sum(
                other_name == name and other_value >= value
                for other_name, other_value in values
            ),
        )
        for name, value in sorted(values)
    ]


def test_percentiles_are_exact_over_full_integer_range(spark):
    rng = random.Random(2)
    choices = [-(2**31), -65537, *range(-3, 20), 65535, 65536, 2**31 - 1]
    counts = [
        (rng.choice(["a", "b", None]), rng.choice(choices), rng.randint(1, 5))
        for _ in range(200)
    ]
    expected = []
    for group in ("a", "b", None):
        values = sorted(
            value for name, value, n in counts if name == group for _ in range(n)
        )
        expected.append(
            (
                group,
                len(values),
                *(values[(len(values) * p - 1) // 100] for p in (1, 50, 90, 100)),
            )
        )
    histogram = make_df(spark, "name string, value int, n bigint", counts)
    assert row_multiset(
        histogram_percentiles(histogram, ["name"], "value", "n", [1, 50, 90, 100])
    ) == row_multiset(expected)


def test_nested_interval_does_not_end_run_early(spark):
    data = [("a", 0, 10), ("a", 1, 2), ("a", 12, 12), ("a", 15, 15)]
    intervals = make_df(spark, "name string, low int, high int", data)
    runs = with_run_ids(intervals, ["name"], F.col("low"), max_gap=2, end=F.col("high"))
    assert sorted(rows(runs.select("low", "run"))) == [(0, 1), (1, 1), (12, 1), (15, 2)]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = joins.KeyFilter(spark.range(0, 100_000, 100), ["id"])
    candidates = {
        row.id for row in key_filter.candidates(spark.range(100_000)).collect()
    }
    assert set(range(0, 100_000, 100)) <= candidates and len(candidates) < 1020


def test_anti_join_is_exact_when_key_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORD_BITS", 2)
    large_df = spark.range(2000).selectExpr("id % 1000 AS id")
    small_df = spark.range(0, 1000, 3)
    assert joins.KeyFilter(small_df, ["id"]).candidates(large_df).count() > 1000
    assert row_multiset(joins.anti_join(large_df, small_df, ["id"])) == row_multiset(
        [(n,) for n in range(1000) if n % 3] * 2
    )


def test_anti_join_supports_aqe_skew_join_optimization(spark, capsys):
    spark = spark.newSession()
    # With only eight partitions, a key holding a third of the rows is below Spark's skew threshold.
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    large_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    small_df = materialize(spark.range(10).toDF("key"))
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with default_settings(spark, skew_join_settings):
        unmatched_df = joins.anti_join(large_df, small_df, ["key"])
        assert len(unmatched_df.collect()) == 40_000 - 6
    unmatched_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_salted_join_distributes_hot_key_and_matches_inner_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SPLIT_KEYS", 1)
    keys = ["busy"] * 200 + ["second"] * 50 + ["quiet", "alone", None]
    skewed_df = make_df(spark, "id bigint, name string", enumerate(keys))
    lookup_df = make_df(
        spark,
        "name string, n int",
        [("busy", 1), ("busy", 2), ("second", 3), ("quiet", 4), (None, 5)],
    )
    with default_settings(
        spark, {**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = joins.salted_join(skewed_df, lookup_df, "name", rows_per_salt=10)
        assert row_multiset(joined_df) == row_multiset(
            skewed_df.join(lookup_df, "name")
        )
        assert (
            len(
                set(
                    rows(
                        joined_df.where("name = 'busy'").select(F.spark_partition_id())
                    )
                )
            )
            > 4
        )


def test_salted_join_caps_salt_count_and_matches_inner_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SALTS", 2)
    skewed_df = make_df(spark, "id bigint, name string", enumerate(["busy"] * 200))
    lookup_df = make_df(spark, "name string, n int", [("busy", 1)])
    with default_settings(
        spark, {**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = joins.salted_join(skewed_df, lookup_df, "name", rows_per_salt=1)
        assert row_multiset(joined_df) == row_multiset(
            skewed_df.join(lookup_df, "name")
        )
        assert len(set(rows(joined_df.select(F.spark_partition_id())))) <= 2


@pytest.mark.parametrize("chunk_edges", [50, 10**6])
def test_connected_components_on_chain_star_and_random_graphs(spark, chunk_edges):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, 1000 + n) for n in range(100)]
        + [(-5, -5), (2**62, -(2**62))]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)
    ]
    rng.shuffle(edges)
    expected = {}
    for src, dst in edges:
        merged = expected.get(src, frozenset([src])) | expected.get(
            dst, frozenset([dst])
        )
        expected |= dict.fromkeys(merged, merged)

    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        labels = rows(
            connected_components(
                make_df(spark, "src bigint, dst bigint", edges).repartition(8),
                chunk_edges,
            )
        )
    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    assert len(labels) == len(expected)
    assert {node: members[component] for node, component in labels} == expected


def test_nearest_source_breaks_ties_by_smallest_id(spark):
    edge_pairs = [
        ("z", "p"),
        ("p", "q"),
        ("q", "r"),
        ("r", "a"),
        ("q", "s"),
        ("p", "t"),
        ("t", "q"),
        ("x", "y"),
    ]
    edges = symmetrize_edges(make_df(spark, "src string, dst string", edge_pairs))
    nearest = find_nearest_sources(
        edges, make_df(spark, "node string", [("a",), ("z",), ("lone",)])
    )
    assert {node: (source, hops) for node, source, hops in rows(nearest)} == {
        **{source: (source, 0) for source in ("a", "z", "lone")},
        **{"p": ("z", 1), "r": ("a", 1), "q": ("a", 2), "t": ("z", 2), "s": ("a", 3)},
    }
    assert nearest.count() == 8
