from __future__ import annotations

import random
import zlib

import pandas as pd

from hazeline.llm import queries
from hazeline.llm.sharding import assign_shards
from tests.llm.support import extra_columns_intact, with_extra_columns
from tests.support import make_df, rows

DOC_SIZE_SCHEMA = "doc_id bigint, size bigint"
EDGE_SCHEMA = "src bigint, dst bigint"


def assert_balanced_and_contiguous(assignments: pd.DataFrame, n_shards: int) -> None:
    sizes = assignments["size"].fillna(0).clip(lower=0)
    shard_sizes = (
        sizes.groupby(assignments["shard"]).sum().reindex(range(n_shards), fill_value=0)
    )
    assert assignments["shard"].between(0, n_shards - 1).all()
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= sizes.groupby(
        assignments["doc_id"], dropna=False
    ).sum().max()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard")["slot"]
    )


def test_propagation_finds_planted_communities_without_unbalancing_the_shards(spark):
    rng = random.Random(1)
    docs_df = make_df(
        spark, DOC_SIZE_SCHEMA, [(doc_id, rng.randint(5, 15)) for doc_id in range(1600)]
    )
    edges = [
        (doc_id, rng.randrange(10) * 160 + doc_id % 160)
        for doc_id in range(1600)
        for _ in range(5)
    ]
    assignments = assign_shards(
        docs_df, make_df(spark, EDGE_SCHEMA, edges), 4, max_steps=5
    ).toPandas()
    assert_balanced_and_contiguous(assignments, 4)
    shard_by_doc = assignments.set_index("doc_id")["shard"]
    # Random shard assignment would cut two thirds of these edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.1 * len(edges)


def test_component_larger_than_a_shard_is_split_deterministically(spark):
    docs_df = make_df(spark, DOC_SIZE_SCHEMA, [(doc_id, 10) for doc_id in range(900)])
    edges_df = make_df(spark, EDGE_SCHEMA, [(doc_id, 0) for doc_id in range(1, 300)])
    assignments, rerun_assignments = (
        assign_shards(docs_df.repartition(n), edges_df, 9, max_steps=2).toPandas()
        for n in (1, 5)
    )
    assert_balanced_and_contiguous(assignments, 9)
    assert assignments[assignments["doc_id"] < 300].groupby("shard").size().max() >= 95
    assert sorted(assignments.values.tolist()) == sorted(
        rerun_assignments.values.tolist()
    )


def test_assigns_slots_to_all_edge_case_rows(spark):
    data = [(1, 5), (1, 5), (None, 3), (None, None), (2, -4), (3, 0), (4, 1000), (5, 7)]
    edges_df = make_df(spark, EDGE_SCHEMA, [(1, 5), (1, 5), (2, 2), (3, 99), (None, 4)])
    result_df = assign_shards(
        with_extra_columns(
            make_df(spark, DOC_SIZE_SCHEMA, data), "SHARD", "before", "lane"
        ),
        edges_df,
        3,
    )
    assignments = result_df.toPandas()
    assert len(assignments) == len(data) and extra_columns_intact(result_df)
    assert_balanced_and_contiguous(assignments, 3)
    assert assignments[assignments["doc_id"].isin([1, 5])]["shard"].nunique() == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            assign_shards(
                make_df(spark, DOC_SIZE_SCHEMA, []), make_df(spark, EDGE_SCHEMA, []), 3
            )
        )
        == []
    )


def test_corpus_shards_are_balanced_and_colocate_duplicates(spark, medium_tables):
    docs = pd.read_parquet(f"{medium_tables}/documents.parquet")
    assignments = (
        queries.balanced_shards(spark, medium_tables)
        .toPandas()
        .merge(docs, on="doc_id", validate="1:1")
    )
    assert len(assignments) == len(docs)
    assert_balanced_and_contiguous(assignments, 40)
    assert list(assignments["size"]) == [
        len(text.encode()) + 16 for text in assignments["text"]
    ]
    assert list(assignments["text_crc32"]) == [
        zlib.crc32(text.encode()) for text in assignments["text"]
    ]
    duplicates = assignments[assignments.duplicated("text", keep=False)]
    assert (duplicates.groupby("text")["shard"].nunique() == 1).mean() >= 0.95
