from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest

from hazeline.llm import mixing, queries
from tests.llm.support import extra_columns_intact, with_extra_columns, words_of
from tests.support import row_multiset, make_df, rows

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
SOURCE_WEIGHT_SCHEMA = "source string, source_size bigint, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "\uffee", "\U0001d538", None]
    sizes_df = mixing.source_sizes(
        make_df(spark, DOC_SIZE_SCHEMA, [(1, name, None) for name in reversed(names)])
    )
    expected = [
        (name, 0, weight) for name, weight in zip(names, [1, 2, 3, 1, 2], strict=True)
    ]
    assert row_multiset(
        mixing.with_cyclic_weights(sizes_df, [1, 2, 3])
    ) == row_multiset(expected)


def test_excess_budget_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sources = [
        ("tiny", 10, 1.0),
        ("small", 80, 1.0),
        ("large", 610, 1.0),
        (None, 300, 1.0),
        ("empty", 0, 1.0),
    ]
    sources += [("unweighted", 0, None)]
    plan_df = mixing.plan_mixture(make_df(spark, SOURCE_WEIGHT_SCHEMA, sources))
    plan_by_source = {row.source: (row.target, row.rate) for row in plan_df.collect()}
    expected = {
        "tiny": (30, 3),
        "small": (240, 3),
        "large": (365, 365 / 610),
        None: (365, 365 / 300),
    }
    assert plan_by_source == expected | {"empty": (0, 0), "unweighted": (0, 0)}


def test_targets_stay_capped_when_budget_exceeds_total_capacity(spark):
    plan_df = mixing.plan_mixture(
        make_df(
            spark, SOURCE_WEIGHT_SCHEMA, [("a", 10, 1.0), ("b", 20, 5.0), ("c", 5, 0.0)]
        ),
        budget_share=9,
    )
    assert dict(rows(plan_df.select("source", "target"))) == {"a": 30, "b": 60, "c": 0}


def test_documents_are_resampled_at_their_source_rate(spark):
    rates = {"thin": 0.25, "whole": 2.0, None: 1.5}
    sources = [*rates, "unplanned"]
    docs_df = with_extra_columns(
        make_df(spark, DOC_SIZE_SCHEMA, [(n, sources[n % 4], 1) for n in range(8000)]),
        "rate",
        "copies",
    )
    plan_df = make_df(spark, "source string, rate double", rates.items())
    mixed_df = mixing.mix_documents(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns and extra_columns_intact(mixed_df)
    copies_by_doc = Counter(row.doc_id for row in mixed_df.collect())
    for offset, source in enumerate(sources):
        counts = [copies_by_doc[doc_id] for doc_id in range(offset, 8000, 4)]
        rate = rates.get(source, 0)
        assert set(counts) == {math.floor(rate), math.ceil(rate)} and sum(counts) / len(
            counts
        ) == pytest.approx(rate, abs=0.04)
    assert row_multiset(
        mixing.mix_documents(docs_df.repartition(7), plan_df)
    ) == row_multiset(mixed_df)
    assert row_multiset(mixing.mix_documents(docs_df, plan_df, seed=1)) != row_multiset(
        mixed_df
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_df(
        spark, DOC_SIZE_SCHEMA, [(None, "a", 5), (None, "a", 5), (1, "a", 0)]
    )
    assert row_multiset(
        mixing.mix_documents(docs_df, queries.plan_standard_mixture(docs_df))
    ) == row_multiset(docs_df)
    assert (
        rows(
            mixing.mix_documents(
                docs_df.limit(0), queries.plan_standard_mixture(docs_df.limit(0))
            )
        )
        == []
    )


def test_corpus_mixture_matches_targets_within_tolerance(spark, medium_tables):
    docs = pd.read_parquet(f"{medium_tables}/documents.parquet")
    mixture = (
        queries.source_mixture(spark, medium_tables)
        .toPandas()
        .merge(docs, on="doc_id", validate="1:1")
    )
    assert len(mixture) == len(docs) and list(mixture["size"]) == [
        len(words_of(text)) for text in mixture["text"]
    ]
    assert (mixture["taken"] <= 3 * mixture["size"]).all()
    assert mixture.groupby("source")["target"].first().sum() == pytest.approx(
        mixture["size"].sum()
    )
    for _, source_docs in mixture.groupby("source"):
        max_stddev = math.sqrt((source_docs["size"] ** 2).sum()) / 2
        assert source_docs["source_size"].iloc[0] == source_docs["size"].sum()
        assert (
            abs(source_docs["taken"].sum() - source_docs["target"].iloc[0])
            <= 4 * max_stddev
        )
