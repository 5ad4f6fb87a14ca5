from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from hazeline.llm import quality, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    extra_columns_intact,
    random_text,
    with_extra_columns,
    words_of,
)
from tests.support import row_multiset, make_df, rows

DOCUMENT_SCHEMA = "doc_id bigint, lang string, source string, text string"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted_plainly(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def make_text_with_symbols(rng: random.Random, n_symbols: int) -> str:
    return random_text(rng, 100).replace(" ", "# ", n_symbols)


def test_quality_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    passage = random_text(rng, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n \n \na b\na b\r\n<|>",
        random_text(rng, 49),
        random_text(rng, 50),
        random_text(rng, 300_000),
    ]
    texts += [
        f"{passage} {random_text(rng, n_filler_words)} {passage}"
        for n_filler_words in (49, 50)
    ]
    texts += [
        "".join(rng.choices("ab#é \n\t", k=rng.randrange(400))) for _ in range(200)
    ] * 2
    metrics_df = quality.compute_quality_metrics(
        with_extra_columns(
            make_documents(spark, enumerate(texts)), "N_WORDS", "base_failed"
        )
    )
    assert sorted(rows(metrics_df.select("doc_id", *COUNT_COLUMNS))) == [
        (n, *counted_plainly(t)) for n, t in enumerate(texts)
    ]


def test_thresholds_are_fitted_per_group_with_fallback_for_small_groups(spark):
    rng = random.Random(2)
    baseline_rows = [
        (0, "en", "news", make_text_with_symbols(rng, 0)) for _ in range(500)
    ]
    baseline_rows += [
        (0, lang, source, make_text_with_symbols(rng, 40))
        for lang, source in [("en", "code"), (None, None)] * 60
    ]
    groups = [
        ("en", "news"),
        ("en", "code"),
        (None, None),
        ("en", "tiny"),
        (None, "tiny"),
        ("rare", "tiny"),
    ]
    test_rows = [
        (doc_id, *group, make_text_with_symbols(rng, 40))
        for doc_id, group in enumerate(groups, 1)
    ]
    invalid_rows = [(7, "en", "news", None), (8, "only", "short", "too short")]
    data = [*baseline_rows, *test_rows, *test_rows, *invalid_rows]
    docs_df = with_extra_columns(
        make_df(spark, DOCUMENT_SCHEMA, data), "kept", "n_words", "symbols"
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and extra_columns_intact(filtered_df)
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        0: len(baseline_rows),
        2: 2,
        3: 2,
        5: 2,
    }


def test_sketches_merge_exactly_and_estimate_quartiles(spark):
    rng = random.Random(3)
    symbol_counts = [rng.randrange(10, 90) for _ in range(400)]
    metrics_df = quality.compute_quality_metrics(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [(0, "en", "a", make_text_with_symbols(rng, n)) for n in symbol_counts],
        )
    )
    even_sketch_df, odd_sketch_df = (
        quality.sketch_signals(metrics_df.where(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    )
    thresholds_df = quality.fit_thresholds(quality.sketch_signals(metrics_df), reach=1)
    assert row_multiset(
        quality.fit_thresholds(even_sketch_df.union(odd_sketch_df), reach=1)
    ) == row_multiset(thresholds_df)
    q1, q3 = np.quantile(symbol_counts, [0.25, 0.75], method="inverted_cdf") / 100
    tolerance = quality.RELATIVE_ERROR * (2 * q3 + q1)
    assert thresholds_df.first().max_symbols == pytest.approx(
        2 * q3 - q1, abs=tolerance
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(quality.filter_by_quality(make_df(spark, DOCUMENT_SCHEMA, []))) == []


def test_retains_corpus_documents_labelled_high_quality(spark, medium_tables):
    result = queries.quality_rules(spark, medium_tables).toPandas().set_index("doc_id")
    texts = pd.read_parquet(f"{medium_tables}/documents.parquet").set_index("doc_id")[
        "text"
    ]
    assert list(
        result.loc[texts.index, COUNT_COLUMNS].itertuples(index=False, name=None)
    ) == list(map(counted_plainly, texts))
    assert not (result["kept"] & result["base_failed"]).any()
    eligible_docs = result[~result["base_failed"]]
    labels = pd.read_parquet(f"{medium_tables}/labels.parquet").set_index("doc_id")[
        "quality"
    ]
    assert (
        eligible_docs["kept"][labels.reindex(eligible_docs.index) == 1].mean() >= 0.97
    )
    assert not eligible_docs["kept"][
        eligible_docs["n_symbols"] > eligible_docs["n_words"]
    ].any()
