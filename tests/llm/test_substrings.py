from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from hazeline.llm import count_min
from hazeline.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    extra_columns_intact,
    random_text,
    random_words,
    with_extra_columns,
    words_of,
)
from tests.support import row_multiset, rows


def brute_force_removals(texts: list[str | None], window: int) -> list[list[int]]:
    seen, removed_positions = set(), []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions.append(
            sorted(
                {
                    i + offset
                    for i, ngram in enumerate(ngrams)
                    if ngram in seen
                    for offset in range(window)
                }
            )
        )
        seen.update(ngrams)
    return removed_positions


@pytest.mark.parametrize(
    ("window", "counters_per_key"), [(1, 4), (3, 4), (13, 4), (13, 1)]
)
def test_removal_matches_brute_force_regardless_of_sketch_load(
    spark, monkeypatch, window, counters_per_key
):
    monkeypatch.setattr(count_min, "COUNTERS_PER_KEY", counters_per_key)
    rng = random.Random(window)
    passages = [random_text(rng, n_words) for n_words in (12, 13, 14, 60, 60)]
    texts = [
        " ".join(random_words(rng, rng.randrange(40), 12)) for _ in range(100)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        "\n".join(
            rng.choices([*passages, *(random_text(rng, 9) for _ in range(9))], k=5)
        )
        for _ in range(300)
    ]
    rng.shuffle(texts)
    result_df = remove_repeated_passages(
        make_documents(spark, enumerate(texts)), window, bucket_bytes=5000
    )
    for row, text, removed_positions in zip(
        sorted(result_df.collect()),
        texts,
        brute_force_removals(texts, window),
        strict=True,
    ):
        assert [i for span in row.removed for i in range(*span)] == removed_positions
        assert (row.n_words, row.n_removed) == (
            len(words_of(text)),
            len(removed_positions),
        )
        assert words_of(row.text) == [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        assert removed_positions or row.text == text


def test_preserves_whitespace_ids_and_extra_columns(spark):
    long_text = random_text(random.Random(1), 300_000)
    data = [
        (1, "a b c a b c"),
        (2, " x\ta  b\nc \n y\n"),
        (3, "p q r"),
        (3, "p q r"),
        (None, "z p q r"),
    ]
    data += [(4, long_text), (5, f"{long_text} end")]
    docs_df = with_extra_columns(make_documents(spark, data), "N_Words").withColumn(
        "seen", F.timestamp_seconds(F.lit(5))
    )
    result_df = remove_repeated_passages(docs_df, 3)
    expected = [
        (1, "a b c a b c"),
        (2, " x\ty\n"),
        (3, "p q r"),
        (3, "p q r"),
        (None, "z "),
        (4, long_text),
        (5, "end"),
    ]
    assert row_multiset(
        result_df.where("unix_seconds(seen) = 5").select("doc_id", "text")
    ) == row_multiset(expected)
    assert extra_columns_intact(result_df)


def test_all_passes_reuse_one_text_shuffle(spark, small_tables, capsys):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{small_tables}/documents.parquet")
    )
    result_df.collect()
    result_df.explain()
    assert (
        len(
            re.findall("FileScan", capsys.readouterr().out.partition("Initial Plan")[0])
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(make_documents(spark, []))) == []


def test_duplicate_rows_have_identical_removals_across_buckets(spark):
    data = [(1, "a b c d"), *[(2, "x b c d y z w")] * 300, (3, "q y z w")]
    result_df = remove_repeated_passages(
        make_documents(spark, data), window=3, bucket_bytes=2000
    )
    assert sorted(rows(result_df.select("doc_id", "text"))) == [
        (1, "a b c d"),
        *[(2, "x y z w")] * 300,
        (3, "q "),
    ]
