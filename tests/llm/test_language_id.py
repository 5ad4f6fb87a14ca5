from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from hazeline.llm import queries
from hazeline.llm.kneser_ney import KneserNeyModel, character_ngrams
from hazeline.llm.language_id import train_identifier
from tests.llm.support import make_documents, extra_columns_intact, with_extra_columns
from tests.support import make_df, rows

LABELLED_SCHEMA = "lang string, text string"
# Two synthetic languages that share an alphabet.
SYLLABLES = {"ka": ["ka", "ti", "mo", "ru"], "ak": ["akt", "im", "or", "uk"]}


def random_sentence(rng: random.Random, language: str, n_words: int = 30) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    data = [
        (language, random_sentence(rng, language))
        for language in SYLLABLES
        for _ in range(3000)
    ]
    return make_df(
        spark,
        LABELLED_SCHEMA,
        [*data, (None, "unlabelled"), ("textless", None), ("ka", "")],
    )


@pytest.fixture(scope="module")
def identifier(examples):
    return train_identifier(
        with_extra_columns(examples, "held_back", "gram"), false_rejections=0.05
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_kneser_ney_probabilities_match_reference_and_sum_to_one(order):
    train_text = "abracadabra abba cadet"
    test_text = "a bad zebra"
    padding = " " * (order - 1)
    model = KneserNeyModel(
        *np.unique(
            character_ngrams([train_text.encode()], order)[0], return_counts=True
        ),
        order,
    )

    def extract_ngrams(text: str) -> list[str]:
        return [f"{padding}{text} "[i : i + order] for i in range(len(text) + 1)]

    ngrams, _ = character_ngrams([test_text.upper().encode()], order)
    expected = [
        -math.log2(reference_probability(Counter(extract_ngrams(train_text)), ngram))
        for ngram in extract_ngrams(test_text)
    ]
    np.testing.assert_allclose(model.bits(ngrams), expected, rtol=1e-5)
    for context in ngrams[:4] >> 16 << 16:
        assert np.sum(
            2 ** -model.bits(context + np.arange(1 << 16, dtype=np.uint64))
        ) == pytest.approx(1, abs=1e-5)


def test_unseen_texts_are_identified_and_rejected_at_the_calibrated_rate(
    spark, identifier
):
    rng = random.Random(2)
    test_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [
            (language, random_sentence(rng, language))
            for language in SYLLABLES
            for _ in range(500)
        ],
    )
    predictions = identifier.predict(test_df).toPandas()
    assert identifier.languages == ("ak", "ka")
    assert (predictions["lang_pred"] == predictions["lang"]).all() and predictions[
        "score"
    ].between(0.9, 1).all()
    assert 0.01 <= predictions["rejected"].mean() <= 0.1


def test_predict_handles_edge_case_texts(spark, identifier):
    rng = random.Random(3)
    mostly_ak = (
        random_sentence(rng, "ka", 20_000) + " " + random_sentence(rng, "ak", 400_000)
    )
    texts = [
        None,
        "",
        " 12 ?! \U0001f600",
        "梦梦",
        "the quick brown fox",
        mostly_ak,
        "katimo",
        "katimo",
    ]
    result_df = identifier.predict(
        with_extra_columns(make_documents(spark, enumerate(texts)), "SCORE"),
        keep_text=False,
    )
    predictions = result_df.orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[:3]] == [
        ("und", 0.0, True)
    ] * 3
    assert all(row.lang_pred in SYLLABLES and row.rejected for row in predictions[3:5])
    assert [row.lang_pred for row in predictions[5:]] == [
        "ak",
        "ka",
        "ka",
    ] and predictions[6][1:] == predictions[7][1:]
    assert extra_columns_intact(result_df)
    assert rows(identifier.predict(make_documents(spark, []))) == []


def test_max_grams_limits_model_size(spark, examples):
    small_identifier = train_identifier(examples, max_grams=60)
    assert all(0 < model.n_grams <= 30 for model in small_identifier.models)
    assert (
        small_identifier.predict(make_documents(spark, [(1, "katimo ruka moti")]))
        .first()
        .lang_pred
        == "ka"
    )


def test_ties_are_broken_alphabetically(spark):
    tied_identifier = train_identifier(
        make_df(spark, LABELLED_SCHEMA, [("b", "same text"), ("a", "same text")])
    )
    assert rows(
        tied_identifier.predict(make_documents(spark, [(1, "same")])).select(
            "lang_pred", "score"
        )
    ) == [("a", 0.5)]


def test_empty_training_set_predicts_undetermined(spark):
    result_df = train_identifier(make_df(spark, LABELLED_SCHEMA, [])).predict(
        make_documents(spark, [(1, "text")])
    )
    assert rows(result_df.select("lang_pred", "score")) == [("und", 0.0)]


def test_held_out_accuracy_on_the_corpus(spark, medium_tables):
    ground_truth = pd.read_parquet(f"{medium_tables}/documents.parquet")
    predictions = (
        queries.language_id(spark, medium_tables)
        .toPandas()
        .merge(ground_truth, on="doc_id", validate="1:1")
    )
    assert len(predictions) == len(ground_truth)
    assert list(predictions["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions["doc_id"]
    ]
    assert (predictions["lang_pred"] == predictions["lang"])[
        predictions["held_out"]
    ].mean() >= 0.95
