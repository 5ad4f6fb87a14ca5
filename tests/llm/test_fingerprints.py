from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from hazeline.llm.fingerprints import (
    LANES,
    delete,
    fingerprint,
    insert,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_extra_columns,
)
from tests.support import make_df, rows

PAIR_SCHEMA = "a string, b string"


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    equivalent_groups = [
        ["a\nb\nb", "b\na\nb", "\nb\n\nb\na\n"],
        [None, "", "\n"],
        ["a\nb"],
        ["a\nb "],
        ["ab"],
        ["a\n" * 100_000],
    ]
    docs = make_documents(
        spark,
        [
            (group, text)
            for group, members in enumerate(equivalent_groups)
            for text in members * 2
        ],
    )
    actual = {
        (group, bytes(value))
        for group, value in docs.select("doc_id", fingerprint("text")).collect()
    }
    assert len(actual) == len(set(dict(actual).values())) == len(equivalent_groups)
    assert dict(actual)[1] == bytes(2 * LANES)


def test_insert_and_delete_match_recomputed_fingerprint(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "\n".join(random_text(rng, 30) for _ in range(10_000)),
    ]
    pairs = with_extra_columns(
        make_df(spark, PAIR_SCHEMA, zip(texts, reversed(texts), strict=True))
    )
    a = fingerprint("a")
    b = fingerprint("b")
    combined = fingerprint(F.concat_ws("\n", "a", "b"))
    null_fingerprint = F.lit(None).cast("binary")
    invariants = (
        insert(a, b) == combined,
        delete(combined, b) == a,
        insert(delete(a, b), b) == a,
        insert(a, null_fingerprint) == a,
    )
    assert set(rows(pairs.select(*invariants, fingerprint_similarity(a, a) == 1))) == {
        (True,) * 5
    }


def test_similarity_estimates_paragraph_overlap(spark):
    rng = random.Random(2)
    overlaps = [0, 0.25, 0.5, 0.75, 1]
    pairs = []
    for overlap in overlaps:
        for _ in range(40):
            left, right = ([random_text(rng, 20) for _ in range(20)] for _ in range(2))
            pairs.append(
                (
                    "\n".join(left),
                    "\n".join(left[: int(20 * overlap)] + right[int(20 * overlap) :]),
                )
            )
    similarities = np.reshape(
        rows(
            make_df(spark, PAIR_SCHEMA, pairs).select(
                fingerprint_similarity(fingerprint("a"), fingerprint("b"))
            )
        ),
        (5, 40),
    )
    np.testing.assert_allclose(similarities.mean(axis=1), overlaps, atol=0.05)
    assert similarities.min() >= 0 and similarities.max() <= 1


def test_empty_input_returns_no_rows(spark):
    assert rows(make_documents(spark, []).select(fingerprint("text"))) == []
