from __future__ import annotations

import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeline.llm import jaccard, signatures
from hazeline.llm.arrays import mix64
from hazeline.llm.jaccard import JaccardJoin, deduplicate_by_jaccard
from hazeline.llm.signatures import prefix_signatures
from hazeline.runtime.settings import default_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    extra_columns_intact,
    random_text,
    random_words,
    with_extra_columns,
    words_of,
)
from tests.support import NO_BROADCAST, row_multiset, rows

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(
    texts: list[str | None], width: int, percent: int
) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Compute the expected representatives, similar pairs and connected components by brute force."""
    sequences = [words_of((text or "").translate(LOWER_ASCII)) for text in texts]
    shingles = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, bool(words)))
        }
        for words in sequences
    ]
    representative_ids = [
        shingles.index(doc_shingles) if doc_shingles else doc_id
        for doc_id, doc_shingles in enumerate(shingles)
    ]
    pairs, component_ids = [], list(representative_ids)
    for a, b in combinations(sorted(set(representative_ids)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            pairs.append(
                (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
            )
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    representatives, components = (
        [(n, len(shingles[n]), ids[n]) for n in range(len(texts))]
        for ids in (representative_ids, component_ids)
    )
    return representatives, pairs, components


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(1, 2), 30)
    return words


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(1)
    for n_union in [*range(1, 90), 255, 256, 300, 1030, 1200] * 3:
        tokens = np.sort(mix64(rng.integers(0, 2**63, n_union).astype(np.uint64)))
        frequencies = rng.choice(
            rng.choice([2, 31, 32, 500, 1024, 60_000], 2), n_union
        ).astype(np.uint16)
        # Worst case: the differing tokens are the rarest, so they fill the prefixes.
        differing = np.argsort(frequencies, kind="stable")[
            : int(n_union * (1 - threshold))
        ]
        missing_from_a = rng.random(len(differing)) < rng.choice([0, 0.5])
        a, b = (
            np.delete(np.arange(n_union), differing[mask])
            for mask in (missing_from_a, ~missing_from_a)
        )
        bounds_a, bounds_b = (
            dict(
                zip(
                    *prefix_signatures(tokens[indices], frequencies[indices], threshold)
                )
            )
            for indices in (a, b)
        )
        assert max(
            min(bounds_a[sig], bounds_b[sig])
            for sig in bounds_a.keys() & bounds_b.keys()
        ) >= n_union - len(differing)


def test_combines_frequent_tokens_with_bounded_signature_count():
    tokens = np.sort(mix64(np.arange(40_000, dtype=np.uint64)))
    left = np.union1d(tokens[0::2], tokens[::41])
    right = np.union1d(tokens[1::2], tokens[::41])

    def get_signatures(doc_tokens: np.ndarray, frequency: int) -> np.ndarray:
        return prefix_signatures(
            doc_tokens, np.full(len(doc_tokens), frequency, np.uint16), Fraction(4, 5)
        )[0]

    n_shared_rare, n_shared_frequent = (
        len(np.intersect1d(get_signatures(left, freq), get_signatures(right, freq)))
        for freq in (2, 5000)
    )
    assert n_shared_frequent < n_shared_rare / 10 and len(
        get_signatures(left, 5000)
    ) < 4 * len(left)
    assert len(get_signatures(left, 1)) == 0


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 60)])
def test_pairs_and_components_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(signatures, "CLASS_FREQUENCIES", (4, 12))
    monkeypatch.setattr(jaccard, "PROBE_GROWTH", 8)
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c",
        "a b b c",
        "A  b\nc",
    ]
    for n_words in (5, 12, 20, 70, 70, 250, 1100):
        variants = [random_words(rng, n_words, 3 * n_words)]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    rng.randint(0, 1 + n_words // (10 * width)),
                )
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    join = JaccardJoin(
        make_documents(spark, enumerate(texts)), width, percent / 100, bucket_bytes=4000
    )
    results = join.representatives(), join.pairs(), join.components()
    assert tuple(sorted(rows(df)) for df in results) == brute_force_near_duplicates(
        texts, width, percent
    )


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    rng, candidate_counts = random.Random(2), []
    base = random_words(rng, 300)
    original_verify = JaccardJoin._verified

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    texts = [
        " ".join([*base[: n % 300], f"own{n}", *base[n % 300 :]]) for n in range(1000)
    ] + [" ".join(base)] * 1000
    components = JaccardJoin(make_documents(spark, enumerate(texts))).components()
    assert row_multiset(components.select("component_id")) == {(0,): 2000}
    assert sum(candidate_counts) <= 1000


def test_large_exact_duplicate_group_is_spread_across_partitions(spark):
    join = JaccardJoin(
        make_documents(
            spark, [(n, "the same text" if n % 3 else f"own{n}") for n in range(18_000)]
        )
    )
    with default_settings(
        spark,
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        duplicates = (
            join.representatives()
            .withColumn("task", F.spark_partition_id())
            .where("representative = 1")
        )
        rows_per_partition = row_multiset(duplicates.select("task"))
    assert (
        rows_per_partition.total() == 12_000 and max(rows_per_partition.values()) < 4000
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    words = [f"w{n}" for n in range(200)]
    data = list(
        enumerate(map(" ".join, [words[:100], words[:85], words[100:], words[116:]]), 1)
    )
    data += [(5, "x"), (5, "x"), (None, "x"), (6, "y"), (7, "y"), (7, "z"), (8, "z")]
    components = JaccardJoin(
        with_extra_columns(make_documents(spark, data), "component_id"), 1, 0.85
    ).components()
    expected = [
        (1, 100, 1),
        (2, 85, 1),
        (3, 100, 3),
        (4, 84, 4),
        (5, 1, 5),
        (5, 1, 5),
        (None, 1, None),
    ]
    assert row_multiset(components) == row_multiset(
        [*expected, (6, 1, 6), (7, 1, 6), (7, 1, 7), (8, 1, 7)]
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    long_text = random_text(random.Random(3), 200_000)
    data = [
        (2, long_text),
        (1, f"{long_text} more"),
        (3, "alone"),
        (3, "alone"),
        (4, None),
        (5, None),
        (None, long_text),
    ]
    docs = with_extra_columns(make_documents(spark, data), "place")
    deduplicated = deduplicate_by_jaccard(docs)
    assert row_multiset(deduplicated.select("doc_id")) == row_multiset(
        [(1,), (3,), (4,), (5,), (None,)]
    )
    assert deduplicated.columns == docs.columns and extra_columns_intact(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert rows(JaccardJoin(make_documents(spark, [])).components()) == []
