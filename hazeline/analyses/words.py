"""Token counts over a `text` column. Tokens are compared byte for byte."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.text import tokens
from hazeline.operators.ranking import top_k

# Pre-merge per-task sketches in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 512


def tokenize_lines(lines: DataFrame, key_col: str = "line_id") -> DataFrame:
    """Return one (`key_col`, position, word) row per token, with 1-based positions within each line."""
    exploded = lines.select(
        key_col, F.posexplode(tokens("text")).alias("index", "word")
    )
    return exploded.select(key_col, (F.col("index") + 1).alias("position"), "word")


def word_counts(texts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count each `word` per group as `n`. Map-side aggregation prevents skew from common words."""
    return (
        _words(texts, group_cols)
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("n"))
    )


def top_words_by_source(documents: DataFrame, k: int = 25) -> DataFrame:
    """Return each source's `k` most frequent words and their share of its tokens. Null sources form one group."""
    counts = word_counts(documents, ["source"])
    totals = counts.groupBy(F.col("source").alias("of_source")).agg(
        F.sum("n").alias("n_tokens")
    )
    top_words = top_k(counts, [F.desc("n"), F.asc("word")], k, by=["source"])
    return top_words.join(
        totals, F.col("source").eqNullSafe(F.col("of_source"))
    ).select(
        "source",
        "position",
        "word",
        "n",
        (F.col("n") / F.col("n_tokens")).alias("share"),
    )


def frequent_words(texts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters in one pass: every word with at least `min_share` of all tokens, and none below half that.

    The vocabulary is never shuffled: each task keeps a fixed-size frequent-items sketch. A
    sketch that tracks m items overestimates a count by at most 2.7 / m of all tokens, here less
    than a quarter of `min_share`. `n` is the estimated count, and `n_tokens` is exact.
    """
    max_items_tracked = math.ceil(12 / min_share)
    partial_sketches = (
        _words(texts)
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n_tokens"),
        )
    )
    # Group by a constant so input without tokens yields no rows; Spark cannot build a sketch in that case.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    estimates = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    candidates = merged.select(F.inline(estimates).alias("word", "n"), "n_tokens")
    return candidates.where(F.col("n") >= F.col("n_tokens") * (0.75 * min_share))


def _words(texts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return texts.select(*group_cols, F.explode(tokens("text")).alias("word"))
