"""Mix sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.frames import materialize_table, join_lookup
from hazeline.operators.ranking import number_rows

_DRAW_BITS = 53


def source_sizes(docs: DataFrame) -> DataFrame:
    """Sum the token counts in `size` into (source, source_size) rows. A null source forms its own group."""
    return materialize_table(
        docs.groupBy("source").agg(
            F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
        )
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    ranked = number_rows(
        sources.select("source", "source_size"), [F.asc_nulls_last("source")], first=0
    )
    weight = F.get(
        F.lit([float(value) for value in weights]),
        (F.col("position") % len(weights)).cast("int"),
    )
    return ranked.select("source", "source_size", weight.alias("weight"))


def plan_mixture(
    sources: DataFrame, budget_share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Compute each source's `target` token count and sampling `rate` from (source, source_size, weight) rows.

    The budget is `budget_share` of the total token count, allocated by weight. Each target is capped
    at `max_repeats` times the source size, and the excess is redistributed until no target exceeds
    its cap. If every source is capped, the mixture falls short of the budget. Sources with no tokens
    or no positive weight get a target and rate of 0.
    """
    if budget_share < 0 or max_repeats <= 0:
        raise ValueError(
            "the budget must not be negative, and max_repeats must be positive"
        )
    sources = materialize_table(
        sources.select(
            "source", "source_size", F.greatest("weight", F.lit(0.0)).alias("weight")
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_repeats)
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * tokens_per_weight >= cap
        sums = (
            F.sum(size),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, total, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped), *sums
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        tokens_per_weight = max(
            tokens_per_weight, (budget_share * total - capped_tokens) / uncapped_weight
        )
        prev_n_capped = n_capped
    target = F.least(weight * tokens_per_weight, cap)
    rate = F.least(
        F.coalesce(F.try_divide(target, size), F.lit(0.0)), F.lit(float(max_repeats))
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add the plan's columns and `copies`, the sampling rate stochastically rounded to an integer.

    Rounding uses a hash of the seed and `doc_id`, so it is deterministic across reruns and task retries.
    Rows with the same `doc_id`, including null, use the same random value. Sources missing from the
    plan get zero copies.
    """
    random_value = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - _DRAW_BITS
    ) / float(1 << _DRAW_BITS)
    rate = F.coalesce("rate", F.lit(0.0))
    copies = F.floor(rate) + (random_value < rate - F.floor(rate)).cast("bigint")
    return join_lookup(docs, plan, ["source"]).withColumn("copies", copies)


def mix_documents(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row of `docs`, unchanged, by its count from `with_copies`. Empty input returns no rows."""
    docs_with_copies = with_copies(
        docs.select(F.struct("*").alias("row"), "doc_id", "source"), plan, seed
    )
    return docs_with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
