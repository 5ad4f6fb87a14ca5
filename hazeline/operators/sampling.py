"""Seeded sampling that does not depend on how rows are ordered or partitioned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.ranking import top_k
from hazeline.runtime.lineage import materialize

# Row hashes are below 2^63. These thresholds keep about 1/4 of the rows, 1/16, and so on.
HASH_THRESHOLDS = [1 << bits for bits in range(61, 45, -2)]

# Maximum number of strata to prefilter by hash threshold, largest first. The rest are ranked in full.
MAX_THINNED_STRATA = 100_000


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` rows from each stratum uniformly without replacement, or all rows if it has fewer.

    Adds `stratum_size`. The rows with the lowest content hashes (`_ticket`) are selected, so a
    retried task samples the same rows. The pass that counts a stratum also finds a threshold with
    enough hashes below it, which avoids sorting a large stratum in full without changing the sample.
    Duplicate rows need a distinguishing column, and the `strata` columns must not be null.
    """
    hashed = df.withColumn(
        "_ticket", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 1)
    )
    safe_cutoffs = (
        F.expr(f"if(count_if(_ticket < {cutoff}) >= {size}, {cutoff}, NULL)")
        for cutoff in HASH_THRESHOLDS
    )
    counts = hashed.groupBy(*strata).agg(
        F.count("*").alias("stratum_size"), F.least(*safe_cutoffs).alias("_cutoff")
    )
    stratum_stats = materialize(counts)
    largest = (
        stratum_stats.where("_cutoff IS NOT NULL")
        .orderBy(F.desc("stratum_size"))
        .limit(MAX_THINNED_STRATA)
    )
    candidates = hashed.join(F.broadcast(largest), list(strata), "left").where(
        "_cutoff IS NULL OR _ticket < _cutoff"
    )
    sample = top_k(
        candidates.select(*hashed.columns), [F.asc("_ticket")], size, by=strata
    )
    return sample.join(stratum_stats, list(strata)).select(*df.columns, "stratum_size")
