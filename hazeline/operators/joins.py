"""Join strategies for inputs of very different sizes or with skewed keys.

Every broadcast in this module has a fixed maximum size, regardless of input size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key filter has at most 2^20 words of 64 bits.
FILTER_WORD_BITS = 20

# Stored tables are sorted by bucket, so the bucket count must not change.
COUNTY_BUCKETS = 4096

# Maximum number of hot keys to salt. Any other key accounts for less than 1/10,000 of the rows.
MAX_SPLIT_KEYS = 10_000
# A single task replicates each row, and there is no benefit in having more salts than the job has tasks.
MAX_SALTS = 100_000


class KeyFilter:
    """A bitmap of a batch's hashed keys, used to prune rows of a large table that cannot match the batch.

    The large table is not shuffled, so key skew is harmless. Like a Bloom filter, it has no false
    negatives but may have false positives, which always pass with all of their rows. The false
    positive rate is 1.5% for a million batch keys and grows with the key count.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str]):
        key_hash = f"xxhash64({', '.join(keys)})"
        word = f"shiftrightunsigned({key_hash}, {64 - FILTER_WORD_BITS})"
        bit = f"shiftleft(1L, int({key_hash} & 63))"
        self._words = F.broadcast(
            batch.groupBy(F.expr(f"{word} AS _word")).agg(
                F.expr(f"bit_or({bit}) AS _bits")
            )
        )
        self._is_set = F.expr(f"{word} = _word AND {bit} & _bits <> 0")

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the batch. Key columns must have the same types as the batch's."""
        return df.join(self._words, self._is_set, "left_semi")


class CountyFilter:
    """Prefilter for a batch's counties on a stored table that is sorted by `bucket` (see `county_bucket`).

    The bucket predicate lets the scan skip most of the table, and a `KeyFilter` prunes the remaining rows.
    """

    def __init__(self, batch: DataFrame):
        self._in_buckets = is_in_integers(
            "bucket", batch.agg(F.collect_set(county_bucket())).first()[0]
        )
        self._counties = KeyFilter(batch, ["county"])

    def __call__(self, df: DataFrame) -> DataFrame:
        return self._counties.candidates(df.where(self._in_buckets))


def county_bucket() -> Column:
    """Return the county's hash bucket, in the range [0, `COUNTY_BUCKETS`)."""
    return F.pmod(F.hash("county"), F.lit(COUNTY_BUCKETS))


def anti_join(large: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `large` with no matching key in `small`, scanning `large` once.

    `small` should be a stored table with few rows per key. Spark then knows whether it is small
    enough to broadcast, and can otherwise split the skewed partitions of `large`.
    """
    return large.join(small.select(*keys), list(keys), "left_anti").select(
        *large.columns
    )


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, key: str, rows_per_salt: int = 10_000
) -> DataFrame:
    """Inner join on `key`, salting hot keys in `skewed_df` to spread their distinct rows across tasks.

    Only the rows of `other_df` with a hot key are replicated, once per `rows_per_salt` matching rows
    and at most `MAX_SALTS` times.
    """
    salts = skewed_df.groupBy(key).agg(
        F.least(F.ceil(F.count("*") / rows_per_salt), F.lit(MAX_SALTS)).alias("_salts")
    )
    hot_keys = F.broadcast(
        salts.where("_salts > 1").orderBy(F.desc("_salts"), key).limit(MAX_SPLIT_KEYS)
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")

    salted_df = with_salt(skewed_df, F.pmod(F.xxhash64(*skewed_df.columns), n_salts))
    replicated_df = with_salt(other_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def collect_calendar_slots(df: DataFrame, slot: Column | str) -> set[int]:
    """Collect the distinct day, week or other calendar indices to the driver. The date range bounds their count."""
    return set(df.agg(F.collect_set(slot)).first()[0])


def is_in_integers(column: str, values: Iterable[int]) -> Column:
    """Build an IN predicate over integer literals. Unlike a join, it lets a scan skip most of a sorted file."""
    in_list = ", ".join(str(value) for value in sorted(values))
    return F.expr(f"{column} IN ({in_list})" if in_list else "false")
