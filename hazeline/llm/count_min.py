"""A count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus and stays on the executors.

A fixed-size sketch saturates, and one sized for a large corpus is too big to broadcast. This sketch
is sharded by key, while the documents are partitioned into buckets of a few megabytes:

1. Each bucket sketches its own keys. The sketch is sparse, so it is shuffled as the 32-bit addresses
   of the counters it updates, each with its increment, in one row per shard.
2. Each shard merges the buckets' sketches and returns to every bucket the minimum counter for each
   of that bucket's addresses. An estimate is never below the true count.
3. A second pass over the buckets cogroups the estimates with the documents.

The texts are shuffled once. A hot key costs its shard at most one entry per bucket.

Every bucket writes to every shard, so with a fixed bucket size the row count would be quadratic in
the corpus size. Above about 350 GB, buckets therefore grow with its square root, up to 128 MB at
100 TB. A task needs about 30 times the bucket size in memory. Bucket size never affects results.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import mix64, pack, run_slices, unpack, unpack_all
from hazeline.llm.frames import materialize_table

# Text size per bucket, and how many buckets' worth of keys a shard counts. Together they bound task memory.
MIN_BUCKET_BYTES = 8 << 20
MAX_BUCKET_BYTES = 128 << 20
BUCKETS_PER_SHARD = 2
# Minimum text covered by each bucket-to-shard row. Below this, row overhead would outweigh the keys.
TEXT_BYTES_PER_ROW = 384

DEPTH = 3
# At this width, about 1% of the keys that occur once are overestimated.
COUNTERS_PER_KEY = 4
# Counters saturate at this value instead of overflowing.
MAX_COUNT = np.iinfo(np.uint16).max

_ROW_OVERHEAD_BYTES = 64


class CountMinSketch:
    """One shard of the sketch: `DEPTH` rows of counters, each with its own hash function."""

    def __init__(self, width: int):
        self.counters = np.zeros((DEPTH, width), np.uint16)

    def add(self, addresses: np.ndarray, counts: np.ndarray) -> None:
        """Merge a sparse sketch into this one."""
        for depth, row in enumerate(self.counters):
            # Pack cell index and count into one integer, so one sort gives sequential access and groups equal cells.
            entries = np.sort(self._cells(addresses, depth) << 16 | counts)
            cells = entries >> 16
            starts = np.flatnonzero(np.diff(cells, prepend=-1))
            row[cells[starts]] = np.minimum(
                row[cells[starts]] + np.add.reduceat(entries & 0xFFFF, starts),
                MAX_COUNT,
            )

    def estimate(self, addresses: np.ndarray) -> np.ndarray:
        """Estimate each address's count as its minimum counter across all rows."""
        return np.minimum.reduce(
            [
                row[self._cells(addresses, depth)]
                for depth, row in enumerate(self.counters)
            ]
        )

    def _cells(self, addresses: np.ndarray, depth: int) -> np.ndarray:
        return shard_index(
            mix64(addresses.astype(np.uint64) + (depth << 32)), self.counters.shape[1]
        ).view(np.int64)


def shard_index(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each 64-bit hash to the index of one of `n_shards` equal-width ranges."""
    return (keys >> 32) * n_shards >> 32


def bucket_size(corpus_bytes: int) -> int:
    """Return the smallest bucket size in bytes, within the limits, that keeps shuffled rows linear in corpus size."""
    target_bytes = math.isqrt(corpus_bytes * TEXT_BYTES_PER_ROW // BUCKETS_PER_SHARD)
    return min(max(target_bytes, MIN_BUCKET_BYTES), MAX_BUCKET_BYTES)


class BucketedCorpus:
    """Documents hash-partitioned into buckets by `doc_id` and `text`, so that multiple passes reuse one shuffle.

    Rows that share only one of the two, such as duplicate texts or rows with a placeholder id, are spread evenly.
    If exact duplicates of one row would overflow a bucket, rows are bucketed by input position
    instead and materialized, so that all passes and task retries see the same buckets.

    Every pass receives a bucket as an Arrow table sorted by `doc_id` (nulls last) and `text`.
    If `bucket_bytes` is omitted, it is computed by `bucket_size`.
    """

    def __init__(self, docs: DataFrame, bucket_bytes: int | None = None):
        row_hash = F.xxhash64("doc_id", "text")
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
        group_sizes = docs.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("together"), F.max(row_bytes).alias("one")
        )
        corpus_bytes, max_duplicate_bytes = (
            n or 0
            for n in group_sizes.selectExpr(
                "sum(together)", "max(together - one)"
            ).first()
        )
        bucket_bytes = bucket_bytes or bucket_size(corpus_bytes)
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(4 * parallelism, math.ceil(corpus_bytes / bucket_bytes))
        self.n_shards = math.ceil(n_buckets / BUCKETS_PER_SHARD)
        if max_duplicate_bytes <= bucket_bytes:
            self._docs = docs.withColumn("bucket", F.pmod(row_hash, F.lit(n_buckets)))
        else:
            position_hash = F.xxhash64(F.monotonically_increasing_id())
            self._docs = materialize_table(
                docs.withColumn("bucket", F.pmod(position_hash, F.lit(n_buckets)))
            )

    def with_answers(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: object,
    ) -> DataFrame:
        """Cogroup the documents with `responses` by `bucket` and apply `func` to each group."""
        cogrouped = self._docs.groupBy("bucket").cogroup(responses.groupBy("bucket"))
        return cogrouped.applyInArrow(
            lambda docs, bucket_responses: func(
                _sort_documents(docs), bucket_responses
            ),
            schema,
        )

    def estimates(self, extract_keys: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Estimate counts of the 64-bit hashes that `extract_keys` returns per bucket. Decode with `read_estimates`."""
        n_shards = self.n_shards

        def sketch_bucket(docs: pa.Table) -> pa.Table:
            entries, counts = np.unique(
                _encode_shard_addresses(extract_keys(docs), n_shards),
                return_counts=True,
            )
            shards = (entries >> 32).view(np.int64)
            addresses = entries.astype(np.uint32)
            counts = np.minimum(counts, MAX_COUNT).astype(np.uint16)
            shard_slices = run_slices(shards)
            return messages(
                docs,
                [shards[shard_slice.start] for shard_slice in shard_slices],
                gaps=[
                    np.diff(addresses[shard_slice], prepend=np.uint32(0))
                    for shard_slice in shard_slices
                ],
                counts=[counts[shard_slice] for shard_slice in shard_slices],
            )

        sketch_schema = "shard bigint, bucket bigint, gaps binary, counts binary"
        sketches = self._docs.groupBy("bucket").applyInArrow(
            sketch_bucket, sketch_schema
        )
        return sketches.groupBy("shard").applyInArrow(
            _merge_and_query_sketches, "shard bigint, bucket bigint, counts binary"
        )


def read_estimates(keys: np.ndarray, responses: pa.Table, n_shards: int) -> np.ndarray:
    """Return each key's estimated corpus-wide count. `keys` must be exactly the keys that the bucket sketched."""
    _, inverse_indices = np.unique(
        _encode_shard_addresses(keys, n_shards), return_inverse=True
    )
    return unpack_all(responses.sort_by("shard")["counts"], np.uint16)[inverse_indices]


def messages(
    docs: pa.Table, shards: list[int], **columns: list[np.ndarray]
) -> pa.Table:
    """Build one bucket-to-shard row for each of `shards`, with a packed array in each additional column."""
    routing = {
        "shard": pa.array(shards, pa.int64()),
        "bucket": pa.repeat(docs["bucket"][0], len(shards)),
    }
    return pa.table(
        routing
        | {
            name: pa.array(map(pack, arrays), pa.binary())
            for name, arrays in columns.items()
        }
    )


def _encode_shard_addresses(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Encode each key's shard in the high 32 bits and its address within that shard in the low 32 bits."""
    return shard_index(keys, n_shards) << 32 | keys & 0xFFFFFFFF


def _merge_and_query_sketches(sketches: pa.Table) -> pa.Table:
    bucket_addresses = [
        np.cumsum(unpack(gaps, np.uint32), dtype=np.uint32)
        for gaps in sketches["gaps"].to_pylist()
    ]
    addresses = np.concatenate(bucket_addresses)
    merged = CountMinSketch(COUNTERS_PER_KEY * len(addresses))
    merged.add(addresses, unpack_all(sketches["counts"], np.uint16))
    estimates = np.split(
        merged.estimate(addresses),
        np.cumsum([len(part) for part in bucket_addresses])[:-1],
    )
    return sketches.select(["shard", "bucket"]).append_column(
        "counts", pa.array(map(pack, estimates), pa.binary())
    )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
