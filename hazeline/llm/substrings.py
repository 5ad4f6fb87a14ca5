"""Cross-document passage deduplication, with a count-min sketch as a prefilter."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    pack,
    run_starts,
    run_slices,
    segment_sums,
    unpack,
    unpack_all,
)
from hazeline.llm.count_min import BucketedCorpus, messages, read_estimates, shard_index
from hazeline.llm.frames import columns_except
from hazeline.llm.words import WordBatch, window_hashes

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>"
_CLAIM_SCHEMA = (
    "shard bigint, bucket bigint, keys binary, checks binary, doc_ids binary, starts binary, "
    "followers binary, leaders binary"
)
_RESOLUTION_SCHEMA = "bucket bigint, followers binary, leaders binary, lost binary"

# Sentinel leader for a window that is known to be a duplicate without checking other buckets.
_KNOWN_DUPLICATE = -1


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_bytes: int | None = None
) -> DataFrame:
    """Remove from each `text` all runs of `window` words that also occur in a document with a smaller `doc_id`.

    Returns every row with the deduplicated `text`, its original `n_words`, `n_removed`, and the
    half-open ranges of removed word positions in `removed`. Duplicates are detected on the original
    text. Each word is removed along with its trailing whitespace; everything else is preserved.

    The first pass counts all windows in a count-min sketch. The second groups only those estimated
    to occur at least twice, by a fingerprint of more than 96 bits. The sketch never underestimates,
    so no duplicate is missed. Each bucket emits one claim per distinct window, however many of its
    documents contain it.

    A null text stays null and has no words, and a text shorter than the window is unchanged.
    Repeats within a document, or across rows with the same `doc_id`, are kept. A null `doc_id`
    sorts last. Other columns are passed through. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = F.struct(*columns_except(docs, *result_schema.names)).alias("carried")
    input_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").alias("text"),
        passthrough,
    )
    corpus = BucketedCorpus(input_df, bucket_bytes)
    estimates = corpus.estimates(partial(_window_keys, window=window))
    claims = corpus.with_answers(
        estimates,
        partial(_claim_repeated_windows, window=window, n_shards=corpus.n_shards),
        _CLAIM_SCHEMA,
    )
    verdicts = claims.groupBy("shard").applyInArrow(_resolve_claims, _RESOLUTION_SCHEMA)
    schema = StructType([input_df.schema["carried"], *result_schema])
    deduplicated = corpus.with_answers(
        verdicts,
        partial(
            _remove_duplicate_windows, window=window, schema=to_arrow_schema(schema)
        ),
        schema,
    )
    return deduplicated.select("carried.*", *result_schema.names)


def _window_keys(docs: pa.Table, window: int) -> np.ndarray:
    words = WordBatch(docs["text"])
    return window_hashes(words.hashes(), window)[words.windows(window)[0]]


def _claim_repeated_windows(
    docs: pa.Table, estimates: pa.Table, window: int, n_shards: int
) -> pa.Table:
    """Emit a claim for the bucket's first occurrence (the leader) of each candidate duplicate window.

    Other occurrences (followers) inherit their leader's verdict, or are known duplicates if they are
    in a later document. They are only passed through to the last pass, spread evenly over the messages.
    """
    words = WordBatch(docs["text"])
    starts, text_idx = words.windows(window)
    keys = window_hashes(words.hashes(), window)[starts]
    candidates = np.flatnonzero(read_estimates(keys, estimates, n_shards) > 1)
    check_hashes = window_hashes(words.hashes(seed=1), window)[starts[candidates]]
    order = np.lexsort((check_hashes, keys[candidates]))
    keys, check_hashes, starts = (
        keys[candidates[order]],
        check_hashes[order],
        starts[candidates[order]],
    )
    doc_ids = (
        docs["doc_id"]
        .fill_null(np.iinfo(np.int64).max)
        .to_numpy()[text_idx[candidates[order]]]
    )

    is_leader = run_starts(keys, check_hashes)
    leader_idx = np.flatnonzero(is_leader)[np.cumsum(is_leader) - 1]
    leader_starts = np.where(
        doc_ids > doc_ids[leader_idx], _KNOWN_DUPLICATE, starts[leader_idx]
    )
    shards = shard_index(keys, n_shards).view(np.int64)
    # In text order, adjacent entries have small deltas and compress well.
    text_order = np.argsort(starts)
    claim_idx = text_order[is_leader[text_order]]
    claim_idx = claim_idx[np.argsort(shards[claim_idx], kind="stable")]
    claims = [claim_idx[part] for part in run_slices(shards[claim_idx])]
    follower_chunks = (
        np.array_split(text_order[~is_leader[text_order]], len(claims))
        if claims
        else []
    )
    return messages(
        docs,
        [shards[part[0]] for part in claims],
        keys=[keys[part].astype(np.uint32) for part in claims],
        checks=[check_hashes[part] for part in claims],
        doc_ids=[doc_ids[part] for part in claims],
        starts=[starts[part] for part in claims],
        followers=[starts[part] for part in follower_chunks],
        leaders=[leader_starts[part] for part in follower_chunks],
    )


def _resolve_claims(claims: pa.Table) -> pa.Table:
    """Return, per bucket, the claims in this shard whose window is also claimed by a smaller `doc_id`."""
    keys = unpack_all(claims["keys"], np.uint32)
    check_hashes = unpack_all(claims["checks"], np.uint64)
    doc_ids = unpack_all(claims["doc_ids"], np.int64)
    order = np.lexsort((keys, check_hashes))
    is_new_window = run_starts(keys[order], check_hashes[order])
    min_doc_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_new_window))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids[order] > min_doc_ids[np.cumsum(is_new_window) - 1]
    starts = [unpack(packed, np.int64) for packed in claims["starts"].to_pylist()]
    duplicate_masks = np.split(
        is_duplicate, np.cumsum([len(part) for part in starts])[:-1]
    )
    duplicates = [
        pack(part[mask]) for part, mask in zip(starts, duplicate_masks, strict=True)
    ]
    return claims.select(["bucket", "followers", "leaders"]).append_column(
        "lost", pa.array(duplicates, pa.binary())
    )


def _remove_duplicate_windows(
    docs: pa.Table, verdicts: pa.Table, window: int, schema: pa.Schema
) -> pa.Table:
    duplicates, followers, leaders = (
        unpack_all(verdicts[name], np.int64)
        for name in ("lost", "followers", "leaders")
    )
    duplicates = np.concatenate(
        [
            duplicates,
            followers[(leaders == _KNOWN_DUPLICATE) | np.isin(leaders, duplicates)],
        ]
    )
    words = WordBatch(docs["text"])
    removed = np.flatnonzero(words.covered(duplicates, window))
    text_idx = np.searchsorted(words.offsets, removed, "right") - 1
    is_span_start = run_starts(removed - np.arange(len(removed)), text_idx)
    first_words = removed[is_span_start]
    last_words = removed[np.roll(is_span_start, -1)]
    span_text_idx = text_idx[is_span_start]
    spans = pa.StructArray.from_arrays(
        [
            first_words - words.offsets[span_text_idx],
            last_words + 1 - words.offsets[span_text_idx],
        ],
        ["start", "stop"],
    )
    span_offsets = lengths_to_offsets(np.bincount(span_text_idx, minlength=len(docs)))
    texts = (
        _remove_spans(words, first_words, last_words, span_text_idx, span_offsets)
        .cast(pa.binary())
        .view(pa.string())
    )
    return pa.table(
        {
            "carried": docs["carried"],
            "text": pc.if_else(docs["text"].is_valid(), texts, None),
            "n_words": words.counts,
            "n_removed": np.bincount(text_idx, minlength=len(docs)),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        }
    ).cast(schema)


def _remove_spans(
    words: WordBatch,
    first_words: np.ndarray,
    last_words: np.ndarray,
    span_text_idx: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Return the texts with each span of words and its trailing whitespace removed."""
    separator_offsets = words.text_offsets[1:] - 1
    byte_starts = words.starts[first_words]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[last_words + 1],
        separator_offsets[span_text_idx],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    keep_mask[separator_offsets] = False
    lengths = (
        np.diff(words.text_offsets)
        - 1
        - segment_sums(byte_ends - byte_starts, span_offsets)
    )
    return binary_array(words.data[keep_mask], lengths_to_offsets(lengths))
