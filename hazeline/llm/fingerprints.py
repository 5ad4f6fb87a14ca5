"""Incrementally updatable fingerprints of the multiset of paragraphs in a text.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo
2^16 in each lane (Bellare and Micciancio, 1997). Fingerprints are therefore independent of paragraph
order, and adding or subtracting one inserts or deletes its paragraphs without needing the text.

The leading lanes are uniformly distributed and make an accidental collision as unlikely as guessing
1,024 bits. They are not designed to resist adversarial input. The remaining lanes form a random
projection for estimating similarity: each paragraph adds plus or minus the square root of its length.
"""

from __future__ import annotations

from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.arrays import (
    as_binary,
    binary_array,
    bounded_slices,
    flat_bytes,
    run_starts,
)
from hazeline.llm.frames import SLICE_BYTES

UNIFORM_LANES = 64
SIGNED_LANES = 192
LANES = UNIFORM_LANES + SIGNED_LANES

_LANE = np.dtype("<u2")
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: Column | str, separator: str = "\n") -> Column:
    """Split the full text on `separator` and return the binary fingerprint of its non-empty paragraphs.

    Duplicate paragraphs count once per occurrence. Null and empty texts produce the empty
    fingerprint, which is all zeros.
    """

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        texts = as_binary(texts)
        lanes = np.zeros((len(texts), LANES), _LANE)
        for chunk in bounded_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
            lanes[chunk] = _sum_paragraph_vectors(texts[chunk], separator.encode())
        return _from_lanes(lanes)

    return F.arrow_udf(fingerprint_texts, "binary")(text)


def insert(base: Column | str, added: Column | str) -> Column:
    """Add the paragraphs of fingerprint `added` to `base`. Null is treated as the empty fingerprint."""

    def add(a: pa.Array, b: pa.Array) -> pa.Array:
        return _from_lanes(_to_lanes(a) + _to_lanes(b))

    return F.arrow_udf(add, "binary")(base, added)


def delete(base: Column | str, removed: Column | str) -> Column:
    """Reverse an `insert`. Deleting a missing paragraph leaves a negative count that a later insert cancels."""

    def subtract(a: pa.Array, b: pa.Array) -> pa.Array:
        return _from_lanes(_to_lanes(a) - _to_lanes(b))

    return F.arrow_udf(subtract, "binary")(base, removed)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of text, from 0 to 1, in paragraphs shared by two fingerprints.

    Identical fingerprints score exactly 1. Otherwise the result is the Dice coefficient of the signed
    lanes, with a standard error of at most 0.07 as long as no lane overflows. Overflow takes tens of
    megabytes of text or a paragraph repeated thousands of times.
    """

    def dice(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = _to_lanes(a), _to_lanes(b)
        x, y = (
            lanes[:, UNIFORM_LANES:].view("<i2").astype(np.float64) for lanes in (a, b)
        )
        estimate = np.clip(
            2 * np.vecdot(x, y) / np.maximum(np.vecdot(x, x) + np.vecdot(y, y), 1), 0, 1
        )
        return pa.array(np.where((a == b).all(axis=1), 1.0, estimate))

    return F.arrow_udf(dice, "double")(left, right)


def _sum_paragraph_vectors(texts: pa.Array, separator: bytes) -> np.ndarray:
    split_texts = [
        [paragraph for paragraph in text.split(separator) if paragraph]
        for text in texts.to_pylist()
    ]
    text_idx = np.repeat(
        np.arange(len(texts)), [len(text_paragraphs) for text_paragraphs in split_texts]
    )
    paragraphs = [
        paragraph for text_paragraphs in split_texts for paragraph in text_paragraphs
    ]
    sums = np.zeros((len(texts), LANES), _LANE)
    for offset in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        chunk = slice(offset, offset + _PARAGRAPH_BATCH_SIZE)
        starts = np.flatnonzero(run_starts(text_idx[chunk]))
        sums[text_idx[chunk][starts]] += np.add.reduceat(
            _hash_paragraphs(paragraphs[chunk]), starts, dtype=_LANE
        )
    return sums


def _hash_paragraphs(paragraphs: list[bytes]) -> np.ndarray:
    uniform_bytes = UNIFORM_LANES * _LANE.itemsize
    digests = b"".join(
        [
            shake_128(paragraph).digest(uniform_bytes + SIGNED_LANES // 8)
            for paragraph in paragraphs
        ]
    )
    digests = np.frombuffer(digests, np.uint8).reshape(len(paragraphs), -1)
    weights = np.rint(np.sqrt([len(paragraph) for paragraph in paragraphs])).astype(
        _LANE
    )[:, None]
    signed_lanes = (
        np.unpackbits(digests[:, uniform_bytes:], axis=1) * (2 * weights) - weights
    )
    return np.hstack([digests[:, :uniform_bytes].view(_LANE), signed_lanes])


def _to_lanes(fingerprints: pa.Array) -> np.ndarray:
    width = LANES * _LANE.itemsize
    data, offsets = flat_bytes(as_binary(fingerprints.fill_null(bytes(width))))
    if (np.diff(offsets) != width).any():
        raise ValueError(f"a fingerprint has {width} bytes")
    return data.view(_LANE).reshape(-1, LANES)


def _from_lanes(lanes: np.ndarray) -> pa.Array:
    offsets = np.arange(len(lanes) + 1) * LANES * _LANE.itemsize
    return binary_array(lanes.view(np.uint8).ravel(), offsets).cast(pa.binary())
