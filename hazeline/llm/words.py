"""Word tokenization and sliding-window hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.arrays import (
    as_binary,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio, an odd multiplier that spreads small values across the 64-bit range.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


class WordBatch:
    """A batch of texts tokenized into words, indexed across the whole batch. A null text has no words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `text_offsets[t]` and is followed
    by an inserted space as a separator. Its word indices run from `offsets[t]` up to `offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        data, text_offsets = flat_bytes(as_binary(texts))
        self.data = np.insert(data, text_offsets[1:], ord(" "))
        self.text_offsets = text_offsets + np.arange(len(text_offsets))
        is_whitespace = (self.data == 0x20) | (self.data - 0x09 <= 0x0D - 0x09)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T
        )
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        blocks = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )

        def hash_blocks(byte_offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            word_bytes = blocks[byte_offsets] << (64 - 8 * np.minimum(remaining, 8))
            return mix64(word_bytes ^ mix64(remaining + (seed << 32)))

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
        extra_hashes = hash_blocks(
            self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of each `width`-word window within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def covered(self, first_words: np.ndarray, width: int) -> np.ndarray:
        """Return a boolean mask of the words covered by the windows starting at `first_words`."""
        window_ends = np.zeros(len(self.starts), np.int64)
        window_ends[first_words] = first_words + width
        return np.maximum.accumulate(window_ends) > np.arange(len(window_ends))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words by repeatedly combining two shorter, possibly overlapping windows."""
    hashes, current_width = word_hashes, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        hashes = mix64(
            hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:] + current_width
        )
    return hashes
