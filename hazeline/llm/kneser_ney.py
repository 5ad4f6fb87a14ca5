"""Interpolated Kneser-Ney character model (Chen and Goodman, 1998) stored in sorted hash arrays.

Characters are UTF-16 code units, so an n-gram of up to four characters packs into one 64-bit integer
with the predicted character in the lowest bits.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from hazeline.llm.arrays import lookup_sorted, mix64, lengths_to_offsets

MAX_ORDER = 4

_UNIT_BITS = 16
# Fallback for when the counts of counts are too sparse to estimate a discount.
_DEFAULT_DISCOUNT = 0.75


def character_ngrams(
    texts: Iterable[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character of the UTF-8 `texts`, and the offsets delimiting each text.

    Texts are lowercased and padded with spaces at both ends, so each produces at least one n-gram.
    """
    padding = " " * (order - 1)
    encoded = [
        f"{padding}{text.decode(errors='replace').lower()} ".encode("utf-16-le")
        for text in texts
    ]
    code_units = np.frombuffer(b"".join(encoded), "<u2")
    lengths = np.array([len(text) // 2 for text in encoded], np.int64)
    ngrams = code_units.astype(np.uint64)
    for lag in range(1, order):
        ngrams[lag:] |= code_units[:-lag].astype(np.uint64) << lag * _UNIT_BITS
    padding_idx = lengths_to_offsets(lengths)[:-1, None] + np.arange(order - 1)
    return np.delete(ngrams, padding_idx.ravel()), lengths_to_offsets(
        lengths - (order - 1)
    )


class KneserNeyModel:
    """Character model built from distinct n-grams and their counts. Empty input gives a uniform distribution.

    Each n-gram length has two tables sorted by hash: the discounted probability of each observed
    n-gram, and the backoff weight of each observed context. Lower-order n-grams use continuation
    counts, the number of distinct characters that precede them.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.n_grams = len(ngrams)
        self._levels = []
        for length in range(order, 0, -1):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT
            contexts, inverse, n_followers = np.unique(
                ngrams >> _UNIT_BITS, return_inverse=True, return_counts=True
            )
            totals = np.bincount(inverse, counts, len(contexts))
            prob_table = _build_hash_table(
                ngrams, (counts - discount) / totals[inverse]
            )
            self._levels.insert(
                0,
                (
                    prob_table,
                    _build_hash_table(contexts, discount * n_followers / totals),
                ),
            )
            ngrams, counts = np.unique(
                _ngram_suffixes(ngrams, length - 1), return_counts=True
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 2.0**-_UNIT_BITS)
        for length, (prob_table, backoff_table) in enumerate(self._levels, 1):
            suffix = _ngram_suffixes(ngrams, length)
            backoff_weight = lookup_sorted(
                *backoff_table, mix64(suffix >> _UNIT_BITS), 1.0
            )
            probability = (
                lookup_sorted(*prob_table, mix64(suffix), 0.0)
                + backoff_weight * probability
            )
        return -np.log2(probability)


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64((1 << length * _UNIT_BITS) - 1)


def _build_hash_table(
    ngrams: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(ngrams)
    sort_idx = np.argsort(hashes)
    return hashes[sort_idx], values[sort_idx].astype(np.float32)
