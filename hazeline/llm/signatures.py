"""Token-combination prefixes for set similarity joins.

Implements the partitioned k-wise signatures of Wang et al. ("Local Similarity Search for
Unstructured Text", 2016). Tokens are sorted by ascending frequency and grouped into frequency
classes. A rare token is a signature by itself; in class k, each combination of k tokens is a
signature, which is far more selective. A set's prefix is extended until at least one signature
survives removing the maximum number of tokens that a similar set can be missing. Two similar sets
therefore always share a signature.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from hazeline.llm.arrays import mix64, concat_ranges, run_starts

# Minimum document frequencies at which tokens are combined into pairs and triples, respectively.
CLASS_FREQUENCIES = (32, 1024)


def prefix_signatures(
    tokens: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures and their overlap bounds for a set given as ascending 64-bit token hashes.

    The overlap bound is the maximum number of tokens the set can share with another if this is their
    first common signature. A token's frequency must be the same in all sets, and 1 only if no other
    set contains it. Such tokens cannot match, so a prefix made up entirely of them has no signature.
    """
    min_match_size = math.ceil(threshold * len(tokens))
    max_missing = len(tokens) - min_match_size
    if not len(tokens) or np.count_nonzero(frequencies == 1) > max_missing:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    order = np.argsort(frequencies, kind="stable")
    # Two sets are matched at the size level of the smaller one.
    levels = range(_size_level(min_match_size), _size_level(len(tokens)) + 1)
    per_level = [
        _signatures_at(level, tokens[order], frequencies[order], max_missing, threshold)
        for level in levels
    ]
    return tuple(map(np.concatenate, zip(*per_level, strict=True)))


def _size_level(size: int) -> int:
    """Return the level l such that 4^l <= size < 4^(l + 1)."""
    return (size.bit_length() - 1) // 2


def _cells_per_class(level: int, threshold: Fraction) -> int:
    """Return the number of hash cells per frequent class, or 0 if the level's sets are too small to combine tokens.

    Tokens are only combined within a cell, and the cell count scales with the prefix length, so the
    number of signatures is linear in the set size. Each cell of class k extends the prefix by k - 1
    tokens, and the extended prefix must fit in the smallest set of the level.
    """
    size = 4**level
    max_cells = (math.ceil(threshold * size) - 1) // sum(
        range(len(CLASS_FREQUENCIES) + 1)
    )
    return min(max_cells, math.ceil((1 - threshold) * size))


def _signatures_at(
    level: int,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    max_missing: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    n_cells = _cells_per_class(level, threshold)
    classes = 1 + np.searchsorted(CLASS_FREQUENCIES, frequencies, "right") * (
        n_cells > 0
    )
    cells = classes * max(n_cells, 1) + (tokens % max(n_cells, 1)).astype(np.int64)
    cell_order = np.argsort(cells, kind="stable")
    positions = np.arange(len(tokens))
    rank_in_cell = positions - np.maximum.accumulate(
        np.where(run_starts(cells[cell_order]), positions, 0)
    )

    # From a cell's k-th token on, each token adds one to the removals needed to eliminate the cell's signatures.
    adds_coverage = np.empty(len(tokens), bool)
    adds_coverage[cell_order] = rank_in_cell >= classes[cell_order] - 1
    min_missing = (np.cumsum(adds_coverage) - adds_coverage)[cell_order]

    hashes = mix64(tokens[cell_order] + level)
    classes = classes[cell_order]
    token_idx = np.flatnonzero(
        (min_missing <= max_missing) & (frequencies[cell_order] > 1)
    )
    combined = hashes[token_idx]
    max_overlap = len(tokens) - min_missing[token_idx]
    signatures, overlap_bounds = [], []
    for size in range(1, len(CLASS_FREQUENCIES) + 2):
        is_complete = classes[token_idx] == size
        signatures.append(combined[is_complete])
        overlap_bounds.append(max_overlap[is_complete])
        # Extend each incomplete combination with every earlier token in its cell.
        n_earlier = np.where(is_complete, 0, rank_in_cell[token_idx])
        token_idx = concat_ranges(token_idx - n_earlier, n_earlier)
        combined = np.repeat(combined, n_earlier) + hashes[token_idx]
        max_overlap = np.repeat(max_overlap, n_earlier)
    return np.concatenate(signatures), np.concatenate(overlap_bounds)
