"""Tokenization lattice: match vocabulary pieces using a suffix array, then select the best path."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple, Protocol

import numpy as np

from hazeline.llm.arrays import concat_ranges, run_starts

# This byte never occurs in valid UTF-8, so no piece can match across it.
SEPARATOR = 0xFF

# Minimum number of edges in a level for vectorization to be worthwhile.
MIN_LEVEL_EDGES = 64

_MAX_CHARACTER_BYTES = 4


class Edges(NamedTuple):
    """Piece occurrences: `piece[i]` spans the bytes from `start[i]` to `end[i]` (exclusive)."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Edges:
        return Edges(self.start[indices], self.end[indices], self.piece[indices])


class EdgeSelectionRule(Protocol):
    """Strategy for selecting the best incoming edge at each position.

    `before` is the piece that precedes an edge on the selected path, or -1 if there is none.
    """

    def winners(self, candidates: Edges, before: np.ndarray) -> np.ndarray:
        """Given all incoming edges for a set of positions, return the index of the best edge for each."""

    def takes_lead(self, start: int, end: int, piece: int, before: int) -> bool:
        """Return whether this edge is the best seen so far for its end position."""


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first `depth` bytes of each suffix."""
    n, prefix_len = len(text), 8
    keys = _sliding_byte_view(text, ">u8").astype(np.uint64)
    while True:
        order = np.argsort(keys)
        if prefix_len >= depth:
            return order
        ranks = np.full(n + prefix_len, n + 1, np.uint64)
        ranks[order] = np.cumsum(run_starts(keys[order]), dtype=np.uint64)
        keys = ranks[:n] << 32 | ranks[prefix_len:]
        prefix_len *= 2


class PieceMatcher:
    """Vocabulary matcher built from a mapping of piece bytes to ids and a fallback id for unknown characters."""

    def __init__(self, vocab: Mapping[bytes, int], unknown_id: int):
        pieces = sorted(vocab)
        self._depth = max(map(len, pieces), default=1)
        self._lowest = np.array(pieces, f"S{self._depth}")
        self._highest = np.array(
            [piece.ljust(self._depth, bytes([SEPARATOR])) for piece in pieces],
            f"S{self._depth}",
        )
        self._ids = np.array([vocab[piece] for piece in pieces], np.int32)
        self._lengths = np.array([len(piece) for piece in pieces], np.int64)
        self._is_character = np.array(
            [len(piece.decode()) == 1 for piece in pieces], bool
        )
        self._unknown = unknown_id
        self.longest_edge = max(self._depth, _MAX_CHARACTER_BYTES)

    def edges(self, text: np.ndarray) -> Edges:
        """Return an edge for every piece occurrence and for each out-of-vocabulary character or separator."""
        suffixes = suffix_array(text, self._depth)
        prefixes = _sliding_byte_view(text, self._lowest.dtype)[suffixes]
        first_match = np.searchsorted(prefixes, self._lowest, "left")
        counts = np.searchsorted(prefixes, self._highest, "right") - first_match
        start = suffixes[concat_ranges(first_match, counts)]

        in_vocab = np.zeros(len(text), bool)
        in_vocab[start[np.repeat(self._is_character, counts)]] = True
        char_offsets = np.append(np.flatnonzero(text & 0xC0 != 0x80), len(text))
        unknown_idx = np.flatnonzero(~in_vocab[char_offsets[:-1]])
        return Edges(
            np.concatenate([start, char_offsets[unknown_idx]]),
            np.concatenate(
                [
                    start + np.repeat(self._lengths, counts),
                    char_offsets[unknown_idx + 1],
                ]
            ),
            np.concatenate(
                [
                    np.repeat(self._ids, counts),
                    np.full(len(unknown_idx), self._unknown, np.int32),
                ]
            ),
        )


class Lattice:
    """Tracks the best incoming edge at each position of a text.

    A cut is a position that no edge spans. Every path passes through it, so segments between cuts are independent.
    """

    def __init__(self, length: int, rule: EdgeSelectionRule):
        self._rule = rule
        self._is_cut = np.ones(length + 1, bool)
        self._piece_into = np.full(length + 1, -1, np.int32)
        self._came_from = np.zeros(length + 1, np.int32)

    def relax(self, edges: Edges, low: int, high: int) -> None:
        """Select the best edge for each position in (`low`, `high`], given all edges that end at or span them.

        Edges are relaxed in vectorized levels: the first position of every segment, then the second,
        and so on. The remainder of the few longest segments is relaxed one edge at a time.
        """
        width = high - low
        start_counts, end_counts = (
            np.bincount(np.clip(pos - low, 0, width + 1), minlength=width + 2)
            for pos in (edges.start + 1, edges.end)
        )
        self._is_cut[low + 1 : high + 1] = (
            np.cumsum(start_counts - end_counts)[1:-1] == 0
        )
        last_cut = np.maximum.accumulate(
            np.where(self._is_cut[low:high], np.arange(width), 0)
        )
        depth_by_pos = np.arange(1, width + 1) - last_cut
        edge_idx = np.flatnonzero((edges.end > low) & (edges.end <= high))
        depth = depth_by_pos.astype(np.min_scalar_type(depth_by_pos.max()))[
            edges.end[edge_idx] - low - 1
        ]
        order = edge_idx[np.argsort(depth, kind="stable")]
        level_sizes = np.bincount(depth)

        n_vectorized_levels = (
            np.flatnonzero(level_sizes >= MIN_LEVEL_EDGES).max(initial=0) + 1
        )
        *levels, remainder = np.split(
            order, np.cumsum(level_sizes[:n_vectorized_levels])
        )
        for level in filter(len, levels):
            self._relax_together(edges.take(level))
        self._relax_in_turn(edges.take(remainder))

    def path(self) -> Edges:
        """Backtrack to return the edges of the best path. All positions must be relaxed first."""
        on_path = np.zeros(len(self._is_cut), bool)
        positions = np.flatnonzero(self._is_cut)[1:]
        while len(positions):
            on_path[positions] = True
            positions = self._came_from[positions]
            positions = positions[~self._is_cut[positions]]
        ends = np.flatnonzero(on_path)
        return Edges(self._came_from[ends], ends, self._piece_into[ends])

    def _relax_together(self, candidates: Edges) -> None:
        prev_pieces = np.where(
            self._is_cut[candidates.start], -1, self._piece_into[candidates.start]
        )
        best_edges = candidates.take(self._rule.winners(candidates, prev_pieces))
        self._piece_into[best_edges.end], self._came_from[best_edges.end] = (
            best_edges.piece,
            best_edges.start,
        )

    def _relax_in_turn(self, edges: Edges) -> None:
        is_cut, best_pieces, backpointers = map(
            memoryview, (self._is_cut, self._piece_into, self._came_from)
        )
        for start, end, piece in zip(*map(memoryview, edges), strict=True):
            if self._rule.takes_lead(
                start, end, piece, -1 if is_cut[start] else best_pieces[start]
            ):
                best_pieces[end], backpointers[end] = piece, start


def best_path(
    text: np.ndarray, matcher: PieceMatcher, rule: EdgeSelectionRule, window_bytes: int
) -> Edges:
    """Return the edges of the best path through `text`.

    Indexing uses overlapping windows of `window_bytes` to avoid holding all edges of a very long word in memory.
    """
    lattice = Lattice(len(text), rule)
    for low in range(0, len(text), window_bytes):
        offset = max(0, low - matcher.longest_edge)
        high = min(low + window_bytes, len(text))
        edges = matcher.edges(text[offset : high + matcher.longest_edge])
        for positions in (edges.start, edges.end):
            positions += offset
        lattice.relax(edges, low, high)
    return lattice.path()


class ViterbiRule:
    """Viterbi edge selection for unigram models. Holds state for one text and breaks ties by longest piece."""

    def __init__(self, scores: np.ndarray, length: int):
        self._scores = scores
        self._best = np.full(length + 1, -np.inf)
        self._best_start = np.zeros(length + 1, np.int32)

    def winners(self, candidates: Edges, before: np.ndarray) -> np.ndarray:
        path_scores = (
            np.where(before < 0, 0.0, self._best[candidates.start])
            + self._scores[candidates.piece]
        )
        order = np.lexsort((candidates.start, -path_scores, candidates.end))
        best_idx = order[run_starts(candidates.end[order])]
        self._best[candidates.end[best_idx]] = path_scores[best_idx]
        return best_idx

    def takes_lead(self, start: int, end: int, piece: int, before: int) -> bool:
        path_score = (
            0.0 if before < 0 else self._best.item(start)
        ) + self._scores.item(piece)
        is_better = (path_score, -start) > (
            self._best.item(end),
            -self._best_start.item(end),
        )
        if is_better:
            self._best[end], self._best_start[end] = path_score, start
        return is_better


def _sliding_byte_view(text: np.ndarray, dtype: np.dtype | str) -> np.ndarray:
    """Return a sliding window view with one fixed-width value per byte offset, padded at the end with separators."""
    padded = np.append(text, np.full(np.dtype(dtype).itemsize, SEPARATOR, np.uint8))
    return np.ndarray(len(text), dtype, padded, strides=(1,))
