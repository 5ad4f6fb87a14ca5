"""Byte-pair encoding (BPE) implemented as an edge selection rule over a token lattice.

BPE scores are merge priorities, not probabilities, so the highest-scoring path is not the BPE
encoding. Instead, a piece sequence is the encoding of its text if and only if every adjacent pair
is compatible: encoding the pair's concatenated text yields the same two pieces. Only one edge into
each position is compatible with the piece selected at that edge's start, so using this check for
edge relaxation reproduces BPE.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np

from hazeline.llm.arrays import lookup_sorted, mix64
from hazeline.llm.lattice import Edges

_NO_MERGE_RANK = np.iinfo(np.int32).max
_MEMO_BITS = 20
_RECENT_PAIRS = 1 << 16


class MergeOrder:
    """Precomputed merge sequences that build each piece from its characters.

    Each sequence has one state before every merge, plus a final state. A state stores the current
    leftmost and rightmost parts and the rank of the next merge. Lower ranks merge first.
    """

    def __init__(self, pieces: Mapping[str, int], scores: Sequence[float]):
        self.n_ids = len(scores)
        ranks = np.unique(-np.asarray(scores), return_inverse=True)[1].tolist()
        states = []
        self._first_state = np.zeros(self.n_ids, np.int64)
        # IDs of pieces whose text encodes to the piece itself. Only these can appear in an encoding.
        self.reachable: set[int] = set()
        for piece, piece_id in pieces.items():
            if not all(character in pieces for character in piece):
                raise ValueError(
                    f"the piece {piece!r} has a character that is no piece itself"
                )
            self._first_state[piece_id], parts = len(states), list(piece)
            while True:
                candidates = [
                    (ranks[pieces[a + b]], pos)
                    for pos, (a, b) in enumerate(pairwise(parts))
                    if a + b in pieces
                ]
                rank, pos = min(candidates, default=(_NO_MERGE_RANK, 0))
                states.append((rank, pieces[parts[0]], pieces[parts[-1]]))
                if not candidates:
                    break
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 1:
                self.reachable.add(piece_id)
        self._next_merge, self._leftmost, self._rightmost = np.array(
            states, np.int32
        ).T.copy()
        pair_ranks = sorted(
            (
                pieces[piece[:split]] * self.n_ids + pieces[piece[split:]],
                ranks[piece_id],
            )
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        )
        self._joins = np.array(pair_ranks, np.int64).reshape(-1, 2).T.copy()

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose concatenated text encodes to the same two pieces.

        Replays both merge sequences in rank order, checking whether a cross-boundary merge takes precedence.
        """
        compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        a = self._first_state[left]
        b = self._first_state[right]
        while len(active):
            left_rank = self._next_merge[a]
            right_rank = self._next_merge[b]
            cross_rank = lookup_sorted(
                *self._joins,
                self.pair_keys(self._rightmost[a], self._leftmost[b]),
                _NO_MERGE_RANK,
            )
            # Rank ties are broken in favor of the leftmost merge.
            merged = (cross_rank < left_rank) & (cross_rank <= right_rank)
            compatible[active[merged]] = False
            pending = ~merged & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            active = active[pending]
            a = (a + (left_rank <= right_rank))[pending]
            b = (b + (left_rank > right_rank))[pending]
        return compatible

    def pair_stays_apart(self, left: int, right: int) -> bool:
        """Check a single pair like `stay_apart`, avoiding the array overhead."""
        a = self._first_state.item(left)
        b = self._first_state.item(right)
        while True:
            left_rank = self._next_merge.item(a)
            right_rank = self._next_merge.item(b)
            cross_rank = self._join_by_key.get(
                self._rightmost.item(a) * self.n_ids + self._leftmost.item(b),
                _NO_MERGE_RANK,
            )
            if cross_rank < left_rank and cross_rank <= right_rank:
                return False
            if left_rank == right_rank == _NO_MERGE_RANK:
                return True
            a = a + (left_rank <= right_rank)
            b = b + (left_rank > right_rank)

    def pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Pack each pair of piece IDs into a single integer key."""
        return left.astype(np.int64) * self.n_ids + right

    @cached_property
    def _join_by_key(self) -> dict[int, int]:
        return dict(zip(*self._joins.tolist(), strict=True))


class BpeMergeRule:
    """BPE edge selection rule for `best_path`, with bounded caches of recent pair compatibility results."""

    def __init__(self, merges: MergeOrder):
        self._merges = merges
        self._memo = np.full(1 << _MEMO_BITS, -1, np.int64)
        self._stays_apart = lru_cache(_RECENT_PAIRS)(merges.pair_stays_apart)

    def winners(self, candidates: Edges, prev_pieces: np.ndarray) -> np.ndarray:
        non_initial = np.flatnonzero(prev_pieces >= 0)
        keys = self._merges.pair_keys(
            prev_pieces[non_initial], candidates.piece[non_initial]
        )
        slots = (mix64(keys.view(np.uint64)) >> 64 - _MEMO_BITS).view(np.int64)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            compatible = self._merges.stay_apart(
                *np.divmod(unique_keys, self._merges.n_ids)
            )
            self._memo[slots[misses]] = entries[misses] = (
                unique_keys << 1 | compatible
            )[inverse]
        allowed = np.ones(len(prev_pieces), bool)
        allowed[non_initial] = entries & 1
        return np.flatnonzero(allowed)

    def takes_lead(self, start: int, end: int, piece: int, prev_piece: int) -> bool:
        return prev_piece < 0 or self._stays_apart(prev_piece, piece)
