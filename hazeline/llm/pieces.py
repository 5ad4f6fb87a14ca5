"""Batched SentencePiece encoding and decoding.

Texts are split into words at boundaries that no piece can span. The distinct words in a batch are
concatenated and indexed with a suffix array. Binary search finds all occurrences of each piece, and
relaxing those edges in position order produces the encoding (see `lattice`). Token IDs match the
SentencePiece library's, except where two unigram paths tie in its single-precision arithmetic.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from hazeline.llm.arrays import (
    as_binary,
    binary_array,
    bounded_slices,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from hazeline.llm.frames import with_derived_columns
from hazeline.llm.lattice import SEPARATOR, Edges, ViterbiRule, PieceMatcher, best_path
from hazeline.llm.merges import BpeMergeRule, MergeOrder

STANDARD_MODEL = "piece_bpe_32k.model"

# SentencePiece escapes spaces with this marker and decodes it back to a space.
SPACE_MARK = "▁"

# Larger batches benefit more from word deduplication.
BATCH_BYTES = 4 << 20
# Bytes of distinct words indexed per suffix array.
INDEX_BYTES = 256 << 10


class UserSymbols:
    """A BPE model's user-defined symbols. The leftmost and longest is one token, which merges with no other."""

    def __init__(self, ids: Mapping[str, int]):
        longest_first = sorted(
            (symbol.encode() for symbol in ids), key=len, reverse=True
        )
        self._pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        self._words = pa.array(longest_first, pa.large_binary())
        self._encodings = pa.array(
            [[ids[symbol.decode()]] for symbol in longest_first],
            pa.large_list(pa.int32()),
        )

    def isolate(
        self, data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        """Update `is_boundary` in place so each symbol in the texts at `offsets` becomes a separate word."""
        for bounds in pairwise(offsets.tolist()):
            for match in self._pattern.finditer(data, *bounds):
                is_boundary[match.start() : match.end()] = False
                is_boundary[match.start()] = is_boundary[match.end()] = True

    def override(
        self, words: pa.LargeBinaryArray, encodings: pa.LargeListArray
    ) -> pa.LargeListArray:
        """Replace the encoding of each word that is a user-defined symbol with that symbol's ID."""
        return pc.coalesce(
            self._encodings.take(pc.index_in(words, self._words)), encodings
        )


class PieceTokenizer:
    """Tokenizer built from a serialized BPE or unigram SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        model = model_format.ModelProto.FromString(model_bytes)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        piece_types = model.SentencePiece
        if (
            trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
            or trainer.treat_whitespace_as_suffix
            or model.denormalizer_spec.precompiled_charsmap
            or any(entry.type == piece_types.UNUSED for entry in model.pieces)
        ):
            raise ValueError(
                "only BPE and unigram models without unused pieces or decoding rules are supported"
            )

        def get_piece_ids(piece_type: int) -> dict[str, int]:
            return {
                entry.piece: index
                for index, entry in enumerate(model.pieces)
                if entry.type == piece_type
            }

        normal = get_piece_ids(piece_types.NORMAL)
        user_defined = get_piece_ids(piece_types.USER_DEFINED)
        if user_defined and trainer.model_type != trainer.BPE:
            raise ValueError("user-defined symbols are supported only in BPE models")
        text_by_id = {
            index: piece.replace(SPACE_MARK, " ")
            for piece, index in (normal | user_defined).items()
        }
        # Symbols containing an unescaped space never match, and pieces containing a single-character symbol never form.
        symbols = {
            text_by_id[index]: index
            for symbol, index in user_defined.items()
            if " " not in symbol
        }
        pieces = {
            text_by_id[index]: index
            for piece, index in normal.items()
            if user_defined.keys().isdisjoint(piece)
        }
        self._symbols = UserSymbols(symbols) if symbols else None
        self.control_ids = get_piece_ids(piece_types.CONTROL)
        (self._unknown,) = get_piece_ids(piece_types.UNKNOWN).values()
        self._byte_ids = np.array(
            [index for _, index in sorted(get_piece_ids(piece_types.BYTE).items())],
            np.int32,
        )
        self._scores = np.array([entry.score for entry in model.pieces])
        self._merges = (
            MergeOrder(pieces, self._scores)
            if trainer.model_type == trainer.BPE
            else None
        )
        # Penalize the unknown token so a unigram model only selects it as a last resort.
        self._scores[self._unknown] = self._scores[list(pieces.values())].min() - 10
        usable_ids = self._merges.reachable if self._merges else set(pieces.values())
        self._matcher = PieceMatcher(
            {piece.encode(): i for piece, i in pieces.items() if i in usable_ids},
            self._unknown,
        )
        self._parts_words = _build_non_adjacent_byte_mask(pieces)
        self._adds_space = normalizer.add_dummy_prefix
        self._squeezes_spaces = normalizer.remove_extra_whitespaces
        self._normalizing_model = (
            model_bytes
            if normalizer.precompiled_charsmap or self._squeezes_spaces
            else None
        )

        surfaces = dict.fromkeys(range(len(model.pieces)), b"")
        surfaces |= {index: piece.encode() for index, piece in text_by_id.items()}
        surfaces |= {
            index: bytes([value]) for value, index in enumerate(self._byte_ids.tolist())
        }
        surfaces[self._unknown] = trainer.unk_surface.encode()
        self._surfaces = pa.array(surfaces.values(), pa.large_binary())
        self._opens_word = np.zeros(len(surfaces), bool)
        self._opens_word[
            [index for index, piece in text_by_id.items() if piece.startswith(" ")]
        ] = True

    @classmethod
    def load(cls, path: str | None = None) -> PieceTokenizer:
        """Load a model file, defaulting to the standard model in the `TOKENIZER_DIR` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a SentencePiece model file, or set TOKENIZER_DIR")
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], STANDARD_MODEL)).read_bytes()
        )

    @property
    def spells_any_character(self) -> bool:
        """Whether out-of-vocabulary characters use byte fallback instead of the unknown token."""
        return len(self._byte_ids) > 0

    def encode(self, texts: pa.Array, verbatim: bool = False) -> pa.ListArray:
        """Encode each text as token IDs. `verbatim` skips the model's normalization and dummy prefix space."""
        binary = as_binary(_decode_utf8_lossy(as_binary(texts)))
        words, word_offsets = self._split(
            _replace_space_marks(binary if verbatim else self._normalize(binary))
        )
        dict_encoded = words.dictionary_encode()
        word_encodings = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids = word_encodings.values.to_numpy()
        offsets = word_encodings.offsets.to_numpy()[word_offsets]
        if not self.spells_any_character:
            # Collapse consecutive unknown characters into a single token.
            repeats = np.setdiff1d(
                np.flatnonzero((ids == self._unknown) & ~run_starts(ids)), offsets
            )
            ids = np.delete(ids, repeats)
            offsets = offsets - np.searchsorted(repeats, offsets)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def decode(self, token_ids: pa.ListArray, verbatim: bool = False) -> pa.Array:
        """Decode each ID list to text. Control and null IDs are skipped; out-of-range IDs decode as unknown."""
        ids = token_ids.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces)))
        ids = pc.if_else(in_range, ids, pa.scalar(self._unknown, ids.type))
        data, byte_offsets = flat_bytes(self._surfaces.take(ids))
        offsets = byte_offsets[
            lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        ]
        if not verbatim and (self._adds_space or self._squeezes_spaces):
            starts = offsets[:-1][np.diff(offsets) > 0]
            first_ids = ids.take(
                np.searchsorted(byte_offsets, starts, "right") - 1
            ).to_numpy()
            prefix_positions = starts[self._opens_word[first_ids]]
            data = np.delete(data, prefix_positions)
            offsets = offsets - np.searchsorted(prefix_positions, offsets)
        return pc.if_else(
            token_ids.is_valid(), _decode_utf8_lossy(binary_array(data, offsets)), None
        )

    def _normalize(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        if self._normalizing_model:
            normalize = SentencePieceProcessor(
                model_proto=self._normalizing_model
            ).normalize
            return pa.array(
                [normalize(text.decode()) for text in texts.to_pylist()],
                pa.large_binary(),
            )
        data, offsets = flat_bytes(texts)
        starts = offsets[:-1][(np.diff(offsets) > 0) & self._adds_space]
        return binary_array(
            np.insert(data, starts, ord(" ")),
            offsets + np.searchsorted(starts, offsets),
        )

    def _split(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Split texts at boundaries that no piece can span. Return the words and each text's word offsets."""
        data, offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts_words[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        if self._symbols:
            self._symbols.isolate(data, offsets, is_boundary)
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        bpe_rule = BpeMergeRule(self._merges) if self._merges else None
        encoded_chunks = [pa.array([], pa.large_list(pa.int32()))]
        for chunk in bounded_slices(
            pc.binary_length(words).to_numpy() + 1, INDEX_BYTES
        ):
            data, offsets = flat_bytes(words[chunk])
            text = np.insert(data, offsets[1:], SEPARATOR)
            path = best_path(
                text,
                self._matcher,
                bpe_rule or ViterbiRule(self._scores, len(text)),
                INDEX_BYTES,
            )
            starts, ids = self._spell_unknown(
                path.take(text[path.start] != SEPARATOR), text
            )
            token_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
            encoded_chunks.append(pa.LargeListArray.from_arrays(token_offsets, ids))
        encodings = pa.concat_arrays(encoded_chunks)
        return self._symbols.override(words, encodings) if self._symbols else encodings

    def _spell_unknown(
        self, path: Edges, text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token positions and IDs, applying byte fallback to unknown characters if the model supports it."""
        if not self.spells_any_character:
            return path.start, path.piece
        n_tokens = np.where(path.piece == self._unknown, path.end - path.start, 1)
        starts = concat_ranges(path.start, n_tokens)
        ids = np.repeat(path.piece, n_tokens)
        return starts, np.where(ids == self._unknown, self._byte_ids[text[starts]], ids)


def encode_documents(
    docs: DataFrame, tokenizer: PieceTokenizer, keep_text: bool = True
) -> DataFrame:
    """Tokenize `text` into a new `token_ids` column without a shuffle.

    Null text produces null, and empty text produces an empty array. Long texts are encoded in full,
    even without word boundaries. Other columns and duplicate rows are preserved. Empty input returns no rows.
    """

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        return {"token_ids": tokenizer.encode(texts)}

    return with_derived_columns(
        docs, "text", encode, "token_ids array<int>", keep_text, BATCH_BYTES
    )


def decode_documents(encoded_docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Decode `token_ids` into a new `decoded` column, preserving nulls.

    The result matches the original text except for model normalization, unknown characters and the
    space marker U+2581, which decodes to a space. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return with_derived_columns(
        encoded_docs,
        "token_ids",
        lambda ids: {"decoded": tokenizer.decode(ids)},
        "decoded string",
    )


def _build_non_adjacent_byte_mask(pieces: Iterable[str]) -> np.ndarray:
    """Build a mask, indexed by 16-bit byte pair, of the pairs that never occur within a piece or character."""
    non_adjacent = np.ones((256, 256), bool)
    non_adjacent[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        non_adjacent[pair] = False
    return non_adjacent.ravel()


def _replace_space_marks(texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """Replace the three-byte space marker with the single-byte space used for piece matching."""
    marker = SPACE_MARK.encode()
    return (
        pc.replace_substring(texts, marker, b" ")
        if marker in flat_bytes(texts)[0].tobytes()
        else texts
    )


def _decode_utf8_lossy(texts: pa.LargeBinaryArray) -> pa.StringArray:
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
