"""Compare the tokenizer with the SentencePiece library. The small vocabularies are hand-written or generated."""

from __future__ import annotations

import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from hazeline.llm import lattice, pieces, queries
from hazeline.llm.pieces import (
    STANDARD_MODEL,
    PieceTokenizer,
    decode_documents,
    encode_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    extra_columns_intact,
    random_text,
    with_extra_columns,
)
from tests.support import rows

TOKEN_IDS_TYPE = pa.list_(pa.int32())
FRAGMENTS = [
    " ",
    "    ",
    "\n",
    "\t",
    "the",
    "ing",
    "A",
    "1",
    "==",
    "--",
    "▁",
    "<s>",
    "é",
    "龘",
    "\U0001f600",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], STANDARD_MODEL))
    )


def make_small_model(
    model_type: str, rng: random.Random, collapse_spaces: bool = False
) -> ModelProto:
    """Build a model from random pieces made of three letters and the space symbol.

    Spaces can appear anywhere in a piece, and BPE scores often tie.
    """
    model = ModelProto(
        trainer_spec={"model_type": model_type},
        normalizer_spec={"remove_extra_whitespaces": collapse_spaces},
    )
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    candidates = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("abc▁", repeat=length)
    ]
    for piece in [
        *"abc▁",
        *(piece for piece in candidates if rng.random() < 1.5 / len(piece)),
    ]:
        model.pieces.add(
            piece=piece,
            score=(
                -rng.randrange(8)
                if model_type == "BPE"
                else -rng.randrange(1, 1 << 16) / 4096
            ),
        )
    return model


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_sentencepiece_on_arbitrary_text(
    tokenizer, library, texts
):
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert tokenizer.decode(encoded).to_pylist() == [
        library.decode(ids) for ids in encoded.to_pylist()
    ]


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
@pytest.mark.parametrize("squeeze", [False, True])
def test_generated_models_match_sentencepiece(monkeypatch, kind, squeeze):
    monkeypatch.setattr(pieces, "INDEX_BYTES", 1000)
    rng = random.Random(1)
    for _ in range(5):
        model_bytes = make_small_model(kind, rng, squeeze).SerializeToString()
        texts = [
            "".join(rng.choices("aaabbbccc  z", k=rng.randrange(25)))
            for _ in range(200)
        ]
        tokenizer, reference = PieceTokenizer(model_bytes), SentencePieceProcessor(
            model_proto=model_bytes
        )
        encoded = tokenizer.encode(pa.array(texts))
        assert encoded.to_pylist() == reference.encode(texts)
        assert tokenizer.decode(encoded).to_pylist() == [
            reference.decode(ids) for ids in encoded.to_pylist()
        ]


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
@pytest.mark.parametrize(
    ("index_bytes", "min_level_edges"),
    [(1, 1), (7, 1), (7, 10**9), (300, 1), (300, 10**9)],
)
def test_encoding_is_independent_of_window_size_and_relaxation_strategy(
    monkeypatch, kind, index_bytes, min_level_edges
):
    monkeypatch.setattr(pieces, "INDEX_BYTES", index_bytes)
    monkeypatch.setattr(lattice, "MIN_LEVEL_EDGES", min_level_edges)
    rng = random.Random(4)
    for _ in range(3):
        model_bytes = make_small_model(kind, rng).SerializeToString()
        texts = [
            "".join(rng.choices("abc" * 6 + " é\U0001f600", k=rng.randrange(120)))
            for _ in range(10)
        ]
        expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
        assert (
            PieceTokenizer(model_bytes).encode(pa.array(texts)).to_pylist() == expected
        )


@pytest.mark.parametrize("letters", ["a", "-", " ", "acgt", "-=", "оа", "梦龘"])
def test_word_exceeding_index_size_is_matched_in_windows(
    monkeypatch, tokenizer, library, letters
):
    indexed_lengths = []
    original_suffix_array = lattice.suffix_array

    def suffix_array_spy(text, depth):
        indexed_lengths.append(len(text))
        return original_suffix_array(text, depth)

    monkeypatch.setattr(pieces, "INDEX_BYTES", 5000)
    monkeypatch.setattr(lattice, "suffix_array", suffix_array_spy)
    texts = ["before", "".join(random.Random(5).choices(letters, k=30_001)), "after"]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    assert max(indexed_lengths) < 5200


@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize(
    "symbols",
    [["<sep>", "<sep>a", "p><"], ["c", "abab", "aba"], ["▁▁", "▁a", "é.", "a b"]],
)
def test_user_defined_symbols_match_sentencepiece(symbols, squeeze):
    rng = random.Random(6)
    model = make_small_model("BPE", rng, squeeze)
    vocab = {entry.piece: entry for entry in model.pieces}
    for symbol in symbols:
        (vocab.get(symbol) or model.pieces.add(piece=symbol)).type = (
            ModelProto.SentencePiece.USER_DEFINED
        )
    fragments = [*"aabbc  zé", *(symbol.replace("▁", " ") for symbol in symbols)]
    texts = [
        "<se",
        "p>",
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)),
    ]
    model_bytes = model.SerializeToString()
    tokenizer = PieceTokenizer(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == reference.encode(texts)
    assert tokenizer.decode(encoded).to_pylist() == [
        reference.decode(ids) for ids in encoded.to_pylist()
    ]
    assert tokenizer.encode(pa.array([None, ""])).to_pylist() == [None, []]


def test_rejects_unigram_model_with_user_defined_symbols():
    model = make_small_model("UNIGRAM", random.Random(2))
    model.pieces.add(piece="<sep>", type="USER_DEFINED")
    with pytest.raises(ValueError, match="user-defined"):
        PieceTokenizer(model.SerializeToString())


def test_decode_handles_special_and_invalid_token_ids(tokenizer, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    sequences = [
        [1, word_id, word_id, 2],
        [lead_byte_id, word_id],
        [0],
        [-1],
        [10**6],
        [None, word_id],
        [],
        None,
    ]
    unk_text = library.decode([0])
    expected = ["the the", "\ufffd the", unk_text, unk_text, unk_text, "the", "", None]
    assert tokenizer.decode(pa.array(sequences, TOKEN_IDS_TYPE)).to_pylist() == expected


def test_edge_case_documents_round_trip(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, "one", random_text(random.Random(3), 100_000)]
    docs_df = with_extra_columns(
        make_documents(spark, [(None, text) for text in texts]), "token_ids", "Decoded"
    )
    result_df = decode_documents(encode_documents(docs_df, tokenizer), tokenizer)
    result_rows = result_df.collect()
    assert (
        [row.text for row in result_rows]
        == [row.decoded for row in result_rows]
        == texts
    )
    assert [row.token_ids for row in result_rows] == [
        None if text is None else library.encode(text) for text in texts
    ]
    assert extra_columns_intact(result_df)
    assert rows(encode_documents(make_documents(spark, []), tokenizer)) == []


def test_corpus_encoding_matches_sentencepiece(spark, small_tables, library):
    result = (
        queries.sentencepiece_round_trip(spark, small_tables)
        .toArrow()
        .sort_by("doc_id")
    )
    texts = (
        pq.read_table(f"{small_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert result["token_ids"].to_pylist() == library.encode(texts)
    assert all(result["round_trips"].to_pylist())
