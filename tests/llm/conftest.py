from __future__ import annotations

import pytest

from hazeline.llm.pieces import PieceTokenizer


@pytest.fixture(scope="session")
def tokenizer() -> PieceTokenizer:
    return PieceTokenizer.load()
