"""Helpers for building synthetic test documents."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two\twords \n",
    "no\u00a0break\u2003em\x85next\x1cfile\x00nul",
    "\U0001f600 \U0001d538\U0001d539 e\u0301 é İ 梦",
    "x" * 70_000,
    "la " * 300,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def make_documents(
    spark: SparkSession, data: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", data)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns for `names` and for names that could break Spark or an operator. Each value is the column name."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*names, "a.b", "_0", "row", "carried", "bucket")
        ),
    )


def extra_columns_intact(result: DataFrame) -> bool:
    names = ("a.b", "_0", "row", "carried", "bucket")
    return {tuple(row[name] for name in names) for row in result.collect()} == {names}
