"""Tokenization and token frequencies for the text corpus and the document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.analyses import words
from hazeline.sources.tables import read_table, spread


def line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return every token in the text corpus with its line and position."""
    return words.tokenize_lines(read_table(spark, tables, "text_lines"))


def top_words_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 25 most frequent tokens for each document source."""
    return words.top_words_by_source(spread(read_table(spark, tables, "documents")))


def approx_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Find tokens with a frequency of at least 0.1% across all documents, without counting every distinct token."""
    return words.frequent_words(spread(read_table(spark, tables, "documents")))
