"""Build a tokenized training mixture from raw documents: filter, deduplicate (documents, then passages), mix, tokenize.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage. All stages except
the last preserve the columns of `docs`, including any extra ones. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.frames import columns_except, quoted, materialize_table
from hazeline.llm.jaccard import deduplicate_by_jaccard
from hazeline.llm.mixing import mix_documents
from hazeline.llm.pieces import PieceTokenizer, encode_documents
from hazeline.llm.quality import filter_by_quality
from hazeline.llm.queries import read_corpus, plan_standard_mixture
from hazeline.llm.substrings import remove_repeated_passages
from hazeline.llm.words import word_count

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Long enough that stock phrases and license lines do not count as duplicate passages.
PASSAGE_WORDS = 50


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    A null language or source is treated as its own group.
    """
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by Jaccard similarity, keeping one row with the smallest `doc_id` per cluster.

    Rows with no words or a null `doc_id` are retained.
    """
    return deduplicate_by_jaccard(docs, SHINGLE_WORDS, MIN_SIMILARITY)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur under a smaller `doc_id`, and recompute `n_chars` for modified texts.

    A document is dropped if all its words are removed. Documents that had no words and duplicate rows are left as is.
    """
    packed = docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, "text")).alias("row")
    )
    deduped = remove_repeated_passages(packed, PASSAGE_WORDS).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated = deduped.select(
        F.col("row").withField("n_chars", n_chars).alias("row"), "text"
    )
    return updated.select("row.*", "text").select(*map(quoted, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. Copies keep their `doc_id`.

    A null source is treated as its own source, and a null text has zero weight.
    """
    return mix_documents(
        docs,
        plan_standard_mixture(docs.select("source", word_count("text").alias("size"))),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with SentencePiece `token_ids` and `n_tokens`, which are null and 0 for a null text."""
    encoded = encode_documents(docs, PieceTokenizer.load(), keep_text=False)
    return encoded.withColumn(
        "n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("bigint")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixture", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
