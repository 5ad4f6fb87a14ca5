"""Named queries that each run one operator with its standard parameters over a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import jaccard, mixing, quality, sharding, substrings, warc
from hazeline.llm.frames import link_to_min_doc_id, materialize_table
from hazeline.llm.language_id import train_identifier
from hazeline.llm.pieces import PieceTokenizer, decode_documents, encode_documents
from hazeline.llm.words import word_count
from hazeline.runtime.folders import work_path
from hazeline.sources.tables import spread, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

N_SHARDS = 40
# Per-document storage overhead in a shard, in addition to the text.
RECORD_OVERHEAD_BYTES = 16
# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from the `tables` directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables, name))


def sql_definition(query: Callable[[SparkSession, str], DataFrame]) -> str:
    """Return the reference SQL a query is tested against: a single DuckDB statement over a `documents` view."""
    return (files(__package__) / f"{query.__name__}.sql").read_text(encoding="utf-8")


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language, excluding the 25% marked `held_out` from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spread(read_corpus(spark, tables)).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    identifier = train_identifier(docs.where("NOT held_out"))
    return identifier.predict(
        docs.select("doc_id", "held_out", "text"), keep_text=False
    )


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    docs = spread(
        read_corpus(spark, tables).select("doc_id", *quality.GROUP_COLUMNS, "text")
    )
    metrics = materialize_table(quality.compute_quality_metrics(docs, keep_text=False))
    flagged_docs = quality.apply_thresholds(
        metrics, quality.fit_thresholds(quality.sketch_signals(metrics))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return flagged_docs.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def sentencepiece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize each document and check whether decoding its token IDs reproduces the text."""
    tokenizer = PieceTokenizer.load()
    docs = spread(read_corpus(spark, tables).select("doc_id", "text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    decoded = decode_documents(
        encode_documents(docs, tokenizer, keep_text=False), tokenizer
    )
    n_tokens = (
        F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("bigint").alias("n_tokens")
    )
    return decoded.select(
        "doc_id",
        "token_ids",
        n_tokens,
        F.expr("xxhash64(decoded) = text_hash").alias("round_trips"),
    )


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to slots in 40 shards of nearly equal byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size")
    text_crc32 = F.crc32(text).alias("text_crc32")
    content_hash = F.unhex(F.sha2(text, 256)).alias("content")
    docs = materialize_table(
        read_corpus(spark, tables).select("doc_id", size, text_crc32, content_hash)
    )
    assignments = sharding.assign_shards(
        docs.drop("content"), link_to_min_doc_id(docs, "content"), N_SHARDS
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back, resolving revisits to their original responses."""
    archive_dir = work_path(spark, "archives")
    warc.write_archives(read_corpus(spark, tables, "pages"), archive_dir)
    raw_records = warc.read_archives(spark, archive_dir).withColumn(
        "payload_bytes", F.octet_length("payload").cast("bigint")
    )
    records = materialize_table(raw_records.drop("payload", "path", "url", "date"))
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    )
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes")
    resolved_records = responses.unionByName(
        revisits.join(originals, "refers_to_record", "left"), allowMissingColumns=True
    )
    return resolved_records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def jaccard_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least 0.85 on 4-word shingles."""
    return jaccard.JaccardJoin(
        read_corpus(spark, tables), shingle_words=4, threshold=0.85
    ).components()


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document, returning word counts and a hash of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_corpus(spark, tables).select("doc_id", "text"), window=13
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mixture, including repeats."""
    docs = spread(read_corpus(spark, tables).select("doc_id", "source", "text"))
    doc_sizes = materialize_table(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixture = mixing.with_copies(doc_sizes, plan_standard_mixture(doc_sizes))
    return mixture.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def plan_standard_mixture(doc_sizes: DataFrame) -> DataFrame:
    """Build a mixture plan from (source, size) rows, allocating the total token count by `SOURCE_WEIGHTS`."""
    return mixing.plan_mixture(
        mixing.with_cyclic_weights(mixing.source_sizes(doc_sizes), SOURCE_WEIGHTS)
    )
