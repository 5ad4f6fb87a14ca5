"""Read and parse the per-state JSON exports, each a single array with one object per reading.

Spark's JSON reader drops a whole file for one bad element, accepts a top-level object as an array and
ignores trailing content. Exports are instead read as text and parsed once in the JVM, so that each
error is isolated to the element or file it affects. Large files are first split into chunks in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.text import is_safe_unquoted_field, parse_strict_integer
from hazeline.runtime.lineage import materialize
from hazeline.sources.json_limits import elements_within_limits
from hazeline.sources.json_pieces import EXCERPT_BYTES, SEPARATOR, split_arrays
from hazeline.sources.text_files import (
    Paths,
    file_name,
    list_input_files,
    read_lines,
    scan_files,
    write_lines,
)

# The fields extracted from each element. They are variants so that their JSON types can be validated.
ELEMENT_SCHEMA = (
    "struct<GISJOIN: variant, aqi: variant, epoch_time: struct<`$numberLong`: variant>>"
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
UNREADABLE = "unreadable_file"

# Schema of the quarantine records for unreadable deliveries and invalid elements.
QUARANTINE_SCHEMA = (
    "file_id bigint, file_name string, position int, content string, reason string"
)

# Larger files are split into chunks unless they are compressed. Splitting does not affect the result.
MAX_WHOLE_BYTES = 4 << 20
COMPRESSED_SUFFIXES = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

# Terminates the label of a bundled export. The ASCII record separator never appears unescaped in valid JSON.
LABEL_DELIMITER = "\x1e"


def read_elements(
    spark: SparkSession, paths: Paths, *, bundled: bool = False
) -> DataFrame:
    """Parse export files of any size with `parse_exports` and materialize the result.

    One unreadable chunk, even the last, invalidates the whole file, so all elements must be parsed
    before any is emitted. The `content` of an unreadable file is its first 1,000 bytes.
    """
    if bundled:
        return materialize(parse_exports(read_exports(spark, paths, bundled=True)))
    is_compressed = F.col("_metadata.file_name").rlike(COMPRESSED_SUFFIXES)
    is_large = (F.col("_metadata.file_size") > MAX_WHOLE_BYTES) & ~is_compressed
    excerpt = F.substring(F.col("body").cast("binary"), 1, EXCERPT_BYTES).cast("string")
    bodies = _read_whole_files(spark, paths, ~is_large).withColumns(
        {"first_position": F.expr("1L"), "excerpt": excerpt}
    )
    fragments = scan_files(spark, paths, "text", lineSep=SEPARATOR).where(is_large)
    if not fragments.isEmpty():
        split_offset = F.col("_metadata.file_block_start").alias("split")
        file_fragments = fragments.select(
            file_name(F.input_file_name()), "_metadata.file_size", split_offset, "value"
        )
        bodies = bodies.unionByName(split_arrays(file_fragments))
    is_unreadable = F.col("reason").eqNullSafe(UNREADABLE)
    file_level_cols = {
        "position": F.expr("first_position + position - 1"),
        "content": F.when(is_unreadable, F.col("excerpt")).otherwise(F.col("content")),
    }
    elements = materialize(
        parse_exports(bodies)
        .withColumns(file_level_cols)
        .drop("first_position", "excerpt")
    )
    corrupt_files = materialize(elements.where(is_unreadable).distinct())
    return elements.join(
        corrupt_files.select("file_name"), "file_name", "left_anti"
    ).unionByName(corrupt_files)


def read_exports(
    spark: SparkSession, paths: Paths, *, bundled: bool = False
) -> DataFrame:
    """Read JSON files or folders into one (file_name, body) row per export.

    By default, each file is one export. If `bundled`, each line is one export; use this format when
    there are too many exports to list as individual files. Bundled reads also add a `file_id`.
    The ID and file name come from the label written by `write_bundles`; unlabeled lines fall back to
    the bundle's file name.
    """
    if not bundled:
        return _read_whole_files(spark, paths, F.lit(True))
    parts = F.split("line", LABEL_DELIMITER, 2)
    label = F.when(
        F.size("parts") == 2,
        F.from_json(F.get("parts", 0), "file_id bigint, file_name string"),
    )
    return (
        read_lines(spark, paths)
        .withColumn("parts", parts)
        .withColumn("label", label)
        .selectExpr(
            "label.file_id",
            "coalesce(label.file_name, file_name) AS file_name",
            "if(label.file_name IS NULL, line, parts[1]) AS body",
        )
    )


def write_bundles(exports: DataFrame, folder: str) -> None:
    """Write each `body` as one line in a new folder, prefixed with a `file_id` and `file_name` label if available.

    Line breaks are replaced with tabs. JSON treats both as whitespace between values and as an error
    inside a string, so bundling does not change whether an export is valid.
    """
    line = F.coalesce("body", F.lit(""))
    for line_break in ("\r", "\n"):
        line = F.replace(line, F.lit(line_break), F.lit("\t"))
    if {"file_id", "file_name"} <= set(exports.columns):
        label = F.to_json(
            F.struct("file_id", F.coalesce("file_name", F.lit("")).alias("file_name"))
        )
        line = F.concat(label, F.lit(LABEL_DELIMITER), line)
    write_lines(exports, line, folder)


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse and explode each `body` into one row per array element, preserving the other columns.

    Adds position (1-based), county, aqi, epoch_ms, reason and content. `reason` is null for a
    valid element. An invalid one has 'invalid_county', 'invalid_aqi' or 'invalid_time', with its
    JSON as `content`. A body that is not exactly one well-formed array produces one row with reason
    'unreadable_file' and the body as `content`. An empty array produces no rows. For duplicate keys
    within an object, the last value is kept.
    """
    passthrough_cols = [name for name in exports.columns if name != "body"]
    # Only bodies rejected by the JVM parser reach the fallback parser. Bodies are never copied to element rows.
    jvm_parsed_df = exports.withColumn(
        "elements", _parse_elements(F.col("body"))
    ).selectExpr(
        *passthrough_cols, "elements", "if(elements IS NULL, body, NULL) AS refused"
    )
    fallback_elements = F.transform(
        F.arrow_udf(elements_within_limits, "array<string>")("refused"), F.parse_json
    )
    parsed_df = jvm_parsed_df.withColumn(
        "elements", F.coalesce("elements", fallback_elements)
    ).selectExpr(
        *passthrough_cols,
        "elements",
        "elements IS NOT NULL AS readable",
        "if(elements IS NULL, refused, NULL) AS unreadable_body",
    )
    exploded_df = parsed_df.selectExpr(
        *passthrough_cols,
        "readable",
        "unreadable_body",
        "posexplode(coalesce(elements, array(NULL))) AS (index, json)",
    )
    extracted_df = exploded_df.withColumn(
        "fields", F.try_variant_get("json", "$", ELEMENT_SCHEMA)
    ).withColumns(
        {
            "county": _variant_to_string("fields.GISJOIN", "STRING"),
            "aqi": _variant_to_string("fields.aqi", "STRING", "BIGINT"),
            "epoch_ms": _variant_to_string(
                "fields.epoch_time.`$numberLong`", "STRING", "BIGINT"
            ),
        }
    )
    typed_df = extracted_df.withColumns(
        {
            "aqi": parse_strict_integer(F.col("aqi"), "int"),
            "epoch_ms": parse_strict_integer(F.col("epoch_ms"), "bigint"),
        }
    )
    reason = (
        F.when(~F.col("readable"), UNREADABLE)
        .when(
            F.isnull("county") | ~is_safe_unquoted_field(F.col("county")),
            "invalid_county",
        )
        .when(F.isnull("aqi"), "invalid_aqi")
        .when(F.isnull("epoch_ms"), "invalid_time")
    )
    record = F.struct(
        F.expr("if(readable, index + 1, NULL) AS position"),
        "county",
        "aqi",
        "epoch_ms",
        "reason",
        F.expr(
            "if(reason IS NULL, NULL, coalesce(to_json(json), unreadable_body)) AS content"
        ),
    )
    # The generator blocks predicate pushdown, so downstream filters do not decode each element again.
    return typed_df.withColumn("reason", reason).select(
        *passthrough_cols, F.inline(F.array(record))
    )


def _read_whole_files(
    spark: SparkSession, paths: Paths, condition: Column
) -> DataFrame:
    text_df = scan_files(spark, paths, "text", wholetext=True)
    name_col = file_name(F.input_file_name())
    # Scans skip zero-byte files, but those are failed deliveries and must be reported.
    all_files = list_input_files(text_df).select(file_name(F.col("path")))
    non_empty_files = scan_files(spark, paths, "binaryFile")
    empty_files = all_files.join(
        non_empty_files.select(name_col), "file_name", "left_anti"
    ).withColumn("body", F.lit(""))
    return (
        text_df.where(condition)
        .select(name_col, F.col("value").alias("body"))
        .unionByName(empty_files)
    )


def _parse_elements(body: Column) -> Column:
    """Parse a body into an array of variants, or null unless it is one well-formed array within the parser's limits.

    The parser stops after the first complete value. To detect trailing content, the body is wrapped in
    an outer array with its checksum as a sentinel, and accepted only if that parses as the second element.
    """
    checksum = F.xxhash64(body)
    wrapped = F.concat(F.lit("["), body, F.lit(",["), checksum, F.lit("]]"))
    parsed = F.from_json(wrapped, "array<array<variant>>", STRICT_JSON)

    def checksum_matches(outer_array: Column) -> Column:
        return F.get(F.get(outer_array, 1), 0).try_cast("bigint") == checksum

    return F.get(F.get(F.filter(F.array(parsed), checksum_matches), 0), 0)


def _variant_to_string(field: str, *allowed_types: str) -> Column:
    """Cast a variant to string if its type is allowed, else null. An unquoted 42.0 is a DECIMAL, not a BIGINT."""
    return F.when(
        F.schema_of_variant(field).isin(*allowed_types), F.col(field).cast("string")
    )
