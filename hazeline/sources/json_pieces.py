"""Split files that each contain one JSON array into smaller arrays, reading each file in parallel.

In isolation, it is unknown whether a block of bytes starts inside a string, or at what nesting depth.
Each block is therefore summarized for both string states, and prefix sums over the file's summaries
resolve which applies. This locates the commas between top-level elements regardless of formatting.
Each block is split at its last top-level comma, and brackets are added to make both sides arrays.

A file is well-formed if and only if all its chunks are, in which case they contain its elements in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.runtime.lineage import materialize
from hazeline.sources.text_files import BYTE_ORDER_MARK

# Spark can only read byte ranges as lines. Any line separator would work, and every reading ends with this one.
SEPARATOR = "}"
EXCERPT_BYTES = 1000

_BLOCK_KEY = ["file_name", "split", "block"]
_STRUCTURE_SCHEMA = (
    "struct<depth_change: bigint, comma_depth: bigint, n_commas: bigint, tail: binary>"
)
_BLOCK_SCHEMA = (
    "file_name string, file_size bigint, split bigint, block int, data binary, size int, beginning binary, "
    f"n_quotes bigint, outside_string {_STRUCTURE_SCHEMA}, inside_string {_STRUCTURE_SCHEMA}"
)

# Lookup table of the bytes that JSON allows outside strings.
_VALID_OUTSIDE_STRING = np.isin(
    np.arange(256), list(b' \t\r\n"[]{},:+-.0123456789eEtruefalsenull')
)
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)


def split_arrays(fragments: DataFrame) -> DataFrame:
    """Build one row per chunk from the (file_name, file_size, split, value) rows of a text scan, given in scan order.

    Files must be uncompressed and read with `SEPARATOR` as the line separator. `split` is the start
    offset of the input split. The result has `file_name`, the chunk as `body`, the position of its first
    element in the file as `first_position`, and the file's first bytes as `excerpt`. The body is null if
    the file is malformed in a way that cannot be detected from the chunk alone.
    """
    raw_df = fragments.select(
        "file_name", "file_size", "split", F.col("value").cast("binary")
    )
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
    # Materialize to keep block boundaries stable, since a second scan might be split differently.
    blocks = materialize(
        raw_df.mapInArrow(partial(_summarize_blocks, schema=schema), _BLOCK_SCHEMA)
    )
    boundaries = materialize(_plan_piece_boundaries(blocks))

    def build_parts(condition: str) -> DataFrame:
        part = F.expr("opening || substring(data, 1, n_used) || closing")
        return (
            blocks.select(*_BLOCK_KEY, "data")
            .join(boundaries.where(condition), _BLOCK_KEY)
            .withColumn("part", part)
        )

    chunks = build_parts("is_whole_piece").select(
        "file_name", "first_position", "excerpt", "sound", "was_cut", "part"
    )
    if not boundaries.where("NOT is_whole_piece").isEmpty():
        # Blocks are shuffled only when an element spans several of them.
        sorted_parts = F.sort_array(F.collect_list(F.struct("split", "block", "part")))[
            "part"
        ]
        chunks = chunks.union(
            build_parts("NOT is_whole_piece")
            .groupBy(*chunks.columns[:-1])
            .agg(_concat_binary(sorted_parts))
        )
    body = F.col("part").cast("string")
    is_missing_element = F.col("was_cut") & body.rlike(r"\A\s*\[\s*\]")
    return chunks.select(
        *chunks.columns[:3],
        F.when(F.col("sound") & ~is_missing_element, body).alias("body"),
    )


def _plan_piece_boundaries(blocks: DataFrame) -> DataFrame:
    """Determine each block's chunk, the number of bytes it contributes, and the prefix and suffix to add."""
    file_window = Window.partitionBy("file_name").orderBy("split", "block")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(col_name: str) -> Column:
        return F.coalesce(
            F.sum(col_name).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        )

    structure = F.when(
        sum_preceding("n_quotes") % 2 == 0, F.col("outside_string")
    ).otherwise(F.col("inside_string"))
    has_top_level_comma = (
        sum_preceding("known.depth_change") + F.col("known.comma_depth") == 1
    )
    is_last = F.lead("block").over(file_window).isNull()
    resolved_df = blocks.withColumns(
        {"known": structure, "offset": sum_preceding("size"), "is_last": is_last}
    ).withColumn(
        "n_commas",
        F.when(
            has_top_level_comma & ~F.col("is_last"), F.col("known.n_commas")
        ).otherwise(0),
    )
    has_boundary = F.col("n_commas") > 0
    empty_bytes = F.lit(b"")
    # Sizes differ because the separator is re-appended to every line, even the last, and the reader strips any BOM.
    size_diff = F.sum("size").over(full_file_window) - F.col("file_size")
    first_blocks = F.collect_list(
        F.when(F.col("offset") < EXCERPT_BYTES, F.col("beginning"))
    ).over(full_file_window)
    stripped_bom = F.when(size_diff < 0, F.lit(BYTE_ORDER_MARK.encode())).otherwise(
        empty_bytes
    )
    first_bytes = F.concat(stripped_bom, _concat_binary(first_blocks))
    return resolved_df.select(
        *_BLOCK_KEY,
        (sum_preceding("n_commas") + 1).alias("first_position"),
        F.coalesce(
            F.lag(F.when(has_boundary, F.concat(F.lit(b"["), "known.tail"))).over(
                file_window
            ),
            empty_bytes,
        ).alias("opening"),
        F.expr(
            "size - if(n_commas > 0, length(known.tail) + 1, int(is_last)) AS n_used"
        ),
        F.when(has_boundary, F.lit(b"]")).otherwise(empty_bytes).alias("closing"),
        (
            F.lag(has_boundary, default=True).over(file_window)
            & (has_boundary | F.col("is_last"))
        ).alias("is_whole_piece"),
        F.bool_or(has_boundary).over(full_file_window).alias("was_cut"),
        (
            (size_diff == len(SEPARATOR))
            & F.bool_and(F.col("known").isNotNull()).over(full_file_window)
        ).alias("sound"),
        F.substring(first_bytes, 1, F.expr(f"int(least(file_size, {EXCERPT_BYTES}))"))
        .cast("string")
        .alias("excerpt"),
    )


def _concat_binary(parts: Column) -> Column:
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _summarize_blocks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield one summary per block, where a block is the lines of one input split within one Arrow batch."""
    block_ids = count()
    for batch in batches:
        key_changes = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file_name", "split")
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(pc.or_(*key_changes)) + 1).tolist(), len(batch)]
        ):
            (metadata,) = batch.slice(start, 1).drop_columns(["value"]).to_pylist()
            data = SEPARATOR.encode().join(
                [*batch["value"][start:stop].to_pylist(), b""]
            )
            yield pa.RecordBatch.from_pylist(
                [{**metadata, "block": next(block_ids), **_summarize_block(data)}],
                schema,
            )


def _summarize_block(data: bytes) -> dict:
    characters = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    is_quote = characters == ord('"')
    odd_quote_parity = np.logical_xor.accumulate(is_quote)
    return {
        "data": data,
        "size": len(data),
        "beginning": data[:EXCERPT_BYTES],
        "n_quotes": np.count_nonzero(is_quote),
        "outside_string": _analyze_structure(
            data, characters, np.flatnonzero(~odd_quote_parity)
        ),
        "inside_string": _analyze_structure(
            data, characters, np.flatnonzero(odd_quote_parity)
        ),
    }


def _analyze_structure(
    data: bytes, characters: np.ndarray, unquoted_offsets: np.ndarray
) -> dict | None:
    """Summarize nesting and outermost commas, or return None if `unquoted_offsets` cannot all be outside strings."""
    unquoted_chars = characters[unquoted_offsets]
    if not _VALID_OUTSIDE_STRING[unquoted_chars].all():
        return None
    depth_deltas = _DEPTH_DELTA[unquoted_chars]
    comma_indices = np.flatnonzero(unquoted_chars == ord(","))
    if not len(comma_indices):
        return {"depth_change": depth_deltas.sum()}
    depths = np.cumsum(depth_deltas)[comma_indices]
    outermost_commas = unquoted_offsets[comma_indices[depths == depths.min()]]
    tail = data[outermost_commas[-1] + 1 :]
    return {
        "depth_change": depth_deltas.sum(),
        "comma_depth": depths.min(),
        "n_commas": len(outermost_commas),
        "tail": tail,
    }
