"""DataFrame helpers shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.llm.arrays import bounded_slices
from hazeline.runtime.lineage import materialize
from hazeline.runtime.settings import default_settings

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

# Maximum size of a lookup table to broadcast.
MAX_BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in shared storage and have Spark clean up the upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns of `df` except `names`, matched case-insensitively."""
    return [df[quoted(name)] for name in df.drop(*names).columns]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most `limit` text bytes or array items in `column`. Oversized rows get their own slice."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for chunk in bounded_slices(
            length_fn(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[chunk]


def with_derived_columns(
    df: DataFrame,
    source_col: str,
    compute: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
    keep_source: bool = True,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to size-limited slices of a text or array column."""
    derived_schema = arrow_schema(schema)
    other_cols = columns_except(df, *derived_schema.names, source_col)
    # Use positional column names inside the task to avoid name collisions.
    input_df = df.select(*other_cols, source_col).toDF(
        *(f"_{i}" for i in range(len(other_cols) + 1))
    )
    source_alias = input_df.columns[-1]
    passthrough_schema = input_df.schema[: len(other_cols) + keep_source]
    output_names = [*passthrough_schema.names, *derived_schema.names]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, source_alias, limit):
            derived_values = compute(batch[source_alias])
            new_columns = [
                pa.array(derived_values[field.name], field.type)
                for field in derived_schema
            ]
            yield pa.record_batch(
                batch.columns[: len(passthrough_schema)] + new_columns, output_names
            )

    result_df = input_df.mapInArrow(
        transform_batches,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )
    return result_df.toDF(
        *df.select(*other_cols, source_col).columns[: len(passthrough_schema)],
        *derived_schema.names,
    )


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null-safe left join to a lookup table with one row per key and fixed-width value columns.

    The lookup table's size is estimated first. A small table is broadcast to avoid shuffling `df`.
    Otherwise both sides are shuffled, and Spark splits any skewed partitions.
    """
    lookup_df = materialize_table(lookup_df)
    key_bytes = sum(
        (
            F.coalesce(F.octet_length(F.col(key).cast("string")), F.lit(0))
            for key in keys
        ),
        F.lit(0),
    )
    estimated_bytes = (
        lookup_df.agg(F.sum(key_bytes + 16 * len(lookup_df.columns))).first()[0] or 0
    )
    right_df = (
        F.broadcast(lookup_df) if estimated_bytes <= MAX_BROADCAST_BYTES else lookup_df
    )
    value_cols = lookup_df.drop(*keys).columns
    joined_df = df.join(
        right_df, [df[key].eqNullSafe(right_df[key]) for key in keys], "left"
    )
    return joined_df.select(
        *columns_except(df, *value_cols), *(right_df[name] for name in value_cols)
    )


def interval_index(value: Column, starts: Sequence[float]) -> Column:
    """Binary search ascending `starts` for the index of the last entry <= `value`, or 0 if there is none."""
    bounds = F.lit(list(starts))
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(1, len(starts).bit_length())))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= value, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)


def link_to_min_doc_id(df: DataFrame, key: str) -> DataFrame:
    """Return (src, dst) edges from each `doc_id` to the minimum `doc_id` with the same non-null key.

    A group of n documents produces n - 1 edges. The minimum ids are materialized before being joined
    back, because Spark cannot otherwise split the skewed partition of a very large group.
    """
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("dst"), F.max("doc_id").alias("last")
    )
    min_ids = materialize_table(groups.where("dst < last").drop("last"))
    return (
        df.select(key, F.col("doc_id").alias("src"))
        .join(min_ids, key)
        .where("src <> dst")
        .drop(key)
    )
