"""Helpers for building test inputs and inspecting results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from hazeline.runtime.settings import default_settings
from hazeline.sources.tables import SCHEMAS, table_path
from hazeline.sources.versions import current_folder

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
}

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def to_epoch_ms(iso_time: str) -> int:
    """Convert an ISO-formatted UTC date or timestamp to epoch milliseconds."""
    return (datetime.fromisoformat(iso_time) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


def make_arrow_table(schema: str, data: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or the name of an input table."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in data], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, data))


def make_dated_readings(
    spark: SparkSession, data: Iterable[tuple[str, int, str]]
) -> DataFrame:
    """Build a readings DataFrame from (county, aqi, ISO timestamp) rows."""
    return make_df(
        spark,
        "readings",
        [(county, aqi, to_epoch_ms(iso_time)) for county, aqi, iso_time in data],
    )


def make_message(
    message_id: int,
    county: str | None,
    epoch_ms: int,
    aqi: int | None,
    received_ms: int = 0,
) -> tuple:
    """Build a feed row. A null `aqi` marks the message as a withdrawal (tombstone)."""
    return message_id, county, aqi, epoch_ms, aqi is None, received_ms


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def row_multiset(data: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-insensitive comparison."""
    return Counter(rows(data) if isinstance(data, DataFrame) else data)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncating its filters."""
    explain_settings = default_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    )
    with explain_settings, redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def query_cases(
    name: str, inputs: Iterable[str] = ("medium_tables", "odd_tables")
) -> pytest.MarkDecorator:
    """Parametrize a test's `result` and `tables` fixtures to run the named query on each input dataset."""
    return pytest.mark.parametrize(
        ("name", "inputs"),
        [pytest.param(name, dataset, id=dataset) for dataset in inputs],
    )


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')"
            )
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].is_null() == expected[name].is_null()
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-10, err_msg=name
        )


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_output_lines(
    spark: SparkSession, output: str, name: str = "report"
) -> list[str]:
    """Read the lines of a job's current text output directly from disk, in file name order."""
    part_files = sorted(Path(current_folder(spark, output, name)).glob("part-*"))
    return "".join(part.read_bytes().decode() for part in part_files).split("\n")[:-1]


def read_output_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    return spark.read.parquet(current_folder(spark, output, name))


def load_pandas_readings(tables_dir: str) -> pd.DataFrame:
    """Load readings for brute-force checks, dropping rows with nulls and adding `day` and `week_start` (Sunday)."""
    readings = (
        pd.read_parquet(f"{tables_dir}/readings.parquet")
        .dropna()
        .astype({"aqi": "int64", "epoch_ms": "int64"})
    )
    day = pd.to_datetime(readings["epoch_ms"], unit="ms").dt.floor("D")
    return readings.assign(
        day=day,
        week_start=(
            day - pd.to_timedelta((day.dt.dayofweek + 1) % 7, unit="D")
        ).dt.date,
    )
