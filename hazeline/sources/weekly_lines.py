"""Read and write weekly means as headerless, unquoted text, in the two layouts used by downstream teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.text import format_csv_line, leading_fields, format_week
from hazeline.sources.text_files import Paths, read_lines, write_lines

COLUMN_TYPES = {"county": "string", "year": "int", "week": "int", "mean_aqi": "double"}

# Field order for each layout.
LAYOUTS = {
    "county_first": ("county", "week", "year", "mean_aqi"),
    "year_first": ("year", "week", "county", "mean_aqi"),
}


def write_weekly_means(weekly_df: DataFrame, folder: str, layout: str) -> None:
    """Write weekly means with a two-digit week and the mean at full round-trip precision."""
    fields = [
        format_week(F.col(name)) if name == "week" else F.col(name)
        for name in LAYOUTS[layout]
    ]
    write_lines(weekly_df, format_csv_line(*fields), folder)


def read_weekly_means(spark: SparkSession, paths: Paths, layout: str) -> DataFrame:
    """Read weekly means as (county, year, week, mean_aqi). Empty and padded county codes are preserved."""
    field_names = LAYOUTS[layout]
    split_df = read_lines(spark, paths).select(
        leading_fields("line", len(field_names)).alias("fields")
    )
    return split_df.select(
        *(
            F.get("fields", field_names.index(name)).cast(data_type).alias(name)
            for name, data_type in COLUMN_TYPES.items()
        )
    )
