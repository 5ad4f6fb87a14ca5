"""Tests comparing approximate aggregations and samples with exact counts."""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazeline.analyses.summaries import sample_readings
from hazeline.analyses.words import frequent_words
from hazeline.operators import sampling
from hazeline.plans import quality
from hazeline.runtime.settings import default_settings
from tests.support import row_multiset, load_pandas_readings, query_cases, rows


@query_cases("approx_monitoring_coverage")
def test_coverage_estimates_are_within_five_percent(tables, result):
    readings = load_pandas_readings(tables)
    readings_by_period = {"all": readings}
    for date_format in ("%Y", "%Y-%m"):
        readings_by_period.update(
            iter(readings.groupby(readings["day"].dt.strftime(date_format)))
        )
    estimates = list(result.to_pandas().itertuples())
    assert sorted(row.period for row in estimates) == sorted(readings_by_period)
    for row in estimates:
        period_df = readings_by_period[row.period]
        assert row.n_readings == len(period_df)
        assert (
            1
            <= row.n_counties
            == pytest.approx(period_df["county"].nunique(), rel=0.05)
        )
        assert (
            1
            <= row.n_county_days
            == pytest.approx(
                len(period_df.drop_duplicates(["county", "day"])), rel=0.05
            )
        )


@query_cases("approx_frequent_words")
def test_includes_all_frequent_words_and_excludes_rare_words(tables, result):
    texts = pd.read_parquet(f"{tables}/documents.parquet")["text"].dropna()
    exact_counts = Counter(
        word for text in texts for word in re.split("[ \t\n\r\f]", text) if word
    )
    n_tokens = exact_counts.total()
    estimates = list(result.to_pandas().itertuples())
    assert {word for word, n in exact_counts.items() if n >= 0.001 * n_tokens} <= {
        row.word for row in estimates
    }
    for row in estimates:
        assert row.n_tokens == n_tokens
        assert (
            exact_counts[row.word]
            >= 0.0005 * n_tokens
            >= abs(row.n - exact_counts[row.word])
        )


def test_finds_frequent_word_in_high_cardinality_input(spark):
    text = (
        F.when(F.col("id") % 1000 == 0, "smog")
        .when(F.col("id") % 2100 == 1, "haze")
        .otherwise(F.hex("id"))
    )
    assert [
        row.word
        for row in frequent_words(
            spark.range(10**6).select(text.alias("text"))
        ).collect()
    ] == ["smog"]


@query_cases("stratified_reading_sample")
def test_sample_fills_every_stratum_without_bias(tables, result):
    readings = load_pandas_readings(tables)
    readings["year"] = readings["day"].dt.year
    stratum_cols = ["county", "year"]
    reading_cols = ["county", "year", "aqi", "epoch_ms"]
    sample = result.to_pandas()

    sizes = readings.groupby(stratum_cols).size()
    sample_groups = sample.groupby(stratum_cols)
    assert sample_groups.size().to_dict() == sizes.clip(upper=20).to_dict()
    assert (
        sample_groups["n_readings"].max().to_dict()
        == sizes.to_dict()
        == pytest.approx(sample_groups["weight"].sum().to_dict())
    )
    assert row_multiset(sample[reading_cols].itertuples(index=False)) <= row_multiset(
        readings[reading_cols].itertuples(index=False)
    )
    for column in ("aqi", "epoch_ms"):
        values = readings.groupby(stratum_cols)[column]
        percentiles = readings.assign(
            share=(values.rank() - 0.5) / values.transform("size")
        ).drop_duplicates(reading_cols)
        assert sample.merge(percentiles, on=reading_cols)[
            "share"
        ].mean() == pytest.approx(0.5, abs=2 / math.sqrt(len(sample)))


def test_sample_depends_on_seed_but_not_on_partitioning(spark, small_tables):
    baseline = row_multiset(quality.stratified_reading_sample(spark, small_tables))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert (
            row_multiset(quality.stratified_reading_sample(spark, small_tables))
            == baseline
        )
    readings = spark.range(1000).selectExpr(
        "'A' AS county", "int(id) AS aqi", "0L AS epoch_ms", "id AS row_id"
    )
    assert row_multiset(sample_readings(readings.repartition(5))) == row_multiset(
        sample_readings(readings)
    )
    assert row_multiset(sample_readings(readings, seed=1)) != row_multiset(
        sample_readings(readings)
    )


def test_prefiltering_large_strata_does_not_change_sample(spark, monkeypatch):
    readings = spark.range(50_000).selectExpr(
        "length(bin(id)) AS county", "0 AS aqi", "id AS epoch_ms", "id AS row_id"
    )
    prefiltered_sample = row_multiset(sample_readings(readings))
    monkeypatch.setattr(sampling, "MAX_THINNED_STRATA", 0)
    assert row_multiset(sample_readings(readings)) == prefiltered_sample


def test_duplicate_readings_are_sampled_independently(spark):
    readings = spark.range(30_000).selectExpr(
        "string(id DIV 300) AS county",
        "int(if(id % 3 = 0, 0, id)) AS aqi",
        "0L AS epoch_ms",
        "id AS row_id",
    )
    [(duplicate_fraction,)] = rows(
        sample_readings(readings).agg(F.avg((F.col("aqi") == 0).cast("int")))
    )
    assert duplicate_fraction == pytest.approx(1 / 3, abs=0.04)
