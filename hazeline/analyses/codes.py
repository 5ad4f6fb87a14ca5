"""Entity resolution for misspelled and retired county codes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.ranking import top_k
from hazeline.runtime.lineage import materialize


def resolve_county_codes(
    lines: DataFrame,
    readings: DataFrame,
    counties: DataFrame,
    min_score: int = 5,
    min_score_ratio: int = 2,
) -> DataFrame:
    """Return (code, county, basis) for each code in `lines` that is missing from `counties`.

    `lines` has the schema (code, file_name, epoch_ms, aqi). `basis` is the first rule that applies:

    - 'spelling': exactly one county matches the code, ignoring ASCII case and surrounding spaces and quotes.
    - 'series': the code matches the time series of a known county that appears in the same file. That
      county's readings contain at least `min_score` of the code's distinct (timestamp, value) pairs, and
      more than `min_score_ratio` times as many as any other candidate's. This rule skips the empty code.
    - 'unresolved': the code maps to itself.
    """
    known_codes = counties.select(
        F.col("county").alias("code"), F.lit(True).alias("known")
    )
    code_files = materialize(
        lines.select("code", "file_name").distinct().join(known_codes, "code", "left")
    )
    unknown = code_files.where("known IS NULL").select("code", "file_name")
    lookup = counties.groupBy(_normalize_code("county")).agg(
        F.min("county").alias("by_spelling"), F.count("*").alias("n")
    )
    by_spelling = materialize(
        unknown.select("*", _normalize_code("code")).join(
            lookup.where("n = 1"), "plain", "left"
        )
    )

    unmatched_codes = by_spelling.where("by_spelling IS NULL AND code <> ''")
    county_files = code_files.where("known").selectExpr("code AS county", "file_name")
    candidates = (
        unmatched_codes.join(county_files, "file_name")
        .select("code", "county")
        .distinct()
    )
    by_series = _select_confident_matches(
        _scores(materialize(candidates), lines, readings), min_score, min_score_ratio
    )
    basis = F.when(F.isnotnull("by_spelling"), "spelling").when(
        F.isnotnull("by_series"), "series"
    )
    match_results = (
        by_spelling.select("code", "by_spelling")
        .distinct()
        .join(by_series, "code", "left")
    )
    county = F.coalesce("by_spelling", "by_series", "code")
    return match_results.select(
        "code", county.alias("county"), basis.otherwise("unresolved").alias("basis")
    )


def _normalize_code(col_name: str) -> Column:
    return F.translate(
        F.btrim(col_name, F.lit(' "')), string.ascii_lowercase, string.ascii_uppercase
    ).alias("plain")


def _scores(candidates: DataFrame, lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the distinct (timestamp, value) pairs that each code shares with each of its candidate counties.

    Readings from non-candidate counties are filtered out first.
    """
    code_readings = (
        lines.join(candidates, "code", "left_semi")
        .select("code", "epoch_ms", "aqi")
        .distinct()
    )
    county_readings = (
        readings.join(candidates, "county", "left_semi")
        .select("county", "epoch_ms", "aqi")
        .distinct()
    )
    matches = code_readings.join(candidates, "code").join(
        county_readings, ["county", "epoch_ms", "aqi"], "left_semi"
    )
    return matches.groupBy("code", "county").agg(F.count("*").alias("score"))


def _select_confident_matches(
    scores: DataFrame, min_score: int, min_score_ratio: int
) -> DataFrame:
    top_two = top_k(scores, [F.desc("score"), F.asc("county")], 2, by=["code"]).groupBy(
        "code"
    )
    best_score = F.max("score")
    second_score = F.sum("score") - F.max("score")
    is_confident = (best_score >= min_score) & (
        best_score > min_score_ratio * second_score
    )
    return top_two.agg(
        F.when(is_confident, F.max_by("county", "score")).alias("by_series")
    )
