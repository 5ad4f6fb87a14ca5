"""Quality filters with thresholds fitted to the corpus per language and source.

Fixed thresholds tuned for English prose reject German for its long words and code for its symbols.
Instead, each signal is summarized per group in a mergeable quantile sketch, and a document fails
if it falls far outside its group's interquartile range. In a group without outliers, no document
fails these thresholds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.arrays import as_binary, mix64, segment_sums
from hazeline.llm.frames import (
    with_derived_columns,
    columns_except,
    quoted,
    materialize_table,
    join_lookup,
)
from hazeline.llm.words import WordBatch, window_hashes


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two metrics. `least_spread` is an IQR floor, so low-variance groups tolerate small deviations."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    low_is_bad: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.75, low_is_bad=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.1),
)
GROUP_COLUMNS = ("lang", "source")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maximum relative error of a sketch's quantile estimates.
RELATIVE_ERROR = 0.01

_BIN_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_NEAR_ZERO = 1e-9
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint"


def compute_quality_metrics(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add quality metrics computed over the full `text`, and a `base_failed` flag.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (non-blank
    lines), `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words covered by a
    repeated trigram). The base rules reject texts that are too short or mostly repetition, regardless
    of language. Null or empty text scores zero on every metric and fails the base rules.
    """
    metrics = with_derived_columns(
        docs, "text", _compute_text_metrics, _METRICS_SCHEMA, keep_text
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build quantile sketches of documents that pass the base rules, as (lang, source, signal, bin, n) rows.

    Uses DDSketch (Masson et al., 2019), a histogram with geometrically growing bins. Sketches merge
    exactly by summing counts, so sketches from multiple crawls can be unioned, and thresholds are
    independent of partitioning and row order.
    """

    def bin_signal(signal: QualitySignal) -> Column:
        index = F.ceil(
            F.log(F.greatest(signal.value, F.lit(_NEAR_ZERO))) / math.log(_BIN_RATIO)
        )
        return F.struct(F.lit(signal.name).alias("signal"), index.alias("bin"))

    bins = metrics.where("NOT base_failed").select(
        *GROUP_COLUMNS, F.inline(F.array(*map(bin_signal, SIGNALS)))
    )
    return bins.groupBy(*GROUP_COLUMNS, "signal", "bin").agg(F.count("*").alias("n"))


def fit_thresholds(
    sketches: DataFrame, reach: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return one row per language and source, with `min_NAME` and `max_NAME` thresholds for each signal.

    Thresholds lie `reach` interquartile ranges (IQRs) beyond the quartiles. Groups with fewer than
    `min_documents` fall back to the language-level sketch, or to the corpus-level sketch if that is also too small.
    """
    sketches = materialize_table(sketches)
    group_stats, lang_stats, corpus_stats = (
        _estimate_quartiles(sketches, GROUP_COLUMNS[:n]).alias(name)
        for n, name in ((2, "g"), (1, "l"), (0, "c"))
    )
    joined_stats = group_stats.join(
        lang_stats, F.expr("g.lang <=> l.lang AND g.signal = l.signal")
    )
    # Corpus-level stats have one row per signal, so they are safe to broadcast.
    joined_stats = joined_stats.join(
        F.broadcast(corpus_stats), F.expr("g.signal = c.signal")
    )
    candidates = (
        F.when(F.col(f"{level}.n") >= min_documents, F.col(f"{level}.quartiles"))
        for level in "gl"
    )
    quartiles = joined_stats.select(
        "g.lang",
        "g.source",
        "g.signal",
        F.coalesce(*candidates, "c.quartiles").alias("q"),
    )
    threshold_columns = []
    for signal in SIGNALS:
        margin = reach * F.greatest(
            F.expr("q.upper - q.lower"), F.lit(signal.least_spread)
        )
        lower_bound = F.col("q.lower") - margin if signal.low_is_bad else F.lit(0.0)
        for side, bound in (("min", lower_bound), ("max", F.col("q.upper") + margin)):
            threshold_columns.append(
                F.max(F.when(F.col("signal") == signal.name, bound)).alias(
                    f"{side}_{signal.name}"
                )
            )
    return quartiles.groupBy(*GROUP_COLUMNS).agg(*threshold_columns)


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `outliers` (names of the signals outside the group's thresholds) and a `kept` flag.

    A null language or source forms its own group. Thresholds are inclusive, and groups without
    thresholds have no outliers. Duplicate rows get the same result.
    """
    signal_columns = (signal.value.alias(signal.name) for signal in SIGNALS)
    rows = metrics.drop("outliers", "kept").select(
        F.struct("*").alias("row"), *GROUP_COLUMNS, *signal_columns
    )
    outlier_names = (
        F.when(F.expr(f"{s.name} NOT BETWEEN min_{s.name} AND max_{s.name}"), s.name)
        for s in SIGNALS
    )
    flagged_docs = join_lookup(rows, thresholds, GROUP_COLUMNS).select(
        "row.*", F.array_compact(F.array(*outlier_names)).alias("outliers")
    )
    return flagged_docs.withColumn(
        "kept", F.expr("NOT base_failed AND size(outliers) = 0")
    )


def filter_by_quality(docs: DataFrame) -> DataFrame:
    """Fit quality thresholds to `docs` and return the passing rows unchanged. Empty input returns no rows.

    Metrics are computed twice, once to fit and once to filter, to avoid shuffling the text.
    """
    thresholds = fit_thresholds(
        sketch_signals(
            compute_quality_metrics(
                docs.select(*GROUP_COLUMNS, "text"), keep_text=False
            )
        )
    )
    rows = docs.select(
        F.struct(*columns_except(docs, "text")).alias("carried"), *GROUP_COLUMNS, "text"
    )
    passing_docs = (
        apply_thresholds(compute_quality_metrics(rows), thresholds)
        .where("kept")
        .select("carried.*", "text")
    )
    return passing_docs.select(*map(quoted, docs.columns))


def _estimate_quartiles(sketches: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge sketches by `group_columns` and estimate the lower and upper quartiles of each signal."""
    merged = sketches.groupBy(*group_columns, "signal", "bin").agg(
        F.sum("n").alias("n")
    )
    window = Window.partitionBy(*group_columns, "signal")
    cdf = merged.withColumn(
        "share", F.sum("n").over(window.orderBy("bin")) / F.sum("n").over(window)
    )
    bin_value = F.pow(F.lit(_BIN_RATIO), "bin") * 2 / (1 + _BIN_RATIO)
    lower, upper = (
        F.min(F.when(F.col("share") >= quantile, bin_value))
        for quantile in (0.25, 0.75)
    )
    quartiles = F.struct(lower.alias("lower"), upper.alias("upper")).alias("quartiles")
    return cdf.groupBy(*group_columns, "signal").agg(F.sum("n").alias("n"), quartiles)


def _compute_text_metrics(texts: pa.Array) -> dict[str, object]:
    words = WordBatch(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))

    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in as_binary(texts).to_pylist()
    ]
    continuation_bytes = count_bytes(words.data & 0xC0 == 0x80)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": count_bytes(
            np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
        ),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": segment_sums(
            words.covered(_find_repeated_windows(words), REPEAT_WINDOW), words.offsets
        ),
    }


def _find_repeated_windows(words: WordBatch) -> np.ndarray:
    """Return the starting word indices of windows that occur more than once within the same text."""
    starts, text_indices = words.windows(REPEAT_WINDOW)
    keys = window_hashes(words.hashes(), REPEAT_WINDOW)[starts] + mix64(
        text_indices.view(np.uint64)
    )
    order = np.argsort(keys)
    same_as_next = np.flatnonzero(np.diff(keys[order]) == 0)
    return starts[order[np.concatenate([same_as_next, same_as_next + 1])]]
