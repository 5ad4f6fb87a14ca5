"""Language identification by selecting the character n-gram model with the lowest cross-entropy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.arrays import as_binary, bounded_slices, segment_sums
from hazeline.llm.frames import (
    with_derived_columns,
    slice_batches,
    materialize_table,
    join_lookup,
)
from hazeline.llm.kneser_ney import MAX_ORDER, KneserNeyModel, character_ngrams

UNDETERMINED = "und"

# One in this many labelled texts is held out from the initial models and used for calibration.
CALIBRATION_FOLDS = 16

_SHARPNESS_GRID = tuple(2.0**power for power in np.arange(-4, 3.5, 0.5).tolist())
_SLICE_BYTES = 2 << 20
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, bits_per_char double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, ordered by language name, and their calibration parameters.

    `ceilings` holds each language's rejection threshold in bits per character. `sharpness` is the
    inverse temperature used to convert cross-entropy differences into probabilities.
    """

    languages: tuple[str, ...]
    models: tuple[KneserNeyModel, ...]
    order: int
    ceilings: tuple[float, ...] = ()
    sharpness: float = 1.0

    def predict(self, docs: DataFrame, keep_text: bool = True) -> DataFrame:
        """Add language prediction columns based solely on each row's full `text`.

        `lang_pred` is the language with the lowest cross-entropy, `bits_per_char`, with ties broken by
        name order. `score` is its calibrated probability among the known languages. `rejected` is true
        if the cross-entropy exceeds that language's rejection threshold or the score is below 0.5.
        If the text is null or has no letters, or no languages were trained, the result is `und` and
        rejected, with score 0. Identical texts get identical results, and empty input produces no rows.
        """
        return with_derived_columns(
            docs,
            "text",
            self._predict_texts,
            _PREDICTION_SCHEMA,
            keep_text,
            _SLICE_BYTES,
        )

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each model, and its character count."""
        ngrams, offsets = character_ngrams(as_binary(texts).to_pylist(), self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        bits = [
            segment_sums(model.bits(unique_ngrams)[indices], offsets, np.float64)
            for model in self.models
        ]
        lengths = np.diff(offsets)
        return np.column_stack(bits) / lengths[:, None], lengths

    def _predict_texts(self, texts: pa.Array) -> dict[str, object]:
        if not self.languages:
            undetermined = {
                "lang_pred": UNDETERMINED,
                "score": 0.0,
                "bits_per_char": None,
                "rejected": True,
            }
            return {name: [value] * len(texts) for name, value in undetermined.items()}
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        entropies, lengths = self.cross_entropies(texts)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        score = (
            np.exp(_log_posteriors(entropies, lengths, self.sharpness).max(axis=1))
            * has_letter
        )
        return {
            "lang_pred": np.where(
                has_letter, np.array(self.languages, object)[best_idx], UNDETERMINED
            ),
            "score": score,
            "bits_per_char": pa.array(min_entropy, mask=~has_letter),
            "rejected": (score < 0.5)
            | (min_entropy > np.array(self.ceilings)[best_idx]),
        }


def train_identifier(
    labelled_df: DataFrame,
    order: int = MAX_ORDER,
    false_rejections: float = 0.01,
    max_grams: int = 2_000_000,
) -> LanguageIdentifier:
    """Train a language identifier on the full `text` of all rows with non-null `text` and `lang`.

    All n-grams are counted, then each language keeps its most frequent ones, up to an equal share of
    `max_grams`. This bounds the identifier's size, at about 25 bytes per n-gram, regardless of corpus
    size. Rejection thresholds are set so that a fraction `false_rejections` of each language's unseen
    texts exceeds them. A language too small to have holdout texts gets no threshold.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order lies between 1 and {MAX_ORDER}")
    # Assign folds by text hash so duplicates of a holdout text cannot leak into the training split.
    is_holdout = (F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0).alias(
        "held_back"
    )
    examples = (
        labelled_df.select("lang", "text", is_holdout)
        .toDF("lang", "text", "held_back")
        .dropna()
    )
    counts = materialize_table(_count_ngrams(examples, order))
    languages = sorted(
        row.lang
        for row in counts.select("lang").distinct().limit(max_grams + 1).collect()
    )
    if len(languages) > max_grams:
        raise ValueError("there are more languages than max_grams")
    if not languages:
        return LanguageIdentifier((), (), order)
    initial_models = _fit_models(
        counts.where("NOT held_back"), languages, order, max_grams
    )
    initial_identifier = LanguageIdentifier(tuple(languages), initial_models, order)
    thresholds, sharpness = _calibrate(
        initial_identifier, examples.where("held_back"), false_rejections
    )
    models = _fit_models(counts, languages, order, max_grams)
    return LanguageIdentifier(
        initial_identifier.languages, models, order, thresholds, sharpness
    )


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {
                    "lang": batch["lang"],
                    "held_back": batch["held_back"],
                    "row": np.arange(len(batch)),
                }
            )
            groups = indexed.group_by(
                ["lang", "held_back"], use_threads=False
            ).aggregate([("row", "list")])
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for lang, is_holdout, members in zip(
                groups["lang"], groups["held_back"], groups["row_list"], strict=True
            ):
                row_idx = members.values.to_numpy()
                for chunk in bounded_slices(sizes[row_idx], _SLICE_BYTES):
                    ngrams, _ = character_ngrams(
                        as_binary(batch["text"].take(row_idx[chunk])).to_pylist(), order
                    )
                    ngrams, n = np.unique(ngrams, return_counts=True)
                    key_cols = {
                        "lang": pa.repeat(lang, len(n)),
                        "held_back": pa.repeat(is_holdout, len(n)),
                    }
                    yield pa.record_batch(
                        key_cols | {"gram": ngrams.view(np.int64), "n": n}
                    )

    partial_counts = examples.mapInArrow(
        count_batches, "lang string, held_back boolean, gram bigint, n bigint"
    )
    return partial_counts.groupBy("lang", "held_back", "gram").agg(
        F.sum("n").alias("n")
    )


def _fit_models(
    counts: DataFrame, languages: list[str], order: int, max_grams: int
) -> tuple[KneserNeyModel, ...]:
    """Fit each language on its top n-grams, using a count histogram cutoff so no task sorts a whole language."""
    tie_break = F.pmod(F.xxhash64("gram"), F.lit(1024)) / 1024
    totals = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("standing", F.col("n") + tie_break)
    )
    histogram = totals.groupBy("lang", "standing").count()
    cum_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("standing"))
    )
    within_budget = histogram.withColumn("n_above", cum_count).where(
        F.col("n_above") <= max_grams // len(languages)
    )
    cutoffs = within_budget.groupBy("lang").agg(F.min("standing").alias("cutoff"))
    top_k = (
        join_lookup(totals, cutoffs, ["lang"])
        .where("standing >= cutoff")
        .select("lang", "gram", "n")
        .toArrow()
    )
    by_lang = (
        top_k.filter(pc.equal(top_k["lang"], language)) for language in languages
    )
    return tuple(
        KneserNeyModel(
            tbl["gram"].to_numpy().view(np.uint64), tbl["n"].to_numpy(), order
        )
        for tbl in by_lang
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, false_rejections: float
) -> tuple[tuple, float]:
    """Use holdout texts to find per-language rejection thresholds and the sharpness that minimizes log loss."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            entropies, lengths = identifier.cross_entropies(batch["text"])
            labels = pc.index_in(
                batch["lang"], pa.array(identifier.languages)
            ).to_numpy()
            label_idx = np.arange(len(labels)), labels
            losses = [
                -_log_posteriors(entropies, lengths, sharpness)[label_idx]
                for sharpness in _SHARPNESS_GRID
            ]
            yield pa.record_batch(
                [labels, entropies[label_idx], *losses],
                ["language", "bits", *loss_cols],
            )

    loss_cols = [f"loss_{i}" for i in range(len(_SHARPNESS_GRID))]
    schema = ", ".join(
        ["language int", *(f"{name} double" for name in ["bits", *loss_cols])]
    )
    scored_df = holdout_df.mapInArrow(score_batches, schema)
    # Round up to hundredths of a bit so the exact percentile needs only a small table of counts.
    threshold = F.percentile(F.ceil(100 * F.col("bits")), 1 - false_rejections) / 100
    total_losses = F.array(*map(F.sum, loss_cols))
    stats = (
        scored_df.groupBy("language")
        .agg(threshold.alias("ceiling"), total_losses.alias("losses"))
        .collect()
    )
    thresholds = {r.language: r.ceiling for r in stats}
    sharpness = (
        _SHARPNESS_GRID[np.argmin(np.sum([r.losses for r in stats], axis=0))]
        if stats
        else identifier.sharpness
    )
    return (
        tuple(
            thresholds.get(index, np.inf) for index in range(len(identifier.languages))
        ),
        sharpness,
    )


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return log posteriors over languages. Logits scale with sqrt(length) as characters are highly correlated."""
    logits = (
        -sharpness
        * np.sqrt(lengths)[:, None]
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
