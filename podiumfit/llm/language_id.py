"""Language identification by lowest per-character cross-entropy across character n-gram models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, pmod, xxhash64

from podiumfit.errors import ConfigurationError
from podiumfit.functions.names import column
from podiumfit.llm.batches import (
    EncodedWords,
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    map_texts,
    segment_sums,
    text_slices,
)
from podiumfit.llm.expressions import expand_struct
from podiumfit.llm.kneser_ney import CharacterModel, CharacterNgrams
from podiumfit.sources.inline import inline_table
from podiumfit.sources.workspace import materialize

UNDETERMINED = "und"
ORDER = 4
DOCS_PER_LANGUAGE = 4000
MAX_NGRAMS_PER_LANGUAGE = 100_000
MAX_LANGUAGES = 500
FALSE_REJECTION_RATE = 0.002

_CALIBRATION_ONE_IN = 5
_SHARPNESS_GRID = np.geomspace(0.05, 5, 41)
_NOISE_DEVIATIONS = 3
_WITHIN_ONE_DEVIATION = 0.68


def _cross_entropies(
    models: Sequence[CharacterModel], order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per character under each model, and its character count (0 if it has no letters)."""
    words = EncodedWords.of(texts)
    ngrams = CharacterNgrams.of(words.vocabulary, order)
    lengths = words.totals(np.diff(ngrams.offsets)) * (
        words.totals(ngrams.n_letters) > 0
    )
    bits = np.zeros((len(texts), len(models)))
    for model_idx, model in enumerate(models):
        bits[:, model_idx] = words.totals(
            segment_sums(model.bits(ngrams.grams)[ngrams.codes], ngrams.offsets)
        )
    return bits / np.maximum(lengths, 1)[:, None], lengths


@dataclass(frozen=True)
class Calibration:
    """Per-language rejection thresholds and confidence scaling.

    A text of ``n`` characters is rejected if its cross-entropy exceeds ``limit + noise / sqrt(n)`` bits per character.
    """

    limits: np.ndarray
    noise: np.ndarray
    sharpness: float

    @classmethod
    def fit(
        cls,
        labels: np.ndarray,
        entropies: np.ndarray,
        lengths: np.ndarray,
        rejection_rate: float,
    ) -> Calibration:
        """Fit on held-out texts, using texts in the other languages as a proxy for unknown languages.

        Each threshold is the midpoint of the median in-language and out-of-language cross-entropies, raised if it
        would reject more than ``rejection_rate`` of in-language texts. A language with no held-out texts never rejects.
        """
        limits = np.full(entropies.shape[1], np.inf)
        noise = np.zeros(entropies.shape[1])
        for language, bits in enumerate(entropies.T):
            if (
                is_true_positive := (labels == language)
                & (entropies.argmin(axis=1) == language)
            ).any():
                median_bits = np.median(bits[is_true_positive])
                other_lang_bits = bits[labels != language]
                midpoint = (
                    (median_bits + np.median(other_lang_bits)) / 2
                    if len(other_lang_bits)
                    else 1.5 * median_bits
                )
                limits[language] = max(
                    midpoint, np.quantile(bits[is_true_positive], 1 - rejection_rate)
                )
                deviations = np.abs(bits[is_true_positive] - median_bits) * np.sqrt(
                    lengths[is_true_positive]
                )
                noise[language] = _NOISE_DEVIATIONS * np.quantile(
                    deviations, _WITHIN_ONE_DEVIATION
                )

        def log_loss(calibration: Calibration) -> float:
            """Compute log loss with Platt's smoothed targets, which avoid overconfidence on an error-free sample."""
            predictions, scores, _ = calibration.judge(entropies, lengths)
            eps = 1 / (len(labels) + 2)
            targets = np.where(predictions == labels, 1 - eps, eps)
            scores = scores.clip(eps / 10, 1 - eps / 10)
            return -(targets * np.log(scores) + (1 - targets) * np.log1p(-scores)).sum()

        candidates = [cls(limits, noise, sharpness) for sharpness in _SHARPNESS_GRID]
        return min(candidates, key=log_loss) if len(labels) else cls(limits, noise, 1.0)

    def judge(
        self, entropies: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language index, confidence, and whether it exceeds the rejection threshold.

        The threshold enters the softmax as an extra class representing all unknown languages. Logits scale with the
        square root of the text length because the characters of a text are strongly correlated.
        """
        predictions = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        limits = self.limits[predictions] + self.noise[predictions] / np.sqrt(lengths)
        margins = (
            np.column_stack([entropies, limits]) - min_entropy[:, None]
        ) * np.sqrt(lengths)[:, None]
        return (
            predictions,
            1 / np.exp(-self.sharpness * margins).sum(axis=1),
            min_entropy > limits,
        )


def _predict_languages(
    languages: Sequence[str],
    models: Sequence[CharacterModel],
    order: int,
    calibration: Calibration,
    texts: pa.Array,
) -> pa.Array:
    predictions = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    rejected = np.ones(len(texts), bool)
    if models:
        entropies, lengths = _cross_entropies(models, order, texts)
        has_letters = lengths > 0
        predictions[has_letters], scores[has_letters], rejected[has_letters] = (
            calibration.judge(entropies[has_letters], lengths[has_letters])
        )
    names = pa.array([UNDETERMINED, *languages]).take(predictions + 1)
    return pa.StructArray.from_arrays(
        [names, scores, rejected], ["lang_pred", "score", "rejected"]
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A calibrated language classifier with one character model for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    order: int
    calibration: Calibration

    def verdict(self, text: Column) -> Column:
        """Classify the full text and return a ``(lang_pred, score, rejected)`` struct.

        ``lang_pred`` is the best-matching known language, with ties broken by sort order, and ``score`` is the
        probability that it is correct. ``rejected`` is true if even that match exceeds its rejection threshold. Null
        texts and texts without letters are rejected as ``und`` with score 0, as are all texts if there are no models.
        """
        predict = partial(
            _predict_languages,
            self.languages,
            self.models,
            self.order,
            self.calibration,
        )
        return map_texts(
            text,
            lambda: predict,
            "struct<lang_pred: string, score: double, rejected: boolean>",
        )

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the fields of :meth:`verdict` to every row, including duplicates, without a shuffle."""
        return expand_struct(docs, self.verdict(column(text_column)))

    def drop_rejected(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Keep only rows whose text is in a known language, leaving the schema unchanged."""
        return docs.filter(~self.verdict(column(text_column))["rejected"])


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        for language in rows["lang"].unique():
            words = EncodedWords.of(
                rows["text"].filter(pc.equal(rows["lang"], language))
            )
            ngrams = CharacterNgrams.of(words.vocabulary, order)
            weights = np.repeat(
                np.bincount(words.codes, minlength=len(words.vocabulary)),
                np.diff(ngrams.offsets),
            )
            counts = np.bincount(ngrams.codes, weights).astype(np.int64)
            grams = to_binary_array(
                ngrams.grams.ravel(), order * np.arange(len(counts) + 1)
            )
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(counts)), "gram": grams, "n": counts}
            )


def _sample_per_language(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """Sample about ``docs_per_language`` distinct texts per language by hash, and flag the calibration split."""
    sizes = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ConfigurationError(
            f"The language column has more than {MAX_LANGUAGES} distinct values."
        )
    rows = labelled.join(
        broadcast(inline_table(labelled.sparkSession, sizes, "lang string, size long")),
        "lang",
    )
    sampled = rows.filter(pmod(xxhash64("text"), "size") < docs_per_language).filter(
        col("text").rlike(r"\p{L}")
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("lang", "text"))
    )
    return (
        sampled.select("lang", "text")
        .distinct()
        .withColumn("calibrates", row_number % _CALIBRATION_ONE_IN == 0)
    )


def train_language_identifier(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    *,
    order: int = ORDER,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageIdentifier:
    """Train on about ``docs_per_language`` texts per language, holding out a fifth of them for calibration.

    Rows with a null language or no letters are ignored, and texts are deduplicated. N-grams are counted in Spark, and
    each model keeps the ``MAX_NGRAMS_PER_LANGUAGE`` most frequent, which bounds the data shipped to each task.
    """
    if order < 2:
        raise ConfigurationError("The order of a character model must be at least 2.")
    labelled = docs.select(
        column(lang_column).cast("string"), column(text_column).cast("string")
    ).toDF("lang", "text")
    sample = materialize(
        _sample_per_language(labelled.filter("lang IS NOT NULL"), docs_per_language)
    )

    training = sample.filter("NOT calibrates")
    counts = training.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram binary, n long"
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    ranked = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
    )
    top_ngrams = (
        ranked.filter(col("rank") <= MAX_NGRAMS_PER_LANGUAGE).drop("rank").toArrow()
    )
    languages = sorted(top_ngrams["lang"].unique().to_pylist())
    models = []
    for language in languages:
        lang_ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], language))
        grams = (
            get_bytes_and_offsets(lang_ngrams["gram"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(-1, order)
        )
        models.append(CharacterModel.fit(grams, lang_ngrams["n"].to_numpy()))

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return to_list_array(np.column_stack(_cross_entropies(models, order, texts)))

    metrics = map_texts(col("text"), lambda: compute_metrics, "array<double>").alias(
        "measures"
    )
    held_out = sample.filter("calibrates").select("lang", metrics).toArrow()
    held_out = held_out.filter(
        pc.is_in(held_out["lang"], pa.array(languages, pa.string()))
    )
    matrix = (
        pc.list_flatten(held_out["measures"]).to_numpy().reshape(-1, len(models) + 1)
    )
    labels = pc.index_in(held_out["lang"], pa.array(languages, pa.string())).to_numpy()
    calibration = Calibration.fit(
        labels, matrix[:, :-1], matrix[:, -1], false_rejection_rate
    )
    return LanguageIdentifier(tuple(languages), tuple(models), order, calibration)
