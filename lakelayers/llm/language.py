"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are trained on a bounded sample with
FTRL-Proximal (McMahan et al., KDD 2013), whose elastic-net penalty leaves most of them at exactly zero. Probabilities
are then calibrated by temperature scaling on held-out examples (Guo et al., ICML 2017). The model size is determined
by the hash width and the number of languages, and prediction is a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    col,
    explode,
    get,
    isnotnull,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from lakelayers.functions.columns import constant_array
from lakelayers.llm.rows import pack, unpack
from lakelayers.llm.tasks import (
    SLICE_BYTES,
    map_texts,
    lengths_to_offsets,
    prepare_workers,
    iter_slices,
    text_or_empty,
)

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPARSE_VECTOR_TYPE = pa.struct(
    [("features", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
)
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
# Every nth example of each language is held out from training for calibration.
_CALIBRATION_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the distinct texts sampled, split evenly across languages."""

    max_examples: int = 6_000
    max_languages: int = 256
    longest_ngram: int = 3
    hash_bits: int = 17
    epochs: int = 3
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True, eq=False)
class TfIdf:
    """Vectorizer that builds L2-normalised TF-IDF vectors from log-scaled n-gram counts."""

    settings: TrainingConfig
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for features, counts in _count_ngrams(texts, self.settings):
            values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
            yield features, values / (np.sqrt(values @ values) or np.float32(1))

    def arrow_vectors(self, texts: pa.Array) -> pa.Array:
        features, values = zip(*self.vectors(texts))
        offsets = lengths_to_offsets(list(map(len, features))).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, np.concatenate(parts))
            for parts in (features, values)
        ]
        return pa.StructArray.from_arrays(list_arrays, type=_SPARSE_VECTOR_TYPE)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained language classifier.

    ``weights`` has one column per language and one row per feature with a non-zero weight. ``weight_rows`` maps each
    feature to its row. All other features map to row 0, which is all zeros.
    """

    languages: tuple[str, ...]
    tf_idf: TfIdf
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self.languages and len(valid_indices):
            logits = [
                values @ self.weights.take(self.weight_rows.take(features), axis=0)
                for features, values in self.tf_idf.vectors(texts.take(valid_indices))
            ]
            probabilities = _softmax(np.array(logits, np.float64) / self.temperature)
            labels[valid_indices], scores[valid_indices] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [predicted_languages, scores], type=_PREDICTION_TYPE
        )


def train_language_model(
    labelled_df: DataFrame,
    settings: TrainingConfig = TrainingConfig(),
    *,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a language classifier on the full text of rows that have a language label and at least one letter.

    Only the text and language columns are read. Duplicate texts count towards document frequencies but are
    deduplicated for training. The model does not depend on row order or partitioning. If there are no valid rows, the
    model has no languages and predicts ``und`` for every text.
    """
    spark = labelled_df.sparkSession
    prepare_workers(spark)
    valid_df = labelled_df.select(
        text_or_empty(text).alias("text"), col(lang).cast("string").alias("lang")
    ).filter(isnotnull("lang") & col("text").rlike(_LETTER_PATTERN))
    stats_df = valid_df.groupBy("lang").agg(
        F.count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    lang_stats = sorted(stats_df.limit(settings.max_languages + 1).collect())
    if len(lang_stats) > min(settings.max_languages, settings.max_examples):
        raise ValueError(
            "There are more languages than max_languages or max_examples allow."
        )

    tf_idf = TfIdf(
        settings,
        _compute_idf(valid_df, sum(row["rows"] for row in lang_stats), settings),
    )
    weight_rows = np.zeros(1 << settings.hash_bits, np.int32)
    if not lang_stats:
        return LanguageModel((), tf_idf, weight_rows, np.zeros((1, 0), np.float32), 1.0)

    broadcast_tf_idf = spark.sparkContext.broadcast(tf_idf)
    vector = map_texts(
        "text",
        lambda texts: broadcast_tf_idf.value.arrow_vectors(texts),
        _SPARSE_VECTOR_TYPE,
    )
    sample_df = _sample_per_language(
        valid_df,
        {row["lang"]: row["texts"] for row in lang_stats},
        settings.max_examples // len(lang_stats),
    )
    examples_df = _order_training_examples(
        sample_df.select("label", "place", vector.alias("vector")), settings.epochs
    )
    train = partial(_train_online, languages=len(lang_stats), settings=settings)
    (model_row,) = examples_df.mapInArrow(
        train, "features binary, weights binary, temperature double"
    ).collect()

    features = np.frombuffer(model_row["features"], np.int64)
    weight_rows[features] = np.arange(1, len(features) + 1)
    weights = np.pad(
        np.frombuffer(model_row["weights"], np.float32).reshape(-1, len(lang_stats)),
        [(1, 0), (0, 0)],
    )
    return LanguageModel(
        tuple(row["lang"] for row in lang_stats),
        tf_idf,
        weight_rows,
        weights,
        model_row["temperature"],
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most probable language of the full text, and ``score``, its probability.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the first language in code point order.
    """
    predictions_df = pack(
        documents, prediction=_predict_language(documents, model, text)
    )
    return unpack(
        predictions_df,
        lang_pred=col("prediction.lang_pred"),
        score=col("prediction.score"),
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    *,
    text: str = "text",
) -> DataFrame:
    """Keep documents that score at least ``min_score`` for one of the model's languages. The schema is unchanged."""
    prediction = _predict_language(documents, model, text)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


class Ftrl:
    """Online multinomial logistic regression with per-weight learning rates and elastic-net penalties."""

    def __init__(self, features: int, classes: int, settings: TrainingConfig):
        self._settings = settings
        self._adjusted_gradients = np.zeros((features, classes), np.float32)
        self._squared_gradients = np.zeros((features, classes), np.float32)

    def weights(self, features: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised linear loss."""
        settings = self._settings
        gradients = self._adjusted_gradients[features]
        squared_sums = self._squared_gradients[features]
        soft_thresholded = np.clip(gradients, -settings.l1, settings.l1) - gradients
        return soft_thresholded / (
            (settings.smoothing + np.sqrt(squared_sums)) / settings.learning_rate
            + settings.l2
        )

    def update(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        squared_sums = self._squared_gradients[features]
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_squared_sums = squared_sums + gradient**2
        sigma = (
            np.sqrt(new_squared_sums) - np.sqrt(squared_sums)
        ) / self._settings.learning_rate
        self._adjusted_gradients[features] += gradient - sigma * weights
        self._squared_gradients[features] = new_squared_sums


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy, or 1 if there are no examples.

    Targets are Laplace-smoothed; otherwise a perfectly classified sample would push the confidence towards 1.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )
    losses = [
        np.logaddexp.reduce(logits / t, axis=1).sum() - (targets * logits).sum() / t
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _count_ngrams(
    texts: pa.Array, settings: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sorted n-gram hashes and their counts, after lowercasing and padding both ends with a space."""
    for text in pc.utf8_lower(texts).to_pylist():
        code_points = np.frombuffer(
            f" {text} ".replace("\n", " ").encode("utf-32-le"), np.uint32
        )
        hashes = [code_points * _HASH_MULTIPLIER]
        for shift in range(1, settings.longest_ngram):
            hashes.append((hashes[-1][:-1] + code_points[shift:]) * _HASH_MULTIPLIER)
        features = (np.concatenate(hashes) >> np.uint32(32 - settings.hash_bits)).view(
            np.int32
        )
        features.sort()
        is_boundary = np.ones(len(features) + 1, bool)
        np.not_equal(features[1:], features[:-1], out=is_boundary[1:-1])
        boundaries = np.flatnonzero(is_boundary)
        yield features.take(boundaries[:-1]), boundaries[1:] - boundaries[:-1]


def _compute_idf(
    df: DataFrame, num_documents: int, settings: TrainingConfig
) -> np.ndarray:
    """Compute the inverse document frequency of each hashed feature.

    Counts are pre-aggregated per partition, so each task emits, and the driver collects, at most one row per feature.
    """

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << settings.hash_bits, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"], SLICE_BYTES):
                for features, _ in _count_ngrams(texts, settings):
                    counts[features] += 1
        seen_features = np.flatnonzero(counts)
        yield pa.record_batch(
            {"feature": seen_features, "documents": counts[seen_features]}
        )

    partial_counts_df = df.select("text").mapInArrow(
        count_document_frequencies, "feature bigint, documents bigint"
    )
    doc_freqs = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    # N-grams absent from the labelled texts carry no signal. An IDF of 0 stops them diluting the other features.
    idf = np.zeros(1 << settings.hash_bits, np.float32)
    idf[doc_freqs["feature"].to_numpy()] = 1 + np.log(
        (1 + num_documents) / (1 + doc_freqs["documents"].to_numpy())
    )
    return idf


def _sample_per_language(
    df: DataFrame, distinct_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample up to ``quota`` distinct texts per language by lowest hash, with ``label`` and 1-based rank ``place``."""
    label = (
        array_position(constant_array(distinct_counts, "string"), col("lang")).cast(
            "int"
        )
        - 1
    )
    uniform_hash = xxhash64("text") / 2.0**64 + 0.5
    # Downsample first so that only a small multiple of the quota is shuffled.
    rates = constant_array(
        [(1.25 * quota + 20) / max(1, count) for count in distinct_counts.values()],
        "double",
    )
    sampled_df = (
        df.select(label.alias("label"), "text")
        .filter(uniform_hash <= get(rates, col("label")))
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(uniform_hash, "text"))
    return sampled_df.withColumn("place", rank).filter(col("place") <= quota)


def _order_training_examples(examples_df: DataFrame, epochs: int) -> DataFrame:
    """Return a single partition of training examples, reshuffled for each epoch, followed by calibration examples."""
    is_calibration = col("place") % _CALIBRATION_INTERVAL == 0
    epoch_ids = when(is_calibration, array(lit(epochs))).otherwise(
        sequence(lit(0), lit(epochs - 1))
    )
    exploded_df = examples_df.repartition(1).withColumn("epoch", explode(epoch_ids))
    sorted_df = exploded_df.sortWithinPartitions(
        "epoch", xxhash64("epoch", "label", "place")
    )
    return sorted_df.select("label", is_calibration.alias("calibrates"), "vector.*")


def _train_online(
    batches: Iterator[pa.RecordBatch], languages: int, settings: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Train and calibrate the model. Training is online, so only one batch of the sample is in memory at a time."""
    learner = Ftrl(1 << settings.hash_bits, languages, settings)
    logits, labels = [], []
    for batch in batches:
        for label, is_calibration, *vector in zip(*batch.columns):
            features, values = (part.values.to_numpy() for part in vector)
            if is_calibration.as_py():
                logits.append(values @ learner.weights(features))
                labels.append(label.as_py())
            else:
                learner.update(features, values, label.as_py())
    weights = learner.weights(np.arange(1 << settings.hash_bits))
    active_features = np.flatnonzero(weights.any(axis=1))
    temperature = fit_temperature(np.array(logits, np.float64), np.array(labels))
    yield pa.record_batch(
        {
            "features": [active_features.tobytes()],
            "weights": [weights[active_features].tobytes()],
            "temperature": [temperature],
        }
    )


def _predict_language(documents: DataFrame, model: LanguageModel, text: str) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        text, lambda texts: broadcast_model.value.predict(texts), _PREDICTION_TYPE
    )
