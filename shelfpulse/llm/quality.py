"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) leaves most weights at exactly zero. Scoring
takes one sparse dot product per document and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfpulse.llm.arrays import concat_ranges
from shelfpulse.llm.examples import (
    SampleLimits,
    TrainingSchedule,
    SparseRows,
    collect_examples,
    count_features,
    sample_labelled_documents,
    sigmoid,
)
from shelfpulse.llm.frames import unpack_row, pack_row, with_text_columns
from shelfpulse.llm.texts import WORD_PUNCT_CLASSES, hash_ngrams, split_words

FEATURE_BITS = 20

_REPEAT_FEATURE = 1


@dataclass(frozen=True)
class FtrlSettings:
    """Per-weight learning rate ``alpha / (beta + sqrt(n))``, L1/L2 penalties and schedule."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    schedule: TrainingSchedule = TrainingSchedule(
        batch_rows=8, epochs=3, min_steps=1000
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear model with a bias and one weight for each of ``2**FEATURE_BITS`` hashed features."""

    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the non-zero weights to a new Parquet table. The bias has a null ``feature``."""
        features = np.flatnonzero(self.weights)
        columns = {
            "feature": pa.array([None, *features], pa.int64()),
            "weight": np.append(self.bias, self.weights[features]),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written to ``path`` by ``save``."""
        table = spark.read.parquet(path).orderBy("feature").toArrow()
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[table["feature"][1:].to_numpy()] = table["weight"][1:].to_numpy()
        return cls(weights, table["weight"][0].as_py())


def ngram_features(texts: pa.Array) -> SparseRows:
    """Extract hashed unigram and bigram features.

    Values are square roots of relative frequencies, so rows have unit L2 norm. Case is preserved
    and a run of punctuation counts as a word. A word that repeats the previous one maps to a
    special token, so the model learns repetition once rather than separately for each word.
    """
    words = split_words(texts, WORD_PUNCT_CLASSES)
    hashes = words.hashes()
    hashes[(hashes == np.roll(hashes, 1)) & (concat_ranges(0, words.counts) > 0)] = (
        _REPEAT_FEATURE
    )
    rows = count_features(
        [(hashes, words.counts), hash_ngrams(hashes, words.counts, 2)], FEATURE_BITS
    )
    ngram_totals = np.repeat(2 * words.counts - 1, rows.sizes).astype(np.float32)
    return SparseRows(rows.features, np.sqrt(rows.values / ngram_totals), rows.sizes)


def fit_ftrl(
    rows: SparseRows, labels: np.ndarray, settings: FtrlSettings = FtrlSettings()
) -> QualityModel:
    """Fit with FTRL-Proximal: each step minimises the regularised cumulative linearised loss."""
    bias_index = 1 << FEATURE_BITS
    linear_accum = np.zeros(bias_index + 1)
    squared_grads = np.zeros(bias_index + 1)

    def compute_weights(features: np.ndarray | slice) -> np.ndarray:
        linear = linear_accum[features]
        quadratic = (
            settings.beta + np.sqrt(squared_grads[features])
        ) / settings.alpha + settings.l2
        return (
            -np.sign(linear) * np.maximum(np.abs(linear) - settings.l1, 0) / quadratic
        )

    for batch_indices in settings.schedule.batches(len(labels)):
        batch = rows.take(batch_indices)
        features, inverse = np.unique(
            np.append(batch.features, bias_index), return_inverse=True
        )
        weights = compute_weights(features)
        logits = batch.row_sums(weights[inverse[:-1]] * batch.values) + weights[-1]
        errors = sigmoid(logits) - labels[batch_indices]
        grad_terms = np.append(
            np.repeat(errors, batch.sizes) * batch.values, errors.sum()
        )
        gradient = np.bincount(inverse, grad_terms)
        prev_squared_grads = squared_grads[features]
        squared_grads[features] = prev_squared_grads + gradient**2
        sigma = (
            np.sqrt(squared_grads[features]) - np.sqrt(prev_squared_grads)
        ) / settings.alpha
        linear_accum[features] += gradient - sigma * weights
    weights = compute_weights(slice(None))
    return QualityModel(
        weights[:bias_index].astype(np.float32), float(weights[bias_index])
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleLimits = SampleLimits(),
    settings: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Train a quality classifier on a sample of documents limited by ``bounds``.

    ``labels`` has ``doc_id`` and ``label`` columns, where 1 is high quality and 0 is low quality.
    Null labels are ignored. With no labels, every score is 0.5.
    """
    sample = sample_labelled_documents(docs, labels, bounds)
    return fit_ftrl(*collect_examples(sample, ngram_features), settings)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality.

    Only the text is used, and null or empty text is scored from the bias alone. Rows are scored
    independently, so identical texts get identical scores. Empty input returns an empty result.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        rows = ngram_features(texts)
        return [
            sigmoid(bias + rows.row_sums(weights.value[rows.features] * rows.values))
        ]

    return with_text_columns(docs, score_batch, "score double")


def filter_documents_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose quality score is at least ``threshold``."""
    scored = score_quality(docs.select(pack_row(), "text"), model)
    return unpack_row(scored.filter(scored["score"] >= threshold))
