"""A toxicity classifier: a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot
product of their vectors to the score. An insult combined with a group name can therefore be toxic
even if neither is on its own. Pairwise interactions are summed in time linear in the text length,
and scoring requires no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode

from shelfpulse.llm.arrays import (
    flatten_list_array,
    sizes_to_offsets,
    mix64,
    to_list_array,
)
from shelfpulse.llm.examples import (
    SampleLimits,
    TrainingSchedule,
    SparseRows,
    collect_examples,
    count_features,
    sample_labelled_documents,
    sigmoid,
)
from shelfpulse.llm.frames import with_text_columns
from shelfpulse.llm.texts import ALPHANUMERIC_CLASSES, split_words

_FEATURE_BITS = 44
_STEM_BYTES = (4, 6, 8)
_EXPECTED_INFORMATIVE_TERMS = 10
_MIN_CREDIBILITY = 0.1
_FACTOR_INIT_SCALE = 0.01


@dataclass(frozen=True)
class FactorizationSettings:
    """Hyperparameters: model size, AdaGrad learning rates, L2 penalty on factors, and schedule.

    The vocabulary is the ``max_terms`` most frequent terms that occur in at least
    ``min_documents`` sampled documents.
    """

    factors: int = 8
    max_terms: int = 1 << 18
    min_documents: int = 2
    weight_rate: float = 1.0
    factor_rate: float = 0.2
    l2: float = 1e-3
    schedule: TrainingSchedule = TrainingSchedule(
        batch_rows=16, epochs=3, min_steps=600
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed ``terms``, with a weight and a row of ``factors`` for each."""

    terms: pd.Index
    weights: np.ndarray
    factors: np.ndarray
    bias: np.ndarray

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scores, scaled term vectors and per-row vector sums for vectorised rows.

        Linear weights are not normalised, so a slur counts equally in long and short texts.
        """
        vectors = self.factors.take(rows.features, axis=0) * rows.unit_values()[:, None]
        sums = rows.row_sums(vectors)
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        unary_scores = rows.row_sums(
            self.weights[rows.features] * rows.values - squared_norms / 2
        )
        return (
            sigmoid(self.bias + unary_scores + (sums**2).sum(axis=1) / 2),
            vectors,
            sums,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table of ``term``, ``weight`` and ``factors``.

        The row with a null term holds the bias.
        """
        factors = np.insert(self.factors, 0, 0, axis=0)
        columns = {
            "term": pa.array([None, *self.terms], pa.int64()),
            "weight": np.append(self.bias, self.weights),
            "factors": to_list_array(
                factors.ravel(), np.full(len(factors), factors.shape[1])
            ),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model that ``save`` wrote to ``path``."""
        table = spark.read.parquet(path).orderBy("term").toArrow()
        bias, weights = np.split(table["weight"].to_numpy(), [1])
        factors = flatten_list_array(table["factors"])[0].reshape(len(table), -1)[1:]
        return cls(
            pd.Index(table["term"][1:].to_numpy()), np.float32(weights), factors, bias
        )


def hash_terms(texts: pa.Array) -> SparseRows:
    """Hash and count each text's ASCII-lowercased words and their prefixes, which act as stems."""
    words = split_words(texts, ALPHANUMERIC_CLASSES, lower=True)
    hash_arrays = [
        words.hashes(),
        *(mix64(words.hashes(size) + size) for size in _STEM_BYTES),
    ]
    return count_features(
        [(hashes, words.counts) for hashes in hash_arrays], _FEATURE_BITS
    )


def vectorise_texts(texts: pa.Array, vocabulary: pd.Index) -> SparseRows:
    """Encode texts as sparse rows of ``vocabulary`` indices with values ``1 + log(count)``."""
    rows = hash_terms(texts)
    term_ids = vocabulary.get_indexer(rows.features)
    in_vocabulary = np.flatnonzero(term_ids >= 0)
    sizes = np.diff(np.searchsorted(in_vocabulary, sizes_to_offsets(rows.sizes)))
    return SparseRows(
        term_ids[in_vocabulary], 1 + np.log(rows.values[in_vocabulary]), sizes
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleLimits = SampleLimits(),
    settings: FactorizationSettings = FactorizationSettings(),
) -> ToxicityModel:
    """Train on a sample of texts limited by ``bounds``; ``labels`` has ``doc_id`` and ``label``.

    The linear weights are fitted alone first, so the factors learn what the weights cannot express
    instead of overfitting the sample. Label 1 is toxic and 0 is not; null labels are ignored.
    Without labels every score is 0.5.
    """
    sample = sample_labelled_documents(docs, labels, bounds)
    counts = _build_vocabulary(sample, settings)
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        pd.Index(counts["term"].to_numpy())
    )
    rows, targets = collect_examples(
        sample, lambda texts: vectorise_texts(texts, vocabulary_bc.value)
    )
    weight_rates = settings.weight_rate * _term_credibility(
        counts, (targets.sum() + 1) / (len(targets) + 2)
    )

    shape = (len(counts), settings.factors)
    factors = _FACTOR_INIT_SCALE * np.random.default_rng(0).standard_normal(
        shape, np.float32
    )
    model = ToxicityModel(
        vocabulary_bc.value, np.zeros(len(counts), np.float32), factors, np.zeros(1)
    )
    for stage_model in (replace(model, factors=factors[:, :0]), model):
        _fit_adagrad(stage_model, rows, targets, weight_rates, settings)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic.

    Only the text is read, and null or empty texts are scored on the bias alone. Rows are scored
    independently, so identical texts get the same score. Empty input returns an empty result.
    """
    model_fields_bc = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        local_model = ToxicityModel(**model_fields_bc.value)
        return [local_model.forward(vectorise_texts(texts, local_model.terms))[0]]

    return with_text_columns(docs, score_batch, "score double")


def _build_vocabulary(sample: DataFrame, settings: FactorizationSettings) -> pa.Table:
    """Return each vocabulary ``term`` with its total (``holders``) and ``toxic`` document count."""

    def extract_term_lists(texts: pa.Array) -> list[pa.Array]:
        rows = hash_terms(texts)
        return [to_list_array(rows.features, rows.sizes)]

    return (
        with_text_columns(sample, extract_term_lists, "terms array<long>")
        .select(explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(count("*").alias("holders"), F.sum("label").alias("toxic"))
        .where(col("holders") >= settings.min_documents)
        .orderBy(desc("holders"), "term")
        .limit(settings.max_terms)
        .toArrow()
    )


def _term_credibility(counts: pa.Table, toxic_prior: float) -> np.ndarray:
    """Return the confidence (0 to 1) that each term is associated with the label.

    The value is corrected for vocabulary size and scales the learning rate of the term's weight,
    so rare words do not overfit. Terms below ``_MIN_CREDIBILITY`` get no weight, because such
    weights would accumulate over a long text.
    """
    doc_counts = counts["holders"].to_numpy()
    toxic_counts = counts["toxic"].to_numpy()
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1e-9) / (doc_counts * prior))
        for observed, prior in (
            (toxic_counts, toxic_prior),
            (doc_counts - toxic_counts, 1 - toxic_prior),
        )
    )
    credibility = sigmoid(
        log_likelihood_ratio - np.log1p(len(counts) / _EXPECTED_INFORMATIVE_TERMS)
    )
    return np.where(credibility < _MIN_CREDIBILITY, 0, credibility)


def _fit_adagrad(
    model: ToxicityModel,
    rows: SparseRows,
    labels: np.ndarray,
    weight_rates: np.ndarray,
    settings: FactorizationSettings,
) -> None:
    """Minimise logistic loss with AdaGrad, updating the model in place."""
    accumulators = {
        name: np.ones_like(getattr(model, name))
        for name in ("bias", "weights", "factors")
    }

    def apply_gradient(name: str, indices, gradient, rate) -> None:
        accumulators[name][indices] += gradient**2
        getattr(model, name)[indices] -= (
            rate * gradient / np.sqrt(accumulators[name][indices])
        )

    for batch_indices in settings.schedule.batches(len(labels)):
        batch = rows.take(batch_indices)
        scores, vectors, sums = model.forward(batch)
        errors = np.repeat(scores - labels[batch_indices], batch.sizes)
        codes, term_ids = pd.factorize(batch.features)
        apply_gradient(
            "bias", 0, (scores - labels[batch_indices]).sum(), settings.weight_rate
        )
        apply_gradient(
            "weights",
            term_ids,
            np.bincount(codes, errors * batch.values),
            weight_rates[term_ids],
        )
        # Keep weights non-negative so benign words cannot offset a toxic one.
        model.weights[term_ids] = np.maximum(model.weights[term_ids], 0)
        if vectors.size:
            other_term_sums = np.repeat(sums, batch.sizes, axis=0) - vectors
            entry_gradients = (errors * batch.unit_values())[:, None] * other_term_sums
            entry_gradients += settings.l2 * model.factors[batch.features]
            gradient = np.column_stack(
                [np.bincount(codes, column) for column in entry_gradients.T]
            )
            apply_gradient("factors", term_ids, gradient, settings.factor_rate)
