"""Single-pass evaluation of demand models on examples split into train and test by ``side``.

The usual label is a threshold on one of the model's input features (target leakage). High accuracy
on it shows that the model has learned that rule, not that it can forecast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from shelfpulse.functions.times import time_literal
from shelfpulse.operators.model import (
    LABEL,
    DemandModel,
    predict_demand,
    train_demand_model,
)


@dataclass(frozen=True)
class ModelScores:
    """Train and test row counts, and test accuracy (``None`` if the test split is empty)."""

    train_rows: int
    test_rows: int
    accuracy: float | None


def _is_in_split(split: str) -> Column:
    return col("side") == split


def _accuracy(prediction: Column, row_filter: Column) -> Column:
    return avg(when(row_filter, (prediction == col(LABEL)).cast("int")))


def get_training_split(examples: DataFrame) -> DataFrame:
    """Return the examples in the training split."""
    return examples.filter(_is_in_split("train"))


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with ``accuracy``, the fraction of predictions that match the label."""
    return predictions.agg(_accuracy(col("prediction"), lit(True)).alias("accuracy"))


def score_models(
    models: Sequence[DemandModel], examples: DataFrame
) -> list[ModelScores]:
    """Evaluate multiple models on the same train/test split."""
    train_rows, test_rows, *accuracies = examples.agg(
        count_if(_is_in_split("train")),
        count_if(_is_in_split("test")),
        *(
            _accuracy(m.prediction(), _is_in_split("test")).alias(f"model_{i}")
            for i, m in enumerate(models)
        ),
    ).first()
    return [ModelScores(train_rows, test_rows, accuracy) for accuracy in accuracies]


def compute_learning_curve(model: DemandModel, examples: DataFrame) -> DataFrame:
    """Compute train and test log loss and test accuracy after each boosting iteration."""
    tree_scores = {
        f"tree_{index}": score for index, score in enumerate(model.tree_scores())
    }

    def compute_metrics(tree_count: int, log_odds: Column) -> Column:
        negative_margin = when(col(LABEL) == 1, -log_odds).otherwise(log_odds)
        loss = log1p(exp(negative_margin))
        return struct(
            lit(tree_count).alias("tree_count"),
            count("*").alias("total_rows"),
            avg(when(_is_in_split("train"), loss)).alias("train_log_loss"),
            avg(when(_is_in_split("test"), loss)).alias("test_log_loss"),
            _accuracy((log_odds > 0).cast("int"), _is_in_split("test")).alias(
                "test_accuracy"
            ),
        )

    points = (
        compute_metrics(*stage)
        for stage in enumerate(accumulate(map(col, tree_scores)), start=1)
    )
    curve = examples.withColumns(tree_scores).agg(array(*points).alias("points"))
    return curve.select(inline("points"))


def backtest(examples: DataFrame, time_column: str, cutoff: datetime) -> DataFrame:
    """Train on examples before ``cutoff`` and return predictions for those at or after it."""
    is_before_cutoff = col(time_column) < time_literal(cutoff)
    return predict_demand(
        train_demand_model(examples.filter(is_before_cutoff)),
        examples.filter(~is_before_cutoff),
    )
