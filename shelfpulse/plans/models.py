"""Training and evaluation queries for the demand classifier."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs import monitoring
from shelfpulse.jobs.training import split_examples, train_model, tune_model
from shelfpulse.operators import evaluation, model, runs
from shelfpulse.operators.demand import (
    STATS_KEY,
    demand_features,
    label_demand,
    label_next_window,
)
from shelfpulse.plans.shop import path, read_shop_table
from shelfpulse.sources.run_store import RunStore
from shelfpulse.sources.workspace import checkpoint, new_workspace

BACKTEST_CUTOFF = datetime(2025, 2, 22)


def demand_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label for each ``product_stats`` row."""
    return label_demand(
        demand_features(read_shop_table(spark, data_dir, "product_stats"))
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ``product_stats`` row to train or test using a deterministic 80/20 split."""
    examples = split_examples(read_shop_table(spark, data_dir, "product_stats"))
    return examples.select(*STATS_KEY, "avg_quantity", "side")


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model on ``product_stats`` and return the logged run."""
    store_path = new_workspace(spark, "run-store")
    return train_model(spark, path(data_dir, "product_stats"), store_path).drop(
        "run_id"
    )


def tune_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over 5 and 10 trees at depths 2 and 3, and flag the best run."""
    trials = tune_model(
        spark, path(data_dir, "product_stats"), new_workspace(spark, "run-store")
    )
    return trials.select(
        "n_estimators", "max_depth", "total_rows", "test_rows", "accuracy", "best"
    )


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training and test loss after each of the ten boosting iterations."""
    examples = split_examples(read_shop_table(spark, data_dir, "product_stats"))
    fitted_model = model.train_demand_model(evaluation.get_training_split(examples))
    return evaluation.compute_learning_curve(fitted_model, examples)


def backtest_demand_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Train on windows before ``cutoff`` and return predictions and accuracy for the rest."""
    scored = evaluation.backtest(
        demand_training_frame(spark, data_dir), "window_start", cutoff
    )
    accuracy = evaluation.evaluate_accuracy(scored).scalar()
    return scored.withColumn("accuracy", accuracy).withColumnRenamed(
        model.LABEL, "label"
    )


def forecast_next_window_demand(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Backtest a forecast of whether each product's next window will have high demand."""
    examples = checkpoint(
        label_next_window(read_shop_table(spark, data_dir, "product_stats"))
    )
    scored = evaluation.backtest(examples, "window_start", cutoff)
    return scored.drop("hour_of_day").withColumnRenamed(model.LABEL, "label")


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift against the training baseline and retrain if drift is detected."""
    workspace = new_workspace(spark, "retrain")
    store_path = f"{workspace}/run_store"
    RunStore(spark, store_path).start_with(
        read_shop_table(spark, data_dir, "model_runs")
    )
    stats_path = path(data_dir, "product_stats")
    baseline_path = path(data_dir, "training_baseline")
    return monitoring.retrain_on_drift(
        spark, stats_path, baseline_path, f"{workspace}/report", store_path
    )


def latest_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run and the latest finished run for each experiment."""
    return runs.latest_runs(read_shop_table(spark, data_dir, "model_runs"))


def compare_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the accuracy of finished runs by experiment, tree count and depth."""
    return runs.compare_hyperparameters(read_shop_table(spark, data_dir, "model_runs"))
