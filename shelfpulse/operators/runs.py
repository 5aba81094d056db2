"""Queries over logged training runs. Experiments and statuses use exact string matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    min_by,
    struct,
    try_element_at,
    when,
)

from shelfpulse.functions.numbers import finite_or_null
from shelfpulse.functions.times import epoch_micros

FINISHED = "FINISHED"
FAILED = "FAILED"


def get_parameter(name: str) -> Column:
    """Return a run's last logged value for a parameter, as a string."""
    return _last_logged("params", name)["setting"]


def get_metric(name: str) -> Column:
    """Return a run's last logged value for a metric, or null if it is not finite."""
    return finite_or_null(_last_logged("metrics", name)["score"])


def _last_logged(array_col: str, name: str) -> Column:
    return try_element_at(
        F.filter(array_col, lambda entry: entry["name"] == name), lit(-1)
    )


def _newest_first() -> list[Column]:
    return [-epoch_micros(col("start_time")), col("run_id")]


def latest_run(runs: DataFrame, experiment: str, status: str | None = None) -> Row:
    """Return the latest run of an experiment, optionally filtered by ``status``.

    Ties are broken by the smallest run ID. Raises ``ValueError`` if no run matches.
    """
    experiment_runs = _filter_by_experiment(runs, experiment)
    candidates = (
        experiment_runs
        if status is None
        else experiment_runs.filter(col("status") == status)
    )
    if run := candidates.orderBy(*_newest_first()).first():
        return run
    raise ValueError(f"Experiment {experiment!r} has no {status} run")


def _filter_by_experiment(runs: DataFrame, experiment: str) -> DataFrame:
    experiment_runs = runs.filter(col("experiment") == experiment)
    if experiment_runs.isEmpty():
        raise ValueError(
            f"Experiment {experiment!r} is unknown or empty; train a model first"
        )
    return experiment_runs


def latest_runs(runs: DataFrame, experiment: str | None = None) -> DataFrame:
    """Return the latest run and the latest finished run for one experiment, or for each.

    Raises ``ValueError`` if the requested experiment has no runs.
    """
    if experiment is not None:
        runs = _filter_by_experiment(runs, experiment)
    sort_key = struct(*_newest_first())
    finished_sort_key = when(col("status") == FINISHED, sort_key)
    return (
        runs.groupBy("experiment")
        .agg(
            min_by(struct("run_id", "start_time", "status"), sort_key).alias("newest"),
            min_by("run_id", finished_sort_key).alias("finished_run_id"),
            min_by("model_path", finished_sort_key).alias("finished_model_path"),
        )
        .select("experiment", "newest.*", "finished_run_id", "finished_model_path")
    )


def compare_hyperparameters(
    runs: DataFrame, parameters: Sequence[str] = ("n_estimators", "max_depth")
) -> DataFrame:
    """Summarize the accuracy of finished runs, grouped by experiment and ``parameters``.

    The best run has the highest accuracy, with ties broken by the latest start time.
    """
    finished = runs.filter(col("status") == FINISHED).withColumns(
        {
            **{name: get_parameter(name) for name in parameters},
            "accuracy": get_metric("accuracy"),
        }
    )
    accuracy = col("accuracy")
    sort_key = when(accuracy.isNotNull(), struct(-accuracy, *_newest_first()))
    return finished.groupBy("experiment", *parameters).agg(
        count("*").alias("run_count"),
        count(accuracy).alias("scored_runs"),
        avg(accuracy).alias("mean_accuracy"),
        F.max(accuracy).alias("best_accuracy"),
        min_by("run_id", sort_key).alias("best_run_id"),
    )
