"""Train the demand classifier on the statistics table and record the runs."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.operators.demand import STATS_KEY, demand_features, label_demand
from shelfpulse.operators.evaluation import (
    ModelScores,
    score_models,
    get_training_split,
)
from shelfpulse.operators.model import (
    SEED,
    TEST_FRACTION,
    BinnedExamples,
    DemandModel,
    Settings,
    split_train_test,
    train_demand_model,
)
from shelfpulse.operators.runs import (
    FAILED,
    FINISHED,
    latest_run,
    latest_runs,
    get_metric,
    get_parameter,
)
from shelfpulse.schemas import PRODUCT_STATS
from shelfpulse.sources import files
from shelfpulse.sources.locations import Location, read_table
from shelfpulse.sources.run_store import Run, RunStore

log = logging.getLogger(__name__)

EXPERIMENT = "pricing_model"
RUN_NAME = "demand_predictor"


def skip_if_empty(stats: DataFrame, job_name: str) -> bool:
    """Return True and log a warning if ``stats`` is empty. Empty input is not an error."""
    is_empty = stats.isEmpty()
    if is_empty:
        log.warning("The statistics table is empty, so %s is skipped", job_name)
    return is_empty


def split_examples(
    stats: DataFrame, test_size: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Build labelled examples from ``stats`` and assign each to the train or test split."""
    return split_train_test(
        label_demand(demand_features(stats)), STATS_KEY, test_size, seed
    )


def train_model(
    spark: SparkSession,
    stats: Location,
    store: str,
    experiment: str = EXPERIMENT,
    run_name: str = RUN_NAME,
    test_size: float = TEST_FRACTION,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train the demand classifier, evaluate it on held-out rows, and record the run and model.

    Returns the recorded run as one row, or no rows if the table is empty. If training fails, the
    run is recorded as failed and pricing keeps using the previous model.
    """
    stats_df = read_table(spark, stats, PRODUCT_STATS)
    return run_training(
        stats_df, RunStore(spark, store), experiment, run_name, test_size, settings
    )


def run_training(
    stats: DataFrame,
    store: RunStore,
    experiment: str = EXPERIMENT,
    run_name: str = RUN_NAME,
    test_size: float = TEST_FRACTION,
    settings: Settings = Settings(),
) -> DataFrame:
    """Like ``train_model``, but takes a DataFrame. A ``test_size`` of 0 disables the holdout."""
    runs = []
    if not skip_if_empty(stats, "training"):
        started_at = store.next_start_time()
        examples = split_examples(stats, test_size, settings.seed)
        try:
            model = train_demand_model(get_training_split(examples), settings=settings)
            (scores,) = score_models([model], examples)
        except (Py4JJavaError, PySparkException):
            store.record(
                [
                    Run(
                        experiment,
                        run_name,
                        started_at,
                        FAILED,
                        asdict(settings),
                        {},
                        None,
                    )
                ]
            )
            raise
        if test_size:
            _require_test_rows(scores)
        runs = [
            _build_finished_run(
                store, experiment, run_name, started_at, settings, model, scores
            )
        ]
        store.record(runs)
    return _load_run_summaries(store, runs)


def tune_model(
    spark: SparkSession,
    stats: Location,
    store: str,
    experiment: str = EXPERIMENT,
    tree_counts: Sequence[int] = (5, 10),
    depths: Sequence[int] = (2, 3),
) -> DataFrame:
    """Grid-search tree counts and depths on one shared split, recording each candidate as a run.

    The best candidate has the highest accuracy, with ties broken by fewest trees, then lowest
    depth. It is recorded as the latest run so that pricing loads it. Returns the runs with a
    boolean ``best`` column.
    """
    stats_df = read_table(spark, stats, PRODUCT_STATS)
    run_store = RunStore(spark, store)
    runs = []
    if not skip_if_empty(stats_df, "tuning"):
        started_at = run_store.next_start_time()
        examples = split_examples(stats_df)
        models = _fit_candidates(get_training_split(examples), tree_counts, depths)
        scores = dict(zip(models, score_models(list(models.values()), examples)))
        _require_test_rows(next(iter(scores.values())))
        worst_to_best = sorted(
            models, key=lambda s: (scores[s].accuracy, -s.n_estimators, -s.max_depth)
        )
        for rank, settings in enumerate(worst_to_best):
            run_name = f"{RUN_NAME}_{settings.n_estimators}x{settings.max_depth}"
            run_start = started_at + timedelta(microseconds=rank)
            result = (settings, models[settings], scores[settings])
            runs.append(
                _build_finished_run(run_store, experiment, run_name, run_start, *result)
            )
        run_store.record(runs)
    is_best = col("run_id").isin([run.run_id for run in runs[-1:]])
    return _load_run_summaries(run_store, runs).withColumn("best", is_best)


def _fit_candidates(
    train_df: DataFrame, tree_counts: Sequence[int], depths: Sequence[int]
) -> dict[Settings, DemandModel]:
    """Fit the largest ensemble per depth in parallel, then truncate it for smaller tree counts."""
    binned = BinnedExamples.of(train_df)
    fit = inheritable_thread_target(train_df.sparkSession)(binned.fit)
    with ThreadPoolExecutor() as pool:
        full_models = pool.map(
            fit, [Settings(max(tree_counts), depth) for depth in depths]
        )
    return {
        Settings(num_trees, depth): model.first_trees(num_trees)
        for depth, model in zip(depths, full_models)
        for num_trees in tree_counts
    }


def list_latest_runs(
    spark: SparkSession, store: str, experiment: str | None = None
) -> DataFrame:
    """List each experiment's latest run and its latest finished run, whose model is served."""
    return latest_runs(RunStore(spark, store).runs(), experiment)


def load_latest_model(
    spark: SparkSession, store: str, experiment: str = EXPERIMENT
) -> DemandModel:
    """Load the model from an experiment's latest finished run. Raises ``ValueError`` if missing."""
    run = latest_run(RunStore(spark, store).runs(), experiment, FINISHED)
    if not run.model_path or not files.is_file(spark, run.model_path):
        raise ValueError(
            f"Run {run.run_id} of {experiment!r} has no model at {run.model_path}"
        )
    return DemandModel.from_json(files.read_text(spark, run.model_path))


def _require_test_rows(scores: ModelScores) -> None:
    if scores.test_rows == 0:
        raise ValueError(
            f"All {scores.train_rows} rows are for training; none is left to test"
        )


def _build_finished_run(
    store: RunStore,
    experiment: str,
    run_name: str,
    started_at: datetime,
    settings: Settings,
    model: DemandModel,
    scores: ModelScores,
) -> Run:
    metrics = {
        name: score for name, score in asdict(scores).items() if score is not None
    }
    model_path = store.save_model(model.to_json())
    return Run(
        experiment,
        run_name,
        started_at,
        FINISHED,
        asdict(settings),
        metrics,
        model_path,
    )


def _load_run_summaries(store: RunStore, runs: Sequence[Run]) -> DataFrame:
    """Read ``runs`` back from the store, with their hyperparameters and metrics as columns."""
    train_rows, test_rows = (
        get_metric(name).cast("bigint") for name in ("train_rows", "test_rows")
    )
    runs_df = store.runs().filter(col("run_id").isin([run.run_id for run in runs]))
    return runs_df.select(
        "run_id",
        "experiment",
        "run_name",
        "status",
        *(
            get_parameter(name).cast("int").alias(name)
            for name in ("n_estimators", "max_depth")
        ),
        (train_rows + test_rows).alias("total_rows"),
        train_rows.alias("train_rows"),
        test_rows.alias("test_rows"),
        get_metric("accuracy").alias("accuracy"),
    )
