import math
import os
import random
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.errors import IllegalArgumentException
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, lit, log2, positive, rand

from shelfpulse.jobs import monitoring, training
from shelfpulse.operators.demand import STATS_KEY, label_demand
from shelfpulse.operators.evaluation import backtest, score_models
from shelfpulse.operators.model import (
    BinnedExamples,
    DemandModel,
    Settings,
    split_train_test,
    train_demand_model,
)
from shelfpulse.operators.runs import compare_hyperparameters, latest_run, latest_runs
from shelfpulse.plans import models as queries
from shelfpulse.plans.shop import path, read_shop_table
from shelfpulse.schemas import MODEL_RUNS, PRODUCT_STATS
from shelfpulse.sources.locations import read_table
from shelfpulse.sources.run_store import RunStore
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    at,
    data_dir,
    create_df,
)


def run(run_id, start_time, status="FINISHED", scores=(), experiment="pricing_model"):
    metrics = [{"name": "accuracy", "score": score} for score in scores]
    return (
        run_id,
        experiment,
        None,
        start_time,
        status,
        None,
        metrics,
        f"/no/model/{run_id}",
    )


def test_exported_trees_match_mllib_probabilities(spark):
    rng = random.Random(7)
    values = [None, math.nan, math.inf, -math.inf, *(n / 2 for n in range(-4, 9))]
    rows = [
        (rng.choice(values), rng.choice([None, 0, 1, 2]), rng.randrange(2))
        for _ in range(500)
    ]
    examples_df = create_df(spark, rows, "x double, y int, high_demand int")
    binned = BinnedExamples.of(examples_df, ["x", "y"])
    model = DemandModel.from_json(
        binned.fit(Settings(n_estimators=4, max_depth=4)).to_json()
    )
    classifier = GBTClassifier(
        labelCol="high_demand", weightCol="count", maxIter=4, maxDepth=4, stepSize=0.3
    )
    predictions = classifier.fit(binned.cells).transform(binned.cells).collect()
    expected = {(row.x_bin, row.y_bin): row.probability[1] for row in predictions}

    def get_bin_index(value, edges):
        is_missing = value is None or not math.isfinite(value)
        return len(edges) + 1 if is_missing else sum(edge < value for edge in edges)

    for x, y, log_odds in examples_df.select("x", "y", model.log_odds()).collect():
        bin_indices = get_bin_index(x, binned.edges["x"]), get_bin_index(
            y, binned.edges["y"]
        )
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(expected[bin_indices])


def test_binning_limits_training_set_size(spark):
    df = spark.range(300_000).select(
        rand(1).alias("x"), (rand(2) > 0.5).cast("int").alias("high_demand")
    )
    binned_df = BinnedExamples.of(df, ["x"]).cells
    row_count, total_weight = binned_df.agg(count("*"), F.sum("count")).first()
    assert row_count <= 2 * 256 and total_weight == 300_000


@pytest.mark.parametrize("rounding", [ceil, positive], ids=["whole", "fractional"])
def test_model_learns_high_demand_under_extreme_class_imbalance(spark, rounding):
    avg_quantity = rounding(-log2(rand(1))).cast("double").alias("avg_quantity")
    hour = (col("id") % 24).alias("hour_of_day")
    examples_df = label_demand(
        spark.range(100_000, numPartitions=4).select(avg_quantity, hour)
    )
    model = train_demand_model(examples_df)
    assert examples_df.filter(model.prediction() != col("high_demand")).isEmpty()
    requests_df = create_df(
        spark, [(15.5, 14), (9.9, 14)], "avg_quantity double, hour_of_day int"
    )
    assert [row[0] for row in requests_df.select(model.prediction()).collect()] == [
        1,
        0,
    ]


def test_train_test_split_is_unbiased_and_independent_of_partitioning(spark):
    split_df = queries.split_train_test(spark, data_dir("sf0.1"))
    test_count_expr = count_if(col("side") == "test")
    for group_col in (lit("all"), col("product_id"), F.hour("window_start")):
        for _, row_count, test_count in (
            split_df.groupBy(group_col).agg(count("*"), test_count_expr).collect()
        ):
            assert row_count < 1000 or abs(test_count - row_count / 5) <= 2 * math.sqrt(
                row_count
            )
    repartitioned_df = split_df.drop("side").repartition(7, "avg_quantity")
    assert split_train_test(repartitioned_df, STATS_KEY).exceptAll(split_df).isEmpty()
    assert (
        not split_train_test(repartitioned_df, STATS_KEY, seed=1)
        .exceptAll(split_df)
        .isEmpty()
    )


def test_saved_model_reproduces_recorded_run_metrics(spark, tmp_path):
    store_path = str(tmp_path)
    shop_dir = data_dir("sf0.01")
    RunStore(spark, store_path).start_with(
        create_df(spark, [run("ahead", datetime(2999, 1, 1))], MODEL_RUNS)
    )
    (recorded_run,) = training.train_model(
        spark, path(shop_dir, "product_stats"), store_path
    ).collect()
    examples_df = training.split_examples(
        read_shop_table(spark, shop_dir, "product_stats")
    )
    assert recorded_run[1:6] == ("pricing_model", "demand_predictor", "FINISHED", 10, 3)
    assert recorded_run.total_rows == examples_df.count()
    (scores,) = score_models(
        [training.load_latest_model(spark, store_path)], examples_df
    )
    assert recorded_run[7:] == (scores.train_rows, scores.test_rows, scores.accuracy)
    assert scores.accuracy >= 0.97


def test_save_model_returns_absolute_uri(spark, tmp_path):
    relative_path = os.path.relpath(tmp_path)
    assert (
        RunStore(spark, relative_path)
        .save_model("{}")
        .startswith(f"file:{tmp_path}/models/")
    )


def test_training_on_smallest_dataset(spark):
    assert (
        queries.train_demand_model(spark, data_dir("sf0.001")).first().accuracy >= 0.97
    )


@pytest.mark.parametrize("job", [training.train_model, training.tune_model])
def test_empty_input_records_no_run(spark, tmp_path, job):
    stats_path = add_parquet_file(tmp_path / "stats", [], PRODUCT_STATS)
    assert job(spark, stats_path, f"{tmp_path}/store").isEmpty()
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize(
    ("test_size", "complaint"), [(1e-9, "left to test"), (1 - 1e-9, "to train on")]
)
def test_empty_train_or_test_set_raises(spark, tmp_path, test_size, complaint):
    stats_path = add_parquet_file(
        tmp_path / "stats", [(1, None, at(0), None)], PRODUCT_STATS
    )
    with pytest.raises(ValueError, match=complaint):
        training.train_model(
            spark, stats_path, f"{tmp_path}/store", test_size=test_size
        )
    assert not (tmp_path / "store").exists()


def test_failed_run_is_recorded_but_not_served(spark, run_store, tmp_path):
    store = RunStore(spark, str(tmp_path))
    store.start_with(RunStore(spark, run_store).runs())
    stats_df = read_shop_table(spark, data_dir("sf0.001"), "product_stats")
    with pytest.raises(IllegalArgumentException, match="maxDepth"):
        training.run_training(stats_df, store, settings=Settings(max_depth=-1))
    assert latest_run(store.runs(), "pricing_model").status == "FAILED"
    served_model = training.load_latest_model(spark, str(tmp_path))
    assert served_model == training.load_latest_model(spark, run_store)


def test_tuning_serves_best_candidate(spark, tmp_path):
    stats_path = path(data_dir("sf0.01"), "product_stats")
    runs = training.tune_model(
        spark, stats_path, str(tmp_path), tree_counts=(2, 4), depths=(1, 2)
    ).collect()
    best = max(runs, key=lambda row: (row.accuracy, -row.n_estimators, -row.max_depth))
    assert [row for row in runs if row.best] == [best]
    assert RunStore(spark, str(tmp_path)).runs().count() == 4
    assert (
        latest_run(RunStore(spark, str(tmp_path)).runs(), "pricing_model").run_id
        == best.run_id
    )
    assert (
        len(training.load_latest_model(spark, str(tmp_path)).trees) == best.n_estimators
    )


def test_tuning_on_sample_dataset(spark):
    runs = queries.tune_demand_model(spark, data_dir("sf0.01")).collect()
    assert sorted(row[:2] for row in runs) == [(5, 2), (5, 3), (10, 2), (10, 3)]
    assert len({(row.total_rows, row.test_rows) for row in runs}) == 1
    assert [row.accuracy >= 0.97 for row in runs if row.best] == [True]


def test_training_loss_decreases_with_each_tree(spark):
    curve = sorted(queries.boosting_learning_curve(spark, data_dir("sf0.01")).collect())
    losses = [row.train_log_loss for row in curve]
    assert [row.tree_count for row in curve] == list(range(1, 11))
    assert all(0 < current < previous < 1 for previous, current in pairwise(losses))
    assert losses[-1] < 0.2 and 0 < curve[-1].test_log_loss < 0.2
    assert curve[-1].test_accuracy >= 0.97


def test_backtest_on_sample_dataset(spark):
    scored_df = queries.backtest_demand_model(spark, data_dir("sf0.01"))
    holdout_sql = "SELECT product_id, window_start FROM product_stats WHERE window_start >= '2025-02-22'"
    assert_matches_sql(scored_df.select(*STATS_KEY), holdout_sql, data_dir("sf0.01"))
    rows = scored_df.collect()
    accuracy = sum(row.label == row.prediction for row in rows) / len(rows)
    assert {row.accuracy for row in rows} == {accuracy} and accuracy >= 0.97


def test_backtest_does_not_leak_holdout_rows_into_training(spark):
    rows = [(at(n), 5.0, 12, int(n >= 3)) for n in range(50)]
    examples_df = create_df(
        spark,
        rows,
        "time timestamp_ntz, avg_quantity double, hour_of_day int, high_demand int",
    )
    assert_rows_equal(
        backtest(examples_df, "time", at(3)).groupBy("prediction").count(), [(0, 47)]
    )


def test_forecast_is_competitive_with_persistence_baseline(spark):
    rows = queries.forecast_next_window_demand(spark, data_dir("sf0.1")).collect()
    model_correct = sum(row.label == row.prediction for row in rows)
    baseline_correct = sum(row.label == (row.avg_quantity > 10) for row in rows)
    assert len(rows) >= 500 and model_correct >= baseline_correct - 0.05 * len(rows)


def test_drift_triggers_retraining(spark):
    shop_dir = data_dir("sf0.01")
    previous_runs_df = read_shop_table(spark, shop_dir, "model_runs").filter(
        "experiment = 'pricing_model' AND status = 'FINISHED'"
    )
    (result,) = queries.retrain_on_drift(spark, shop_dir).collect()
    assert max(result[:2]) >= 0.1 and result.retrained and result.accuracy >= 0.97
    assert result.finished_runs == previous_runs_df.count() + 1


def test_no_drift_writes_report_without_retraining(spark, tmp_path):
    stats_path = add_parquet_file(
        tmp_path / "stats", [(1, None, at(0), None)], PRODUCT_STATS
    )
    baseline_path = add_parquet_file(
        tmp_path / "baseline", [(3.0, 12)], monitoring.BASELINE_SCHEMA
    )
    result_df = monitoring.retrain_on_drift(
        spark, stats_path, baseline_path, f"{tmp_path}/report", f"{tmp_path}/store"
    )
    assert_rows_equal(result_df, [(None, 0.0, False, None, 0)])
    assert read_table(spark, f"{tmp_path}/report").count() == 1
    assert not (tmp_path / "store").exists()


def test_latest_run_by_experiment_and_status(spark):
    rows = [
        run("a", at(0)),
        run("b", at(1)),
        run("B", at(1)),
        run("c", at(2), "FAILED"),
    ]
    runs_df = create_df(
        spark,
        [*rows, run("d", at(3), "RUNNING", experiment="pricing_model ")],
        MODEL_RUNS,
    )
    assert latest_run(runs_df, "pricing_model").run_id == "c"
    assert latest_run(runs_df, "pricing_model", "FINISHED").run_id == "B"
    assert_rows_equal(
        latest_runs(runs_df).select("run_id", "finished_run_id"),
        [("c", "B"), ("d", None)],
    )
    assert_rows_equal(latest_runs(runs_df, "pricing_model").select("run_id"), [("c",)])
    for lookup_fn in (latest_run, latest_runs):
        with pytest.raises(ValueError, match="unknown"):
            lookup_fn(runs_df, "Pricing_Model")
    with pytest.raises(ValueError, match="unknown"):
        latest_run(runs_df, "Pricing_Model", "FINISHED")
    with pytest.raises(ValueError, match="no FINISHED run"):
        latest_run(runs_df, "pricing_model ", "FINISHED")


def test_load_latest_model_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="train a model first"):
        training.load_latest_model(spark, str(tmp_path))
    RunStore(spark, str(tmp_path)).start_with(
        create_df(spark, [run("a", at(0))], MODEL_RUNS)
    )
    with pytest.raises(ValueError, match="no model at /no/model/a"):
        training.load_latest_model(spark, str(tmp_path))


def test_compare_hyperparameters_uses_last_logged_accuracy(spark):
    scores = {"a": [0.99, 0.5], "b": [0.99, math.nan], "c": [0.8], "d": [0.8], "e": []}
    rows = [
        run(run_id, at(n), scores=run_scores)
        for n, (run_id, run_scores) in enumerate(scores.items())
    ]
    comparison_df = compare_hyperparameters(create_df(spark, rows, MODEL_RUNS))
    assert_rows_equal(
        comparison_df, [("pricing_model", None, None, 5, 3, 0.7, 0.8, "d")]
    )
