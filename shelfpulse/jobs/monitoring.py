"""Jobs that monitor demand features for drift and retrain the model when it is detected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfpulse import schemas
from shelfpulse.functions.literals import create_literal_df
from shelfpulse.jobs.drift_page import render_page
from shelfpulse.jobs.training import EXPERIMENT, run_training, skip_if_empty
from shelfpulse.operators.demand import DEMAND_FEATURES, demand_features
from shelfpulse.operators.distributions import compute_histograms
from shelfpulse.operators.drift import dataset_drift, wasserstein_drift
from shelfpulse.operators.runs import FINISHED
from shelfpulse.sources import files
from shelfpulse.sources.locations import Location, materialize_parquet, read_table
from shelfpulse.sources.run_store import RunStore

BASELINE_SCHEMA = schemas.schema_of(
    avg_quantity=schemas.DOUBLE, hour_of_day=schemas.INT
)

# Seven-row placeholder baseline, used when the actual training features are not provided.
DEFAULT_BASELINE = {
    "avg_quantity": (2, 5, 1, 15, 20, 8, 12),
    "hour_of_day": (10, 14, 9, 18, 19, 12, 15),
}


def drift_report(
    spark: SparkSession, stats: Location, report: str, baseline: Location | None = None
) -> DataFrame:
    """Test current demand features for drift against a baseline, then save and return the report.

    The report has one row per feature, with the test selected for it and the dataset-level result.
    If the statistics table is empty, returns no rows and writes nothing.
    """
    baseline_df, current_df = _load_samples(spark, stats, baseline)
    results_df = dataset_drift(baseline_df, current_df, ks_law="small_sample")
    if skip_if_empty(current_df, "the drift report"):
        return results_df
    materialize_parquet(results_df, report)
    return read_table(spark, report)


def publish_drift_report(
    spark: SparkSession, stats: Location, report: str, baseline: Location | None = None
) -> DataFrame:
    """Write drift test results, baseline and current feature distributions, and an HTML report.

    Writes the Parquet tables ``tests`` and ``distributions``, plus ``report.html``, to ``report``.
    Returns one row per feature and unit-width bin. Writes nothing if the statistics table is empty.
    """
    baseline_df, current_df = _load_samples(spark, stats, baseline)
    tests_df = dataset_drift(baseline_df, current_df)
    bins_df = compute_histograms(baseline_df, current_df, DEMAND_FEATURES)
    if not skip_if_empty(current_df, "the drift report"):
        materialize_parquet(tests_df, f"{report}/tests")
        materialize_parquet(bins_df, f"{report}/distributions")
        tests_df, bins_df = (
            read_table(spark, f"{report}/{name}") for name in ("tests", "distributions")
        )
        files.write_text(spark, f"{report}/report.html", render_page(tests_df, bins_df))
    counts_df = bins_df.select(
        "column_name", "bin_start", "baseline_count", "current_count"
    )
    return counts_df.join(tests_df.drop("statistic", "drift_share"), "column_name")


def _load_samples(
    spark: SparkSession, stats: Location, baseline: Location | None
) -> tuple[DataFrame, DataFrame]:
    current_df = demand_features(read_table(spark, stats, schemas.PRODUCT_STATS))
    if baseline is None:
        return (
            create_literal_df(spark, zip(*DEFAULT_BASELINE.values()), BASELINE_SCHEMA),
            current_df,
        )
    return read_table(spark, baseline, BASELINE_SCHEMA), current_df


def retrain_on_drift(
    spark: SparkSession,
    stats: Location,
    baseline: Location,
    report: str,
    store: str,
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Save each demand feature's Wasserstein distance and retrain only if a feature has drifted.

    Returns one row with the distances, a ``retrained`` flag, the new model's ``accuracy``, and the
    experiment's updated count of finished runs.
    """
    stats_df = read_table(spark, stats, schemas.PRODUCT_STATS)
    baseline_df = read_table(spark, baseline, BASELINE_SCHEMA)
    materialize_parquet(
        wasserstein_drift(baseline_df, demand_features(stats_df), DEMAND_FEATURES),
        report,
    )
    results_df = read_table(spark, report)

    run_store = RunStore(spark, store)
    has_drift = not results_df.filter("drifted").isEmpty()
    accuracy = (
        run_training(stats_df, run_store, experiment).first().accuracy
        if has_drift
        else None
    )
    is_finished_run = (col("experiment") == experiment) & (col("status") == FINISHED)
    distances = (
        F.max(when(col("column_name") == name, col("distance"))).alias(
            f"{name}_distance"
        )
        for name in DEMAND_FEATURES
    )
    return results_df.agg(
        *distances,
        lit(has_drift).alias("retrained"),
        lit(accuracy).cast("double").alias("accuracy"),
        lit(run_store.runs().filter(is_finished_run).count())
        .cast("bigint")
        .alias("finished_runs"),
    )
