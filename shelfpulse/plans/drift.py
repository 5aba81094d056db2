"""Drift detection queries for live statistics, pricing requests and order features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from shelfpulse.jobs import monitoring
from shelfpulse.operators import drift
from shelfpulse.operators.demand import DEMAND_FEATURES, demand_features, label_demand
from shelfpulse.operators.distributions import (
    count_values,
    compute_ecdf,
    compute_histograms,
)
from shelfpulse.operators.features import get_earliest_snapshot
from shelfpulse.operators.keyed import lookup_join, deduplicate_by_id
from shelfpulse.operators.sketches import estimate_day_over_day_ks, profile_columns
from shelfpulse.plans.shop import path, union_table_results, read_shop_table
from shelfpulse.sources.locations import read_table
from shelfpulse.sources.workspace import new_workspace
from shelfpulse.streaming.monitoring import watch_request_drift


def _load_samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the training baseline and the live features, both with demand labels."""
    baseline = read_shop_table(spark, data_dir, "training_baseline")
    live = demand_features(read_shop_table(spark, data_dir, "product_stats"))
    return label_demand(baseline), label_demand(live)


def _load_samples_with_category(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    categories = read_shop_table(spark, data_dir, "products").select(
        "product_id", "category"
    )
    return [
        lookup_join(sample, categories, "product_id")
        for sample in _load_samples(spark, data_dir)
    ]


def monitor_demand_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a drift report for the live features against the fixed seven-row baseline.

    The baseline is small and its rows are all distinct, so Kolmogorov-Smirnov is always selected.
    """
    stats_path = path(data_dir, "product_stats")
    report = monitoring.drift_report(spark, stats_path, new_workspace(spark, "drift"))
    p_value = col("score").alias("p_value")
    return report.select(
        "column_name", "current_rows", "statistic", p_value, "drifted", "dataset_drift"
    )


def publish_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each feature's drift test and histogram bins against the training baseline."""
    stats_path = path(data_dir, "product_stats")
    baseline_path = path(data_dir, "training_baseline")
    return monitoring.publish_drift_report(
        spark, stats_path, new_workspace(spark, "drift"), baseline_path
    )


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on both live features against the training baseline."""
    results = drift.ks_drift(*_load_samples(spark, data_dir), DEMAND_FEATURES)
    return results.drop("baseline_mean", "current_mean")


def wasserstein_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance for both live features, in baseline standard deviations."""
    return drift.wasserstein_drift(
        *_load_samples(spark, data_dir), DEMAND_FEATURES
    ).drop("ks_statistic")


def chi_square_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test on the hour and product category distributions."""
    samples = _load_samples_with_category(spark, data_dir)
    return drift.chi_square_drift(*samples, ["hour_of_day", "category"])


def proportion_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a z-test on the proportion of high-demand windows."""
    return drift.proportion_drift(*_load_samples(spark, data_dir), ["high_demand"])


def jensen_shannon_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance for the product, hour and label distributions."""
    columns = ["product_id", "hour_of_day", "high_demand"]
    return drift.jensen_shannon_drift(*_load_samples(spark, data_dir), columns)


def column_drift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test four features for drift by product category, selecting a test for each combination."""
    day_quarter = floor(col("hour_of_day") / 6)
    samples = (
        sample.filter(col("category").isNotNull()).withColumn(
            "day_quarter", day_quarter
        )
        for sample in _load_samples_with_category(spark, data_dir)
    )
    columns = [*DEMAND_FEATURES, "day_quarter", "high_demand"]
    return drift.column_drift(*samples, columns, by=["category"]).drop(
        "statistic", "threshold"
    )


def dataset_drift_of_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column and dataset drift for columns shared by pricing requests and the baseline."""
    baseline = read_shop_table(spark, data_dir, "training_baseline")
    requests = deduplicate_by_id(
        read_shop_table(spark, data_dir, "price_requests"), "request_id"
    )
    return drift.dataset_drift(baseline, requests, categorical=["product_id"]).drop(
        "statistic"
    )


def daily_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's live features with the full baseline to show when drift began."""
    baseline, live = _load_samples(spark, data_dir)
    group_cols = ["stats_day"]
    live_with_day = live.withColumn("stats_day", col("window_start").cast("date"))
    baseline_ecdf = compute_ecdf(count_values(baseline, DEMAND_FEATURES))
    trend = drift.drift_trend(
        baseline_ecdf,
        count_values(live_with_day, DEMAND_FEATURES, by=group_cols),
        group_cols,
    )
    return drift.with_dataset_verdict(trend, by=group_cols).drop("drift_share")


def drift_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each product's live average quantities for drift against that product's baseline."""
    samples = (
        sample.dropna(subset="product_id") for sample in _load_samples(spark, data_dir)
    )
    results = drift.ks_drift(*samples, ["avg_quantity"], by=["product_id"], law="limit")
    return results.drop("column_name")


def order_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quantity and amount drift between the earliest bronze snapshot and newer orders."""
    baseline = get_earliest_snapshot(read_shop_table(spark, data_dir, "bronze_orders"))
    new_orders = read_shop_table(spark, data_dir, "source_orders").join(
        baseline, "order_id", "left_anti"
    )
    results = drift.wasserstein_drift(
        baseline, new_orders, ["quantity", "total_amount"]
    )
    return results.drop("raw_distance", "baseline_stddev")


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline and live histograms for both features, with a bin width of 1."""
    return compute_histograms(*_load_samples(spark, data_dir), DEMAND_FEATURES)


def stream_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift of the average quantity in pricing requests with a streaming query."""
    workspace = new_workspace(spark, "request-drift")
    requests_path = path(data_dir, "price_requests")
    baseline_path = path(data_dir, "training_baseline")
    query = watch_request_drift(
        spark, requests_path, baseline_path, f"{workspace}/scores", f"{workspace}/state"
    )
    query.awaitTermination()
    return read_table(spark, f"{workspace}/scores")


def approx_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the day-over-day Kolmogorov-Smirnov statistic for order amounts."""
    orders = read_shop_table(spark, data_dir, "source_orders")
    daily_ks = estimate_day_over_day_ks(orders, "order_timestamp", "total_amount")
    return daily_ks.withColumnRenamed("day", "order_day")


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both model features in the training, live and serving data."""
    baseline, live = _load_samples(spark, data_dir)
    return union_table_results(
        training_baseline=profile_columns(baseline, DEMAND_FEATURES),
        product_stats=profile_columns(live, DEMAND_FEATURES),
        price_requests=profile_columns(
            read_shop_table(spark, data_dir, "price_requests"), DEMAND_FEATURES
        ),
    )
