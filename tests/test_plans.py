"""Check that the main jobs' query plans avoid unnecessary scans, parsing and shuffles."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import rank

from shelfpulse import sizing
from shelfpulse.operators.demand import product_window_stats
from shelfpulse.operators.envelopes import extract_inserted_orders
from shelfpulse.operators.keyed import lookup_join
from shelfpulse.plans import changes, drift, features, models
from shelfpulse.plans.shop import read_shop_table
from tests.support import assert_distributed, data_dir, get_query_plan, count_input_rows


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_query_plan(df)))


def test_window_stats_parse_json_once_and_shuffle_only_partial_sums(spark):
    messages_df = read_shop_table(spark, data_dir("sf0.001"), "order_messages")
    stats_df = product_window_stats(extract_inserted_orders(messages_df), "arrived_at")
    plan = get_query_plan(stats_df)
    assert count_shuffles(stats_df) == 1 and "partial_sum" in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "ReadSchema: struct<arrived_at:timestamp_ntz,msg_value:binary>" in plan


def test_point_in_time_join_shuffles_once_and_pushes_down_time_filter(spark):
    features_df = features.historical_order_features(spark, data_dir("sf0.001"))
    plan = get_query_plan(features_df, "formatted")
    assert count_shuffles(features_df) == 1 and "Join" not in plan
    assert "GreaterThanOrEqual(order_timestamp" in plan


def test_source_table_filter_is_pushed_down_to_change_log_scan(spark):
    history_df = changes.order_version_history(spark, data_dir("sf0.001"))
    assert "EqualTo(source_table,orders)" in get_query_plan(history_df, "formatted")


@pytest.mark.parametrize(
    "query", [models.demand_training_frame, models.split_train_test]
)
def test_training_data_preparation_does_not_shuffle(spark, query):
    assert count_shuffles(query(spark, data_dir("sf0.001"))) == 0


@pytest.mark.parametrize(
    "query",
    [
        drift.column_drift_by_category,
        drift.approx_order_drift,
        changes.approx_capture_lag,
    ],
)
def test_statistical_queries_are_distributed(spark, query):
    assert_distributed(query(spark, data_dir("sf0.001")))


def test_assert_distributed_rejects_cross_join_and_unpartitioned_window(spark):
    df = spark.range(9).select(F.hash("id").alias("n"))
    for unscalable_df in (
        df.crossJoin(df),
        df.select(rank().over(Window.orderBy("n"))),
    ):
        with pytest.raises(AssertionError):
            assert_distributed(unscalable_df)


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    parallel_df, single_partition_df = (
        spark.range(99, numPartitions=partitions) for partitions in (cores, 1)
    )
    assert sizing.ensure_parallelism(parallel_df, "id") is parallel_df
    assert sizing.ensure_parallelism(
        single_partition_df, "id"
    ).rdd.getNumPartitions() == min(cores, 8)


def test_lookup_join_with_small_table_is_lazy(spark):
    orders_df, products_df = (
        read_shop_table(spark, data_dir("sf0.1"), name)
        for name in ("source_orders", "products")
    )
    assert (
        count_input_rows(
            spark, lambda: lookup_join(orders_df, products_df, "product_id")
        )
        == 0
    )
