"""Verify that streaming output is unaffected by batch boundaries, restarts and batch replays.

Each job receives a sample table in three chunks and is restarted between them. Deleting the last
checkpoint commit simulates a crash just before Spark commits the batch, which forces a replay.
"""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfpulse.jobs.features import materialize_features
from shelfpulse.operators.changes import ORDERS_TOPIC, replay_orders
from shelfpulse.operators.envelopes import decode_records
from shelfpulse.operators.pricing import DECISION_COLUMNS
from shelfpulse.plans import (
    changes_sql,
    demand_sql,
    drift_sql,
    features_sql,
    pricing_sql,
)
from shelfpulse.plans.shop import path
from shelfpulse.sources.locations import read_table
from shelfpulse.streaming import (
    capture,
    closed_windows,
    demand,
    features,
    monitoring,
    pricing,
)
from tests.support import assert_matches_sql, data_dir


class RecoveryHarness:
    """Hold a streaming job's paths and run it with simulated crashes and restarts."""

    def __init__(self, spark, home: Path):
        self.spark, self.shop = spark, data_dir("sf0.01")
        self.source, self.output, self.side_output, self.state = (
            str(home / name) for name in ("source", "output", "side_output", "state")
        )

    def run(self, table_name, start_query, order_by=None):
        table = pq.read_table(path(self.shop, table_name))
        indices = np.random.default_rng(8).permutation(len(table))
        if order_by:
            indices = np.argsort(table[order_by].to_numpy())
        Path(self.source).mkdir()
        for chunk_id, chunk in enumerate(np.array_split(indices, 3)):
            pq.write_table(table.take(chunk), f"{self.source}/{chunk_id}.parquet")
            self._forget_last_batch()
            start_query().awaitTermination()
            start_query().awaitTermination()

    def _forget_last_batch(self):
        commits_dir = Path(self.state, "checkpoint", "commits")
        for commit in sorted(
            commits_dir.glob("[0-9]*"), key=lambda file: int(file.name)
        )[-1:]:
            commit.unlink()
            commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)

    def result(self, location=None):
        return read_table(self.spark, location or self.output)

    def expect(self, sql, actual_df=None):
        assert_matches_sql(
            self.result() if actual_df is None else actual_df, sql, self.shop
        )


@pytest.fixture
def trial(spark, tmp_path):
    return RecoveryHarness(spark, tmp_path)


def test_product_stats(spark, trial):
    locations = (trial.source, trial.output, trial.side_output, trial.state)
    trial.run("order_messages", lambda: demand.keep_product_stats(spark, *locations))
    trial.expect(demand_sql.STREAMED_STATS)
    stats_sql = (
        f"SELECT * EXCLUDE (order_count) FROM ({demand_sql.BACKFILL_PRODUCT_STATS})"
    )
    trial.expect(
        f"{stats_sql} WHERE product_id IS NULL", trial.result(trial.side_output)
    )


def test_deduplicated_stats(spark, trial):
    locations = (trial.source, trial.output, trial.state)
    trial.run(
        "order_messages", lambda: demand.keep_stats_without_resends(spark, *locations)
    )
    trial.expect(demand_sql.STREAM_STATS_WITHOUT_RESENDS)


def test_stats_by_order_time(spark, trial):
    locations = (trial.source, trial.output, trial.side_output, trial.state)
    trial.run(
        "order_messages", lambda: demand.keep_stats_by_order_time(spark, *locations)
    )
    trial.expect(demand_sql.STREAM_STATS_BY_ORDER_TIME)
    rejected_df = trial.result(trial.side_output)
    assert {row.reason for row in rejected_df.collect()} == {
        "no_product",
        "no_order_time",
        "late",
    }
    valid_sql = f"SELECT sum(order_count)::BIGINT FROM ({demand_sql.STREAM_STATS_BY_ORDER_TIME})"
    rejected_sql = (
        f"SELECT count(*) - ({valid_sql}) AS count FROM ({changes_sql.INSERTS})"
    )
    trial.expect(rejected_sql, rejected_df.groupBy().count())


def test_closed_windows(spark, trial):
    locations = (trial.source, trial.output, trial.side_output, trial.state)
    trial.run(
        "order_messages",
        lambda: closed_windows.emit_closed_windows(spark, *locations),
        "arrived_at",
    )
    windows_sql = demand_sql.STREAM_CLOSED_WINDOWS
    trial.expect(f"SELECT *, window_start::DATE AS window_day FROM ({windows_sql})")
    assert trial.result(trial.side_output).filter("reason = 'late'").isEmpty()


def test_topic_health(spark, trial):
    locations = (trial.source, trial.output, trial.state)
    trial.run(
        "order_messages", lambda: monitoring.watch_topic_health(spark, *locations)
    )
    trial.expect(changes_sql.STREAM_TOPIC_HEALTH)


def test_change_data_capture(spark, trial):
    locations = (
        [path(trial.shop, "source_orders")],
        trial.source,
        trial.output,
        trial.state,
    )
    trial.run("change_log", lambda: capture.capture_changes(spark, *locations))
    topic_df = trial.result(f"{trial.output}/{ORDERS_TOPIC}")
    cdc_sql = f"SELECT * EXCLUDE (order_timestamp_us) FROM ({changes_sql.CAPTURE_ORDER_CHANGES})"
    trial.expect(cdc_sql, decode_records(topic_df).drop("order_timestamp"))
    assert (
        topic_df.select("partition_no", "msg_offset").distinct().count()
        == topic_df.count()
    )
    merged_sql = changes_sql.MERGE_CHANGES_INTO_ORDERS
    orders_sql = f"SELECT * EXCLUDE (total_amount, last_lsn) FROM ({merged_sql})"
    trial.expect(
        orders_sql, replay_orders(topic_df).drop("total_amount", "last_op", "last_lsn")
    )


def test_mirror_orders(spark, trial):
    locations = (
        path(trial.shop, "source_orders"),
        trial.source,
        trial.output,
        trial.state,
    )
    trial.run("change_log", lambda: capture.mirror_orders(spark, *locations))
    trial.expect(changes_sql.MERGE_CHANGES_INTO_ORDERS)


def test_online_features(spark, trial):
    locations = (
        path(trial.shop, "source_orders"),
        trial.source,
        trial.output,
        trial.state,
    )
    trial.run("change_log", lambda: features.push_online_features(spark, *locations))
    trial.expect(features_sql.STREAM_ONLINE_FEATURES)


def test_feature_lookup(spark, trial):
    materialize_features(spark, path(trial.shop, "bronze_orders"), trial.side_output)
    locations = (trial.source, trial.side_output, trial.output, trial.state)
    trial.run(
        "feature_requests", lambda: features.answer_feature_requests(spark, *locations)
    )
    trial.expect(features_sql.STREAM_FEATURE_LOOKUP)


def test_request_drift(spark, trial):
    locations = (
        trial.source,
        path(trial.shop, "training_baseline"),
        trial.output,
        trial.state,
    )
    trial.run(
        "price_requests", lambda: monitoring.watch_request_drift(spark, *locations)
    )
    trial.expect(drift_sql.STREAM_REQUEST_DRIFT)


def test_price_requests(spark, trial, run_store):
    locations = (trial.source, run_store, trial.output, trial.side_output, trial.state)
    trial.run(
        "price_requests", lambda: pricing.answer_price_requests(spark, *locations)
    )
    trial.expect(pricing_sql.VALID_REQUESTS, trial.result().drop(*DECISION_COLUMNS))
    invalid_sql = f"FROM price_requests ANTI JOIN ({pricing_sql.VALID_REQUESTS}) USING (request_id)"
    trial.expect(invalid_sql, trial.result(trial.side_output))


def test_window_prices(spark, trial, run_store):
    locations = (trial.source, run_store, trial.output, trial.state)
    trial.run("order_messages", lambda: pricing.keep_window_prices(spark, *locations))
    trial.expect(
        f"SELECT *, avg_quantity > 10 AS high_demand FROM ({pricing_sql.STREAMED_FEATURES})",
        trial.result().drop(*DECISION_COLUMNS[1:]),
    )


@pytest.mark.parametrize("arriving", ["order_messages", "feature_requests"])
def test_prices_from_live_demand(spark, trial, run_store, arriving):
    sources = {
        name: path(trial.shop, name) for name in ("order_messages", "feature_requests")
    }
    sources[arriving] = trial.source
    locations = (*sources.values(), run_store, trial.output, trial.state)
    trial.run(arriving, lambda: pricing.price_from_live_demand(spark, *locations))
    trial.expect(
        f"SELECT *, avg_quantity > 10 AS high_demand FROM ({pricing_sql.LAST_LIVE_WINDOWS})",
        trial.result().drop(*DECISION_COLUMNS[1:]),
    )
