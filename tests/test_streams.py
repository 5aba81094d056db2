"""Tests for starting offsets, window finalization and failure handling in streaming jobs."""

import time
from datetime import timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfpulse.functions.times import utc_now
from shelfpulse.operators.changes import ORDERS_TOPIC
from shelfpulse.operators.demand import product_window_stats
from shelfpulse.operators.topic_health import compute_partition_health
from shelfpulse.plans import changes_sql, demand_sql
from shelfpulse.plans.demand import stream_stats_by_wall_clock
from shelfpulse.plans.shop import path
from shelfpulse.schemas import CHANGE_LOG, MESSAGES, ORDERS, PRODUCT_STATS
from shelfpulse.sources import folders
from shelfpulse.sources.locations import read_table
from shelfpulse.sources.tables import KeyedTable
from shelfpulse.streaming import capture, closed_windows, demand, wall_clock
from shelfpulse.streaming.running import Pace
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    at,
    data_dir,
    make_envelope,
    create_df,
    make_change_log_row,
    message,
    to_epoch_micros,
    make_order,
)


def insert(offset, seconds=0, quantity=1, partition=0, product_id=7, **fields):
    value = make_envelope(
        "c", order_id=offset, product_id=product_id, quantity=quantity, **fields
    )
    return message(offset, seconds, value, partition)


@pytest.fixture
def aside(tmp_path):
    return f"{tmp_path}/aside"


@pytest.fixture
def places(tmp_path):
    """Create an empty topic directory and return the topic, output and state paths."""
    (tmp_path / "topic").mkdir()
    return [f"{tmp_path}/{name}" for name in ("topic", "output", "state")]


def test_latest_starting_offsets_apply_only_on_first_start(spark, places):
    topic, output, _ = places
    batches = [
        [insert(1), insert(2)],
        [insert(3, -60), insert(1, partition=1)],
        [insert(4)],
    ]
    for messages in batches:
        add_parquet_file(topic, messages, MESSAGES)
        capture.deliver_orders(spark, *places).awaitTermination()
    delivered_df = read_table(spark, output).select(
        "partition_no", "msg_offset", "proc_time"
    )
    assert_rows_equal(delivered_df, [(0, 3, at(-60)), (1, 1, at(0)), (0, 4, at(0))])


def test_restart_with_latest_offsets_skips_no_messages(spark, places):
    topic, output, _ = places
    for offset, starting_offsets in enumerate(["earliest", "latest"]):
        add_parquet_file(topic, [insert(offset)], MESSAGES)
        capture.deliver_orders(
            spark, *places, start=starting_offsets
        ).awaitTermination()
    assert read_table(spark, output).count() == 2


def test_late_change_log_row_is_delivered_to_existing_consumer(spark, places, tmp_path):
    topics, output, state = places
    topic = f"{topics}/{ORDERS_TOPIC}"
    orders = add_parquet_file(tmp_path / "orders", [make_order(1)], ORDERS)
    for lsns in ([100], [200, 50, 100]):
        log = add_parquet_file(
            tmp_path / "log",
            [make_change_log_row(lsn, "c", make_order(lsn)) for lsn in lsns],
            CHANGE_LOG,
        )
        capture.capture_changes(
            spark, [orders], log, topics, f"{state}-2"
        ).awaitTermination()
        capture.deliver_orders(spark, topic, output, state).awaitTermination()
    assert_rows_equal(read_table(spark, output).select("order_id"), [(50,), (200,)])
    assert (
        compute_partition_health(read_table(spark, topic))
        .filter("missing_offsets > 0")
        .isEmpty()
    )


def test_cdc_writes_each_table_to_separate_topic(spark, places, tmp_path, aside):
    topics, output, state = places
    tables = ["public.orders", "archive.orders"]
    empty_snapshot = add_parquet_file(tmp_path / "orders", [], ORDERS)
    changes = [
        make_change_log_row(1, "c", make_order(1, 2), tables[0]),
        make_change_log_row(2, "c", make_order(2, 40), tables[1]),
    ]
    log = add_parquet_file(tmp_path / "log", changes, CHANGE_LOG)
    query = capture.capture_changes(
        spark, [empty_snapshot] * 2, log, topics, f"{state}-2", tables
    )
    query.awaitTermination()
    topic = f"{topics}/{ORDERS_TOPIC}"
    demand.keep_product_stats(spark, topic, output, aside, state).awaitTermination()
    assert_rows_equal(read_table(spark, output), [(7, 2.0, at(0), at(10))])
    assert read_table(spark, f"{topics}/dbserver1.archive.orders").count() == 1


def test_backlog_runs_in_multiple_batches_with_rocksdb_state(
    spark, places, aside, monkeypatch
):
    topic, output, state = places
    monkeypatch.setattr(folders, "BATCH_BYTES_PER_CORE", 1)
    for offset in range(3):
        add_parquet_file(topic, [insert(offset, quantity=offset)], MESSAGES)
    query = demand.keep_product_stats(spark, topic, output, aside, state)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert_rows_equal(read_table(spark, output), [(7, 1.0, at(0), at(10))])


def test_out_of_order_backlog_emits_all_closed_windows(spark, places, aside):
    topic, output, state = places
    messages = pq.read_table(path(data_dir("sf0.01"), "order_messages"))
    for partition in set(messages["partition_no"].to_pylist()):
        partition_messages = messages.filter(pc.field("partition_no") == partition)
        pq.write_table(partition_messages, f"{topic}/{partition}.parquet")
    trigger = Pace(batch_size=1)
    query = closed_windows.emit_closed_windows(
        spark, topic, output, aside, state, pace=trigger
    )
    assert len(query.recentProgress) > 1
    windows_df = read_table(spark, output, PRODUCT_STATS)
    assert_matches_sql(windows_df, demand_sql.STREAM_CLOSED_WINDOWS, data_dir("sf0.01"))


def test_running_job_rejects_late_orders_after_watermark_delay(spark, places, aside):
    topic, output, state = places
    query = closed_windows.emit_closed_windows(
        spark,
        topic,
        output,
        aside,
        state,
        delay=timedelta(seconds=5),
        pace=Pace("0 seconds"),
    )
    try:
        for messages in (
            [insert(1, 1, 10), insert(2, 14, product_id=None)],
            [insert(3, 2, 20), message(4, 20, None)],
            [insert(5, 3, 90)],
        ):
            add_parquet_file(topic, messages, MESSAGES)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        read_table(spark, output, PRODUCT_STATS), [(7, 15.0, at(0), at(10))]
    )
    rejected_df = read_table(spark, aside).select("msg_offset", "reason")
    assert_rows_equal(rejected_df, [(2, "no_product"), (5, "late")])


def test_any_message_at_window_end_closes_window(spark, places, aside):
    topic, output, state = places

    def process_messages(*messages):
        add_parquet_file(topic, messages, MESSAGES)
        closed_windows.emit_closed_windows(
            spark, topic, output, aside, state
        ).awaitTermination()
        return read_table(spark, output, PRODUCT_STATS)

    assert_rows_equal(process_messages(insert(1, 1, quantity=10)), [])
    assert_rows_equal(process_messages(insert(2, 9.999, quantity=13)), [])
    assert_rows_equal(
        process_messages(message(3, 10, None)), [(7, 11.0, at(0), at(10))]
    )


def test_allowed_lateness_is_ten_minutes_after_window_end(spark, places, tmp_path):
    topic, output, state = places
    fields = {"order_timestamp": to_epoch_micros(at(3))}
    add_parquet_file(
        topic,
        [insert(1, 610, **fields), insert(2, 610.001, **fields), insert(3)],
        MESSAGES,
    )
    demand.keep_stats_by_order_time(
        spark, topic, output, f"{tmp_path}/aside", state
    ).awaitTermination()
    assert_rows_equal(read_table(spark, output), [(7, 1.0, at(0), at(10), 1)])
    rejected_df = read_table(spark, f"{tmp_path}/aside").select("order_id", "reason")
    assert_rows_equal(rejected_df, [(2, "late"), (3, "no_order_time")])


@pytest.mark.parametrize("failures", [3, 4])
def test_failed_write_recovers_on_retry_or_restart(
    spark, places, tmp_path, monkeypatch, failures
):
    topic, output, state = places
    add_parquet_file(topic, [insert(1, quantity=10)], MESSAGES)
    add_parquet_file(topic, [insert(2, quantity=20)], MESSAGES)
    original_merge = KeyedTable.merge
    errors = [OSError("storage is away")] * failures

    def flaky_merge(table, df):
        original_merge(table, df)
        if errors:
            raise errors.pop()

    def run_query():
        trigger = Pace(batch_size=1)
        query = demand.keep_product_stats(
            spark, topic, output, f"{tmp_path}/rejects", state, pace=trigger
        )
        query.awaitTermination()

    monkeypatch.setattr(KeyedTable, "merge", flaky_merge)
    if failures > 3:
        with pytest.raises(StreamingQueryException, match="storage is away"):
            run_query()
    run_query()
    assert_rows_equal(read_table(spark, output), [(7, 15.0, at(0), at(10))])


def test_live_stats_include_all_inserts_across_windows_and_restart(
    spark, places, aside, tmp_path, monkeypatch
):
    topic, output, state = places
    window_size = timedelta(seconds=1)
    journal = f"{tmp_path}/journal"
    existing_row = (7, 5.0, at(0), at(10))
    KeyedTable(spark, output, ["window_start"]).merge(
        create_df(spark, [existing_row], PRODUCT_STATS)
    )
    original_merge = KeyedTable.merge
    errors = [OSError("storage is away")] * 2

    def flaky_merge(table, df):
        if errors:
            raise errors.pop()
        original_merge(table, df)

    def start_query():
        locations = (topic, output, aside, state, "latest", journal)
        return wall_clock.keep_live_stats(
            spark, *locations, window_size, Pace("500 milliseconds", 1)
        )

    monkeypatch.setattr(KeyedTable, "merge", flaky_merge)
    add_parquet_file(topic, [insert(99, quantity=99)], MESSAGES)
    query = start_query()
    for n in range(0, 18, 3):
        inserts = [
            insert(n, 0, n),
            insert(n + 1, 0, 30),
            insert(n + 2, product_id=None),
        ]
        add_parquet_file(topic, inserts, MESSAGES)
    while not any(
        progress.sources[0].numInputRows for progress in query.recentProgress
    ):
        assert not query.awaitTermination(0.1)
    query.stop()
    wall_clock.stop_when_drained(start_query(), window_size)

    inserts, windows_df, rejected_df = (
        read_table(spark, location) for location in (journal, output, aside)
    )
    assert_rows_equal(inserts.select("msg_offset"), list(zip(range(18))))
    expected = (
        product_window_stats(inserts, "proc_time", window_size)
        .drop("order_count")
        .collect()
    )
    assert_rows_equal(
        windows_df, [existing_row, *(row for row in expected if row.product_id)]
    )
    assert_rows_equal(rejected_df, [row for row in expected if not row.product_id])
    assert rejected_df.count() > 2 and not errors


def test_wall_clock_windows_close_while_topic_is_idle(spark, places, aside):
    topic, output, state = places
    window_size = timedelta(seconds=2)
    add_parquet_file(topic, [insert(1, quantity=99)], MESSAGES)
    query = wall_clock.emit_wall_clock_windows(
        spark,
        topic,
        output,
        aside,
        state,
        size=window_size,
        pace=Pace("200 milliseconds"),
    )
    try:
        sent_at = utc_now()
        add_parquet_file(
            topic, [insert(2, quantity=10), insert(3, quantity=13)], MESSAGES
        )
        while not (windows := read_table(spark, output, PRODUCT_STATS).collect()):
            assert query.isActive and utc_now() < sent_at + timedelta(seconds=60)
            time.sleep(0.1)
    finally:
        query.stop()
    ((product_id, avg_quantity, start, end),) = windows
    assert (product_id, avg_quantity, end - start) == (7, 11.0, window_size)
    assert sent_at - window_size < end <= utc_now()


def test_single_file_topic_produces_one_wall_clock_window(spark):
    started_at = utc_now()
    windows_df = stream_stats_by_wall_clock(spark, data_dir("sf0.01"))
    ((start, end),) = (
        windows_df.select("window_start", "window_end").distinct().collect()
    )
    assert started_at < end <= utc_now() and end - start == timedelta(seconds=10)
    expected_sql = f"""
        SELECT product_id, trunc(avg(quantity)) AS avg_quantity FROM ({changes_sql.INSERTS})
        WHERE product_id IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(
        windows_df.select("product_id", "avg_quantity"),
        expected_sql,
        data_dir("sf0.01"),
    )
