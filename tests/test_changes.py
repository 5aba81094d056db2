from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfpulse.functions.times import time_literal, ntz_to_timestamp
from shelfpulse.jobs.topics import audit_topic
from shelfpulse.operators import changes
from shelfpulse.operators.topic_health import compute_partition_health
from shelfpulse.schemas import CHANGE_LOG, MESSAGES, ORDERS
from shelfpulse.sources import topics
from tests.support import (
    NOON,
    add_parquet_file,
    assert_rows_equal,
    at,
    make_envelope,
    create_df,
    make_change_log_row,
    message,
    make_order,
)


def test_only_listed_tables_are_routed(spark):
    tables = [
        "public.orders",
        "public.orders_draft",
        "nonpublic.orders",
        "Public.orders",
        "old.orders",
    ]
    log_df = create_df(
        spark,
        [
            make_change_log_row(n, "c", make_order(n), table)
            for n, table in enumerate(tables)
        ],
        CHANGE_LOG,
    )
    routed_df = changes.route_changes(
        log_df, ["public.orders", "old.orders"], prefix="shop"
    )
    assert_rows_equal(
        routed_df.select("lsn", "topic"),
        [(0, "shop.public.orders"), (4, "shop.old.orders")],
    )
    with pytest.raises(ValueError, match="schema.table"):
        changes.route_changes(log_df, ["orders"])


SNAPSHOTS = st.dictionaries(st.integers(0, 9), st.sampled_from([None, 1, 2]))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(SNAPSHOTS, SNAPSHOTS)
def test_applying_diff_reproduces_new_snapshot(spark, old, new):
    snapshot_dfs = (
        create_df(spark, rows.items(), "key int, value int") for rows in (old, new)
    )
    rebuilt = dict(old)
    for key, op, before, after in changes.diff_snapshots(
        *snapshot_dfs, ["key"]
    ).collect():
        assert (op == "c") == (key not in old)
        assert op != "u" or before != after
        assert rebuilt.pop(key, None) == before
        if op != "d":
            rebuilt[key] = after
    assert rebuilt == new


def make_messages(spark, *values):
    return create_df(
        spark,
        [message(offset, 0, value) for offset, value in enumerate(values)],
        MESSAGES,
    )


def test_redelivered_changes_do_not_revert_updates_or_deletes(spark):
    insert_1 = make_envelope("c", 1, order_id=1, product_id=7, quantity=1)
    insert_2 = make_envelope("c", 2, order_id=2)
    update = make_envelope("u", 3, order_id=1, quantity=5)
    delete = make_envelope("d", 4, order_id=2)
    missing_lsn = make_envelope("u", None, order_id=1, quantity=9)
    missing_key = make_envelope("c", 9, quantity=9)
    messages_df = make_messages(
        spark,
        insert_1,
        insert_2,
        update,
        delete,
        None,
        insert_1,
        insert_2,
        missing_lsn,
        missing_key,
    )
    assert_rows_equal(
        changes.replay_orders(messages_df), [(1, None, 5, None, None, "u", 3)]
    )


def test_reconciliation_classifies_each_mismatch_type(spark):
    def make_insert(order_id, amount):
        return make_envelope(
            "c", order_id, order_id=order_id, quantity=1, total_amount=amount
        )

    deletes = [make_envelope("d", n, order_id=n) for n in (4, 7)]
    messages_df = make_messages(
        spark,
        make_insert(1, 2.504),
        make_insert(2, 2.51),
        make_insert(3, None),
        make_insert(6, 1),
        *deletes,
    )
    orders_df = create_df(
        spark, [(n, None, 1, Decimal("2.50"), None) for n in range(1, 6)], ORDERS
    )
    assert_rows_equal(
        changes.reconcile_orders(messages_df, orders_df),
        [
            (2, "differs", "c", 2),
            (3, "differs", "c", 3),
            (4, "deleted_in_topic", "d", 4),
            (5, "not_in_topic", None, None),
            (6, "not_in_source", "c", 6),
        ],
    )


def test_version_history_handles_delete_and_reinsert(spark, any_slicing):
    entries = [
        (30, "c", make_order(1, 3)),
        (10, "u", make_order(1, 2)),
        (20, "d", make_order(1)),
    ]
    log_rows = [make_change_log_row(*entry) for entry in entries * 2]
    history_df = changes.build_version_history(
        create_df(spark, [make_order(1, 1), make_order(2, 9)], ORDERS),
        changes.filter_order_changes(create_df(spark, log_rows, CHANGE_LOG)),
        "order_id",
    )
    assert_rows_equal(
        history_df.drop("product_id", "total_amount", "order_timestamp"),
        [
            (1, 1, "r", 1, None, at(10), False),
            (1, 2, "u", 2, at(10), at(20), False),
            (1, 3, "c", 3, at(30), None, True),
            (2, 1, "r", 9, None, None, True),
        ],
    )


def test_partition_health_reports_offset_gaps_and_late_messages(spark, any_slicing):
    arrivals = {3: 10, 4: 10, 7: 30, 8: 12.5, 10: 29, 11: 31}
    rows = [message(offset, seconds, None) for offset, seconds in arrivals.items()]
    messages_df = create_df(spark, [*rows, message(5, 0, None, partition=1)], MESSAGES)
    assert_rows_equal(
        compute_partition_health(messages_df),
        [(0, 6, 3, 11, 3, 2, 2, 17_500), (1, 1, 5, 5, 0, 0, 0, 0)],
    )


def test_audit_logs_message_count_and_warns_on_empty_topic(spark, tmp_path, caplog):
    caplog.set_level("INFO", logger="shelfpulse")
    assert audit_topic(
        spark, add_parquet_file(tmp_path / "topic", [], MESSAGES)
    ).isEmpty()
    topic_path = add_parquet_file(tmp_path / "topic", [message(5, 0, None)], MESSAGES)
    audit_df = audit_topic(spark, topic_path, report=f"{tmp_path}/report")
    assert_rows_equal(audit_df, [(0, 5, "tombstone", None, None, None)])
    assert [(record.levelname, record.message) for record in caplog.records] == [
        ("WARNING", "The topic holds no messages"),
        ("INFO", "The topic holds 1 messages"),
    ]


def test_kafka_url_is_parsed_into_reader_options():
    topic = topics.open_topic(
        "kafka://a:9092,b:9092/shop.public.orders?kafka.security.protocol=SSL"
    )
    assert topic.reader_options("latest", 500) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "shop.public.orders",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": "250000",
    }


def test_kafka_records_round_trip_and_preserve_per_key_order(spark):
    rows = [("orders", position, b"key", bytes([position])) for position in (2, 0, 1)]
    outgoing_df = create_df(
        spark, rows, "topic string, position bigint, msg_key binary, msg_value binary"
    )
    broker_columns = {
        "partition": lit(0),
        "offset": lit(0).cast("bigint"),
        "timestamp": ntz_to_timestamp(time_literal(NOON)),
    }
    incoming_df = topics.from_kafka_records(
        topics.to_kafka_records(outgoing_df).withColumns(broker_columns)
    )
    assert incoming_df.dtypes == create_df(spark, [], MESSAGES).dtypes
    assert [(row.arrived_at, row.msg_value[0]) for row in incoming_df.collect()] == [
        (NOON, 0),
        (NOON, 1),
        (NOON, 2),
    ]
