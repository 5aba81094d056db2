"""Tests for JDBC access, using an in-memory Derby database in the Spark JVM."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from shelfpulse.jobs.features import snapshot_orders
from shelfpulse.operators.demand import STATS_KEY
from shelfpulse.schemas import (
    MESSAGES,
    ORDERS,
    PRODUCT_STATS,
    PRODUCTS,
)
from shelfpulse.sources.database import (
    Connection,
    DatabaseTable,
    scan_query,
    scan_table,
)
from shelfpulse.sources.locations import upsert
from shelfpulse.streaming.demand import keep_product_stats
from shelfpulse.streaming.running import Pace
from shelfpulse.streaming.wall_clock import keep_live_stats, stop_when_drained
from tests.support import (
    NOON,
    add_parquet_file,
    assert_rows_equal,
    at,
    make_envelope,
    create_df,
    message,
    count_input_rows,
)

AMBIGUOUS_DST_TIME = datetime(2025, 11, 2, 1, 30, 0, 123_456)
ORDER_ROWS = [
    *((n, 7 if n < 150 else n, 1, Decimal("0.10"), at(n)) for n in range(300)),
    (9_000_000_001, None, -2, Decimal("99999999.99"), None),
    (9_000_000_002, None, 2**31 - 1, Decimal("-0.01"), AMBIGUOUS_DST_TIME),
]
STATS_ROWS = [(1, 2.5, at(0), None), (1, None, at(10), at(20)), (2, 4.0, at(0), at(10))]


@pytest.fixture(scope="module")
def connection(spark):
    """Yield a Derby connection with the JVM default time zone set to a non-UTC zone."""
    jvm = spark._jvm
    jvm.System.setProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
    timezone_cls = jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    yield Connection("jdbc:derby:memory:tests;create=true", max_connections=4)
    timezone_cls.setDefault(original_timezone)


@pytest.fixture
def store(spark, connection):
    def create_table(rows, schema, keys):
        table = DatabaseTable(connection, f"table_{uuid4().hex}", keys)
        table.create(spark, schema)
        table.insert(create_df(spark, rows, schema))
        return table

    return create_table


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    ("split_by", "bounds"),
    [
        ([], []),
        *(([name], []) for name in ORDERS.names),
        (["order_timestamp"], ["2024-01-01T12:01", str(AMBIGUOUS_DST_TIME)]),
        (["product_id"], ["200", "7", "7", "1e3"]),
    ],
)
def test_partitioned_read_returns_each_row_once(
    spark, connection, store, split_by, bounds
):
    table_name = store(ORDER_ROWS, ORDERS, ["order_id"]).name
    orders_df = scan_table(spark, connection, table_name, split_by, bounds)
    assert orders_df.dtypes == create_df(spark, [], ORDERS).dtypes
    assert_rows_equal(orders_df, ORDER_ROWS)


def test_read_partitions_are_balanced_despite_id_gaps(spark, store):
    sizes = get_partition_sizes(store(ORDER_ROWS, ORDERS, ["order_id"]).read(spark))
    assert sorted(sizes) == [75, 75, 76, 76]


@pytest.mark.parametrize(
    "keys", [["hot", "moment"], ["stats_day"], ["name"], ["share"]]
)
def test_read_is_partitioned_by_any_key_type_without_prescan(
    spark, connection, store, keys
):
    schema = StructType.fromDDL(
        "hot long, moment timestamp_ntz, stats_day date, name string, share double"
    )
    rows = [
        (7, at(10 * n), at(86_400 * n).date(), f"it's {n:03}", n / 7)
        for n in range(400)
    ]
    rows.append((-(2**63), datetime(1, 1, 1), date(9999, 12, 31), "", -1e300))
    table = store(rows, schema, ["moment"])
    assert (
        count_input_rows(spark, lambda: scan_table(spark, connection, table.name, keys))
        == 0
    )
    assert_rows_equal(
        result_df := scan_table(spark, connection, table.name, keys), rows
    )
    assert max(get_partition_sizes(result_df)) < 150
    bound = str(rows[200][schema.names.index(keys[-1])])
    assert_rows_equal(
        scan_table(spark, connection, table.name, keys[-1:], [bound]), rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "", Decimal(1), None), (2, "it's ż", Decimal(2), "")]]
)
def test_empty_tables_and_special_strings_round_trip(spark, store, rows):
    assert_rows_equal(store(rows, PRODUCTS, ["product_id"]).read(spark), rows)


def test_pushdown_query_sees_timestamps_without_timezone_shift(
    spark, connection, store
):
    stats_table = store(STATS_ROWS, PRODUCT_STATS, STATS_KEY)
    query = (
        f"SELECT product_id, HOUR(window_start) AS hour_of_day FROM {stats_table.name}"
    )
    result_df = scan_query(spark, connection, query, split_by=["product_id"])
    assert result_df.columns == ["product_id", "hour_of_day"]
    assert_rows_equal(result_df, [(1, 12), (1, 12), (2, 12)])


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, store):
    stats_table = store(STATS_ROWS, PRODUCT_STATS, STATS_KEY)
    batch = [(2, None, at(0), None), (3, 9.0, at(0), at(10))]
    for _ in range(2):
        upsert(create_df(spark, batch, PRODUCT_STATS), stats_table)
        assert_rows_equal(stats_table.read(spark), STATS_ROWS[:2] + batch)


def test_upsert_runs_one_merge_per_key_range(spark, connection, store, monkeypatch):
    orders_table = store(ORDER_ROWS[::2], ORDERS, ["order_id"])
    original_execute = Connection.execute
    key_ranges = []

    def record_merge_range(self, spark, statement):
        if statement.startswith("MERGE"):
            bounds_query = f"SELECT MIN(order_id) AS low, MAX(order_id) AS high FROM {statement.split()[5]}"
            key_ranges.append(connection.fetch(spark, bounds_query).first())
        original_execute(self, spark, statement)

    monkeypatch.setattr(Connection, "execute", record_merge_range)
    upsert(create_df(spark, ORDER_ROWS, ORDERS), orders_table)
    bounds = [bound for key_range in sorted(key_ranges) for bound in key_range]
    assert len(key_ranges) == 4 and bounds == sorted(bounds)
    assert_rows_equal(orders_table.read(spark), ORDER_ROWS)


def test_upsert_tolerates_transient_failure_and_duplicate_writes(
    spark, connection, store, monkeypatch
):
    stats_table = store([], PRODUCT_STATS, STATS_KEY)
    original_jdbc = DataFrameWriter.jdbc
    errors = [OSError("connection reset")]

    def write_twice(*args, **kwargs):
        original_jdbc(*args, **kwargs)
        if errors:
            raise errors.pop()
        original_jdbc(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    upsert(create_df(spark, STATS_ROWS, PRODUCT_STATS), stats_table)
    assert_rows_equal(stats_table.read(spark), STATS_ROWS)
    staging_tables_query = f"SELECT tablename FROM sys.systables WHERE tablename LIKE '{stats_table.name.upper()}_%'"
    assert scan_query(spark, connection, staging_tables_query).isEmpty()


def test_snapshot_loads_lake_from_database(spark, store, tmp_path):
    lake_df = snapshot_orders(
        spark, store(ORDER_ROWS, ORDERS, ["order_id"]), str(tmp_path), NOON
    )
    assert_rows_equal(lake_df, [(*row, NOON) for row in ORDER_ROWS])


def test_product_stats_stream_into_database(spark, store, tmp_path):
    stats_table = store(STATS_ROWS, PRODUCT_STATS, STATS_KEY)
    for offset, quantity in enumerate([10, 13]):
        insert = message(offset, 1, make_envelope("c", product_id=2, quantity=quantity))
        topic_path = add_parquet_file(tmp_path / "topic", [insert], MESSAGES)
    rejects_path = f"{tmp_path}/rejects"
    state_path = f"{tmp_path}/state"
    trigger = Pace(batch_size=1)
    keep_product_stats(
        spark, topic_path, stats_table, rejects_path, state_path, pace=trigger
    ).awaitTermination()
    assert_rows_equal(
        stats_table.read(spark), [*STATS_ROWS[:2], (2, 11.0, at(0), at(10))]
    )


def test_closed_wall_clock_windows_are_upserted_into_database(spark, store, tmp_path):
    stats_table = store(STATS_ROWS, PRODUCT_STATS, STATS_KEY)
    window_size = timedelta(seconds=1)
    topic_path = add_parquet_file(tmp_path / "topic", [], MESSAGES)
    query = keep_live_stats(
        spark,
        topic_path,
        stats_table,
        f"{tmp_path}/bad",
        f"{tmp_path}/state",
        size=window_size,
    )
    add_parquet_file(
        topic_path,
        [message(1, 0, make_envelope("c", product_id=9, quantity=3))],
        MESSAGES,
    )
    stop_when_drained(query, window_size)
    averages_df = stats_table.read(spark).select("product_id", "avg_quantity")
    assert_rows_equal(averages_df, [*(row[:2] for row in STATS_ROWS), (9, 3.0)])


def test_connection_repr_hides_credentials():
    # The host and password are dummy values.
    connection = Connection(
        "jdbc:postgresql://db.invalid/?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(DatabaseTable(connection, "orders", ["order_id"]))
