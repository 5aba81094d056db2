"""Change data capture (CDC): extract changes from tables and logs, apply them, and reconcile."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from shelfpulse.functions.rows import any_of, null_safe_equal
from shelfpulse.functions.times import time_literal
from shelfpulse.operators.envelopes import decode_changes
from shelfpulse.operators.keyed import get_latest_per_key
from shelfpulse.operators.ordered import next_value, with_running_aggregates, sum_before
from shelfpulse.operators.skew import find_hot_groups
from shelfpulse.schemas import ORDERS

ORDERS_TABLE = "public.orders"
TOPIC_PREFIX = "dbserver1"
ORDERS_TOPIC = f"{TOPIC_PREFIX}.{ORDERS_TABLE}"
LOGGED_OPS = ("c", "u", "d")

# Amounts are serialised as doubles, so compare them with a half-cent tolerance.
AMOUNT_TOLERANCE = 0.005


def snapshot_changes(df: DataFrame, table: str, snapshot_time: datetime) -> DataFrame:
    """One snapshot read, at log position 0, for each row of the table named ``schema.table``."""
    schema_name, table_name = _split_table_name(table)
    return df.select(
        lit(0).cast("bigint").alias("lsn"),
        time_literal(snapshot_time).alias("committed_at"),
        lit(schema_name).alias("source_schema"),
        lit(table_name).alias("source_table"),
        lit("r").alias("op"),
        "*",
    )


def route_changes(
    changes: DataFrame,
    include_tables: Sequence[str] = (ORDERS_TABLE,),
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Keep the changes of exactly the listed tables, with ``topic`` as ``prefix.schema.table``."""
    topic = concat_ws(".", lit(prefix), "source_schema", "source_table")
    return changes.filter(any_of(map(_is_from_table, include_tables))).withColumn(
        "topic", topic
    )


def _split_table_name(table: str) -> tuple[str, str]:
    schema_name, _, table_name = table.partition(".")
    if not schema_name or not table_name:
        raise ValueError(f"Name tables as schema.table, not {table!r}")
    return schema_name, table_name


def _is_from_table(table: str) -> Column:
    schema_name, table_name = _split_table_name(table)
    return (col("source_schema") == schema_name) & (col("source_table") == table_name)


def filter_order_changes(change_log: DataFrame) -> DataFrame:
    """Return order inserts, updates and deletes that have an ``order_id``. Duplicates are kept."""
    is_valid_change = col("op").isin(*LOGGED_OPS) & col("order_id").isNotNull()
    changes = change_log.filter(_is_from_table(ORDERS_TABLE) & is_valid_change)
    return changes.select("lsn", "committed_at", "op", *ORDERS.names)


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of a keyed table.

    Each non-key column appears as ``before_<name>`` and ``after_<name>``.
    """
    value_cols = [name for name in new.columns if name not in keys]
    before = old.select(*keys, struct(*value_cols).alias("before"))
    after = new.select(*keys, struct(*value_cols).alias("after"))
    op = (
        when(col("before").isNull(), "c")
        .when(col("after").isNull(), "d")
        .when(~null_safe_equal("before", "after", value_cols), "u")
    )
    diff_cols = (
        col(side)[n].alias(f"{side}_{n}")
        for side in ("before", "after")
        for n in value_cols
    )
    joined = before.join(after, list(keys), "full")
    return joined.select(*keys, op.alias("op"), *diff_cols).filter(
        col("op").isNotNull()
    )


def get_latest_order_changes(messages: DataFrame) -> DataFrame:
    """Return each order's latest change as the order columns plus ``last_op`` and ``last_lsn``.

    Changes are ordered by LSN, not arrival time, so a redelivery never overwrites a newer change.
    """
    changes = (
        decode_changes(messages).filter(col("order_id").isNotNull()).drop("arrived_at")
    )
    latest = get_latest_per_key(
        changes, ["order_id"], ["lsn", "msg_offset", "partition_no"]
    )
    return latest.select(
        *ORDERS.names, col("op").alias("last_op"), col("lsn").alias("last_lsn")
    )


def replay_orders(messages: DataFrame) -> DataFrame:
    """Rebuild the current orders from topic messages alone, excluding deleted orders."""
    return get_latest_order_changes(messages).filter(col("last_op") != "d")


def reconcile_orders(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders that differ between a CDC topic and its source, with the mismatch type."""
    topic = get_latest_order_changes(messages).select(
        "order_id", struct("*").alias("topic")
    )
    source = orders.select("order_id", struct("*").alias("source"))
    topic_amount = col("topic.total_amount")
    source_amount = col("source.total_amount").cast("double")
    amounts_match = coalesce(
        F.abs(topic_amount - source_amount) <= AMOUNT_TOLERANCE,
        topic_amount.eqNullSafe(source_amount),
    )
    other_cols_match = null_safe_equal(
        "topic", "source", ["product_id", "quantity", "order_timestamp"]
    )
    is_deleted = col("topic.last_op") == "d"
    mismatch_type = (
        when(col("topic").isNull(), "not_in_topic")
        .when(col("source").isNull(), when(~is_deleted, "not_in_source"))
        .when(is_deleted, "deleted_in_topic")
        .when(~(amounts_match & other_cols_match), "differs")
    )
    return (
        topic.join(source, "order_id", "full")
        .select(
            "order_id",
            mismatch_type.alias("problem"),
            "topic.last_op",
            "topic.last_lsn",
        )
        .filter(col("problem").isNotNull())
    )


def build_version_history(
    snapshot: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Build an SCD Type 2 history of row versions since ``snapshot``, with validity intervals.

    A delete closes the previous version and produces no row of its own.
    """

    def union_with_snapshot(change_log: DataFrame) -> DataFrame:
        # Snapshot rows have a null LSN, so they sort first.
        return snapshot.withColumn("op", lit("r")).unionByName(
            change_log, allowMissingColumns=True
        )

    is_upsert = col("op") != "d"
    history = with_running_aggregates(
        union_with_snapshot(changes.dropDuplicates([key, "lsn"])),
        keys=[key],
        order_by=["lsn"],
        columns={
            "earlier_versions": sum_before(is_upsert.cast("int")),
            "valid_to": next_value(col("committed_at")),
        },
        hot=find_hot_groups(union_with_snapshot(changes), [key], ["lsn"]),
    )
    return history.filter(is_upsert).select(
        key,
        (col("earlier_versions") + 1).cast("int").alias("version"),
        "op",
        *(name for name in snapshot.columns if name != key),
        col("committed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
