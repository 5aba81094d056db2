"""Test the skew-aware operators against plain Python reference implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from shelfpulse.operators import ordered
from shelfpulse.operators.keyed import (
    as_of_join,
    get_latest_per_key,
    lookup_join,
    semi_join,
)
from shelfpulse.operators.skew import HotGroups, find_hot_groups
from shelfpulse.sizing import MAX_BROADCAST_KEYS_SETTING
from tests.support import assert_rows_equal, at, create_df, get_query_plan

SKEWED_KEYS = [7] * 6 + [None, None, 1, 2, 3]


@pytest.mark.parametrize("keys", [["key"], []], ids=["by_key", "whole_table"])
def test_running_aggregates_match_python_reference(spark, any_slicing, keys):
    rng = random.Random(1)
    sort_values = [None, *rng.sample(range(-(2**61), 2**61), 399)]
    rows = [
        (rng.choice(SKEWED_KEYS), n, rng.choice([None] * 9 + [rng.randint(-9, 9)]))
        for n in sort_values
    ]
    value = col("value")
    aggregates = {
        "sum_before": ordered.sum_before(value),
        "group_sum": ordered.group_sum(value),
        "max_before": ordered.max_before(value),
        "last_before": ordered.last_before(value),
        "next_place": ordered.next_value(col("place")),
    }
    df = create_df(spark, rows, "key int, place bigint, value int")

    expected = []
    for row in rows:
        group = [other for other in rows if not keys or other[0] == row[0]]
        group.sort(key=lambda other: (other[1] is not None, other[1]))
        index = group.index(row)
        non_null_values = [other[2] for other in group if other[2] is not None]
        preceding = [other[2] for other in group[:index] if other[2] is not None]
        following = [other[1] for other in group[index + 1 :]] + [None]
        total = sum(non_null_values) if non_null_values else None
        expected.append(
            (
                *row,
                sum(preceding),
                total,
                max(preceding, default=None),
                [None, *preceding][-1],
                following[0],
            )
        )
    assert_rows_equal(
        ordered.with_running_aggregates(df, keys, ["place"], aggregates), expected
    )


def test_only_hot_groups_are_split_into_balanced_slices(spark):
    id_col = col("id")
    # Half of the hot key's rows share the same time value.
    df = spark.range(1_200_000).select(
        when(id_col < 400_000, 7).otherwise(id_col).alias("key"),
        greatest(id_col, lit(200_000)).alias("time"),
        id_col,
    )
    hot_groups = find_hot_groups(df, ["key"], ["time", "id"])
    slice_sizes = dict(hot_groups.with_slice(df).groupBy("_slice").count().collect())
    assert slice_sizes.pop(None) == 800_000
    assert max(slice_sizes.values()) < 1_200_000 / 8 / 2


@pytest.mark.parametrize("count", [1, 2, 7, 8, 13])
def test_slice_index_counts_boundaries_at_or_before_row(spark, count):
    boundary_schema = StructType.fromDDL("_group bigint, id bigint")
    hot_groups = HotGroups(
        [], ["id"], [(0, 3 * n) for n in range(1, count + 1)], boundary_schema, tasks=1
    )
    assert_rows_equal(
        hot_groups.with_slice(spark.range(50)),
        [(n, min(n // 3, count)) for n in range(50)],
    )


def test_running_aggregates_balance_hot_group_across_partitions_in_one_shuffle(spark):
    df = spark.range(1_600_000).withColumn("key", least("id", lit(7)))
    ranked_df = ordered.with_running_aggregates(
        df, ["key"], ["id"], {"rank": ordered.sum_before(lit(1))}
    )
    assert "hashpartitioning(_task" not in get_query_plan(ranked_df)
    partition_stats = (
        ranked_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("rank"))
        .collect()
    )
    assert max(size for _, size, _ in partition_stats) < 1.5 * 1_600_000 / 8
    assert max(rank for _, _, rank in partition_stats) == 1_600_000 - 8


def test_uniform_key_distribution_has_no_hot_groups(spark):
    df = spark.range(500_000).select(floor(col("id") / 50).alias("key"))
    assert not find_hot_groups(df, ["key"])


def test_latest_per_key_selects_whole_rows_and_ranks_nulls_lowest(spark):
    rows = [
        (1, 5, "old"),
        (1, 6, None),
        (2, None, "b"),
        (2, -1, "a"),
        (None, 1, "x"),
        (None, 1, "y"),
    ]
    df = create_df(spark, rows, "key int, version int, text string")
    assert_rows_equal(
        get_latest_per_key(df, ["key"], ["version"]),
        [(1, 6, None), (2, -1, "a"), (None, 1, "y")],
    )


@pytest.mark.parametrize("row_id", [None, "id"])
def test_lookup_join_matches_dict_lookup(spark, any_slicing, row_id):
    rng = random.Random(2)
    distinct_rows = [(rng.choice(SKEWED_KEYS), record_id) for record_id in range(200)]
    rows = distinct_rows + distinct_rows[:30]
    names = {7: "hot", 1: "cold", 9: "unused"}
    lookup_df = create_df(spark, names.items(), "key bigint, name string")
    joined_df = lookup_join(
        create_df(spark, rows, "key int, id int"), lookup_df, "key", row_id
    )
    assert_rows_equal(
        joined_df,
        [(key, n, names.get(key)) for key, n in (distinct_rows if row_id else rows)],
    )


@pytest.mark.parametrize("broadcast_limit", ["3", "4"])
def test_semi_join_filters_rows_and_respects_broadcast_limit(
    spark, small_slices, configure, broadcast_limit
):
    configure(MAX_BROADCAST_KEYS_SETTING, broadcast_limit)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = list(enumerate(SKEWED_KEYS * 9 + [50, 51]))
    keys_df = create_df(spark, [(7,), (7,), (None,), (50,)], "key int")
    matched_df = semi_join(create_df(spark, rows, "id int, key int"), keys_df, "key")
    assert ("SortMergeJoin" in get_query_plan(matched_df)) == (broadcast_limit == "3")
    assert_rows_equal(matched_df, [row for row in rows if row[1] in (7, 50)])


def test_find_hot_groups_detects_heavily_duplicated_sort_keys(spark):
    df = spark.range(300_000).select(
        lit(7).alias("key"), least("id", lit(200_000)).alias("time")
    )
    assert find_hot_groups(df, ["key"], ["time"]).has_piles
    assert not find_hot_groups(df.distinct(), ["key"], ["time"]).has_piles


@pytest.mark.parametrize(
    "has_piles", [False, True], ids=["one_shuffle", "reduced_first"]
)
@pytest.mark.parametrize("max_age", [None, timedelta(seconds=2)])
def test_as_of_join_matches_brute_force_search(
    spark, any_slicing, monkeypatch, max_age, has_piles
):
    monkeypatch.setattr(HotGroups, "has_piles", has_piles)
    rng = random.Random(3)
    timestamps = [None, *[at(20)] * 15, *map(at, range(40))]
    requests = [
        (n, rng.choice([*SKEWED_KEYS, 9]), rng.choice(timestamps)) for n in range(300)
    ]
    history = [
        (
            rng.choice(SKEWED_KEYS),
            rng.choice(timestamps),
            load_id,
            rng.choice([None, load_id]),
        )
        for load_id in range(60)
    ]
    joined_df = as_of_join(
        create_df(
            spark, requests + requests[:40], "id int, key int, asked timestamp_ntz"
        ),
        create_df(
            spark, history * 2, "key int, since timestamp_ntz, load int, value int"
        ),
        key="key",
        time="asked",
        history_time="since",
        max_age=max_age,
        newest_by=["load"],
        row_id="id",
    )

    expected = []
    for request_id, key, request_time in requests:
        key_history = [
            row for row in history if key is not None and row[0] == key and row[1]
        ]
        candidates = [
            row for row in key_history if request_time and row[1] <= request_time
        ]
        candidates = [
            row
            for row in candidates
            if max_age is None or request_time - row[1] <= max_age
        ]
        expected.append(
            (request_id, *max(candidates, default=[None] * 4), bool(key_history))
        )
    assert_rows_equal(joined_df.select("id", "match.*", "has_history"), expected)
