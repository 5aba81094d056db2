import re
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shelfpulse.functions.times import ntz_to_timestamp, utc_now
from shelfpulse.jobs import features as jobs
from shelfpulse.operators import features
from shelfpulse.operators.features import ORDER_FEATURES, FeatureView
from shelfpulse.schemas import (
    BRONZE_ORDERS,
    FEATURE_REQUESTS,
    ID,
    ORDERS,
    TEXT,
    TIME,
    schema_of,
)
from shelfpulse.sources import files
from shelfpulse.sources.locations import read_table
from shelfpulse.streaming.features import answer_feature_requests, push_feature_rows
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    at,
    create_df,
    make_order,
    get_query_plan,
    count_input_rows,
)

HOUR, DAY = 3600, 86_400

LAKE_ROWS = [
    (*make_order(1, 2, 0), at(HOUR)),
    (*make_order(1, 3, 0), at(2 * HOUR)),
    (*make_order(1, 4, 2 * DAY, product_id=None), at(2 * DAY + HOUR)),
    (*make_order(2, 5, None), at(HOUR)),
]
TIME_RANGES = [(at(0), at(DAY)), (at(DAY), at(2 * DAY))]
REQUESTS = [
    (1, 1, None, at(-1)),
    (2, 1, None, at(0)),
    (3, 1, None, at(DAY)),
    (4, 1, None, at(DAY + 1e-6)),
    (5, 1, None, at(2 * DAY + 1)),
    (6, 9, None, at(0)),
    (7, 2, None, at(0)),
    (8, 1, None, None),
]


@pytest.fixture
def lake(tmp_path):
    return add_parquet_file(tmp_path / "lake", LAKE_ROWS, BRONZE_ORDERS)


def test_historical_features_use_point_in_time_lookup(
    spark, any_slicing, lake, tmp_path
):
    requests_path = add_parquet_file(
        tmp_path / "requests", REQUESTS * 2, FEATURE_REQUESTS
    )
    result_df = jobs.historical_features(spark, requests_path, lake)
    assert_rows_equal(
        result_df.select("request_id", "matched", "product_id", "quantity"),
        [(2, True, 7, 3), (3, True, 7, 3), (5, True, None, 4)]
        + [(n, False, None, None) for n in (1, 4, 6, 7, 8)],
    )


def test_coverage_reports_reasons_for_unmatched_requests(spark, any_slicing):
    requests_df = create_df(spark, REQUESTS, FEATURE_REQUESTS)
    source_df = create_df(spark, LAKE_ROWS, BRONZE_ORDERS)
    day_1, day_2, day_3 = (at(n * DAY).date() for n in range(3))
    assert_rows_equal(
        features.compute_feature_coverage(requests_df, source_df, ORDER_FEATURES),
        [
            (day_1, "not_yet", 1, 0.25),
            (day_1, "matched", 1, 0.25),
            (day_1, "unknown", 2, 0.5),
            (day_2, "matched", 1, 0.5),
            (day_2, "expired", 1, 0.5),
            (day_3, "matched", 1, 1.0),
            (None, "invalid", 1, 1.0),
        ],
    )


def test_get_latest_revisions_is_idempotent(spark):
    revisions_df = features.get_latest_revisions(
        create_df(spark, LAKE_ROWS * 2, BRONZE_ORDERS), ORDER_FEATURES
    )
    assert_rows_equal(
        revisions_df.select("order_id", "quantity"), [(1, 3), (1, 4), (2, 5)]
    )
    assert_rows_equal(
        features.get_latest_revisions(revisions_df, ORDER_FEATURES), revisions_df
    )


def test_source_requires_event_and_load_timestamp_columns(spark, tmp_path):
    source_df = create_df(spark, LAKE_ROWS, BRONZE_ORDERS)
    variants = {
        "string": source_df.withColumn("_loaded_at", col("_loaded_at").cast("string")),
        "missing": source_df.drop("order_timestamp"),
        "instant": source_df.withColumn(
            "_loaded_at", ntz_to_timestamp(col("_loaded_at"))
        ),
    }
    for name, df in variants.items():
        df.write.parquet(f"{tmp_path}/{name}")
    assert_rows_equal(jobs.read_feature_source(spark, f"{tmp_path}/instant"), LAKE_ROWS)
    for invalid_variant in ("string", "missing"):
        with pytest.raises(TypeError, match=f"timestamp, but it is {invalid_variant}"):
            jobs.read_feature_source(spark, f"{tmp_path}/{invalid_variant}")


@pytest.mark.parametrize("ranges", [TIME_RANGES, TIME_RANGES[::-1]])
def test_backfill_never_overwrites_newer_values(spark, lake, tmp_path, ranges):
    for start, end in (*ranges, ranges[0]):
        online_df = jobs.materialize_features(
            spark, lake, f"{tmp_path}/online", start, end
        )
    assert_rows_equal(online_df, [(1, at(2 * DAY), at(2 * DAY + HOUR), None, 4, 4.0)])


def test_incremental_materialization_resumes_from_watermark(
    spark, lake, tmp_path, monkeypatch
):
    def materialize_quantities():
        online_df = jobs.materialize_new_loads(spark, lake, f"{tmp_path}/online")
        return dict(online_df.select("order_id", "quantity").collect())

    assert materialize_quantities() == materialize_quantities() == {1: 4}

    previous_load = 2 * DAY + HOUR
    backdated_update = make_order(1, 8, 2 * DAY)
    boundary_order = make_order(3, 6, previous_load)
    add_parquet_file(
        lake,
        [(*row, at(3 * DAY)) for row in (backdated_update, boundary_order)],
        BRONZE_ORDERS,
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(jobs, "record_time", None)
        materialize_quantities()
    assert materialize_quantities() == {1: 4, 3: 6}


def test_catch_up_scans_source_twice_regardless_of_load_count(spark, tmp_path):
    bronze_rows = [
        (*make_order(n, seconds=load), at(load))
        for load in range(20)
        for n in range(500)
    ]
    lake_path = add_parquet_file(tmp_path / "lake", bronze_rows, BRONZE_ORDERS)
    rows_read = count_input_rows(
        spark,
        lambda: jobs.materialize_new_loads(spark, lake_path, f"{tmp_path}/online"),
    )
    assert 2 * len(bronze_rows) <= rows_read < 2.1 * len(bronze_rows)


def test_online_lookup_prunes_key_range_partitions(spark, tmp_path):
    bronze_rows = [
        (*make_order(part * 2**20 + n), at(0)) for part in range(10) for n in range(500)
    ]
    online_path, output_path, state_path = (
        f"{tmp_path}/{name}" for name in ("online", "output", "state")
    )
    jobs.materialize_features(
        spark,
        add_parquet_file(tmp_path / "lake", bronze_rows, BRONZE_ORDERS),
        online_path,
    )
    # Corrupt the partitions that should be pruned, so reading any of them fails the test.
    for file in (tmp_path / "online").glob("key_range=[1-8]/*.parquet"):
        file.write_text("spoilt")
    request_rows = [
        (1, 5, None, None),
        (2, 9 * 2**20, None, None),
        (3, 2**40, None, None),
    ]
    requests_path = add_parquet_file(
        tmp_path / "requests", request_rows, FEATURE_REQUESTS
    )
    answer_feature_requests(
        spark, requests_path, online_path, output_path, state_path
    ).awaitTermination()
    result_df = read_table(spark, output_path).select("request_id", "found")
    assert_rows_equal(result_df, [(1, True), (2, True), (3, False)])


def test_custom_views_are_materialized_streamed_and_served_together(spark, tmp_path):
    visits_view = FeatureView(
        "visits", "shop", "seen", "noted", timedelta(hours=1), {"people": "int"}
    )
    views = [visits_view, replace(visits_view, name="daily", ttl=timedelta(days=1))]
    source_schema = schema_of(shop=TEXT, seen=TIME, noted=TIME, people=ID)
    source_path = add_parquet_file(
        tmp_path / "source", [("north", at(0), at(0), 3)], source_schema
    )
    online_path, output_path, state_path = (
        f"{tmp_path}/{name}" for name in ("online", "output", "state")
    )
    jobs.materialize_features(spark, source_path, online_path, view=visits_view)
    add_parquet_file(source_path, [("north", at(DAY), at(DAY), 8)], source_schema)
    push_feature_rows(
        spark, source_path, online_path, state_path, at(1), visits_view
    ).awaitTermination()

    request_schema = schema_of(request_id=ID, shop=TEXT, event_timestamp=TIME)
    requests_path = add_parquet_file(
        tmp_path / "asked",
        [(1, "north", at(2 * HOUR)), (2, None, at(0))],
        request_schema,
    )
    features_df = jobs.retrieve_features(
        spark, requests_path, views, [source_path] * 2, [online_path] * 2
    )
    assert_rows_equal(
        features_df.select(
            "online_visits_people", "past_visits_people", "past_daily_people"
        ),
        [(8, None, 3), (None, None, None)],
    )
    query = answer_feature_requests(
        spark, requests_path, online_path, output_path, f"{state_path}-2", visits_view
    )
    query.awaitTermination()
    assert_rows_equal(
        read_table(spark, output_path), [(1, "north", True, 8), (2, None, False, None)]
    )
    with pytest.raises(ValueError, match="lacks town"):
        push_feature_rows(
            spark,
            source_path,
            online_path,
            state_path,
            view=replace(visits_view, entity="town"),
        )


def test_snapshot_overwrites_plain_parquet_from_previous_runs(
    spark, lake, tmp_path, monkeypatch
):
    for part in range(4):
        orders = [make_order(10 * part + day, seconds=day * DAY) for day in range(3)]
        source_path = add_parquet_file(tmp_path / "orders", orders, ORDERS)
    for _ in range(2):
        monkeypatch.setattr(files, "_made_in_this_run", set())
        jobs.snapshot_orders(spark, source_path, lake)
        assert spark.read.parquet(lake).count() == pq.read_table(lake).num_rows == 12
        assert len(spark.read.parquet(lake).inputFiles()) == 3


def test_snapshot_load_time_defaults_to_current_time(spark, tmp_path):
    source_path = add_parquet_file(
        tmp_path / "orders",
        [make_order(1), make_order(1), make_order(2, seconds=None)],
        ORDERS,
    )
    started_at = utc_now()
    bronze_rows = jobs.snapshot_orders(spark, source_path, f"{tmp_path}/lake").collect()
    (loaded_at,) = {row["_loaded_at"] for row in bronze_rows}
    assert len(bronze_rows) == 3 and started_at <= loaded_at <= utc_now()


def test_lake_reads_prune_date_partitions(spark, tmp_path):
    orders = [make_order(n, seconds=n * DAY) for n in range(5)] + [
        make_order(9, seconds=None)
    ]
    lake_path = f"{tmp_path}/lake"
    jobs.snapshot_orders(
        spark, add_parquet_file(tmp_path / "orders", orders, ORDERS), lake_path
    )
    source_df = jobs.read_feature_source(spark, lake_path)
    latest_df = features.get_latest_features(
        source_df, ORDER_FEATURES, at(DAY), at(2 * DAY)
    )
    requests_df = create_df(
        spark, [(n, n, None, at(2 * DAY)) for n in range(5)], FEATURE_REQUESTS
    )
    joined_df = features.point_in_time_join(
        requests_df.drop("product_id"), source_df, ORDER_FEATURES
    )
    for df in (latest_df, joined_df.filter("matched")):
        assert re.search(
            "PartitionFilters: .*2024-01-02.*2024-01-03",
            get_query_plan(df, "formatted"),
        )
        assert_rows_equal(df.select("order_id"), [(1,), (2,)])


def test_refresh_reports_action_per_row(spark, tmp_path):
    def refresh(name, orders, load_time):
        source_path = add_parquet_file(tmp_path / name, orders, ORDERS)
        online_df = jobs.refresh_features(
            spark, source_path, f"{tmp_path}/lake", f"{tmp_path}/online", load_time
        )
        return {row.order_id: (row.action, row.quantity) for row in online_df.collect()}

    initial_orders = [make_order(n, 1, 10) for n in (1, 2, 3)]
    assert refresh("first", initial_orders, at(DAY)) == dict.fromkeys(
        (1, 2, 3), ("inserted", 1)
    )
    assert refresh("tied", [make_order(1, 9, 10)], at(DAY)) == dict.fromkeys(
        (1, 2, 3), ("kept", 1)
    )
    later_orders = [
        make_order(1, 2, 10),
        make_order(2, 2, 5),
        make_order(4, 2, 0),
        make_order(5, 2, None),
    ]
    assert refresh("later", later_orders, at(2 * DAY)) == {
        1: ("replaced", 2),
        2: ("kept", 1),
        3: ("kept", 1),
        4: ("inserted", 2),
    }
