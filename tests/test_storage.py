import random
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shelfpulse.sources import files, workspace
from shelfpulse.sources.folders import append_once
from shelfpulse.sources.locations import (
    materialize_parquet,
    read_table,
    upsert,
    with_retries,
)
from shelfpulse.sources.tables import KeyedTable
from tests.support import assert_rows_equal, at, create_df

ROW_SCHEMA = "key int, version int, text string"
TIMESTAMPED_SCHEMA = "key int, time timestamp_ntz"
HOUR = 3600


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_materialize_parquet_overwrites_all_existing_data(
    spark, tmp_path, partition_by
):
    for ids in (range(5), range(0), range(7, 9)):
        df = create_df(spark, [(n, n) for n in ids], "id int, part int")
        materialize_parquet(df, str(tmp_path), partition_by)
        assert_rows_equal(spark.read.parquet(str(tmp_path)), df)


def test_writes_refuse_to_overwrite_own_input_or_unrelated_files(spark, tmp_path):
    table_path = f"{tmp_path}/a table"
    spark.range(2).write.parquet(table_path)
    with pytest.raises(ValueError, match="read from it"):
        materialize_parquet(read_table(spark, table_path).limit(1), table_path)
    with pytest.raises(ValueError, match="holds other files"):
        materialize_parquet(spark.range(5), str(tmp_path))
    with pytest.raises(ValueError, match="holds other files"):
        KeyedTable(spark, table_path, ["id"]).merge(spark.range(5))
    files.discard(spark, table_path)
    assert_rows_equal(read_table(spark, table_path), [(0,), (1,)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(create_df(spark, [(1, 1, "old")], ROW_SCHEMA))
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        table.merge(
            create_df(spark, [(1, 2**40, "new")], "key int, version long, text string")
        )
    assert_rows_equal(read_table(spark, str(tmp_path)), [(1, 1, "old")])


def test_next_merge_recovers_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(create_df(spark, [(1, 1, "kept"), (2, 1, "old")], ROW_SCHEMA))

    def truncate_partition_and_fail(self, writer):
        create_df(spark, [], ROW_SCHEMA).write.mode("overwrite").parquet(
            f"{tmp_path}/key_range=0"
        )
        raise OSError("storage is away")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(KeyedTable, "_overwrite_ranges", truncate_partition_and_fail)
        patched.setattr(files, "_made_in_this_run", set())
        table.merge(create_df(spark, [(2, 2, "new")], ROW_SCHEMA))
    for row in ((2, 2, "new"), (3, 1, "later"), (4, 1, "last")):
        table.merge(create_df(spark, [row], ROW_SCHEMA))
    assert_rows_equal(
        table.read().select("text"), list(zip(["kept", "new", "later", "last"]))
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path), ["key"]).read()


@pytest.mark.parametrize(
    "newest_by", [[], ["version"]], ids=["last_write", "newest_version"]
)
@pytest.mark.parametrize("kind", ["int", "string"])
def test_upserts_and_deletes_match_reference_dict_in_spark_and_pyarrow(
    spark, tmp_path, newest_by, kind
):
    rng, expected = random.Random(4), {}
    keys = [{"int": int, "string": str}[kind](n * 700_000) for n in range(-5, 5)]
    table = KeyedTable(spark, str(tmp_path), ["key"], newest_by)
    for batch_id in range(7):
        batch_keys = rng.sample(keys, 5) if batch_id else []
        batch = [
            (key, rng.randint(1, 3), f"write {batch_id}", rng.random() < 0.4)
            for key in batch_keys
        ]
        table.merge(
            create_df(
                spark, batch, f"key {kind}, version int, text string, _deleted boolean"
            )
        )
        for key, version, text, deleted in batch:
            if not newest_by or key not in expected or version > expected[key][1]:
                expected[key] = (key, version, text)
                if deleted:
                    del expected[key]
        assert_rows_equal(read_table(spark, str(tmp_path)), list(expected.values()))
        assert sorted(pq.read_table(tmp_path)["key"].to_pylist()) == sorted(expected)


def test_upsert_and_lookup_prune_hourly_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key", "time"])
    table.merge(
        create_df(spark, [(1, at(n * HOUR)) for n in range(10)], TIMESTAMPED_SCHEMA)
    )
    files_before = list_parquet_files(tmp_path)
    batch_df = create_df(spark, [(1, at(HOUR)), (2, at(8 * HOUR))], TIMESTAMPED_SCHEMA)
    assert len(table.read_near(batch_df).inputFiles()) == 2
    assert_rows_equal(table.read_matching(batch_df), [(1, at(HOUR))])
    assert table.read_period(at(HOUR + 1), at(3 * HOUR)).count() == 3
    table.merge(batch_df)
    assert (
        len(files_before) == 10
        and len(files_before - list_parquet_files(tmp_path)) == 2
    )
    assert table.read().count() == 11


def test_sparse_table_uses_wider_partition_ranges(spark, tmp_path):
    timestamps = [datetime(1969, 12, 29) + timedelta(hours=n) for n in range(200)]
    table = KeyedTable(spark, str(tmp_path), ["time"])
    table.merge(
        create_df(
            spark, [(1, timestamp) for timestamp in timestamps], TIMESTAMPED_SCHEMA
        )
    )
    assert len(list_parquet_files(tmp_path)) <= 9
    period_df = table.read_period(timestamps[30], timestamps[99])
    assert {row.time for row in period_df.collect()} > set(timestamps[30:100])


@pytest.mark.parametrize("keys", [[1, 1], [1, None]], ids=["repeated", "null"])
def test_upsert_rejects_duplicate_or_null_keys(spark, tmp_path, keys):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(ValueError, match="null or repeated key"):
        upsert(create_df(spark, [(key, 1, "x") for key in keys], ROW_SCHEMA), table)
    assert not table.exists()


def make_failing_write(errors: list[Exception]):
    def write():
        if errors:
            raise errors.pop()

    return write


def test_write_is_retried_three_times():
    errors = [OSError()] * 3
    with_retries(make_failing_write(errors), pause=0)
    assert not errors
    errors = [OSError()] * 5
    with pytest.raises(OSError):
        with_retries(make_failing_write(errors), pause=0)
    assert len(errors) == 1


def test_analysis_exception_is_not_retried():
    with pytest.raises(AnalysisException):
        with_retries(make_failing_write([AnalysisException("no such column")]), pause=0)


def test_append_once_is_idempotent_per_label(spark, tmp_path):
    for label in ("first", "second", "first"):
        append_once(spark.range(2), str(tmp_path), label)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(0,), (0,), (1,), (1,)])


@pytest.mark.parametrize("moves_before_crash", [0, 1, 3])
def test_interrupted_append_completes_on_retry(
    spark, tmp_path, monkeypatch, moves_before_crash
):
    df = spark.range(8, numPartitions=4)
    original_move = files.move
    remaining_moves = [None] * moves_before_crash

    def move_or_fail(*args):
        remaining_moves.pop()
        original_move(*args)

    with monkeypatch.context() as patched, pytest.raises(IndexError):
        patched.setattr(files, "move", move_or_fail)
        append_once(df, str(tmp_path), "batch")
    append_once(df, str(tmp_path), "batch")
    assert_rows_equal(spark.read.parquet(str(tmp_path)), df)


def test_workspace_and_checkpoints_use_configured_shared_directory(spark):
    shared_dir = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING))
    assert Path(workspace.new_workspace(spark, "job")).parent == shared_dir
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    workspace.checkpoint(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) > checkpoints_before


def test_cluster_requires_configured_shared_directory():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
