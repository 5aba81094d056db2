"""Helpers shared by the tests."""

import io
import json
import math
import os
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NOON = datetime(2024, 1, 1, 12)

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def add_parquet_file(directory: Path | str, rows, schema: StructType) -> str:
    """Add a Parquet file to a directory. A stream reads the files in the order they were added."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.glob("*.parquet")))
    temp_file = directory / "_draft"
    pq.write_table(_to_arrow_table(rows, schema), temp_file)
    os.utime(temp_file, (1_700_000_000 + file_index,) * 2)
    temp_file.rename(directory / f"{file_index:04}.parquet")
    return str(directory)


def make_order(
    order_id: int, quantity: int = 1, seconds: float | None = 0, product_id: int = 7
) -> tuple:
    """Build a ``schemas.ORDERS`` row for an order placed ``seconds`` after ``NOON``."""
    order_timestamp = None if seconds is None else at(seconds)
    return (order_id, product_id, quantity, Decimal(quantity), order_timestamp)


def make_change_log_row(
    lsn: int, op: str, row: tuple, table: str = "public.orders"
) -> tuple:
    """Build a ``schemas.CHANGE_LOG`` row committed ``lsn`` seconds after ``NOON``."""
    return (lsn, at(lsn), *table.split("."), op, *row)


def make_envelope(op: str, lsn: int | None = None, **row) -> bytes:
    image_field = "before" if op == "d" else "after"
    return json.dumps(
        {"payload": {image_field: row, "source": {"lsn": lsn}, "op": op}}
    ).encode()


def message(
    offset: int, seconds: float, value: bytes | None, partition: int = 0
) -> tuple:
    """Build a ``schemas.MESSAGES`` row that arrives ``seconds`` after ``NOON``."""
    return (offset, partition, "orders", at(seconds), None, value)


def open_shop_database(directory: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``directory``."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def _sort_key(row: tuple) -> list:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return [
        non_float_key,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, directory: str) -> None:
    """Assert that ``df`` has the schema and rows of ``sql`` run on the tables in ``directory``."""
    with open_shop_database(directory) as connection:
        columns = connection.sql(f"DESCRIBE FROM ({sql})").fetchall()
        types = [(name, dtype.lower()) for name, dtype, *_ in columns]
        assert df.dtypes == [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in types
        ]
        assert_rows_equal(df, connection.sql(sql).fetchall())


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input records its tasks read."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return each stage's metrics from Spark's status store."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(tag))
    # In a long-running session, skipped stages are quickly evicted from the status store.
    stages = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return [context.statusStore().lastStageAttempt(stage) for stage in stages]


def assert_distributed(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop join, single-partition sort or row UDF."""
    plan = get_query_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan), plan
