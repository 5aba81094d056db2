"""Keyed tables stored as plain Parquet and range-partitioned on a key column.

An upsert uses dynamic partition overwrite to rewrite only the affected partitions, so any Parquet
reader sees one row per key. Concurrent writers are not supported. Spark replaces partitions one at
a time, so they are staged first and the next write completes any interrupted commit.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    count,
    lit,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampNTZType

from shelfpulse.functions.literals import create_literal_df
from shelfpulse.functions.rows import max_row_by, null_safe_equal
from shelfpulse.functions.times import epoch_micros
from shelfpulse.sources import files
from shelfpulse.sources.workspace import cached

DELETED = "_deleted"
KEY_RANGE = "key_range"

_TIME_TYPES = (TimestampNTZType, DateType)
_MICROSECOND = timedelta(microseconds=1)

# A new table uses the smallest range width that yields few partitions or sufficiently large ones.
_TIME_WIDTHS = [
    timedelta(hours=hours) // _MICROSECOND for hours in (1, 24, 7 * 24, 365 * 24)
]
_ID_WIDTHS = [2**bits for bits in (20, 26, 32, 44, 60)]
_HASH_WIDTHS = [2**58]
_FEW_RANGES = 16
_WELL_FILLED_ROWS = 100_000


@dataclass(frozen=True)
class _Layout:
    """A table's schema, partition key and partition range width."""

    schema: StructType
    key: str
    width: int

    @classmethod
    def suiting(cls, df: DataFrame, keys: Sequence[str]) -> "_Layout":
        """Infer a layout from ``df``, preferring a time key since batches span short periods."""
        key_types = {key: df.schema[key].dataType for key in keys}
        if time_keys := [
            key for key in keys if isinstance(key_types[key], _TIME_TYPES)
        ]:
            key, widths = time_keys[0], _TIME_WIDTHS
        else:
            key = keys[0]
            widths = (
                _ID_WIDTHS if isinstance(key_types[key], IntegralType) else _HASH_WIDTHS
            )
        layouts = [cls(df.schema, key, width) for width in widths]
        count_exprs = (
            approx_count_distinct(layout.key_range(), 0.1) for layout in layouts
        )
        row_count, *partition_counts = df.agg(count("*"), *count_exprs).first()
        max_partitions = max(_FEW_RANGES, row_count / _WELL_FILLED_ROWS)
        return next(
            (
                layout
                for layout, n in zip(layouts, partition_counts)
                if n <= max_partitions
            ),
            layouts[-1],
        )

    def key_range(self) -> Column:
        key_type = self.schema[self.key].dataType
        value = col(self.key).try_cast(key_type)
        if isinstance(key_type, _TIME_TYPES):
            value = epoch_micros(value.cast("timestamp_ntz"))
        elif not isinstance(key_type, IntegralType):
            value = xxhash64(value)
        return zeroifnull(call_function("div", value, lit(self.width))).alias(KEY_RANGE)


class KeyedTable:
    """A Parquet table with one row per distinct value of ``keys``.

    On a key conflict, the row with the greater ``newest_by`` value is kept, and ties keep the
    existing row. Without ``newest_by``, the last write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        self._layout_file = f"{self.location}/_layout.json"
        self._staging = f"{self.location}/_staged"

    def exists(self) -> bool:
        """Return whether the table's initial write has completed."""
        return files.exists(self.spark, self._layout_file)

    def read(self) -> DataFrame:
        """Read the full table. As with all reads, consume the result before the next write."""
        schema = self._layout().schema
        return (
            self.spark.read.schema(schema).parquet(self.location).select(schema.names)
        )

    def read_matching(self, df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Read stored rows that match ``df`` on the join keys ``on`` (default: the table keys).

        Only the partitions that ``df`` maps to are scanned.
        """
        stored_df = self.read_near(df)
        condition = null_safe_equal("stored", "wanted", on or self.keys)
        return stored_df.alias("stored").join(
            df.alias("wanted"), condition, "left_semi"
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read all rows in the partitions that ``df`` maps to."""
        return self._read_ranges(self._ranges_of(df))

    def read_period(self, start: datetime, end: datetime = datetime.max) -> DataFrame:
        """Read all rows in the time partitions that overlap ``[start, end]``."""
        width = self._layout().width * _MICROSECOND
        min_id, max_id = (
            _divide_toward_zero(ts - datetime(1970, 1, 1), width) for ts in (start, end)
        )
        entries = (
            name.partition("=") for name in files.list_names(self.spark, self.location)
        )
        range_ids = [
            int(range_id) for column, _, range_id in entries if column == KEY_RANGE
        ]
        return self._read_ranges(
            range_id for range_id in range_ids if min_id <= range_id <= max_id
        )

    def start_with(self, df: DataFrame) -> None:
        """Seed the table with ``df`` unless it already exists."""
        if self.exists():
            return
        names = files.list_names(self.spark, self.location)
        if any(not name.startswith((f"{KEY_RANGE}=", "_", ".")) for name in names):
            raise ValueError(
                f"{self.location} holds other files; give the table a new folder"
            )
        layout = _Layout.suiting(df, self.keys)
        self._overwrite_ranges(self._by_range(df, layout))
        if not any("=" in name for name in files.list_names(self.spark, self.location)):
            self._write_empty(0, layout)
        metadata = {
            "key": layout.key,
            "width": layout.width,
            "schema": layout.schema.jsonValue(),
        }
        files.create_text(self.spark, self._layout_file, json.dumps(metadata))

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, whose keys must be unique. This is idempotent.

        A row whose optional ``_deleted`` column is true is a tombstone and deletes its key.
        """

        def drop_tombstones(input_df: DataFrame) -> DataFrame:
            if DELETED not in input_df.columns:
                return input_df
            return input_df.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)

        self.finish_swaps()
        with cached(df) as batch_df:
            if not self.exists():
                self.start_with(drop_tombstones(batch_df))
            elif range_ids := self._ranges_of(batch_df):
                merged_df = drop_tombstones(
                    self._reconciled(self._read_ranges(range_ids), batch_df)
                )
                staged_path = files.make_unique_path(self._staging, "ranges")
                self._by_range(merged_df, self._layout()).parquet(staged_path)
                files.create_text(
                    self.spark, f"{staged_path}/_ready", json.dumps(sorted(range_ids))
                )
                self.finish_swaps()

    def finish_swaps(self) -> None:
        """Commit all staged partitions. Only the table's writer may call this."""
        for name in files.list_names(self.spark, self._staging):
            staged_path = f"{self._staging}/{name}"
            names = files.list_names(self.spark, staged_path)
            if "_ready" in names and "_done" not in names:
                layout = self._layout()
                staged_df = self.spark.read.schema(layout.schema).parquet(staged_path)
                if KEY_RANGE in staged_df.columns:
                    self._overwrite_ranges(staged_df.write.partitionBy(KEY_RANGE))
                for range_id in json.loads(
                    files.read_text(self.spark, f"{staged_path}/_ready")
                ):
                    if f"{KEY_RANGE}={range_id}" not in names:
                        self._write_empty(range_id, layout)
                files.write_text(self.spark, f"{staged_path}/_done", "")
            files.discard(self.spark, f"{staged_path}/_ready")
            files.discard(self.spark, staged_path)

    def _reconciled(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        if DELETED in batch_df.columns:
            stored_df = stored_df.withColumn(DELETED, lit(False))
        if not self.newest_by:
            condition = null_safe_equal("stored", "batch", self.keys)
            unmatched_df = stored_df.alias("stored").join(
                batch_df.alias("batch"), condition, "left_anti"
            )
            return unmatched_df.unionByName(batch_df)
        combined_df = stored_df.withColumn("_stored", lit(True)).unionByName(
            batch_df.withColumn("_stored", lit(False))
        )
        value_cols = [name for name in stored_df.columns if name not in self.keys]
        latest_row = max_row_by([*self.newest_by, "_stored"], value_cols).alias("_row")
        return (
            combined_df.groupBy(self.keys).agg(latest_row).select(*self.keys, "_row.*")
        )

    def _layout(self) -> _Layout:
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.location}")
        metadata = json.loads(files.read_text(self.spark, self._layout_file))
        return _Layout(
            StructType.fromJson(metadata["schema"]), metadata["key"], metadata["width"]
        )

    def _ranges_of(self, df: DataFrame) -> set[int]:
        return {
            row[0] for row in df.select(self._layout().key_range()).distinct().collect()
        }

    def _folder(self, range_id: int) -> str:
        return f"{self.location}/{KEY_RANGE}={range_id}"

    def _read_ranges(self, range_ids: Iterable[int]) -> DataFrame:
        folders = [
            path
            for path in map(self._folder, range_ids)
            if files.exists(self.spark, path)
        ]
        return self.spark.read.schema(self._layout().schema).parquet(*folders)

    def _by_range(self, df: DataFrame, layout: _Layout) -> DataFrameWriter:
        cast_cols = (
            col(field.name).cast(field.dataType) for field in layout.schema.toNullable()
        )
        output_df = df.select(*cast_cols, layout.key_range()).hint(
            "rebalance", KEY_RANGE
        )
        return output_df.sortWithinPartitions(KEY_RANGE, *self.keys).write.partitionBy(
            KEY_RANGE
        )

    def _overwrite_ranges(self, writer: DataFrameWriter) -> None:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.location
        )

    def _write_empty(self, range_id: int, layout: _Layout) -> None:
        empty_df = create_literal_df(self.spark, [], layout.schema)
        empty_df.write.mode("overwrite").parquet(self._folder(range_id))


def _divide_toward_zero(delta: timedelta, width: timedelta) -> int:
    return delta // width if delta >= timedelta(0) else -(-delta // width)
