"""Skew handling: detect groups that are too large for one task and split them into slices.

As in a range partitioner, slice boundaries come from a small random sample. Sampling affects only
load balancing: every row is processed, and results do not depend on the boundaries.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, pmod, struct, when
from pyspark.sql.types import StructType

from shelfpulse.functions.literals import struct_array

MIN_SLICE_ROWS_SETTING = "spark.shelfpulse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000
MAX_SLICES = 16_384

_SLICES_PER_SHUFFLE_PARTITION = 4
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class HotGroups:
    """Up to about ``MAX_SLICES`` ascending slice boundaries, each a key hash plus sort values.

    ``tasks`` is the target partition count for the whole table.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    cuts: Sequence[tuple]
    cut_schema: StructType
    tasks: int

    def __bool__(self) -> bool:
        return bool(self.cuts)

    @property
    def has_piles(self) -> bool:
        """Whether a single sort key has more rows than fit in a slice. These cannot be split."""
        return any(
            boundary == next_boundary for boundary, next_boundary in pairwise(self.cuts)
        )

    def is_hot(self) -> Column:
        """Return a predicate matching rows that belong to a hot group."""
        hashes = ", ".join(sorted({f"{boundary[0]}L" for boundary in self.cuts}))
        return expr(f"{_group_hash(self.keys)} IN ({hashes})")

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, an index that is non-decreasing within a hot group and null elsewhere.

        The index is the number of boundaries at or before the row. A binary search computes it bit
        by bit, with one projection per search tree level, which keeps the search in generated code.
        """
        sort_key = when(
            self.is_hot(), struct(*_sort_key_columns(self.keys, self.order_by))
        )
        sliced = df.withColumns({"_place": sort_key, "_slice": when(self.is_hot(), 0)})
        for power in reversed(range(len(self.cuts).bit_length())):
            pivots = struct_array(
                self.cuts[2**power - 1 :: 2 ** (power + 1)], self.cut_schema
            )
            bit = when(get(pivots, "_slice") <= col("_place"), 1).otherwise(0)
            sliced = sliced.withColumn("_slice", 2 * col("_slice") + bit)
        return sliced.drop("_place")

    def deal_out(self, sliced: DataFrame) -> DataFrame:
        """Repartition by ``_task``, assigning slices round-robin to avoid hash collisions."""
        partition_id = pmod(
            coalesce("_slice", expr(_group_hash(self.keys))), lit(self.tasks)
        )
        return sliced.withColumn("_task", partition_id.cast("int")).repartitionById(
            self.tasks, "_task"
        )


def find_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    row_count: int | None = None,
) -> HotGroups:
    """Compute slice boundaries for groups larger than a quarter of an average shuffle partition.

    Groups below ``spark.shelfpulse.minSliceRows`` are not worth splitting. Without ``keys``, the
    whole table is one group and is always split. Passing an approximate ``row_count`` saves one
    of the two passes over the data.
    """
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    effective_min = min_slice_rows if keys else 1
    total_rows = df.count() if row_count is None else row_count
    slice_rows = max(
        effective_min,
        total_rows // min(partitions * _SLICES_PER_SHUFFLE_PARTITION, MAX_SLICES),
    )
    num_tasks = min(partitions, 2 * (total_rows // min_slice_rows + 1))
    sort_keys = df.select(_sort_key_columns(keys, order_by))
    if total_rows <= slice_rows:
        return HotGroups(keys, order_by, [], sort_keys.schema, num_tasks)

    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    samples = defaultdict(list)
    for sort_key in sorted(
        sort_keys.sample(stride / slice_rows, seed=0).collect(), key=_nulls_first_key
    ):
        samples[sort_key[0]].append(sort_key)
    boundaries = [
        boundary for group in samples.values() for boundary in group[stride::stride]
    ]
    return HotGroups(keys, order_by, boundaries, sort_keys.schema, num_tasks)


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"


def _sort_key_columns(keys: Sequence[str], order_by: Sequence[str]) -> list[Column]:
    return [expr(_group_hash(keys)).alias("_group"), *map(col, order_by)]


def _nulls_first_key(place: tuple) -> list[tuple]:
    return [(value is not None, value) for value in place]
