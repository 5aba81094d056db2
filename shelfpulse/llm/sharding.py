"""Range-partition documents into shards along a Hilbert curve over their metadata.

Each shard covers a compact region in every dimension, so a filter on any of them can skip most
files. Only DataFrame functions are used.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    floor,
    get,
    grouping_id,
    lit,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfpulse.functions.literals import struct_array
from shelfpulse.llm.frames import unpack_row, pack_row
from shelfpulse.llm.hilbert import hilbert_index
from shelfpulse.operators.ordered import with_running_aggregates, sum_before
from shelfpulse.operators.skew import find_hot_groups
from shelfpulse.sources.workspace import checkpoint

ROW_OVERHEAD_BYTES = 16
MAX_SHARDS = 1 << 20

_MAX_BITS = 12
_SORT_COLUMNS = ["curve_index", "content", "doc_id"]


def assign_hilbert_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[str],
    bits: int = 8,
    balance: str = "bytes",
) -> DataFrame:
    """Add ``size``, ``curve_index``, ``shard`` and ``slot`` (the sequential index in the shard).

    Each column in ``dimensions`` (numeric, string or temporal) is split into ``2**bits`` quantile
    bins. A document's size is the UTF-8 length of its text plus 16. With ``balance="bytes"``,
    shard sizes differ from the mean by at most the size of the largest document. With
    ``balance="rows"``, row counts differ by at most one. Running totals are computed in slices,
    so neither a shard nor a skewed curve cell has to fit in a single task.

    Null dimension values go in the lowest bin and a null text has zero length. Ties on the curve
    are sorted so that identical texts are adjacent, then by id. Duplicate rows each get a slot.
    With few or very large documents some shards may be empty. Empty input returns an empty result.
    """
    if not (
        1 <= num_shards <= MAX_SHARDS
        and 1 <= bits <= _MAX_BITS
        and balance in ("bytes", "rows")
    ):
        raise ValueError(
            f"Use 1 to {MAX_SHARDS} shards, 1 to {_MAX_BITS} bits, and bytes or rows"
        )
    axes = {f"axis_{i}": col(name) for i, name in enumerate(dimensions)}
    size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    weight = col("size") if balance == "bytes" else lit(1)
    packed_docs = docs.select(
        pack_row(),
        *(axis.alias(name) for name, axis in axes.items()),
        size.alias("size"),
        xxhash64("text").alias("content"),
        "doc_id",
    )
    metadata = checkpoint(packed_docs.drop("row"))
    num_rows, total_weight = metadata.agg(
        count("*"), coalesce(F.sum(weight), lit(1))
    ).first()
    bin_columns = _quantile_bins(metadata, list(axes), num_rows, bits)
    curve_index = hilbert_index([col(name) for name in axes], bits)

    def with_curve_index(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(bin_columns)
            .withColumn("curve_index", curve_index)
            .drop(*axes)
        )

    metadata = checkpoint(with_curve_index(metadata))
    hot_groups = find_hot_groups(metadata, [], _SORT_COLUMNS)

    def with_shard(df: DataFrame) -> DataFrame:
        running_aggs = {"before": sum_before(weight), "rank": sum_before(lit(1))}
        doubled_midpoint = (2 * col("before") + weight).cast("decimal(20,0)")
        shard = call_function(
            "div", doubled_midpoint * num_shards, lit(2 * total_weight)
        ).cast("int")
        return with_running_aggregates(
            df, [], _SORT_COLUMNS, running_aggs, hot_groups, metadata
        ).withColumn("shard", shard)

    shard_offsets = (
        with_shard(metadata).groupBy("shard").agg(F.min("rank").alias("first"))
    )
    sharded_docs = with_shard(with_curve_index(packed_docs)).join(
        broadcast(shard_offsets), "shard"
    )
    docs_with_slot = sharded_docs.withColumn("slot", col("rank") - col("first"))
    return unpack_row(docs_with_slot, "size", "curve_index", "shard", "slot")


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_hilbert_shards`` to a new directory as Parquet.

    Files are partitioned by shard and sorted by slot.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _quantile_bins(
    metadata: DataFrame, axes: list[str], num_rows: int, bits: int
) -> dict[str, Column]:
    """Return an expression per axis that maps a value to the quantile bin of its midrank."""
    value_counts = checkpoint(
        metadata.groupingSets([[axis] for axis in axes], *axes).agg(
            grouping_id().alias("axis"), count("*").alias("rows")
        )
    )
    ranked = with_running_aggregates(
        value_counts, [], ["axis", *axes], {"before": sum_before(col("rows"))}
    )
    bin_column = floor(
        (col("before") % num_rows + col("rows") / 2) / num_rows * 2**bits
    ).alias("step")
    bin_minimums = (
        ranked.groupBy("axis", bin_column)
        .agg(*(F.min(axis).alias(axis) for axis in axes))
        .collect()
    )

    def build_bin_column(axis: str) -> Column:
        min_by_bin = {
            row.step: row[axis] for row in bin_minimums if row[axis] is not None
        }
        bin_ids = [*sorted(min_by_bin), 2**bits]
        bound_rows = [
            [min_by_bin.get(bin_ids[bisect_left(bin_ids, bin_id)])]
            for bin_id in range(2**bits)
        ]
        lower_bounds = struct_array(bound_rows, StructType([metadata.schema[axis]]))[
            axis
        ]
        return aggregate(
            lit([2**bit for bit in reversed(range(bits))]),
            lit(0),
            lambda acc, step: when(
                get(lower_bounds, acc + step) <= col(axis), acc + step
            ).otherwise(acc),
        )

    return {axis: build_bin_column(axis) for axis in axes}
