"""DataFrame helpers for passing input columns through and limiting task sizes and file counts."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.llm.texts import split_batches
from shelfpulse.sources.workspace import checkpoint

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 23
_PARTITIONS_PER_SMALL_FILE = 32


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with internal columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, replacing fields with the same name."""
    replaced = {name.lower() for name in added_cols}
    retained_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in retained_cols), *added_cols
    )


def map_texts(docs: DataFrame, func: Callable, schema_ddl: str) -> DataFrame:
    """Apply ``mapInArrow`` to documents, limiting Arrow batches to a few megabytes."""
    _limit_arrow_batch_size(docs.sparkSession)
    return docs.mapInArrow(func, schema_ddl)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's default 64 MB batch limit, since each task holds several copies off-heap."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to small batches of texts."""
    output_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    @arrow_udf(output_schema)
    def compute_columns(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            results = [
                pa.record_batch(list(func(batch["text"])), schema=arrow_schema)
                for batch in split_batches([pa.record_batch({"text": column})])
            ]
            yield pa.Table.from_batches(
                results, arrow_schema
            ).to_struct_array().combine_chunks()

    _limit_arrow_batch_size(docs.sparkSession)
    computed_df = docs.select(pack_row(), compute_columns("text").alias("added"))
    return unpack_row(computed_df.select("row", "added.*"), *output_schema.names)


def checkpoint_small(df: DataFrame) -> DataFrame:
    """Repartition and checkpoint a relatively small DataFrame to avoid writing many small files."""
    spark = df.sparkSession
    num_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_SMALL_FILE
    )
    return checkpoint(
        df.repartition(max(num_files, spark.sparkContext.defaultParallelism))
    )


def with_salted_aggregate(
    df: DataFrame,
    key: str,
    output_col: str,
    agg_func: Callable,
    value: Column | str,
    spread_by: str,
) -> DataFrame:
    """Add ``output_col`` with the per-key ``F.min``, ``F.max`` or ``F.sum`` of ``value``.

    Keys are salted with ``spread_by`` to mitigate skew: the task that merges a hot key receives at
    most one partial aggregate per shuffle partition. Rows with a null key are dropped.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(num_salts)))
    partial_agg = salted_df.groupBy(key, "salt").agg(agg_func(value).alias(output_col))
    final_agg = partial_agg.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(key))
    )
    return salted_df.join(final_agg, [key, "salt"]).drop("salt")


def hash_block_id(id_col: str, num_blocks: Column | str) -> Column:
    """Assign each row to one of its group's ``num_blocks`` blocks by hashing ``id_col``."""
    return pmod(xxhash64(id_col, lit("block")), num_blocks)


def explode_block_ids(num_blocks_col: str) -> Column:
    """Replicate each row once per block id in its group."""
    return explode(sequence(lit(0).cast("long"), col(num_blocks_col) - 1))


def bottom_k_sample(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows with the lowest values of the 64-bit ``hash_col``.

    Most rows are filtered out first, because ``orderBy().limit()`` sends up to ``limit`` rows from
    every partition to a single task.
    """
    fraction = 2 * (limit + 16) / max(df.count(), 1)
    return df.where(hash_col / 2.0**64 + 0.5 <= fraction).orderBy(hash_col).limit(limit)
