"""Size-based broadcast and partitioning heuristics. These affect performance, never results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

MAX_BROADCAST_KEYS_SETTING = "spark.shelfpulse.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 500_000

_MAX_TASKS_PER_SPLIT = 8


def can_broadcast(keys_df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether a DataFrame of keys is within the broadcast row limit.

    Triggers a count unless ``row_count`` is provided.
    """
    conf = keys_df.sparkSession.conf
    threshold = conf.get(MAX_BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS))
    return (keys_df.count() if row_count is None else row_count) <= int(threshold)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys_df`` is small enough; otherwise return it unchanged."""
    return broadcast(keys_df) if can_broadcast(keys_df) else keys_df


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def ensure_parallelism(
    df: DataFrame, partition_col: str, batch_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan with fewer splits than cores, ahead of expensive per-row work.

    A scan that already has enough splits is returned unchanged, avoiding a shuffle. For a stream,
    pass a batch read of the same files as ``batch_df`` to determine the split count.
    """
    num_splits = (df if batch_df is None else batch_df).rdd.getNumPartitions()
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        num_splits * _MAX_TASKS_PER_SPLIT,
    )
    return df.repartition(num_tasks, partition_col) if num_tasks > num_splits else df


def get_column_bounds(df: DataFrame, column: str) -> tuple | None:
    """Return the min and max of ``column``, or ``None`` if it has no non-null values."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return None if min_value is None else (min_value, max_value)
