"""Skew-resistant deduplication, lookup joins and as-of joins by key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when, xxhash64

from shelfpulse.functions.rows import all_not_null
from shelfpulse.operators.ordered import group_sum, last_before, with_running_aggregates
from shelfpulse.operators.skew import find_hot_groups
from shelfpulse.sizing import can_broadcast, is_auto_broadcast


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``newest_by`` with nulls lowest.

    Ties are broken by the greatest values in the remaining columns, for a deterministic result.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *newest_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*newest_by, *other_cols)).alias("latest")
    )
    return latest.select(
        [name if name in keys else f"latest.{name}" for name in df.columns]
    )


def deduplicate_by_id(df: DataFrame, row_id: str | None) -> DataFrame:
    """Deduplicate by ``row_id``, or return ``df`` unchanged if no ID column is given."""
    return df.dropDuplicates([row_id]) if row_id else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, row_id: str | None = None
) -> DataFrame:
    """Left-join ``df`` to a ``lookup`` table that is unique on ``key``.

    Hot keys use a broadcast join, so their rows are not shuffled by the join key.
    Rows are deduplicated by ``row_id`` if given.
    """

    def deduplicate_and_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return deduplicate_by_id(left, row_id).join(right, key, "left")

    if is_auto_broadcast(lookup) or not (hot := find_hot_groups(df, [key])):
        return deduplicate_and_join(df, lookup)
    # Hot keys are identified by their hash, which depends on the data type.
    lookup = lookup.withColumn(key, col(key).try_cast(df.schema[key].dataType))
    # Safe to broadcast: one row per hot key, at most about MAX_SLICES regardless of table size.
    hot_joined = deduplicate_and_join(
        df.filter(hot.is_hot()), broadcast(lookup.filter(hot.is_hot()))
    )
    return deduplicate_and_join(df.filter(~hot.is_hot()), lookup).unionByName(
        hot_joined
    )


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` exists in ``right``.

    Broadcasts the right-side keys if they are small enough, to avoid shuffling ``left``.
    Otherwise falls back to ``lookup_join``.
    """
    keys = right.select(key)
    if can_broadcast(keys):
        return left.join(broadcast(keys), key, "left_semi").select(left.columns)
    flagged = lookup_join(left, keys.distinct().withColumn("_occurs", lit(True)), key)
    return flagged.filter("_occurs").select(left.columns)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time: str,
    history_time: str,
    max_age: timedelta | None = None,
    newest_by: Sequence[str] = (),
    row_id: str | None = None,
) -> DataFrame:
    """Join each row to the latest ``history`` row for its ``key`` at or before its ``time``.

    Adds ``match`` (the full history row as a struct, or null) and ``has_history`` (whether the
    key has history at any time). Matches older than ``max_age`` are ignored, timestamp ties are
    broken by the greatest ``newest_by``, and null keys and timestamps never match. Rows are
    deduplicated by ``row_id`` if given.

    Both sides are unioned into one timeline per key and history rows are forward-filled, so the
    cost scales with the sum of the input sizes, whereas a range join scales with their product.
    """
    history = history.filter(all_not_null(key, history_time))
    other_cols = [
        name for name in history.columns if name not in (key, history_time, *newest_by)
    ]
    version_cols = [history_time, *newest_by, *other_cols]
    timeline = _build_timeline(df, history, key, time, version_cols, row_id)
    hot = find_hot_groups(timeline, [key], ["_time", "_turn"])
    if hot.has_piles:
        # The window pass handles duplicates and ties, but this many must be removed pre-shuffle.
        versions = get_latest_per_key(history, [key, history_time], newest_by)
        timeline = _build_timeline(
            deduplicate_by_id(df, row_id), versions, key, time, version_cols, row_id
        )

    aggregates = {
        "_latest": last_before(col("_version")),
        "_previous_id": last_before(col("_id")),
        "_version_count": group_sum(col("_row").isNull().cast("int")),
    }
    windowed = with_running_aggregates(
        timeline, [key], ["_time", "_turn", "_id", "_version"], aggregates, hot
    )
    latest = col("_latest")
    has_match = latest.isNotNull()
    if max_age is not None:
        has_match &= latest[history_time] >= col("_time") - lit(max_age)
    match = struct(
        *(col(c) if c == key else latest[c].alias(c) for c in history.columns)
    )
    is_duplicate = coalesce(col("_id") == col("_previous_id"), lit(False))
    return windowed.filter(col("_row").isNotNull() & ~is_duplicate).select(
        "_row.*",
        when(has_match, match).alias("match"),
        (col("_version_count") > 0).alias("has_history"),
    )


def _build_timeline(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time: str,
    version_cols: Sequence[str],
    row_id: str | None,
) -> DataFrame:
    """Union both sides of an as-of join as ``_row`` or ``_version`` structs with a ``_time``.

    ``version_cols`` lists the history columns, timestamp first. Only ``df`` rows get ``_turn``, a
    hash that sorts them after history at the same time and acts as a salt so ties can be split.
    """
    left = df.select(
        key,
        col(time).alias("_time"),
        xxhash64(*([row_id] if row_id else df.columns)).alias("_turn"),
        (struct(row_id) if row_id else lit(None).cast("int")).alias("_id"),
        struct("*").alias("_row"),
    )
    right = history.select(
        key,
        col(version_cols[0]).alias("_time"),
        struct(*version_cols).alias("_version"),
    )
    return left.unionByName(right, allowMissingColumns=True)
