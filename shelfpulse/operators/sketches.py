"""Single-pass statistics from mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from shelfpulse.functions.numbers import finite_or_null
from shelfpulse.functions.rows import all_not_null

QUARTILES = (25, 50, 75)

# 2^14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def profile_columns(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Profile the finite values of numeric columns, returning one row per column.

    Counts, min, max and mean are exact. ``distinct_values`` is an estimate, and the quartiles
    are observed values with a relative rank error of at most ``rank_error``.
    """

    def build_profile(name: str) -> Column:
        value = finite_or_null(col(name).cast("double"))
        hashed = when(value.isNotNull(), xxhash64(value))
        hll_sketch = hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS)
        quartiles = percentile_approx(
            value, [q / 100 for q in QUARTILES], round(1 / rank_error)
        )
        return struct(
            lit(name).alias("column_name"),
            count_if(value.isNull()).alias("missing_count"),
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            hll_sketch_estimate(hll_sketch).alias("distinct_values"),
            *(quartiles[i].alias(f"p{q}") for i, q in enumerate(QUARTILES)),
        )

    return df.agg(array(*map(build_profile, columns)).alias("profiles")).select(
        inline("profiles")
    )


def estimate_day_over_day_ks(
    df: DataFrame, time_col: str, value_col: str, max_error: float = 0.01
) -> DataFrame:
    """Estimate each ``day``'s Kolmogorov-Smirnov statistic against the previous calendar day.

    Each day's distribution is approximated by evenly spaced quantiles. Quantile spacing and
    sketch error each contribute less than half of ``max_error``.
    """
    num_points = round(4 / max_error)
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / num_points}D' for i in range(num_points))})"
    )
    quantiles = percentile_approx(
        col("value").cast("double"), probabilities, 2 * num_points
    )
    daily_quantiles = (
        df.select(
            col(time_col).cast("date").alias("day"),
            finite_or_null(col(value_col)).alias("value"),
        )
        .filter(all_not_null("day", "value"))
        .groupBy("day")
        .agg(
            count("*").alias("rows"),
            quantiles.alias("values"),
        )
    )
    # Use each day twice: as its own current sample and as the next day's baseline.
    is_baseline = col("is_baseline")
    paired = daily_quantiles.withColumn(
        "is_baseline", explode(lit([False, True]))
    ).select(
        date_add("day", is_baseline.cast("int")).alias("day"),
        is_baseline,
        "rows",
        explode("values").alias("value"),
    )
    window = Window.partitionBy("day").orderBy("value")
    cumulative_diff = F.sum(when(is_baseline, 1).otherwise(-1)).over(window)
    return (
        paired.withColumn("gap", F.abs(cumulative_diff) / num_points)
        .groupBy("day")
        .agg(
            F.max(when(is_baseline, col("rows"))).alias("baseline_rows"),
            F.max(when(~is_baseline, col("rows"))).alias("current_rows"),
            F.max("gap").alias("ks_statistic"),
        )
        .filter(all_not_null("baseline_rows", "current_rows"))
    )
