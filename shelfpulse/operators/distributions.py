"""Exact comparisons of baseline and current distributions.

Both samples are scanned once, for all columns together, and aggregated to a count per distinct
value. All statistics are computed from those counts, without binning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfpulse.functions.numbers import finite_or_null
from shelfpulse.operators.ordered import (
    group_sum,
    last_before,
    max_before,
    next_value,
    with_running_aggregates,
    sum_before,
)
from shelfpulse.sources.workspace import checkpoint


def count_values(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    by: Sequence[str] = (),
    count_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Count rows per ``by`` group, ``column_name`` and distinct value.

    The result has a ``count`` column, or the ``count_exprs`` aggregates if given. Numeric values
    are returned in ``number`` and categorical values in ``label``. Null, NaN and infinite values
    are excluded per column.
    """
    columns = [*numeric, *categorical]
    cleaned = df.withColumns(
        {name: finite_or_null(col(name).cast("double")) for name in numeric}
    )
    value_counts = cleaned.groupingSets(
        [[*by, name] for name in columns], *by, *columns
    ).agg(*(count_exprs or [F.count("*").alias("count")]))
    column_name = coalesce(*(when(col(name).isNotNull(), name) for name in columns))
    unpivoted = {
        "column_name": column_name,
        "number": coalesce(*numeric, lit(None).cast("double")),
        "label": coalesce(
            *(c.cast("string") for c in [*map(col, categorical), lit(None)])
        ),
    }
    return (
        value_counts.filter(column_name.isNotNull())
        .withColumns(unpivoted)
        .drop(*columns)
    )


def count_baseline_and_current(
    baseline: DataFrame,
    current: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Run ``count_values`` on both samples, returning ``baseline_count`` and ``current_count``."""
    columns = [*by, *numeric, *categorical]
    combined = baseline.select(*columns, lit(True).alias("_is_baseline")).unionByName(
        current.select(*columns, lit(False).alias("_is_baseline"))
    )
    count_exprs = [
        count_if("_is_baseline").alias("baseline_count"),
        count_if(~col("_is_baseline")).alias("current_count"),
    ]
    return checkpoint(count_values(combined, numeric, categorical, by, count_exprs))


def compare_distributions(
    baseline: DataFrame,
    current: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute drift test statistics for each group and column with values in both samples.

    Spark prunes any output columns that the caller does not use:

    * ``baseline_rows``, ``current_rows``, and ``distinct_values`` across both samples;
    * ``baseline_mean``, ``current_mean`` and the population ``baseline_stddev``;
    * ``largest_gap`` and ``area`` between the two empirical CDFs (ECDFs);
    * ``chi_square`` of the current counts, null if a current value is missing from the baseline;
    * ``divergence``, the Jensen-Shannon divergence in nats;
    * ``baseline_top_share`` and ``current_top_share``, the proportions of the maximum value.
    """
    keys = [*by, "column_name"]
    value, baseline_count, current_count = map(
        col, ("number", "baseline_count", "current_count")
    )
    cumulative = with_running_aggregates(
        count_baseline_and_current(baseline, current, numeric, categorical, by),
        keys,
        order_by=["number", "label"],
        columns={
            "baseline_rows": group_sum(baseline_count),
            "current_rows": group_sum(current_count),
            "baseline_sum": group_sum(baseline_count * value),
            "baseline_below": sum_before(baseline_count),
            "current_below": sum_before(current_count),
            "previous_value": max_before(value),
        },
    )
    n = col("baseline_rows")
    m = col("current_rows")
    p, q = baseline_count / n, current_count / m
    ecdf_diff = F.abs(col("baseline_below") / n - col("current_below") / m)
    is_max = (
        col("baseline_below") + col("current_below") + baseline_count + current_count
        == n + m
    )
    kl_terms = sum(
        when(share > 0, share * log(2 * share / (p + q))).otherwise(0)
        for share in (p, q)
    )
    chi_square = when(F.min(baseline_count) > 0, F.sum(m * try_divide((q - p) ** 2, p)))
    return (
        cumulative.filter((n > 0) & (m > 0))
        .groupBy(*keys, n, m)
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum(p * value).alias("baseline_mean"),
            F.sum(q * value).alias("current_mean"),
            sqrt(F.sum(p * (value - col("baseline_sum") / n) ** 2)).alias(
                "baseline_stddev"
            ),
            F.max(ecdf_diff).alias("largest_gap"),
            zeroifnull(F.sum(ecdf_diff * (value - col("previous_value")))).alias(
                "area"
            ),
            chi_square.alias("chi_square"),
            greatest(F.sum(kl_terms) / 2, lit(0.0)).alias("divergence"),
            F.max(when(is_max, p)).alias("baseline_top_share"),
            F.max(when(is_max, q)).alias("current_top_share"),
        )
    )


def compare_with_shared_baseline(
    baseline_ecdf: DataFrame, current_ecdf: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compare each ``by`` group with a shared baseline, using the output of ``compute_ecdf``.

    Returns ``baseline_rows``, ``current_rows``, ``baseline_stddev`` and ``area`` as in
    ``compare_distributions``, without replicating the baseline for each group.

    Let F be the baseline ECDF, H a group's ECDF, and D(x) the integral of F - H up to x. The area
    between F and H is the total variation of D, which equals its final value, plus twice its
    local maxima, minus twice its local minima. D has a local maximum where a step of H jumps over
    F, and a local minimum where F reaches the level of a step. Each step of H therefore needs
    only two lookups in F, one by value and one by cumulative probability.
    """
    steps = baseline_ecdf.withColumn("is_baseline", lit(True)).unionByName(
        current_ecdf.withColumn("is_baseline", lit(False)), allowMissingColumns=True
    )
    is_baseline = col("is_baseline")
    by_share = col("by_share")
    step = col("step")
    share = when(is_baseline, step.share_below).otherwise(step.share)
    lookups = steps.withColumn("by_share", explode(lit([False, True]))).withColumns(
        {
            "place": when(by_share, share).otherwise(step.value),
            "turn": is_baseline == by_share,
        }
    )
    matched = with_running_aggregates(
        lookups,
        keys=["column_name", "by_share"],
        order_by=["place", "turn", *by],
        columns={
            "base": last_before(when(is_baseline, step)),
            "baseline_variance": group_sum(when(is_baseline, step.variance_part)),
        },
    )

    base_step = col("base")
    base_share = zeroifnull(base_step.share)
    base_moment = zeroifnull(base_step.moment)

    def signed_area_up_to(x: Column) -> Column:
        return x * (base_share - step.share) - (base_moment - step.moment)

    is_local_max = (
        ~by_share & (step.share_below <= base_share) & (base_share < step.share)
    )
    is_local_min = (
        by_share & (step.value < base_step.value) & (base_step.value <= step.next_value)
    )
    signed_extremum = when(is_local_max, signed_area_up_to(step.value)).when(
        is_local_min, -signed_area_up_to(base_step.value)
    )
    area = (
        F.max(step.mean)
        - F.max(base_step.mean)
        + 2 * zeroifnull(F.sum(signed_extremum))
    )
    return (
        matched.filter(~is_baseline & col("baseline_variance").isNotNull())
        .groupBy(*by, "column_name")
        .agg(
            F.max(base_step.rows).alias("baseline_rows"),
            F.max(step.rows).alias("current_rows"),
            sqrt(F.max("baseline_variance")).alias("baseline_stddev"),
            greatest(area, lit(0.0)).alias("area"),
        )
    )


def compute_ecdf(value_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute empirical CDFs from ``count_values`` output, with one ``step`` per distinct value.

    A step's ``moment`` is the partial first moment up to and including its value.
    """
    keys = [*by, "column_name"]
    value = col("number")
    count = col("count")
    total_rows = col("rows")
    cumulative = with_running_aggregates(
        checkpoint(value_counts),
        keys,
        order_by=["number"],
        columns={
            "rows": group_sum(count),
            "sum": group_sum(count * value),
            "rows_below": sum_before(count),
            "sum_below": sum_before(count * value),
            "next_value": next_value(value),
        },
    )
    mean = col("sum") / total_rows
    step = struct(
        value.alias("value"),
        coalesce("next_value", lit(float("inf"))).alias("next_value"),
        (col("rows_below") / total_rows).alias("share_below"),
        ((col("rows_below") + count) / total_rows).alias("share"),
        ((col("sum_below") + count * value) / total_rows).alias("moment"),
        (count / total_rows * (value - mean) ** 2).alias("variance_part"),
        mean.alias("mean"),
        total_rows,
    )
    return checkpoint(cumulative.select(*keys, step.alias("step")))


def compute_histograms(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    bin_width: float = 1.0,
) -> DataFrame:
    """Return counts and proportions per column and bin, omitting bins empty in both samples."""

    def bin_start(name: str) -> Column:
        # Doubles of magnitude 2^52 or more are already integral and may overflow floor's result.
        scaled = col(name) / bin_width
        floored = when(F.abs(scaled) < 2.0**52, floor(scaled) * float(bin_width))
        return floored.otherwise(col(name))

    bins = {name: bin_start(name) for name in columns}
    samples = ("baseline", "current")
    with_totals = with_running_aggregates(
        count_baseline_and_current(
            baseline.withColumns(bins), current.withColumns(bins), columns
        ),
        keys=["column_name"],
        order_by=["number"],
        columns={
            f"{sample}_rows": group_sum(col(f"{sample}_count")) for sample in samples
        },
    )
    return with_totals.select(
        "column_name",
        col("number").alias("bin_start"),
        *(f"{sample}_count" for sample in samples),
        *(
            try_divide(f"{sample}_count", f"{sample}_rows").alias(f"{sample}_share")
            for sample in samples
        ),
    )
