"""Statistical tests for data drift between baseline and current samples.

Each test returns one row per column and ``by`` group with values in both samples. Null, NaN and
infinite values are excluded. A p-value below 1e-9 is reported as 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from shelfpulse.functions.probability import (
    chi_square_p_value,
    ks_p_value,
    asymptotic_ks_p_value,
    normal_p_value,
)
from shelfpulse.operators.distributions import (
    compare_distributions,
    compare_with_shared_baseline,
    compute_ecdf,
)

ALPHA = 0.05
DISTANCE_THRESHOLD = 0.1
DATASET_DRIFT_SHARE = 0.5
MIN_BASELINE_STDDEV = 0.001

# Automatic test selection uses significance tests up to MAX_SMALL_BASELINE_ROWS and distance
# metrics above it. A numeric column is continuous above MAX_DISCRETE_VALUES distinct values.
MAX_SMALL_BASELINE_ROWS = 1000
MAX_DISCRETE_VALUES = 5

_SAMPLE_SIZE_COLUMNS = ("column_name", "baseline_rows", "current_rows")


@dataclass(frozen=True)
class _DriftTest:
    """A drift test defined by column expressions over ``compare_distributions`` output."""

    statistic: Column
    score: Column
    threshold: float
    drifted: Column


def _ks_test(alpha: float, law: str) -> _DriftTest:
    statistic = col("largest_gap")
    n = col("baseline_rows")
    m = col("current_rows")
    if law == "limit":
        p_value = asymptotic_ks_p_value(statistic, n, m)
    elif law in ("auto", "small_sample"):
        p_value = ks_p_value(statistic, n, m, small_sample_law=law == "small_sample")
    else:
        raise ValueError(f"law must be 'auto', 'small_sample' or 'limit', not {law!r}")
    return _DriftTest(statistic, p_value, alpha, p_value <= alpha)


def _wasserstein_test(threshold: float) -> _DriftTest:
    distance = col("area") / greatest("baseline_stddev", lit(MIN_BASELINE_STDDEV))
    return _DriftTest(col("area"), distance, threshold, distance >= threshold)


def _chi_square_test(alpha: float) -> _DriftTest:
    statistic = col("chi_square")
    p_value = coalesce(
        chi_square_p_value(statistic, col("distinct_values") - 1), lit(0.0)
    )
    return _DriftTest(statistic, p_value, alpha, p_value < alpha)


def _proportion_test(alpha: float) -> _DriftTest:
    n = col("baseline_rows")
    m = col("current_rows")
    p = col("baseline_top_share")
    q = col("current_top_share")
    pooled = (n * p + m * q) / (n + m)
    standard_error = sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    z = when(p == q, 0.0).otherwise(try_divide(q - p, standard_error))
    p_value = normal_p_value(z)
    return _DriftTest(z, p_value, alpha, p_value < alpha)


def _jensen_shannon_test(threshold: float) -> _DriftTest:
    distance = sqrt("divergence")
    return _DriftTest(col("divergence"), distance, threshold, distance >= threshold)


def _repartition_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition grouped summaries to compute exact p-values in parallel.

    The rows are small but CPU-intensive, so Spark would otherwise put too many in one task.
    """
    num_partitions = summaries.sparkSession.sparkContext.defaultParallelism
    return (
        summaries.repartition(num_partitions, *by, "column_name") if by else summaries
    )


def ks_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    alpha: float = ALPHA,
    by: Sequence[str] = (),
    law: str = "auto",
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test, flagging drift when p-value <= ``alpha``.

    With ``law='auto'`` the p-value is exact up to 10,000 rows per sample and asymptotic above
    that. ``small_sample`` stays exact if only one sample is large; ``limit`` is always asymptotic.
    """
    test = _ks_test(alpha, law)
    summaries = compare_distributions(baseline, current, columns, by=by)
    return (
        summaries if law == "limit" else _repartition_summaries(summaries, by)
    ).select(
        *by,
        *_SAMPLE_SIZE_COLUMNS,
        "baseline_mean",
        "current_mean",
        test.statistic.alias("statistic"),
        test.score.alias("p_value"),
        test.drifted.alias("drifted"),
    )


def wasserstein_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    threshold: float = DISTANCE_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the Wasserstein distance, normalized by the baseline standard deviation.

    ``ks_statistic`` is included because, unlike the distance, it is robust to outliers.
    """
    test = _wasserstein_test(threshold)
    return compare_distributions(baseline, current, columns, by=by).select(
        *by,
        *_SAMPLE_SIZE_COLUMNS,
        col("largest_gap").alias("ks_statistic"),
        test.statistic.alias("raw_distance"),
        "baseline_stddev",
        test.score.alias("distance"),
        test.drifted.alias("drifted"),
    )


def chi_square_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    alpha: float = ALPHA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a chi-square goodness-of-fit test of current counts against baseline proportions.

    If a current value is missing from the baseline, the statistic is null and the p-value is 0.
    """
    test = _chi_square_test(alpha)
    return compare_distributions(baseline, current, (), columns, by).select(
        *by,
        *_SAMPLE_SIZE_COLUMNS,
        (col("distinct_values") - 1).alias("degrees_of_freedom"),
        test.statistic.alias("statistic"),
        test.score.alias("p_value"),
        test.drifted.alias("drifted"),
    )


def proportion_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    alpha: float = ALPHA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a pooled two-proportion z-test on the proportion of ones in binary (0/1) columns."""
    test = _proportion_test(alpha)
    return compare_distributions(baseline, current, columns, by=by).select(
        *by,
        *_SAMPLE_SIZE_COLUMNS,
        col("baseline_mean").alias("baseline_share"),
        col("current_mean").alias("current_share"),
        test.statistic.alias("statistic"),
        test.score.alias("p_value"),
        test.drifted.alias("drifted"),
    )


def jensen_shannon_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    threshold: float = DISTANCE_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the Jensen-Shannon distance between the two samples' relative frequencies."""
    test = _jensen_shannon_test(threshold)
    return compare_distributions(baseline, current, (), columns, by).select(
        *by,
        *_SAMPLE_SIZE_COLUMNS,
        "distinct_values",
        test.score.alias("distance"),
        test.drifted.alias("drifted"),
    )


def column_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    categorical: Sequence[str] = (),
    by: Sequence[str] = (),
    method: str = "auto",
    ks_law: str = "auto",
) -> DataFrame:
    """Test each column for drift using ``method``. With ``auto``, select the test as follows.

    ================  ===========  ==================  ==============
    baseline values   continuous   over 2 values       up to 2 values
    ================  ===========  ==================  ==============
    up to 1,000       ks           chi_square          proportion
    over 1,000        wasserstein  jensen_shannon      jensen_shannon
    ================  ===========  ==================  ==============

    A column is continuous if it is numeric, is not listed in ``categorical`` and has over five
    distinct values. ``score`` is the p-value in the first row and the distance in the second.
    """
    tests = {
        "ks": _ks_test(ALPHA, ks_law),
        "chi_square": _chi_square_test(ALPHA),
        "proportion": _proportion_test(ALPHA),
        "wasserstein": _wasserstein_test(DISTANCE_THRESHOLD),
        "jensen_shannon": _jensen_shannon_test(DISTANCE_THRESHOLD),
    }
    if method != "auto" and method not in tests:
        raise ValueError(
            f"method must be 'auto' or one of {list(tests)}, not {method!r}"
        )
    selected_method = _select_method() if method == "auto" else lit(method)
    result_exprs = (
        when(
            col("method") == name,
            struct(
                test.statistic.alias("statistic"),
                test.score.alias("score"),
                lit(test.threshold).alias("threshold"),
                test.drifted.alias("drifted"),
            ),
        )
        for name, test in tests.items()
    )
    numeric_columns = [
        name
        for name in columns
        if isinstance(baseline.schema[name].dataType, NumericType)
        and name not in categorical
    ]
    categorical_columns = [name for name in columns if name not in numeric_columns]
    return (
        _repartition_summaries(
            compare_distributions(
                baseline, current, numeric_columns, categorical_columns, by
            ),
            by,
        )
        .withColumn("is_numeric", col("column_name").isin(numeric_columns))
        .withColumn("method", selected_method)
        .withColumn("result", coalesce(*result_exprs))
        .select(*by, *_SAMPLE_SIZE_COLUMNS, "method", "result.*")
    )


def _select_method() -> Column:
    cardinality = col("distinct_values")
    is_continuous = col("is_numeric") & (cardinality > MAX_DISCRETE_VALUES)
    significance_method = (
        when(is_continuous, "ks")
        .when(cardinality > 2, "chi_square")
        .otherwise("proportion")
    )
    distance_method = when(is_continuous, "wasserstein").otherwise("jensen_shannon")
    is_large = col("baseline_rows") > MAX_SMALL_BASELINE_ROWS
    return when(is_large, distance_method).otherwise(significance_method)


def dataset_drift(
    baseline: DataFrame,
    current: DataFrame,
    categorical: Sequence[str] = (),
    min_drift_share: float = DATASET_DRIFT_SHARE,
    ks_law: str = "auto",
) -> DataFrame:
    """Run ``column_drift`` on all common columns and add a dataset-level drift flag."""
    common_columns = [name for name in baseline.columns if name in current.columns]
    results = column_drift(
        baseline, current, common_columns, categorical, ks_law=ks_law
    )
    return with_dataset_verdict(results, min_drift_share)


def with_dataset_verdict(
    results: DataFrame,
    min_drift_share: float = DATASET_DRIFT_SHARE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``drift_share``, the fraction of drifted columns, and the ``dataset_drift`` flag.

    The flag is true when ``drift_share`` is at least ``min_drift_share``.
    """
    drift_share = avg(col("drifted").cast("int")).alias("drift_share")
    # collect_list is safe here: each group has one row per tested column, at any sample size.
    aggregated = results.groupBy(*by).agg(
        collect_list(struct("*")).alias("columns"), drift_share
    )
    has_drift = (col("drift_share") >= min_drift_share).alias("dataset_drift")
    return aggregated.select(inline("columns"), "drift_share", has_drift)


def drift_trend(
    baseline_ecdf: DataFrame,
    current_counts: DataFrame,
    by: Sequence[str],
    threshold: float = DISTANCE_THRESHOLD,
) -> DataFrame:
    """Compute Wasserstein drift against the full baseline for each ``by`` period or segment.

    Takes ``compute_ecdf`` output for the baseline and ``count_values`` output for the current
    data, so a streaming job can compute the ECDF once and update the counts incrementally.
    """
    test = _wasserstein_test(threshold)
    current_ecdf = compute_ecdf(current_counts, by)
    return compare_with_shared_baseline(baseline_ecdf, current_ecdf, by).select(
        *by,
        *_SAMPLE_SIZE_COLUMNS,
        test.score.alias("distance"),
        test.drifted.alias("drifted"),
    )
